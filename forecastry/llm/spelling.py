"""Spelling variants: words of a corpus that differ by one letter, and the frequent form of each.

The vocabulary is an acceptor, a machine that reads letters and accepts exactly
its words. Composed with a transducer that makes one edit, and with itself
again, it accepts the pairs of words that are one edit apart: both copies read
the same letters up to the edit and the same letters after it.

Two such words share the first or the last half of the shorter one. So the
vocabulary is dealt out by halves of its words, and each task builds and
composes the acceptor of what is left of them, from the states that these
halves lead to.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastry.llm.shingles import spread

#: Letters are a-z, A-Z and the code points from U+00C0 to U+00FF. These signs below them part words.
SIGNS = "".join(chr(c) for c in range(0xC0) if not "a" <= chr(c).lower() <= "z")
#: Rows that a task composes at once, about. Halves that more words share stay together.
ROWS_AT_ONCE = 150_000
#: Pairs of states followed at once.
STATES_AT_ONCE = 1 << 19
FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def words(documents: DataFrame) -> DataFrame:
    """Every run of letters of every whole text, A-Z in lower case: doc_id, word. Null texts have none."""
    plain = F.translate("text", ascii_uppercase + SIGNS, ascii_lowercase + " " * len(SIGNS))  # quicker to split
    return documents.select("doc_id", F.explode(F.split(plain, "[^a-zÀ-ÿ]+")).alias("word")).where("word != ''")


class Acceptor:
    """The machine of sorted different strings, with a start state for each block of them.

    A state stands for the strings with a common beginning: ``size`` of them
    from string ``first`` on. States with equal ``language`` accept the same
    endings; these are the states of the minimal machine.
    """

    def __init__(self, blocks: np.ndarray, strings: list[str]):
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        letters = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum(lengths) - lengths
        roots, counts = np.unique(blocks, return_counts=True)
        state = np.repeat(np.arange(len(roots)), counts)
        string, depth, total = np.arange(len(strings)), 0, len(roots)
        levels = []
        while True:
            longer = lengths[string] > depth
            string, state = string[longer], state[longer]
            if not len(string):
                break
            letter = letters[starts[string] + depth]
            new = np.append(True, (state[1:] != state[:-1]) | (letter[1:] != letter[:-1]))
            at = np.flatnonzero(new)
            levels.append((state[at], letter[at], string[at], np.diff(at, append=len(string))))
            state = total + np.cumsum(new) - 1
            total, depth = total + len(at), depth + 1
        parts = [np.concatenate(x) for x in zip(*levels)] if levels else [np.zeros(0, np.int64)] * 4
        #: Of each transition, sorted: where it starts and its letter. It leads to state ``len(roots)`` + its number.
        self.source, self.letter = parts[0], parts[1].astype(np.int64)
        self.roots = len(roots)
        self.first = np.concatenate([np.cumsum(counts) - counts, parts[2]])
        self.size = np.concatenate([counts, parts[3]])
        self.key = self.source << 21 | self.letter
        self.degree = np.bincount(self.source, minlength=total)
        self.begin = np.cumsum(self.degree) - self.degree
        depths = np.repeat(np.arange(len(levels) + 1), [len(roots), *(len(x[0]) for x in levels)])
        self.final = lengths[self.first] == depths
        self.language = np.where(self.final, np.uint64(3), np.uint64(1))
        end = len(self.source)
        for source, *_ in reversed(levels):  # a state's language follows from its letters and what they lead to
            a, end = end - len(source), end - len(source)
            b = a + len(source)
            ways = spread(self.language[self.roots + a:self.roots + b] * np.uint64(0x9E3779B97F4A7C15)
                          + self.letter[a:b].astype(np.uint64))
            at = np.flatnonzero(np.diff(source, prepend=-1))
            self.language[source[at]] += np.add.reduceat(ways, at)

    def step(self, x: np.ndarray, y: np.ndarray, without: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of states that pairs reach by one common letter, other than ``without``."""
        row, way = ranges(self.begin[x], self.degree[x])
        letter = self.letter[way]
        if without is not None:
            other = letter != without[row]
            row, way, letter = row[other], way[other], letter[other]
        key = y[row] << 21 | letter
        found = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        both = self.key[found] == key if len(key) else np.zeros(0, bool)
        return self.roots + way[both], self.roots + found[both]

    def common(self, x: np.ndarray, y: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of strings that go on alike after pairs of states."""
        while len(x):
            same = self.language[x] == self.language[y]
            row, left = ranges(self.first[x[same]], self.size[x[same]])
            yield left, left + (self.first[y[same]] - self.first[x[same]])[row]
            x, y = x[~same], y[~same]
            ends = self.final[x] & self.final[y]
            yield self.first[x[ends]], self.first[y[ends]]
            more = (self.size[x] > 1) | (self.size[y] > 1)
            x, y = x[more], y[more]
            swap = self.degree[x] > self.degree[y]
            x, y = self.step(np.where(swap, y, x), np.where(swap, x, y))

    def one_edit_apart(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of strings of a block that differ by one replaced, deleted or inserted letter, each once."""
        ways = np.arange(len(self.source))
        later = (self.begin + self.degree)[self.source] - ways - 1
        a, upto = 0, np.cumsum(later + 1)
        while a < len(ways):
            b = max(a + 1, int(np.searchsorted(upto, (upto[a - 1] if a else 0) + STATES_AT_ONCE, "right")))
            row, other = ranges(ways[a:b] + 1, later[a:b])
            yield from self.common(self.roots + ways[a:b][row], self.roots + other)
            x, y = self.roots + ways[a:b], self.source[a:b]  # x has read one letter more
            ends = self.final[x] & self.final[y]
            yield self.first[x[ends]], self.first[y[ends]]
            yield from self.common(*self.step(x, y, self.letter[a:b]))
            a = b


def ranges(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``start`` to ``start + count - 1`` of each row, with their row."""
    row = np.repeat(np.arange(len(count)), count)
    return row, np.arange(len(row)) - (np.cumsum(count) - count - start)[row]


def find_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a task, the number of near words found here and the most frequent of them."""
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if not rows:
        return
    blocks = rows["block"].combine_chunks().dictionary_encode().indices.to_numpy()
    longest, head = (rows[c].to_numpy() for c in ("longest", "head"))
    order = pc.sort_indices(rows, [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    near, best = np.zeros(len(order), np.int64), np.full(len(order), len(order))
    for x, y in Acceptor(blocks, rows["rest"].to_pylist()).one_edit_apart():
        here = ~(longest[x] & longest[y]) & ((head[x] != head[y]) | (head[x] == 0))
        x, y = np.concatenate([x[here], y[here]]), np.concatenate([y[here], x[here]])
        near += np.bincount(x, minlength=len(near))
        np.minimum.at(best, x, rank[y])
    some = np.flatnonzero(near)
    form = order[best[some]]
    yield pa.RecordBatch.from_arrays(
        [rows["word"].take(some).combine_chunks(), pa.array(near[some]), rows["word"].take(form).combine_chunks(),
         rows["n"].take(form).combine_chunks()], schema=FOUND)


def halves(vocabulary: DataFrame) -> DataFrame:
    """Each word under its first and its last half: word, n, block, rest, longest, head.

    A half has k letters in words of 2k and 2k + 1. Words of 2k + 2 letters
    (``longest``) join them for their neighbours with one letter less. ``head``
    tells apart the first halves of words under their last half, where words
    that share both are left out; elsewhere it is 0.
    """
    size, half = F.char_length("word"), F.floor(F.char_length("word") / 2).cast("int")
    sized = vocabulary.select("word", "n", F.explode(F.when(size % 2 == 0, F.array(half, half - 1)).otherwise(F.array(half))).alias("k"))
    longest = size == 2 * F.col("k") + 2
    back = F.reverse("word")
    sides = F.array(*[F.struct(F.concat(F.lit(side), "k", F.lit(" "), F.substring(text, F.lit(1), F.col("k"))).alias("block"),
                               F.substring(text, F.col("k") + 1, size).alias("rest"), head.alias("head"))
                      for side, text, head in (("first ", F.col("word"), F.lit(0).cast("long")),
                                               ("last ", back, F.xxhash64(F.substring("word", F.lit(1), F.col("k")))))])
    return sized.select("word", "n", longest.alias("longest"), F.inline(sides))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """The words with near words: word, n_near, form (the most frequent; of equals the first by code points), form_n.

    ``vocabulary`` has different words of at least two letters and their counts ``n``.
    """
    rows = halves(vocabulary)
    parts = vocabulary.count() * 3 // ROWS_AT_ONCE + 1
    found = rows.repartition(parts, "block").sortWithinPartitions("block", "rest").mapInArrow(
        find_near, "word string, n_near long, form string, form_n long")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.col1")).alias("form_n"))


def follow(links: DataFrame, longest: int) -> DataFrame:
    """Where chains of ``longest`` links at most end: word, root. ``links`` has word and form."""
    found = links.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found


def group_variants(occurrences: DataFrame, least_letters: int = 7, least_n: int = 2, times: int = 10) -> DataFrame:
    """The words of a corpus and their usual spelling: word, form, root, n, n_near, form_n.

    ``occurrences`` has a row and column ``word`` for each time that a word
    occurs; nulls and other columns are ignored. Words of ``least_letters`` code
    points and ``least_n`` occurrences count. ``form`` is the most frequent word
    that is one inserted, deleted or replaced code point away (ties: the first by
    code points), if it occurs at least ``times`` as often, else null. ``root``
    follows forms to the last and is the word itself if it has none. An empty
    table gives an empty result.
    """
    size: Column = F.char_length("word")
    counts = occurrences.where(size >= max(least_letters, 2)).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = counts.where(F.col("n") >= least_n).checkpoint()
    near = near_words(vocabulary)
    often = F.col("form_n") >= times * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word", F.when(often, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("form_n")).alias("form_n")).checkpoint()
    links = found.where("form IS NOT NULL")
    most = links.agg(F.max("form_n")).first()[0] or 1
    chain = math.ceil(math.log(most, times)) if times > 1 else most  # each link leads to a word ``times`` as frequent
    roots = follow(links, chain).select("word", "root")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
