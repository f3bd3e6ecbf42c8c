"""Where two tokenizers cut the same text, and which of their tokens stand for each other.

A byte-level BPE vocabulary and a sentence-piece model each give a sorted list
of the byte offsets where their tokens end. The lists are intersected by
galloping: the shorter one drives an exponential, then binary search into the
longer. Offsets in both cut the tokens into groups. The rank that each search
finds says which tokens overlap.

No token of either kind reaches over a single space into the next word, so
offsets before such spaces are always common. Words are therefore aligned on
their own, and each task aligns a word that comes again only once.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecastry.llm.bpe import token_bytes
from forecastry.llm.common import map_batches
from forecastry.llm.spelling import ranges
from forecastry.storage import run_folder

#: A space that both tokenizers take as the beginning of a new word.
CUT = re.compile(r"(?<=\S) (?=\S)")
SPACE = "▁"
#: Characters of words that a Python worker remembers; beyond it, it starts anew.
CHARACTERS_KEPT = 3_000_000
#: Characters aligned at once.
CHARACTERS_AT_ONCE = 1 << 19
#: New words that go through the tokenizers as one text.
WORDS_AT_ONCE = 200
#: How far apart the keys are that are searched first, second and so on.
STRIDES = (1 << 15, 1 << 10, 1 << 5, 1)
#: Pairs of ids whose counts are broadcast, at most.
PAIRS_AT_ONCE = 1 << 20
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary")


def gallop(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of ``ends`` below each of the sorted ``keys``; the last end must not be below any.

    The search for a key starts where one shortly before it was found, doubles
    its steps until it is past the key and halves them again.
    """
    found = np.zeros(len(keys), np.int64)
    for stride in STRIDES:
        at = np.arange(0, len(keys), stride)
        low, key = found[at - at % (32 * stride)] if stride < STRIDES[0] else np.zeros(len(at), np.int64), keys[at]
        high, going, width = low.copy(), np.arange(len(at)), 1
        while len(going):
            reach = np.minimum(low[going] + width, len(ends)) - 1
            short = ends[reach] < key[going]
            high[going[~short]] = reach[~short]
            going = going[short]
            low[going] = reach[short] + 1
            width *= 2
        going = np.flatnonzero(low < high)
        while len(going):
            middle = (low[going] + high[going]) // 2
            short = ends[middle] < key[going]
            low[going[short]] = middle[short] + 1
            high[going[~short]] = middle[~short]
            going = going[low[going] < high[going]]
        found[at] = low
    return found


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From two lists of ends with equal last ones: common ends as ranks in a and b, and the overlapping pairs of tokens."""
    if len(a) > len(b):
        common_b, common_a, of_b, of_a = overlaps(b, a)
        return common_a, common_b, of_a, of_b
    rank = gallop(a, b)
    common = b[rank] == a
    first = np.append(0, (rank + common)[:-1])
    of_a, of_b = ranges(first, rank - first + 1)
    return np.flatnonzero(common), rank[common], of_a, of_b


class Aligner:
    """Two tokenizers and the words aligned so far, by number."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = token_bytes(json.loads(definition))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in enumerate(pieces)]
        self.sizes = [np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b)]
        self.cuts = not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.after = [[f"{i}{sign}" for i in range(max(len(self.bytes_a), len(pieces)))] for sign in ",|;"]
        self.after = list(chain.from_iterable(self.after))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.kept = 0
        self.groups: list[str] = []
        #: Of each word: tokens of a and b, groups, links, whether both give its bytes, and where its pairs begin.
        self.facts = np.zeros((0, 5), np.int64)
        self.begin = np.zeros(0, np.int64)
        self.pairs = np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        """A text cut into words, without the space before each."""
        return CUT.split(text) if self.cuts else [text]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of both sides and, for each text, whether both give its bytes. Others have no ids."""
        ids = [[e.ids for e in self.a.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)],
               self.b.encode(texts, num_threads=1)]
        right = np.array([b"".join(map(self.bytes_a.__getitem__, x)) == b"".join(map(self.bytes_b.__getitem__, y))
                          == f" {text}".encode() for text, x, y in zip(texts, *ids)])
        return *(np.array(list(chain.from_iterable(x for x, ok in zip(side, right) if ok)), np.int64) for side in ids), right

    def learn(self, words: list[str]) -> None:
        """Align new words, each with a space before it. All that may be cut apart go through the tokenizers as one text."""
        plain = [w for w in words if self.cuts and w and SPACE not in w and not w[0].isspace() and not w[-1].isspace()]
        a, b, right = self.encode([" ".join(plain[i:i + WORDS_AT_ONCE]) for i in range(0, len(plain), WORDS_AT_ONCE)])
        if right.all():
            others = list(set(words).difference(plain))
        else:
            plain, others = [], words
        if others:
            more_a, more_b, right = self.encode(others)
            a, b = np.append(a, more_a) if plain else more_a, np.append(b, more_b) if plain else more_b
            right = np.append(np.ones(len(plain), bool), right)
        else:
            right = np.ones(len(plain), bool)
        words = plain + others
        facts, groups, pairs = np.zeros((len(words), 5), np.int64), [""] * len(words), np.zeros(0, np.int64)
        facts[:, 4] = right
        if len(a):
            ends = [self.sizes[0][a].cumsum(), self.sizes[1][b].cumsum()]
            cut_a, cut_b, of_a, of_b = overlaps(*ends)
            until = np.cumsum(np.array([len(w.encode()) + 1 if ok else 0 for w, ok in zip(words, right)]))
            word_a, word_b = (np.searchsorted(until, x) for x in ends)
            for k, x in enumerate((word_a, word_b, word_a[cut_a], word_a[of_a])):
                facts[:, k] = np.bincount(x, minlength=len(words))
            pairs = a[of_a] * len(self.bytes_b) + b[of_b]
            # The tokens as text: those of a group's first side, then those of its other, each with the sign after it.
            size = len(self.after) // 3
            last_a, last_b = (np.zeros(len(x), bool) for x in (a, b))
            last_a[cut_a], last_b[cut_b] = True, True
            order = np.empty(len(a) + len(b), np.int64)
            order[np.arange(len(a)) + np.append(0, cut_b + 1)[np.cumsum(last_a) - last_a]] = a + size * last_a
            order[np.arange(len(b)) + (cut_a + 1)[np.cumsum(last_b) - last_b]] = b + 2 * size * last_b
            tokens, end = list(map(self.after.__getitem__, order.tolist())), 0
            for i, n in enumerate(facts[:, :2].sum(1).tolist()):
                groups[i] = "".join(tokens[end:end + n])[:-1]
                end += n
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups
        self.kept += sum(map(len, words))
        self.begin = np.append(self.begin, len(self.pairs) + np.cumsum(facts[:, 3]) - facts[:, 3])
        self.facts, self.pairs = np.concatenate([self.facts, facts]), np.append(self.pairs, pairs)

    def align(self, texts: list[str]) -> list:
        """The columns of ALIGNED but for doc_id."""
        if self.kept > CHARACTERS_KEPT:
            self.forget()
        held = [self.words(text) if text else [] for text in texts]
        new, size = [], 0
        for word in set(chain.from_iterable(held)).difference(self.number):
            new.append(word)
            size += len(word) + 1
            if size > CHARACTERS_AT_ONCE:
                self.learn(new)
                new, size = [], 0
        if new:
            self.learn(new)
        numbers = [list(map(self.number.__getitem__, words)) for words in held]
        sizes = np.array(list(map(len, numbers)))
        word, text = np.array(list(chain.from_iterable(numbers)), np.int64), np.repeat(np.arange(len(texts)), sizes)
        wrong = np.bincount(text, self.facts[word, 4] == 0, len(texts)) > 0
        word, text = word[~wrong[text]], text[~wrong[text]]
        sums = [np.bincount(text, self.facts[word, k], len(texts)).astype(np.int64) for k in range(4)]
        groups = ["" if bad else ";".join(map(self.groups.__getitem__, n)) for n, bad in zip(numbers, wrong)]

        both, times = np.unique(text * len(self.groups) + word, return_counts=True)
        text, word = np.divmod(both, max(len(self.groups), 1))
        row, at = ranges(self.begin[word], self.facts[word, 3])
        text, pair, times = text[row], self.pairs[at], times[row]
        order = np.argsort(text * (len(self.bytes_a) * len(self.bytes_b)) + pair)
        text, pair, times = text[order], pair[order], times[order]
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[:len(text)])
        times = np.add.reduceat(times, new) if len(new) else times
        text, pair = text[new], pair[new]
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        spans = list(zip(ends[:-1], ends[1:]))
        return [*sums, groups, [pair[x:y].astype("<i8").tobytes() for x, y in spans],
                [times[x:y].astype("<i4").tobytes() for x, y in spans]]


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers, built once per Python worker."""
    return Aligner(definition, model)


def align_texts(documents: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """The tokens of every whole text under two tokenizers, side by side.

    ``byte_bpe`` is the path of a byte-level BPE file of the tokenizers library
    (side a), ``piece_model`` that of a sentence-piece model (side b); both are
    read where the query is built. Returns doc_id; the numbers of tokens, of
    groups between common ends and of links (overlapping tokens): n_a, n_b,
    n_groups, n_links; ``groups`` as text, ``a1,a2|b1;a3|b2,b3`` for ids in order;
    ``pairs``, the different linked pairs of ids as 64-bit numbers (a times the
    size of vocabulary b, plus b), ascending; and how many ``times`` each is
    linked, as 32-bit numbers.

    Texts stand with a space before them, and special tokens in them are plain
    text. Null and empty texts and those that a tokenizer changes have no tokens:
    zeros and empty text. Other columns are ignored, repeated rows each aligned.
    """
    shared = documents.sparkSession.sparkContext.broadcast((Path(byte_bpe).read_text("utf-8"), Path(piece_model).read_bytes()))

    def run(batch: pa.RecordBatch) -> list:
        return [batch.column("doc_id"), *aligner(*shared.value).align(batch.column("text").to_pylist())]

    return map_batches(documents.select("doc_id", "text"), run, ALIGNED, at_once=1 << 20)


def pair_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """How many texts hold each pair linked, and whether no pair of the same id a is in more: pair, n, best."""
    def run(batch: pa.RecordBatch) -> list:
        return list(np.unique(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), "<i8"), return_counts=True))

    counts = map_batches(aligned.select("pairs"), run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
    id_a = F.floor(F.col("pair") / size_b)
    most = counts.groupBy(id_a.alias("id_a")).agg(F.max("n").alias("most"))  # one row for each id of a vocabulary
    return counts.join(F.broadcast(most), id_a == F.col("id_a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of pairs and times.

    A pair counts as often as there are texts that hold it linked. ``n_best`` is
    the number of links whose count is the highest of their id a, ``count_sum``
    the sum of all links' counts. ``aligned`` has the columns of ``align_texts``
    (``groups`` may be missing) and ``row``, a different number for each text. It is
    read several times, so it should be a written table.

    The most frequent pairs are looked up in a table that every task holds; the
    others, which few texts share, are joined.
    """
    spark = aligned.sparkSession
    counts = pair_counts(aligned, size_b).checkpoint()
    grade = F.floor(F.log2("n")).cast("int")
    grades = sorted(((r.grade, r.n) for r in counts.groupBy(grade.alias("grade")).agg(F.count("*").alias("n")).collect()), reverse=True)
    within = [g for (g, _), total in zip(grades, np.cumsum([n for _, n in grades])) if total <= PAIRS_AT_ONCE]
    least = 1 << within[-1] if within else (1 << 62)
    table = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    shared = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

    def run(batch: pa.RecordBatch) -> list:
        known, n, best = shared.value
        packed = batch.column("pairs").to_pylist()
        pair = np.frombuffer(b"".join(packed), "<i8")
        times = np.frombuffer(b"".join(batch.column("times").to_pylist()), "<i4").astype(np.int64)
        row = np.repeat(np.arange(len(packed)), [len(p) // 8 for p in packed])
        at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
        found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
        at = at[found]
        sums = [np.zeros(len(packed), np.int64) for _ in range(2)]
        np.add.at(sums[0], row[found], times[found] * best[at])
        np.add.at(sums[1], row[found], times[found] * n[at])
        ends = np.searchsorted(row[~found], np.arange(len(packed) + 1)).astype(np.int32)
        return [batch.column("row"), *sums, *(pa.ListArray.from_arrays(pa.array(ends), pa.array(x[~found])) for x in (pair, times))]

    looked_up = map_batches(aligned.select("row", "pairs", "times"), run,
                            "row long, n_best long, count_sum long, pair array<long>, times array<long>").checkpoint()
    rare = looked_up.select("row", F.inline(F.arrays_zip("pair", "times"))).join(counts.where(F.col("n") < least), "pair").select(
        "row", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    sums = looked_up.select("row", "n_best", "count_sum").unionAll(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row").drop("row")


def compare_tokenizers(documents: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """Numbers, a digest of the groups and the scored links of every text; see ``align_texts`` and ``score_links``.

    The aligned texts are written to the session's shared folder. ``groups_sha256`` is empty for texts without tokens.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "alignment")
    aligned = align_texts(documents, byte_bpe, piece_model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times",
                   F.monotonically_increasing_id().alias("row")).write.option("compression", "zstd").parquet(folder)
    size_b = SentencePieceProcessor(model_file=piece_model).get_piece_size()
    return score_links(spark.read.parquet(folder), size_b)
