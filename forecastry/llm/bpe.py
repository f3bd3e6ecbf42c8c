"""Byte-level BPE encoding and decoding by a prefix-sharing walk over distinct words.

Texts are split into words as the tokenizer file's pattern says. The words not
met before are walked in sorted order, which is the depth-first order of their
trie: the path down to the prefix a word shares with the one before is kept,
and only new nodes are worked out. Each node holds one state, the last token
of the encoding of its prefix. A node's last token is the one suffix token that
stays apart from the last token of what stands before it, so an encoding is read
off by stepping back from the word's end.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from forecastry.llm.common import map_batches

#: White space of the split pattern.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split of byte-level tokenizers: contractions, then runs of letters, digits, other signs or white space.
SPLIT = (rf"'(?:[stmd]|re|ve|ll)| ?[{{letters}}]+| ?[{{digits}}]+| ?[^{SPACE}{{letters}}{{digits}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Characters of words and pairs of tokens kept per Python worker; beyond either, its memory starts anew.
CHARACTERS_KEPT = 2_000_000
PAIRS_KEPT = 300_000
#: Characters whose words are held at once.
AT_ONCE = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def code_points(category: str) -> str:
    """The two-byte code points of a Unicode category as ranges of a pattern, which Python matches by bitmap."""
    points = np.array([unicodedata.category(chr(c))[0] == category for c in range(1 << 16)])
    edges = np.flatnonzero(np.diff(points, prepend=False, append=False)).reshape(-1, 2)
    return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in edges)


def token_bytes(spec: dict) -> list[bytes]:
    """The bytes of each id of a vocabulary file."""
    letters, vocab = byte_letters(), spec["model"]["vocab"]
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    found = [b""] * (max([*vocab.values(), *added.values()]) + 1)
    for token, i in (vocab | added).items():
        found[i] = token.encode() if token in added else bytes(letters[c] for c in token)
    return found


class Encoder:
    """One vocabulary file, with the words met so far and their ids."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        split = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") \
                or not split.get("use_regex", True) or spec["model"].get("ignore_merges"):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that strip or need word ends are not supported")
        vocab = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes = token_bytes(spec)
        #: Of each token: when it is merged (bytes: -1) and from what. Of each pair: when it merges.
        self.rank = [-1] * len(self.bytes)
        self.parts = [(i, i) for i in range(len(self.bytes))]
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.merges[pair] = rank
            if self.rank[whole] < 0:
                self.rank[whole], self.parts[whole] = rank, pair
        plain = [i for i in sorted(vocab.values(), key=self.rank.__getitem__) if i not in added.values()]
        reached: set[int] = set()
        for i in plain:
            left, right = self.parts[i]
            if left == right == i or {left, right} <= reached and self.apart(left, right, self.rank[i]):
                reached.add(i)
        self.ids = {self.bytes[i]: i for i in reached}
        self.longest = max(map(len, self.ids))
        self.added = {token: np.array(i, "<u4").tobytes() for token, i in added.items()}
        longest_first = sorted(map(re.escape, added), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(longest_first)})") if added else None
        self.split = re.compile(SPLIT.format(letters=code_points("L"), digits=code_points("N")))
        self.wide_split = regex.compile(SPLIT.format(letters=r"\p{L}", digits=r"\p{N}"))
        self.words: dict[str, bytes] = dict(self.added)
        self.kept = 0
        self.known: dict[tuple[int, int], bool] = {}

    def apart(self, left: int, right: int, limit: float = float("inf")) -> bool:
        """Whether no merge before ``limit`` joins two neighbouring tokens or the pieces that they came from.

        The later of the two merges is undone step by step. Between its pieces
        and the neighbour, a merge that came first would have joined them.
        Equal merges run from left to right.
        """
        while self.merges.get((left, right), limit) >= limit:
            if self.rank[left] > self.rank[right]:
                limit, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                limit, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True
        return False

    def learn(self, words: set[str]) -> None:
        """Encode new words along their trie, depth first."""
        ids, known, longest = self.ids, self.known, self.longest
        last: list[int] = [-1]
        before = b""
        for word in sorted(w.encode() for w in words):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if start == 0:
                        break
                    pair = (last[start], token)
                    fits = known.get(pair)
                    if fits is None:
                        fits = known[pair] = self.apart(*pair)
                    if fits:
                        break
                last.append(token)
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= len(self.bytes[last[end]])
            self.words[word.decode()] = np.array(found[::-1], "<u4").tobytes()
            self.kept += len(word)
            before = word

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers.

        Words are held for about AT_ONCE characters at a time, in long texts too.
        """
        held: list[list[str]] = []
        size = 0
        for text in texts:
            if len(text) > AT_ONCE:
                yield from self.join(held)
                held, size = [], 0
                yield b"".join(ids for words in self.pieces(text) for ids in self.join([words]))
                continue
            held.append([word for words in self.pieces(text) for word in words])
            size += len(text)
            if size > AT_ONCE:
                yield from self.join(held)
                held, size = [], 0
        yield from self.join(held)

    def join(self, pieces: list[list[str]]) -> list[bytes]:
        """The ids of lists of words; new words are learned first."""
        if self.kept > CHARACTERS_KEPT or len(self.known) > PAIRS_KEPT:
            self.words, self.kept = dict(self.added), 0
            self.known.clear()
        self.learn(set(chain.from_iterable(pieces)).difference(self.words))
        return [b"".join(map(self.words.__getitem__, words)) for words in pieces]

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The words of a text in lists of bounded size; added tokens stand alone."""
        wide = len(text.encode("utf-16-le")) > 2 * len(text)
        split = self.wide_split if wide else self.split
        special = self.special is not None and self.special.search(text)
        for i, part in enumerate(self.special.split(text) if special else [text]):  # texts and added tokens in turn
            if i % 2:
                yield [part]
            elif len(part) <= AT_ONCE:
                yield split.findall(part)
            else:
                found = (match[0] for match in split.finditer(part))
                while words := list(islice(found, AT_ONCE // 8)):
                    yield words


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a vocabulary, built once per Python worker."""
    return Encoder(definition)


@lru_cache(maxsize=2)
def decoder(definition: str) -> Callable[[bytes], str]:
    """A function from ids to their text; bytes that are not UTF-8 become U+FFFD."""
    found = token_bytes(json.loads(definition))
    return lambda ids: b"".join(map(found.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(documents: DataFrame, vocabulary: str, with_text: bool = False) -> DataFrame:
    """doc_id and ``ids`` of every whole text: little-endian unsigned 32-bit integers as binary.

    ``with_text`` adds the ``text`` that the ids stand for, as ``decode_ids`` gives it, from the same Python worker.

    ``vocabulary`` is the path of a byte-level BPE file in the format of the
    tokenizers library, read where the query is built. Null and empty texts
    have no ids. Strings of added tokens in a text become those tokens. Other
    columns are ignored, and repeated rows are each encoded.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text("utf-8"))

    def run(batch: pa.RecordBatch) -> list:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        ids = list(encoder(shared.value).encode(texts))
        return [batch.column("doc_id"), ids, *([list(map(decoder(shared.value), ids))] if with_text else [])]

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, ids binary" + ", text string" * with_text,
                       at_once=1 << 21)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids and the ``text`` that each row's ids stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text("utf-8"))

    def run(batch: pa.RecordBatch) -> list:
        ids = batch.column("ids")
        return [batch.column("doc_id"), ids, [decoder(shared.value)(i or b"") for i in ids.to_pylist()]]

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, text string")
