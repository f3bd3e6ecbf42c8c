"""Aligned tokens against the definition, worked out offset by offset."""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecastry.llm import alignment
from forecastry.llm.bpe import token_bytes

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTE_BPE, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blanks of all kinds, the models' own signs, long words and repeated rows."""
    rng = random.Random(2)
    words = ["".join(rng.choices("etaoinshrdlué'", k=rng.randint(1, 12))) for _ in range(300)]
    out = [None, "", " ", "a", "  two  blanks ", "tab\tnew\n line x  y", "a▁b", "one ▁ two", "<|endoftext|> <s> <unk>",
           "日本語 のテスト 😀 ½ ﬁ", "\x00 \x1c x", "x" * 5000, "It's they'll 'quoted' 12,345.67", " ".join(rng.choices(words, k=9000))]
    return out + [" ".join(rng.choices(words, k=30)) for _ in range(40)] + ["a", "same words same words"] * 2


def expected(texts):
    """Tokens by the libraries, whole texts at once; groups and links from every single offset."""
    a, b = Tokenizer.from_file(BYTE_BPE), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    with open(BYTE_BPE, encoding="utf-8") as file:
        entries = token_bytes(json.load(file))
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, seen = [], Counter()
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        parts = [[entries[i] for i in ids[0]], [piece(i) for i in ids[1]]]
        if not text or not b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
            found.append(([], [], "", []))
            continue
        owner = [[i for i, part in enumerate(side) for _ in part] for side in parts]
        links = sorted(set(zip(*owner)))
        ends = [set(np.cumsum(list(map(len, side))).tolist()) for side in parts]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(side[i]) for i in sorted(set(own[start:end]))) for side, own in zip(ids, owner)))
            start = end
        pairs = [(ids[0][i], ids[1][j]) for i, j in links]
        seen.update(set(pairs))
        found.append((*ids, ";".join(groups), pairs))
    most = {}
    for (i, _), n in seen.items():
        most[i] = max(most.get(i, 0), n)
    return [(len(x), len(y), groups.count(";") + 1 if groups else 0, len(pairs), sum(seen[p] == most[p[0]] for p in pairs),
             sum(seen[p] for p in pairs), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for x, y, groups, pairs in found]


@pytest.mark.parametrize("pairs_at_once, kept", [(1 << 20, 2_000_000), (40, 100)])
def test_alignment_equals_definition(spark, texts, monkeypatch, pairs_at_once, kept):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    monkeypatch.setattr(alignment, "CHARACTERS_KEPT", kept)
    rows = [(i % 50, text, "x") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    got = alignment.compare_tokenizers(table, BYTE_BPE, PIECES).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    want = [(i, *row) for (i, *_), row in zip(rows, expected(texts))]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert sum(row[1] > 0 for row in want) > 45


def test_gallop_finds_the_place_of_each_key():
    rng = np.random.default_rng(4)
    for size, n in ((1, 1), (40, 7), (100_000, 90_000), (200_000, 3)):
        ends = np.sort(rng.choice(size * 3, size, replace=False))
        keys = np.sort(np.append(rng.choice(ends[-1] + 1, min(n, ends[-1] + 1), replace=False), ends[-1]))
        assert (alignment.gallop(keys, ends) == np.searchsorted(ends, keys)).all()


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.compare_tokenizers(table, BYTE_BPE, PIECES).collect() == []
