"""Benchmark passages in documents against a plain Python scan."""

from __future__ import annotations

import random
import re

import pytest

from forecastry.llm import decontaminate

LENGTH = 10
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def scan(texts, items):
    """Per document: words, the places of hit words and the items found, straight from the definition."""
    sought = [(i, words[a:a + LENGTH]) for i, text in items for words in [plain_words(text)] if words
              for a in range(max(len(words) - LENGTH, 0) + 1)]
    out = {}
    for i, text in texts:
        words, hit, found = plain_words(text), set(), set()
        for item, window in sought:
            for a in range(len(words) - len(window) + 1):
                if words[a:a + len(window)] == window:
                    hit.update(range(a, a + len(window)))
                    found.add(item)
        out[i] = words, hit, found
    return out


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up documents and items: windows at both ends, overlaps, short items, other signs and letters, nulls."""
    rng = random.Random(3)
    vocabulary = ["in", "THE", "Ünd", "x1", "été", "word", "日本", "a", "İx", "zz"]
    long = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(4)]
    items = [(1, long[0]), (2, long[0]), (3, long[1] + "."), (4, "only three words"), (5, None), (6, "-- !"), (7, "solo"),
             (10, long[2][:80])]
    between = lambda text: text.replace(" ", " -\n", 3).upper()
    texts = [None, "", " .. ", long[0], between(long[1]), "Solo", "solo, solo; only THREE_words (solo)", " ".join(long),
             "pre " + long[0][20:110] + " mid " + long[2][:70] + " ... end!", " ".join(rng.choices(vocabulary, k=3000)),
             "only three", long[3], "ünd " + long[1].lower()]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(3, long[0], "kept"), (3, "Solo", "another text")]
    return (rows, items, spark.createDataFrame(rows, "doc_id long, text string, `a.b` string").repartition(3),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("at_once", [4_000_000, 7])
def test_contamination_equals_plain_scan(tables, monkeypatch, at_once):
    monkeypatch.setattr(decontaminate, "HASHES_AT_ONCE", at_once)
    rows, items, documents, benchmark = tables
    want = sorted((i, len(words), len(hit), sorted(found)) for i, text, _ in rows
                  for words, hit, found in scan([(i, text)], items).values())
    got = sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"]))
                 for r in decontaminate.contamination(documents, benchmark, LENGTH).collect())
    assert got == want
    assert sum(n > 0 for _, _, n, _ in got) > 5


def test_cutting_leaves_the_other_words(tables):
    rows, items, documents, benchmark = tables
    got = decontaminate.cut_passages(documents, benchmark, LENGTH).collect()
    want = sorted((i, kept, [w for at, w in enumerate(words) if at not in hit]) for i, text, kept in rows
                  for words, hit, _ in scan([(i, text)], items).values())
    assert sorted((r.doc_id, r["a.b"], plain_words(r.text)) for r in got) == want
    texts = {r.doc_id: r.text for r in got if r["a.b"] == "kept"}
    assert texts[0] is None and texts[2] == " .. " and texts[3] == "" and texts[10] == "only three"
    assert texts[6] == ")"
    dropped = decontaminate.drop_contaminated(documents, benchmark, LENGTH)
    assert dropped.columns == documents.columns
    assert sorted(r.doc_id for r in dropped.collect()) == sorted(
        i for i, text, _ in rows for _, hit, _ in scan([(i, text)], items).values() if not hit)


def test_empty_tables(tables):
    _, _, documents, benchmark = tables
    assert decontaminate.contamination(documents.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in decontaminate.contamination(documents, benchmark.limit(0)).collect()} == {0}
