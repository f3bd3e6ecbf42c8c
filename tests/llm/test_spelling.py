"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from forecastry.llm import spelling


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced code point tells two words apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(occurrences, least_letters, least_n, times):
    n = {w: k for w, k in Counter(w for w in occurrences if w is not None).items() if len(w) >= least_letters and k >= least_n}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    out = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n[w], len(near[w]), form[w] and n[form[w]]))
    return sorted(out)


@pytest.fixture(scope="module")
def occurrences():
    """Made-up words over few letters, so that many are near each other, with runs of one letter and long ones."""
    rng = random.Random(8)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 10))) for _ in range(500)}
    words |= {"a" * k for k in range(1, 40)} | {"x" * 300 + "abc", "x" * 300 + "abd", "x" * 301 + "abc", "ÿ×÷àáâã", "ÿ×÷àáâ"}
    out = [w for w in sorted(words) for _ in range(rng.choice([1, 2, 2, 3, 20, 25, 300]))]
    out += ["qqqqqqq"] * 2 + ["qqqqqqqr"] * 25 + ["qqqqqqqrs"] * 300 + [None, ""]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("least_letters, least_n, times, rows", [(7, 2, 10, 150_000), (2, 1, 2, 400)])
def test_variants_equal_comparison_of_all_pairs(spark, occurrences, monkeypatch, least_letters, least_n, times, rows):
    monkeypatch.setattr(spelling, "ROWS_AT_ONCE", rows)
    monkeypatch.setattr(spelling, "STATES_AT_ONCE", rows)
    table = spark.createDataFrame([(w, 1) for w in occurrences], "word string, `n` long")
    got = spelling.group_variants(table, least_letters, least_n, times)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = expected(occurrences, least_letters, least_n, times)
    assert sorted(map(tuple, got.collect())) == want
    assert sum(root != (form or word) for word, form, root, *_ in want) > 0  # some chains are longer than one link


def test_words_of_texts(spark):
    texts = [(1, "Éa-B1c\nDon't ÀÿĀx"), (2, None), (3, ""), (1, "Z")]
    got = spelling.words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(
        (i, w) for i, w in [(1, "Éa"), (1, "b"), (1, "c"), (1, "don"), (1, "t"), (1, "Àÿ"), (1, "x"), (1, "z")])


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).collect() == []
