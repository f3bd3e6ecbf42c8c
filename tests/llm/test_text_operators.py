"""Operators on texts against brute-force versions, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from forecastry.llm import bpe, exact_dedup, language, mix, near_dedup, passage_dedup, queries
from forecastry.llm.shingles import shingle_set

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, label long, n long"


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: null, empty, white space, ties, near copies, repeats and one very long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    base = " ".join(rng.choices(words, k=120))
    changed = [" ".join(w if rng.random() > rate else "neu" for w in base.split()) for rate in (0.01, 0.02, 0.04, 0.1)]
    texts = [None, "", " \t\n", "one", "one", "One", "a b", "A  b\n", "x" * 900, "x" * 150, base, base, *changed,
             base[:400], base[100:420] + " end", "ab" * 300, " ".join(rng.choices(words, k=30_000)), "<|endoftext|> 😀 ½",
             "It's  they'll\n\n 12 ½ \x1c\x85 𝒳", "日本語のテスト"]
    return dict(enumerate(texts, 1))


@pytest.fixture(scope="module")
def documents(spark, odd_texts):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else f"s{i % 4}", "x", 0, 0) for i, t in odd_texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("chunk_bytes", [64, 1 << 20])
def test_exact_duplicates(documents, odd_texts, chunk_bytes):
    classes = defaultdict(list)
    for i, text in odd_texts.items():
        classes[text or ""].append(i)
    got = by_id(exact_dedup.exact_duplicates(documents, chunk_bytes))
    for text, ids in classes.items():
        for i in ids:
            assert got[i][1:] == (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
    assert len(got) == len(odd_texts)


def test_texts_that_only_share_a_fingerprint_are_told_apart(spark, documents):
    pairs = spark.createDataFrame([(4, 5), (6, 5), (17, 12), (11, 12)], "doc_id long, keep_id long")
    assert {r.doc_id for r in exact_dedup.differing(documents, pairs, 100).collect()} == {6, 17}


def test_chunk_hashes_compose():
    text, prime, base = os.urandom(5000), exact_dedup.PRIMES[0], exact_dedup.BASES[0]
    table = exact_dedup.powers(base, prime, len(text))
    whole = exact_dedup.chunk_hash(text, table, prime)
    parts = [exact_dedup.chunk_hash(text[a:a + 700], table, prime) * pow(base, max(0, 5000 - a - 700), prime)
             for a in range(0, 5000, 700)]
    assert sum(parts) % prime == whole


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(documents, odd_texts, words, percent):
    sets = {i: set(shingle_set((t or "").encode(), words).tolist()) for i, t in odd_texts.items()}
    label = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = by_id(near_dedup.similar_texts(documents, words, percent))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    # Made-up variants of one text; few of them are close enough to its centre.
    monkeypatch.setattr(near_dedup, "LISTED", 2)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(w if rng.random() > 0.03 * (i % 4) else f"v{rng.random()}" for w in base)) for i in range(60)]
    sets = {i: set(shingle_set(t.encode(), 3).tolist()) for i, t in rows}
    label = {i: i for i in sets}
    for _ in range(8):
        for i, a in sets.items():
            for j, b in sets.items():
                if 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = by_id(near_dedup.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85))
    assert {i: r.component_id for i, r in got.items()} == label


def test_pruning_keeps_similar_pairs():
    for matched, compared in ((m, n) for n, m in near_dedup.least_matches(0.85)):
        assert matched < 0.85 * compared


def test_repeated_passages_equal_brute_force(documents, odd_texts):
    size, texts = passage_dedup.PASSAGE, {i: (t or "").encode() for i, t in odd_texts.items()}
    times = Counter(t[j:j + size] for t in texts.values() for j in range(len(t) - size + 1))
    got = by_id(passage_dedup.remove_repeated_passages(documents))
    for i, text in texts.items():
        gone = np.zeros(len(text) + 1, bool)
        for j in range(len(text) - size + 1):
            if times[text[j:j + size]] > 1:
                gone[j:j + size] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert tuple(got[i])[1:] == (len(text), int(gone.sum()), spans, kept)


def test_blocks_cut_by_slices_change_nothing(documents, monkeypatch):
    whole = by_id(passage_dedup.remove_repeated_passages(documents))
    monkeypatch.setattr(passage_dedup, "SLICE", 333)
    found = [passage_dedup.blocks(np.frombuffer(b"ab" * 300, np.uint8))]
    assert sum(found[0][3]) == 600 - passage_dedup.PASSAGE + 1
    assert by_id(passage_dedup.remove_repeated_passages(documents)) == whole


def test_common_passage_in_many_surroundings_is_counted_by_spark(spark):
    # Made-up texts: one passage, each time between other words, and a shorter one that is no passage.
    common, short = "all of this stands in every text; " * 7, "almost long enough " * 10
    rows = [(i, f"{i * 7919:0>90}{common}{i * 104729:0>90}{short}{i * 31:x>40}") for i in range(1, 400)]
    result = passage_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    times = Counter(t[j:j + 200] for _, t in rows for j in range(len(t) - 199))
    got = by_id(result)
    for i, text in rows:
        gone = {k for j in range(len(text) - 199) if times[text[j:j + 200]] > 1 for k in range(j, j + 200)}
        assert got[i].kept.decode() == "".join(c for k, c in enumerate(text) if k not in gone)
    plan = result._jdf.queryExecution().executedPlan().toString()
    dealt = set(re.findall(r"hashpartitioning\((\w+)#", plan))
    assert "common" not in dealt  # Python never gets all surroundings of one piece in one task


def test_mix_comes_near_its_targets(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    plan = mix.plan_copies(docs, mix.cycling_weights(docs)).checkpoint()
    per_source = plan.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) < 0.05 * r.target and r.target <= 3 * r.source_size for r in per_source)
    assert abs(sum(r.target for r in per_source) - sum(r.source_size for r in per_source)) < 1
    assert plan.where("taken > 3 * size").isEmpty()
    assert plan.exceptAll(mix.plan_copies(docs, mix.cycling_weights(docs))).isEmpty()


def test_full_sources_share_out_their_excess(spark, documents):
    sizes = {"a": 10, "b": 100, "c": 1000, None: 5}
    weights = {"a": 5.0, "b": 1.0, "c": 1.0, None: 2.0}
    rows = [(s, n, weights[s]) for s, n in sizes.items()]
    got = {r.source: r.target for r in mix.targets(
        spark.createDataFrame(rows, "source string, source_size long, weight double"), 3.0).collect()}
    assert got == pytest.approx({"a": 30, None: 15, "b": 300, "c": 770})
    mixed = mix.mix_sources(documents, mix.cycling_weights(documents))
    assert mixed.columns == documents.columns
    copies = {r.doc_id: r.copies for r in mix.plan_copies(documents, mix.cycling_weights(documents)).collect() if r.copies}
    assert Counter(r.doc_id for r in mixed.select("doc_id").collect()) == copies


def test_language_of_held_out_texts(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = queries.language_id(spark, mid_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.97 * n


def test_code_lengths_equal_a_plain_context_walk():
    samples = {"x": b"abracadabra", "y": b"banana bandana"}
    counts = defaultdict(Counter)
    for lang, text in samples.items():
        padded = language.START + text
        for i in range(3, len(padded)):
            counts[lang][padded[i - 3:i + 1]] += 1
    grams = [(lang, int.from_bytes(g, "big"), n) for lang, c in counts.items() for g, n in c.items()]
    model = language.build(*(np.array(c) for c in zip(*grams)))

    def chance(lang: str, context: bytes, byte: bytes) -> float:
        after = Counter()
        for gram, n in counts[lang].items():
            if gram[:3].endswith(context):
                after[gram[3:]] += n
        shorter = chance(lang, context[1:], byte) if context else 1 / 256
        total = sum(after.values())
        return after[byte] / (total + len(after)) if after[byte] else shorter * (len(after) / (total + len(after)) if total else 1)

    text = b"banzabra \xff"
    padded = language.START + text
    want = [-sum(np.log2(chance(lang, padded[i - 3:i], padded[i:i + 1])) for i in range(3, len(padded)))
            for lang in model.languages]
    assert language.code_lengths(model, [b"", text])[1] == pytest.approx(want, rel=1e-4)


def test_many_copies_of_a_text_leave_the_others_of_its_language_to_learn_from(spark):
    # Made-up texts: one stands 20,000 times beside 60 others of its language.
    rows = [("xx", "zzzz")] * 20_000 + [("xx", f"abba {i}") for i in range(60)] + [("yy", f"cddc {i}") for i in range(60)]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"), texts_per_language=100)
    assert model.languages == ["xx", "yy"]
    assert language.code_lengths(model, [b"abba abba"]).argmin() == 0
    drawn = language.sample(spark.createDataFrame(rows, "lang string, text string"), 100)
    assert sorted(map(tuple, drawn.collect())) == sorted(set(rows))


def test_without_labels_texts_with_letters_are_kept(documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(unlabelled, language.fit(unlabelled))
    assert kept.columns == unlabelled.columns
    assert {i: r.lang for i, r in by_id(kept).items()} == {
        r.doc_id: None for r in documents.collect() if any(c.isalpha() for c in r.text or "")}


def test_texts_without_letters_have_no_language(documents):
    model = language.fit(documents.withColumn("lang", F.lit("en")))
    got = {i: r.lang_pred for i, r in by_id(language.identify(documents, model)).items()}
    assert {i for i, lang in got.items() if lang == "und"} == {1, 2, 3}
    assert {r.lang_pred for r in language.identify(documents, None).collect()} == {"und"}


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR is not set")
def test_bpe_equals_the_tokenizers_library(documents, odd_texts):
    reference = Tokenizer.from_file(VOCABULARY)
    got = by_id(bpe.decode_ids(bpe.encode_texts(documents, VOCABULARY), VOCABULARY))
    assert by_id(bpe.encode_texts(documents, VOCABULARY, with_text=True)) == got
    for i, text in odd_texts.items():
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].text == reference.decode(ids, skip_special_tokens=False) == (text or "")


def test_empty_tables_give_empty_results(documents):
    none = documents.limit(0)
    for result in (exact_dedup.exact_duplicates(none), near_dedup.similar_texts(none),
                   passage_dedup.remove_repeated_passages(none), mix.plan_copies(none, mix.cycling_weights(none)),
                   language.identify(none, language.fit(none))):
        assert result.isEmpty()


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR is not set")
def test_pipeline_stages_hand_on_whole_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, small_dir).checkpoint()
        assert result.columns == docs.columns
        assert result.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).isEmpty() or len(texts) == 3
        texts.append(result.count())
        docs = result
    assert texts[0] >= texts[1] >= texts[2] > 0
    assert corpus_pipeline.run(spark, small_dir).count() == texts[-1]


def test_shingles_do_not_depend_on_slices(monkeypatch):
    from forecastry.llm import shingles

    texts = [b"", b" ", b"One  two\tTHREE four five six", b" x" * 50 + b" ", b"a" * 99 + b" b c d", "é ß ü ".encode() * 9]
    whole = [shingles.shingle_set(t, 3).tolist() for t in texts]
    for size in (1, 2, 7, 30):
        monkeypatch.setattr(shingles, "SLICE", size)
        assert [shingles.shingle_set(t, 3).tolist() for t in texts] == whole
