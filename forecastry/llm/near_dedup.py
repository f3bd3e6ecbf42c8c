"""Near-duplicate texts: banded MinHash candidates, sequential Bayesian pruning, exact verification.

1. Texts with the same shingle set become one member. Each member has a MinHash
   signature whose bands are bucket keys; similar texts share a bucket.
2. Each bucket has a head, the member with the most company over all its bands.
   In a group of edited copies that is the text they were made from, so
   comparing every member with its heads links the whole group in linear work.
3. Members of one bucket that are still in different components are compared
   with each other. Small buckets list these pairs; large ones are split into
   blocks that are compared inside tasks and return only links that join.
4. A comparison looks at a batch of signature values at a time. It stops once
   the posterior chance that the similarity reaches the threshold falls below
   the allowed miss probability. What survives is checked on the full sets.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastry.llm.common import arrow_schema, map_batches, packed_texts, utf8
from forecastry.llm.shingles import shingle_set, spread
from forecastry.operators.components import connected_components
from forecastry.storage import shared_root

BANDS, BAND_ROWS = 25, 5
SIGNATURE = BANDS * BAND_ROWS
#: Signature values compared between two looks at the posterior.
BATCH = 25
MISS = 1e-9
#: Buckets of up to this many members list their pairs; larger ones are compared in blocks of about BLOCK_BYTES.
LISTED = 32
BLOCK_BYTES = 4 << 20
#: The hash functions: the i-th adds so many times the upper half of a hash to its lower half.
TIMES = np.random.default_rng(11).integers(0, 1 << 32, SIGNATURE, np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of the set under each of the hash functions, 32 bits each."""
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(low), 2048):
        np.minimum(least, (TIMES[:, None] * high[a:a + 2048] + low[a:a + 2048]).min(1), out=least)
    return least


def least_matches(threshold: float, miss: float = MISS) -> list[tuple[int, int]]:
    """After how many compared values how many must agree, for the pair to go on.

    With similarities equally likely beforehand, the chance of one of at least
    ``threshold`` after m of n matches is that of at most m hits in n + 1
    draws at that rate.
    """
    looks = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        looks.append((n, m))
    return looks


def survivors(one: np.ndarray, two: np.ndarray, looks: list[tuple[int, int]]) -> np.ndarray:
    """Which rows of two lists of signatures stay candidates, looking at one more batch of values each time."""
    alive, matches, done = np.arange(len(one)), np.zeros(len(one), np.int64), 0
    for n, needed in looks:
        matches = matches + (one[alive, done:n] == two[alive, done:n]).sum(1)
        alive, matches, done = alive[matches >= needed], matches[matches >= needed], n
    return alive


def alike(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` hundredths of their union."""
    if len(one) < len(two):
        one, two = two, one
    if 100 * len(two) < percent * len(one):
        return False
    both = int((one[np.minimum(np.searchsorted(one, two), len(one) - 1)] == two).sum())
    return 100 * both >= percent * (len(one) + len(two) - both)


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """Of every text: doc_id, n_shingles, the digest of its shingle set, its bucket keys and its signature."""
    def run(batch: pa.RecordBatch) -> list:
        sets = [shingle_set(text, words) for text in utf8(batch.column("text"))]
        signatures = np.stack([signature(s) for s in sets])
        keys = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(BAND_ROWS):
            keys = spread(keys ^ signatures[:, row::BAND_ROWS])
        return [batch.column("doc_id"), [len(s) for s in sets], [hashlib.sha256(s).digest()[:16] for s in sets],
                list(keys.view(np.int64)), [s.tobytes() for s in signatures]]

    return map_batches(documents.select("doc_id", "text"), run,
                       "doc_id long, n_shingles long, digest binary, buckets array<long>, signature binary")


def shingle_sets(packed: DataFrame, words: int) -> DataFrame:
    """The shingle set of every compressed text: id, shingles."""
    def run(batch: pa.RecordBatch) -> list:
        unpacker = zstandard.ZstdDecompressor()
        return [batch.column("doc_id"), [shingle_set(unpacker.decompress(t), words).tobytes()
                                         for t in batch.column("packed").to_pylist()]]

    # Texts with many repeats grow most when they are unpacked, so few are taken at once.
    return map_batches(packed, run, "id long, shingles binary", at_once=1 << 19)


def both_ends(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with ``column`` of either end as ``one`` and ``two``."""
    return pairs.join(values.select(F.col("id").alias("a"), F.col(column).alias("one")), "a").join(
        values.select(F.col("id").alias("b"), F.col(column).alias("two")), "b")


def verified(pairs: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar: pruned by their signatures first, then checked on their full sets."""
    looks = least_matches(percent / 100)

    def prune(batch: pa.RecordBatch) -> list:
        one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, SIGNATURE)
                    for c in ("one", "two"))
        left = pa.array(survivors(one, two, looks))
        return [batch.column("a").take(left), batch.column("b").take(left)]

    def check(batch: pa.RecordBatch) -> list:
        left = pa.array([alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                         for x, y in zip(batch.column("one").to_pylist(), batch.column("two").to_pylist())])
        return [batch.column("a").filter(left), batch.column("b").filter(left)]

    likely = map_batches(both_ends(pairs, members, "signature"), prune, "a long, b long")
    return map_batches(both_ends(likely, sets, "shingles"), check, "a long, b long")


def compare_within(percent: int):
    """A function for two blocks of a bucket: links that join components of its members.

    A pair that also shares an earlier band is left to that band's bucket.
    """
    looks = least_matches(percent / 100)
    schema = arrow_schema("a long, b long")

    def run(key: tuple, table: pa.Table) -> pa.Table:
        _, x, y = (k.as_py() for k in key)
        ids, block, band = table["id"].to_numpy(), table["block"].to_numpy(), table["band"][0].as_py()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, SIGNATURE)
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes = np.array(list(map(len, sets)))
        earlier = signatures[:, :band * BAND_ROWS].reshape(len(ids), band, BAND_ROWS)
        _, group = np.unique(table["label"].to_numpy(), return_inverse=True)
        root = list(range(len(ids)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        found = []
        for i in range(len(ids) - 1):
            others = np.arange(i + 1, len(ids))
            open_ = (group[others] != group[i]) & (100 * np.minimum(sizes[others], sizes[i])
                                                   >= percent * np.maximum(sizes[others], sizes[i]))
            if x != y:
                open_ &= block[others] != block[i]
            others = others[open_]
            near = others[survivors(np.broadcast_to(signatures[i], (len(others), SIGNATURE)), signatures[others], looks)]
            for j in near[~(earlier[near] == earlier[i]).all(2).any(1)].tolist():
                one, two = find(int(group[i])), find(int(group[j]))
                if one != two and alike(sets[i], sets[j], percent):
                    root[one] = two
                    found.append((ids[i], ids[j]))
        return pa.table([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], schema=schema)

    return run


def similar_texts(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of near-duplicate texts: doc_id, n_shingles, component_id, kept.

    Two texts are linked if their sets of ``words``-word shingles share at
    least ``percent`` hundredths of their union. ``documents`` needs a unique
    doc_id, and text; other columns are ignored. A text of fewer words is one
    shingle; texts that are null or without words link with nothing. The
    smallest doc_id of a component is its id and stays. An empty table gives
    an empty result.
    """
    # Grouped sides of joins are checkpointed: only then can Spark split a join on a very large bucket.
    shared_root(documents.sparkSession)
    sketched = sketches(documents, words).checkpoint()
    members = sketched.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"),
        F.first("signature").alias("signature")).checkpoint()
    placed = members.select("id", "n_shingles", F.posexplode("buckets").alias("band", "bucket"))
    crowds = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(
        8 * F.col("n_shingles") + 4 * SIGNATURE).alias("n_bytes")).where("n > 1").checkpoint()
    shared = placed.join(crowds, "bucket").checkpoint()
    company = shared.groupBy("id").agg(F.sum("n").alias("company")).checkpoint()
    heads = shared.join(company, "id").groupBy("bucket").agg(
        (-F.max(F.struct("company", -F.col("id")))["col2"]).alias("head")).checkpoint()
    to_heads = shared.join(heads, "bucket").where("id != head").select(
        F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b")).distinct()
    sets = shingle_sets(packed_texts(documents).join(company.select(F.col("id").alias("doc_id")), "doc_id"), words).checkpoint()
    links = verified(to_heads, members, sets, percent).checkpoint()

    labels = connected_components(links).withColumnRenamed("node", "id")
    labelled = shared.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    unsettled = labelled.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y")
    rest = labelled.join(unsettled.select("bucket"), "bucket").checkpoint()
    few = rest.where(F.col("n") <= LISTED)
    listed = few.select("bucket", F.col("id").alias("a"), F.col("label").alias("x")).join(
        few.select("bucket", F.col("id").alias("b"), F.col("label").alias("y")), "bucket") \
        .where("a < b AND x != y").select("a", "b").distinct().join(to_heads, ["a", "b"], "left_anti")
    blocks = F.ceil(F.col("n_bytes") / BLOCK_BYTES)
    many = rest.where(F.col("n") > LISTED).withColumn("block", F.pmod(F.xxhash64("id"), blocks)).select(
        "*", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")).select(
        "bucket", "band", "id", "label", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    joined = many.join(members.select("id", "signature"), "id").join(sets, "id").groupBy("bucket", "x", "y").applyInArrow(
        compare_within(percent), "a long, b long")
    more = verified(listed, members, sets, percent).union(joined)

    final = connected_components(links.union(more)).withColumnRenamed("node", "id")
    components = members.select("digest", "id").join(final, "id", "left").select(
        "digest", F.coalesce("label", "id").alias("label"))
    return sketched.select("doc_id", "n_shingles", "digest").join(components, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_dissimilar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component of near-duplicates, all columns unchanged."""
    dropped = similar_texts(documents, words, percent).where("NOT kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
