"""Exact de-duplication of whole texts by composable polynomial fingerprints.

A text is cut into chunks of ``chunk_bytes`` bytes. Each chunk is hashed on its
own as a polynomial over two primes, and the chunk hashes of a text combine by
shifting each one by the length that follows it. Huge texts are hashed by many
tasks this way, and no task holds more than a chunk of them beside its input.

Texts with equal length and fingerprint are then compared byte by byte, chunk
by chunk, with the text that stays. A text that only shares the fingerprint
falls into a class of its own digest, so a collision never merges two texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastry.llm.common import map_batches, packed_texts
from forecastry.storage import shared_root

#: Primes below 2**31 and a base for each: products of residues fit in 64 bits.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525)
CHUNK_BYTES = 1 << 20


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo prime, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, prime))
        more = min(done, n - done)
        out[done:done + more] = out[:more] * step % np.uint64(prime)
        done += more
    return out


def chunk_hash(chunk: bytes, table: np.ndarray, prime: int) -> int:
    """The polynomial of a chunk: its last byte counts once, each earlier byte one power more.

    Bytes count from 1, so leading zero bytes matter. A chunk holds at most
    2**24 bytes, which keeps the sum of residues times bytes below 2**64.
    """
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64) + np.uint64(1)
    return int(np.dot(values, table[len(chunk) - 1::-1] if len(chunk) else table[:0]) % np.uint64(prime))


def _hash_chunks(batch: pa.RecordBatch) -> list:
    """Each chunk's hashes, shifted by the bytes that follow it in its text."""
    chunks, after = batch.column("chunk").to_pylist(), batch.column("after").to_pylist()
    hashes = []
    for base, prime in zip(BASES, PRIMES):
        table = powers(base, prime, max(map(len, chunks)))
        hashes.append([chunk_hash(c, table, prime) * pow(base, n, prime) % prime for c, n in zip(chunks, after)])
    return [batch.column("doc_id"), batch.column("n_bytes"), batch.column("text_sha256"), *hashes]


def _chunks(rows: DataFrame, chunk_bytes: int) -> DataFrame:
    """One row per chunk of the binary column ``body``: its number, its bytes, and how many bytes follow it."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("body") - 1, F.lit(0)), F.lit(chunk_bytes))
    return rows.select("*", F.posexplode(starts).alias("chunk_no", "start")).select(
        *[c for c in rows.columns if c != "body"], "chunk_no",
        F.substring("body", F.col("start") + 1, F.lit(chunk_bytes)).alias("chunk"),
        F.greatest(F.octet_length("body") - F.col("start") - chunk_bytes, F.lit(0)).alias("after"))


def _bodies(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))


def fingerprints(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """doc_id, n_bytes, text_sha256 and the fingerprint (h1, h2) of every text; null counts as empty.

    Texts of more than one chunk are dealt out chunk by chunk and their
    shifted hashes added up.
    """
    rows = _bodies(documents).select("doc_id", F.octet_length("body").alias("n_bytes"),
                                     F.sha2("body", 256).alias("text_sha256"), "body")
    schema = "doc_id long, n_bytes long, text_sha256 string, h1 long, h2 long"
    small = rows.where(F.col("n_bytes") <= chunk_bytes)
    large = rows.where(F.col("n_bytes") > chunk_bytes)
    small = map_batches(small.select("doc_id", "n_bytes", "text_sha256", F.col("body").alias("chunk"),
                                     F.lit(0).alias("after")), _hash_chunks, schema)
    parts = map_batches(_chunks(large, chunk_bytes).repartition("doc_id", "chunk_no"), _hash_chunks, schema)
    combined = parts.groupBy("doc_id", "n_bytes", "text_sha256").agg(
        *[(F.sum(h) % prime).alias(h) for h, prime in zip(("h1", "h2"), PRIMES)])
    return small.union(combined)


def differing(documents: DataFrame, pairs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The doc_id of each pair (doc_id, keep_id) whose texts are not the same bytes.

    Texts travel compressed and are compared so, chunk by chunk: their
    compressed forms are equal exactly if they are.
    """
    bodies = packed_texts(documents).withColumnRenamed("packed", "body")
    ours = _chunks(bodies.join(pairs, "doc_id"), chunk_bytes).select("doc_id", "keep_id", "chunk_no", "chunk")
    theirs = _chunks(bodies.join(pairs.select(F.col("keep_id").alias("doc_id")).distinct(), "doc_id"), chunk_bytes)
    theirs = theirs.select(F.col("doc_id").alias("keep_id"), "chunk_no", F.col("chunk").alias("other"))
    return ours.join(theirs, ["keep_id", "chunk_no"]).where(F.col("chunk") != F.col("other")).select("doc_id").distinct()


def exact_duplicates(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Classes of identical texts: doc_id, keep_id, group_size, kept, text_sha256.

    ``documents`` needs a unique doc_id, and text; other columns are ignored.
    Null text equals empty text. Of equal texts the largest doc_id stays. An
    empty table gives an empty result.
    """
    # Grouped sides of joins are checkpointed: only then can Spark split a join on a very common text.
    shared_root(documents.sparkSession)
    prints = fingerprints(documents, chunk_bytes).checkpoint()
    mark = ["n_bytes", "h1", "h2"]
    repeated = prints.groupBy(*mark).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")).where("n > 1").checkpoint()
    pairs = prints.join(repeated, mark).where("doc_id != keep_id").select("doc_id", "keep_id")
    clashes = differing(documents, pairs, chunk_bytes).select("doc_id", F.lit(True).alias("clash"))
    classed = prints.join(clashes, "doc_id", "left").withColumn(
        "class", F.when(F.col("clash"), F.col("text_sha256")).otherwise(""))
    sizes = classed.groupBy(*mark, "class").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).checkpoint()
    return classed.join(sizes, [*mark, "class"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def keep_distinct(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text no document with a larger doc_id repeats, all columns unchanged."""
    dropped = exact_duplicates(documents).where("NOT kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
