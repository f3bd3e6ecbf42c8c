"""Passages of benchmark items in training documents: found, reported and cut out.

An item's windows are its runs of ten words. Their hashes form a set that every
task holds; each run of words of a document is looked up in it as the texts are
scanned, and only hits leave the scan. They are then compared word by word with
the windows themselves. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What separates words: ASCII signs other than letters and digits.
SIGNS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
BETWEEN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
#: Window hashes that are broadcast at once (about 100 MB). Larger sets are looked up part by part.
HASHES_AT_ONCE = 4_000_000


def words(text: Column | str) -> Column:
    """The words of a text, A-Z in lower case; null has none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, ascii_uppercase + SIGNS, ascii_lowercase + " " * len(SIGNS)), " "), "")


def windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Every different window with the items that hold it: window, hash, items.

    An item of fewer than ``length`` words is one window, an item without words none.
    """
    items = benchmark.select("item_id", words("text").alias("words")).where(F.size("words") > 0)
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))))
    return items.select("item_id", "words", first.alias("first")).groupBy(
        F.slice("words", F.col("first"), F.lit(length)).alias("window")).agg(F.collect_set("item_id").alias("items")).select(
        "window", F.xxhash64("window").alias("hash"), "items")


def scan(documents: DataFrame, known: DataFrame, length: int) -> DataFrame:
    """The places where a window's hash occurs: doc_id, mark, n_words, first, window.

    Each document also gives one row for itself, with ``first`` 0 and no window.
    ``mark`` is a hash of the text, so that different texts under one doc_id stay
    apart. Texts are read once for each part of the hashes that fits a broadcast.
    """
    lengths = sorted({length} | {r[0] for r in known.select(F.size("window")).distinct().collect()})  # 1 to ``length``
    hashes = known.select("hash").distinct()
    parts = -(-hashes.count() // HASHES_AT_ONCE) or 1
    texts = documents.select("doc_id", F.xxhash64("text").alias("mark"), words("text").alias("words"))
    starts = texts.select("*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("first"))
    starts = starts.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("length")) if lengths[1:] else starts.select(
        "*", F.lit(length).alias("length"))
    window = F.slice("words", F.greatest("first", F.lit(1)), F.col("length"))
    inside = F.col("first").between(1, F.size("words") - F.col("length") + 1)
    hashed = starts.select("*", F.when(inside, F.xxhash64(window)).alias("seen"))
    found = [hashed.join(F.broadcast(hashes.where(F.pmod("hash", F.lit(parts)) == part)), F.col("seen") == F.col("hash"), "left")
             .where(F.col("hash").isNotNull() | (F.lit(part == 0) & (F.col("first") == 0) & (F.col("length") == length)))
             for part in range(parts)]
    return reduce(DataFrame.unionAll, found).select(
        "doc_id", "mark", F.size("words").alias("n_words"), "first", F.when(F.col("first") > 0, window).alias("window")).checkpoint()


def stretches(scanned: DataFrame, known: DataFrame) -> DataFrame:
    """The stretches of each document that windows cover: doc_id, mark, first, end, items.

    Words ``first`` (from 1) up to but without ``end`` are covered; stretches
    that touch or overlap are one. ``items`` lists the items whose windows occur
    there. Windows are compared word by word.
    """
    found = scanned.where("first > 0").join(known, "window").select(
        "doc_id", "mark", "first", (F.col("first") + F.size("window")).alias("end"), "items")
    document = Window.partitionBy("doc_id", "mark").orderBy("first")
    reached = F.max("end").over(document.rowsBetween(Window.unboundedPreceding, -1))
    apart = found.select("*", F.coalesce(F.col("first") > reached, F.lit(True)).cast("long").alias("new"))
    return apart.select("*", F.sum("new").over(document).alias("stretch")).groupBy("doc_id", "mark", "stretch").agg(
        F.min("first").alias("first"), F.max("end").alias("end"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")).drop("stretch")


def join_texts(documents: DataFrame, per_text: DataFrame) -> DataFrame:
    """``documents`` (doc_id, mark and more) with the further columns of ``per_text``, null where it has no row."""
    found = per_text.withColumnsRenamed({"doc_id": "found in", "mark": "found mark"})
    same = F.col("doc_id").eqNullSafe(F.col("found in")) & (F.col("mark") == F.col("found mark"))
    return documents.join(found, same, "left").drop("found in", "found mark")


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """How much of each document stands in the benchmark: doc_id, n_words, n_hit, items.

    ``n_hit`` counts the words inside occurrences of windows (see ``windows``)
    and ``items`` lists the items that these belong to, empty if none. Null and
    empty texts have no words; items without words are never found. Repeated
    rows are each reported, other columns are ignored, and an empty benchmark
    gives zeros.
    """
    known = windows(benchmark, length).checkpoint()
    scanned = scan(documents, known, length)
    found = stretches(scanned, known).groupBy("doc_id", "mark").agg(
        F.sum(F.col("end") - F.col("first")).alias("hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    return join_texts(scanned.where("first = 0").select("doc_id", "mark", "n_words"), found).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast(f"array<{dict(benchmark.dtypes)['item_id']}>")).alias("items"))


def with_stretches(documents: DataFrame, benchmark: DataFrame, length: int) -> DataFrame:
    """``documents`` with ``mark`` and ``cuts``, the sorted stretches of each text, null where there are none."""
    known = windows(benchmark, length).checkpoint()
    cuts = stretches(scan(documents, known, length), known).groupBy("doc_id", "mark").agg(
        F.array_sort(F.collect_list(F.struct("first", "end"))).alias("cuts"))
    return join_texts(documents.select("*", F.xxhash64("text").alias("mark")), cuts)


def cut_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """All documents and columns, the covered words taken out of ``text`` with the signs before each.

    Texts without a hit are unchanged, null included. No column may be called ``mark`` or ``cuts``.
    """
    pieces = F.split("text", f"(?<=[^{BETWEEN}])(?=[{BETWEEN}])")  # each a word with the signs before it, then closing signs
    edges = F.concat(F.array(F.struct(F.lit(1).alias("first"), F.lit(1).alias("end"))), "cuts")
    kept = F.transform(edges, lambda cut, i: F.array_join(F.slice(
        pieces, cut["end"], F.coalesce(F.get("cuts", i)["first"], F.size(pieces) + 1) - cut["end"]), ""))
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return with_stretches(documents, benchmark, length).select(
        *[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The documents in which no window of the benchmark occurs, all columns unchanged.

    No column may be called ``mark`` or ``cuts``.
    """
    return with_stretches(documents, benchmark, length).where("cuts IS NULL").drop("mark", "cuts")
