"""Mixing sources to target weights by repeating documents.

Words are summed per source and shared out by weight. A source whose share is
``r`` times its size has each of its documents emitted floor(r) times, plus
once more with a probability equal to the fraction of ``r``. That one draw is
a hash of a seed and the doc_id, so runs agree. Several seeds are tried in the
same pass and each source uses the one that brings it nearest to its target,
which keeps sources with few or very unequal documents close to it too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecastry.llm.common import WORD
from forecastry.storage import shared_root

SEEDS = 32


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """A weight for each source, taken in turn from ``weights`` in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    options = F.array(*[F.lit(float(w)) for w in weights])
    return documents.select("source").distinct().select("source", options[place % len(weights)].alias("weight"))


def targets(sizes: DataFrame, most: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight): shares of all words by weight.

    No target exceeds ``most`` times its source's size; what a full source
    can't take is shared among the others by weight. Sources fill up in the
    order of size per weight, so running sums over one row per source find the
    level at which the rest share.
    """
    room = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(room).over(before), F.lit(0.0))) / (
        F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    found = sizes.withColumn("level", level).withColumn("full", room <= F.col("level") * F.col("weight"))
    shared = F.min(F.when(~F.col("full"), F.struct(room / F.col("weight"), "level"))).over(Window.partitionBy())
    return found.withColumn("shared", shared["level"]).select(
        "source", "source_size", F.when(F.col("full"), room).otherwise(F.col("shared") * F.col("weight")).alias("target"))


def rates(documents: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """How often the documents of each source are taken: one row per source of both tables.

    ``weights`` has a positive ``weight`` per source; null is a source of its
    own. Each document is taken ``whole`` times, and once more if the draw of
    ``seed`` falls into ``part``.
    """
    shared_root(documents.sparkSession)
    sized = documents.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    aimed = targets(per_source.join(weights, per_source.source.eqNullSafe(weights.source)).select(
        per_source.source, "source_size", "weight"), most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    aimed = aimed.withColumn("whole", F.floor(rate + 1e-12)).select(
        F.col("source").alias("from_source"), "source_size", "target", "whole",
        F.greatest(rate - F.col("whole"), F.lit(0.0)).alias("part")).checkpoint()
    tried = sized.join(aimed, F.col("source").eqNullSafe(F.col("from_source"))).groupBy("source").agg(*[
        F.abs(F.sum(F.col("size") * copies(F.lit(seed))) - F.first("target")).alias(f"off{seed}") for seed in range(SEEDS)])
    best = F.array_min(F.array(*[F.struct(F.col(f"off{seed}").alias("off"), F.lit(seed).alias("seed")) for seed in range(SEEDS)]))["seed"]
    return aimed.join(tried.select("source", best.alias("seed")), F.col("source").eqNullSafe(F.col("from_source"))) \
        .drop("source").checkpoint()


def copies(seed: Column, prefix: str = "") -> Column:
    """How often a document is taken, from its doc_id and the columns of ``rates``, which may have a prefix."""
    drawn = F.pmod(F.xxhash64(seed, "doc_id"), F.lit(1 << 32)) < F.col(f"{prefix}part") * float(1 << 32)
    return F.col(f"{prefix}whole") + F.coalesce(drawn, F.lit(False)).cast("long")


def plan_copies(documents: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """How often each document is taken: doc_id, size, source_size, target, copies, taken.

    ``documents`` needs doc_id, text and source; other columns are ignored, and
    documents of a source without a weight are left out. No source gets more
    than ``most`` times its size. Null and empty texts have size 0. An empty
    table gives an empty result.
    """
    return documents.select("doc_id", "source", word_count("text").alias("size")).join(
        rates(documents, weights, most), F.col("source").eqNullSafe(F.col("from_source"))).select(
        "doc_id", "size", "source_size", "target", copies(F.col("seed")).alias("copies")).withColumn(
        "taken", F.col("size") * F.col("copies"))


def mix_sources(documents: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """The mixed corpus: every document as often as planned, all columns unchanged.

    Only the table of rates, a row per source, is joined to the texts.
    """
    planned = rates(documents, weights, most)
    planned = planned.select(*[F.col(c).alias(f"mix {c}") for c in planned.columns])
    times = copies(F.col("mix seed"), "mix ")
    return documents.join(planned, F.col("source").eqNullSafe(F.col("mix from_source"))).where(times > 0).select(
        *documents.columns, F.explode(F.sequence(F.lit(1), times)).alias("mix copy")).select(*documents.columns)
