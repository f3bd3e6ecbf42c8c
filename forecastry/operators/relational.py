"""Relational operators: filter, label join, de-duplication, unions, size report."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep the rows meeting ``condition``; Catalyst pushes it into the scan or database."""
    return df.where(condition)


def enrich_left(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] = ("lat", "lng"),
    columns: Sequence[str] = ("city", "state"),
) -> DataFrame:
    """Left outer equi-join adding lookup columns in front of every left column.

    Keys must be exactly equal: null never matches, and a key listed k times
    in the lookup gives k rows. Spark broadcasts the narrowed lookup if its
    size is below ``spark.sql.autoBroadcastJoinThreshold``; otherwise it
    shuffles both sides and AQE splits skewed keys.
    """
    on = list(on)
    right = lookup.select(*[F.col(c).alias(f"__key_{c}") for c in on], *columns).where(
        reduce(lambda a, b: a & b, [F.col(f"__key_{c}").isNotNull() for c in on])
    )
    cond = reduce(lambda a, b: a & b, [df[c] == right[f"__key_{c}"] for c in on])
    joined = df.join(right, cond, "left")
    return joined.select(*[right[c] for c in columns], *[df[c] for c in df.columns])


def label_places(df: DataFrame, places: DataFrame) -> DataFrame:
    """Label rows by exact (lat, lng) with city and state; see :func:`enrich_left`."""
    return enrich_left(df, places, ("lat", "lng"), ("city", "state"))


def join_places(df: DataFrame, places: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows to every place with exactly equal (lat, lng), adding ``columns`` of the place."""
    right = places.select(F.col("lat").alias("__plat"), F.col("lng").alias("__plng"), *columns).where(
        F.col("__plat").isNotNull() & F.col("__plng").isNotNull()
    )
    joined = df.join(right, (df["lat"] == right["__plat"]) & (df["lng"] == right["__plng"]), how)
    return joined.drop("__plat", "__plng")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's task slots when the input has fewer partitions.

    A few large files give a few input splits; CPU-heavy per-row work (JSON
    parsing) would then run in only that many tasks. Inputs that already have
    enough partitions are left as they are, so at scale this adds no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Whole-row (or subset) distinct; nested arrays compare in order, null equals null."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def distinct_records(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Whole-row distinct of large nested records: :func:`drop_duplicates` once equal records have met.

    Otherwise each task would gather the distinct records of its whole input
    split in memory first, though few are equal. ``tasks`` defaults to
    :func:`record_tasks`; give it where ``df`` isn't read straight from files.
    """
    return drop_duplicates(df.repartition(tasks or record_tasks(df), *df.columns))


def record_tasks(df: DataFrame) -> int:
    """Tasks among which to deal the records of ``df``, read straight from files, so that each holds a part of an input split.

    Spark deals rows out to up to 200 tasks without holding them in memory, so
    there are no more unless there are more splits.
    """
    splits = df.rdd.getNumPartitions()
    return max(splits, min(8 * splits, 200))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Append frames by column name; a column a frame lacks becomes null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Append frames by position, keeping duplicates; names come from the first frame."""
    return reduce(lambda a, b: a.union(b), dfs)


def partitions_for(n_rows: int, rows_per_partition: int) -> int:
    """Integer ceiling of rows / target, at least 1."""
    return max(1, math.ceil(n_rows / rows_per_partition))


def size_partitions(df: DataFrame, rows_per_partition: int, grow: bool = False,
                    n_rows: int | None = None) -> DataFrame:
    """Lay the frame out in ``ceil(rows / rows_per_partition)`` partitions (at least 1).

    ``coalesce`` only merges partitions and never shuffles; ``grow=True``
    repartitions when more partitions are needed. Pass ``n_rows`` when the
    count is already known to save a pass.
    """
    if n_rows is None:
        n_rows = df.count()
    n = partitions_for(n_rows, rows_per_partition)
    current = df.rdd.getNumPartitions()
    if n < current:
        return df.coalesce(n)
    if n > current and grow:
        return df.repartition(n)
    return df
