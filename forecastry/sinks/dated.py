"""A keyed Parquet table divided by date, of which a merge rewrites only the dates it touches.

Each date is a folder ``<date column>=<value>``. A merge reads the stored rows
of the dates that the new rows have, keeps one row per key and overwrites these
folders with Spark's dynamic partition overwrite; all other files stay as they
are. The rule for conflicts is a maximum, so merging rows again, or in another
order, gives the same table, and a merge that ended early is mended by running
it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecastry.operators.latest import latest_by_key

#: Rows that a stored file holds at most. A date with more gets several files.
ROWS_PER_FILE = 2_000_000


def write_dates(df: DataFrame, path: str, date: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the folders of the dates in ``df``, with as few files per date as ``rows_per_file`` allows.

    The rows are dealt out by date and, for dates with more rows than a file
    takes, by a number within the date. So a large date is written by several
    tasks and a small one by a single one.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = df.groupBy(F.col(date).alias("__date")).agg(F.ceil(F.count("*") / rows_per_file).alias("__files"))
    dealt = df.join(sizes, F.col(date).eqNullSafe(F.col("__date")))
    part = F.pmod(F.xxhash64(*[c for c in df.columns if c != date]), F.col("__files")).alias("__part")
    dealt.select(*df.columns, part).repartition(date, "__part").drop("__part").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy(date).parquet(path)
    df.unpersist()


class DatedTable:
    """One row per ``keys``, the column ``date`` among them; the greatest ``order`` tuple wins. Dates may be null."""

    def __init__(self, spark: SparkSession, path: str, date: str, keys: Sequence[str], order: Sequence[str], schema: str):
        self.spark, self.path, self.date, self.schema = spark, path, date, schema
        self.keys, self.order = list(keys), list(order)
        self.columns = T.StructType.fromDDL(schema).fieldNames()

    def read(self) -> DataFrame:
        """All rows."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)

    def read_dates(self, dates: DataFrame) -> DataFrame:
        """The rows of the dates in ``dates``; Spark opens only their folders."""
        wanted = [r[0] for r in dates.select(self.date).distinct().collect()]  # as many as a load has dates
        undated = F.col(self.date).isNull() & F.lit(None in wanted)
        return self.read().where(F.col(self.date).isin([d for d in wanted if d is not None]) | undated)

    def merge(self, rows: DataFrame) -> DataFrame:
        """Merge ``rows`` (with all table columns); returns the dates rewritten, as a table with that one column."""
        rows = rows.select(*self.columns)
        dates = rows.select(self.date).distinct().checkpoint()
        payload = [c for c in self.columns if c not in self.keys]
        merged = latest_by_key(self.read_dates(dates).unionByName(rows), self.keys, self.order, payload)
        write_dates(merged.select(*self.columns), self.path, self.date)
        return dates
