"""File sinks: gzip CSV with a header, and Parquet, with a cap on rows per file.

CSV text survives a round trip unchanged: surrounding spaces are kept (Spark
trims them by default), quotes are escaped by doubling, null is an empty field
and an empty string a quoted one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows that one task writes at most where files are small.
ROWS_PER_TASK = 100_000

#: On local disks Hadoop starts a process for each file it makes, the checksum beside each file included; that takes
#: longer than writing a small file does. Parquet pages have checksums of their own.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

CSV_OPTIONS = {
    "header": "true",
    "compression": "gzip",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    # Stands for unquoted empty fields while reading; text can't hold it, so '' and null stay apart.
    "nullValue": "\x00",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def sink_csv_gzip(df: DataFrame, path: str, partition_by: Sequence[str] = (), max_rows_per_file: int | None = None,
                  mode: str = "append") -> None:
    """Write gzip-compressed CSV files with a header row below ``path``."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, nested: bool = False) -> DataFrame:
    """Read a folder written by :func:`sink_csv_gzip` back with a declared schema; ``nested`` adds the files in its folders."""
    return spark.read.options(**CSV_READ_OPTIONS, recursiveFileLookup=nested).schema(schema).csv(path)


def sink_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), max_rows_per_file: int | None = None,
                 mode: str = "append", **options: str) -> None:
    """Write Parquet files below ``path``; ``options`` are passed to the writer."""
    writer = df.write.mode(mode).options(**options)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_parts(df: DataFrame, path: str, rows_per_part: int, mode: str = "append") -> tuple[int, int]:
    """Write Parquet files of ``rows_per_part`` rows, the last with the rest; returns the numbers of rows and of files.

    Each task writes many files, as a task for each would take far longer than
    its rows do. Rows are numbered through, so that no task but the last has a
    part of a file left over. Without rows there is one empty file.
    ``df`` must have the same partitions each time it is computed.
    """
    numbered = df.withColumn("__row", F.monotonically_increasing_id())  # partition in the upper bits, row in the lower 33
    sizes = numbered.groupBy(F.shiftright("__row", 33).alias("__from")).count().collect()
    starts, n_rows = [], 0
    for size in sorted(sizes):
        starts.append((size["__from"], n_rows - (size["__from"] << 33)))
        n_rows += size["count"]
    n_parts = max(1, math.ceil(n_rows / rows_per_part))
    tasks = min(n_parts, max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK)))
    per_task = rows_per_part * math.ceil(n_parts / tasks)
    first = F.broadcast(df.sparkSession.createDataFrame(starts, "__from long, __start long"))
    dealt = numbered.join(first, F.shiftright("__row", 33) == F.col("__from")).repartitionById(
        tasks, F.floor((F.col("__row") + F.col("__start")) / per_task).cast("int"))
    sink_parquet(dealt.select(*df.columns), path, max_rows_per_file=rows_per_part, mode=mode, **NO_CHECKSUM_FILES)
    return n_rows, n_parts


def finished(spark: SparkSession, root: str, name: str) -> int:
    """The greatest n of finished writes to ``<root>/<name>=<n>``, -1 if there are none.

    Found by listing the success marks that Spark leaves in finished folders,
    on whatever file system the path belongs to.
    """
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}=*/_SUCCESS")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in files.globStatus(marks) or ()), default=-1)
