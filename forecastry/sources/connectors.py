"""Sources: JSON files, object-store prefixes, a document store and a relational database.

All of them are Spark's own readers; credentials and locations always come
from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecastry import schemas


def scan_json(spark: SparkSession, path: str | list[str], schema: str | None = schemas.SNAPSHOT_DDL,
              multiline: bool = False) -> DataFrame:
    """Every JSON file at or below the given paths (any Hadoop URI), one object per line.

    With a declared schema the read fails fast on malformed lines instead of
    silently nulling them; ``schema=None`` infers it. Folder names like
    ``date=2026-03-01`` add no column.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.json(path)


def scan_document_store(spark: SparkSession, fmt: str, **options: str) -> DataFrame:
    """A whole collection of a document store as a table.

    ``fmt`` is the connector's format name (for example ``mongodb`` with its
    connection and collection options), or a file format such as ``parquet``
    or ``json`` for an exported collection with a ``path`` option. A document
    id column ``_id`` is dropped.
    """
    df = spark.read.format(fmt).options(**options).load()
    return df.drop("_id") if "_id" in df.columns else df


def read_places_source(spark: SparkSession, source: str | DataFrame, fmt: str = "parquet",
                       **options: str) -> DataFrame:
    """The place lookup from a DataFrame, or a collection export at ``source``."""
    if isinstance(source, DataFrame):
        return source
    return scan_document_store(spark, fmt, path=source, **options).selectExpr(
        "CAST(id AS BIGINT) AS id", "CAST(lat AS DOUBLE) AS lat", "CAST(lng AS DOUBLE) AS lng",
        "CAST(city AS STRING) AS city", "CAST(state AS STRING) AS state")


def scan_jdbc_query(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 1,
                    **options: str) -> DataFrame:
    """Run ``query`` inside the database and return its result.

    The query is sent as a derived table, so its filters run in the database;
    filters added afterwards with ``where`` are pushed into the generated SQL
    too. A numeric ``partition_column`` with bounds splits the read into
    ``num_partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS q").options(**options)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    return reader.load()
