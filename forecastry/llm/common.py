"""Shared pieces of the training-data operators: tables, sized partitions, Arrow row mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecastry.storage import shared_root

#: White space that separates words, as a Java and Python pattern of what a word is made of.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of input that a function on Arrow batches gets at once; a longer row comes alone.
AT_ONCE = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``data_dir``, all rows."""
    shared_root(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """The Arrow form of a schema, which may be given in Spark's DDL."""
    return to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Sequence | None], schema: str | StructType,
                at_once: int = AT_ONCE) -> DataFrame:
    """Apply ``function`` to the rows of ``df`` inside Spark's tasks, in Arrow batches of about ``at_once`` bytes.

    Batches are never empty. The function returns the columns of ``schema`` in order, each an Arrow array, a NumPy
    array or a list, or None for no rows. Spark itself would fill a batch by its number of rows, however long they
    are, so this sets the session's limit on the bytes of a batch.
    """
    arrow = arrow_schema(schema)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(AT_ONCE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * at_once // max(batch.nbytes, at_once))
            for start in range(0, batch.num_rows, rows):
                columns = function(batch.slice(start, rows))
                if columns is not None:
                    yield pa.RecordBatch.from_arrays(
                        [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
                         for c, f in zip(columns, arrow)], schema=arrow)

    return df.mapInArrow(run, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null gives empty bytes."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def packed_texts(documents: DataFrame) -> DataFrame:
    """doc_id and the text's bytes, compressed for the way through a shuffle."""
    def run(batch: pa.RecordBatch) -> list:
        packer = zstandard.ZstdCompressor(1)
        return [batch.column("doc_id"), [packer.compress(text) for text in utf8(batch.column("text"))]]

    return map_batches(documents.select("doc_id", "text"), run, "doc_id long, packed binary")
