"""A keyed Parquet table merged in versions: newest-wins upserts that are safe to re-run.

Each merge reads the current version, unions the new rows, keeps one row per
key by a resolution order (``max(struct(order..., payload...))``, the same
rule as :func:`forecastry.operators.latest.latest_by_key`) and writes the
result as the next version folder ``version=<n>``. Readers take the greatest
finished version; what a merge that died half-way has left is ignored and
overwritten by the next one, so the table stays consistent after a lost
executor or driver. Because the resolution is a
maximum, merging the same rows again, or merging loads in any order, gives
the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forecastry.operators.latest import latest_by_key
from forecastry.sinks.files import finished


class KeyedTable:
    """One row per ``keys``; on conflict the row with the greatest ``order`` tuple wins.

    ``keep="first"`` keeps the least tuple instead (first arrival wins).
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], order: Sequence[str], schema: str,
                 keep: str = "last"):
        self.spark = spark
        self.keep = keep
        self.root = root
        self.keys = list(keys)
        self.order = list(order)
        self.schema = schema
        self.columns = T.StructType.fromDDL(schema).fieldNames()
        self.payload = [c for c in self.columns if c not in self.keys]

    def current_version(self) -> int:
        """The greatest finished version number, 0 when the table is empty."""
        return max(finished(self.spark, self.root, "version"), 0)

    def read(self) -> DataFrame:
        """The table as of its latest version."""
        version = self.current_version()
        if version == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/version={version}")

    def merge(self, rows: DataFrame) -> int:
        """Upsert ``rows`` (with all table columns); returns the version written.

        Merging the same rows again changes nothing, so a stream may replay a
        batch or start over with a new checkpoint.
        """
        target = self.current_version() + 1
        union = self.read().unionByName(rows.select(*self.columns))
        merged = latest_by_key(union, self.keys, self.order, self.payload, keep=self.keep)
        merged.write.mode("overwrite").parquet(f"{self.root}/version={target}")
        return target
