"""Newest-value-wins selection per key.

``latest_by_key`` keeps, for every key, the row whose ordering struct is the
greatest. It is one ``groupBy`` with ``max(struct(...))``: Spark aggregates
partially on the map side, so a key polled a million times sends one row per
map partition to the shuffle instead of a million, and a hot key never lands
whole in one task. Nulls order lowest inside the struct, so a null ordering
field loses ("nulls last" for the greatest value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  payload: Sequence[str], extra_aggs: Sequence[Column] = (), keep: str = "last") -> DataFrame:
    """One row per ``keys``: the payload of the row with the greatest ``order`` tuple.

    ``keep="first"`` takes the least tuple instead. Remaining ties are broken
    by the payload fields themselves, in order, so the result is deterministic
    whatever the arrival order.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordering = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
                        *[F.col(p).alias(p) for p in payload])
    pick = F.min if keep == "first" else F.max
    best = df.groupBy(*keys).agg(pick(ordering).alias("__best"), *extra_aggs)
    extras = [c for c in best.columns if c not in keys and c != "__best"]
    return best.select(*keys, *[F.col("__best")[p].alias(p) for p in payload], *extras)
