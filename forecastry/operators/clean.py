"""Cleaning operators on flat frames: epoch columns to UTC text, missing values, merges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from forecastry.functions import time as tf
from forecastry.functions.selectors import EPOCH_COLUMNS, RAIN_COLUMNS, Selector, as_selector
from forecastry.operators.columns import qcol

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def epoch_to_iso(df: DataFrame, selector: Selector | str | Iterable[str] = EPOCH_COLUMNS) -> DataFrame:
    """Rewrite the chosen numeric columns from epoch seconds to UTC ISO text.

    The default selector takes names ending in ``dt``, ``rise`` or ``set``.
    The session time zone is neither read nor changed.
    """
    sel = as_selector(selector)
    names = [f.name for f in df.schema.fields if sel(f.name) and isinstance(f.dataType, _NUMERIC)]
    if not names:
        return df
    return df.withColumns({n: tf.epoch_to_iso(qcol(n)) for n in names})


def fill_missing(df: DataFrame, selector: Selector | str | Iterable[str] = RAIN_COLUMNS,
                 value: float = 0.0) -> DataFrame:
    """Replace null with ``value`` in the chosen numeric columns (default: names containing ``_rain``)."""
    sel = as_selector(selector)
    names = [f.name for f in df.schema.fields if sel(f.name) and isinstance(f.dataType, _NUMERIC)]
    if not names:
        return df
    return df.na.fill(value, subset=names)
