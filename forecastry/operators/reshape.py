"""Reshaping nested records: series extraction, flattening and unpivoting.

Data stays nested until exactly one generator per output table. Flattening to
one column per leaf is offered for users who want the wide layout, computed
by Spark from the schema and one aggregate for the array lengths, never by
collecting rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecastry.functions.time import epoch_to_iso
from forecastry.operators.columns import qcol, sanitize_name

HOURLY_ITEM_FIELDS = ["uvi", "wind_speed", "wind_gust", "humidity", "dew_point", "clouds", "pop"]
DAILY_TEMP_FIELDS = [("temp_day", "day"), ("temp_eve", "eve"), ("temp_max", "max"),
                     ("temp_min", "min"), ("temp_morn", "morn"), ("temp_night", "night")]


def series_items(series: Column, limit: int, pad: bool) -> Column:
    """The first ``limit`` items of an array; with ``pad`` always exactly ``limit``, nulls filling.

    Without ``pad`` a null or empty series yields no item.
    """
    if pad:
        return F.transform(F.sequence(F.lit(0), F.lit(limit - 1)), lambda i: F.get(series, i))
    return F.slice(series, 1, limit)


def hourly_item_columns(item: Column) -> list[Column]:
    """Output columns of one hourly item: dt as UTC text, rain from ``rain.1h`` with 0.0 for dry."""
    return [
        epoch_to_iso(item["dt"]).alias("dt"),
        *[item[f].alias(f) for f in HOURLY_ITEM_FIELDS],
        F.coalesce(item["rain"]["1h"], F.lit(0.0)).alias("rain"),
        item["temp"].alias("temp"),
    ]


def daily_item_columns(item: Column) -> list[Column]:
    """Output columns of one daily item: the temp struct spread over six columns, snow left out."""
    return [
        epoch_to_iso(item["dt"]).alias("dt"),
        *[item[f].alias(f) for f in HOURLY_ITEM_FIELDS],
        F.coalesce(item["rain"], F.lit(0.0)).alias("rain"),
        *[item["temp"][src].alias(dst) for dst, src in DAILY_TEMP_FIELDS],
        epoch_to_iso(item["sunrise"]).alias("sunrise"),
        epoch_to_iso(item["sunset"]).alias("sunset"),
    ]


def extract_hourly(df: DataFrame, hours: int = 24, pad: bool = False, keys: Sequence[str] = (
        "city", "state", "lat", "lng", "timezone"), series: str = "hourly") -> DataFrame:
    """One row per hourly item among the first ``hours`` of ``series``, with ``keys`` in front."""
    items = series_items(F.col(series), hours, pad)
    exploded = df.select(*keys, F.explode(items).alias("__item"))
    return exploded.select(*keys, *hourly_item_columns(F.col("__item")))


def extract_daily(df: DataFrame, days: int = 2, pad: bool = False, keys: Sequence[str] = (
        "city", "state", "lat", "lng", "timezone"), series: str = "daily") -> DataFrame:
    """One row per daily item among the first ``days`` of ``series``, with ``keys`` in front."""
    items = series_items(F.col(series), days, pad)
    exploded = df.select(*keys, F.explode(items).alias("__item"))
    return exploded.select(*keys, *daily_item_columns(F.col("__item")))


# ---------------------------------------------------------------------------
# Wide layout


def _array_paths(dtype: T.DataType, path: str = "") -> list[str]:
    """Dotted element paths of every array in a schema, '[]' marking array levels."""
    out: list[str] = []
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            out += _array_paths(f.dataType, f"{path}.{f.name}" if path else f.name)
    elif isinstance(dtype, T.ArrayType):
        out.append(path)
        out += _array_paths(dtype.elementType, path + "[]")
    return out


def _sizes_expr(df_col: Column, dtype: T.DataType, target: str, path: str = "") -> Column | None:
    """Greatest length of the array at ``target`` anywhere in one row (null when none)."""
    if path == target and isinstance(dtype, T.ArrayType):
        return F.size(df_col)
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            sub = f"{path}.{f.name}" if path else f.name
            if target == sub or target.startswith(sub + ".") or target.startswith(sub + "["):
                return _sizes_expr(df_col.getField(f.name) if path else qcol(f.name), f.dataType, target, sub)
        return None
    if isinstance(dtype, T.ArrayType):
        inner = path + "[]"
        per_item = F.transform(df_col, lambda x: _sizes_expr(x, dtype.elementType, target, inner))
        return F.array_max(per_item)
    return None


def array_lengths(df: DataFrame) -> dict[str, int]:
    """Greatest length of every array path over all rows, in one aggregate job."""
    paths = _array_paths(df.schema)
    if not paths:
        return {}
    aggs = [F.max(_sizes_expr(None, df.schema, p)).alias(f"l{i}") for i, p in enumerate(paths)]
    row = df.agg(*aggs).first()
    return {p: max(int(row[f"l{i}"] or 0), 0) for i, p in enumerate(paths)}


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _leaves(expr: str | None, dtype: T.DataType, name: str, path: str, lengths: dict[str, int],
            out: list[tuple[str, str]], max_columns: int | None) -> None:
    """Collect (dotted name, SQL expression) for every leaf; arrays read with ``get`` (null when short)."""
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            sub_name = f"{name}.{f.name}" if name else f.name
            sub_path = f"{path}.{f.name}" if path else f.name
            sub_expr = _sql_name(f.name) if expr is None else f"{expr}.{_sql_name(f.name)}"
            _leaves(sub_expr, f.dataType, sub_name, sub_path, lengths, out, max_columns)
    elif isinstance(dtype, T.ArrayType):
        for i in range(lengths.get(path, 0)):
            _leaves(f"get({expr}, {i})", dtype.elementType, f"{name}[{i}]", path + "[]", lengths, out, max_columns)
    else:
        out.append((name, expr))
        if max_columns is not None and len(out) > max_columns:
            raise ValueError(f"flattening would give more than {max_columns} columns")


def flatten_nested(df: DataFrame, array_lengths_by_path: dict[str, int] | None = None,
                   max_columns: int | None = None, underscore_names: bool = False) -> DataFrame:
    """One row per record and one column per leaf, named like ``a.b[0].c``.

    Array positions up to the greatest length seen (or the given lengths) get
    their own columns; a null struct or a short array gives null leaves, so
    the row count never changes and the types are kept. ``underscore_names``
    names the columns like ``a_b_0_c`` in the same projection. With
    ``max_columns``, a wider result is an error. The projection
    is handed to Spark as SQL text in one call, which keeps planning thousands
    of columns fast.
    """
    lengths = array_lengths(df) if array_lengths_by_path is None else array_lengths_by_path
    leaves: list[tuple[str, str]] = []
    _leaves(None, df.schema, "", "", lengths, leaves, max_columns)
    names = [sanitize_name(n) if underscore_names else n for n, _ in leaves]
    if len(set(names)) != len(names):
        raise ValueError("leaf names collide after renaming")
    return df.selectExpr(*[f"{e} AS {_sql_name(n)}" for n, (_, e) in zip(names, leaves)])


def indexed_length(df: DataFrame, prefix: str) -> int:
    """How many positions the columns ``<prefix>_<i>_<field>`` have: the greatest i plus one, 0 without such columns."""
    found = (re.match(rf"{re.escape(prefix)}_(\d+)_", c) for c in df.columns)
    return max((int(m[1]) + 1 for m in found if m), default=0)


def unpivot_indexed(df: DataFrame, keys: Sequence[str], prefix: str, fields: Sequence[str],
                    limit: int, index_name: str | None = None) -> DataFrame:
    """Wide to long: each group ``<prefix>_<i>_<field>`` (i < limit) becomes one row.

    A column absent from the frame becomes a null of the type the same field
    has at another position (string when it never appears).
    """
    present = set(df.columns)
    types: dict[str, T.DataType] = {}
    for f in fields:
        for i in range(limit):
            name = f"{prefix}_{i}_{f}"
            if name in present:
                types[f] = df.schema[name].dataType
                break
    structs = []
    for i in range(limit):
        members = [F.lit(i).alias("__pos")] if index_name else []
        for f in fields:
            name = f"{prefix}_{i}_{f}"
            value = qcol(name) if name in present else F.lit(None).cast(types.get(f, T.StringType()))
            members.append(value.alias(f))
        structs.append(F.struct(*members))
    out = df.select(*[qcol(k) for k in keys], F.inline(F.array(*structs)))
    if index_name:
        out = out.withColumnRenamed("__pos", index_name)
    return out
