"""Projection operators: mapping, selecting, renaming and merging columns.

Every operator is one ``select`` (a single projection for Catalyst), keeps
the input order where it makes sense and never touches the data path outside
the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecastry.functions.selectors import Selector, as_selector


def quote(name: str) -> str:
    """Backtick-quote a column name so dots, brackets and digits are literal."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    return F.col(quote(name))


def _field_path(df_schema: T.StructType, dotted: str) -> tuple[Column, T.DataType] | None:
    """Resolve a dotted path ignoring case; (column, type) or None when absent."""
    parts = dotted.split(".")
    dtype: T.DataType = df_schema
    col: Column | None = None
    for part in parts:
        if not isinstance(dtype, T.StructType):
            return None
        match = next((f for f in dtype.fields if f.name.lower() == part.lower()), None)
        if match is None:
            return None
        col = qcol(match.name) if col is None else col.getField(match.name)
        dtype = match.dataType
    return col, dtype


def apply_mapping(df: DataFrame, mapping: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Keep, type and rename dotted paths; unlisted fields are dropped.

    Each entry is ``(source_path, source_type, target_path, target_type)``.
    Source paths match ignoring case. Target paths are regrouped into nested
    structs, so ``future.hourlyFuture -> forecast.hourly`` moves a series into
    another block. A bare ``array`` or ``struct`` target type means no cast.
    An absent source gives a typed null.
    """
    tree: dict = {}
    for src, _src_type, dst, dst_type in mapping:
        resolved = _field_path(df.schema, src)
        if resolved is None:
            value = F.lit(None).cast({"array": "array<string>", "struct": "string"}.get(dst_type, dst_type))
        else:
            col, _ = resolved
            value = col if dst_type in ("array", "struct") else col.cast(dst_type)
        node = tree
        *parents, leaf = dst.split(".")
        for p in parents:
            node = node.setdefault(p, {})
        node[leaf] = value

    def build(node: dict) -> list[Column]:
        out = []
        for name, value in node.items():
            out.append((F.struct(*build(value)) if isinstance(value, dict) else value).alias(name))
        return out

    return df.select(*build(tree))


def select_by_pattern(df: DataFrame, selector: Selector | str | Iterable[str]) -> DataFrame:
    """Keep the columns whose names match the selector, in input order."""
    names = as_selector(selector).pick(df.columns)
    return df.select(*[qcol(n) for n in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str], order: Sequence[str] | None = None) -> DataFrame:
    """Rename from a mapping, ignoring absent names, then optionally project in a fixed order."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    cols = [qcol(c).alias(present.get(c, c)) for c in df.columns]
    out = df.select(*cols)
    if order is not None:
        out = out.select(*[qcol(c) for c in order])
    return out


def sanitize_name(name: str) -> str:
    """``a.b[0].c`` becomes ``a_b_0_c``: dots and ``[`` become ``_``, ``]`` is removed."""
    return name.replace(".", "_").replace("[", "_").replace("]", "")


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`sanitize_name`; raise when two names collide."""
    new = [sanitize_name(c) for c in df.columns]
    if len(set(new)) != len(new):
        dupes = sorted({n for n in new if new.count(n) > 1})
        raise ValueError(f"column names collide after sanitising: {dupes[:10]}")
    return df.select(*[qcol(c).alias(n) for c, n in zip(df.columns, new)])


def _strip_suffix(name: str, suffix: str) -> str:
    return name[: -len(suffix)] if name.endswith(suffix) else name


def resolve_choice(df: DataFrame, keep_int: bool = True) -> DataFrame:
    """Merge the halves of an int-or-double choice: ``x_int`` and ``x_double`` become ``x``.

    With ``keep_int=True`` the value is ``coalesce(x_double, double(x_int))`` so
    whole-number readings are kept; ``keep_int=False`` drops all ``x_int``.
    Only the trailing suffix is removed. It is an error if ``x`` exists already.
    """
    cols = df.columns
    doubles = {c[: -len("_double")]: c for c in cols if c.endswith("_double")}
    ints = {c[: -len("_int")]: c for c in cols if c.endswith("_int")}
    out: list[Column] = []
    emitted: set[str] = set()
    if clash := sorted({*doubles, *ints}.intersection(cols)):
        raise ValueError(f"columns exist beside their int or double half: {clash[:10]}")
    for c in cols:
        if c.endswith("_double") and c[: -len("_double")] in doubles:
            base = c[: -len("_double")]
            if base in emitted:
                continue
            value = qcol(c)
            if keep_int and base in ints:
                value = F.coalesce(value, qcol(ints[base]).cast("double"))
            out.append(value.alias(base))
            emitted.add(base)
        elif c.endswith("_int") and c[: -len("_int")] in ints:
            base = c[: -len("_int")]
            if base in doubles or base in emitted or not keep_int:
                continue
            out.append(qcol(c).cast("double").alias(base))
            emitted.add(base)
        else:
            out.append(qcol(c))
    return df.select(*out)


def strip_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Rename ``*<suffix>`` to the bare name; merge with an existing bare column.

    When both ``x`` and ``x<suffix>`` exist they become one ``x`` holding the
    first non-null value, suffixed first.
    """
    cols = df.columns
    groups: dict[str, list[str]] = {}
    for c in cols:
        groups.setdefault(_strip_suffix(c, suffix), []).append(c)
    out: list[Column] = []
    emitted: set[str] = set()
    for c in cols:
        base = _strip_suffix(c, suffix)
        if base in emitted:
            continue
        members = sorted(groups[base], key=lambda n: not n.endswith(suffix))
        value = qcol(members[0]) if len(members) == 1 else F.coalesce(*[qcol(m) for m in members])
        out.append(value.alias(base))
        emitted.add(base)
    return df.select(*out)


def coalesce_columns(df: DataFrame, selector: Selector | str | Iterable[str], into: str) -> DataFrame:
    """Replace the chosen columns with their first non-null value, in frame order.

    The merged column takes the place of the first chosen column. Values are
    compared as strings when the chosen columns have different types.
    """
    chosen = as_selector(selector).pick(df.columns)
    if not chosen:
        return df
    types = {df.schema[c].dataType for c in chosen}
    parts = [qcol(c) if len(types) == 1 else qcol(c).cast("string") for c in chosen]
    merged = F.coalesce(*parts).alias(into)
    out: list[Column] = []
    for c in df.columns:
        if c == chosen[0]:
            out.append(merged)
        elif c not in chosen:
            out.append(qcol(c))
    return df.select(*out)

