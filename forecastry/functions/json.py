"""Reading landed JSON lines with Spark's VARIANT type.

Each line is parsed once into a binary variant in the JVM. The value is then
walked with casts to ``map<string, variant>`` so that object keys match
ignoring case, and leaves are cast to the declared type, so whole numbers
written without a decimal point (``"uvi":0``) keep their value.

A line is classified without leaving the JVM:

* ``blank``: nothing but white space and carriage returns;
* ``not_json``: the text does not begin with one complete JSON value;
* ``multiple_objects``: one complete value followed by more non-blank text;
* ``wrong_layout``: exactly one value, but not an object holding a key equal
  to ``future`` (ignoring case) whose value is an object;
* ``valid``: everything else.

The text is parsed as an array of itself and a mark: only a single value gives
exactly these two elements. Text that closes the array early loses the mark.
VARIANT takes no object with repeated keys, so lines that it refuses are read
once more by a reader that does; the last of such keys counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VARIANT_MAP = "map<string,variant>"
VARIANT_ARRAY = "array<variant>"
MARK = "#end of line#"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: Wide enough for whole numbers of 18 digits, however they are written.
NUMBER = T.DecimalType(19, 1)


def strip_line(body: Column) -> Column:
    """Remove surrounding white space, including carriage returns and tabs."""
    return F.btrim(body, F.lit(" \t\n\x0b\f\r"))


def parse_single_value(text: Column) -> Column:
    """The variant of ``text`` when it holds exactly one JSON value, else null."""
    def single(wrapped: Column) -> Column:
        first = F.try_variant_get(wrapped, "$[0]", "variant")
        third = F.try_variant_get(wrapped, "$[2]", "variant")
        return F.when((F.try_variant_get(wrapped, "$[1]", "string") == MARK) & third.isNull(), first)

    # Parse the text once, then take all three values from it.
    return F.get(F.transform(F.array(F.try_parse_json(_with_mark(text))), single), 0)


def _with_mark(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',"{MARK}"]'))


def is_single_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value, repeated keys allowed."""
    parts = F.from_json(_with_mark(text), "array<string>", STRICT)
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, 1) == MARK), F.lit(False))


def leading_object(text: Column) -> Column:
    """The object that ``text`` begins with as a map of texts, repeated keys allowed; else null."""
    return F.from_json(text, "map<string,string>", STRICT)


# A JSON object key: a string without escapes followed by a colon. A string
# value is never followed by a colon, so this never matches inside values.
# The possessive quantifiers spare the search going back over every string value.
KEY_PATTERN = r'"([^"\\]*+)"\s*+:'


def field_names(dtype: T.DataType) -> set[str]:
    """Every struct field name anywhere in a type."""
    if isinstance(dtype, T.StructType):
        out = set()
        for f in dtype.fields:
            out |= {f.name} | field_names(f.dataType)
        return out
    if isinstance(dtype, T.ArrayType):
        return field_names(dtype.elementType)
    return set()


def has_miscased_key(text: Column, dtype: T.DataType) -> Column:
    """True when some key of the JSON text equals a declared field name only when case is ignored."""
    names = sorted(field_names(dtype))
    canonical = F.create_map(*[x for n in names for x in (F.lit(n.lower()), F.lit(n))])
    keys = F.array_distinct(F.regexp_extract_all(text, F.lit(KEY_PATTERN), 1))  # most occur in every item of a series
    return F.exists(keys, lambda k: F.coalesce(F.try_element_at(canonical, F.lower(k)) != k, F.lit(False)))


def json_to(text: Column, single: Column, dtype: T.StructType) -> Column:
    """Typed record of a JSON object, keys matching ignoring case.

    Lines whose keys all have their declared spelling take Spark's direct
    typed JSON reader; only the rare line with other key case goes through
    the variant walk of :func:`variant_to`. Integer fields are read as
    decimals first, so ``80.0`` counts as 80.
    """
    return F.when(has_miscased_key(text, dtype) & single.isNotNull(), variant_to(single, dtype)).otherwise(
        F.from_json(text, with_decimals(dtype)).cast(dtype))


def with_decimals(dtype: T.DataType) -> T.DataType:
    """The type with decimals in place of 64-bit integers."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, with_decimals(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(with_decimals(dtype.elementType))
    return NUMBER if isinstance(dtype, T.LongType) else dtype


def ci_get(obj: Column, key: str) -> Column:
    """Value of ``key`` in a ``map<string, variant>``, matching the key ignoring case."""
    wanted = key.lower()
    hits = F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == F.lit(wanted))
    return F.get(hits, 0)["value"]


def as_object(v: Column) -> Column:
    """A variant as ``map<string, variant>``; null unless it is a JSON object."""
    return v.try_cast(VARIANT_MAP)


def variant_to(v: Column, dtype: T.DataType) -> Column:
    """Convert a variant to ``dtype``, matching struct fields ignoring case.

    Absent keys and values of the wrong kind give null.
    """
    if isinstance(dtype, T.StructType):
        obj = as_object(v)

        def build(m: Column) -> Column:
            return F.struct(*[variant_to(ci_get(m, f.name), f.dataType).alias(f.name) for f in dtype.fields])

        # Materialise the map once, then read every field from it.
        return F.when(obj.isNotNull(), F.get(F.transform(F.array(obj), build), 0))
    if isinstance(dtype, T.ArrayType):
        items = v.try_cast(VARIANT_ARRAY)
        return F.transform(items, lambda x: variant_to(x, dtype.elementType))
    return v.try_cast(dtype)


def is_whole_number(v: Column) -> Column:
    """True when a variant number was written without fraction or exponent."""
    return F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def is_number(v: Column) -> Column:
    """True when a variant holds a JSON number."""
    kind = F.schema_of_variant(v)
    return kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL(")
