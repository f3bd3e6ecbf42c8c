"""Text normalisation of condition descriptions.

Spark has no built-in Unicode NFC normalisation, so it is a small vectorised
pandas UDF. Callers aggregate by the raw text first (in the JVM, with partial
aggregation) and normalise only the distinct raw forms, so Python sees a tiny
fraction of the rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with each task, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_text(s: str | None) -> str | None:
    """NFC, trimmed, inner white-space runs collapsed to one space, lower case."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@F.pandas_udf(T.StringType())
def _normalize_series(text: pd.Series) -> pd.Series:
    return text.map(lambda s: normalize_text(s) if isinstance(s, str) else None)


def normalize_description(text: Column) -> Column:
    """Column form of :func:`normalize_text` (Unicode white space, NFC, lower case)."""
    return _normalize_series(text)


def normalize_name(text: Column) -> Column:
    """Trimmed of Unicode white space and lower-cased, for comparing place names."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
