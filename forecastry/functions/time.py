"""Time helpers that never depend on the session time zone.

Epochs are written as UTC text with plain integer arithmetic, so a session set
to New York (or any zone with daylight saving) gives the same text as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

SECONDS_PER_DAY = 86400


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(epoch: ColumnLike) -> Column:
    """Days since 1970-01-01 of an epoch in seconds (floor, so negatives work)."""
    return F.floor(_col(epoch) / F.lit(SECONDS_PER_DAY)).cast("int")


def epoch_to_date(epoch: ColumnLike) -> Column:
    """UTC calendar date of an epoch in seconds."""
    return F.date_from_unix_date(epoch_day(epoch))


def epoch_to_iso(epoch: ColumnLike) -> Column:
    """Epoch seconds as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC; null stays null.

    0 gives 1970-01-01T00:00:00.000Z and -1 gives 1969-12-31T23:59:59.000Z.
    """
    e = _col(epoch).cast("bigint")
    sod = F.pmod(e, F.lit(SECONDS_PER_DAY))
    hh = F.lpad((sod / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((sod % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((sod % 60).cast("string"), 2, "0")
    text = F.concat(epoch_to_date(e).cast("string"), F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss,
                    F.lit(".000Z"))
    return F.when(e.isNotNull(), text)


def iso_to_timestamp(text: ColumnLike) -> Column:
    """ISO-8601 text (``2026-03-01T16:03:58.903Z``) as a timestamp instant; null when unreadable."""
    return _col(text).try_cast("timestamp")


def timestamp_to_date(ts: ColumnLike) -> Column:
    """UTC calendar date of a timestamp instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int"))
