"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, with microsecond fractions."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)
