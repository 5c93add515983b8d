"""Time helpers that do not depend on the session time zone.

All date derivations in the retail jobs are defined on UTC.  Working from
epoch microseconds keeps them exact on any cluster, whatever
``spark.sql.session.timeZone`` says, and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_seconds(ts) -> Column:
    """Timestamp with its fraction of a second dropped."""
    return F.timestamp_seconds(F.unix_seconds(_col(ts)))


def utc_hour_start(ts) -> Column:
    """Timestamp cut to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def fractional_days(later, earlier) -> Column:
    """``later - earlier`` in days, microseconds included."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_DAY))


def month_text(date_col, pattern: str = "yyyy-MM") -> Column:
    """Month of a DATE column as text; dates carry no zone, so this is exact."""
    return F.date_format(_col(date_col), pattern)
