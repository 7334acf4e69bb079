"""Time column expressions.

Day keys are computed from the instant itself (``unix_micros``), so they are
UTC days whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Accepted ISO-8601 text: date, optional 'T' or single space plus HH:MM,
# HH:MM:SS or HH:MM:SS.fraction, optional 'Z' or +HH:MM / -HH:MM offset.
ISO_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(?:(:\d{2})(?:\.(\d+))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day (DateType) of a timestamp column."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(ts: Column | str) -> Column:
    """The timestamp truncated to 00:00 UTC of its day."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY))
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))


def parse_iso_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text into an instant, or null when it is not valid.

    Text without an offset is UTC. Of a fraction of a second, microseconds
    are kept. Impossible calendar values (month 13, 30 February, hour 25) give null.
    """
    t = _col(text)
    valid = t.rlike(ISO_TIME_PATTERN)
    date_part = F.regexp_extract(t, ISO_TIME_PATTERN, 1)
    hm = F.regexp_extract(t, ISO_TIME_PATTERN, 2)
    sec = F.regexp_extract(t, ISO_TIME_PATTERN, 3)
    micros = F.rpad(F.substring(F.regexp_extract(t, ISO_TIME_PATTERN, 4), 1, 6), 6, "0")
    zone = F.regexp_extract(t, ISO_TIME_PATTERN, 5)
    canonical = F.concat(
        date_part,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(valid, F.timestamp_micros(F.unix_micros(parsed) + micros.cast("long")))


def normalize_utc_midnight(text: Column | str) -> Column:
    """ISO text to the UTC midnight of its instant; null when not valid."""
    return utc_midnight(parse_iso_instant(text))
