"""Time-of-day arithmetic and event timestamps.

Times of day are microseconds since midnight in a ``long``.  Event times are
zone-less ``timestamp_ntz`` values; nothing here ever shifts a time zone.
For ordering and gap arithmetic the jobs use ``TS_US``, the same instant as
microseconds since 1970-01-01 in a ``long``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapekit.schemas import MICROS_PER_DAY, MICROS_PER_HOUR


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of(time_m: Column | str = "TIME_M") -> Column:
    """Clock hour (0-23) of a time of day in microseconds."""
    return F.floor(_c(time_m) / F.lit(MICROS_PER_HOUR)).cast("int")


def time_parts(time_m: Column | str = "TIME_M") -> dict[str, Column]:
    """Hour, minute, second and microsecond of a time of day, by integer arithmetic."""
    t = _c(time_m)
    return {
        "HOUR": F.floor(t / F.lit(3_600_000_000)).cast("int"),
        "MINUTE": F.pmod(F.floor(t / F.lit(60_000_000)), F.lit(60)).cast("int"),
        "SECOND": F.pmod(F.floor(t / F.lit(1_000_000)), F.lit(60)).cast("int"),
        "MICROSECOND": F.pmod(t, F.lit(1_000_000)).cast("int"),
    }


def event_ts(date: Column | str = "DATE", time_m: Column | str = "TIME_M") -> Column:
    """Midnight of ``date`` plus ``time_m`` microseconds, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", _c(time_m), _c(date).cast("timestamp_ntz"))


def event_micros(date: Column | str = "DATE", time_m: Column | str = "TIME_M") -> Column:
    """The same instant as :func:`event_ts`, as microseconds since 1970-01-01."""
    return F.unix_date(_c(date)).cast("long") * F.lit(MICROS_PER_DAY) + _c(time_m)


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``TS`` (timestamp_ntz) and ``TS_US`` (long) from ``DATE`` and ``TIME_M``."""
    return df.withColumns({"TS": event_ts(), "TS_US": event_micros()})


def micros_to_ts(us: Column | str) -> Column:
    """Microseconds since 1970-01-01 back to ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", _c(us), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fffffffff]``; fractions beyond µs are truncated."""
    return F.to_timestamp_ntz(_c(text))


# Strict text forms accepted for trade dates and times.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])(\.([0-9]{1,9}))?\z"


def strict_date(text: Column | str) -> Column:
    """A real calendar date written ``YYYY-MM-DD``, else null."""
    t = _c(text)
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def strict_time_micros(text: Column | str) -> Column:
    """``HH:MM:SS[.f…]`` (up to nine fraction digits) as µs since midnight, else null.

    Fraction digits beyond the sixth are truncated.
    """
    t = _c(text)
    ok = t.rlike(TIME_TEXT_PATTERN)
    h = F.regexp_extract(t, TIME_TEXT_PATTERN, 1).cast("long")
    m = F.regexp_extract(t, TIME_TEXT_PATTERN, 2).cast("long")
    s = F.regexp_extract(t, TIME_TEXT_PATTERN, 3).cast("long")
    frac = F.rpad(F.regexp_extract(t, TIME_TEXT_PATTERN, 5), 6, "0").substr(1, 6).cast("long")
    micros = h * F.lit(3_600_000_000) + m * F.lit(60_000_000) + s * F.lit(1_000_000) + frac
    return F.when(ok, micros)
