"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/four-digit-year text with one or two digits for month and day.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy(col: Column | str) -> Column:
    """Parse ``3/7/2019`` or ``03/07/2019`` into a date.

    Anything of another shape, and impossible dates such as ``2/30/2019``,
    give NULL instead of failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def day_of_week0(col: Column | str) -> Column:
    """Day of week with 0 = Sunday .. 6 = Saturday."""
    return (F.dayofweek(col) - F.lit(1)).cast("int")


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Number of minute boundaries crossed from ``start`` to ``end``.

    Both sides are truncated to the minute first, so 10:00:59 to 10:01:00
    counts as 1.
    """
    s = F.date_trunc("minute", F.col(start) if isinstance(start, str) else start)
    e = F.date_trunc("minute", F.col(end) if isinstance(end, str) else end)
    return F.timestamp_diff("MINUTE", s, e)


def iso_ntz(col: Column | str) -> Column:
    """Read ISO-8601 text (``2019-01-01T01:14:03.262267``) as a zone-less
    timestamp; unparsable text gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("timestamp_ntz")


def iso_zulu_ntz(col: Column | str) -> Column:
    """Read ``2019-01-01T01:47:23Z``: ``T`` becomes a space and a trailing
    ``Z`` is dropped, with no zone conversion."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.replace(c, F.lit("T"), F.lit(" ")), "Z$", "").try_cast("timestamp_ntz")
