"""Date and time expressions. All use UTC regardless of the session time zone."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

# The ISO-8601 subset the store accepts: date, time, up to six fractional digits, optional offset.
_DATETIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def repair_timestamp(text: Column) -> Column:
    """Strip the extra ``Z`` that feeds append after a positive offset, as in ``...+00:00Z``."""
    has_extra_z = text.endswith("Z") & text.contains("+")
    return F.when(has_extra_z, F.left(text, F.length(text) - 1)).otherwise(text)


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because Spark's cast also accepts ``2025`` or ``12:30``.
    """
    text = F.col(text) if isinstance(text, str) else text
    return (
        F.when(text.rlike(rf"{_DATETIME_PATTERN}{_OFFSET_PATTERN}\z"), text)
        .when(text.rlike(rf"{_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
        .try_cast("timestamp")
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, always with six fractional digits."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.date_format(utc_ntz, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def period(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to the start of its period, e.g. UTC midnight for ``DAY``."""
    return F.timestamp_seconds(period(timestamp, seconds) * seconds)


def merge_intervals(
    intervals: Iterable[tuple[int, int]], max_intervals: int
) -> list[tuple[int, int]]:
    """Merge equal-length intervals into at most ``max_intervals`` ranges, splitting at the widest gaps."""
    ordered = sorted(set(intervals))
    gaps = [
        (end, start)
        for (_, end), (start, _) in zip(ordered, ordered[1:])
        if start > end
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_intervals - 1]
    )
    bounds = (
        [
            ordered[0][0],
            *(bound for gap in widest_gaps for bound in gap),
            ordered[-1][1],
        ]
        if ordered
        else []
    )
    return list(zip(bounds[::2], bounds[1::2]))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period(timestamp, HOUR), 24)


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday). Day 0 of the epoch was a Thursday."""
    return F.pmod(period(timestamp, DAY) + 4, 7)


def is_weekend(timestamp: Column | str) -> Column:
    return utc_weekday(timestamp).isin(0, 6)


def utc_midnight(day: dt.date) -> Column:
    """Return the start of a UTC date as a timestamp literal, which allows predicate pushdown."""
    return F.lit(dt.datetime.combine(day, dt.time(), dt.UTC))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def elapsed(
    start: Column | str, end: Column | str, unit_seconds: int = MINUTE
) -> Column:
    """Return the time from ``start`` to ``end`` in fractional units of ``unit_seconds``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (
        unit_seconds * MICROS_PER_SECOND
    )
