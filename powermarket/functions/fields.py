"""Parsers for the text fields of a market document. They never raise on malformed input."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    date_add,
    lit,
    make_date,
    regexp_replace,
    split,
    transform,
    translate,
    try_make_timestamp,
    unix_seconds,
    weekday,
    when,
)

from powermarket import codes
from powermarket.functions import utc
from powermarket.functions.columns import clamp, lookup

# Stricter than a cast, which also accepts "1d", "NaN" and hexadecimal numbers.
_DECIMAL_NUMBER = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"

_INTEGER = r"\A[+-]?+\d++\z"

# ISO 8601 basic or extended format: a calendar, week or ordinal date with optional time and UTC offset.
_ISO_TIME = (
    r"\A(?<year>\d{4})-?(?:(?<month>\d\d)-?(?<day>\d\d)|W(?<week>\d\d)(?:-?(?<weekday>[1-7]))?|(?<ordinal>\d{3}))"
    r"(?:[T ](?<hour>\d\d)(?::?(?<minute>\d\d)(?::?(?<second>[0-5]\d(?:[.,]\d{1,6})?)(?:(?<=\d{6})\d+)?)?)?"
    r"(?<zone>Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?)?)?\z"
)
_ISO_PARTS = (
    "year",
    "month",
    "day",
    "week",
    "weekday",
    "ordinal",
    "hour",
    "minute",
    "second",
    "zone",
)

# Large enough to exceed the timestamp range from any start time, but small enough to avoid overflow.
_MAX_POSITION = 1e12

_MIN_EPOCH_SECONDS = int(datetime(1, 1, 1, tzinfo=UTC).timestamp())
_MAX_EPOCH_SECONDS = int(datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp())


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Returns null for invalid input.

    A plain cast rejects the feed's usual format, which has a time zone but no seconds.
    """
    parts = split(
        regexp_replace(
            text, _ISO_TIME, "|".join(f"${{{name}}}" for name in _ISO_PARTS)
        ),
        r"\|",
    )
    return when(text.rlike(_ISO_TIME), transform(array(parts), _build_timestamp)[0])


def parse_resolution_minutes(text: Column) -> Column:
    """Return the minutes between points for a resolution code, or null if the code is unknown."""
    return lookup(codes.RESOLUTION_MINUTES, text)


def parse_position(text: Column) -> Column:
    """Parse a point's position, capping its magnitude at ``_MAX_POSITION``. Returns null for non-integers."""
    clamped_position = when(
        text.rlike(_INTEGER),
        clamp(text.try_cast("double"), -_MAX_POSITION, _MAX_POSITION),
    )
    return coalesce(text.try_cast("int"), clamped_position.cast("long"))


def parse_value(text: Column) -> Column:
    """Parse a price or quantity. Returns null if the element is missing and NaN if it is not numeric."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")).when(
        text.isNotNull(), float("nan")
    )


def is_finite(value: Column) -> Column:
    """Check whether a double is finite. This also excludes NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def is_point_time_in_range(
    start: Column, step_minutes: Column, position: Column
) -> Column:
    """Check whether :func:`point_time` falls within the years 1 to 9999."""
    epoch_seconds = (
        unix_seconds(start) + _minutes_after_start(step_minutes, position) * 60
    )
    return epoch_seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def point_time(start: Column, step_minutes: Column, position: Column) -> Column:
    """Return the start of a point's delivery interval. Positions are 1-based."""
    return when(
        start.isNotNull(),
        utc.add_minutes(start, _minutes_after_start(step_minutes, position)),
    )


def _minutes_after_start(step_minutes: Column, position: Column) -> Column:
    return (position.cast("long") - 1) * step_minutes


def _build_timestamp(parts: Column) -> Column:
    """Build a timestamp from an array of ``_ISO_PARTS`` strings. Returns null for an invalid date or time."""

    def get_part(name: str, default: str | None = None) -> Column:
        text = parts[_ISO_PARTS.index(name)]
        return when(text != "", text).otherwise(default)

    year, month, day, week, ordinal = (
        get_part(name).cast("int")
        for name in ("year", "month", "day", "week", "ordinal")
    )
    hour, minute = (get_part(name, "0").cast("int") for name in ("hour", "minute"))
    second = translate(get_part("second", "0"), ",", ".").cast("decimal(8, 6)")

    # January 4 is always in ISO week 1, and an ISO week belongs to the year that contains its Thursday.
    jan4 = make_date(year, lit(1), lit(4))
    days_to_thursday = 7 * (week - 1) + 3 - weekday(jan4)
    day_offset = coalesce(
        days_to_thursday + get_part("weekday", "1").cast("int") - 4, ordinal - 4, lit(0)
    )
    is_in_year = F.year(date_add(jan4, coalesce(days_to_thursday, day_offset))) == year

    day_rollover = ((hour == 24) & (minute == 0) & (second == 0)).cast("int")
    month_and_day = coalesce(month, lit(1)), coalesce(day, lit(4))
    base_ts = try_make_timestamp(
        year,
        *month_and_day,
        hour - 24 * day_rollover,
        minute,
        second,
        get_part("zone", "Z"),
    )
    return when(
        is_in_year,
        utc.add_minutes(base_ts, (day_offset + day_rollover) * utc.HOURS_PER_DAY * 60),
    )
