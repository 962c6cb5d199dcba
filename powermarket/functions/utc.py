"""UTC date and time helpers that use integer arithmetic to stay independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

from powermarket.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
MICROS_PER_MINUTE = 60_000_000


def instant(dt: datetime) -> Column:
    """Return a timestamp literal. A naive datetime is treated as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def to_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return whole hours since the Unix epoch, so consecutive hours map to consecutive integers."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def to_epoch_day(timestamp: ColumnOrName) -> Column:
    """Return whole days since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Return the start timestamp of an epoch hour (see :func:`to_epoch_hour`)."""
    return timestamp_seconds(as_column(epoch_hour).cast("long") * SECONDS_PER_HOUR)


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return from_epoch_hour(to_epoch_hour(timestamp))


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of day, 0 to 23."""
    return pmod(to_epoch_hour(timestamp), lit(HOURS_PER_DAY)).cast("int")


def date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(to_epoch_day(timestamp))


def date_sql(column_name: str) -> str:
    """Return the SQL equivalent of :func:`date`, for use in view definitions."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({column_name}) / {SECONDS_PER_DAY}) AS INT))"


def start_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp of 00:00 UTC on ``day``."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def add_minutes(timestamp: ColumnOrName, minutes: Column | int) -> Column:
    """Add elapsed minutes to ``timestamp``, regardless of local clock changes such as DST."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(minutes).cast("long") * MICROS_PER_MINUTE
    )


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(day) >= 5
