"""Date and time expressions. All work in UTC milliseconds, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    current_timezone,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    rint,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from tiffin.functions.columns import ColumnOrName, column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive datetime as already in UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_millis(value: datetime | timedelta) -> int:
    """Convert a duration to whole milliseconds, or a datetime to epoch milliseconds."""
    return (
        as_utc(value) - EPOCH if isinstance(value, datetime) else value
    ) // MILLISECOND


def from_millis(epoch_millis: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime, clamped to the range that ``datetime`` supports."""
    return (
        EPOCH
        + max(to_millis(datetime.min), min(epoch_millis, to_millis(datetime.max)))
        * MILLISECOND
    )


def floor_to(moment: datetime, interval: timedelta) -> datetime:
    """Round ``moment`` down to the start of its epoch-aligned time bucket of length ``interval``."""
    return EPOCH + (as_utc(moment) - EPOCH) // interval * interval


def instant(moment: datetime) -> Column:
    """Create a UTC timestamp literal."""
    return lit(as_utc(moment))


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` as UTC, truncated to milliseconds; null for any other input."""
    text = column(text)
    # An explicit zone suffix doubles the cost of the cast, so omit it when the session time zone is UTC.
    utc_text = when(current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        concat(text, lit("Z"))
    )
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        timestamp_millis(unix_millis(utc_text.try_cast("timestamp"))),
    )


def slot(ts: ColumnOrName, interval: timedelta) -> Column:
    """Return the time bucket index of ``ts``: the number of whole intervals since the epoch."""
    return floor(unix_millis(ts) / to_millis(interval))


def time_bucket_start(bucket_index: ColumnOrName, interval: timedelta) -> Column:
    """Return the start timestamp of a time bucket, given its index from ``slot``."""
    return timestamp_millis(column(bucket_index).cast("bigint") * to_millis(interval))


def truncate(ts: ColumnOrName, interval: timedelta) -> Column:
    """Truncate ``ts`` to the start of its second, minute, hour or other interval."""
    return time_bucket_start(slot(ts, interval), interval)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the calendar date of ``ts`` in UTC."""
    return date_from_unix_date(slot(ts, DAY).cast("int"))


def hour_of_day(ts: ColumnOrName) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return pmod(slot(ts, HOUR), lit(24)).cast("int")


def add_seconds(ts: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add a possibly fractional number of seconds to ``ts``."""
    return timestamp_micros(
        unix_micros(ts) + rint(column(seconds) * 1e6).cast("bigint")
    )


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in whole milliseconds."""
    return unix_millis(end) - unix_millis(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def format_utc(ts: ColumnOrName, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format ``ts`` as a string in UTC."""
    return date_format(convert_timezone(None, lit("UTC"), ts), pattern)
