"""Date and time expressions, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_column, "month")


def month_key(date_column: Column | str) -> Column:
    """Return a date's month as a YYYYMM integer."""
    return F.year(date_column) * 100 + F.month(date_column)


def month_label(date_column: str) -> Column:
    """Format a date as YYYY-MM."""
    return F.left(F.col(date_column).cast("string"), F.lit(7))


def week_start(date_column: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_column, "week")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_literal(value: date) -> Column:
    """Build a date literal. Using a string keeps dates before 1582 in the proleptic Gregorian calendar."""
    return F.expr(f"DATE '{value.isoformat()}'")


def in_months(month_column: str, months: Iterable[date]) -> Column:
    """Check whether a month-start column is in ``months``. On a partition column, this enables partition pruning."""
    return F.col(month_column).isin([date_literal(first_day) for first_day in months])


def datetime_from_micros(micros: int) -> datetime:
    """Convert a ``unix_micros`` value to a UTC datetime. Collecting a timestamp directly would return local time."""
    return EPOCH + timedelta(microseconds=micros)


def resolve_load_time(timestamp: datetime | None = None) -> datetime:
    """Return the load timestamp in UTC, defaulting to the current second. Naive datetimes are treated as UTC."""
    if timestamp is None:
        return datetime.now(UTC).replace(microsecond=0)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def format_run_label(load_time: datetime) -> str:
    """Format a load time as a path-safe label that sorts chronologically."""
    return f"{resolve_load_time(load_time):%Y%m%dT%H%M%S.%f}Z"
