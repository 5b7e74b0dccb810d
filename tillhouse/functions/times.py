"""UTC date and time helpers, computed from epoch offsets to be independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, trunc

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int | None) -> datetime | None:
    """Convert a ``unix_micros`` value to an aware datetime. Collecting a timestamp directly would give local time."""
    return (
        None if epoch_micros is None else _EPOCH + timedelta(microseconds=epoch_micros)
    )


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of a UTC day. Comparisons with it are pushed down to Parquet."""
    return lit(datetime.combine(day, time(), UTC))


def time_bucket(col_name: str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp. ``width`` is floored to whole seconds."""
    return expr(f"floor(unix_seconds(`{col_name}`) / {width // timedelta(seconds=1)})")


def utc_date(col_name: str) -> Column:
    return expr(f"date_from_unix_date(int(floor(unix_seconds(`{col_name}`) / 86400)))")


def utc_month(col_name: str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(col_name), "month")


def utc_hour(col_name: str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return expr(f"timestamp_seconds(floor(unix_seconds(`{col_name}`) / 3600) * 3600)")
