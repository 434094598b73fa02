"""Timestamp helpers. Tables store naive UTC timestamps, and nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal comparable with table timestamps. Naive input is treated as UTC."""
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return F.lit(naive_utc.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.call_function(
        "div",
        (F.col(timestamp_col) - timestamp_literal(datetime.min)).cast("bigint"),
        F.lit(bucket_seconds),
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact number of seconds from ``start_col`` to ``end_col`` as a decimal."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(19,6)")


def plus_days(timestamp: Column, days: Column) -> Column:
    """Add 24-hour days to a timestamp, returning null on overflow."""
    return F.try_add(timestamp, F.try_multiply(F.expr("INTERVAL 1 DAY"), days))
