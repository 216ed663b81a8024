"""Column expressions for epoch milliseconds, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    date_from_unix_date,
    lit,
    try_add,
    unix_millis,
)

from kerbline.functions.numeric import floor_div

MINUTE_MS = 60_000
DAY_MS = 24 * 60 * MINUTE_MS
WEEK_MS = 7 * DAY_MS


def minute_start(millis: Column | str) -> Column:
    return floor_div(millis, MINUTE_MS) * MINUTE_MS


def shift_timestamp(millis: Column, offset_ms: int) -> Column:
    """Add `offset_ms` to a timestamp, clamping to the 64-bit range on overflow."""
    return coalesce(
        try_add(millis, lit(offset_ms)), lit(2**63 - 1 if offset_ms > 0 else -(2**63))
    )


def utc_day(millis: Column | str) -> Column:
    """Return the UTC date, or null if the timestamp is outside the supported date range."""
    return date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int"))


def now_ms() -> Column:
    """Return the current time in epoch milliseconds, constant within a query or micro-batch."""
    return unix_millis(current_timestamp())
