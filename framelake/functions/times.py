"""Timestamp truncation in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def _floor_us(timestamp_col: str, unit_us: int) -> str:
    return f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {unit_us}))"


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return F.expr(f"timestamp_micros({_floor_us(timestamp_col, _HOUR_US)})")


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date({_floor_us(timestamp_col, _DAY_US)} div {_DAY_US})"
    )
