"""Date and time expressions that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_micros(timestamp: Column | str, unit_micros: int) -> Column:
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(unit_micros))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp, MICROS_PER_HOUR))


def truncate_to_utc_month(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its UTC month, returned as a date."""
    epoch_days = (_floor_micros(timestamp, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    return trunc(date_from_unix_date(epoch_days), "month")
