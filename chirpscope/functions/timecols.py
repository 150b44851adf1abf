"""Time bucketing on epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_minute(ts) -> Column:
    """Whole UTC minutes since the epoch (floor), as bigint."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_MINUTE))


def minute_ts(minute) -> Column:
    """Timestamp of an epoch-minute number."""
    return F.timestamp_seconds(_col(minute) * F.lit(60))


def floor_minute(ts) -> Column:
    return minute_ts(epoch_minute(ts))


def floor_hour(ts) -> Column:
    """Timestamp truncated to the UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_seconds(hours * F.lit(3600))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_SECOND * SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_wall_clock(ts) -> Column:
    """The UTC wall-clock reading of an instant as TIMESTAMP_NTZ."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_SECOND * SECONDS_PER_DAY))
    rest_seconds = (micros - days * F.lit(MICROS_PER_SECOND * SECONDS_PER_DAY)) / F.lit(MICROS_PER_SECOND)
    midnight = F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), rest_seconds.cast("decimal(18,6)"))


def local_label(ts, zone: str) -> Column:
    """An instant as wall-clock text in ``zone`` (e.g. America/Los_Angeles), ``MM/dd/yyyy HH:mm:ss``.

    The text is put together from the zoneless reading; formatting functions would
    read it in the session zone, where that hour may not exist.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts)).cast("string")
    return F.concat(F.substring(local, 6, 2), F.lit("/"), F.substring(local, 9, 2), F.lit("/"), F.substring(local, 1, 4),
                    F.substring(local, 11, 9))


def delay_seconds(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double (may be negative)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
