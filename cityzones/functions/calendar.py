"""Time, activity and origin expressions for the telecom activity feed.

Local time is computed without touching the session time zone: the epoch
seconds become an instant, ``from_utc_timestamp`` shifts it by the zone's
offset at that instant, and the shifted microseconds are laid onto a
TIMESTAMP_NTZ epoch.  No step reads ``spark.sql.session.timeZone``, so the
result is the same in every session.  (This form is about three times
cheaper per row than ``convert_timezone`` on a TIMESTAMP_NTZ.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cityzones.schemas import ACTIVITY_CHANNELS

DEFAULT_TZ = "Europe/Rome"
HOME_COUNTRY_CODE = 39
# Working hours: 09:00:00 to 17:00:00 local time, both ends included.
WORK_START_SECONDS = 9 * 3600
WORK_END_SECONDS = 17 * 3600


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(epoch_ms: str | Column) -> Column:
    """Epoch milliseconds as a UTC TIMESTAMP_NTZ, truncated to whole seconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.floor(_col(epoch_ms) / 1000), epoch)


def local_epoch_seconds(epoch_ms: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """Local wall-clock time in ``tz`` as whole seconds since 1970-01-01 00:00 (wall clock).

    The local date, time of day and timestamp all follow from this number by
    plain arithmetic.  In the autumn the repeated hour maps two instants to
    one local value.
    """
    instant = F.timestamp_seconds(F.floor(_col(epoch_ms) / 1000))
    return F.floor(F.unix_micros(F.from_utc_timestamp(instant, tz)) / 1_000_000)


def local_time(epoch_ms: str | Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch milliseconds (UTC) as local wall-clock TIMESTAMP_NTZ in ``tz``, whole seconds."""
    return seconds_to_timestamp(local_epoch_seconds(epoch_ms, tz))


def seconds_to_timestamp(local_seconds: Column) -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", local_seconds, epoch)


def seconds_to_date(local_seconds: Column) -> Column:
    """The calendar date of a local epoch-seconds value."""
    return F.date_from_unix_date(F.floor(local_seconds / 86400).cast("int"))


def seconds_in_day(local_seconds: Column) -> Column:
    """Seconds since local midnight of a local epoch-seconds value."""
    return F.pmod(local_seconds, F.lit(86400))


def seconds_of_day(ts: str | Column) -> Column:
    """Wall-clock seconds since midnight of a timestamp."""
    t = _col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def is_work_time(
    ts: str | Column,
    start_seconds: int = WORK_START_SECONDS,
    end_seconds: int = WORK_END_SECONDS,
) -> Column:
    """True when the wall clock lies in [start, end], both ends included, any weekday."""
    return seconds_of_day(ts).between(start_seconds, end_seconds)


def is_domestic(code: str | Column = "country_code", home_code: int = HOME_COUNTRY_CODE) -> Column:
    """True for the home dialling code; a null code counts as foreign (False)."""
    return _col(code).eqNullSafe(F.lit(home_code))


def row_activity(channels: tuple[str, ...] = ACTIVITY_CHANNELS) -> Column:
    """Sum of the activity channels with nulls as 0, so an all-null row gives 0."""
    total = None
    for c in channels:
        term = F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return total
