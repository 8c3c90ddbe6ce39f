"""Calendar arithmetic in a pipeline's zone.

Stored instants are UTC ``timestamp_ntz`` values. ``convert_timezone`` on NTZ input returns NTZ,
so none of these expressions depends on the session time zone.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

JAKARTA = "Asia/Jakarta"
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def ntz(moment: datetime) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, independent of every time-zone setting.

    A plain ``lit(datetime)`` is a zoned timestamp read in the Python process's zone; comparing it
    with an NTZ column would then depend on the session zone as well.
    """
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def to_local(ts_utc: Column, zone: str = JAKARTA) -> Column:
    """UTC wall-clock time to the zone's wall-clock time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc)


def to_utc(ts_local: Column, zone: str = JAKARTA) -> Column:
    """The zone's wall-clock time to UTC wall-clock time."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), ts_local)


def local_date(ts_utc: Column, zone: str = JAKARTA) -> Column:
    """Calendar date of a UTC instant in the zone."""
    return F.to_date(to_local(ts_utc, zone))


def local_month(ts_utc: Column, zone: str = JAKARTA) -> Column:
    """First day of the zone's calendar month holding a UTC instant."""
    return F.trunc(local_date(ts_utc, zone), "month")


def day_start_utc(day: Column, zone: str = JAKARTA) -> Column:
    """The UTC instant at which a local calendar day begins."""
    return to_utc(day.cast("timestamp_ntz"), zone)


def floor_minutes(ts: Column, minutes: int = 60) -> Column:
    """An NTZ timestamp truncated to a whole number of minutes within its hour (60 = the hour)."""
    minute = F.lit(0) if minutes >= 60 else F.floor(F.minute(ts) / minutes) * minutes
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), minute.cast("int"), F.lit(0))


def interval_label(ts_local: Column) -> Column:
    """Display label of an interval start, ``YYYY-MM-DD HH:MM:SS``."""
    # Text of a zone-free timestamp: formatting would pass through the session's zone.
    return F.substring(ts_local.cast("timestamp_ntz").cast("string"), 1, 19)


def label_to_timestamp(label: Column) -> Column:
    """Read a ``YYYY-MM-DD HH:MM:SS`` label as a local timestamp; null when malformed."""
    return label.try_cast("timestamp_ntz")


def folder_label(start: datetime | date) -> str:
    """Colon-free directory label of an interval start, e.g. ``2025-01-25T00-00-00``."""
    if not isinstance(start, datetime):
        start = datetime(start.year, start.month, start.day)
    return start.strftime("%Y-%m-%dT%H-%M-%S")


def display_label(start: datetime | date) -> str:
    if not isinstance(start, datetime):
        start = datetime(start.year, start.month, start.day)
    return start.strftime("%Y-%m-%d %H:%M:%S")


def subtract_months(moment: datetime, months: int) -> datetime:
    """Go back whole calendar months, keeping the time of day and clamping to the month's end."""
    index = moment.year * 12 + (moment.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


def local_cutoff(as_of_utc: datetime, months: int = 1, zone: str = JAKARTA) -> datetime:
    """The zone's wall-clock time ``months`` calendar months before the naive UTC instant ``as_of_utc``."""
    local = as_of_utc.replace(tzinfo=ZoneInfo("UTC")).astimezone(ZoneInfo(zone)).replace(tzinfo=None)
    return subtract_months(local, months)


def retention_cutoff(as_of_utc: datetime, months: int = 1, zone: str = JAKARTA) -> datetime:
    """UTC instant ``months`` calendar months before ``as_of_utc``, counted in the zone's calendar.

    ``as_of_utc`` is a naive UTC datetime; the result is naive UTC too.
    """
    back = local_cutoff(as_of_utc, months, zone).replace(tzinfo=ZoneInfo(zone))
    return back.astimezone(ZoneInfo("UTC")).replace(tzinfo=None)


def utc_offset_hours(zone: str, at: datetime | None = None) -> float:
    """Offset of a zone from UTC in hours at a moment (zones here keep no daylight saving)."""
    at = at or datetime(2025, 1, 1)
    offset = ZoneInfo(zone).utcoffset(at) or timedelta(0)
    return offset.total_seconds() / 3600
