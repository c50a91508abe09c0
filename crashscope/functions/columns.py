"""Column expressions for parsing and deriving accident features.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with an optional fraction of 1 to 9 digits.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_timestamp(c: str | Column) -> Column:
    """Parse time text to a zone-less timestamp; anything unparseable becomes null.

    The pattern check rejects time-only or otherwise loose forms; the
    try-cast then rejects impossible calendar values (February 30, month 13,
    second 60) and truncates a fraction to the microsecond.
    """
    col = _col(c)
    return F.when(col.rlike(TIME_TEXT_PATTERN), col.try_cast("timestamp_ntz"))


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into null, since both mean 'missing'."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def is_missing(c: str | Column, is_double: bool) -> Column:
    col = _col(c)
    return (col.isNull() | F.isnan(col)) if is_double else col.isNull()


def day_name(ts: str | Column) -> Column:
    """Full English weekday name with capital initial; null in, null out."""
    return F.date_format(_col(ts), "EEEE")


def weekday_index(ts: str | Column) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(_col(ts))


def is_weekend(ts: str | Column) -> Column:
    """1 on Saturday or Sunday, else 0, also 0 for a null time."""
    return F.when(F.weekday(_col(ts)) >= 5, F.lit(1)).otherwise(F.lit(0))


def place_label(street: str | Column, city: str | Column, state: str | Column) -> Column:
    """Street, city and state joined by ', '; a null part is empty text but keeps its separator."""
    parts = [F.coalesce(_col(p), F.lit("")) for p in (street, city, state)]
    return F.concat_ws(", ", *parts)


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from start to end at microsecond precision; negative spans clip to 0."""
    minutes = F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(60_000_000.0)
    return F.when(minutes < 0, F.lit(0.0)).otherwise(minutes)


def time_of_day(hour: str | Column) -> Column:
    """Morning [6, 12), Afternoon [12, 17), Evening [17, 21), anything else Night."""
    h = _col(hour)
    return (
        F.when((h >= 6) & (h < 12), "Morning")
        .when((h >= 12) & (h < 17), "Afternoon")
        .when((h >= 17) & (h < 21), "Evening")
        .otherwise("Night")
    )


def severe_flag(severity: str | Column) -> Column:
    """1 for severity 3 or more, else 0, also for a null severity."""
    return F.when(_col(severity) >= 3, F.lit(1)).otherwise(F.lit(0))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius_km: float = 6371.0) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
