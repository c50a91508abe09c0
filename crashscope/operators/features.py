"""Calendar, place, duration and severity features of accident records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.functions.columns import (
    day_name,
    duration_minutes,
    is_weekend,
    lenient_timestamp,
    place_label,
    severe_flag,
    time_of_day,
)

ENRICHED_COLUMNS = [
    "hour",
    "day_of_week",
    "month",
    "year",
    "is_weekend",
    "place",
    "duration_min",
    "time_of_day",
    "is_severe",
]


def calendar_parts(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """Hour, weekday name, month and year of a timestamp column; null in, null out."""
    t = F.col(ts)
    return df.withColumns(
        {"hour": F.hour(t), "day_of_week": day_name(t), "month": F.month(t), "year": F.year(t)}
    )


def with_parsed_start(df: DataFrame, out: str = "_start") -> DataFrame:
    """Add the parsed start time of raw text records as a column."""
    return df.withColumn(out, lenient_timestamp("start_time"))


def enrich(df: DataFrame) -> DataFrame:
    """Add every derived feature to cleaned records in one projection.

    Expects start_time and end_time as timestamps. The result keeps all
    input columns, then hour, day_of_week, month, year, is_weekend, place,
    duration_min, time_of_day and is_severe.
    """
    s = F.col("start_time")
    hour = F.hour(s)
    return df.select(
        *df.columns,
        hour.alias("hour"),
        day_name(s).alias("day_of_week"),
        F.month(s).alias("month"),
        F.year(s).alias("year"),
        is_weekend(s).alias("is_weekend"),
        place_label("street", "city", "state").alias("place"),
        duration_minutes("start_time", "end_time").alias("duration_min"),
        time_of_day(hour).alias("time_of_day"),
        severe_flag("severity").alias("is_severe"),
    )
