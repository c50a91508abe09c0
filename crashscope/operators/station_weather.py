"""Missing weather values taken from the nearest observation in time at the same weather station."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashscope.functions.columns import nan_to_null

WEATHER_COLUMNS = ("temperature_f", "humidity_pct", "pressure_in", "visibility_mi", "wind_speed_mph", "wind_direction", "weather_condition")
DAY = 86_400_000_000


def fill_from_station(records: DataFrame, columns: Sequence[str] = WEATHER_COLUMNS, reach_hours: int = 3) -> DataFrame:
    """id, the weather columns with gaps filled, and `filled`, the number of values added to the row.

    `records` has one row per id, with weather_timestamp as a timestamp. Null and NaN are gaps. A gap takes
    the delivered value nearest in time at the same airport_code, up to `reach_hours` away; ties go to the
    earlier time, then to the smallest id. Rows without station or time keep their gaps.

    Records are first reduced to one observation per station and time. Those are searched by day, each
    entering every day that it can reach, so that a busy station is spread over many tasks.
    """
    reach = reach_hours * 3_600_000_000
    doubles = {field.name for field in records.schema if field.dataType.typeName() in ("double", "float")}
    rows = records.select(
        "id", F.col("airport_code").alias("station"), F.unix_micros(F.col("weather_timestamp").cast("timestamp")).alias("at"),
        *[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in columns],
    )
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.struct("id"))).alias(c) for c in columns]
    seen = rows.where("station is not null and at is not null").groupBy("station", "at").agg(*first)
    day = lambda at: F.floor(at / DAY)
    seen = seen.withColumn("day", F.explode(F.sequence(day(F.col("at") - reach), day(F.col("at") + reach))))

    by_day = Window.partitionBy("station", "day")
    found = {}
    for c in columns:
        value = F.when(F.col(c).isNotNull(), F.struct("at", F.col(c).alias("value")))
        before = F.last(value, ignorenulls=True).over(by_day.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
        after = F.last(value, ignorenulls=True).over(by_day.orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, 0))
        found |= {f"{c}_before": before, f"{c}_after": after}
    near = seen.withColumns(found).where(F.col("day") == day(F.col("at")))

    def nearest(c: str) -> F.Column:
        back, ahead = F.col("at") - F.col(f"{c}_before")["at"], F.col(f"{c}_after")["at"] - F.col("at")
        earlier = (back <= reach) & (ahead.isNull() | (back <= ahead))
        return F.when(earlier, F.col(f"{c}_before")["value"]).when(ahead <= reach, F.col(f"{c}_after")["value"]).alias(f"{c}_near")

    near = near.select("station", "at", *[nearest(c) for c in columns])
    joined = rows.join(near, ["station", "at"], "left")
    added = sum((F.when(F.col(c).isNull() & F.col(f"{c}_near").isNotNull(), 1).otherwise(0) for c in columns), F.lit(0))
    return joined.select("id", *[F.coalesce(c, f"{c}_near").alias(c) for c in columns], added.cast("int").alias("filled"))
