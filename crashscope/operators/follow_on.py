"""Accidents that begin near an earlier one while that still affects traffic: a join on time span and distance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.functions.columns import haversine_km
from crashscope.schema import LOWER48_LAT

EARTH_RADIUS_KM = 6371.0
#: Time bins last an hour at the finest level and this many times longer at each one above it.
STEP = 8
#: Levels up to 8^7 hours, about 240 years.
LEVELS = 8


def follow_on_accidents(records: DataFrame, reach_km: float = 1.5, most_latitude: float = LOWER48_LAT[1]) -> DataFrame:
    """Each accident that follows others, with their number and the one it most likely followed.

    `records` has one row per id with start_time and end_time as timestamps, start_lat and start_lng, and
    no latitude beyond `most_latitude`. B follows A if A.start_time < B.start_time <= A.end_time and both
    start points are at most `reach_km` apart. Columns: id, primaries (how many A), primary_id (the A that
    started last, ties to the smallest id), minutes_after and distance_km.

    A span is entered at the level whose bins are about as long as itself, so a span of weeks costs as few
    rows as one of minutes. A later accident looks into one bin at every level. Bins are also divided into
    cells as wide as the reach, and a span is entered in its own cell and the eight around it.
    """
    reach = reach_km / EARTH_RADIUS_KM * (1 + 1e-9)
    tall = math.degrees(reach)
    wide = math.degrees(2 * math.asin(min(1.0, math.sin(reach / 2) / math.cos(math.radians(most_latitude)))))
    seconds = lambda time: F.unix_seconds(F.col(time).cast("timestamp"))
    placed = records.select(
        "id", "start_time", "end_time", "start_lat", "start_lng", seconds("start_time").alias("from"), seconds("end_time").alias("to"),
        F.floor(F.col("start_lat") / tall).alias("row"), F.floor(F.col("start_lng") / wide).alias("column"),
    ).where(F.col("from").isNotNull())
    length = F.expr(f"cast(3600 * power({STEP}, level) as bigint)")

    spans = placed.where("end_time > start_time").withColumn("hours", (F.col("to") - F.col("from") + 1) / 3600)
    level = F.greatest(F.lit(0), F.least(F.ceil(F.log("hours") / math.log(STEP)), F.lit(LEVELS - 1)))
    spans = spans.withColumn("level", level.cast("int"))
    spans = spans.withColumn("bin", F.explode(F.sequence(F.floor(F.col("from") / length), F.floor(F.col("to") / length))))
    for side in ("row", "column"):
        spans = spans.withColumn(side, F.explode(F.array(*[F.col(side) + step for step in (-1, 0, 1)])))
    first = spans.select(
        "level", "bin", "row", "column", F.col("id").alias("a_id"), F.col("start_time").alias("a_start"), F.col("end_time").alias("a_end"),
        F.col("start_lat").alias("a_lat"), F.col("start_lng").alias("a_lng"),
    )
    later = placed.withColumn("level", F.explode(F.array(*[F.lit(n) for n in range(LEVELS)]))).withColumn("bin", F.floor(F.col("from") / length))
    distance = haversine_km(F.col("a_lat"), F.col("a_lng"), F.col("start_lat"), F.col("start_lng"), EARTH_RADIUS_KM)
    # The table's size says little about its spans, which come many times over here: copying them to every task could take all memory.
    met = first.hint("merge").join(later, ["level", "bin", "row", "column"]).where("a_start < start_time and start_time <= a_end")
    met = met.select("id", "a_id", F.timestamp_diff("MICROSECOND", "a_start", "start_time").alias("after"), distance.alias("km")).where(F.col("km") <= reach_km)
    nearest = F.min_by(F.struct("a_id", "after", "km"), F.struct("after", "a_id")).alias("a")
    return met.groupBy("id").agg(F.count("*").alias("primaries"), nearest).select(
        "id", "primaries", F.col("a.a_id").alias("primary_id"), (F.col("a.after") / 6e7).alias("minutes_after"), F.col("a.km").alias("distance_km")
    )
