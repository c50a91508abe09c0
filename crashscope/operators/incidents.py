"""Recognise one accident that several feeds reported under ids of their own."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashscope.functions.columns import haversine_km
from crashscope.operators.clean import bounding_box
from crashscope.operators.geo import EARTH_RADIUS_KM, connected_labels
from crashscope.schema import LOWER48_LAT
from crashscope.sources.sinks import saved_step

#: Cells are this many times as wide and as long in time as the reach, so that few reports enter two.
ROOMY = 8


def link_incidents(records: DataFrame, reach_km: float = 0.25, minutes: int = 10) -> DataFrame:
    """Each id with incident_id, the smallest id of its incident, and reports, the number of ids in it.

    `records` has one row per id, with start_time as a timestamp. Two reports match if they come from
    different sources, name the same street regardless of case and outer spaces, began at most `minutes`
    apart and lie at most `reach_km` apart. Matches chain. Reports without source, street, time or a
    start point in the lower 48 states match nothing.

    Reports alike in all of these are compared as one. They belong together as soon as one other report
    matches them; without that, each is an incident of its own.
    """
    street = F.lower(F.trim("street"))
    usable = bounding_box(records).select("id", "source", street.alias("road"), F.unix_micros(F.col("start_time").cast("timestamp")).alias("at"), "start_lat", "start_lng")
    alike = ["source", "road", "at", "start_lat", "start_lng"]
    usable = usable.dropna(subset=alike)
    reports = saved_step(usable.groupBy(*alike).agg(F.min("id").alias("nid")), "reports")

    span = minutes * 60_000_000
    tall = math.degrees(reach_km / EARTH_RADIUS_KM) * (1 + 1e-9)
    wide = tall / math.cos(math.radians(LOWER48_LAT[1] + 1))
    sides = {"row": ("start_lat", tall), "column": ("start_lng", wide), "time": ("at", span)}
    own = reports.withColumns({side: F.floor(F.col(c) / (ROOMY * reach)) for side, (c, reach) in sides.items()})
    reached = reports
    for side, (c, reach) in sides.items():
        ends = [F.floor((F.col(c) + sign * reach) / (ROOMY * reach)) for sign in (-1, 1)]
        reached = reached.withColumn(side, F.explode(F.sequence(*ends)))
    cell = ["road", *sides]
    a = own.select(*cell, *[F.col(c).alias(f"a_{c}") for c in ("nid", "source", "at", "start_lat", "start_lng")])
    b = reached.select(*cell, *[F.col(c).alias(f"b_{c}") for c in ("nid", "source", "at", "start_lat", "start_lng")])
    near = haversine_km(F.col("a_start_lat"), F.col("a_start_lng"), F.col("b_start_lat"), F.col("b_start_lng"), EARTH_RADIUS_KM) <= reach_km
    matches = a.join(b, cell).where((F.col("a_source") != F.col("b_source")) & (F.abs(F.col("a_at") - F.col("b_at")) <= span) & near)
    matches = saved_step(matches.select(F.col("a_nid").alias("a"), F.col("b_nid").alias("b")), "matches")

    incidents = connected_labels(matches.select(F.col("a").alias("nid")).distinct(), matches)
    linked = usable.join(reports, alike).join(incidents, "nid").select("id", F.col("label").alias("incident"))
    sizes = linked.groupBy("incident").agg(F.count("*").alias("n"))
    found = records.select("id").join(linked.join(sizes, "incident"), "id", "left")
    return found.select("id", F.coalesce("incident", "id").alias("incident_id"), F.coalesce("n", F.lit(1).cast("long")).alias("reports"))
