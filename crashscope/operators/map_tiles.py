"""Accident counts per web-map tile, so that a map of any zoom shows all records without reading them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Map tiles end at this latitude.
MOST_LATITUDE = 85.0


def tile_counts(records: DataFrame, keys: list[str], finest: int = 16, lat: str = "start_lat", lng: str = "start_lng") -> DataFrame:
    """Records per tile and `keys` at every zoom from 0 to `finest`: zoom, x, y, the keys, accidents.

    Tiles follow the usual Mercator scheme: zoom z has 2^z by 2^z of them, numbered from the north-west.
    Points without a finite place on the map are left out. Records are counted once, at the finest zoom;
    coarser tiles are sums over those counts, so their cost follows the number of tiles.
    """
    on_map = F.col(lat).between(-MOST_LATITUDE, MOST_LATITUDE) & (F.col(lng) >= -180) & (F.col(lng) < 180)
    side, phi = float(2**finest), F.radians(lat)
    x = F.floor(side * (F.col(lng) + 180) / 360)
    y = F.floor(side * (1 - F.ln(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2)
    fine = records.where(on_map).groupBy(x.cast("int").alias("fine_x"), y.cast("int").alias("fine_y"), *keys).agg(F.count("*").alias("n"))
    zooms = fine.withColumn("zoom", F.explode(F.array(*map(F.lit, range(finest + 1)))))
    up = lambda place: F.expr(f"shiftright({place}, {finest} - zoom)")
    return zooms.groupBy("zoom", up("fine_x").alias("x"), up("fine_y").alias("y"), *keys).agg(F.sum("n").alias("accidents"))
