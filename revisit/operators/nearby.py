"""Neighbours on the globe: what lies within some metres of each place.

A distance join by cells: bands of latitude as high as the radius, each cut into as
many cells as fit around it, so cells widen in degrees towards the poles and the
last one touches the first at 180 degrees.  Rows at the same point are summed up
before the join and told their result after it, so a crowded address costs one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
# Rows at one point are spread over so many join keys.
POINT_KEYS = 64


def great_circle_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two points in degrees along the sphere (haversine formula)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cells(band: Column, angle: float) -> Column:
    """How many cells a band of latitude has; none is narrower than the radius."""
    south = F.abs(band * angle - math.pi / 2)
    widest = F.greatest(south, F.abs((band + 1) * angle - math.pi / 2))
    return F.greatest(F.floor(2 * math.pi * F.cos(F.least(widest, F.lit(math.pi / 2))) / angle), F.lit(1)).cast("long")


def neighbour_means(places: DataFrame, value: str, metres: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``neighbours`` and ``neighbour_mean`` of ``value`` over all other rows at most ``metres`` away.

    Latitude, longitude and value must not be null or NaN.  Rows at the same point
    are neighbours of each other; without neighbours the mean is null.
    """
    # A little more than the radius, so that rounding never hides a neighbour in a cell that is not read.
    angle = metres / EARTH_RADIUS_M * (1 + 1e-9) + 1e-12
    keyed = places.withColumn("_key", F.pmod(F.xxhash64(*places.columns), F.lit(POINT_KEYS)))
    parts = keyed.groupBy(F.col(lat).alias("lat"), F.col(lon).alias("lon"), "_key").agg(F.count(value).alias("n"), F.sum(value).alias("total"))
    points = parts.groupBy("lat", "lon").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    band = F.floor((F.radians("lat") + math.pi / 2) / angle)
    turn = (F.radians("lon") + math.pi) / (2 * math.pi)
    there = points.withColumn("band", band)
    there = there.withColumn("cells", _cells(F.col("band"), angle))
    there = there.select("band", F.pmod(F.floor(turn * F.col("cells")), "cells").alias("cell"), *[F.col(c).alias(f"other_{c}") for c in points.columns])
    # The circle around a point reaches so far east and west (a share of the whole turn); around a pole, everywhere.
    reach = F.asin(F.least(F.lit(math.sin(angle)) / F.cos(F.radians("lat")), F.lit(1.0))) / (2 * math.pi) + 1e-12
    reach = F.when(F.abs(F.radians("lat")) + angle < math.pi / 2, reach).otherwise(0.5)
    here = points.withColumn("band", F.explode(F.sequence(band - 1, band + 1))).withColumn("reach", reach).withColumn("turn", turn)
    here = here.withColumn("cells", _cells(F.col("band"), angle))
    first, last = F.floor((F.col("turn") - F.col("reach")) * F.col("cells")), F.floor((F.col("turn") + F.col("reach")) * F.col("cells"))
    around = F.transform(F.sequence(first, last), lambda cell: F.pmod(cell, F.col("cells")))
    here = here.withColumn("cell", F.explode(F.array_distinct(around))).select("lat", "lon", "band", "cell")

    close = great_circle_metres(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")) <= metres
    near = here.join(there, ["band", "cell"]).where(close)
    sums = near.groupBy("lat", "lon").agg(F.sum("other_n").alias("n"), F.sum("other_total").alias("total"))
    spread = parts.select("lat", "lon", "_key").join(sums, ["lat", "lon"])
    back = keyed.withColumns({"lat": F.col(lat), "lon": F.col(lon)}).join(spread, ["lat", "lon", "_key"])
    others = F.col("n") - 1
    return back.select(
        *places.columns,
        others.cast("long").alias("neighbours"),
        F.when(others > 0, (F.col("total") - F.col(value)) / others).alias("neighbour_mean"),
    )
