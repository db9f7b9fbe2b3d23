"""Places within reach of each other on the globe, found without comparing every place with every other."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Distance along the surface of a sphere between two positions in degrees; the same in both directions."""
    half_sine = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), F.lit(2.0))
    along = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half_sine(longitude, other_longitude)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_sine(latitude, other_latitude) + along, F.lit(1.0))))


def places_within(places: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Every two different places at most ``radius_km`` apart, in both directions: ``key`` and ``other``.

    ``places`` has ``latitude`` and ``longitude`` in degrees. A position that is missing or beyond 90 or 180 degrees is near
    nothing. The globe is cut into cubes as wide as the straight line between two places at that distance, so that
    places within reach lie in the same cube or in adjoining ones; only these are compared.
    """
    width = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) * 1.000001 + 1e-9
    on_globe = places.where("abs(latitude) <= 90 AND abs(longitude) <= 180").select(key, "latitude", "longitude")
    north, east = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(north) * F.cos(east), F.cos(north) * F.sin(east), F.sin(north)]
    placed = on_globe.select("*", *(F.floor(axis / width).alias(f"cube_{i}") for i, axis in enumerate(axes)))
    around = placed.select(F.col(key).alias("other"), F.col("latitude").alias("other_latitude"), F.col("longitude").alias("other_longitude"), *(f"cube_{i}" for i in range(3)))
    for i in range(3):
        around = around.withColumn(f"cube_{i}", F.explode(F.sequence(F.col(f"cube_{i}") - 1, F.col(f"cube_{i}") + 1)))
    distance = great_circle_km(*map(F.col, ("latitude", "longitude", "other_latitude", "other_longitude")))
    return placed.join(around, [f"cube_{i}" for i in range(3)]).where((F.col(key) != F.col("other")) & (distance <= radius_km)).select(key, "other")
