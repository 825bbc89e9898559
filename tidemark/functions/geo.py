"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from tidemark.functions.columns import ColumnOrName, as_column

# The Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}

Point = tuple[ColumnOrName, ColumnOrName]


def haversine_distance(origin: Point, target: Point, unit: str = "mi") -> Column:
    """Return the great-circle distance between two (latitude, longitude) points in degrees."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {list(UNITS_PER_MILE)}, not {unit!r}")
    lat_term, lon_term = (
        sin(radians(as_column(end) - as_column(start)) / 2) ** 2
        for start, end in zip(origin, target)
    )
    haversine = lat_term + cos(radians(origin[0])) * cos(radians(target[0])) * lon_term
    # Clamp to [0, 1]: rounding error can push the value just out of range and produce NaN.
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_MILES * asin(sqrt(clamped)) * UNITS_PER_MILE[unit]
