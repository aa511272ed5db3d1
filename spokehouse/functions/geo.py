"""Geometry on a spherical earth.

Spatial searches use Cartesian coordinates: ``x``, ``y`` and ``z`` in metres from the earth's
centre. Chord distance is a lower bound on great-circle distance, and a 3D grid has no
discontinuity at the poles or the antimeridian.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6_371_000
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are within range."""
    return F.expr("abs(latitude) <= 90 AND abs(longitude) <= 180")


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Add ``x``, ``y`` and ``z`` columns computed from ``latitude`` and ``longitude``."""
    xy_radius = f"{EARTH_RADIUS} * cos(radians(latitude))"
    return df.selectExpr(
        "*",
        f"{xy_radius} * cos(radians(longitude)) AS x",
        f"{xy_radius} * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS} * sin(radians(latitude)) AS z",
    )


def great_circle_distance(prefix: str) -> Column:
    """Return the distance in metres from a row's location to ``<prefix>latitude``, ``<prefix>longitude``."""
    haversine = f"""pow(sin(radians({prefix}latitude - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians({prefix}latitude))
        * pow(sin(radians({prefix}longitude - longitude) / 2), 2)"""
    return F.expr(
        f"{2 * EARTH_RADIUS} * asin(sqrt(IF({haversine} > 1, 1D, {haversine})))"
    )
