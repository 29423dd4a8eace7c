"""Distance calculations on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_METRES = 6_371_000.0

Position = tuple[Column, Column, Column]


def position(latitude: Column, longitude: Column) -> Position:
    """Convert to Earth-centred (x, y, z) in metres, continuous at the poles and the date line."""
    latitude = radians(latitude)
    longitude = radians(longitude)
    axis_distance = EARTH_RADIUS_METRES * cos(latitude)
    return (
        axis_distance * cos(longitude),
        axis_distance * sin(longitude),
        EARTH_RADIUS_METRES * sin(latitude),
    )


def squared_chord(left: Position, right: Position) -> Column:
    """Compute the squared chord length. A chord never exceeds the great-circle distance."""
    return sum((a - b) * (a - b) for a, b in zip(left, right))


def great_circle_metres(chord_squared: Column) -> Column:
    """Convert a squared chord length to a great-circle distance in metres."""
    diameter = 2 * EARTH_RADIUS_METRES
    sine = sqrt(chord_squared) / diameter
    return diameter * asin(when(sine > 1, 1.0).otherwise(sine))


def chord_metres(surface_metres: float) -> float:
    """Convert a great-circle distance to a chord length in metres."""
    diameter = 2 * EARTH_RADIUS_METRES
    return diameter * math.sin(min(surface_metres / diameter, math.pi / 2))
