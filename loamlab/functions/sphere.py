"""Coordinates and distances on a spherical Earth. Angles are in degrees and lengths in kilometres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Compute great-circle distance with the haversine formula, which is accurate at short distances."""
    sin_half_dlat = F.sin(F.radians(to_latitude - latitude) / 2)
    sin_half_dlon = F.sin(F.radians(to_longitude - longitude) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(latitude))
        * F.cos(F.radians(to_latitude))
        * sin_half_dlon
        * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates, which need no special handling at the antimeridian or poles."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return {
        "x": axis_distance * F.cos(F.radians(longitude)),
        "y": axis_distance * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(latitude)),
    }
