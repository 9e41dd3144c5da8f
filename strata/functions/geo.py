"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Bounding box of the country the marketplace serves (degrees, bounds included).
LAT_MIN, LAT_MAX = -33.8, 5.3
LNG_MIN, LNG_MAX = -74.0, -34.8


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def has_point(lat: Column, lng: Column) -> Column:
    """Both coordinates present and not NaN."""
    return lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)


def inside_country(lat: Column, lng: Column) -> Column:
    return lat.between(LAT_MIN, LAT_MAX) & lng.between(LNG_MIN, LNG_MAX)
