"""Geographic expressions, evaluated JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres (IUGG), used for all great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres on a sphere, by the haversine formula."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in metres."""
    return haversine_km(lat1, lon1, lat2, lon2, radius_km) * F.lit(1000.0)


def grid_cell(c: Column, cell_deg: float) -> Column:
    """Index of the grid cell holding a coordinate: floor(c / cell), toward minus infinity."""
    return F.floor(c / F.lit(cell_deg)).cast("bigint")
