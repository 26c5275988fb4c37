"""Great-circle geometry on a sphere, as Spark expressions.

Distances follow the haversine formula on a sphere of radius 6371 km:
``2 R atan2(sqrt(h), sqrt(max(1 - h, 0)))`` with
``h = sin²(Δlat/2) + cos(lat1) cos(lat2) sin²(Δlon/2)``.  Clamping ``1 - h`` at
zero keeps antipodal pairs from turning into NaN through rounding.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.util import as_col

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; NULL when any coordinate is NULL."""
    lat1, lon1, lat2, lon2 = (as_col(c) for c in (lat1, lon1, lat2, lon2))
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    h = (F.pow(F.sin(half_dlat), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_dlon), 2))
    return 2 * radius_km * F.atan2(F.sqrt(h), F.sqrt(F.greatest(1 - h, F.lit(0.0))))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a point on the unit sphere."""
    phi, lam = F.radians(as_col(lat)), F.radians(as_col(lon))
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_km(distance_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Straight-line distance through the unit sphere for a surface distance."""
    angle = min(distance_km / radius_km, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def is_located(lat, lon) -> Column:
    """True when both coordinates are present and finite."""
    lat, lon = as_col(lat), as_col(lon)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return finite(lat) & finite(lon)
