"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float) -> Column:
    """Haversine distance between two points given in degrees, in the unit of ``radius``."""
    dlat, dlon = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    h = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * radius) * F.asin(F.sqrt(h))
