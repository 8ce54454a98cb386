"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import ColumnOrName, clip

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance in kilometers between two points given in degrees."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.sin((F.radians(end) - F.radians(start)) / 2) ** 2

    hav_angle = haversine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * haversine(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clip(hav_angle, 0.0, 1.0)))
