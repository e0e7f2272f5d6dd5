"""Coordinate parsing, validity and great-circle distance."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellcast.functions.geohash import in_range

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088

# A signed decimal number, optionally in exponent form, or a special double value, within white space.
NUMBER_PATTERN = r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"


def parse_coordinate(c: Column) -> Column:
    """Read coordinate text as a double; text that is not a number gives NULL.

    Surrounding white space plays no part. Spark's own cast also accepts forms
    such as ``47.5d``, ``0x1p3`` or ``inf``; those are rejected here, so the
    result depends only on the text being a plain decimal number.
    """
    text = c.cast("string")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def valid_point(lat: Column | str, lon: Column | str) -> Column:
    """True when both coordinates are non-NULL, not NaN and within range."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.coalesce(in_range(lat, lon), F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def least_point(lat: str, lng: str) -> Column:
    """Aggregate: the least (lat, lng) of points in range, by latitude, then longitude.

    A minimum over pairs would make Spark sort all rows by group, so both axes
    are put into one whole number of fixed width, and the rows can be hashed.
    Latitudes less than 2**-55 degrees apart count as equal.
    """
    steps = [(F.col(c) * F.lit(2.0**55)).cast("long").cast("decimal(19,0)") for c in (lat, lng)]
    order = steps[0] * F.lit(Decimal(2**64)) + steps[1]
    return F.struct(F.min(lat).alias("lat"), F.min_by(lng, order).alias("lng"))
