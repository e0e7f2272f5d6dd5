"""Column expressions: geohash cells, coordinate parsing, dates and distances.

Each function returns a ``pyspark.sql.Column`` built only from Spark's
built-in functions, so it runs inside whole-stage code generation with no
Python evaluation.
"""

from cellcast.functions.address import address_query
from cellcast.functions.coordinates import (
    EARTH_RADIUS_KM,
    haversine_km,
    parse_coordinate,
    valid_point,
)
from cellcast.functions.dates import is_calendar_date
from cellcast.functions.geohash import (
    cell_box,
    cell_index,
    geohash,
    geohash_from_index,
    grid_size,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "address_query",
    "cell_box",
    "cell_index",
    "geohash",
    "geohash_from_index",
    "grid_size",
    "haversine_km",
    "is_calendar_date",
    "parse_coordinate",
    "valid_point",
]
