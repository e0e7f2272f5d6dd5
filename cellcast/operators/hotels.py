"""Hotel rows: parsing coordinates, address queries, duplicates and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.functions.address import address_query
from cellcast.functions.coordinates import parse_coordinate, valid_point

HOTEL_COLUMNS = ("Id", "Name", "Address", "City", "Country", "Latitude", "Longitude")
ADDRESS_PARTS = ("Address", "City", "Country")
#: Names that the enrichment gives its own columns, in lower case.
TAKEN_NAMES = frozenset(
    {"geohash", "wthr_date", "avg_tmpr_f", "avg_tmpr_c", "lat", "lng", "year", "month", "day", "query", "status"}
)


def quoted(name: str) -> str:
    """A column name in backticks, so that dots and spaces in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def further_columns(hotels: DataFrame) -> list[str]:
    """Columns that a hotel table has beyond the seven that the jobs use."""
    return [name for name in hotels.columns if name not in HOTEL_COLUMNS and name != "geohash"]


def with_clear_names(hotels: DataFrame) -> DataFrame:
    """The seven hotel columns, then all further ones under names that clash with none of the enrichment's.

    A further column called, say, ``lat`` or ``year`` becomes ``hotel_lat`` or
    ``hotel_year``; so does one that starts with an underscore. Further columns
    of the same name, upper and lower case alike, are numbered.
    """
    used = {name.lower() for name in HOTEL_COLUMNS}
    columns = [F.col(name) for name in HOTEL_COLUMNS]
    for name in [name for name in hotels.columns if name.lower() not in used]:
        clear = f"hotel_{name}" if name.lower() in TAKEN_NAMES or name.startswith("_") else name
        number = 2
        while clear.lower() in used:
            clear, number = f"hotel_{name}_{number}", number + 1
        used.add(clear.lower())
        columns.append(F.col(quoted(name)).alias(clear))
    return hotels.select(*columns)


def coerce_coordinates(df: DataFrame, lat: str = "Latitude", lon: str = "Longitude") -> DataFrame:
    """Cast both coordinates to double; text that is not a number becomes NULL."""
    out = {}
    for name in (lat, lon):
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.NumericType):
            out[name] = F.col(name).cast("double")
        else:
            out[name] = parse_coordinate(F.col(name))
    return df.withColumns(out)


def is_incomplete(lat: str = "Latitude", lon: str = "Longitude"):
    """Column: either parsed coordinate is NULL."""
    return F.col(lat).isNull() | F.col(lon).isNull()


def missing_coordinates(df: DataFrame, lat: str = "Latitude", lon: str = "Longitude") -> DataFrame:
    """Rows lacking either coordinate after parsing; NaN and out-of-range count as present."""
    return df.where(is_incomplete(lat, lon))


def with_address_query(df: DataFrame, parts=ADDRESS_PARTS, name: str = "query") -> DataFrame:
    """Add the geocoder query built from the address parts."""
    return df.withColumn(name, address_query(*parts))


def incomplete_hotels(hotels: DataFrame) -> DataFrame:
    """Parsed hotel rows that need geocoding, with their address query."""
    return with_address_query(missing_coordinates(coerce_coordinates(hotels)))


def address_queries(hotels: DataFrame) -> DataFrame:
    """Id, address parts and the query text of every hotel row."""
    return with_address_query(hotels.select("Id", *ADDRESS_PARTS))


def dedup_hotels(hotels: DataFrame) -> DataFrame:
    """Drop exact repeats: all columns compared, NULL equal to NULL."""
    return hotels.dropDuplicates()


def id_conflicts(hotels: DataFrame, columns=HOTEL_COLUMNS) -> DataFrame:
    """Ids carried by two or more different rows, with the names they go by."""
    rows = (
        hotels.where(F.col("Id").isNotNull())
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        rows.groupBy("Id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sort_array(F.collect_set("Name")).alias("names"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def place_failure(repaired: DataFrame) -> DataFrame:
    """Add ``reason``: why a repaired row cannot be placed in a cell, NULL if it can."""
    lat, lon = F.col("Latitude"), F.col("Longitude")
    missing = lat.isNull() | lon.isNull()
    query = address_query(*ADDRESS_PARTS)
    return repaired.withColumn(
        "reason",
        F.when(missing & query.isNull(), F.lit("no_query"))
        .when(missing, F.lit("not_geocoded"))
        .when(~valid_point(lat, lon), F.lit("bad_point")),
    )


def split_placeable(repaired: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) of repaired hotels."""
    tagged = place_failure(repaired)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return clean, tagged.where(F.col("reason").isNotNull())


def centroid_fallback(repaired: DataFrame) -> DataFrame:
    """Fill NULL axes from the mean point of well-placed hotels of the same city and country.

    Well-placed rows have a valid point and non-NULL City and Country; the
    centroid counts repeated rows. ``filled`` tells whether an axis came
    from a centroid.
    """
    lat, lon = F.col("Latitude"), F.col("Longitude")
    centroids = (
        repaired.where(valid_point(lat, lon) & F.col("City").isNotNull() & F.col("Country").isNotNull())
        .groupBy("City", "Country")
        .agg(F.avg("Latitude").alias("_c_lat"), F.avg("Longitude").alias("_c_lng"))
    )
    joined = repaired.join(centroids, ["City", "Country"], "left")
    lat_fill = lat.isNull() & F.col("_c_lat").isNotNull()
    lng_fill = lon.isNull() & F.col("_c_lng").isNotNull()
    return joined.select(
        *[F.col(c) for c in HOTEL_COLUMNS[:5]],
        F.coalesce(lat, F.col("_c_lat")).alias("Latitude"),
        F.coalesce(lon, F.col("_c_lng")).alias("Longitude"),
        (lat_fill | lng_fill).alias("filled"),
    )
