"""Repairing hotel coordinates from a geocoder.

Only incomplete rows are geocoded, each distinct address query once; the
answers are joined back by query, so every input row is kept, repeated and
NULL Ids included, and each row is repaired from its own address. A present
axis is never replaced, so a point may mix its own latitude with a geocoded
longitude.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.geohash import geohash
from cellcast.operators.hotels import (
    HOTEL_COLUMNS,
    coerce_coordinates,
    further_columns,
    is_incomplete,
    quoted,
    with_address_query,
)


def attach_patches(df: DataFrame, patches: DataFrame, key: str) -> DataFrame:
    """Attach correction rows by key, keeping every original row.

    ``patches`` must hold at most one row per key, so no row is multiplied.
    """
    return df.join(patches, key, "left")


def fill_from(df: DataFrame, fallbacks: dict[str, str]) -> DataFrame:
    """Fill each NULL target column from its fallback column, then drop the fallbacks.

    Each target is filled on its own, so a row may keep one of its own values
    and take the other from the fallback.
    """
    filled = df.withColumns({t: F.coalesce(F.col(t), F.col(f)) for t, f in fallbacks.items()})
    return filled.drop(*fallbacks.values())


def repair_with_sources(hotels: DataFrame, provider, answers: DataFrame | None = None) -> DataFrame:
    """Repaired rows plus ``query``, the parsed axes ``_own_lat``/``_own_lng`` and provider status.

    Further hotel columns follow the seven that the repair uses, unchanged.
    """
    parsed = with_address_query(coerce_coordinates(hotels))
    if answers is None:
        queries = parsed.where(is_incomplete() & F.col("query").isNotNull()).select("query").distinct()
        answers = provider.resolve(queries)
    answers = answers.select(
        "query", F.col("lat").alias("_g_lat"), F.col("lng").alias("_g_lng"), F.col("status").alias("_g_status")
    )
    own = parsed.withColumns({"_own_lat": F.col("Latitude"), "_own_lng": F.col("Longitude")})
    joined = attach_patches(own, answers, "query")
    repaired = fill_from(joined, {"Latitude": "_g_lat", "Longitude": "_g_lng"})
    further = [quoted(name) for name in further_columns(hotels)]
    return repaired.select(*HOTEL_COLUMNS, *further, "query", "_own_lat", "_own_lng", "_g_status")


def repair_coordinates(hotels: DataFrame, provider, answers: DataFrame | None = None) -> DataFrame:
    """One repaired row per input row: coordinates as doubles, all other hotel columns unchanged."""
    return repair_with_sources(hotels, provider, answers).drop("query", "_own_lat", "_own_lng", "_g_status")


def coordinate_sources(hotels: DataFrame, provider) -> DataFrame:
    """Where each repaired axis came from: 'own', 'geocoder' or 'missing'."""

    def source(own: str, final: str):
        return (
            F.when(F.col(own).isNotNull(), F.lit("own"))
            .when(F.col(final).isNotNull(), F.lit("geocoder"))
            .otherwise(F.lit("missing"))
        )

    return repair_with_sources(hotels, provider).select(
        "Id",
        "query",
        "Latitude",
        "Longitude",
        source("_own_lat", "Latitude").alias("lat_source"),
        source("_own_lng", "Longitude").alias("lng_source"),
    )


def coordinate_audit(hotels: DataFrame, provider, precision: int = 4) -> DataFrame:
    """Rows, and rows still lacking a usable coordinate, before and after repair."""
    r = repair_with_sources(hotels, provider)
    return r.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("_own_lat").isNull() | F.col("_own_lng").isNull()).alias("incomplete_before"),
        F.count_if(F.col("Latitude").isNull() | F.col("Longitude").isNull()).alias("incomplete_after"),
        F.count_if(geohash("Latitude", "Longitude", precision).isNull()).alias("no_cell_after"),
    )
