"""Geohash cells: tagging rows, the daily cell rollup and joins by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.coordinates import least_point, valid_point
from cellcast.functions.dates import is_calendar_date
from cellcast.functions.geohash import cell_index, geohash_from_index
from cellcast.functions.means import mean_of, mean_parts
from cellcast.operators.joins import join_dimension

MEASURES = ("avg_tmpr_f", "avg_tmpr_c")
ROLLUP_COLUMNS = ("wthr_date", "geohash", "avg_tmpr_f", "avg_tmpr_c", "lat", "lng")


def with_geohash(
    df: DataFrame, lat: str, lon: str, precision: int = 4, name: str = "geohash"
) -> DataFrame:
    """Add the geohash cell of each row's point; NULL for unusable points.

    The two cell indices are computed in their own projection and the text
    from them in the next, so each index is evaluated once per row rather
    than once per character.
    """
    col_index, row_index = cell_index(lat, lon, precision)
    staged = df.withColumns({"_cc_x": col_index, "_cc_y": row_index})
    return staged.withColumn(
        name, F.when(F.col("_cc_x").isNotNull(), geohash_from_index(F.col("_cc_x"), F.col("_cc_y"), precision))
    ).drop("_cc_x", "_cc_y")


def usable_readings(
    readings: DataFrame, precision: int = 4, date_col: str = "wthr_date", lat: str = "lat", lon: str = "lng"
) -> DataFrame:
    """Readings with a cell and a valid date, tagged with ``geohash``.

    The filter tests the point's range (which is exactly when the cell is
    not NULL) before the cell is computed, so the geohash is evaluated once
    per kept row and never inside a filter.
    """
    kept = readings.where(valid_point(lat, lon) & is_calendar_date(date_col))
    # Every kept row has a cell; declaring the column non-nullable stops the
    # optimizer from inferring an IS NOT NULL filter for inner joins on it
    # and pushing a second copy of the cell expression down into the scan.
    tagged = with_geohash(kept, lat, lon, precision)
    return tagged.withColumn("geohash", F.coalesce(F.col("geohash"), F.lit("")))


def cell_day_rollup(
    readings: DataFrame,
    precision: int = 4,
    date_col: str = "wthr_date",
    measures=MEASURES,
    lat: str = "lat",
    lon: str = "lng",
) -> DataFrame:
    """Mean of each measure per (date, cell), with the smallest (lat, lng) seen.

    Readings without a cell or with an invalid date are left out. Each
    measure is averaged on its own over its non-NULL values (NaN makes the
    mean NaN), and repeated readings count as often as they occur. Means
    are exact sums (see ``cellcast.functions.means``), so the result does
    not depend on partitioning. The
    point is the group's least (lat, lng) pair, so both coordinates come from
    one reading and the result does not depend on row order.
    """
    kept = usable_readings(readings, precision, date_col, lat, lon)
    aggs = [part for m in measures for part in mean_parts(m, m)]
    aggs.append(least_point(lat, lon).alias("_point"))
    return kept.groupBy(date_col, "geohash").agg(*aggs).select(
        date_col,
        "geohash",
        *[mean_of(m).alias(m) for m in measures],
        F.col("_point.lat").alias("lat"),
        F.col("_point.lng").alias("lng"),
    )


def join_by_cell(
    cell_rows: DataFrame, places: DataFrame, how: str = "left", cell: str = "geohash", **kwargs
) -> DataFrame:
    """Attach to each weather row every place with the same non-NULL cell.

    The weather side is preserved with ``how='left'``: a row whose cell holds
    no place keeps NULL place columns, and places without weather vanish.
    """
    places = places.where(F.col(cell).isNotNull())
    return join_dimension(cell_rows, places, cell, how, **kwargs)
