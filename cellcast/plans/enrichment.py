"""The enrichment job: daily mean temperature per cell, with the hotels in it.

::

    hotels -> stage as Parquet -> repair coordinates -> geohash ------------+
                                                                            | places
    readings -> quarantine unusable -> geohash -> mean per (date, cell) -> LEFT JOIN on cell
                                                                            -> day folders

Readings are averaged per cell and day before the join, so a dense cell
contributes one row per hotel and day rather than one per reading and
hotel. Weather is the preserved side: a cell-day without hotels keeps one
row with NULL hotel columns, and hotels without readings do not appear.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.operators.cells import cell_day_rollup, join_by_cell, with_geohash
from cellcast.operators.geocode import LookupGeocoder
from cellcast.operators.hotels import HOTEL_COLUMNS, further_columns, quoted, with_clear_names
from cellcast.operators.repair import repair_coordinates
from cellcast.operators.weather import split_readings
from cellcast.sources.csv_stage import read_hotels_csv, stage_parquet
from cellcast.sources.folders import DAILY_COLUMNS, read_daily, with_daily_folders, write_daily
from cellcast.sources.tables import read_weather
from cellcast.sources.workspace import scratch_path, stage_table

#: Hotels, and days, that one task writes at most, about: each task writes one file for each of its days.
HOTELS_PER_TASK, DAYS_PER_TASK = 125_000, 8

ENRICHED_COLUMNS = (
    "geohash",
    "wthr_date",
    "avg_tmpr_f",
    "avg_tmpr_c",
    "lat",
    "lng",
    "Id",
    "Name",
    "Address",
    "City",
    "Country",
    "Latitude",
    "Longitude",
)

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("geohash", T.StringType()),
        T.StructField("wthr_date", T.StringType()),
        T.StructField("avg_tmpr_f", T.DoubleType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("Id", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Address", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
    ]
)


def enriched_schema(hotels: DataFrame) -> T.StructType:
    """Columns of the written output for these hotels: the usual 13 and any further hotel columns."""
    return T.StructType([*ENRICHED_SCHEMA.fields, *[hotels.schema[name] for name in further_columns(hotels)]])


def tag_hotels(repaired: DataFrame, precision: int = 4) -> DataFrame:
    """Repaired hotels with their geohash cell."""
    return with_geohash(repaired, "Latitude", "Longitude", precision)


def prepare_hotels(
    hotels: DataFrame, provider, precision: int = 4, materialize_to: str | None = None
) -> DataFrame:
    """Repair and tag hotels; with ``materialize_to``, write them once and read them back.

    Writing the repaired table means the geocoder is asked once per run,
    however many actions use the hotels afterwards, and its measured size
    decides whether the join broadcasts it.
    """
    tagged = tag_hotels(repair_coordinates(hotels, provider), precision)
    if materialize_to is None:
        return tagged
    tagged.write.mode("overwrite").parquet(materialize_to)
    return hotels.sparkSession.read.parquet(materialize_to)


def attach_hotels(cell_days: DataFrame, tagged_hotels: DataFrame, **join_options) -> DataFrame:
    """Cell-days joined to the hotels of each cell: the 13 enrichment columns, then further hotel columns."""
    further = [quoted(name) for name in further_columns(tagged_hotels)]
    places = tagged_hotels.select("geohash", *HOTEL_COLUMNS, *further)
    return join_by_cell(cell_days, places, "left", **join_options).select(*ENRICHED_COLUMNS, *further)


def attach_hotels_by_day(cell_days: DataFrame, tagged_hotels: DataFrame, hotels_per_task: int = HOTELS_PER_TASK) -> DataFrame:
    """The rows of ``attach_hotels`` with their folder columns, lying together by day.

    The result has a row for every hotel and day, far more than the two inputs.
    So the inputs are dealt out instead of the result: each task gets some of
    the days and some of the cells, and the hotels go to every group of days.
    There they meet as two lists for each cell, and no row of the result is
    shuffled on its way to the day folders. Cells with many hotels are cut into
    pieces.
    """
    days = stage_table(cell_days, "cell-days")
    further = [quoted(name) for name in further_columns(tagged_hotels)]
    places = tagged_hotels.where(F.col("geohash").isNotNull()).select("geohash", *HOTEL_COLUMNS, *further)

    most = max(hotels_per_task // 4, 1)
    per_cell = stage_table(places.groupBy("geohash").agg(F.count(F.lit(1)).alias("_n")), "hotels-per-cell")
    large = F.broadcast(per_cell.where(F.col("_n") > most).select("geohash", F.ceil(F.col("_n") / most).cast("int").alias("_pieces")))
    hotels = per_cell.agg(F.sum("_n")).first()[0] or 0
    rows, dates = days.agg(F.count(F.lit(1)), F.count_distinct("wthr_date")).first()
    parts = max(math.ceil((hotels + rows / max(dates, 1)) / hotels_per_task), 1)
    groups = max(math.ceil(dates / DAYS_PER_TASK), 1)

    pieces = F.coalesce("_pieces", F.lit(1))
    day = F.struct(*ENRICHED_COLUMNS[1:6], *DAILY_COLUMNS, "_pieces")
    hotel = F.struct(*HOTEL_COLUMNS, *further)
    weather = (
        with_daily_folders(days)
        .join(large, "geohash", "left")
        .withColumn("_piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
        .select("geohash", "_piece", F.pmod(F.unix_date(F.col("wthr_date").cast("date")), F.lit(groups)).alias("_group"), day.alias("_day"))
    )
    piece = F.pmod(F.xxhash64(*[F.col(quoted(name)) for name in places.columns]), pieces).cast("int")
    placed = places.join(large, "geohash", "left").select(
        "geohash", piece.alias("_piece"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_group"), hotel.alias("_hotel")
    )
    part = F.pmod(F.xxhash64("geohash") + F.col("_piece"), F.lit(parts))
    met = (
        weather.unionByName(placed, allowMissingColumns=True)
        .withColumn("_task", F.col("_group") * parts + part)
        # More partitions than tasks are needed, so that few groups and parts share one.
        .repartition(4 * groups * parts, "_task")
        .groupBy("_task", "geohash", "_piece")
        .agg(F.collect_list("_day").alias("_days"), F.collect_list("_hotel").alias("_hotels"))
        .select("geohash", F.explode("_days").alias("_day"), "_hotels")
        # A cell in pieces has hotels, so where one of its pieces is empty there is no row to write.
        .where(F.col("_day._pieces").isNull() | (F.size("_hotels") > 0))
        .select("geohash", "_day", F.explode_outer("_hotels").alias("_hotel"))
    )
    return met.select("geohash", "_day.*", "_hotel.*").select(*ENRICHED_COLUMNS, *further, *DAILY_COLUMNS)


def write_enriched(cell_days: DataFrame, tagged_hotels: DataFrame, output_path: str) -> None:
    """Replace the day folders of the dates in ``cell_days`` by these cell-days with their hotels."""
    write_daily(attach_hotels_by_day(cell_days, tagged_hotels), output_path, "wthr_date", True)


def enrich(readings: DataFrame, tagged_hotels: DataFrame, precision: int = 4, **join_options) -> DataFrame:
    """Cell-day means of the readings, joined to the hotels of each cell."""
    return attach_hotels(cell_day_rollup(readings, precision), tagged_hotels, **join_options)


def run(
    spark: SparkSession,
    hotels_path: str,
    weather_path: str,
    lookup_path: str | None,
    output_path: str,
    year: int | None = 2016,
    precision: int = 4,
    hotels_format: str = "parquet",
    staging_path: str | None = None,
    quarantine_path: str | None = None,
    provider=None,
) -> DataFrame:
    """Run the whole job and return the written output read back.

    Hotels (CSV or Parquet) are staged as Parquet, repaired with the
    geocoder (the lookup table at ``lookup_path`` unless ``provider`` is
    given) and tagged; readings filed under ``year`` (all when None) are
    checked, unusable ones written to ``quarantine_path`` (the folder
    ``_quarantine`` of the output by default, which Spark passes over when it
    reads the output), and the rest rolled up and joined. The output replaces
    only the day folders of dates present. Further hotel columns follow the
    usual ones. Cloud locations work the same way once the session has their
    credentials (see ``cellcast.sources.cloud``).
    """
    if provider is None and lookup_path is None:
        raise ValueError("missing coordinates need a geocoder: give lookup_path or provider")
    if hotels_format == "csv":
        raw = read_hotels_csv(spark, hotels_path)
    else:
        raw = spark.read.parquet(hotels_path)
    staged = stage_parquet(with_clear_names(raw), staging_path or scratch_path(spark, "hotels-staged"))
    if provider is None:
        provider = LookupGeocoder(spark.read.parquet(lookup_path))
    hotels = prepare_hotels(staged, provider, precision, scratch_path(spark, "hotels-repaired"))
    clean, quarantined = split_readings(read_weather(spark, weather_path, year))
    quarantined.write.mode("overwrite").parquet(quarantine_path or f"{output_path.rstrip('/')}/_quarantine")
    write_enriched(cell_day_rollup(clean, precision), hotels, output_path)
    return read_daily(spark, output_path, enriched_schema(hotels))
