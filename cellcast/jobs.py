"""Ready-made jobs over a folder of the job's tables.

Each function takes a SparkSession and the folder holding ``hotel_rows``,
``weather_readings``, ``weather_resend``, ``geocode_lookup`` and
``geocode_responses`` as ``<name>.parquet``, and returns a DataFrame.
Jobs that write (the enrichment and its refreshes) write under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.operators import (
    approx,
    clusters,
    drift,
    geocode,
    grid,
    hotels,
    imputation,
    nearest,
    neighbors,
    repair,
    series,
    temperature,
    weather,
)
from cellcast.operators.cells import cell_day_rollup, join_by_cell, usable_readings, with_geohash
from cellcast.operators.geocode import LookupGeocoder
from cellcast.operators.joins import spread_narrow
from cellcast.plans import enrichment as enrich_plan
from cellcast.plans import refresh
from cellcast.plans.enrichment import ENRICHED_COLUMNS
from cellcast.sources.folders import write_split
from cellcast.sources.tables import read_table, table_path
from cellcast.sources.workspace import scratch_path, stage_table

PRECISION = 4
DEFAULT_YEAR = 2016


def _hotels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hotel_rows")


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_readings")


def _provider(spark: SparkSession, root: str) -> LookupGeocoder:
    return LookupGeocoder(read_table(spark, root, "geocode_lookup"))


def _repaired(spark: SparkSession, root: str) -> DataFrame:
    return repair.repair_coordinates(_hotels(spark, root), _provider(spark, root))


def _tagged(spark: SparkSession, root: str, precision: int = PRECISION) -> DataFrame:
    return enrich_plan.tag_hotels(_repaired(spark, root), precision)


def _rollup(spark: SparkSession, root: str, precision: int = PRECISION) -> DataFrame:
    return cell_day_rollup(_readings(spark, root), precision)


def lookup_provider(spark: SparkSession, root: str) -> LookupGeocoder:
    """The offline geocoder of a table folder."""
    return _provider(spark, root)


def tagged_hotels(spark: SparkSession, root: str, precision: int = PRECISION) -> DataFrame:
    """Every hotel row repaired with the offline geocoder and tagged with its cell."""
    return _tagged(spark, root, precision)


def _year(year):
    return None if year in (None, "all") else int(year)


# Hotels and coordinates


def coordinate_coercion(spark: SparkSession, root: str) -> DataFrame:
    """Hotel rows with coordinates parsed to doubles; bad text becomes NULL."""
    return hotels.coerce_coordinates(_hotels(spark, root)).select(*hotels.HOTEL_COLUMNS)


def incomplete_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Hotel rows lacking a parsed coordinate, with their address query."""
    return hotels.incomplete_hotels(_hotels(spark, root)).select(*hotels.HOTEL_COLUMNS, "query")


def hotel_address_query(spark: SparkSession, root: str) -> DataFrame:
    """The geocoder query text of every hotel row."""
    return hotels.address_queries(_hotels(spark, root))


def hotel_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Hotel rows without exact repeats."""
    return hotels.dedup_hotels(_hotels(spark, root))


def hotel_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids that stand for more than one different hotel row."""
    return hotels.id_conflicts(_hotels(spark, root))


def hotel_coordinate_repair(spark: SparkSession, root: str) -> DataFrame:
    """Hotel rows with missing coordinates filled from the offline geocoder."""
    return _repaired(spark, root)


def coordinate_source_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each repaired coordinate came from."""
    return repair.coordinate_sources(_hotels(spark, root), _provider(spark, root))


def coordinate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rows lacking coordinates before and after repair."""
    return repair.coordinate_audit(_hotels(spark, root), _provider(spark, root), PRECISION)


def hotel_row_validation(spark: SparkSession, root: str) -> DataFrame:
    """Repaired hotel rows that cannot be placed in a cell, written apart from the clean rows."""
    clean, quarantined = hotels.split_placeable(_repaired(spark, root))
    return write_split(clean, quarantined, scratch_path(spark, "hotels-clean"), scratch_path(spark, "hotels-quarantine"))


def city_centroid_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Repaired hotels with missing axes filled from their city's centroid."""
    return hotels.centroid_fallback(_repaired(spark, root))


def hotel_geohash(spark: SparkSession, root: str, precision: int = PRECISION) -> DataFrame:
    """Repaired hotel rows with their geohash cell."""
    return _tagged(spark, root, precision)


def hotel_cell_density(spark: SparkSession, root: str) -> DataFrame:
    """Hotel rows per cell, to expose dense cells."""
    return grid.cell_density(_tagged(spark, root))


# Geocoding


def geocode_request_batch(spark: SparkSession, root: str) -> DataFrame:
    """Distinct queries of incomplete hotels, with how many rows need each."""
    return geocode.request_batch(_hotels(spark, root))


def geocode_lookup_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct query of incomplete hotels resolved against the offline geocoder."""
    answers = _provider(spark, root).resolve(geocode.distinct_queries(_hotels(spark, root)))
    return geocode.resolved_points(answers)


def geocode_response_parse(spark: SparkSession, root: str) -> DataFrame:
    """Logged geocoder calls with their outcome and first point."""
    return geocode.parse_responses(read_table(spark, root, "geocode_responses"))


def geocode_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Logged geocoder calls summarised per address."""
    return geocode.failure_report(geocode_response_parse(spark, root))


def geocode_cache_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The lookup table merged with successful logged answers, written as a new table and read back."""
    return geocode.write_merged_lookup(
        read_table(spark, root, "geocode_lookup"), geocode_response_parse(spark, root), scratch_path(spark, "geocode-cache")
    )


def geocode_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Distance between complete hotels' own points and the geocoder's."""
    return geocode.disagreement(_hotels(spark, root), read_table(spark, root, "geocode_lookup"))


# Weather


def weather_geohash(spark: SparkSession, root: str, precision: int = PRECISION) -> DataFrame:
    """Weather readings with their geohash cell."""
    return with_geohash(_readings(spark, root), "lat", "lng", precision)


def weather_cell_day_rollup(spark: SparkSession, root: str, precision: int = PRECISION) -> DataFrame:
    """Mean temperatures per (date, cell) with one observed point."""
    return _rollup(spark, root, precision)


def weather_reading_validation(spark: SparkSession, root: str) -> DataFrame:
    """Readings that cannot be used, with the reason, written apart from the clean readings."""
    clean, quarantined = weather.split_readings(_readings(spark, root))
    return write_split(clean, quarantined, scratch_path(spark, "readings-clean"), scratch_path(spark, "readings-quarantine"))


def weather_distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct date texts with row counts and validity."""
    return weather.distinct_dates(_readings(spark, root))


def weather_duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered more than once."""
    return weather.duplicate_readings(_readings(spark, root))


def weather_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Readings filed later than their own date."""
    return weather.late_arrivals(_readings(spark, root))


def weather_point_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each reading point's cell, date range and counts."""
    return weather.point_catalog(_readings(spark, root), PRECISION)


def cell_day_reading_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per (date, cell), to expose skew."""
    return weather.cell_day_counts(_readings(spark, root), PRECISION)


def weather_monthly_cell_mean(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean temperature per cell over the readings."""
    return weather.monthly_cell_mean(_readings(spark, root), PRECISION)


def weather_resend_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cell-day changes a re-delivery brings to its dates."""
    return weather.resend_changes(_readings(spark, root), read_table(spark, root, "weather_resend"), PRECISION)


def multi_precision_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily cell means at precisions 2, 3 and 4."""
    return grid.multi_precision_rollup(_readings(spark, root), (2, 3, 4))


def approx_distinct_cells_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per date: readings and estimated distinct cells and points."""
    return approx.distinct_cells_per_day(_readings(spark, root), PRECISION)


def approx_temperature_quantiles_per_cell(spark: SparkSession, root: str) -> DataFrame:
    """Per cell: approximate median and 90th percentile of °C."""
    return approx.temperature_quantiles(_readings(spark, root), PRECISION)


def approx_heavy_cells(spark: SparkSession, root: str) -> DataFrame:
    """Cells holding more than 1% of usable readings."""
    return approx.heavy_cells(_readings(spark, root), PRECISION)


# Temperature analytics over the rollup


def cell_temperature_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Hottest and coldest day of each cell."""
    return temperature.temperature_extremes(_rollup(spark, root))


def top_hot_cells_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten warmest cells of each day."""
    return temperature.top_cells_per_day(_rollup(spark, root), 10)


def cell_rolling_7day_mean(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling mean of each cell's daily means."""
    return temperature.rolling_mean(_rollup(spark, root), 7)


def cell_day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in each cell's mean °C since its previous date."""
    return temperature.day_over_day(_rollup(spark, root))


def cell_temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Cell-days more than three standard deviations from the cell's mean."""
    return temperature.anomalies(_rollup(spark, root))


def cell_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's temperatures on every date from its first to its last, gaps filled."""
    return series.daily_series(_rollup(spark, root))


def cell_temperature_forecast(
    spark: SparkSession, root: str, cutoff: str | None = None, report_path: str | None = None
) -> DataFrame:
    """Each cell's mean °C for the week after ``cutoff``.

    The mean absolute errors of the forecast and of repeating the last value
    are written to ``report_path``, a new table in the work folder by default.
    """
    forecast = stage_table(series.forecast_week(_rollup(spark, root), cutoff), "forecast")
    series.forecast_errors(forecast).write.mode("overwrite").parquet(report_path or scratch_path(spark, "forecast-errors"))
    return forecast


def weather_point_drift(spark: SparkSession, root: str) -> DataFrame:
    """Reading points held against the other points of their cell."""
    return drift.point_drift(_readings(spark, root), PRECISION)


def cell_coverage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per date: cells with readings, those with hotels, hotel rows covered."""
    return temperature.coverage_daily(_rollup(spark, root), _tagged(spark, root))


def country_daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Hotel-weighted mean temperature per country and date."""
    return temperature.country_daily(_rollup(spark, root), _tagged(spark, root))


def hotel_monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per hotel Id and month, the mean of its cell-days."""
    return temperature.hotel_monthly(_rollup(spark, root), _tagged(spark, root))


def hotel_daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct hotel with its cell's daily means."""
    dedup = hotels.dedup_hotels(_hotels(spark, root))
    tagged = enrich_plan.tag_hotels(repair.repair_coordinates(dedup, _provider(spark, root)), PRECISION)
    return temperature.hotel_daily(_rollup(spark, root), tagged)


def hotels_without_weather(spark: SparkSession, root: str) -> DataFrame:
    """Repaired hotels whose cell never has a usable reading."""
    return temperature.hotels_without_weather(_tagged(spark, root), usable_readings(_readings(spark, root), PRECISION))


def geohash_cell_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Box and centre of every cell in use, with readings and hotels inside."""
    return grid.cell_bounds(weather_geohash(spark, root), _tagged(spark, root), PRECISION)


def geohash_precision_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Cell-days and enrichment sizes for precisions 3 to 6."""
    return grid.precision_sweep(_readings(spark, root), _repaired(spark, root), (3, 4, 5, 6))


# Joins and the whole job


def cell_join_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every raw reading paired with every repaired hotel of its cell.

    A dense cell pairs each of its readings with each of its hotels, so the
    readings are spread over all cores first when their scan is narrow.
    """
    readings = with_geohash(spread_narrow(_readings(spark, root)), "lat", "lng", PRECISION).select(
        "geohash", "wthr_date", "lat", "lng", "avg_tmpr_f", "avg_tmpr_c"
    )
    places = _tagged(spark, root).select("geohash", *hotels.HOTEL_COLUMNS)
    return join_by_cell(readings, places, "left").select(*ENRICHED_COLUMNS[:2], "lat", "lng", "avg_tmpr_f",
                                                         "avg_tmpr_c", *hotels.HOTEL_COLUMNS)


def enrichment(spark: SparkSession, root: str, year=DEFAULT_YEAR, precision: int = PRECISION) -> DataFrame:
    """The 13 enrichment columns, computed without writing."""
    readings = _readings(spark, root)
    y = _year(year)
    if y is not None:
        readings = readings.where(F.col("year") == y)
    return enrich_plan.enrich(readings, _tagged(spark, root, precision), precision)


def enriched_date_slice(spark: SparkSession, root: str, date: str = "2016-10-02") -> DataFrame:
    """The enriched rows of one date."""
    return weather.for_date(enrichment(spark, root), date)


def hotel_weather_enrich(spark: SparkSession, root: str, year=DEFAULT_YEAR, precision: int = PRECISION) -> DataFrame:
    """The whole job, written to day folders and read back."""
    return enrich_plan.run(
        spark,
        table_path(root, "hotel_rows"),
        table_path(root, "weather_readings"),
        table_path(root, "geocode_lookup"),
        scratch_path(spark, "enriched"),
        year=_year(year),
        precision=precision,
        quarantine_path=scratch_path(spark, "quarantine"),
    )


def enriched_daily_write(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment written in one write to new day folders, read back."""
    readings = _readings(spark, root).where(F.col("year") == DEFAULT_YEAR)
    return refresh.rewrite_days(readings, _tagged(spark, root), scratch_path(spark, "enriched-daily"))


def enriched_day_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Write the enrichment, then replace the days of a re-delivery with its own enrichment."""
    out = scratch_path(spark, "enriched-rewrite")
    tagged = _tagged(spark, root)
    readings = _readings(spark, root).where(F.col("year") == DEFAULT_YEAR)
    refresh.rewrite_days(readings, tagged, out)
    resend = read_table(spark, root, "weather_resend").where(F.col("year") == DEFAULT_YEAR)
    return refresh.rewrite_days(resend, tagged, out)


def enriched_output_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole job, then check its day folders against counts computed without writing."""
    out = scratch_path(spark, "enriched-audit")
    enrich_plan.run(
        spark,
        table_path(root, "hotel_rows"),
        table_path(root, "weather_readings"),
        table_path(root, "geocode_lookup"),
        out,
    )
    readings = _readings(spark, root).where(F.col("year") == DEFAULT_YEAR)
    expected = refresh.expected_rows_per_date(readings, _tagged(spark, root))
    return refresh.audit_output(spark, out, expected)


def hotel_nearest_reading_point(spark: SparkSession, root: str) -> DataFrame:
    """Each placeable repaired hotel with its nearest reading point by great-circle distance."""
    return nearest.hotel_nearest_points(_repaired(spark, root), _readings(spark, root))


def neighbor_cell_fill(spark: SparkSession, root: str) -> DataFrame:
    """Hotel-dates filled from the closest ring of neighbouring cells with readings."""
    return neighbors.neighbor_fill(_tagged(spark, root), _rollup(spark, root), PRECISION, 3)


def hotel_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Ids grouped by shared addresses, followed through chains."""
    return clusters.id_clusters(_hotels(spark, root))


def temperature_c_imputation(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """°C predicted from °F, place and date.

    The mean absolute error on held-out readings is written to ``report_path``,
    a new table in the work folder by default.
    """
    predicted, error = imputation.impute_c(_readings(spark, root))
    report = spark.range(1).select(F.lit(error).alias("held_out_error"))
    report.write.mode("overwrite").parquet(report_path or scratch_path(spark, "imputation-error"))
    return predicted
