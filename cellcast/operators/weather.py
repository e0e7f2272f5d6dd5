"""Weather readings: validation, repeats, late filings, dates and points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.dates import DATE_FORMAT, is_calendar_date
from cellcast.functions.geohash import in_range
from cellcast.functions.means import mean_of, mean_parts
from cellcast.operators.cells import cell_day_rollup, usable_readings

READING_COLUMNS = ("wthr_date", "lat", "lng", "avg_tmpr_f", "avg_tmpr_c", "year", "month", "day")


def reading_failure(readings: DataFrame) -> DataFrame:
    """Add ``reason``, the first failed check, or NULL for a usable reading.

    'bad_date' for a NULL or invalid date, 'no_point' for a NULL coordinate,
    'bad_point' for NaN or out-of-range coordinates. (0, 0) points and NULL
    or NaN temperatures pass.
    """
    lat, lng = F.col("lat"), F.col("lng")
    return readings.withColumn(
        "reason",
        F.when(~is_calendar_date("wthr_date"), F.lit("bad_date"))
        .when(lat.isNull() | lng.isNull(), F.lit("no_point"))
        .when(~in_range(lat, lng), F.lit("bad_point")),
    )


def split_readings(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean readings, quarantined readings with ``reason``)."""
    tagged = reading_failure(readings)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def duplicate_readings(readings: DataFrame, columns=READING_COLUMNS, rows_per_task: int = 500_000) -> DataFrame:
    """Groups of rows equal in every column (NULL = NULL, NaN = NaN) with two or more copies.

    Nearly every row is a group of its own, which a task keeps in memory. So the
    rows are first dealt over as many tasks as their number asks for.
    """
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, math.ceil(readings.count() / rows_per_task))
    return (
        readings.repartition(tasks, *columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def filed_date():
    """The filing date given by the ``year``, ``month`` and ``day`` folder columns."""
    text = F.format_string("%04d-%02d-%02d", F.col("year"), F.col("month"), F.col("day"))
    return F.try_to_date(text, DATE_FORMAT)


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Readings filed under a folder later than their own date, with the delay in days."""
    dated = readings.where(is_calendar_date("wthr_date")).select(
        "wthr_date",
        "lat",
        "lng",
        "avg_tmpr_f",
        "avg_tmpr_c",
        filed_date().alias("filed"),
        F.datediff(filed_date(), F.try_to_date("wthr_date", DATE_FORMAT)).alias("days_late"),
    )
    return dated.where(F.col("days_late") >= 1)


def for_date(df: DataFrame, date: str, date_col: str = "wthr_date") -> DataFrame:
    """Rows of one date; the equality is pushed down to the scan below any rollup or join."""
    return df.where(F.col(date_col) == date)


def distinct_dates(readings: DataFrame, date_col: str = "wthr_date") -> DataFrame:
    """Each non-NULL date text with its row count and whether it is a real date."""
    return (
        readings.where(F.col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("valid", is_calendar_date(date_col))
    )


def point_catalog(readings: DataFrame, precision: int = 4) -> DataFrame:
    """Per reading point: cell, first and last date, days, readings and busiest day."""
    per_day = (
        usable_readings(readings, precision)
        .groupBy("lat", "lng", "wthr_date")
        .agg(F.count(F.lit(1)).alias("n"), F.min("geohash").alias("geohash"))
    )
    return per_day.groupBy("lat", "lng").agg(
        F.min("geohash").alias("geohash"),
        F.min("wthr_date").alias("first_date"),
        F.max("wthr_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("readings"),
        F.max("n").alias("per_day_max"),
    )


def cell_day_counts(readings: DataFrame, precision: int = 4) -> DataFrame:
    """Readings, distinct points and NULL temperatures per (date, cell)."""
    return (
        usable_readings(readings, precision)
        .groupBy("wthr_date", "geohash")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("lat", "lng").alias("points"),
            F.count_if(F.col("avg_tmpr_f").isNull()).alias("null_f"),
            F.count_if(F.col("avg_tmpr_c").isNull()).alias("null_c"),
        )
    )


def monthly_cell_mean(readings: DataFrame, precision: int = 4) -> DataFrame:
    """Per (month, cell): readings, distinct days and the mean over the readings themselves."""
    return (
        usable_readings(readings, precision)
        .withColumn("month", F.substr(F.col("wthr_date"), F.lit(1), F.lit(7)))
        .groupBy("month", "geohash")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("wthr_date").alias("days"),
            *mean_parts("avg_tmpr_f", "f"),
            *mean_parts("avg_tmpr_c", "c"),
        )
        .select("month", "geohash", "readings", "days", mean_of("f").alias("mean_f"), mean_of("c").alias("mean_c"))
    )


def resend_changes(original: DataFrame, resend: DataFrame, precision: int = 4) -> DataFrame:
    """Compare the cell-day means of a re-delivery with the original for its dates."""
    new = cell_day_rollup(resend, precision)
    dates = usable_readings(resend, precision).select("wthr_date").distinct()
    old = cell_day_rollup(original.join(dates, "wthr_date", "left_semi"), precision)
    o = old.select("wthr_date", "geohash", F.col("avg_tmpr_f").alias("old_f"), F.col("avg_tmpr_c").alias("old_c"),
                   F.lit(True).alias("_old"))
    n = new.select("wthr_date", "geohash", F.col("avg_tmpr_f").alias("new_f"), F.col("avg_tmpr_c").alias("new_c"),
                   F.lit(True).alias("_new"))
    both = o.join(n, ["wthr_date", "geohash"], "full")
    same = F.col("old_f").eqNullSafe(F.col("new_f")) & F.col("old_c").eqNullSafe(F.col("new_c"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("wthr_date", "geohash", "old_f", "old_c", "new_f", "new_c", change.alias("change"))
