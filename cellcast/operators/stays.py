"""The weather that guests had during their stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.operators.series import known


def hotel_cells(tagged: DataFrame) -> DataFrame:
    """One cell per hotel Id, the smallest where its rows lie in several."""
    return tagged.where("Id IS NOT NULL AND geohash IS NOT NULL").groupBy("Id").agg(F.min("geohash").alias("geohash"))


def stay_weather(stays: DataFrame, cells: DataFrame, rollup: DataFrame) -> DataFrame:
    """``stays`` with the mean temperature of their dates and the change from the first to the last.

    A stay has a hotel ``Id``, an ``arrival`` (yyyy-MM-dd) and a number of
    ``days``, arrival included. ``known_days`` counts the dates on which the
    hotel's cell has a temperature; ``mean_c`` is their plain mean and NULL
    without any, ``trend_c`` is NULL unless both the first and the last date
    have one. Stays at unknown hotels are kept, with 0 known days.

    Stays in the same cell over the same dates had the same weather, so it is
    looked up once for each such period. Their number is bounded by cells,
    dates and lengths, however many stays a popular hotel has.
    """
    period = ["geohash", "arrival", "days"]
    placed = stays.join(cells.select("Id", "geohash"), "Id", "left")
    first = F.unix_date(F.col("arrival").cast("date"))
    dates = (
        placed.where("geohash IS NOT NULL AND days > 0").select(*period).distinct()
        .withColumn("_nth", F.explode(F.sequence(F.lit(1), F.col("days"))))
        .withColumn("wthr_date", F.date_from_unix_date(first + F.col("_nth") - 1).cast("string"))
    )
    daily = rollup.where(known("avg_tmpr_c")).select("geohash", "wthr_date", F.col("avg_tmpr_c").alias("_c"))
    weather = dates.join(daily, ["geohash", "wthr_date"]).groupBy(*period).agg(
        F.count(F.lit(1)).cast("int").alias("known_days"),
        F.avg("_c").alias("mean_c"),
        (F.max(F.when(F.col("_nth") == F.col("days"), F.col("_c"))) - F.max(F.when(F.col("_nth") == 1, F.col("_c")))).alias("trend_c"),
    )
    return placed.join(weather, period, "left").withColumn("known_days", F.coalesce("known_days", F.lit(0)))
