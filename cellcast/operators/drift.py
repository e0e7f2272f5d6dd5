"""Reading points held against the other points of their cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellcast.functions.means import mean_of, mean_parts
from cellcast.operators.cells import usable_readings
from cellcast.operators.series import known

#: Day means are added up exactly as long as they fit into this type.
EXACT = "decimal(27,10)"


def point_day_means(readings: DataFrame, precision: int = 4) -> DataFrame:
    """Mean °C of every reading point and date, with the point's cell.

    Readings without a known °C, a cell or a valid date are left out; repeated
    readings count as often as they occur. Grouping takes -0.0 as 0.0.
    """
    kept = usable_readings(readings.where(known("avg_tmpr_c")), precision)
    return (
        kept.groupBy("lat", "lng", "geohash", "wthr_date")
        .agg(*mean_parts("avg_tmpr_c", "c"))
        .select("lat", "lng", "geohash", "wthr_date", mean_of("c").alias("day_c"))
    )


def _split(day_c: Column) -> tuple[Column, Column]:
    """A day mean as an exact decimal, or else (beyond 1e17) as a double; the other part is 0."""
    exact = day_c.try_cast(EXACT)
    return F.coalesce(exact, F.lit(0).cast(EXACT)), F.when(exact.isNull(), day_c).otherwise(F.lit(0.0))


def point_drift(readings: DataFrame, precision: int = 4) -> DataFrame:
    """How far each reading point lies from the other points of its cell on the same dates.

    The mean of a point's peers follows from the sum over its whole cell-day
    less the point itself, so no points are paired and the work grows with
    their number. The sums are decimals, from which one value is taken out
    without a trace. Dates on which a point stands alone in its cell don't
    count; a point without any other date is left out.
    """
    days = point_day_means(readings, precision)
    exact, rest = _split(F.col("day_c"))
    totals = days.groupBy("geohash", "wthr_date").agg(
        F.count(F.lit(1)).alias("_points"), F.sum(exact).alias("_exact"), F.sum(rest).alias("_rest")
    )
    with_peers = days.join(totals.where("_points > 1"), ["geohash", "wthr_date"])
    others = (F.col("_exact") - exact).cast("double") + (F.col("_rest") - rest)
    compared = with_peers.withColumn("peers_day_c", others / (F.col("_points") - 1))
    return (
        compared.groupBy("lat", "lng", "geohash")
        .agg(F.count(F.lit(1)).alias("days"), *mean_parts("day_c", "p"), *mean_parts("peers_day_c", "o"))
        .select("lat", "lng", "geohash", "days", mean_of("p").alias("point_c"), mean_of("o").alias("peers_c"))
        .withColumn("diff_c", F.col("point_c") - F.col("peers_c"))
    )
