"""Unbroken daily series of cells, and a week's forecast from them.

Both work on daily cell means: one row per cell and date with readings. A
cell has at most one row per calendar date, so windows over the dates of one
cell stay small however many readings the cell has.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellcast.operators.cells import MEASURES
from cellcast.sources.workspace import stage_table

#: Days that a forecast reaches beyond its cutoff.
WEEK = 7
#: Temperatures beyond this many °C are faults; the forecast reads them as this many.
MOST_C = 100.0
#: Weight of the plain weekly mean against what the past teaches, in cell-days.
PRIOR = 1.0
FEATURES = ("_one", "_last", "_month", "_ever")


def known(c: Column | str) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))


def daily_series(rollup: DataFrame, measures=MEASURES) -> DataFrame:
    """One row per cell and calendar date from the cell's first cell-day to its last.

    A measure without a known value on a date lies on the straight line
    between the nearest known values before and after it, and is NULL where
    either is lacking. ``has_readings`` tells whether the cell has a row on
    that date in ``rollup``. Each row opens the gap up to the cell's next row,
    so every gap is filled by the task that holds its cell.
    """
    day = F.unix_date(F.col("wthr_date").cast("date"))
    forward = Window.partitionBy("geohash").orderBy("_day")
    upto = forward.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Later rows are read as the earlier ones of the reverse order, which Spark sums up in one pass.
    later = Window.partitionBy("geohash").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)

    def point(m: str) -> Column:
        return F.when(known(m), F.struct(F.col("_day").alias("day"), F.col(m).alias("value")))

    days = rollup.select("geohash", day.alias("_day"), *measures)
    edges = days.withColumns(
        {f"_{m}_before": F.last(point(m), ignorenulls=True).over(upto) for m in measures}
        | {"_next": F.lead("_day").over(forward)}
    ).withColumns({f"_{m}_after": F.last(point(m), ignorenulls=True).over(later) for m in measures})
    dates = F.sequence(F.col("_day"), F.coalesce(F.col("_next") - 1, F.col("_day")))
    filled = edges.withColumn("_date", F.explode(dates))

    def value(m: str) -> Column:
        before, after = F.col(f"_{m}_before"), F.col(f"_{m}_after")
        share = (F.col("_date") - before["day"]) / (after["day"] - before["day"])
        line = before["value"] + (after["value"] - before["value"]) * share
        return F.when(before["day"] == F.col("_date"), before["value"]).otherwise(line)

    return filled.select(
        "geohash",
        F.date_from_unix_date("_date").cast("string").alias("wthr_date"),
        *[value(m).alias(m) for m in measures],
        (F.col("_date") == F.col("_day")).alias("has_readings"),
    )


def _recent(days: DataFrame) -> DataFrame:
    """Each cell-day with what was known of its cell on that day.

    ``_week`` is the mean of the last seven days. The features are how far the
    day itself, the last four weeks and the whole past lie from it.
    """
    past = Window.partitionBy("geohash").orderBy("_day")

    def mean(first: int) -> Column:
        return F.avg("_c").over(past.rangeBetween(first, 0))

    return days.withColumn("_week", mean(1 - WEEK)).withColumns(
        {
            "_one": F.lit(1.0),
            "_last": F.col("_c") - F.col("_week"),
            "_month": mean(1 - 4 * WEEK) - F.col("_week"),
            "_ever": mean(Window.unboundedPreceding) - F.col("_week"),
        }
    )


def _fit(recent: DataFrame) -> list[list[float]]:
    """Least-squares weights of the features for each number of days ahead.

    Spark adds up the products of the features over all cells; what comes back
    is one row of sums for each of the seven days.
    """
    ahead = Window.partitionBy("geohash").orderBy("_day")
    later = [F.first("_c").over(ahead.rangeBetween(k, k)) - F.col("_week") for k in range(1, WEEK + 1)]
    changes = recent.withColumn("_changes", F.array(*later))
    pairs = changes.select(*FEATURES, F.posexplode("_changes").alias("_ahead", "_change")).where("_change IS NOT NULL")
    products = [
        F.sum(F.col(a) * F.col(b)).alias(f"{a}{b}") for a in FEATURES for b in (*FEATURES, "_change")
    ]
    sums = {row["_ahead"]: row for row in pairs.groupBy("_ahead").agg(*products).collect()}
    weights = []
    for k in range(WEEK):
        row = sums.get(k)
        if row is None:
            weights.append([0.0] * len(FEATURES))
            continue
        square = np.array([[row[f"{a}{b}"] for b in FEATURES] for a in FEATURES])
        change = np.array([row[f"{a}_change"] for a in FEATURES])
        weights.append(np.linalg.solve(square + PRIOR * np.eye(len(FEATURES)), change).tolist())
    return weights


def forecast_week(rollup: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Each cell's daily mean °C for the seven dates after ``cutoff``, next to what was measured.

    ``cutoff`` (yyyy-MM-dd) defaults to seven days before the latest date. The
    prediction starts from the mean of the cell's last week and adds a
    correction for each number of days ahead, learned from all cells' readings
    up to the cutoff; later ones play no part in it. A cell without a reading
    near the cutoff is predicted from the latest ones it has. ``last_c`` is the
    latest value up to the cutoff and ``actual_c`` the one measured on the
    date, NULL if there is none.
    """
    usable = rollup.where(known("avg_tmpr_c"))
    clipped = F.greatest(F.lit(-MOST_C), F.least(F.lit(MOST_C), F.col("avg_tmpr_c")))
    days = stage_table(
        usable.select("geohash", F.unix_date(F.col("wthr_date").cast("date")).alias("_day"), "avg_tmpr_c", clipped.alias("_c")),
        "cell-days",
    )
    if cutoff is None:
        latest = days.agg(F.max("_day")).first()[0]
        end = (latest if latest is not None else 0) - WEEK
    else:
        end = (dt.date.fromisoformat(cutoff) - dt.date(1970, 1, 1)).days
    recent = _recent(days.where(F.col("_day") <= end))
    weights = F.array(*[F.array(*map(F.lit, w)) for w in _fit(recent)])
    newest = recent.groupBy("geohash").agg(
        F.max_by(F.struct("_day", "avg_tmpr_c", "_week", *FEATURES), "_day").alias("_at")
    )
    dates = newest.select("geohash", "_at.*", F.explode(F.sequence(F.lit(end + 1), F.lit(end + WEEK))).alias("_date"))
    weight = F.get(weights, F.least(F.col("_date") - F.col("_day"), F.lit(WEEK)) - 1)
    correction = sum((F.col(name) * weight[i] for i, name in enumerate(FEATURES)), F.lit(0.0))
    measured = days.where(F.col("_day").between(end + 1, end + WEEK)).select(
        "geohash", F.col("_day").alias("_date"), F.col("avg_tmpr_c").alias("actual_c")
    )
    return (
        dates.withColumn("pred_c", F.col("_week") + correction)
        .join(measured, ["geohash", "_date"], "left")
        .select(
            "geohash",
            F.date_from_unix_date("_date").cast("string").alias("wthr_date"),
            F.col("avg_tmpr_c").alias("last_c"),
            "actual_c",
            "pred_c",
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: how many predictions could be checked, and the mean absolute error of
    the forecast and of repeating the last value."""
    checked = forecast.where(F.col("actual_c").isNotNull())
    return checked.agg(
        F.count(F.lit(1)).alias("checked"),
        F.avg(F.abs(F.col("pred_c") - F.col("actual_c"))).alias("forecast_error"),
        F.avg(F.abs(F.col("last_c") - F.col("actual_c"))).alias("last_value_error"),
    )
