"""Daily series, forecasts and drift against brute force and their own laws."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from cellcast import jobs
from cellcast.operators.cells import cell_day_rollup
from cellcast.operators.drift import point_drift
from cellcast.operators.series import daily_series, forecast_errors, forecast_week
from tests.conftest import data_dir

ROLLUP = "wthr_date string, geohash string, avg_tmpr_f double, avg_tmpr_c double"
READINGS = "wthr_date string, lat double, lng double, avg_tmpr_f double, avg_tmpr_c double"


def test_series_fills_gaps_but_never_reaches_beyond_known_values(spark):
    rows = [("2016-02-27", "a", None, 1.0), ("2016-03-02", "a", 10.0, float("nan")), ("2016-03-04", "a", 20.0, 7.0)]
    rows += [("2016-03-05", "a", None, None), ("2016-02-28", "b", float("inf"), 3.0)]
    got = daily_series(spark.createDataFrame(rows, ROLLUP)).orderBy("geohash", "wthr_date").collect()
    a = [r for r in got if r.geohash == "a"]
    assert [r.wthr_date for r in a] == [f"2016-02-{d}" for d in (27, 28, 29)] + [f"2016-03-0{d}" for d in range(1, 6)]
    assert [r.avg_tmpr_f for r in a] == [None] * 4 + [10.0, 15.0, 20.0, None]
    assert [r.avg_tmpr_c for r in a] == pytest.approx([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, None])
    assert [r.has_readings for r in a] == [True, False, False, False, True, False, True, True]
    assert [tuple(r) for r in got if r.geohash == "b"] == [("b", "2016-02-28", None, 3.0, True)]


def test_series_of_nothing_is_empty(spark):
    assert daily_series(spark.createDataFrame([], ROLLUP)).count() == 0


def test_drift_takes_one_faulty_sensor_out_of_its_peers(spark):
    """A sensor with an absurd value must not blur what its peers are compared with."""
    rng = random.Random(3)
    points = [(47.5 + i / 1000, 19.05) for i in range(12)]
    days = {(p, d): rng.uniform(-5, 30) for p in points for d in range(1, 9) if rng.random() < 0.8}
    days[points[0], 1] = 1e15
    days[points[1], 2] = -1e200
    rows = [(f"2016-08-0{d}", *p, None, c) for (p, d), c in days.items() for _ in range(rng.randint(1, 3))]
    rows += [("2016-08-01", -0.0, 5.0, None, 1.0), ("2016-08-01", 0.0, 5.0, None, 3.0), ("2016-08-01", 0.001, 5.0, None, 4.0)]
    got = {(r.lat, r.lng): r for r in point_drift(spark.createDataFrame(rows, READINGS)).collect()}
    assert got[0.0, 5.0].diff_c == -2.0 and got[0.0, 5.0].days == 1
    for p in points:
        own, peers = [], []
        for d in range(1, 9):
            others = [c for (q, e), c in days.items() if e == d and q != p]
            if (p, d) in days and others:
                own.append(days[p, d])
                peers.append(math.fsum(others) / len(others))
        row = got[p]
        assert row.days == len(own)
        assert row.point_c == pytest.approx(sum(own) / len(own), rel=1e-9)
        assert row.peers_c == pytest.approx(sum(peers) / len(peers), rel=1e-9, abs=1e-6)


def test_forecast_beats_the_last_value_and_never_looks_ahead(spark):
    readings = spark.read.parquet(os.path.join(data_dir(), "sf0.01", "weather_readings.parquet"))
    rollup = cell_day_rollup(readings).persist()
    for cutoff in ("2016-10-10", "2017-01-24"):
        forecast = forecast_week(rollup, cutoff).persist()
        errors = forecast_errors(forecast).first()
        assert errors.checked >= 100 and errors.forecast_error <= 0.9 * errors.last_value_error
        later = F.col("wthr_date") > cutoff
        changed = rollup.withColumn("avg_tmpr_c", F.when(later, 99.0).otherwise(F.col("avg_tmpr_c")))
        keys = ["geohash", "wthr_date"]
        both = forecast.join(forecast_week(changed, cutoff).select(*keys, F.col("pred_c").alias("again")), keys)
        assert both.count() == forecast.count() == 7 * rollup.where(~later & F.col("avg_tmpr_c").isNotNull()).select("geohash").distinct().count()
        assert both.where("abs(pred_c - again) > 1e-9").isEmpty()
        forecast.unpersist()
    rollup.unpersist()


def test_forecast_of_few_and_absurd_values_stays_a_number(spark):
    rows = [("2016-08-01", "a", None, 1e250), ("2016-08-09", "b", None, 5.0), ("2016-08-02", "c", None, float("nan"))]
    got = forecast_week(spark.createDataFrame(rows, ROLLUP), "2016-08-09").collect()
    assert {r.geohash for r in got} == {"a", "b"} and len(got) == 14
    assert all(abs(r.pred_c) <= 200 for r in got)
    assert forecast_week(spark.createDataFrame([], ROLLUP)).count() == 0


def test_forecast_job_reports_its_errors(spark, small_root, scratch):
    jobs.cell_temperature_forecast(spark, small_root, report_path=f"{scratch}/errors")
    assert spark.read.parquet(f"{scratch}/errors").columns == ["checked", "forecast_error", "last_value_error"]
