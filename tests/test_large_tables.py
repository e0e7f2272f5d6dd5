"""Plans that have to hold for large tables: what is sorted, shuffled and kept in memory."""

from __future__ import annotations
from cellcast.operators.weather import duplicate_readings
from tests.compare import diff_rows

READINGS = "wthr_date string, lat double, lng double, avg_tmpr_f double, avg_tmpr_c double, year int, month int, day int"
HOTELS = "Id bigint, Name string, Address string, City string, Country string, Latitude double, Longitude double, geohash string"
POINTS = [(-0.5, 3.0), (-0.5, -0.25), (-0.25, -3.0), (90.0, 180.0), (90.0, 179.5), (-90.0, 180.0), (-90.0, -180.0)]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def same(a, b):
    return not diff_rows(a.columns, map(tuple, a.collect()), b.columns, map(tuple, b.collect()))


def test_duplicates_are_counted_in_tasks_of_bounded_size(spark):
    rows = [("2016-08-01", float(i % 90), None, float("nan"), None, 2016, 8, 1) for i in range(100)]
    found = duplicate_readings(spark.createDataFrame(rows, READINGS), rows_per_task=2)
    assert "50), REPARTITION_BY_NUM" in plan(found)
    assert sorted((r.lat, r.copies) for r in found.collect()) == [(float(i), 2) for i in range(10)]
