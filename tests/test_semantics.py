"""Edge cases of repair, geocoding, rollup, joins and day-folder writes, on rows built here."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from cellcast.operators.cells import cell_day_rollup, join_by_cell
from cellcast.operators.geocode import LookupGeocoder, parse_responses
from cellcast.operators.repair import repair_coordinates
from cellcast.plans.enrichment import ENRICHED_COLUMNS, enrich, tag_hotels

HOTELS = "Id bigint, Name string, Address string, City string, Country string, Latitude string, Longitude string"
READINGS = "wthr_date string, lat double, lng double, avg_tmpr_f double, avg_tmpr_c double"


def hotels(spark, rows):
    return spark.createDataFrame(rows, HOTELS)


def lookup(spark, rows):
    return LookupGeocoder(spark.createDataFrame(rows, "query string, lat double, lng double"))


def test_repaired_hotels_meet_the_daily_mean_of_their_cell(spark):
    rows = [
        (7, "Lighthouse", "3 Dune Road", "Skagen", "Denmark", "57.64911", "10.40744"),
        (8, "Harbour Inn", "9 Quay", "Skagen", "Denmark", "57.65", "NA"),
        (9, "Far Away", "1 Hill", "Elsewhere", "Spain", "42.605", "-5.603"),
    ]
    repaired = repair_coordinates(hotels(spark, rows), lookup(spark, [("9 Quay, Skagen, Denmark", 1.0, 10.41)]))
    readings = [
        ("2016-07-09", 57.6, 10.5, 60.0, 16.0), ("2016-07-09", 57.5, 10.3, 63.0, None), ("2016-07-10", 57.6, 10.5, 59.0, 15.0),
    ]
    out = enrich(spark.createDataFrame(readings, READINGS), tag_hotels(repaired))
    assert list(out.columns) == list(ENRICHED_COLUMNS)
    got = sorted((r.geohash, r.wthr_date, r.avg_tmpr_f, r.avg_tmpr_c, r.Id, r.Latitude) for r in out.collect())
    assert got == [
        ("u4pr", "2016-07-09", 61.5, 16.0, 7, 57.64911), ("u4pr", "2016-07-09", 61.5, 16.0, 8, 57.65),
        ("u4pr", "2016-07-10", 59.0, 15.0, 7, 57.64911), ("u4pr", "2016-07-10", 59.0, 15.0, 8, 57.65),
    ]


def test_repair_fills_each_axis_on_its_own_and_keeps_every_row(spark):
    h = hotels(
        spark,
        [
            (1, "a", "1 X St", "T", "L", "10.5", None),
            (1, "b", "1 X St", "T", "L", "NA", "n/a"),
            (None, "c", "1 X St", "T", "L", "", "20"),
            (None, "c", "1 X St", "T", "L", "", "20"),
            (3, "d", "2 Y St", "T", "L", "NaN", "999"),
            (4, "e", None, None, None, None, None),
            (5, "f", "3 Z St", "T", "L", "47,5", "1"),
        ],
    )
    provider = lookup(spark, [("1 X St, T, L", 11.0, 21.0), ("3 Z St, T, L", None, None)])
    rows = sorted(repair_coordinates(h, provider).collect(), key=lambda r: (r.Name, r.Id or 0))
    assert len(rows) == 7
    got = [(r.Name, r.Latitude, r.Longitude) for r in rows]
    assert got[0] == ("a", 10.5, 21.0)
    assert got[1] == ("b", 11.0, 21.0)
    assert got[2] == ("c", 11.0, 20.0) and got[3] == ("c", 11.0, 20.0)
    assert got[4][0] == "d" and got[4][1] != got[4][1] and got[4][2] == 999.0
    assert got[5] == ("e", None, None)
    assert got[6] == ("f", None, 1.0)


def test_rollup_point_is_least_pair_and_ignores_row_order(spark):
    rows = [
        ("2016-09-01", 1.02, 1.01, None, None),
        ("2016-09-01", 1.01, 1.02, 50.0, None),
        ("2016-09-01", None, 1.0, 99.0, 99.0),
        ("2016-9-1", 1.0, 1.0, 99.0, 99.0),
    ]
    w = spark.createDataFrame(rows, READINGS)
    for df in (w, w.repartition(3), w.orderBy(F.desc("lat"))):
        out = cell_day_rollup(df).collect()
        assert len(out) == 1
        r = out[0]
        assert (r.lat, r.lng) == (1.01, 1.02) and r.avg_tmpr_f == 50.0 and r.avg_tmpr_c is None


def test_rollup_means_are_exact_and_nan_propagates(spark):
    vals = [28.5, 28.7, 28.6, 28.6, 28.55, 28.65]
    rows = [("2016-09-01", 10.0, 10.0, v, float("nan") if i == 0 else v) for i, v in enumerate(vals)]
    w = spark.createDataFrame(rows, READINGS)
    a = cell_day_rollup(w).first()
    b = cell_day_rollup(w.repartition(4)).first()
    assert a.avg_tmpr_f == b.avg_tmpr_f == 28.6
    assert a.avg_tmpr_c != a.avg_tmpr_c


def test_cell_without_hotels_keeps_one_row_and_hotels_without_weather_vanish(spark):
    w = spark.createDataFrame([("2016-09-01", 0.1, 0.1, 1.0, 1.0), ("2016-09-01", 50.0, 50.0, 2.0, 2.0)], READINGS)
    h = hotels(spark, [(1, "near", "a", "b", "c", "0.1", "0.1"), (2, "far", "a", "b", "c", "-40", "-40")])
    out = enrich(w, tag_hotels(repair_coordinates(h, lookup(spark, [])))).collect()
    assert sorted((r.geohash, r.Name) for r in out) == [("s000", "near"), ("v0gs", None)]


def test_join_by_cell_matches_plain_join_when_broadcast_is_off(spark):
    w = spark.createDataFrame([("2016-09-01", 0.1, 0.1, 1.0, 1.0)] * 3, READINGS).withColumn("geohash", F.lit("s000"))
    places = spark.createDataFrame([("s000", i) for i in range(10)] + [(None, 11)], "geohash string, Id int")
    a = sorted(join_by_cell(w, places, broadcast_bytes=-1, rows_per_task=3).collect(), key=repr)
    b = sorted(w.join(places.where("geohash IS NOT NULL"), "geohash", "left").collect(), key=repr)
    assert a == b and len(a) == 30


def _body(lat, lng):
    # Made-up geocoder answers for the test.
    return json.dumps({"results": [{"geometry": {"lat": lat, "lng": lng}}], "status": {"code": 200}})


def test_response_parse_outcomes(spark):
    # Made-up response log rows for the test, including a body cut short.
    rows = [
        ("q1", 200, _body(1.0, 2.0)),
        ("q2", 200, json.dumps({"results": []})),
        ("q3", 200, _body(1.0, 2.0)[:40]),
        ("q4", 503, json.dumps({"results": []})),
        ("q5", 200, None),
        ("q6", 200, json.dumps({"results": [{"geometry": {"lat": "1", "lng": 2}}]})),
        ("q7", 200, json.dumps({"results": [{"geometry": {"lat": 3, "lng": 4.5}}, {"geometry": {"lat": 9, "lng": 9}}]})),
    ]
    df = spark.createDataFrame(rows, "query string, http_status int, body string").withColumn(
        "requested_at", F.current_timestamp()
    )
    got = {r.query: (r.outcome, r.lat, r.lng) for r in parse_responses(df).collect()}
    assert got == {
        "q1": ("ok", 1.0, 2.0),
        "q2": ("not_found", None, None),
        "q3": ("malformed", None, None),
        "q4": ("error", None, None),
        "q5": ("malformed", None, None),
        "q6": ("not_found", None, None),
        "q7": ("ok", 3.0, 4.5),
    }


def test_small_repair_operators(spark):
    from cellcast.operators.repair import attach_patches, fill_from

    base = spark.createDataFrame([(1, None, 2.0), (2, 3.0, None), (3, None, None)], "k int, a double, b double")
    found = spark.createDataFrame([(1, 7.0, 8.0), (2, 9.0, None)], "k int, pa double, pb double")
    got = sorted(tuple(r) for r in fill_from(attach_patches(base, found, "k"), {"a": "pa", "b": "pb"}).collect())
    assert got == [(1, 7.0, 2.0), (2, 3.0, None), (3, None, None)]


def test_merging_the_same_answers_again_changes_nothing(spark, odd_root):
    from cellcast.operators.geocode import merge_answers

    base = spark.read.parquet(os.path.join(odd_root, "geocode_lookup.parquet"))
    parsed = parse_responses(spark.read.parquet(os.path.join(odd_root, "geocode_responses.parquet")))
    once = merge_answers(base, parsed)
    twice = merge_answers(once.select("query", "lat", "lng"), parsed)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert once.select("query").distinct().count() == once.count()


def test_nearest_point_keeps_hotels_at_negative_zero(spark):
    from cellcast.operators.nearest import hotel_nearest_points

    placed = spark.createDataFrame([(1, -0.0, 5.0), (2, 0.0, 5.0), (3, 80.0, -170.0)], "Id long, Latitude double, Longitude double")
    points = spark.createDataFrame([(0.0, 6.0), (0.0, 4.5), (-70.0, 0.0)], "lat double, lng double")
    got = {r.Id: (r.lat, r.lng) for r in hotel_nearest_points(placed, points).collect()}
    # The equator's points are 174.5 and 176 degrees of longitude from the third place.
    assert got == {1: (0.0, 4.5), 2: (0.0, 4.5), 3: (0.0, 4.5)}


def test_imputation_sorts_no_readings(spark, monkeypatch):
    from pyspark.ml.regression import LinearRegression

    from cellcast.operators.imputation import impute_c

    trained = []
    fit = LinearRegression.fit
    monkeypatch.setattr(LinearRegression, "fit", lambda self, rows: trained.append(rows) or fit(self, rows))
    rows = [("2016-09-%02d" % (i % 28 + 1), i % 7 * 9.0, i % 11 * 8.0, 30.0 + i / 10, (i / 10 - 2) / 1.8) for i in range(1000)]
    _, error = impute_c(spark.createDataFrame(rows, READINGS))
    assert error < 1.0
    assert 700 < trained[0].count() < 900
    assert "Sort" not in trained[0]._jdf.queryExecution().optimizedPlan().toString()


def test_imputation_accepts_infinite_values(spark):
    from cellcast.operators.imputation import impute_c

    rows = [(f"2016-09-{i % 28 + 1:02d}", 10.0 + i % 5, 10.0, 50.0 + i, (18.0 + i) / 1.8) for i in range(60)]
    rows += [("2016-09-01", 1.0, 1.0, float("inf"), None), ("2016-09-01", 1.0, 1.0, 50.0, float("inf"))]
    predicted, error = impute_c(spark.createDataFrame(rows, READINGS))
    values = [r.pred_c for r in predicted.collect()]
    assert len(values) == 62 and all(abs(v) < 1e6 for v in values) and error < 1.0
