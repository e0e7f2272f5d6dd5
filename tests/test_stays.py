"""The weather of hotel stays, and answers of geocoders merged in any order."""

from __future__ import annotations

from cellcast.operators.geocode import merge_answers
from cellcast.operators.stays import hotel_cells, stay_weather


def test_stays_with_gaps_unknown_hotels_and_repeated_rows(spark):
    hotels = spark.createDataFrame([(1, "u000"), (1, "u001"), (2, "u002"), (3, None), (None, "u000")], "Id long, geohash string")
    days = [("2016-02-28", 1.0), ("2016-02-29", None), ("2016-03-01", 4.0), ("2016-03-02", float("nan")), ("2016-03-03", 10.0)]
    rollup = spark.createDataFrame([("u000", d, c) for d, c in days], "geohash string, wthr_date string, avg_tmpr_c double")
    stays = [
        ("gap", 1, "2016-02-28", 3), ("last unknown", 1, "2016-03-01", 2), ("one day", 1, "2016-03-03", 1), ("early", 1, "2016-02-27", 2),
        ("no weather", 2, "2016-03-01", 2), ("no cell", 3, "2016-03-01", 2), ("no hotel", None, "2016-03-01", 2), ("gap", 1, "2016-02-28", 3),
    ]
    df = spark.createDataFrame(stays, "guest string, Id long, arrival string, days int")
    got = stay_weather(df, hotel_cells(hotels), rollup).select("guest", "geohash", "known_days", "mean_c", "trend_c").collect()
    assert sorted(map(tuple, got)) == sorted([
        ("gap", "u000", 2, 2.5, 3.0), ("gap", "u000", 2, 2.5, 3.0), ("last unknown", "u000", 1, 4.0, None), ("one day", "u000", 1, 10.0, 0.0),
        ("early", "u000", 1, 1.0, None), ("no weather", "u002", 0, None, None), ("no cell", None, 0, None, None),
        ("no hotel", None, 0, None, None),
    ])


def test_an_older_log_merged_later_does_not_bring_old_points_back(spark):
    lookup = spark.createDataFrame([("a", 0.0, 0.0), ("b", 5.0, 5.0)], "query string, lat double, lng double")

    def log(day: str, lat: float):
        rows = spark.createDataFrame([("a", day, lat, lat, "ok")], "query string, at string, lat double, lng double, outcome string")
        return rows.selectExpr("query", "CAST(at AS timestamp) AS requested_at", "lat", "lng", "outcome")

    older, newer = log("2024-01-01", 1.0), log("2024-02-01", 2.0)
    one_way = merge_answers(merge_answers(lookup, older), newer)
    other_way = merge_answers(merge_answers(lookup, newer), older)
    assert sorted(map(tuple, one_way.collect()), key=str) == sorted(map(tuple, other_way.collect()), key=str)
    assert {row["query"]: (row["lat"], row["source"]) for row in other_way.collect()} == {"a": (2.0, "response"), "b": (5.0, "lookup")}
