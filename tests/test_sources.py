"""Sources and sinks: CSV staging, filing-year scans and blob-storage settings."""

from __future__ import annotations

import os

import pytest
from cellcast.sources.tables import read_weather


def test_weather_coordinates_as_text_are_parsed(spark, scratch):
    path = os.path.join(scratch, "weather")
    spark.createDataFrame([("NA", "10.5", 2016), ("47.25", "1", 2017)], "lat string, lng string, year int").write.parquet(path)
    assert {tuple(r) for r in read_weather(spark, path).collect()} == {(None, 10.5, 2016), (47.25, 1.0, 2017)}


def test_weather_coordinates_as_text_are_parsed_once(spark, scratch, capsys):
    path = os.path.join(scratch, "weather")
    spark.createDataFrame([("NA", " 10.5", 2016), ("47.25", "1", 2016)], "lat string, lng string, year int").write.parquet(path)
    readings = read_weather(spark, path, 2016).where("lat > 0 AND lng BETWEEN -180 AND 180")
    assert [tuple(r) for r in readings.collect()] == [(47.25, 1.0, 2016)]
    capsys.readouterr()
    readings.explain()
    assert "RLIKE" not in capsys.readouterr().out.upper()
