"""Refreshes of the written output: a new hotel list, a new filing folder, further hotel columns."""

from __future__ import annotations

import os
import shutil

import pytest
from cellcast.operators.geocode import LookupGeocoder
from cellcast.operators.hotels import with_clear_names
from cellcast.plans.enrichment import enrich, prepare_hotels, run
from cellcast.plans.hotel_refresh import refresh_hotel_list
from tests.compare import diff_rows

HOTELS = "Id bigint, Name string, Address string, City string, Country string, Latitude string, Longitude string"
READINGS = "wthr_date string, lat double, lng double, avg_tmpr_f double, avg_tmpr_c double, year int, month int, day int"
BUDAPEST, VIENNA = ("47.5", "19.05"), ("48.2", "16.4")


@pytest.fixture
def provider(spark):
    return LookupGeocoder(spark.createDataFrame([("Kossuth tér 1, Budapest", 47.5, 19.05)], "query string, lat double, lng double"))


@pytest.fixture
def readings(spark):
    rows = [("2016-08-01", 47.5, 19.05, 70.0, 21.0, 2016, 8, 1), ("2016-08-02", 47.5, 19.05, float("nan"), None, 2016, 8, 2)]
    rows += [("2016-08-02", 48.2, 16.4, 60.0, 15.0, 2016, 8, 2), ("2016-08-03", 48.2, 16.4, 61.0, 16.0, 2016, 8, 3)]
    return spark.createDataFrame(rows, READINGS)


def hotel(number, place, name="Hotel"):
    return (number, name, None, None, None, *place)


def day_files(out):
    """The data files of the day folders with the times at which they were written."""
    found = {}
    for folder, _, names in os.walk(out):
        if "/_" not in folder:
            found |= {os.path.join(folder, n): os.stat(os.path.join(folder, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def same(a, b):
    return not diff_rows(a.columns, map(tuple, a.collect()), b.columns, map(tuple, b.collect()))


def test_further_columns_get_clear_names(spark):
    odd = spark.createDataFrame([(1,) * 13], "lat int, `a.b` int, _x int, Id int, Name int, Address int, City int, Country int, "
                                             "Latitude int, Longitude int, Year int, hotel_Year int, geohash int")
    assert with_clear_names(odd).columns[7:] == ["hotel_lat", "a.b", "hotel__x", "hotel_Year", "hotel_hotel_Year_2", "hotel_geohash"]


def test_further_columns_stay_through_the_whole_job(spark, scratch, provider, readings):
    hotels = spark.createDataFrame([(*hotel(1, BUDAPEST), "a", 5), (*hotel(2, BUDAPEST), None, None)], HOTELS + ", `Star.s` string, year int")
    hotels.write.parquet(f"{scratch}/hotels")
    readings.write.parquet(f"{scratch}/weather")
    got = run(spark, f"{scratch}/hotels", f"{scratch}/weather", None, f"{scratch}/out", provider=provider)
    assert got.columns[13:] == ["Star.s", "hotel_year", "year", "month", "day"]
    rows = {(r["Id"], r["Star.s"], r["hotel_year"]) for r in got.where("wthr_date = '2016-08-01'").collect()}
    assert rows == {(1, "a", 5), (2, None, None)}
    assert spark.read.parquet(f"{scratch}/out/_quarantine").count() == 0


def replies(url, params, timeout):
    """A geocoder made up for the test: it knows one address and is busy at times."""
    if params["q"] == "Kossuth tér 1, Budapest":
        return 200, '{"results": [{"geometry": {"lat": 47.5, "lng": 19.05}}]}'
    return 200, '{"results": []}'
