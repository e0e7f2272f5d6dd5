"""Column functions: geohash, coordinate parsing, dates and address queries."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cellcast.functions import address_query, cell_box, geohash, is_calendar_date, parse_coordinate
from cellcast.functions.geohash import ALPHABET, decode_index, geohash_from_index


def bisect_geohash(lat: float, lon: float, precision: int) -> str:
    """Textbook geohash by halving the ranges, upper half on ties."""
    lo, hi = [-180.0, -90.0], [180.0, 90.0]
    bits = []
    for i in range(5 * precision):
        axis = i % 2
        v = lon if axis == 0 else lat
        mid = (lo[axis] + hi[axis]) / 2
        if v >= mid:
            bits.append(1)
            lo[axis] = mid
        else:
            bits.append(0)
            hi[axis] = mid
    return "".join(ALPHABET[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, 5 * precision, 5))


VECTORS = [
    (47.4979, 19.0402, "u2mw", "u2mw1q8xkf6"),
    (57.64911, 10.40744, "u4pr", "u4pruydqqvj"),
    (42.6, -5.6, "ezs4", "ezs42e44yx9"),
    (-33.8688, 151.2093, "r3gx", "r3gx2f77bn4"),
    (0.0, 0.0, "s000", "s0000000000"),
    (-1e-20, -1e-20, "7zzz", "7zzzzzzzzzz"),
    (90.0, 180.0, "zzzz", "zzzzzzzzzzz"),
    (-90.0, -180.0, "0000", "00000000000"),
]


def test_geohash_vectors(spark):
    df = spark.createDataFrame([v[:2] for v in VECTORS], "lat double, lng double")
    rows = df.select(geohash("lat", "lng", 4).alias("g4"), geohash("lat", "lng", 11).alias("g11")).collect()
    assert [(r.g4, r.g11) for r in rows] == [v[2:] for v in VECTORS]


def test_geohash_matches_bisection_on_edges_and_random_points(spark):
    rng = random.Random(3)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(400)]
    for p in (1, 4, 5, 12):
        lat_bits = (5 * p) // 2
        lon_bits = 5 * p - lat_bits
        for _ in range(150):
            lat = rng.randint(-(1 << (lat_bits - 1)), 1 << (lat_bits - 1)) * 180.0 / (1 << lat_bits)
            lon = rng.randint(-(1 << (lon_bits - 1)), 1 << (lon_bits - 1)) * 360.0 / (1 << lon_bits)
            if rng.random() < 0.5:
                lat = math.nextafter(lat, -math.inf)
            if rng.random() < 0.5:
                lon = math.nextafter(lon, -math.inf)
            points.append((float(min(90.0, max(-90.0, lat))), float(min(180.0, max(-180.0, lon)))))
    df = spark.createDataFrame(points, "lat double, lng double")
    precisions = (1, 4, 5, 12)
    rows = df.select("lat", "lng", *[geohash("lat", "lng", p).alias(f"g{p}") for p in precisions]).collect()
    for r in rows:
        for p in precisions:
            assert r[f"g{p}"] == bisect_geohash(r.lat, r.lng, p), (r.lat, r.lng, p)
            if p > 1:
                assert r[f"g{p}"].startswith(r["g1"])


@pytest.mark.parametrize("lat,lng", [(None, 1.0), (float("nan"), 1.0), (95.5, 1.0), (999.0, 999.0), (1.0, -180.5)])
def test_geohash_is_null_for_unusable_points(spark, lat, lng):
    df = spark.createDataFrame([(lat, lng)], "lat double, lng double")
    assert df.select(geohash("lat", "lng", 4)).first()[0] is None


def test_cell_box_decodes_and_centre_encodes_back(spark):
    df = spark.createDataFrame([v[:2] for v in VECTORS], "lat double, lng double").select(
        geohash("lat", "lng", 4).alias("g"), "lat", "lng"
    )
    box = cell_box(F.col("g"), 4)
    x, y = decode_index(F.col("g"), 4)
    rows = df.select(
        "g", "lat", "lng", *[v.alias(k) for k, v in box.items()], geohash_from_index(x, y, 4).alias("again")
    ).withColumn("centre", geohash("center_lat", "center_lng", 4)).collect()
    for r in rows:
        assert r.again == r.g and r.centre == r.g
        assert r.north - r.south == pytest.approx(0.17578125) and r.east - r.west == pytest.approx(0.3515625)
        assert r.south <= r.lat <= r.north and r.west <= r.lng <= r.east


COORDINATE_TEXT = [
    (" 47.5 ", 47.5),
    ("4.75e1", 47.5),
    ("-0.55137e1", -5.5137),
    ("\t12.0\t", 12.0),
    ("999", 999.0),
    ("0", 0.0),
    ("NaN", "nan"),
    ("Infinity", math.inf),
    ("NA", None),
    ("", None),
    ("n/a", None),
    ("47,5", None),
    ("47.5d", None),
    ("0x1p3", None),
    ("inf", None),
    (None, None),
]


def test_parse_coordinate(spark):
    df = spark.createDataFrame([(t,) for t, _ in COORDINATE_TEXT], "s string")
    got = [r[0] for r in df.select(parse_coordinate(F.col("s"))).collect()]
    for (text, want), value in zip(COORDINATE_TEXT, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        else:
            assert value == want, text


def test_is_calendar_date(spark):
    cases = [
        ("2016-09-01", True),
        ("2016-02-29", True),
        ("2016-02-30", False),
        ("2015-02-29", False),
        ("2016-13-01", False),
        ("2016-9-1", False),
        ("2016/09/01", False),
        ("01-09-2016", False),
        ("", False),
        (None, False),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    assert [r[0] for r in df.select(is_calendar_date("d")).collect()] == [w for _, w in cases]


def test_address_query_skips_nulls_and_keeps_text(spark):
    rows = [("1 Main St", "Town", "Land"), ("1 Main St", None, "Land"), (None, None, None), ("  A  ", "", "b")]
    df = spark.createDataFrame(rows, "a string, c string, n string")
    got = [r[0] for r in df.select(address_query("a", "c", "n")).collect()]
    assert got == ["1 Main St, Town, Land", "1 Main St, Land", None, "  A  , , b"]


def test_means_are_exact_for_large_sums_and_many_decimals(spark):
    from pyspark.sql import functions as F

    from cellcast.functions.means import mean_of, mean_parts

    def mean(df):
        return df.agg(*mean_parts("v", "v")).select(mean_of("v")).first()[0]

    assert mean(spark.range(10_000_000).select(F.lit(999_999.0).alias("v"))) == 999_999.0
    assert mean(spark.range(1000).select(F.lit(-2.5e12).alias("v"))) == -2.5e12
    huge = mean(spark.range(1000).select(F.lit(-2.5e200).alias("v")))
    assert abs(huge / -2.5e200 - 1) < 1e-12
    values = spark.range(20_000).select((F.xxhash64("id") % 10**12 / F.lit(1e10)).alias("v"))
    assert len({mean(values.repartition(n)) for n in (1, 3, 7, 16)}) == 1
    odd = [([None, 1.0, 2.0], 1.5), ([None], None), ([float("inf"), 1.0], float("inf")), ([-float("inf")], -float("inf"))]
    for rows, want in odd:
        assert mean(spark.createDataFrame([(v,) for v in rows], "v double")) == want
    assert str(mean(spark.createDataFrame([(float("nan"),), (1.0,)], "v double"))) == "nan"
