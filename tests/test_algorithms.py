"""Nearest points, neighbour rings, address clusters and imputation against brute force."""

from __future__ import annotations

import math
import os
import random

from pyspark.sql import functions as F

from cellcast.functions.coordinates import EARTH_RADIUS_KM
from cellcast.operators.clusters import id_clusters
from cellcast.operators.imputation import impute_c
from cellcast.operators.nearest import _cell, _unit, nearest_points, starting_side
from cellcast.plans.enrichment import tag_hotels
from tests.conftest import data_dir


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(math.sqrt(h), 1.0))


def test_nearest_points_match_brute_force(spark):
    rng = random.Random(5)
    points = [(rng.uniform(-60, 60), rng.uniform(-180, 180)) for _ in range(60)]
    points += [(89.9, 10.0), (0.0, 179.99), (0.0, -179.99), (10.0, 10.0), (10.0, 10.0)]
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(80)]
    places += [(0.0, 180.0), (0.0, -180.0), (90.0, 0.0), (10.0, 10.0), (-89.0, 5.0)]
    pdf = spark.createDataFrame(points, "lat double, lng double")
    hdf = spark.createDataFrame(places, "Latitude double, Longitude double")
    got = {(r._plat, r._plng): (r.lat, r.lng, r.distance_km) for r in nearest_points(hdf, pdf).collect()}
    assert len(got) == len(set(places))
    for h in set(places):
        best = min(set(points), key=lambda p: (haversine(h, p), p[0], p[1]))
        lat, lng, d = got[h]
        assert (lat, lng) == best or math.isclose(haversine(h, (lat, lng)), haversine(h, best), rel_tol=1e-12)
        assert math.isclose(d, haversine(h, best), rel_tol=1e-9, abs_tol=1e-9)


def test_nearest_search_starts_with_small_cubes_in_dense_regions(spark):
    rng = random.Random(6)
    points = [(rng.uniform(-80, 80), rng.uniform(-180, 180)) for _ in range(500)]
    points += [(47 + rng.uniform(0, 0.2), 8 + rng.uniform(0, 0.2)) for _ in range(1500)]
    df = spark.createDataFrame(points, "lat double, lng double")
    units = df.select(*_unit(F.col("lat"), F.col("lng"), "_q"))
    fullest = units.groupBy(*_cell("_q", starting_side(units))).count().agg(F.max("count")).first()[0]
    assert fullest <= 40
    places = points[::97] + [(47.1 + rng.uniform(0, 0.05), 8.1) for _ in range(20)]
    found = nearest_points(spark.createDataFrame(places, "Latitude double, Longitude double"), df).collect()
    assert len(found) == len(set(places))
    for r in found:
        best = min(haversine((r._plat, r._plng), p) for p in points)
        assert math.isclose(r.distance_km, best, rel_tol=1e-9, abs_tol=1e-7)


def test_clusters_match_union_find(spark):
    rows = [
        (1, "1 A St", "T", "L"),
        (2, "1  a ST", "T", "L"),
        (2, "9 B St", "T", "L"),
        (3, "9  b st", "t", "l"),
        (4, "5 C St", "T", "L"),
        (None, "5 C St", "T", "L"),
        (5, None, None, None),
        (6, "7 D St", "T", "L"),
        (7, "7 D St", "T", "L"),
    ]
    df = spark.createDataFrame(
        [(i, "n", a, c, k, "0", "0") for i, a, c, k in rows],
        "Id bigint, Name string, Address string, City string, Country string, Latitude string, Longitude string",
    )
    got = {r.Id: (r.cluster_id, r.size) for r in id_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (6, 2)}


def test_imputation_held_out_error_is_small(spark):
    root = os.path.join(data_dir(), "sf0.01")
    readings = spark.read.parquet(os.path.join(root, "weather_readings.parquet"))
    predicted, mae = impute_c(readings)
    assert mae <= 1.0
    assert predicted.where(F.col("pred_c").isNull()).count() == 0
