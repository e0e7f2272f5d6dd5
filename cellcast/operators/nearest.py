"""Nearest reading point for each hotel by great-circle distance, exactly.

Points and hotels become unit vectors, where the straight-line (chord)
distance grows with the great-circle distance. Space is cut into cubes of
side ``s``, starting from a side at which a cube holds a few points. A hotel is compared with the points in the 27 cubes around its
own; any point outside that block is at least ``s`` away, so when the best
chord found is below ``s`` the answer is final. Hotels still open move on
to cubes twice as large, up to cubes that cover the whole sphere, so
every hotel with any point gets its exact nearest one and no hotel is ever
paired with all points. The loop runs over a fixed, small number of levels,
not over data, and each level's open hotels are checkpointed.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.functions.coordinates import haversine_km, valid_point
from cellcast.sources.workspace import stage_table

SMALLEST_CUBE = 2.0**-20
# A cube side of 4 covers the whole [-1, 1]^3 box from any cell, so this is the last level.
LAST_CUBE = 4.0
MARGIN = 1e-12


def _unit(lat, lng, prefix: str) -> list:
    la, lo = F.radians(lat), F.radians(lng)
    return [
        (F.cos(la) * F.cos(lo)).alias(f"{prefix}x"),
        (F.cos(la) * F.sin(lo)).alias(f"{prefix}y"),
        F.sin(la).alias(f"{prefix}z"),
    ]


def _cell(prefix: str, side: float) -> list:
    return [F.floor(F.col(f"{prefix}{a}") / F.lit(side)).alias(f"_c{a}") for a in "xyz"]


def _offsets():
    """The 27 cube offsets of a 3x3x3 block."""
    return F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
            for dz in (-1, 0, 1)
        ]
    )


POINTS_PER_CUBE = 4


def starting_side(points: DataFrame) -> float:
    """A power-of-two cube side at which a point shares its cube with a few others.

    The mean is taken over the points, not over the cubes, so a dense region
    counts by the points in it. Each place then meets about a hundred
    candidates, in dense regions too.
    """
    n_points = points.count()
    if not n_points:
        return LAST_CUBE
    side = min(LAST_CUBE, 2.0 ** round(math.log2(math.sqrt(POINTS_PER_CUBE * 4 * math.pi / n_points))))
    while side > SMALLEST_CUBE:
        cubes = points.groupBy(*_cell("_q", side)).agg(F.count(F.lit(1)).cast("double").alias("n"))
        if cubes.agg(F.sum(F.col("n") * F.col("n"))).first()[0] <= 2 * POINTS_PER_CUBE * n_points:
            break
        side /= 2
    return side


def _meets_sphere(side: float):
    """True for the cubes ``_cx``, ``_cy``, ``_cz`` that the unit sphere passes through; no other holds a point."""
    near, far = F.lit(0.0), F.lit(0.0)
    for a in "xyz":
        low, high = F.col(f"_c{a}") * F.lit(side), (F.col(f"_c{a}") + 1) * F.lit(side)
        near += F.pow(F.greatest(F.lit(0.0), low, -high), F.lit(2.0))
        far += F.pow(F.greatest(F.abs(low), F.abs(high)), F.lit(2.0))
    return (near <= 1 + 1e-9) & (far >= 1 - 1e-9)


def nearest_points(places: DataFrame, points: DataFrame, lat: str = "Latitude", lng: str = "Longitude") -> DataFrame:
    """For each distinct place point, the nearest of ``points`` (columns lat, lng).

    Returns the place coordinates, the chosen ``lat``/``lng`` and
    ``distance_km``; ties go to the smallest (lat, lng).
    """
    open_places = (
        places.where(valid_point(lat, lng))
        .select(F.col(lat).alias("_plat"), F.col(lng).alias("_plng"))
        .distinct()
        .select("_plat", "_plng", *_unit(F.col("_plat"), F.col("_plng"), "_p"))
    )
    distinct = points.where(valid_point("lat", "lng")).select("lat", "lng").distinct()
    pts = stage_table(distinct.select("lat", "lng", *_unit(F.col("lat"), F.col("lng"), "_q")), "reading-points")
    found = []
    side = starting_side(pts)
    while True:
        keyed_pts = pts.select("lat", "lng", "_qx", "_qy", "_qz", *_cell("_q", side))
        probes = open_places.select(
            "*", *[c.alias(f"_h{a}") for c, a in zip(_cell("_p", side), "xyz")]
        ).select(
            "*", F.explode(_offsets()).alias("_o")
        ).select(
            "_plat", "_plng", "_px", "_py", "_pz",
            (F.col("_hx") + F.col("_o.dx")).alias("_cx"),
            (F.col("_hy") + F.col("_o.dy")).alias("_cy"),
            (F.col("_hz") + F.col("_o.dz")).alias("_cz"),
        ).where(_meets_sphere(side))
        pairs = probes.join(keyed_pts, ["_cx", "_cy", "_cz"], "inner")
        chord = F.sqrt(
            F.pow(F.col("_px") - F.col("_qx"), 2) + F.pow(F.col("_py") - F.col("_qy"), 2) + F.pow(F.col("_pz") - F.col("_qz"), 2)
        )
        dist = haversine_km(F.col("_plat"), F.col("_plng"), F.col("lat"), F.col("lng"))
        # Two plain minima are kept while the pairs stream by; no pair is sorted or written.
        pairs = pairs.select("_plat", "_plng", "lat", "lng", dist.alias("_d"), chord.alias("_c"))
        best = pairs.groupBy("_plat", "_plng").agg(F.min("_d").alias("_least"), F.min("_c").alias("_chord"))
        final = side >= LAST_CUBE
        near = best if final else best.where(F.col("_chord") < F.lit(side - MARGIN))
        # Among the few points at that distance, rounding aside, the exact order decides.
        ties = pairs.join(near, ["_plat", "_plng"]).where(F.col("_d") <= F.col("_least") * (1 + 1e-12) + 1e-12)
        settled = ties.groupBy("_plat", "_plng").agg(F.min(F.struct("_d", "lat", "lng")).alias("b")).select(
            "_plat", "_plng", F.col("b.lat").alias("lat"), F.col("b.lng").alias("lng"), F.col("b._d").alias("distance_km")
        ).checkpoint()
        found.append(settled)
        if final:
            break
        open_places = open_places.join(settled.select("_plat", "_plng"), ["_plat", "_plng"], "left_anti").checkpoint()
        if open_places.isEmpty():
            break
        side *= 2
    answers = reduce(DataFrame.unionByName, found)
    return answers


def hotel_nearest_points(repaired: DataFrame, readings: DataFrame) -> DataFrame:
    """Each placeable repaired hotel row with its nearest reading point and the distance."""
    hotels = repaired.where(valid_point("Latitude", "Longitude")).select("Id", "Latitude", "Longitude")
    answers = nearest_points(hotels, readings.select("lat", "lng"))
    keyed = answers.withColumnRenamed("_plat", "Latitude").withColumnRenamed("_plng", "Longitude")
    # Joined as numbers, -0.0 equals 0.0.
    joined = hotels.join(keyed, ["Latitude", "Longitude"])
    return joined.select("Id", hotels["Latitude"], hotels["Longitude"], "lat", "lng", "distance_km")
