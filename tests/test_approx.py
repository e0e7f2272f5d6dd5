"""Approximate summaries against exact values computed in DuckDB, within their error bounds."""

from __future__ import annotations

import os

import pytest

from cellcast import jobs, jobs_sql
from tests.compare import duckdb_rows
from tests.conftest import data_dir

KEPT = f"WITH {jobs_sql._kept()} "


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = {r.wthr_date: r for r in jobs.approx_distinct_cells_per_day(spark, root).collect()}
    _, exact = duckdb_rows(
        root,
        KEPT + "SELECT wthr_date, count(*), count(DISTINCT geohash), count(DISTINCT (lat, lng)) FROM kept GROUP BY 1",
    )
    assert set(got) == {e[0] for e in exact}
    for date, readings, cells, points in exact:
        r = got[date]
        assert r.readings == readings
        assert abs(r.cells - cells) <= max(2, 0.05 * cells)
        assert abs(r.points - points) <= max(2, 0.05 * points)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = {r.geohash: r for r in jobs.approx_temperature_quantiles_per_cell(spark, root).collect()}
    _, rows = duckdb_rows(
        root,
        KEPT + "SELECT geohash, list_sort(list(avg_tmpr_c)) FROM kept "
        "WHERE avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c) GROUP BY geohash",
    )
    assert set(got) == {g for g, _ in rows}
    for cell, values in rows:
        n = len(values)
        r = got[cell]
        assert r.n == n
        for q, v in ((0.5, r.p50_c), (0.9, r.p90_c)):
            ranks = [k + 1 for k, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (cell, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_cells_inclusion_rules(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = {r.geohash: r.est_readings for r in jobs.approx_heavy_cells(spark, root).collect()}
    _, counts = duckdb_rows(root, KEPT + "SELECT geohash, count(*) FROM kept GROUP BY geohash")
    total = sum(c for _, c in counts)
    for cell, count in counts:
        if count > 0.01 * total:
            assert cell in got and abs(got[cell] - count) <= 0.001 * total
        if count < 0.005 * total:
            assert cell not in got
