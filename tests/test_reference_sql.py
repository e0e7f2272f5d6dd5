"""Each job against the DuckDB SQL that states its result, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from cellcast import jobs, jobs_sql
from tests.compare import compare
from tests.conftest import data_dir

NAMES = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(jobs_sql)
    if name.endswith("_SQL") and hasattr(jobs, name[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    problems = compare(getattr(jobs, name)(spark, root), root, getattr(jobs_sql, name.upper() + "_SQL"))
    assert not problems, problems
