"""Every job with a fixed result equals its reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from civicmood.plans import jobs, jobs_sql
from tests.conftest import assert_same_rows, data_dir, duck

PAIRS = sorted(
    (name[: -len("_job")], getattr(jobs, name), getattr(jobs_sql, name[: -len("_job")].upper() + "_SQL"))
    for name in dir(jobs)
    if name.endswith("_job") and hasattr(jobs_sql, name[: -len("_job")].upper() + "_SQL"))


def test_most_jobs_have_reference_sql():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, scale, name, job, sql):
    con = duck(scale)
    assert_same_rows(job(spark, data_dir(scale)), con, sql, f"{name}@{scale}")
