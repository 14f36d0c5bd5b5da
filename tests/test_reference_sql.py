"""Every job with reference SQL returns exactly the rows DuckDB computes from the raw tables,
on the small data set and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from fairspark.plans import (
    data_jobs,
    decision_jobs,
    fairness_jobs,
    history_jobs,
    ingest_jobs,
    profile_jobs,
)
from fairspark.plans.reference_sql import available, reference_sql
from sql_check import compare

JOB_MODULES = [fairness_jobs, decision_jobs, profile_jobs, data_jobs, history_jobs, ingest_jobs]


def job(name):
    for m in JOB_MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    problems = compare(job(name)(spark, data_dir), data_dir, reference_sql(name))
    assert not problems, "\n".join(problems)
