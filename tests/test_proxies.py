"""Proxy detection in slices of a table."""

from __future__ import annotations

from pyspark.sql import functions as F

from fairspark.operators.proxies import detect_proxies
from fairspark.plans import data_jobs
from fairspark.sources.tables import current_applications, read_table

SHARED = ["protected_column", "feature", "method", "score", "risk", "advice", "high_risk"]


def test_each_branch_has_the_report_of_its_own_applications(spark, sf01):
    got = data_jobs.proxy_report_by_branch(spark, sf01).collect()
    assert len({(r.branch_code, r.protected_column, r.feature) for r in got}) == len(got)
    assert all(r.feature != "branch_code" for r in got)
    everywhere = {(r.protected_column, r.feature) for r in data_jobs.proxy_report(spark, sf01).collect()}
    assert all(r.local_only == ((r.protected_column, r.feature) not in everywhere) for r in got)

    cur = current_applications(read_table(spark, sf01, "loan_applications")).cache()
    sizes = cur.groupBy("branch_code").count().orderBy(F.desc("count"), "branch_code").collect()
    for branch in (sizes[0], sizes[len(sizes) // 2], sizes[-1]):
        alone = cur.filter(F.col("branch_code") == branch.branch_code)
        report = detect_proxies(alone, data_jobs.LOAN_PROTECTED, data_jobs.LOAN_NUMERIC, data_jobs._loan_strings(alone))["report"]
        mine = [r for r in got if r.branch_code == branch.branch_code]
        assert all(r.rows == branch["count"] for r in mine)
        assert sorted(tuple(r[c] for c in SHARED) for r in mine) == sorted(tuple(r) for r in report.select(SHARED).collect())
