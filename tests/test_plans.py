"""Plan shape checks: data-audit plans stay on the JVM, read only needed columns and scan
the row-level input once."""

from __future__ import annotations

from fairspark.plans import decision_jobs, fairness_jobs
from fairspark.sources.tables import APPLICATIONS, current_applications, read_table, with_roles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _counts_plan(spark, folder: str) -> str:
    """The plan of the row-level aggregate, which the audits write once and build on."""
    rows = with_roles(current_applications(read_table(spark, folder, APPLICATIONS)))
    return _plan(rows.groupBy("group_value", "y").count())


def test_no_python_evaluation_in_audit_plans(spark, sf001):
    for df in [fairness_jobs.detect_bias(spark, sf001), decision_jobs.audit_decisions(spark, sf001),
               decision_jobs.threshold_sweep(spark, sf001)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "EvalPython" not in _counts_plan(spark, sf001)


def test_scan_prunes_columns(spark, sf001):
    assert "purpose_note" not in _counts_plan(spark, sf001)


def test_current_versions_use_partial_top1(spark, sf001):
    assert "WindowGroupLimit" in _counts_plan(spark, sf001)
