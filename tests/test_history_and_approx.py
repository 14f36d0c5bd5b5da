"""History operators on hand-made records, and the approximate profiles against exact values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fairspark.operators import history as hx
from fairspark.operators import profile as px
from fairspark.sources.tables import labelled_applications, read_table

T0 = dt.datetime(2025, 1, 1)
METRICS = "struct<fairness_score:double,quality_score:double,confidence_score:double,verdict:string,disparate_impact:double,statistical_parity_gap:double,theil_index:double>"
SCHEMA = (f"result_id string, user_name string, file_name string, slice string, target_column string, protected_column string, "
          f"rows bigint, metrics {METRICS}, group_rates array<struct<group_value:string,rate:double>>, profile_json string, created_at timestamp")


def record(rid, user, fname, score, verdict, di, rates):
    return (rid, user, fname, None, "t", "g", 10, (score, 80.0, 1.0, verdict, di, 0.1, 0.3), rates, "{}", T0)


@pytest.fixture()
def records(spark):
    # Made-up audit records.
    rows = [
        record("r1", "ann", "Loan_book.csv", 85.0, "LOW BIAS", 0.95, [("M", 0.6), ("F", 0.57)]),
        record("r2", "ann", "loan2.csv", None, "HIGH BIAS", 0.5, None),
        record("r3", "bob", "other.csv", 70.0, "", None, [("M", 0.5)]),
        record("r4", "ann", " LOAN ", 60.0, None, 0.85, [("a", 0.5), ("b", 0.5), ("c", 0.4)]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_search_by_status(records):
    def ids(df):
        return sorted(r.result_id for r in df.collect())

    assert ids(hx.search_audits(records, "ann", "loan", "passing")) == ["r1"]
    assert ids(hx.search_audits(records, "ann", "loan", "failing")) == ["r2", "r4"]
    assert ids(hx.search_audits(records, "ann", "LOAN", "all")) == ["r1", "r2", "r4"]
    with pytest.raises(ValueError):
        hx.search_audits(records, "ann", "loan", "pending")


def test_summary_reads_missing_scores_as_zero(records):
    s = {r.user_name: r for r in hx.summarize_audits(records).collect()}
    assert s["ann"].audits == 3 and s["ann"].mean_score == pytest.approx((85 + 0 + 60) / 3) and s["ann"].passing == 1


def test_purge_needs_id_and_owner_and_is_idempotent(spark, records):
    dels = spark.createDataFrame([(1, "r1", "ann", T0), (2, "r3", "ann", T0), (3, "zz", "ann", T0), (4, "r1", "ann", T0)],
                                 "request_id long, result_id string, user_name string, requested_at timestamp")
    left, unmatched = hx.purge_audits(records, dels)
    assert sorted(r.result_id for r in left.collect()) == ["r2", "r3", "r4"]
    assert sorted(r.request_id for r in unmatched.collect()) == [2, 3]
    again, _ = hx.purge_audits(left, dels)
    assert sorted(again.collect()) == sorted(left.collect())


def test_comparisons(spark, records):
    req = spark.createDataFrame([(1, "ann", "r1", "r4", "score", T0), (2, "ann", "r1", "r3", "score", T0), (3, "ann", "zz", "r3", "impact", T0)],
                                "request_id long, user_name string, first_id string, second_id string, mode string, requested_at timestamp")
    s = {r.request_id: r for r in hx.compare_by_score(records, req).collect()}
    assert s[1].status == "ok" and s[1].better_id == "r1" and s[1].delta == 25.0
    assert s[2].status == "forbidden" and s[3].status == "not_found"
    i = {r.request_id: r for r in hx.compare_by_impact(records, req).collect()}
    assert i[1].better_id == "r1" and i[1].difference_pct == 10.0
    assert i[3].found is False and i[3].missing == ["zz"] and i[3].better_id is None
    assert i[2].di_second == 0.0


def test_explanations(records):
    e = {r.result_id: r for r in hx.explain_audits(records).collect()}
    assert "r3" not in e
    assert e["r1"].privileged == "M" and e["r1"].unprivileged == "F" and e["r1"].advice == ["inspect_target"]
    assert e["r2"].privileged is None and e["r2"].advice == ["reweigh", "repair", "inspect_target"]
    assert e["r4"].privileged == "a" and e["r4"].unprivileged == "c" and e["r4"].severity == "MEDIUM"


def test_approximate_distinct_counts_within_five_percent(spark, sf01):
    raw = read_table(spark, sf01, "loan_applications")
    approx = {r.column_name: r for r in px.approx_categorical_profile(raw).collect()}
    for c, r in approx.items():
        exact = raw.select(c).dropna().distinct().count()
        assert abs(r.distinct_estimate - exact) <= max(1, 0.05 * exact), c
        assert r.nulls == raw.filter(F.col(c).isNull()).count()


def test_approximate_quartiles_are_actual_values_near_the_exact_rank(spark, sf01):
    apps = labelled_applications(spark, sf01)
    q = {r.group_value: r for r in px.approx_group_quantiles(apps, "applicant_income").collect()}
    for g in ("Male", "Female"):
        vals = sorted(r.applicant_income for r in apps.filter((F.col("group_value") == g) & F.col("applicant_income").isNotNull()).collect())
        n = len(vals)
        for p, v in ((0.25, q[g].q1), (0.5, q[g].median), (0.75, q[g].q3)):
            assert v in vals
            ranks = [i for i, x in enumerate(vals, start=1) if x == v]
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1
