"""Hand-computed checks of the fairness formulas on tiny tables built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fairspark.operators import fairness as fx
from fairspark.operators import mitigation as mx

# Made-up five-row table: (sex, income) with income as the 0/1 outcome.
FIVE = [("Male", 1), ("Male", 1), ("Female", 0), ("Female", 1), ("Male", 0)]


@pytest.fixture()
def five(spark):
    return spark.createDataFrame(FIVE, "group_value string, y int").withColumn("k", F.monotonically_increasing_id())


def test_group_rates_and_metrics(five):
    rates = {r.group_value: r.rate for r in fx.group_rates(five).collect()}
    assert rates == {"Male": 0.6667, "Female": 0.5}
    d = fx.detect_bias(five).collect()[0]
    assert (d.disparate_impact, d.demographic_parity, d.statistical_parity) == (0.75, 0.1667, -0.1667)
    assert d.verdict == "FAIL" and d.severity == "HIGH"


def test_theil_matches_two_pass_definition(five):
    t = fx.theil_index(five).collect()[0].theil_index
    v = [y + 1e-10 for _, y in FIVE]
    mu = sum(v) / len(v)
    expected = max(0.0, sum((x / mu) * math.log(x / mu) for x in v) / len(v))
    assert t == round(expected, 4) == 0.5108


def test_reweighing_weights(five):
    w = {(r.group_value, r.y): r.sample_weight for r in mx.reweigh(five).collect()}
    assert w[("Male", 1)] == pytest.approx(0.9)
    assert w[("Male", 0)] == pytest.approx(1.2)
    assert w[("Female", 1)] == pytest.approx(1.2)
    assert w[("Female", 0)] == pytest.approx(0.8)


def test_weights_sum_to_n_and_equalise_rates(spark):
    # Made-up table without null groups or labels.
    rows = [("a", 1)] * 30 + [("a", 0)] * 10 + [("b", 1)] * 5 + [("b", 0)] * 15
    df = spark.createDataFrame(rows, "group_value string, y int")
    w = mx.reweigh(df)
    assert w.agg(F.sum("sample_weight")).first()[0] == pytest.approx(len(rows))
    eff = mx.reweighing_effect(w).collect()
    assert {r.weighted_rate for r in eff} == {round(35 / 60, 4)}
    assert all(r.di_after == 1.0 for r in eff)


def test_one_group_is_insufficient(spark):
    df = spark.createDataFrame([("Male", 1), ("Male", 0)], "group_value string, y int")
    d = fx.detect_bias(df).collect()[0]
    assert d.verdict == "INSUFFICIENT_GROUPS" and d.disparate_impact is None and d.severity is None
    v = fx.bias_verdict(df).collect()[0]
    assert v.verdict == "INSUFFICIENT_GROUPS" and v.advice == []
    p = fx.privileged_groups(df).collect()[0]
    assert p.privileged == p.unprivileged == "Male" and p.groups == 1


def test_empty_table_gives_no_group_rows(spark):
    df = spark.createDataFrame([], "group_value string, y int")
    assert fx.detect_bias(df).count() == 0
    assert fx.disparate_impact(df).collect()[0].disparate_impact is None


def test_all_zero_labels_give_di_zero(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0), ("a", 0)], "group_value string, y int")
    d = fx.disparate_impact(df).collect()[0]
    assert d.disparate_impact == 0.0 and d.passed is False


def test_null_groups_count_in_totals_only(spark):
    df = spark.createDataFrame([("a", 1), (None, 1), ("b", 0), ("b", 1)], "group_value string, y int")
    rows = {r.group_value: r for r in fx.detect_bias(df).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].share_pct == 25.0 and rows["b"].share_pct == 50.0


def test_ties_go_to_the_smallest_group(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1), ("c", 0)], "group_value string, y int")
    p = fx.privileged_groups(df).collect()[0]
    assert p.privileged == "a" and p.unprivileged == "c"


def test_slices_are_independent(spark):
    rows = [("x", "a", 1), ("x", "b", 0), ("y", "a", 1), ("y", "b", 1)]
    df = spark.createDataFrame(rows, "s string, group_value string, y int")
    out = {r.s: r for r in fx.detect_bias(df, ["s"]).collect()}
    assert out["x"].disparate_impact == 0.0 and out["y"].disparate_impact == 1.0


def test_scorecard_counts_passes(spark):
    # Made-up table with equal rates: DI and parity pass, Theil of a 0.5 base rate does not.
    df = spark.createDataFrame([("a", 1), ("a", 0), ("b", 1), ("b", 0)], "group_value string, y int")
    card = {r.metric: r for r in fx.fairness_scorecard(df).collect()}
    assert card["disparate_impact"].passed and card["demographic_parity"].passed
    assert not card["theil_index"].passed
    assert card["theil_index"].score == 75 and card["theil_index"].label == "CONCERN"
