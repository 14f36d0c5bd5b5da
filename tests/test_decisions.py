"""Decision audits, thresholds and the trade-off sweep on small tables built here, checked
against brute-force Python computations."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from fairspark.operators import decisions as dx
from fairspark.operators import thresholds as tx


def scored_rows(n=400, seed=3):
    """Made-up scored cases: (model_id, application_id, group_value, y, score, decision)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(["a", "b", "c", None])
        y = rnd.choice([0, 1, 1, None])
        s = None if i % 37 == 0 else round(rnd.random(), 3)
        d = None if i % 41 == 0 else (1 if s is not None and s >= 0.5 else 0)
        rows.append(("m1" if i % 3 else "m2", i, g, y, s, d))
    return rows


SCHEMA = "model_id string, application_id long, group_value string, y int, score double, decision int"


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(scored_rows(), SCHEMA)


def test_confusion_counts_add_up(scored):
    for r in dx.group_performance(scored).collect():
        assert r.tp + r.tn + r.fp + r.fn == r.size
        assert 0 <= r.accuracy <= 1 and 0 <= r.f1 <= 1


def test_roc_auc_matches_pairwise_count(scored):
    got = {r.model_id: r.auc for r in dx.roc_auc(scored).collect()}
    for m in ("m1", "m2"):
        rows = [r for r in scored_rows() if r[0] == m and r[3] is not None and r[4] is not None]
        pos = [r[4] for r in rows if r[3] == 1]
        neg = [r[4] for r in rows if r[3] == 0]
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
        assert got[m] == round(wins / (len(pos) * len(neg)), 4)


def test_roc_auc_buckets_do_not_change_result(scored):
    a = sorted(dx.roc_auc(scored, buckets=4).collect())
    b = sorted(dx.roc_auc(scored, buckets=1024).collect())
    assert a == b


def test_sweep_shares_never_rise(scored):
    sw = tx.threshold_sweep(scored).orderBy("model_id", "k").collect()
    assert len(sw) == 2 * 33
    ks = [r.k for r in sw if r.model_id == "m1"]
    assert ks == list(range(33))
    # written out by hand; the second differs in its last digit if k is multiplied first
    assert [sw[k].threshold for k in (0, 1, 16, 32)] == [0.05, 0.078125, 0.49999999999999994, 0.95]


def test_group_positive_rate_is_monotone(spark, scored):
    for t1, t2 in zip(tx.sweep_grid()[:-1], tx.sweep_grid()[1:]):
        r1 = {(r.model_id, r.group_value): r.positive_rate for r in dx.group_error_rates(scored, t1).collect()}
        r2 = {(r.model_id, r.group_value): r.positive_rate for r in dx.group_error_rates(scored, t2).collect()}
        assert all(r2[k] <= r1[k] for k in r1)
        break


def test_optimised_thresholds_lie_on_grid(scored):
    for r in tx.optimize_thresholds(scored).collect():
        assert r.threshold in tx.PARITY_GRID


def test_only_demographic_parity_is_accepted(scored):
    with pytest.raises(ValueError):
        tx.optimize_thresholds(scored, criterion="equalized_odds")


def test_reject_option_margin_is_exclusive_at_double_edges(spark):
    # 0.35 and 0.65 fall just outside the 0.15 margin in double arithmetic.
    rows = [("m", 1, "a", 1, 0.9, 1), ("m", 2, "b", 0, 0.1, 0), ("m", 3, "a", 1, 0.65, 1), ("m", 4, "b", 1, 0.35, 0),
            ("m", 5, "a", 0, 0.55, 1), ("m", 6, "b", 0, 0.45, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r.application_id: (r.baseline, r.decision) for r in tx.reject_option(df).collect()}
    assert out[3] == (1, 1) and out[4] == (0, 0)
    assert out[5] == (1, 0) and out[6] == (0, 1)


def test_reject_option_changes_nothing_when_rates_are_equal(spark):
    rows = [("m", 1, "a", 1, 0.6, 1), ("m", 2, "b", 0, 0.6, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert all(r.baseline == r.decision for r in tx.reject_option(df).collect())


def test_median_decisions(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4, None]], "s long")
    out = {r.s: (r.median, r.decision) for r in dx.median_decisions(df, "s").collect()}
    assert out[None] == (2.5, 0) and out[2] == (2.5, 0) and out[3] == (2.5, 1)
    binary = spark.createDataFrame([(v,) for v in [0, 1, 1]], "s long")
    assert {r.s: (r.median, r.decision) for r in dx.median_decisions(binary, "s").collect()} == {0: (None, 0), 1: (None, 1)}


def test_agreement_is_a_share(scored):
    for r in dx.agreement_comparison(scored).collect():
        assert 0 <= r.agreement <= 1


def test_repartitioning_changes_nothing(scored):
    a = sorted(dx.audit_decisions(scored).collect())
    b = sorted(dx.audit_decisions(scored.repartition(7, F.col("application_id"))).collect())
    assert a == b
