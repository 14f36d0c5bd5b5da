"""Equalized odds against a grid search, and calibration and drift on hand-made scores."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairspark.operators import odds, score_quality
from fairspark.plans import decision_jobs

SCHEMA = "model_id string, application_id bigint, group_value string, y int, decision int"


def _decisions(counts):
    """Rows with the given (tp, fn, fp, tn) per model and group."""
    rows = []
    for (model, group), cells in counts.items():
        for (y, d), n in zip([(1, 1), (1, 0), (0, 1), (0, 0)], cells, strict=True):
            rows += [(model, len(rows) + k, group, y, d) for k in range(n)]
    return rows


def _fewest_errors(groups, steps=400):
    """Searches a grid of common rates that every group can reach."""
    positives = sum(tp + fn for tp, fn, _, _ in groups)
    negatives = sum(fp + tn for _, _, fp, tn in groups)
    best = math.inf
    for t, f in itertools.product(np.linspace(0, 1, steps + 1), repeat=2):
        errors = positives * (1 - t) + negatives * f
        if errors < best and all(_reachable(t, f, *g) for g in groups):
            best = errors
    return best


def _reachable(t, f, tp, fn, fp, tn):
    tpr, fpr = tp / (tp + fn), fp / (fp + tn)
    if abs(tpr - fpr) < 1e-12:
        return abs(t - f) < 1e-12
    keep, lift = np.linalg.solve([[tpr, 1 - tpr], [fpr, 1 - fpr]], [t, f])
    return -1e-9 <= keep <= 1 + 1e-9 and -1e-9 <= lift <= 1 + 1e-9


CASES = {
    ("two", "a"): (80, 20, 30, 70),
    ("two", "b"): (50, 50, 10, 90),
    ("worse than chance", "a"): (20, 60, 50, 30),
    ("worse than chance", "b"): (60, 20, 30, 50),
    ("single", "a"): (30, 30, 10, 50),
    ("blind", "a"): (10, 10, 20, 20),
    ("blind", "b"): (35, 5, 1, 39),
    ("never approves", "a"): (0, 10, 0, 30),
    ("never approves", "b"): (9, 1, 2, 28),
    ("no false approvals", "a"): (10, 30, 0, 40),
    ("no false approvals", "b"): (20, 20, 0, 10),
    ("perfect", "a"): (10, 0, 0, 10),
    ("perfect", "b"): (7, 0, 0, 3),
    ("three", "a"): (80, 20, 30, 70),
    ("three", "b"): (50, 50, 10, 90),
    ("three", "c"): (95, 5, 60, 40),
}


def test_rates_are_equal_with_the_fewest_errors(spark):
    rows = _decisions(CASES)
    # a group without positive labels, and rows that lack something
    rows += [("two", 9001, "c", 0, 1), ("two", 9002, None, 1, 1), ("two", 9003, "a", None, 1), ("two", 9004, "a", 1, None)]
    got = odds.equalize_odds(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.model_id, r.group_value) for r in got} == set(CASES)
    for model in {m for m, _ in CASES}:
        own = [r for r in got if r.model_id == model]
        groups = [CASES[model, r.group_value] for r in own]
        assert len({(r.tpr_after, r.fpr_after, r.errors_before, r.errors_after) for r in own}) == 1
        assert own[0].errors_before == sum(fn + fp for _, fn, fp, _ in groups)
        for r in own:
            assert 0 <= r.keep <= 1 and 0 <= r.lift <= 1
            assert r.keep * r.tpr + r.lift * (1 - r.tpr) == pytest.approx(r.tpr_after)
            assert r.keep * r.fpr + r.lift * (1 - r.fpr) == pytest.approx(r.fpr_after)
        # the grid's points lie up to one step from the best one
        assert own[0].errors_after <= _fewest_errors(groups) + 1e-9
        assert own[0].errors_after >= _fewest_errors(groups) - sum(map(sum, groups)) / 200
    single = next(r for r in got if r.model_id == "single")
    assert single.errors_after <= single.errors_before


def test_corrected_decisions_have_the_planned_rates(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "corrected")
    rows = _decisions({("m", "a"): (8000, 2000, 3000, 7000), ("m", "b"): (5000, 5000, 1000, 9000)})
    table = spark.createDataFrame(rows, SCHEMA)
    chances = odds.equalize_odds(table)
    corrected = odds.correct_decisions(table, chances, ["application_id"], seed=5)
    rates = corrected.groupBy("group_value").agg(
        F.avg(F.when(F.col("y") == 1, F.col("corrected"))).alias("t"), F.avg(F.when(F.col("y") == 0, F.col("corrected"))).alias("f")
    )
    planned = chances.first()
    for r in rates.collect():
        assert r.t == pytest.approx(planned.tpr_after, abs=0.02) and r.f == pytest.approx(planned.fpr_after, abs=0.02)
    again = odds.correct_decisions(table.repartition(7), chances, ["application_id"], seed=5)
    assert sorted(again.collect()) == sorted(corrected.collect())
    result = decision_jobs.equalize_odds(spark, sf001, out_dir=folder)
    assert spark.read.parquet(folder).count() == result.agg(F.sum("n")).first()[0]


def test_deciles_keep_equal_scores_together(spark):
    rng = random.Random(1)
    rows = [("m", rng.choice(["a", "b", None]), rng.choice([0.1, 0.2, 0.2, 0.2, 0.7, rng.random()]), rng.randrange(2)) for _ in range(500)]
    got = score_quality.calibration(spark.createDataFrame(rows, "model_id string, group_value string, score double, y int")).collect()
    scores = sorted(r[2] for r in rows)
    expected = {}
    for _, group, score, y in rows:
        if group:
            expected.setdefault((group, 1 + 10 * scores.index(score) // len(scores)), []).append((score, y))
    assert {(r.group_value, r.decile): r.n for r in got} == {k: len(v) for k, v in expected.items()}
    for r in got:
        own = expected[r.group_value, r.decile]
        assert r.gap == pytest.approx(sum(y - s for s, y in own) / len(own))
        assert 0 <= r.calibration_gap <= 1


def test_drift_index_by_hand(spark):
    first, second = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    rows = [("m", "a", first, 0.05)] * 3 + [("m", "a", first, 0.1)] + [("m", "a", second, 0.15)] * 4 + [("m", "b", second, 0.5)]
    got = score_quality.score_drift(spark.createDataFrame(rows, "model_id string, group_value string, scored_at timestamp, score double"))
    psi = {(r.month.month, r.group_value): r.psi for r in got.collect()}
    # shares of the two lowest bins: 3/4 and 1/4, then 0 (counted as 0.0001) and 1
    by_hand = (0.0001 - 0.75) * math.log(0.0001 / 0.75) + (1 - 0.25) * math.log(1 / 0.25)
    assert psi == {(1, "a"): 0, (2, "a"): pytest.approx(by_hand), (2, "b"): None}


def test_reopened_cases_were_declined(spark, sf01):
    rows = decision_jobs.reopen_decisions(spark, sf01).collect()
    assert rows and all(r.margin >= 0 for r in rows)
    corrected = {(r.model_id, r.application_id) for r in decision_jobs.apply_thresholds(spark, sf01).where("decision = 1").collect()}
    assert {(r.model_id, r.application_id) for r in rows} <= corrected
