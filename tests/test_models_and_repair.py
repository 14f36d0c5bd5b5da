"""Training, scoring, splitting and feature repair laws."""

from __future__ import annotations

import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from fairspark.operators import mitigation as mx
from fairspark.plans import model_jobs


def test_logistic_beats_majority_class(spark, sf001):
    m = {r.split: r for r in model_jobs.train_logistic(spark, sf001).collect()}
    split = model_jobs.stratified_split(spark, sf001)
    test = split.filter("split = 'test'")
    share = test.groupBy("y").count().agg(F.max("count")).first()[0] / test.count()
    assert m["test"].accuracy >= share - 0.01
    assert m["test"].rows == test.count()


def _repair_input(spark, n=300, seed=2):
    rnd = random.Random(seed)
    # Made-up rows: two groups with shifted integer and double features, some nulls.
    rows = []
    for i in range(n):
        g = "a" if i % 3 else "b"
        x = rnd.randint(0, 100) + (30 if g == "a" else 0)
        z = None if i % 17 == 0 else rnd.random() + (0.5 if g == "b" else 0.0)
        rows.append((i, g if i % 29 else None, x, z, 7))
    return spark.createDataFrame(rows, "k long, group_value string, x long, z double, c long")


def test_repair_level_zero_changes_nothing(spark):
    df = _repair_input(spark)
    out = mx.repair_features(df, ["x", "z", "c"], "k", level=0.0)
    assert sorted(out.collect()) == sorted(df.select("k", "x", "z", "c").collect())


def test_repair_keeps_order_within_groups_and_types(spark):
    df = _repair_input(spark)
    out = mx.repair_features(df, ["x", "z", "c"], "k", level=0.8)
    assert dict(out.dtypes)["x"] == "bigint" and dict(out.dtypes)["z"] == "double"
    joined = df.select("k", "group_value", F.col("x").alias("x0"), F.col("z").alias("z0")).join(out, "k").collect()
    for g in ("a", "b"):
        pts = sorted((r.x0, r.k, r.x) for r in joined if r.group_value == g)
        assert all(p[2] <= q[2] for p, q in zip(pts, pts[1:]))
    untouched = [r for r in joined if r.group_value is None]
    assert all(r.x == r.x0 for r in untouched)
    assert all(r.z is None for r in joined if r.z0 is None)


def test_repair_moves_group_means_together(spark):
    df = _repair_input(spark)
    out = mx.repair_features(df, ["x"], "k", level=1.0).join(df.select("k", "group_value"), "k")
    gap_before = df.groupBy("group_value").agg(F.avg("x").alias("m")).filter("group_value is not null").collect()
    gap_after = out.groupBy("group_value").agg(F.avg("x").alias("m")).filter("group_value is not null").collect()
    before = abs(gap_before[0].m - gap_before[1].m)
    after = abs(gap_after[0].m - gap_after[1].m)
    assert after < before / 5


def _repaired_plainly(groups, level):
    """{(group, key): repaired value} of one column, from {group: [(value, key)]}."""
    ranked = {g: [x for x, _ in sorted(v)] for g, v in groups.items()}
    longest = max(map(len, ranked.values()))

    def at(values, pos):
        low, high = values[math.floor(pos)], values[math.ceil(pos)]
        return low + (high - low) * (pos - math.floor(pos))

    middle = [statistics.median(at(v, j * (len(v) - 1) / max(longest - 1, 1)) for v in ranked.values()) for j in range(longest)]
    return {
        (g, key): (1 - level) * x + level * at(middle, (longest - 1) * k / max(len(v) - 1, 1))
        for g, v in groups.items() for k, (x, key) in enumerate(sorted(v))
    }


@pytest.mark.parametrize("block", [1, 7, 100, 10_000])
def test_repair_in_blocks_equals_a_plain_computation(spark, monkeypatch, block):
    monkeypatch.setattr(mx, "BLOCK_VALUES", block)
    rnd = random.Random(4)
    # Made-up values with many ties, in groups of very different size.
    sizes = {"a": 150, "b": 60, "c": 149, "d": 2, "e": 1}
    rows = [(g, float(rnd.randint(0, 30)), i) for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    groups = {g: [(x, k) for gg, x, k in rows if gg == g] for g in sizes}
    values = mx.group_values(spark.createDataFrame(rows, "group_value string, x double, k long"), ["x"], "k")
    got = {(r.group_value, r.k): r._rep for r in mx.repaired_values(values, "k").collect()}
    assert got == pytest.approx(_repaired_plainly(groups, mx.REPAIR_LEVEL))


def test_within_group_ranks_match_a_plain_sort_with_hot_ties(spark):
    rnd = random.Random(9)
    # Made-up rows where one value holds most rows of each group, keys spread over 63 bits.
    rows = [(rnd.getrandbits(62) - (1 << 61), rnd.choice("ab"), "x", 1.0 if rnd.random() < 0.8 else float(rnd.randint(0, 9)))
            for _ in range(2000)]
    df = spark.createDataFrame(rows, "k long, group_value string, _f string, _x double")
    got = {r.k: r._k for r in mx.within_group_ranks(df, ["_f", "group_value"], "_x", "k").collect()}
    for g in "ab":
        ordered = sorted((x, k) for k, gg, _, x in rows if gg == g)
        assert [got[k] for _, k in ordered] == list(range(len(ordered)))


def test_ranks_of_equal_values_follow_keys_of_any_type(spark):
    # Made-up rows: one value holds all but a few rows; keys are short texts.
    rows = [(f"id-{i}", "a", "x", 5.0 if i % 50 else float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, group_value string, _f string, _x double").repartition(4)
    ranks = mx.within_group_ranks(df, ["_f", "group_value"], "_x", "k")
    ordered = sorted((x, k) for k, _, _, x in rows)
    assert [r.k for r in ranks.orderBy("_k").collect()] == [k for _, k in ordered]


def test_repair_effect_equals_group_means_of_repaired_values(spark):
    df = _repair_input(spark).withColumn("x", F.col("x").cast("double"))
    columns = ["x", "z"]
    repaired = mx.repair_features(df, columns, "k").join(df.select("k", "group_value"), "k")
    got = {(r.feature, r.group_value): r for r in mx.repair_effect(df, columns, "k").collect()}
    for c in columns:
        for source, part in ((df, "before"), (repaired, "after")):
            groups = source.filter("group_value is not null").groupBy("group_value").agg(F.avg(c).alias("m"), F.count(c).alias("n"))
            means = {r.group_value: r for r in groups.collect()}
            gap = max(r.m for r in means.values()) - min(r.m for r in means.values())
            for g, r in means.items():
                assert got[(c, g)][f"mean_{part}"] == pytest.approx(r.m) and got[(c, g)].n == r.n
                assert got[(c, g)][f"gap_{part}"] == pytest.approx(gap)


def test_repair_effect_leaves_single_groups_and_level_zero_alone(spark):
    df = _repair_input(spark)
    for rows, level in ((df.filter("group_value = 'a'"), 0.8), (df, 0.0)):
        for r in mx.repair_effect(rows, ["x", "z"], "k", level).collect():
            assert r.mean_after == pytest.approx(r.mean_before) and r.gap_after == pytest.approx(r.gap_before)


def test_mitigation_routes_share_rows_and_scores(spark, sf001):
    got = {(r.route, r.split): r for r in model_jobs.compare_mitigation_routes(spark, sf001).collect()}
    routes = ["baseline", "reweighed", "repaired", "thresholds", "reject_option"]
    assert set(got) == {(r, s) for r in routes for s in ("train", "test")}
    split = {r["split"]: r["count"] for r in model_jobs.stratified_split(spark, sf001).groupBy("split").count().collect()}
    plain = {r.split: r for r in model_jobs.train_logistic(spark, sf001).collect()}
    for (route, part), r in got.items():
        assert r.rows == split[part] and 0 <= r.decision_di <= 1 and r.compliant == (r.decision_di >= 0.8)
        if route == "baseline":
            assert (r.accuracy, r.f1, r.auc) == pytest.approx((plain[part].accuracy, plain[part].f1, plain[part].auc), abs=2e-3)
        if route in ("thresholds", "reject_option"):
            assert r.auc == got[("baseline", part)].auc
