"""Merge laws of the curated tables and restart safety of the streaming monitors."""

from __future__ import annotations

import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from fairspark.sources import ingest as ig
from fairspark.sources.bucketed import BucketedTable
from fairspark.sources.tables import read_table
from fairspark.streaming import monitors as sm


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_application_merge_is_order_free_and_idempotent(spark, sf001, scratch_dir):
    feed = read_table(spark, sf001, "loan_applications")
    branches = read_table(spark, sf001, "branches")
    a, b = feed.randomSplit([0.5, 0.5], seed=7)
    one = ig.merge_applications(spark, feed, branches, os.path.join(scratch_dir, "one"), "all")
    s2 = os.path.join(scratch_dir, "two")
    ig.merge_applications(spark, b, branches, s2, "b")
    ig.merge_applications(spark, a, branches, s2, "a")
    two = ig.merge_applications(spark, a, branches, s2, "a")  # replayed batch
    assert _rows(one) == _rows(two)
    assert one.groupBy("application_id").count().filter("count > 1").count() == 0


def test_quarantine_keeps_reasons(spark, sf001, scratch_dir):
    feed = read_table(spark, sf001, "loan_applications")
    good, bad = ig.application_checks(feed, read_table(spark, sf001, "branches"))
    assert good.count() + bad.count() == feed.count()
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_score_merge_is_order_free(spark, sf001, scratch_dir):
    feed = read_table(spark, sf001, "model_scores")
    models = read_table(spark, sf001, "models")
    apps = read_table(spark, sf001, "loan_applications").select("application_id")
    a, b = feed.randomSplit([0.3, 0.7], seed=3)
    one = ig.merge_scores(spark, feed, models, apps, os.path.join(scratch_dir, "s1"), "all")
    s2 = os.path.join(scratch_dir, "s2")
    ig.merge_scores(spark, a, models, apps, s2, "a")
    two = ig.merge_scores(spark, b, models, apps, s2, "b")
    assert _rows(one) == _rows(two)


def _split_into_files(spark, df, folder, parts):
    """Write `df` as `parts` Parquet files in a fresh folder (deliveries of one feed)."""
    df.withColumn("_p", F.pmod(F.xxhash64("application_id"), F.lit(parts))).repartition(parts, "_p").drop("_p").write.parquet(folder)


def test_fairness_by_day_restart_equals_batch(spark, sf001, scratch_dir):
    feed = read_table(spark, sf001, "loan_applications")
    src = os.path.join(scratch_dir, "feed")
    _split_into_files(spark, feed, src, 4)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    stream = spark.readStream.schema(ig.APPLICATION_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    base = os.path.join(scratch_dir, "mon")
    # First run, stopped after two micro-batches; the restart resumes from the checkpoint.
    q = sm.fairness_by_day_stream(spark, stream, f"{base}/counts", f"{base}/ckpt", trigger_once=False)
    while len(q.recentProgress) < 2 and q.isActive:
        q.awaitTermination(1)
    q.stop()
    sm.fairness_by_day_stream(spark, stream, f"{base}/counts", f"{base}/ckpt")
    streamed = sm.daily_disparity(sm.read_counts(spark, f"{base}/counts"))
    from fairspark.sources.tables import current_applications, with_roles
    from fairspark.functions import day_of
    cur = with_roles(current_applications(feed)).filter(F.col("submitted_at").isNotNull())
    counts = cur.groupBy(day_of("submitted_at").alias("day"), "group_value", "y").agg(F.count(F.lit(1)).alias("n"))
    assert len(files) >= 2
    assert _rows(streamed) == _rows(sm.daily_disparity(counts))


def test_decision_monitor_equals_batch(spark, sf001, scratch_dir):
    scores = read_table(spark, sf001, "model_scores")
    src = os.path.join(scratch_dir, "scores")
    _split_into_files(spark, scores, src, 3)
    stream = spark.readStream.schema(ig.SCORE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    from fairspark.sources.tables import current_applications
    apps = current_applications(read_table(spark, sf001, "loan_applications"))
    base = os.path.join(scratch_dir, "dm")
    sm.decision_monitor_stream(spark, stream, apps, f"{base}/out", f"{base}/ckpt")
    streamed = sm.read_decision_monitor(spark, f"{base}/out")
    batch = sm.decision_counts(scores, apps).withColumn(
        "approval_rate", F.when(F.col("decisions") > 0, F.rint(F.col("approvals") / F.col("decisions") * 1e4) / 1e4 + 0.0)
    )
    assert _rows(streamed) == _rows(batch)


def test_one_file_is_written_from_rows_of_many_tasks(spark, scratch_dir):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    out = os.path.join(scratch_dir, "out")
    sm.append_as_one_file(spark.range(0, 40, 1, 4).select("id", task("id").alias("task")), out)
    assert len([x for x in os.listdir(out) if x.endswith(".parquet")]) == 1
    written = spark.read.parquet(out)
    assert written.count() == 40 and written.select("task").distinct().count() == 4


def _largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def _sums(rows):
    return rows.groupBy("bucket").agg(F.sum("v").alias("total"))


def _table(spark, folder):
    return BucketedTable(spark, folder, ["k"], _largest, _sums)


def test_merge_rewrites_only_touched_buckets(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "table")
    table = _table(spark, folder)
    assert table.read() is None
    table.add(spark.range(100).selectExpr("id AS k", "1L AS v"), buckets=16)
    first = set(os.listdir(f"{folder}/versions"))
    table.add(spark.createDataFrame([(7, 5), (7, 3), (500, 2)], "k bigint, v bigint"))
    (second,) = set(os.listdir(f"{folder}/versions")) - first
    assert 1 <= len([x for x in os.listdir(f"{folder}/versions/{second}/rows") if x.startswith("bucket=")]) <= 2
    expected = {k: 1 for k in range(100)} | {7: 5, 500: 2}
    assert {r.k: r.v for r in table.read().collect()} == expected
    assert table.read_summary().agg(F.sum("total")).first()[0] == sum(expected.values())


def test_stop_before_the_manifest_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    folder = os.path.join(scratch_dir, "table")
    table = _table(spark, folder)
    table.add(spark.range(50).selectExpr("id AS k", "1L AS v"))

    def stop(rows):
        raise RuntimeError("stopped")

    broken = BucketedTable(spark, folder, ["k"], _largest, stop)
    with pytest.raises(RuntimeError, match="stopped"):
        broken.add(spark.range(60).selectExpr("id AS k", "2L AS v"))
    assert table.read().agg(F.sum("v")).first()[0] == 50
    for _ in range(2):
        table.add(spark.range(60).selectExpr("id AS k", "2L AS v"))
        assert table.read().agg(F.sum("v")).first()[0] == 120
