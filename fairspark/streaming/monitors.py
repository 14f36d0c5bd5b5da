"""Structured Streaming monitors of approval fairness by day.

decision_monitor_stream
    Scores stream in; redelivered score_ids are dropped by streaming deduplication; each
    score joins the current application (a static, keyed table); decisions and approvals are
    counted per (model, UTC day of scored_at, group) without a watermark, so a late score
    lands in its own day however late it is. The aggregate is small (models x days x groups)
    and is written whole on every micro-batch, as one more file, of which readers take the latest.

fairness_by_day_stream
    Application versions stream in. Each micro-batch is merged into a stored table that keeps
    the current version (latest ingested_at) of every application, and with it the counts per
    day, group and label of the touched buckets, so a correction takes the place of what it
    corrects. Merging a micro-batch twice changes nothing, so a restart from the checkpoint
    neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.functions import day_of, group_value, nan_to_null, r4, yes_no_label
from fairspark.operators import fairness as fx
from fairspark.sources.bucketed import BucketedTable
from fairspark.sources.workspace import read_parquet_or_none


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if trigger_once else q
    handle = q.start()
    if trigger_once:
        handle.awaitTermination()
    return handle


def decision_counts(scores: DataFrame, current_apps: DataFrame) -> DataFrame:
    """The monitor's aggregate over a (streaming or static) score feed."""
    s = scores.dropDuplicates(["score_id"]).withColumn("score", nan_to_null("score"))
    apps = current_apps.select("application_id", group_value("gender").alias("group_value"))
    x = s.join(apps, "application_id", "inner").withColumn("day", day_of("scored_at"))
    return x.groupBy("model_id", "day", "group_value").agg(
        F.count("decision").alias("decisions"),
        F.count(F.when(F.col("decision") == 1, True)).alias("approvals"),
    )


def append_as_one_file(rows: DataFrame, out_dir: str) -> None:
    """Adds a small result as a single file, which is there as a whole or not at all. Only its finished rows
    meet in one task; the aggregation before stays spread over all tasks."""
    rows.repartition(1).write.mode("append").parquet(out_dir)


def decision_monitor_stream(spark: SparkSession, scores_stream: DataFrame, current_apps: DataFrame, out_dir: str,
                            checkpoint: str, trigger_once: bool = True):
    """Start the daily decision monitor; each micro-batch adds its result to `out_dir`."""
    agg = decision_counts(scores_stream, current_apps)

    def sink(batch: DataFrame, batch_id: int) -> None:
        done = read_parquet_or_none(spark, out_dir)
        last = done.agg(F.max("batch")).first()[0] if done is not None else None
        if last is None or last < batch_id:
            append_as_one_file(batch.withColumn("batch", F.lit(batch_id)), out_dir)

    return _run(agg.writeStream.outputMode("complete").foreachBatch(sink), checkpoint, trigger_once)


def read_decision_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    r = spark.read.parquet(out_dir)
    last = r.agg(F.max("batch")).first()[0]
    return r.filter(F.col("batch") == last).select(
        "model_id", "day", "group_value", "decisions", "approvals",
        F.when(F.col("decisions") > 0, r4(F.col("approvals") / F.col("decisions"))).alias("approval_rate"),
    )


def _current_versions(rows: DataFrame) -> DataFrame:
    """The latest version of each application; equal times are copies of one version."""
    version = F.struct("day", "group_value", "y")
    latest = rows.groupBy("application_id").agg(F.max("ingested_at").alias("ingested_at"), F.max_by(version, "ingested_at").alias("v"))
    return latest.select("application_id", "ingested_at", "v.*")


def _counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket", "day", "group_value", "y").agg(F.count(F.lit(1)).alias("n"))


def _version_table(spark: SparkSession, counts_dir: str) -> BucketedTable:
    return BucketedTable(spark, counts_dir, ["application_id"], _current_versions, _counts)


def fairness_by_day_stream(spark: SparkSession, apps_stream: DataFrame, counts_dir: str, checkpoint: str,
                           trigger_once: bool = True):
    """Start the running daily DI monitor; versions and their counts are kept under `counts_dir`."""
    versions = apps_stream.select(
        "application_id",
        "ingested_at",
        day_of("submitted_at").alias("day"),
        group_value("gender").alias("group_value"),
        yes_no_label("loan_status").alias("y"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        _version_table(batch.sparkSession, counts_dir).add(batch)

    return _run(versions.writeStream.outputMode("append").foreachBatch(sink), checkpoint, trigger_once)


def read_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Current applications per (day, group_value, y), without those that have no day."""
    counts = _version_table(spark, counts_dir).read_summary()
    if counts is None:
        return spark.createDataFrame([], "day date, group_value string, y int, n bigint")
    return counts.filter(F.col("day").isNotNull()).groupBy("day", "group_value", "y").agg(F.sum("n").alias("n"))


def daily_disparity(counts: DataFrame) -> DataFrame:
    """Per day, from (day, group_value, y, n) counts: applications, rated groups, min and max
    r4 rates, and DI (null under two rated groups)."""
    per_group = counts.filter(F.col("group_value").isNotNull()).groupBy("day", "group_value").agg(
        F.sum(F.when(F.col("y") == 1, F.col("n")).otherwise(0)).alias("positives"),
        F.sum(F.when(F.col("y").isNotNull(), F.col("n")).otherwise(0)).alias("labelled"),
    ).withColumn("rate", F.when(F.col("labelled") > 0, r4(F.col("positives") / F.col("labelled"))))
    s = per_group.groupBy("day").agg(
        F.count("rate").alias("groups"), F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate")
    )
    apps = counts.groupBy("day").agg(F.sum("n").alias("applications"))
    di = F.when(F.col("groups") >= 2, fx.di_of(F.col("min_rate"), F.col("max_rate")))
    return apps.join(s, "day", "left").select(
        "day", F.col("applications").cast("bigint"), F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups"),
        "min_rate", "max_rate", di.alias("disparate_impact"),
    )
