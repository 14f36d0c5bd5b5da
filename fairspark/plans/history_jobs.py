"""Audit-history jobs: the history screen's filters and totals, deletions, comparisons and
explanations over stored audits, plus the jobs that add to the history and write reports."""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.operators import decisions as dx
from fairspark.operators import fairness as fx
from fairspark.operators import history as hx
from fairspark.operators import profile as px
from fairspark.sources.tables import APPLICATIONS, current_applications, read_table, scored_applications, with_roles
from fairspark.sources.workspace import read_parquet_or_none, run_dir, table_dir

RECORDS = "audit_records"
DEFAULT_MODEL = "lr-credit-a"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECORDS)


def search_audits(spark: SparkSession, data_dir: str, user_name: str = "user_0007", text: str = "loan",
                  status: str = "passing") -> DataFrame:
    return hx.search_audits(_records(spark, data_dir), user_name, text, status)


def summarize_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    return hx.summarize_audits(_records(spark, data_dir))


def purge_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deletion requests; the remaining history and the requests that removed nothing
    are written to a new folder, and the remaining history is read back from it."""
    remaining, unmatched = hx.purge_audits(_records(spark, data_dir), read_table(spark, data_dir, "audit_deletions"))
    out = run_dir(spark, "purged_history")
    remaining.write.mode("errorifexists").parquet(f"{out}/records")
    unmatched.write.mode("errorifexists").parquet(f"{out}/unmatched_requests")
    return spark.read.parquet(f"{out}/records").select(*_records(spark, data_dir).columns)


def compare_by_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return hx.compare_by_impact(_records(spark, data_dir), read_table(spark, data_dir, "audit_comparisons"))


def compare_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return hx.compare_by_score(_records(spark, data_dir), read_table(spark, data_dir, "audit_comparisons"))


def explain_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    return hx.explain_audits(_records(spark, data_dir))


def advise_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return hx.advise_by_score(_records(spark, data_dir))


PROTECTED_PROFILE = ["gender", "age", "ethnicity"]


def slice_audit(apps: DataFrame, by: list[str]) -> DataFrame:
    """Per slice of current applications: rows, the four label metrics, the 0-100 fairness score,
    the data quality score and the group rates, as one history row each."""
    lab = with_roles(apps)
    ct = fx.count_table(lab, by)
    m = fx.label_metrics(ct, by)
    passed = F.lit(0)
    for name in ["disparate_impact", "demographic_parity", "statistical_parity", "theil_index"]:
        passed = passed + F.coalesce(fx.metric_passed(name, F.col(name)).cast("int"), F.lit(0))
    m = m.withColumn("fairness_score", F.rint(F.lit(100.0) * passed / F.lit(4.0)))
    q = px.quality_by(apps, by, PROTECTED_PROFILE)
    rates = fx.group_rates(ct, by).groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("group_value", "rate"))).alias("group_rates")
    )
    rows = ct.groupBy(*by).agg(F.sum("_rows").alias("rows"))
    out = rows.join(m, by, "left").join(q, by, "left").join(rates, by, "left") if by else rows.crossJoin(m).crossJoin(q).crossJoin(rates)
    return out


def _history_rows(apps: DataFrame, run_id: str, user_name: str, file_name: str) -> DataFrame:
    whole = slice_audit(apps, []).withColumn("slice", F.lit(None).cast("string"))
    per_branch = slice_audit(apps, ["branch_code"]).withColumn("slice", F.concat(F.lit("branch_code="), F.col("branch_code"))).drop("branch_code")
    s = whole.unionByName(per_branch)
    score = F.col("fairness_score")
    metrics = F.struct(
        score.alias("fairness_score"),
        F.col("quality_score").cast("double").alias("quality_score"),
        hx.confidence_of_rows(F.col("rows")).alias("confidence_score"),
        hx.verdict_of_score(score).alias("verdict"),
        F.col("disparate_impact").alias("disparate_impact"),
        F.col("statistical_parity").alias("statistical_parity_gap"),
        F.col("theil_index").alias("theil_index"),
    )
    profile = F.to_json(F.struct("missing_pct", "duplicate_pct", "imbalanced", F.col("quality_score").alias("score")))
    return s.select(
        hx.record_id(F.lit(run_id), F.col("slice")).alias("result_id"),
        F.lit(run_id).alias("run_id"),
        F.lit(user_name).alias("user_name"),
        F.lit(file_name).alias("file_name"),
        "slice",
        F.lit("loan_status").alias("target_column"),
        F.lit("gender").alias("protected_column"),
        F.col("rows").cast("bigint"),
        metrics.alias("metrics"),
        "group_rates",
        profile.alias("profile_json"),
        F.current_timestamp().alias("created_at"),
    )


def record_audits(spark: SparkSession, data_dir: str, run_id: str = "loan-audit", user_name: str = "auditor",
                  history: str | None = None) -> DataFrame:
    """Audit the whole table and every branch, append one record per slice to the history
    (partitioned by user), and return this run's records, also those of slices that the table no longer has.

    Record ids derive from (run_id, slice), and only ids absent from the history are appended,
    so rerunning a run (also after a stop mid-way) adds no duplicates.
    """
    # The current applications feed every slice's metrics and quality parts: read them once.
    apps = current_applications(read_table(spark, data_dir, APPLICATIONS)).persist(StorageLevel.MEMORY_AND_DISK)
    path = history or table_dir(spark, "audit_history", hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    new = _history_rows(apps, run_id, user_name, APPLICATIONS)
    existing = read_parquet_or_none(spark, path)
    if existing is not None:
        new = new.join(existing.select("result_id"), "result_id", "left_anti")
    new.write.mode("append").partitionBy("user_name").parquet(path)
    apps.unpersist()
    return spark.read.parquet(path).where(F.col("run_id") == run_id).select(
        "result_id", "user_name", "slice", "target_column", "protected_column", "rows",
        F.col("metrics.fairness_score").alias("fairness_score"),
        F.col("metrics.quality_score").alias("quality_score"),
        F.col("metrics.confidence_score").alias("confidence_score"),
        F.col("metrics.verdict").alias("verdict"),
        F.col("metrics.disparate_impact").alias("disparate_impact"),
        F.col("metrics.statistical_parity_gap").alias("statistical_parity_gap"),
        F.col("metrics.theil_index").alias("theil_index"),
        "created_at",
    )


REPORT_THRESHOLDS = fx.SCORECARD_THRESHOLDS


def metric_report(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL, out_dir: str | None = None) -> DataFrame:
    """The report's metric table for the data audit (four label metrics) and the model audit
    (six metrics of one model's decisions), written as JSON and CSV to a report folder."""
    apps = with_roles(current_applications(read_table(spark, data_dir, APPLICATIONS)))
    data = fx.label_metrics(apps, []).select("disparate_impact", "demographic_parity", "statistical_parity", "theil_index")
    data_long = fx.metrics_long(data, ["disparate_impact", "demographic_parity", "statistical_parity", "theil_index"])
    scored = scored_applications(spark, data_dir).filter(F.col("model_id") == model_id)
    six = dx.six_metrics(scored, ["model_id"]).drop("model_id")
    model_long = fx.metrics_long(six, ["disparate_impact", "demographic_parity", "statistical_parity", "theil_index", "equal_opportunity", "equalized_odds"])
    table = data_long.withColumn("stage", F.lit("data")).unionByName(model_long.withColumn("stage", F.lit("model")))
    table = table.filter(F.col("value").isNotNull()).select(
        "stage", "metric", "value", "threshold",
        fx.r4(F.col("value") - F.col("threshold")).alias("distance"),
        F.when(F.col("passed"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )
    folder = out_dir or run_dir(spark, "reports", "metric_table")
    table.coalesce(1).write.mode("errorifexists").json(f"{folder}/json")
    table.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{folder}/csv")
    return spark.read.schema(table.schema).json(f"{folder}/json")
