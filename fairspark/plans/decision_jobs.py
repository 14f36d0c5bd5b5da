"""Model-audit jobs over delivered scores: how do each model's decisions treat gender groups?

The audited rows are, per (application, model), the latest delivered score joined to the
current application version; group and label are as in the data audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairspark.operators import decisions as dx
from fairspark.operators import odds as ox
from fairspark.operators import score_quality as sq
from fairspark.operators import thresholds as tx
from fairspark.sources.tables import (
    APPLICATIONS,
    SCORES,
    current_applications,
    read_table,
    scored_applications,
)
from fairspark.sources.workspace import run_dir

BY_MODEL = ["model_id"]


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_applications(spark, data_dir)


def group_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return dx.group_performance(_scored(spark, data_dir), BY_MODEL)


def group_error_rates(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return dx.group_error_rates(_scored(spark, data_dir), threshold, BY_MODEL)


def equal_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    return dx.equal_opportunity(_scored(spark, data_dir), BY_MODEL)


def equalized_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return dx.equalized_odds(_scored(spark, data_dir), BY_MODEL)


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dx.prediction_distribution(_scored(spark, data_dir), BY_MODEL)


def audit_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dx.audit_decisions(_scored(spark, data_dir), BY_MODEL)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return dx.classification_metrics(_scored(spark, data_dir), BY_MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return dx.roc_auc(_scored(spark, data_dir), BY_MODEL)


def sliced_decision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision shares by gender for every (model, branch) slice."""
    out = dx.prediction_distribution(_scored(spark, data_dir), ["model_id", "branch_code"])
    return out.select("model_id", "branch_code", "group_value", "positives", "size", "positive_rate", "gap", "predicted_di")


def model_fairness_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models compared on the applications that two or more of them decided."""
    return dx.agreement_comparison(_scored(spark, data_dir))


def optimize_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.optimize_thresholds(_scored(spark, data_dir), BY_MODEL)


def apply_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir)
    thr = tx.optimize_thresholds(scored, BY_MODEL)
    out = tx.apply_thresholds(scored, thr, BY_MODEL)
    return out.select("model_id", "application_id", "group_value", "score", "threshold", "decision")


def reject_option(spark: SparkSession, data_dir: str) -> DataFrame:
    out = tx.reject_option(_scored(spark, data_dir), BY_MODEL)
    return out.select("model_id", "application_id", "group_value", "baseline", "decision")


def _before_after(scored: DataFrame) -> DataFrame:
    """Each scored row twice: baseline vs optimised thresholds, and baseline vs reject option.

    The per-group thresholds and the reject-option groups both come from one cached, group-sized
    aggregate; they are broadcast onto one pass over the scored rows, so no row-level join is needed.
    """
    counts = tx.grid_counts(scored, BY_MODEL)
    thr = tx.optimize_thresholds(scored, BY_MODEL, counts=counts)
    params = tx.reject_option_params(scored, BY_MODEL, counts=counts)
    x = tx.apply_thresholds(scored, thr, BY_MODEL).withColumnRenamed("decision", "_thr").drop("threshold")
    x = tx.reject_option(x, BY_MODEL, params=params).withColumnRenamed("decision", "_rej")
    pairs = F.array(
        F.struct(F.lit("thresholds").alias("method"), F.col("_thr").alias("after")),
        F.struct(F.lit("reject_option").alias("method"), F.col("_rej").alias("after")),
    )
    return x.select("model_id", "group_value", "y", F.col("baseline").alias("before"), F.inline(pairs))


def mitigation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.mitigation_effect(_before_after(_scored(spark, data_dir)), ["model_id", "method"])


def recommend_decision_mitigation(spark: SparkSession, data_dir: str) -> DataFrame:
    eff = tx.mitigation_effect(_before_after(_scored(spark, data_dir)), ["model_id", "method"])
    return tx.recommend(eff, BY_MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.threshold_sweep(_scored(spark, data_dir), BY_MODEL)


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    sweep = tx.threshold_sweep(_scored(spark, data_dir), BY_MODEL, extra_thresholds=[0.5])
    return tx.operating_point(sweep, BY_MODEL)


def equalize_odds(spark: SparkSession, data_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Correct each model's delivered decisions so that all gender groups have the same error rates.

    The corrected decisions, one per delivered decision of these groups, are stored in `out_dir` or a
    new folder of the workspace; the result is the chances they were drawn with.
    """
    scored = _scored(spark, data_dir)
    chances = ox.equalize_odds(scored, BY_MODEL)
    keys = ["model_id", "application_id"]
    corrected = ox.correct_decisions(scored.filter(F.col("y").isNotNull()), chances, keys, BY_MODEL, seed=seed)
    corrected.select(*keys, "group_value", "decision", "corrected").write.mode("errorifexists").parquet(
        out_dir or run_dir(spark, "corrected_decisions")
    )
    return chances


def reopen_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declined applicants of live and former models whom their group's fair threshold would approve,
    with how far their score lies above it."""
    scored = _scored(spark, data_dir)
    out = tx.apply_thresholds(
        scored.withColumn("delivered", F.col("decision")), tx.optimize_thresholds(scored, BY_MODEL), BY_MODEL
    )
    # the model registry is a handful of rows
    deployed = read_table(spark, data_dir, "models").where(F.col("status").isin("champion", "retired")).select("model_id")
    out = out.join(F.broadcast(deployed), "model_id", "left_semi").where("delivered = 0 AND decision = 1 AND y = 0")
    return out.select(
        "model_id", "application_id", "branch_code", "group_value", "scored_at", "score", "threshold",
        (F.col("score") - F.col("threshold")).alias("margin"),
    )


def calibration_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """For whom are each model's scores too high or too low?"""
    return sq.calibration(_scored(spark, data_dir), BY_MODEL)


def score_drift_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each gender group's scores have moved since the model's first month."""
    return sq.score_drift(_scored(spark, data_dir), BY_MODEL)


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-based pairing of current applications with each model's latest score, with the
    counts a positional pairing would hide: unpaired on either side and tied latest keys."""
    apps_raw = read_table(spark, data_dir, APPLICATIONS)
    cur_ids = current_applications(apps_raw).select("application_id")
    all_ids = apps_raw.select("application_id").distinct()
    scores = read_table(spark, data_dir, SCORES).select("application_id", "model_id", "score_id", "scored_at")
    # Rows of the latest scored_at per (application, model); rank keeps all tied rows.
    w = Window.partitionBy("application_id", "model_id").orderBy(F.col("scored_at").desc())
    top = scores.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") == 1)
    keys = top.groupBy("model_id", "application_id").agg(F.countDistinct("score_id").alias("_ids"))
    n_cur = cur_ids.agg(F.count(F.lit(1)).alias("_ncur"))
    paired = keys.join(cur_ids, "application_id", "left_semi").groupBy("model_id").agg(F.count(F.lit(1)).alias("paired"))
    orphan = keys.join(all_ids, "application_id", "left_anti").groupBy("model_id").agg(F.count(F.lit(1)).alias("scores_without_application"))
    ties = keys.groupBy("model_id").agg(F.count(F.when(F.col("_ids") > 1, True)).alias("tied_keys"))
    out = ties.join(paired, "model_id", "left").join(orphan, "model_id", "left").crossJoin(F.broadcast(n_cur))

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "model_id",
        z("paired").alias("paired"),
        (F.col("_ncur") - z("paired")).alias("applications_without_score"),
        z("scores_without_application").alias("scores_without_application"),
        z("tied_keys").alias("tied_keys"),
    )

