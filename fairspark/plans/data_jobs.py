"""Jobs that prepare and repair audit data: labels, codes, trimming, request checks, proxy
detection, reweighing and feature repair, plus the census and risk-score audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.functions import col, group_value
from fairspark.operators import decisions as dx
from fairspark.operators import fairness as fx
from fairspark.operators import labels as lx
from fairspark.operators import mitigation as mx
from fairspark.operators import proxies as xx
from fairspark.sources.tables import APPLICATIONS, current_applications, labelled_applications, read_table, with_roles
from fairspark.sources.workspace import materialized, run_dir, written

LOAN_NUMERIC = ["age", "applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term", "credit_history"]
LOAN_PROTECTED = ["gender", "ethnicity"]
LOAN_ROW_KEYS = ["application_id", "loan_ref", "submitted_at", "ingested_at"]

CENSUS_NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CENSUS_PROTECTED = ["sex", "race"]


def _loan_strings(df: DataFrame) -> list[str]:
    skip = set(LOAN_PROTECTED) | set(LOAN_ROW_KEYS)
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in skip]


def binarize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rule and mapping of every raw outcome value of the three outcome tables."""
    parts = [
        lx.binarize_summary(read_table(spark, data_dir, "loan_applications"), "loan_status", "loan_applications"),
        lx.binarize_summary(read_table(spark, data_dir, "census_records"), "income", "census_records"),
        lx.binarize_summary(read_table(spark, data_dir, "recidivism_cases"), "two_year_recid", "recidivism_cases"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def binarize_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """decile_score binarised at its median, one row per distinct score."""
    return dx.median_decisions(read_table(spark, data_dir, "recidivism_cases"), "decile_score")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_applications(read_table(spark, data_dir, APPLICATIONS))
    cols = [f.name for f in cur.schema.fields if f.dataType.simpleString() == "string" and f.name != "loan_ref"]
    return lx.label_encode(cur, cols)


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return lx.trim_strings(read_table(spark, data_dir, APPLICATIONS))


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return lx.validate_table(read_table(spark, data_dir, APPLICATIONS), "gender", "loan_status")


def _loan_proxy_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_applications(read_table(spark, data_dir, APPLICATIONS))


def correlation_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    return xx.correlation_proxies(_loan_proxy_input(spark, data_dir), LOAN_PROTECTED, LOAN_NUMERIC)


def mutual_info_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _loan_proxy_input(spark, data_dir)
    return xx.mutual_info_proxies(cur, LOAN_PROTECTED, LOAN_NUMERIC, _loan_strings(cur))


def cramers_v_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _loan_proxy_input(spark, data_dir)
    return xx.cramers_v_proxies(cur, LOAN_PROTECTED, _loan_strings(cur))


def proxy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = _loan_proxy_input(spark, data_dir)
    return xx.detect_proxies(cur, LOAN_PROTECTED, LOAN_NUMERIC, _loan_strings(cur))["report"]


def proxy_report_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged proxy report of every branch, each as if the branch's current applications were the
    whole table. `local_only` marks proxies that the report on all applications does not show."""
    cur = materialized(_loan_proxy_input(spark, data_dir), "current-applications")
    strings = _loan_strings(cur)
    sliced = cur.withColumn("_branch", F.col("branch_code"))
    report = xx.detect_proxies(sliced, LOAN_PROTECTED, LOAN_NUMERIC, strings, by=["_branch"])["report"]
    everywhere = xx.detect_proxies(cur, LOAN_PROTECTED, LOAN_NUMERIC, strings)["report"]
    everywhere = everywhere.select("protected_column", "feature", F.lit(False).alias("_local"))
    sizes = cur.groupBy("branch_code").agg(F.count(F.lit(1)).alias("rows"))
    regions = read_table(spark, data_dir, "branches").select("branch_code", "region")
    x = report.withColumnRenamed("_branch", "branch_code").join(sizes, "branch_code").join(regions, "branch_code", "left")
    return x.join(everywhere, ["protected_column", "feature"], "left").select(
        "branch_code", "region", "protected_column", "feature", "rows", "method", "score", "risk", "advice", "high_risk",
        F.coalesce("_local", F.lit(True)).alias("local_only"),
    )


def census_proxy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    census = read_table(spark, data_dir, "census_records")
    strings = [f.name for f in census.schema.fields if f.dataType.simpleString() == "string" and f.name not in CENSUS_PROTECTED]
    return xx.detect_proxies(census, CENSUS_PROTECTED, CENSUS_NUMERIC, strings)["report"]


def reweigh(spark: SparkSession, data_dir: str) -> DataFrame:
    out = mx.reweigh(labelled_applications(spark, data_dir))
    return out.select("application_id", "group_value", "y", "sample_weight")


def reweighing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.reweighing_effect(mx.reweigh(labelled_applications(spark, data_dir)))


def _numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and numeric features of the current applications, written once, as repair reads them several times."""
    return materialized(labelled_applications(spark, data_dir).select("application_id", "group_value", *LOAN_NUMERIC), "numeric-features")


def repair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.repair_features(_numeric_features(spark, data_dir), LOAN_NUMERIC, "application_id")


def repair_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """What feature repair does to the mean of each numeric feature in every gender group."""
    return mx.repair_effect(_numeric_features(spark, data_dir), LOAN_NUMERIC, "application_id")


def recommend_data_mitigation(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = labelled_applications(spark, data_dir)
    return mx.recommend_data_mitigation(mx.reweighing_effect(mx.reweigh(apps)), apps)


def census_income_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income disparity across race groups of the census extract, '>50k' as the favourable label."""
    census = read_table(spark, data_dir, "census_records")
    lab = census.select(
        group_value("race").alias("group_value"),
        F.when(F.lower(col("income")).contains(">50k"), 1).otherwise(0).alias("y"),
    )
    out = fx.detect_bias(lab)
    return out.select(
        "group_value", "n", "positives", "rate", "share_pct", "disparate_impact",
        "demographic_parity", "statistical_parity", "severity", "verdict",
    )


def recidivism_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-score decisions (decile_score at its median) audited across race groups."""
    cases = read_table(spark, data_dir, "recidivism_cases")
    dec = dx.median_decisions(cases, "decile_score").select("decile_score", "decision")
    # The decision table has one row per distinct score value.
    x = cases.join(F.broadcast(dec), cases["decile_score"].eqNullSafe(dec["decile_score"]), "left").select(
        F.col("race").alias("group_value"), F.col("two_year_recid").cast("int").alias("y"),
        F.coalesce(F.col("decision"), F.lit(0)).alias("decision"),
    )
    perf = dx.with_classification_rates(dx.confusion_counts(x, [], "decision"))
    pos = x.filter(F.col("group_value").isNotNull()).groupBy("group_value").agg(F.avg("decision").alias("_pr"))
    e = dx._extreme_rates(x, [], "decision")
    gaps = e.select(
        fx.r4(F.col("tpr_u") - F.col("tpr_p")).alias("equal_opportunity"),
        fx.r4(F.greatest(F.abs(F.col("tpr_u") - F.col("tpr_p")), F.abs(F.col("fpr_u") - F.col("fpr_p")))).alias("equalized_odds"),
    )
    return perf.join(pos, "group_value").crossJoin(F.broadcast(gaps)).select(
        "group_value", "size", "tp", "fp", "fn", "tn", "tpr", "fpr", fx.r4("_pr").alias("positive_rate"),
        "equal_opportunity", "equalized_odds",
    )


def oversample_groups(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A training table in which every ethnic group has at least half the rows of the largest.

    It is written with all columns of the applications to `out_dir` or a new folder of the workspace; the
    result tells which application appears how often.
    """
    apps = with_roles(current_applications(read_table(spark, data_dir, APPLICATIONS)), protected="ethnicity")
    balanced = written(mx.oversample_groups(apps, "application_id"), out_dir or run_dir(spark, "balanced_training"))
    return balanced.select("application_id", "copy", "group_value", "y")
