"""Data-audit jobs over the loan application feed: are approvals biased by gender?

Each job takes a SparkSession and the folder holding the Parquet tables and returns a
lazy DataFrame. The audited rows are the current version of every application
(latest ingested_at); the group is the trimmed gender, the label the Y/N loan_status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.functions import group_value, month_of, nan_to_null, yes_no_label
from fairspark.operators import fairness as fx
from fairspark.operators import strata as sx
from fairspark.sources.tables import current_applications, labelled_applications, read_table
from fairspark.sources.workspace import materialized


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_applications(spark, data_dir)


def detect_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship audit: group rates and shares, DI, DP, SPD, severity and verdict."""
    return fx.detect_bias(_apps(spark, data_dir))


def group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.group_rates(_apps(spark, data_dir))


def privileged_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.privileged_groups(_apps(spark, data_dir))


def representation(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.representation(_apps(spark, data_dir))


def disparate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.disparate_impact(_apps(spark, data_dir))


def demographic_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.demographic_parity(_apps(spark, data_dir))


def statistical_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.statistical_parity(_apps(spark, data_dir))


def theil_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.theil_index(_apps(spark, data_dir))


def bias_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.bias_verdict(_apps(spark, data_dir))


def fairness_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.fairness_scorecard(_apps(spark, data_dir))


def outcome_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.outcome_ranking(_apps(spark, data_dir))


def sliced_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bias detection within every branch, with the branch's region."""
    apps = _apps(spark, data_dir)
    out = fx.detect_bias(apps, by=["branch_code"])
    branches = read_table(spark, data_dir, "branches").select("branch_code", "region")
    # branches is a fixed dimension (one row per branch), joined to a per-(branch, group) aggregate.
    return out.join(branches, "branch_code", "left").select(
        "branch_code", "region", "group_value", "n", "labelled", "positives", "rate",
        "disparate_impact", "demographic_parity", "statistical_parity", "severity", "verdict",
    )


def monthly_fairness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of submission: group rates, DI and DP, and the month's application count."""
    apps = _apps(spark, data_dir).filter(F.col("submitted_at").isNotNull()).withColumn("month", month_of("submitted_at"))
    rates = fx.with_rates(fx.group_counts(apps, ["month"]))
    rows = rates.select("month", "group_value", F.col("n").alias("rows"), "rate", F.col("total").alias("applications"))
    summary = fx.disparity_columns(fx.rate_summary(rates, ["month"])).select(
        "month", "disparate_impact", "demographic_parity"
    )
    return fx.attach(rows, summary, ["month"])



def intersectional_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bias detection over gender x ethnicity intersections of current applications.

    A group is 'gender|ethnicity' (both trimmed); a row missing either part has no group.
    Disparities that cancel out across one attribute show up in the intersections.
    """
    apps = current_applications(read_table(spark, data_dir, "loan_applications"))
    g, e = group_value("gender"), group_value("ethnicity")
    lab = apps.select(
        F.when(g.isNotNull() & e.isNotNull(), F.concat_ws("|", g, e)).alias("group_value"),
        yes_no_label("loan_status").alias("y"),
    )
    return fx.detect_bias(lab)


def _like_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided applications with what makes applicants alike: credit history and income decile."""
    apps = _apps(spark, data_dir).where("y IS NOT NULL").select(
        "branch_code", "gender", "ethnicity", "applicant_income", "loan_amount", "y",
        nan_to_null("credit_history").alias("credit_history"),
    )
    return sx.with_decile(materialized(apps, "decided"), "applicant_income", "income_decile")


def explained_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each group's approval gap do credit history, income and loan size explain?"""
    apps = sx.with_decile(_like_applicants(spark, data_dir), "loan_amount", "loan_decile")
    return sx.explained_disparity(apps, ["gender", "ethnicity"], ["credit_history", "income_decile", "loan_decile"])


def screen_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches whose approvals of women differ from those of like men beyond chance."""
    apps = _like_applicants(spark, data_dir).withColumn("sex", F.substring(F.lower(group_value("gender")), 1, 1))
    screened = sx.screen_slices(apps, "branch_code", ["credit_history", "income_decile"])
    regions = read_table(spark, data_dir, "branches").select("branch_code", "region")
    return screened.join(regions, "branch_code", "left").select(
        "branch_code", "region", "n", "observed", "expected", "p_value", "q_value", "flagged"
    )
