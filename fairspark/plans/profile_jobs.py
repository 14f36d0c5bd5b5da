"""Data-profile jobs over the raw application feed (all delivered rows, values as delivered)
and distribution jobs over the current application versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.operators import profile as px
from fairspark.operators.full_profile import store_profile
from fairspark.sources.tables import APPLICATIONS, labelled_applications, read_table
from fairspark.sources.workspace import run_dir

NUMERIC_FEATURES = ["age", "applicant_income", "coapplicant_income", "loan_amount", "loan_amount_term", "credit_history"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPLICATIONS)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.table_overview(_raw(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.missing_values(_raw(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.duplicate_rows(_raw(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.numeric_profile(_raw(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.categorical_profile(_raw(spark, data_dir))


def protected_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.protected_attributes(_raw(spark, data_dir))


def target_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.target_candidates(_raw(spark, data_dir)).drop("ordinal")


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.quality_score(_raw(spark, data_dir))


def profile_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full profile of the feed, stored part by part in a report folder. Returns its summary."""
    folder = out_dir or run_dir(spark, "reports", "profile")
    return store_profile(_raw(spark, data_dir), folder)["summary"]


def approx_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.approx_categorical_profile(_raw(spark, data_dir))


def group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of applicant income per gender group (current applications)."""
    return px.group_distribution(labelled_applications(spark, data_dir), "applicant_income")


def approx_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return px.approx_group_quantiles(labelled_applications(spark, data_dir), "applicant_income")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    apps = labelled_applications(spark, data_dir).select(*NUMERIC_FEATURES, F.col("y"))
    return px.correlation_matrix(apps, [*NUMERIC_FEATURES, "y"])
