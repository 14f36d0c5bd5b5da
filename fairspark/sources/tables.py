"""Readers for the loan-decision tables and the row versions the audits use.

The application feed carries one row per delivered version of an application;
model scores carry one row per delivery. Audits look at the current version of
each application and the latest score of each (application, model) pair. Both
are computed with a keyed `row_number() == 1` window, which Spark turns into a
partial per-partition top-1 before the shuffle, so repeated deliveries are
reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairspark.functions import group_value, nan_to_null, yes_no_label

APPLICATIONS = "loan_applications"
SCORES = "model_scores"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table `name` under `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_rows(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per key, the first row by `order` (a keyed top-1, computed partially before the shuffle)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_applications(apps: DataFrame) -> DataFrame:
    """Per application_id, the row with the latest ingested_at (equal rows there are exact copies)."""
    return latest_rows(apps, ["application_id"], [F.col("ingested_at").desc()])


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (application_id, model_id), the score row with the latest scored_at, ties to the larger score_id.

    NaN scores are read as null.
    """
    s = scores.withColumn("score", nan_to_null("score"))
    return latest_rows(
        s, ["application_id", "model_id"], [F.col("scored_at").desc(), F.col("score_id").desc()]
    )


def with_roles(apps: DataFrame, protected: str = "gender", target: str = "loan_status") -> DataFrame:
    """Adds group_value (trimmed protected value, empty as no group) and y (Y/N outcome as 1/0)."""
    return apps.withColumn("group_value", group_value(protected)).withColumn("y", yes_no_label(target))


def labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current applications with group_value and y."""
    return with_roles(current_applications(read_table(spark, data_dir, APPLICATIONS)))


def scored_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest score rows inner-joined to current applications, with group_value and y.

    Both sides are keyed windows partitioned by application_id, so the join reuses
    their hash partitioning instead of shuffling again.
    """
    apps = labelled_applications(spark, data_dir).select(
        "application_id", "branch_code", "submitted_at", "group_value", "y"
    )
    scores = read_table(spark, data_dir, SCORES).repartition("application_id")
    latest = latest_scores(scores).select(
        "application_id", "model_id", "score_id", "scored_at", "score", "decision"
    )
    return latest.join(apps, "application_id", "inner")
