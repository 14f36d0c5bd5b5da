"""Validated, idempotent ingestion of the raw feeds into curated tables.

Each call merges one batch. The batch is checked against the declared schema, bad rows go to
a quarantine folder with their reasons, and the good rows are merged into a stored table of
which only the touched buckets are rewritten. It keeps every distinct version of a key and
marks the latest; the curated table is the marked rows. Because the merge is a set union
followed by a deterministic pick, any split of the feed into batches, in any order, gives the
same curated table, and replaying a batch (also after a stop) changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairspark.functions import nan_to_null
from fairspark.sources.bucketed import BucketedTable

APPLICATION_SCHEMA = T.StructType([
    T.StructField("application_id", T.LongType()), T.StructField("loan_ref", T.StringType()),
    T.StructField("branch_code", T.StringType()), T.StructField("channel", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()), T.StructField("ingested_at", T.TimestampType()),
    T.StructField("gender", T.StringType()), T.StructField("married", T.StringType()),
    T.StructField("dependents", T.StringType()), T.StructField("education", T.StringType()),
    T.StructField("self_employed", T.StringType()), T.StructField("age", T.LongType()),
    T.StructField("ethnicity", T.StringType()), T.StructField("employment_type", T.StringType()),
    T.StructField("applicant_income", T.LongType()), T.StructField("coapplicant_income", T.LongType()),
    T.StructField("loan_amount", T.LongType()), T.StructField("loan_amount_term", T.LongType()),
    T.StructField("credit_history", T.DoubleType()), T.StructField("property_area", T.StringType()),
    T.StructField("purpose_note", T.StringType()), T.StructField("loan_status", T.StringType()),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()), T.StructField("application_id", T.LongType()),
    T.StructField("model_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("scored_at", T.TimestampType()), T.StructField("score", T.DoubleType()),
    T.StructField("decision", T.IntegerType()),
])


class SchemaMismatch(ValueError):
    pass


def check_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Fail fast when a column is missing or has another type; returns the expected columns."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def _reasons(checks: Sequence[tuple[Column, str]]) -> Column:
    """Array of the reasons whose check is true (null checks count as passing)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for c, r in checks]))


def _split_good_bad(df: DataFrame, checks: Sequence[tuple[Column, str]]) -> tuple[DataFrame, DataFrame]:
    x = df.withColumn("_reasons", _reasons(checks))
    good = x.filter(F.size("_reasons") == 0).drop("_reasons")
    bad = x.filter(F.size("_reasons") > 0).withColumn("reason", F.array_join("_reasons", ";")).drop("_reasons")
    return good, bad


def _merge_batch(table: BucketedTable, good: DataFrame, bad: DataFrame, state_dir: str, batch_id: str) -> None:
    bad.write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={batch_id}")
    table.add(good)


def _current(table: BucketedTable, schema: T.StructType) -> DataFrame:
    rows = table.read()
    if rows is None:
        # nothing good has come yet
        rows = table.merge(table.spark.createDataFrame([], schema))
    return rows.filter("is_current")


def application_checks(df: DataFrame, branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): bad when submitted_at is null, age outside 0..120, a negative income or
    amount, or an unknown branch_code; nulls in age, income or amount are not bad."""
    known = branches.select(F.col("branch_code").alias("_known")).distinct()
    # The branch dimension is one row per branch.
    x = df.join(F.broadcast(known), df["branch_code"] == known["_known"], "left")
    checks = [
        (F.col("submitted_at").isNull(), "submitted_at_missing"),
        ((F.col("age") < 0) | (F.col("age") > 120), "age_out_of_range"),
        (F.col("applicant_income") < 0, "negative_income"),
        (F.col("loan_amount") < 0, "negative_amount"),
        (F.col("_known").isNull(), "unknown_branch"),
    ]
    good, bad = _split_good_bad(x, checks)
    return good.drop("_known"), bad.drop("_known")


def merge_applications(spark: SparkSession, batch: DataFrame, branches: DataFrame, state_dir: str, batch_id: str) -> DataFrame:
    """Merge one batch of the application feed and return the curated table."""
    good, bad = application_checks(check_schema(batch, APPLICATION_SCHEMA), branches)
    _merge_batch(_application_table(spark, state_dir), good, bad, state_dir, batch_id)
    return curated_applications(spark, state_dir)


def _application_versions(rows: DataFrame) -> DataFrame:
    """Distinct versions with the number of them per application, the latest marked."""
    cols = APPLICATION_SCHEMA.names
    w = Window.partitionBy("application_id")
    latest = w.orderBy(F.col("ingested_at").desc(), *[F.col(c).asc_nulls_first() for c in cols])
    return rows.select(*cols).distinct().select(
        *cols, F.count(F.lit(1)).over(w).alias("version_count"), (F.row_number().over(latest) == 1).alias("is_current")
    )


def _application_table(spark: SparkSession, state_dir: str) -> BucketedTable:
    return BucketedTable(spark, f"{state_dir}/table", ["application_id"], _application_versions)


def curated_applications(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per application_id: its good row with the latest ingested_at and the number of distinct
    good versions."""
    return _current(_application_table(spark, state_dir), APPLICATION_SCHEMA).select(*APPLICATION_SCHEMA.names, "version_count")


def score_checks(df: DataFrame, models: DataFrame, applications: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): bad when the score is outside [0, 1], the model is unknown, or the
    application never occurs in the feed. NaN scores are read as null first."""
    x = df.withColumn("score", nan_to_null("score"))
    known_models = models.select(F.col("model_id").alias("_m")).distinct()
    known_apps = applications.select(F.col("application_id").alias("_a")).distinct()
    # The model registry is a handful of rows; the application keys join by key.
    x = x.join(F.broadcast(known_models), x["model_id"] == known_models["_m"], "left")
    x = x.join(known_apps, x["application_id"] == known_apps["_a"], "left")
    checks = [
        ((F.col("score") < 0) | (F.col("score") > 1), "score_out_of_range"),
        (F.col("_m").isNull(), "unknown_model"),
        (F.col("_a").isNull(), "unknown_application"),
    ]
    good, bad = _split_good_bad(x, checks)
    return good.drop("_m", "_a"), bad.drop("_m", "_a")


def merge_scores(spark: SparkSession, batch: DataFrame, models: DataFrame, applications: DataFrame, state_dir: str,
                 batch_id: str) -> DataFrame:
    """Merge one batch of delivered scores and return the curated table."""
    good, bad = score_checks(check_schema(batch, SCORE_SCHEMA), models, applications)
    _merge_batch(_score_table(spark, state_dir), good, bad, state_dir, batch_id)
    return curated_scores(spark, state_dir)


def _score_versions(rows: DataFrame) -> DataFrame:
    """Deliveries, each score_id once, with the latest of each application and model marked."""
    w = Window.partitionBy("application_id", "model_id")
    latest = w.orderBy(F.col("scored_at").desc(), F.col("score_id").desc())
    return rows.select(*SCORE_SCHEMA.names).dropDuplicates(["score_id"]).select(
        *SCORE_SCHEMA.names, (F.count(F.lit(1)).over(w) > 1).alias("rescored"), (F.row_number().over(latest) == 1).alias("is_current")
    )


def _score_table(spark: SparkSession, state_dir: str) -> BucketedTable:
    return BucketedTable(spark, f"{state_dir}/table", ["application_id"], _score_versions)


def curated_scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per (application_id, model_id): the good row with the latest scored_at (ties: larger
    score_id), and whether the pair has more than one distinct good score_id."""
    return _current(_score_table(spark, state_dir), SCORE_SCHEMA).select(
        "application_id", "model_id", "score_id", "run_id", "scored_at", "score", "decision", "rescored"
    )
