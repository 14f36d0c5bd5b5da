"""Model jobs on the current, labelled applications: features, split, scaling, training of the
three model types (optionally reweighed), save-and-reload scoring, importances, and the
train-and-audit request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.functions import r4
from fairspark.operators import mitigation as mx
from fairspark.operators import models as mo
from fairspark.operators import thresholds as tx
from fairspark.operators.fairness import DI_PASS
from fairspark.plans.data_jobs import LOAN_NUMERIC
from fairspark.sources.tables import APPLICATIONS, current_applications, read_table, with_roles
from fairspark.sources.workspace import materialized, run_dir

KEY = "application_id"
EXCLUDED = ["application_id", "loan_ref", "submitted_at", "ingested_at", "loan_status"]
WEIGHTED = ("y", "group_value", "sample_weight")


def _stored_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current applications, written once, as several steps scan them. Columns that no model uses are left out."""
    cur = with_roles(current_applications(read_table(spark, data_dir, APPLICATIONS)))
    return materialized(cur.drop(*[c for c in EXCLUDED if c != KEY]), "current-applications")


def _features(cur: DataFrame, dictionary: DataFrame | None = None, names: list[str] | None = None,
              keep: tuple[str, ...] = ("y", "group_value")) -> tuple[DataFrame, DataFrame, list[str]]:
    """Labelled rows with features (codes taken over all current rows), the dictionary, names."""
    names = names or mo.feature_columns(cur.drop(*keep), EXCLUDED)
    rows, dictionary = mo.prepare_features(cur, names, KEY, dictionary, keep=keep)
    return rows.filter(F.col("y").isNotNull()), dictionary, names


def _split(rows: DataFrame) -> DataFrame:
    """The split of feature rows, which are written once: the split, the scaler and the model all scan them."""
    return mo.stratified_split(materialized(rows, "feature-rows"), KEY)


def _scaled(spark: SparkSession, data_dir: str, cur: DataFrame | None = None, keep: tuple[str, ...] = ("y", "group_value")):
    """Labelled rows with split and scaled features, the scaler, the dictionary and the feature names."""
    rows, dictionary, names = _features(cur if cur is not None else _stored_current(spark, data_dir), keep=keep)
    split = _split(rows)
    scaler = materialized(mo.fit_scaler(split, names), "scaler")
    return mo.apply_scaler(split, scaler), scaler, dictionary, names


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, _ = _features(_stored_current(spark, data_dir))
    return rows.select(KEY, "y", "features")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = with_roles(current_applications(read_table(spark, data_dir, APPLICATIONS)))
    return mo.stratified_split(materialized(cur.select(KEY, "y"), "labels"), KEY)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _, names = _features(_stored_current(spark, data_dir))
    return mo.fit_scaler(_split(rows), names)


def _train(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    scaled, _, _, _ = _scaled(spark, data_dir)
    model = mo.fit(scaled, model_type)
    return mo.split_metrics(mo.score(model, scaled))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "logistic")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "random_forest")


def train_gradient_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train(spark, data_dir, "gradient_boost")


def train_reweighed(spark: SparkSession, data_dir: str, model_type: str = "logistic") -> DataFrame:
    """Fit with reweighing weights (computed on all current rows); metrics and the decision DI
    across gender groups per split."""
    if model_type not in mo.MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}")
    scaled, _, _, _ = _scaled(spark, data_dir, mx.reweigh(_stored_current(spark, data_dir)), WEIGHTED)
    model = mo.fit(scaled, model_type, weight_col="sample_weight")
    scored = mo.score(model, scaled)
    return mo.split_metrics(scored).join(mo.decision_impact(scored), "split", "left")


def compare_mitigation_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which way of making an approval model fair costs least accuracy?

    Fits the logistic model plain, with reweighing weights, and on repaired features; corrects the plain
    model's decisions with group thresholds and with the reject option, both tuned on all labelled rows.
    Reports accuracy and the disparate impact of the decisions for each route, on training and test rows.
    """
    cur = _stored_current(spark, data_dir)
    plain, _, dictionary, names = _scaled(spark, data_dir, mx.reweigh(cur), WEIGHTED)

    repaired = mx.repair_features(cur, LOAN_NUMERIC, KEY)
    changed = materialized(cur.drop(*LOAN_NUMERIC).join(repaired, KEY).select(cur.columns), "repaired-applications")
    rows = _split(_features(changed, dictionary, names)[0])
    fair = mo.apply_scaler(rows, materialized(mo.fit_scaler(rows, names), "scaler"))

    # No later step needs the key, the least compressible column.
    columns = ["y", "group_value", "split", "probability", "decision"]
    baseline = materialized(mo.score(mo.fit(plain), plain).select(columns), "scored-rows")
    scores = baseline.drop("decision").withColumn("score", F.col("probability"))
    routes = {
        "baseline": baseline,
        "reweighed": mo.score(mo.fit(plain, weight_col="sample_weight"), plain),
        "repaired": mo.score(mo.fit(fair), fair),
        "thresholds": tx.apply_thresholds(scores, tx.optimize_thresholds(scores, by=()), by=()),
        "reject_option": tx.reject_option(scores, by=()),
    }
    decided = [x.select(F.lit(name).alias("route"), *columns) for name, x in routes.items()]
    scored = materialized(reduce(DataFrame.unionByName, decided), "decided-rows")
    by = ["route", "split"]
    return mo.split_metrics(scored, by).join(mo.decision_impact(scored, by), by, "left").select(
        *by, "rows", "accuracy", "f1", "auc", "decision_di", (F.col("decision_di") >= DI_PASS).alias("compliant")
    )


def score_table(spark: SparkSession, data_dir: str, bundle_dir: str | None = None) -> DataFrame:
    """Fit logistic regression, save it with its dictionary and scaler, load it back and score
    every labelled current application."""
    cur = _stored_current(spark, data_dir)
    scaled, scaler, dictionary, names = _scaled(spark, data_dir, cur)
    model = mo.fit(scaled, "logistic")
    path = bundle_dir or run_dir(spark, "models", "logistic")
    mo.save_bundle(path, model, dictionary, scaler, names, "logistic")
    loaded, d2, s2, names2 = mo.load_bundle(spark, path)
    rows, _, _ = _features(cur, d2, names2)
    out = mo.score(loaded, mo.apply_scaler(_split(rows), s2))
    return out.select(KEY, "split", "probability", "decision")


def feature_importance(spark: SparkSession, data_dir: str, model_type: str = "logistic") -> DataFrame:
    scaled, _, _, names = _scaled(spark, data_dir)
    model = mo.fit(scaled, model_type)
    top = mo.importances(model, names)
    return spark.createDataFrame(top, "rank int, feature string, importance double")


def train_audit_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train-and-audit request: fit logistic regression, score every labelled row, save and
    reload the model, and report confusion counts per (gender group, split)."""
    scaled, scaler, dictionary, names = _scaled(spark, data_dir)
    model = mo.fit(scaled, "logistic")
    path = run_dir(spark, "models", "train_audit")
    mo.save_bundle(path, model, dictionary, scaler, names, "logistic")
    loaded, _, _, _ = mo.load_bundle(spark, path)
    scored = mo.score(loaded, scaled)
    y, d = F.col("y"), F.col("decision")
    out = scored.filter(F.col("group_value").isNotNull()).groupBy("group_value", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when((y == 1) & (d == 1), True)).alias("tp"),
        F.count(F.when((y == 0) & (d == 1), True)).alias("fp"),
        F.count(F.when((y == 1) & (d == 0), True)).alias("fn"),
        F.count(F.when((y == 0) & (d == 0), True)).alias("tn"),
    )
    return out.withColumn("positive_rate", r4((F.col("tp") + F.col("fp")) / F.col("n")))

