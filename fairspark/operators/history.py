"""The audit history: a Parquet table of stored audit records (one row per audit and slice),
and the operators the history screen and API run over it.

Record layout: result_id, user_name, file_name, slice, target_column, protected_column, rows,
metrics struct<fairness_score, quality_score, confidence_score, verdict, disparate_impact,
statistical_parity_gap, theil_index>, group_rates array<struct<group_value, rate>>,
profile_json, created_at. The table is written partitioned by user_name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairspark.functions import r2, severity_at_least, text_array
from fairspark.operators.fairness import DI_PASS

METRIC_FIELDS = [
    "fairness_score", "quality_score", "confidence_score", "verdict",
    "disparate_impact", "statistical_parity_gap", "theil_index",
]


def flat(records: DataFrame) -> DataFrame:
    """Records with the metrics struct fields as top-level columns (by name)."""
    return records.select("*", *[F.col(f"metrics.{f}").alias(f) for f in METRIC_FIELDS]).drop("metrics")


def is_passing(verdict: Column) -> Column:
    """Passing: a non-empty verdict that does not mention 'high' in any case."""
    return verdict.isNotNull() & (verdict != "") & ~F.lower(verdict).contains("high")


def search_audits(records: DataFrame, user_name: str | None = None, text: str | None = None, status: str = "all") -> DataFrame:
    """Records of an owner whose file name contains `text` (any case), filtered by status:
    'passing', 'failing' or 'all'."""
    if status not in ("passing", "failing", "all"):
        raise ValueError(f"status must be 'passing', 'failing' or 'all', not {status!r}")
    r = flat(records)
    cond = F.lit(True)
    if user_name is not None:
        cond = cond & (F.col("user_name") == user_name)
    if text is not None:
        cond = cond & F.lower(F.col("file_name")).contains(text.lower())
    p = is_passing(F.col("verdict"))
    if status == "passing":
        cond = cond & p
    elif status == "failing":
        cond = cond & ~p
    return r.filter(cond).select(
        "result_id", "file_name", "fairness_score", "verdict", "protected_column", "target_column", "rows", "created_at"
    )


def summarize_audits(records: DataFrame) -> DataFrame:
    """Per owner: audits, mean fairness score (null as 0) and passing audits."""
    r = flat(records)
    return r.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("audits"),
        F.avg(F.coalesce(F.col("fairness_score"), F.lit(0.0))).alias("mean_score"),
        F.count(F.when(is_passing(F.col("verdict")), True)).alias("passing"),
    )


def purge_audits(records: DataFrame, deletions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records left after deleting those whose id and owner both match a request, and the
    requests that matched no record. Applying the same requests again changes nothing."""
    keys = deletions.select("result_id", "user_name").distinct()
    remaining = records.join(keys, ["result_id", "user_name"], "left_anti")
    unmatched = deletions.join(records.select("result_id", "user_name"), ["result_id", "user_name"], "left_anti")
    return remaining, unmatched


def _side(records: DataFrame, prefix: str) -> DataFrame:
    r = flat(records)
    return r.select(
        F.col("result_id").alias(f"{prefix}_id"),
        F.col("user_name").alias(f"{prefix}_owner"),
        F.coalesce(F.col("disparate_impact"), F.lit(0.0)).alias(f"{prefix}_di"),
        F.coalesce(F.col("fairness_score"), F.lit(0.0)).alias(f"{prefix}_score"),
        F.lit(True).alias(f"{prefix}_found"),
    )


def _paired(records: DataFrame, requests: DataFrame) -> DataFrame:
    return requests.join(_side(records, "first"), "first_id", "left").join(_side(records, "second"), "second_id", "left")


def compare_by_impact(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Which of two audits has DI nearer 1 (the first on ties), and the r2 DI difference in points."""
    x = _paired(records, requests)
    f1, f2 = F.coalesce(F.col("first_found"), F.lit(False)), F.coalesce(F.col("second_found"), F.lit(False))
    found = f1 & f2
    missing = F.concat(
        F.when(~f1, F.array(F.col("first_id"))).otherwise(text_array()),
        F.when(~f2, F.array(F.col("second_id"))).otherwise(text_array()),
    )
    d1, d2 = F.col("first_di"), F.col("second_di")
    first_better = F.abs(F.lit(1.0) - d1) <= F.abs(F.lit(1.0) - d2)
    return x.select(
        "request_id",
        found.alias("found"),
        missing.alias("missing"),
        F.when(found, F.when(first_better, F.col("first_id")).otherwise(F.col("second_id"))).alias("better_id"),
        F.when(found, F.when(first_better, F.col("second_id")).otherwise(F.col("first_id"))).alias("worse_id"),
        F.when(found, d1).alias("di_first"),
        F.when(found, d2).alias("di_second"),
        F.when(found, r2(F.lit(100.0) * F.abs(d1 - d2))).alias("difference_pct"),
    )


def compare_by_score(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Which of the requester's two audits has the higher fairness score (first on ties)."""
    x = _paired(records, requests)
    u = F.col("user_name")

    def check(p: str) -> Column:
        return F.when(F.col(f"{p}_found").isNull(), F.lit("not_found")).when(F.col(f"{p}_owner") != u, F.lit("forbidden"))

    status = F.coalesce(check("first"), check("second"), F.lit("ok"))
    ok = F.col("status") == "ok"
    s1, s2 = F.col("first_score"), F.col("second_score")
    return x.withColumn("status", status).select(
        "request_id",
        "status",
        F.when(ok, s1).alias("score_first"),
        F.when(ok, s2).alias("score_second"),
        F.when(ok, F.when(s1 >= s2, F.col("first_id")).otherwise(F.col("second_id"))).alias("better_id"),
        F.when(ok, r2(F.abs(s1 - s2))).alias("delta"),
    )


def explain_audits(records: DataFrame) -> DataFrame:
    """Rule-based explanation of each audit with a DI: severity, compliance, best and worst
    group from the stored group rates, and advice."""
    r = flat(records).filter(F.col("disparate_impact").isNotNull())
    gr = F.filter(F.coalesce(F.col("group_rates"), F.array().cast("array<struct<group_value:string,rate:double>>")), lambda e: e["rate"].isNotNull())
    enough = F.size(gr) >= 2

    def first_by(desc: bool) -> Column:
        def cmp(a, b):
            ra, rb = (b["rate"], a["rate"]) if desc else (a["rate"], b["rate"])
            return (
                F.when(ra < rb, -1).when(ra > rb, 1)
                .when(a["group_value"] < b["group_value"], -1).when(a["group_value"] > b["group_value"], 1)
                .otherwise(0)
            )

        return F.when(enough, F.array_sort(gr, cmp)[0])

    di = F.col("disparate_impact")
    spg = F.coalesce(F.col("statistical_parity_gap"), F.lit(0.0))
    th = F.coalesce(F.col("theil_index"), F.lit(0.0))
    low = di < F.lit(DI_PASS)
    items = F.concat(
        F.when(low, text_array("reweigh", "repair")).otherwise(text_array()),
        F.when(spg > 0.15, text_array("oversample")).otherwise(text_array()),
        F.when(th > 0.2, text_array("inspect_target")).otherwise(text_array()),
    )
    advice = F.when(F.size(items) == 0, text_array("monitor")).otherwise(items)
    priv, unpriv = first_by(True), first_by(False)
    return r.select(
        "result_id",
        severity_at_least(di, 0.9, DI_PASS).alias("severity"),
        (di >= F.lit(DI_PASS)).alias("compliant"),
        priv["group_value"].alias("privileged"),
        priv["rate"].alias("privileged_rate"),
        unpriv["group_value"].alias("unprivileged"),
        unpriv["rate"].alias("unprivileged_rate"),
        advice.alias("advice"),
    )


def advise_by_score(records: DataFrame) -> DataFrame:
    """Score tiers with their advice lists: fair (>= 80), moderate (>= 60), poor."""
    s = F.coalesce(F.col("metrics.fairness_score"), F.lit(0.0))
    tier = F.when(s >= 80, F.lit("fair")).when(s >= 60, F.lit("moderate")).otherwise(F.lit("poor"))
    advice = (
        F.when(s >= 80, text_array("monitor", "audit_quarterly"))
        .when(s >= 60, text_array("reweigh_or_repair", "review_proxies", "tune_thresholds"))
        .otherwise(text_array("reweigh", "repair", "reject_option", "compliance_review"))
    )
    return records.select("result_id", tier.alias("tier"), advice.alias("advice"))


def verdict_of_score(score: Column) -> Column:
    return F.when(score >= 80, F.lit("LOW BIAS")).when(score >= 60, F.lit("MEDIUM BIAS")).otherwise(F.lit("HIGH BIAS"))


def confidence_of_rows(rows: Column) -> Column:
    """r2(100 * min(rows / 1000, 1)), computed as rint(10000 * min(rows/1000, 1)) / 100."""
    return F.rint(F.lit(10000.0) * F.least(rows.cast("double") / F.lit(1000.0), F.lit(1.0))) / F.lit(100.0) + F.lit(0.0)


def record_id(run_id: Column, slice_col: Column) -> Column:
    """Stable record id of (run, slice): the same on every rerun of the run."""
    return F.sha2(F.concat_ws("|", run_id, F.coalesce(slice_col, F.lit("<all>"))), 256)
