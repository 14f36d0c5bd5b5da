"""Group fairness of a labelled table: rates, representation, disparity metrics and verdicts.

Input is any DataFrame with a protected group column (text, null meaning no group)
and a 0/1 label column (null meaning unlabelled). Every operator takes `by`, a list
of slice columns, so one job audits every slice (branch, month, model) at once.

All metrics come from one aggregate: counts per (slice, group). That aggregate is
group-sized whatever the table size; everything after it (windows, joins back to
the slice summary) runs on a few rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairspark.functions import (
    r2,
    r4,
    ratio,
    round_int,
    severity_at_least,
    severity_at_most,
    text_array,
    worst_severity,
)
from fairspark.sources.workspace import materialized

GROUP = "group_value"
LABEL = "y"

# Cut-offs of the fairness metrics.
DI_PASS = 0.8  # four-fifths rule
PARITY_PASS = 0.10
THEIL_PASS = 0.2
THEIL_EPS = 1e-10


def _slice_window(by: Sequence[str]) -> Window:
    return Window.partitionBy(*[F.col(b) for b in by]) if by else Window.partitionBy()


def attach(rows: DataFrame, summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join slice-level values onto group-level rows (null-safe on the slice keys).

    Both sides are aggregates (a few rows per slice). With no slice columns the summary
    is one row and is attached to every row.
    """
    if not by:
        return rows.crossJoin(F.broadcast(summary))
    s = summary
    for b in by:
        s = s.withColumnRenamed(b, f"_s_{b}")
    cond = [rows[b].eqNullSafe(s[f"_s_{b}"]) for b in by]
    out = rows.join(s, cond, "left")
    return out.drop(*[f"_s_{b}" for b in by])


def count_table(df: DataFrame, by: Sequence[str] = (), group: str = GROUP, label: str = LABEL,
                extra: Sequence[str] = ()) -> DataFrame:
    """Rows per (slice, group, label[, extra keys]), null keys kept: the one row-level aggregate
    every metric is derived from. It is group-sized and written once, so a query that derives
    several metrics from it scans and shuffles the row-level input once."""
    keys = [*by, F.col(group).alias(GROUP), F.col(label).alias(LABEL), *extra]
    return materialized(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")), "counts")


def is_count_table(df: DataFrame) -> bool:
    return "_rows" in df.columns


def counts_of(df: DataFrame, by: Sequence[str] = (), group: str = GROUP, label: str = LABEL) -> DataFrame:
    """The count table of `df`, or `df` itself when it already is one."""
    return df if is_count_table(df) else count_table(df, by, group, label)


def group_counts(df: DataFrame, by: Sequence[str] = (), group: str = GROUP, label: str = LABEL) -> DataFrame:
    """Counts per (slice, group): n rows, labelled rows, positives; plus `total`, all rows of the slice.

    Rows without a group count only in `total`. Accepts row-level data or its count table.
    """
    ct = counts_of(df, by, group, label)
    y, r = F.col(LABEL), F.col("_rows")
    agg = ct.groupBy(*by, GROUP).agg(
        F.sum(r).alias("n"),
        F.sum(F.when(y.isNotNull(), r).otherwise(0)).alias("labelled"),
        F.sum(F.when(y == 1, r).otherwise(0)).alias("positives"),
    )
    w = _slice_window(by)
    return agg.withColumn("total", F.sum("n").over(w)).filter(F.col(GROUP).isNotNull())


def with_rates(counts: DataFrame) -> DataFrame:
    """Adds raw_rate (positives/labelled) and rate (its r4); both null without labelled rows."""
    raw = ratio("positives", "labelled")
    return counts.withColumn("raw_rate", raw).withColumn("rate", r4(raw))


def rate_summary(rates: DataFrame, by: Sequence[str] = (), rate: str = "rate", raw: str = "raw_rate") -> DataFrame:
    """Per slice, over groups with a rate: groups, min and max rate (rounded), and the
    unprivileged/privileged groups by unrounded rate and by rounded rate (ties: smallest group)."""
    g = F.col(GROUP)
    rated = F.col(rate).isNotNull()
    return rates.groupBy(*by).agg(
        F.count(F.col(rate)).cast("int").alias("groups"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        F.min_by(g, F.when(rated, F.struct(F.col(raw), g))).alias("unpriv_raw"),
        F.min_by(g, F.when(rated, F.struct(-F.col(raw), g))).alias("priv_raw"),
        F.min_by(g, F.when(rated, F.struct(F.col(rate), g))).alias("unpriv_r"),
        F.min_by(g, F.when(rated, F.struct(-F.col(rate), g))).alias("priv_r"),
    )


def di_of(min_rate: Column, max_rate: Column) -> Column:
    """r4(min/max), 0 when the max is 0."""
    return F.when(max_rate == 0, F.lit(0.0)).otherwise(r4(min_rate / max_rate))


def disparity_columns(summary: DataFrame) -> DataFrame:
    """Adds DI, DP, SPD and their bands to a rate summary; null under two rated groups."""
    ok = F.col("groups") >= 2
    mn, mx = F.col("min_rate"), F.col("max_rate")
    di = F.when(ok, di_of(mn, mx))
    dp = F.when(ok, r4(mx - mn))
    spd = F.when(ok, r4(mn - mx))
    return (
        summary.withColumn("disparate_impact", di)
        .withColumn("demographic_parity", dp)
        .withColumn("statistical_parity", spd)
        .withColumn("di_severity", severity_at_least(F.col("disparate_impact"), 0.9, DI_PASS))
        .withColumn("dp_severity", severity_at_most(F.col("demographic_parity"), 0.05, PARITY_PASS))
        .withColumn("spd_severity", severity_at_most(F.abs(F.col("statistical_parity")), 0.05, PARITY_PASS, strict=True))
        .withColumn("di_passed", F.col("disparate_impact") >= F.lit(DI_PASS))
        .withColumn("dp_passed", F.col("demographic_parity") <= F.lit(PARITY_PASS))
        .withColumn("severity", F.when(ok, worst_severity(F.col("di_severity"), F.col("dp_severity"), F.col("spd_severity"))))
        .withColumn(
            "verdict",
            F.when(~ok, F.lit("INSUFFICIENT_GROUPS"))
            .when(~F.col("di_passed") | ~F.col("dp_passed"), F.lit("FAIL"))
            .otherwise(F.lit("PASS")),
        )
    )


def group_rates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (slice, group): n, labelled, positives, rate = r4(positives/labelled)."""
    rates = with_rates(group_counts(df, by))
    return rates.select(*by, GROUP, "n", "labelled", "positives", "rate")


def privileged_groups(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Privileged (highest unrounded rate) and unprivileged (lowest) group per slice."""
    rates = with_rates(group_counts(df, by))
    s = rate_summary(rates, by).filter(F.col("groups") > 0)
    r = rates.select(*by, F.col(GROUP).alias("_g"), "rate")
    priv = r.withColumnRenamed("rate", "privileged_rate").withColumnRenamed("_g", "priv_raw")
    unpriv = r.withColumnRenamed("rate", "unprivileged_rate").withColumnRenamed("_g", "unpriv_raw")
    out = s.join(priv, [*by, "priv_raw"], "left").join(unpriv, [*by, "unpriv_raw"], "left")
    return out.select(
        *by,
        F.col("priv_raw").alias("privileged"),
        F.col("unpriv_raw").alias("unprivileged"),
        "privileged_rate",
        "unprivileged_rate",
        "groups",
    )


def representation(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group sizes and shares of all rows; under-representation bands and the imbalance ratio."""
    c = group_counts(df, by)
    pct = r2(F.lit(100.0) * F.col("n") / F.col("total"))
    rows = c.select(*by, GROUP, "n", pct.alias("pct"))
    w = _slice_window(by)
    mx, mn = F.max("pct").over(w), F.min("pct").over(w)
    ratio_col = F.when(mn == 0, F.lit(float("inf"))).otherwise(r2(mx / mn))
    return (
        rows.withColumn("underrepresented", F.col("pct") < 20)
        .withColumn(
            "band",
            F.when(F.col("pct") < 20, F.lit("under_20")).when(F.col("pct") < 35, F.lit("under_35")).otherwise(F.lit("ok")),
        )
        .withColumn("imbalance_ratio", ratio_col)
        .withColumn("imbalanced", F.col("imbalance_ratio") > 2)
    )


def _disparity(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return disparity_columns(rate_summary(with_rates(group_counts(df, by)), by))


def disparate_impact(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """r4(min/max) of rounded group rates, with severity and the four-fifths pass."""
    d = _disparity(df, by)
    ok = F.col("groups") >= 2
    return d.select(
        *by,
        "disparate_impact",
        F.col("di_severity").alias("severity"),
        F.when(ok, F.col("di_passed")).alias("passed"),
        F.when(F.col("groups") > 0, F.col("unpriv_r")).alias("unprivileged"),
        F.when(F.col("groups") > 0, F.col("priv_r")).alias("privileged"),
    )


def demographic_parity(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    d = _disparity(df, by)
    return d.select(*by, "demographic_parity", F.col("dp_severity").alias("severity"), F.col("dp_passed").alias("passed"))


def statistical_parity(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Signed SPD with both the strict (detector) and inclusive (suite) cut-offs."""
    d = _disparity(df, by)
    a = F.abs(F.col("statistical_parity"))
    return d.select(
        *by,
        "statistical_parity",
        severity_at_most(a, 0.05, PARITY_PASS, strict=True).alias("strict_severity"),
        (a < F.lit(PARITY_PASS)).alias("strict_passed"),
        severity_at_most(a, 0.05, PARITY_PASS).alias("inclusive_severity"),
        (a <= F.lit(PARITY_PASS)).alias("inclusive_passed"),
    )


def theil_from_counts(n: Column, positives: Column) -> Column:
    """Theil index of v = y + 1e-10 (null y as 0) from the count of ones among n rows.

    v takes two values, so mean((v/mu) ln(v/mu)) has a closed form in the counts.
    """
    n = n.cast("double")
    p = positives.cast("double")
    hi = F.lit(1.0 + THEIL_EPS)
    lo = F.lit(THEIL_EPS)
    mu = (p * hi + (n - p) * lo) / n
    t = (p * (hi / mu) * F.log(hi / mu) + (n - p) * (lo / mu) * F.log(lo / mu)) / n
    return F.when(n > 0, r4(F.greatest(F.lit(0.0), t)))


def theil_index(df: DataFrame, by: Sequence[str] = (), label: str = LABEL) -> DataFrame:
    """Theil index of the favourable outcome over all rows of each slice (groups ignored)."""
    ct = counts_of(df, by, label=label)
    agg = ct.groupBy(*by).agg(
        F.sum("_rows").alias("_n"), F.sum(F.when(F.col(LABEL) == 1, F.col("_rows")).otherwise(0)).alias("_p")
    )
    t = theil_from_counts(F.col("_n"), F.col("_p"))
    return agg.select(
        *by,
        t.alias("theil_index"),
        severity_at_most(t, 0.1, THEIL_PASS).alias("severity"),
        (t <= F.lit(THEIL_PASS)).alias("passed"),
    )


def detect_bias(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The bias detection: per group n, labelled, positives, rate, share; per slice DI, DP,
    SPD, worst severity and a PASS / FAIL / INSUFFICIENT_GROUPS verdict."""
    rates = with_rates(group_counts(df, by))
    rows = rates.select(
        *by, GROUP, "n", "labelled", "positives", "rate",
        r2(F.lit(100.0) * F.col("n") / F.col("total")).alias("share_pct"),
    )
    summary = disparity_columns(rate_summary(rates, by)).select(
        *by, "disparate_impact", "demographic_parity", "statistical_parity", "severity", "verdict"
    )
    return attach(rows, summary, by)


def bias_verdict(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One verdict per slice from DI, DP, strict SPD and representation, with advice."""
    ct = counts_of(df, by)
    d = _disparity(ct, by).select(*by, "groups", "di_passed", "dp_passed", "severity")
    rep = representation(ct, by).groupBy(*by).agg(F.max("imbalanced").alias("imbalanced"))
    out = d.join(rep, list(by), "left") if by else d.crossJoin(F.broadcast(rep))
    ok = F.col("groups") >= 2
    passed = F.col("di_passed") & F.col("dp_passed")
    imb = F.coalesce(F.col("imbalanced"), F.lit(False))
    advice = F.when(~ok, text_array()).otherwise(
        F.when(
            passed & ~imb, text_array("none")
        ).otherwise(
            F.concat(
                F.when(~passed, text_array("reweigh", "repair")).otherwise(text_array()),
                F.when(imb, text_array("oversample")).otherwise(text_array()),
            )
        )
    )
    return out.select(
        *by,
        F.when(~ok, F.lit("INSUFFICIENT_GROUPS")).when(passed, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("verdict"),
        F.when(ok, passed).alias("passed"),
        F.when(ok, F.col("severity")).alias("severity"),
        imb.alias("imbalanced"),
        advice.alias("advice"),
    )


def label_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The suite's four label-basis metrics per slice, wide: DI, DP, SPD (privileged and
    unprivileged by unrounded rate, values from rounded rates) and the Theil index."""
    ct = counts_of(df, by)
    rates = with_rates(group_counts(ct, by))
    s = rate_summary(rates, by)
    r = rates.select(*by, F.col(GROUP).alias("_g"), "rate")
    s = s.join(r.withColumnRenamed("_g", "priv_raw").withColumnRenamed("rate", "priv_rate"), [*by, "priv_raw"], "left")
    s = s.join(r.withColumnRenamed("_g", "unpriv_raw").withColumnRenamed("rate", "unpriv_rate"), [*by, "unpriv_raw"], "left")
    th = theil_index(ct, by).select(*by, "theil_index")
    s = s.join(th, list(by), "left") if by else s.crossJoin(F.broadcast(th))
    pr, ur = F.col("priv_rate"), F.col("unpriv_rate")
    return s.select(
        *by,
        F.col("priv_raw").alias("privileged"),
        F.col("unpriv_raw").alias("unprivileged"),
        "groups",
        F.when(pr.isNotNull(), F.when(pr == 0, F.lit(0.0)).otherwise(r4(ur / pr))).alias("disparate_impact"),
        r4(pr - ur).alias("demographic_parity"),
        r4(ur - pr).alias("statistical_parity"),
        "theil_index",
    )


SCORECARD_THRESHOLDS = {
    "disparate_impact": DI_PASS,
    "demographic_parity": PARITY_PASS,
    "statistical_parity": PARITY_PASS,
    "theil_index": THEIL_PASS,
    "equal_opportunity": PARITY_PASS,
    "equalized_odds": PARITY_PASS,
}


def metric_passed(metric: str, value: Column) -> Column:
    """Pass rule of each suite metric (inclusive cut-offs)."""
    if metric == "disparate_impact":
        return value >= F.lit(DI_PASS)
    if metric in ("statistical_parity", "equal_opportunity"):
        return F.abs(value) <= F.lit(PARITY_PASS)
    return value <= F.lit(SCORECARD_THRESHOLDS[metric])


def metrics_long(wide: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Wide metric columns to one row per (slice, metric) with value, threshold and passed."""
    items = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(m).cast("double").alias("value"),
            F.lit(SCORECARD_THRESHOLDS[m]).alias("threshold"),
            F.coalesce(metric_passed(m, F.col(m)), F.lit(False)).alias("passed"),
        )
        for m in metrics
    ]
    return wide.select(*by, F.inline(F.array(*items)))


def score_label(score: Column) -> Column:
    return F.when(score >= 80, F.lit("FAIR")).when(score >= 60, F.lit("CONCERN")).otherwise(F.lit("BIASED"))


def fairness_scorecard(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The suite's scorecard on labels: four metrics with pass flags, a 0-100 score and its label."""
    metrics = ["disparate_impact", "demographic_parity", "statistical_parity", "theil_index"]
    long = metrics_long(label_metrics(df, by), metrics, by)
    w = _slice_window(by)
    score = round_int(F.lit(100.0) * F.count(F.when(F.col("passed"), True)).over(w) / F.lit(float(len(metrics))))
    return (
        long.withColumn("score", score)
        .withColumn("label", score_label(F.col("score")))
        .withColumn("all_passed", F.col("score") == 100)
    )


def outcome_ranking(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rated groups ranked by outcome percentage, tagged lowest/middle/highest, with the gap grade."""
    rates = with_rates(group_counts(df, by)).filter(F.col("labelled") > 0)
    rows = rates.select(*by, GROUP, r2(F.lit(100.0) * F.col("positives") / F.col("labelled")).alias("pct"))
    w_order = Window.partitionBy(*by).orderBy(F.col("pct"), F.col(GROUP)) if by else Window.orderBy(F.col("pct"), F.col(GROUP))
    w = _slice_window(by)
    k = F.count(F.lit(1)).over(w)
    out = rows.withColumn("position", F.row_number().over(w_order)).withColumn("_k", k)
    gap = r2(F.max("pct").over(w) - F.min("pct").over(w))
    return (
        out.withColumn(
            "tag",
            F.when(F.col("position") == 1, F.lit("lowest")).when(F.col("position") == F.col("_k"), F.lit("highest")).otherwise(F.lit("middle")),
        )
        .withColumn("gap", gap)
        .withColumn("gap_severity", F.when(F.col("gap") > 20, F.lit("HIGH")).when(F.col("gap") > 10, F.lit("MEDIUM")).otherwise(F.lit("LOW")))
        .drop("_k")
    )
