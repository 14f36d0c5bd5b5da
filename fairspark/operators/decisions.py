"""Audits of model decisions against outcomes, per protected group.

Input: one row per decided case with a group column (`group_value`, null = no group),
a 0/1 label `y` (null = unknown), a 0/1 `decision` (null = undecided) and, where
needed, a probability `score`. `by` lists slice columns such as model_id or branch_code.

Every metric is derived from one aggregate of confusion counts per (slice, group), so a
scan of the scored table is the only row-level work; the rest runs on a few rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairspark.functions import r4, ratio, ratio_or_zero, severity_at_most
from fairspark.operators.fairness import (
    DI_PASS,
    GROUP,
    LABEL,
    PARITY_PASS,
    attach,
    count_table,
    is_count_table,
    label_metrics,
    metrics_long,
    round_int,
    score_label,
)
from fairspark.sources.workspace import materialized


def decision_counts(df: DataFrame, by: Sequence[str] = (), decision: str = "decision") -> DataFrame:
    """The cached (slice, group, label, decision) count table of a decided table, or `df` itself
    when it already is one. Every decision metric below is derived from it."""
    if is_count_table(df):
        return df
    return count_table(df, by, extra=[F.col(decision).alias("decision")])


def confusion_counts(df: DataFrame, by: Sequence[str] = (), decision: str = "decision", group: str | None = GROUP) -> DataFrame:
    """tp, fp, fn, tn and size per (slice[, group]) over rows with both a label and a decision."""
    ct = decision_counts(df, by, decision)
    keys = [*by] + ([GROUP] if group else [])
    d = ct.filter(F.col(LABEL).isNotNull() & F.col("decision").isNotNull())
    if group:
        d = d.filter(F.col(GROUP).isNotNull())
    y, p, r = F.col(LABEL), F.col("decision"), F.col("_rows")
    return d.groupBy(*keys).agg(
        F.sum(r).alias("size"),
        F.sum(F.when((y == 1) & (p == 1), r).otherwise(0)).alias("tp"),
        F.sum(F.when((y == 0) & (p == 0), r).otherwise(0)).alias("tn"),
        F.sum(F.when((y == 0) & (p == 1), r).otherwise(0)).alias("fp"),
        F.sum(F.when((y == 1) & (p == 0), r).otherwise(0)).alias("fn"),
    )


def _precision() -> Column:
    return ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))


def _recall() -> Column:
    return ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))


def _f1() -> Column:
    p, r = _precision(), _recall()
    return ratio_or_zero(F.lit(2.0) * p * r, p + r)


def _fpr() -> Column:
    return ratio_or_zero(F.col("fp"), F.col("fp") + F.col("tn"))


def with_classification_rates(c: DataFrame) -> DataFrame:
    """Adds r4 accuracy, precision, recall, f1, tpr and fpr to confusion counts."""
    return (
        c.withColumn("accuracy", r4(ratio_or_zero(F.col("tp") + F.col("tn"), F.col("size"))))
        .withColumn("precision", r4(_precision()))
        .withColumn("recall", r4(_recall()))
        .withColumn("f1", r4(_f1()))
        .withColumn("tpr", F.col("recall"))
        .withColumn("fpr", r4(_fpr()))
    )


def group_performance(df: DataFrame, by: Sequence[str] = ("model_id",), decision: str = "decision") -> DataFrame:
    """Per (slice, group): confusion counts and r4 accuracy, precision, recall, F1, TPR, FPR."""
    c = with_classification_rates(confusion_counts(df, by, decision))
    return c.select(*by, GROUP, "size", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1", "tpr", "fpr")


def classification_metrics(df: DataFrame, by: Sequence[str] = ("model_id",), decision: str = "decision") -> DataFrame:
    """Per slice, all groups together: confusion counts and r4 accuracy, precision, recall, F1."""
    c = with_classification_rates(confusion_counts(df, by, decision, group=None))
    return c.select(*by, "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1")


def threshold_decision(score: Column, t: float) -> Column:
    """1 when score >= t, else 0; a null score never reaches a threshold."""
    return F.when(score >= F.lit(float(t)), F.lit(1)).otherwise(F.lit(0))


def group_error_rates(df: DataFrame, threshold: float = 0.5, by: Sequence[str] = ("model_id",)) -> DataFrame:
    """TPR, FPR (rows with a label) and positive-decision rate (all rows) at score >= threshold."""
    d = threshold_decision(F.col("score"), threshold)
    y = F.col("y")
    agg = df.filter(F.col(GROUP).isNotNull()).groupBy(*by, GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(d).alias("pos"),
        F.count(F.when((y == 1) & (d == 1), True)).alias("tp"),
        F.count(F.when((y == 1) & (d == 0), True)).alias("fn"),
        F.count(F.when((y == 0) & (d == 1), True)).alias("fp"),
        F.count(F.when((y == 0) & (d == 0), True)).alias("tn"),
    )
    return agg.select(
        *by,
        GROUP,
        r4(_recall()).alias("tpr"),
        r4(_fpr()).alias("fpr"),
        r4(ratio_or_zero("pos", "n")).alias("positive_rate"),
    )


def label_privilege(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per slice: privileged / unprivileged group by unrounded label rate (ties: smallest group)."""
    ct = df if is_count_table(df) else count_table(df, by)
    r = F.col("_rows")
    agg = ct.filter(F.col(GROUP).isNotNull()).groupBy(*by, GROUP).agg(
        ratio(F.sum(F.when(F.col(LABEL) == 1, r).otherwise(0)), F.sum(F.when(F.col(LABEL).isNotNull(), r).otherwise(0))).alias("raw")
    )
    g = F.col(GROUP)
    rated = F.col("raw").isNotNull()
    return agg.groupBy(*by).agg(
        F.min_by(g, F.when(rated, F.struct(-F.col("raw"), g))).alias("privileged"),
        F.min_by(g, F.when(rated, F.struct(F.col("raw"), g))).alias("unprivileged"),
    )


def _extreme_rates(df: DataFrame, by: Sequence[str], decision: str = "decision") -> DataFrame:
    """Per slice: the two label-chosen groups with their r4 TPR and FPR."""
    ct = decision_counts(df, by, decision)
    perf = with_classification_rates(confusion_counts(ct, by)).select(*by, GROUP, "tpr", "fpr")
    pri = label_privilege(ct, by)
    p = perf.withColumnRenamed(GROUP, "privileged").withColumnRenamed("tpr", "tpr_p").withColumnRenamed("fpr", "fpr_p")
    u = perf.withColumnRenamed(GROUP, "unprivileged").withColumnRenamed("tpr", "tpr_u").withColumnRenamed("fpr", "fpr_u")
    out = pri.join(p, [*by, "privileged"], "left").join(u, [*by, "unprivileged"], "left")
    for c in ("tpr_p", "fpr_p", "tpr_u", "fpr_u"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    return out


def equal_opportunity(df: DataFrame, by: Sequence[str] = ("model_id",), decision: str = "decision") -> DataFrame:
    """Signed TPR(unprivileged) - TPR(privileged), groups chosen by label rate."""
    e = _extreme_rates(df, by, decision)
    v = r4(F.col("tpr_u") - F.col("tpr_p"))
    return e.select(
        *by,
        "unprivileged",
        "privileged",
        v.alias("equal_opportunity"),
        severity_at_most(F.abs(v), 0.05, PARITY_PASS).alias("severity"),
        (F.abs(v) <= F.lit(PARITY_PASS)).alias("passed"),
    )


def equalized_odds(df: DataFrame, by: Sequence[str] = ("model_id",), decision: str = "decision") -> DataFrame:
    """The larger of the absolute TPR and FPR gaps between the label-chosen extreme groups."""
    e = _extreme_rates(df, by, decision)
    tg = r4(F.abs(F.col("tpr_u") - F.col("tpr_p")))
    fg = r4(F.abs(F.col("fpr_u") - F.col("fpr_p")))
    eo = F.greatest(tg, fg)
    return e.select(
        *by,
        tg.alias("tpr_gap"),
        fg.alias("fpr_gap"),
        eo.alias("equalized_odds"),
        severity_at_most(eo, 0.05, PARITY_PASS).alias("severity"),
        (eo <= F.lit(PARITY_PASS)).alias("passed"),
    )


def prediction_distribution(df: DataFrame, by: Sequence[str] = ("model_id",), decision: str = "decision") -> DataFrame:
    """Positive-decision share per (slice, group), with the slice's gap and decision DI."""
    ct = decision_counts(df, by, decision)
    d = ct.filter(F.col("decision").isNotNull() & F.col(GROUP).isNotNull())
    r = F.col("_rows")
    rows = d.groupBy(*by, GROUP).agg(
        F.sum(F.when(F.col("decision") == 1, r).otherwise(0)).alias("positives"), F.sum(r).alias("size")
    ).withColumn("positive_rate", r4(ratio_or_zero("positives", "size")))
    s = rows.groupBy(*by).agg(F.min("positive_rate").alias("_mn"), F.max("positive_rate").alias("_mx"))
    s = s.select(
        *by,
        r4(F.col("_mx") - F.col("_mn")).alias("gap"),
        F.when(F.col("_mx") == 0, F.lit(0.0)).otherwise(r4(F.col("_mn") / F.col("_mx"))).alias("predicted_di"),
    )
    s = s.withColumn("gap_passed", F.col("gap") <= F.lit(PARITY_PASS)).withColumn("di_passed", F.col("predicted_di") >= F.lit(DI_PASS))
    out = attach(rows, s, by)
    return out.select(*by, GROUP, "positives", "size", "positive_rate", "gap", "gap_passed", "predicted_di", "di_passed")


def audit_decisions(df: DataFrame, by: Sequence[str] = ("model_id",), decision: str = "decision") -> DataFrame:
    """The six-metric scorecard of a model's decisions with its decision DI and accuracy."""
    df = decision_counts(df, by, decision)
    wide = six_metrics(df, by, decision)
    metrics = ["disparate_impact", "demographic_parity", "statistical_parity", "theil_index", "equal_opportunity", "equalized_odds"]
    long = metrics_long(wide, metrics, by)
    per = long.groupBy(*by).agg(F.count(F.when(F.col("passed"), True)).cast("int").alias("passed_metrics"))
    score = round_int(F.lit(100.0) * F.col("passed_metrics") / F.lit(6.0))
    per = per.withColumn("fairness_score", score).withColumn("label", score_label(F.col("fairness_score")))
    pdi = prediction_distribution(df, by, decision).select(*by, "predicted_di").dropDuplicates(list(by))
    acc = classification_metrics(df, by, decision).select(*by, "accuracy")
    return per.join(pdi, list(by), "left").join(acc, list(by), "left").select(
        *by, "passed_metrics", "fairness_score", "label", "predicted_di", "accuracy"
    )


def six_metrics(df: DataFrame, by: Sequence[str] = ("model_id",), decision: str = "decision") -> DataFrame:
    """Wide table per slice: the four label metrics plus equal opportunity and equalized odds."""
    df = decision_counts(df, by, decision)
    lm = label_metrics(df, by).select(*by, "disparate_impact", "demographic_parity", "statistical_parity", "theil_index")
    eo = equal_opportunity(df, by, decision).select(*by, "equal_opportunity")
    eq = equalized_odds(df, by, decision).select(*by, "equalized_odds")
    if not by:
        return lm.crossJoin(eo).crossJoin(eq)
    return lm.join(eo, list(by), "left").join(eq, list(by), "left")


def roc_auc(df: DataFrame, by: Sequence[str] = ("model_id",), score: str = "score", buckets: int = 1024) -> DataFrame:
    """Area under the ROC curve per slice: P(score of a positive > score of a negative), ties half.

    Exact Mann-Whitney count over distinct scores. Scores are first cut into `buckets`
    fixed-width bins of [0, 1] (out-of-range scores clamp to the edge bins) so the running
    count of negatives is a window over (slice, bin) plus a small cumulative table over bins,
    never one task holding a whole slice. Bins only affect balance, not the result.
    """
    s = F.col(score)
    d = df.filter(F.col("y").isNotNull() & s.isNotNull())
    b = F.least(F.greatest(F.floor(s * F.lit(float(buckets))), F.lit(0)), F.lit(buckets - 1)).cast("int")
    # Distinct scores with their class counts; reused by the bucket totals and the ranking.
    per_score = d.groupBy(*by, b.alias("_b"), s.alias("_s")).agg(
        F.count(F.when(F.col("y") == 1, True)).alias("_pos"), F.count(F.when(F.col("y") == 0, True)).alias("_neg")
    )
    per_bucket = per_score.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_neg_before_bucket", F.coalesce(F.sum("_bneg").over(wb), F.lit(0)))
    ws = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_neg_below_in", F.coalesce(F.sum("_neg").over(ws), F.lit(0)))
    # Bucket offsets are slices x buckets rows: broadcast to the distinct-score rows.
    ranked = ranked.join(F.broadcast(per_bucket.select(*by, "_b", "_neg_before_bucket")), [*by, "_b"])
    wins = F.col("_pos").cast("double") * (
        (F.col("_neg_before_bucket") + F.col("_neg_below_in")).cast("double") + F.lit(0.5) * F.col("_neg").cast("double")
    )
    agg = ranked.groupBy(*by).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"), F.sum(wins).alias("_wins")
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        r4(F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))),
    )
    return agg.select(*by, "positives", "negatives", auc.alias("auc"))


def median_decisions(df: DataFrame, value: str) -> DataFrame:
    """The suite's binarisation of a raw prediction: keep 0/1 values, else 1 at or above the median.

    Returns one row per distinct value (null included): rows, the median (null when the
    values are already 0/1) and the decision (null value gives 0). The exact median comes from
    bucketed order statistics, so no task ever holds the raw column.
    """
    from fairspark.operators.quantiles import exact_quantiles

    v = F.col(value)
    hist = df.groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("rows"))
    med = exact_quantiles(df, [], value, [0.5], ["median"]).select("median")
    flags = hist.agg(F.max(F.when(F.col("_v").isNotNull() & ~F.col("_v").isin(0, 1), True)).alias("_nonbinary"))
    out = hist.crossJoin(F.broadcast(med)).crossJoin(F.broadcast(flags))
    nonbin = F.coalesce(F.col("_nonbinary"), F.lit(False))
    decision = (
        F.when(F.col("_v").isNull(), F.lit(0))
        .when(~nonbin, F.col("_v").cast("int"))
        .when(F.col("_v") >= F.col("median"), F.lit(1))
        .otherwise(F.lit(0))
    )
    return out.select(
        F.col("_v").alias(value),
        "rows",
        F.when(nonbin, F.col("median")).alias("median"),
        decision.alias("decision"),
    )


def agreement_comparison(df: DataFrame, key: str = "application_id", model: str = "model_id", decision: str = "decision") -> DataFrame:
    """Models compared on the cases that at least two of them decided.

    Per (model, group): decisions, approvals and r4 approval rate on the shared cases; per model
    its decision DI over those rates and the share of its shared cases on which all models agree.
    The per-case aggregate is keyed like the scored table, so it needs no extra shuffle; one
    group-sized aggregate (written once) then feeds the group rows and both per-model values.
    """
    d = df.filter(F.col(decision).isNotNull())
    per_case = d.groupBy(key).agg(
        F.countDistinct(model).alias("_models"),
        (F.min(decision) == F.max(decision)).alias("_agree"),
    ).filter(F.col("_models") >= 2)
    shared = d.join(per_case.select(key, "_agree"), key)
    cells = shared.groupBy(model, GROUP).agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count(F.when(F.col(decision) == 1, True)).alias("approvals"),
        F.count(F.when(F.col("_agree"), True)).alias("_agreed"),
    )
    cells = materialized(cells, "shared-decisions")
    rows = cells.filter(F.col(GROUP).isNotNull()).withColumn("approval_rate", r4(ratio_or_zero("approvals", "decisions")))
    di = rows.groupBy(model).agg(F.min("approval_rate").alias("_mn"), F.max("approval_rate").alias("_mx")).select(
        model, F.when(F.col("_mx") == 0, F.lit(0.0)).otherwise(r4(F.col("_mn") / F.col("_mx"))).alias("predicted_di")
    )
    agree = cells.groupBy(model).agg(r4(ratio_or_zero(F.sum("_agreed"), F.sum("decisions"))).alias("agreement"))
    return rows.join(di, model, "left").join(agree, model, "left").select(
        model, GROUP, "decisions", "approvals", "approval_rate", "predicted_di", "agreement"
    )
