"""Post-processing of model scores: per-group thresholds, reject option, and the
accuracy / fairness trade-off over a threshold grid.

Input: scored rows with `group_value`, `y`, `score` (probability, null = unscored).
A whole threshold grid is evaluated in one scan: the aggregate carries one conditional
count per grid value, then an `inline` turns the wide row into one row per threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairspark.functions import r4, ratio, ratio_or_zero
from fairspark.operators.decisions import threshold_decision
from fairspark.operators.fairness import DI_PASS, GROUP, _slice_window
from fairspark.sources.workspace import materialized

BASELINE_THRESHOLD = 0.5
REJECT_MARGIN = 0.15

# The per-group threshold grid: 0.10 to 0.90 by 0.05, as two-decimal literals.
PARITY_GRID = [float(f"{k / 100:.2f}") for k in range(10, 91, 5)]


def sweep_grid(n: int = 33, lo: float = 0.05, hi: float = 0.95) -> list[float]:
    """n evenly spaced thresholds from lo to exactly hi, as multiples of one step in doubles."""
    step = (hi - lo) / (n - 1)
    return [lo + k * step for k in range(n)]


def _at_grid(df: DataFrame, keys: Sequence[str], grid: Sequence[float], extra: dict[str, Column] | None = None) -> DataFrame:
    """One aggregate per key with n and, per grid index i, the count of rows with score >= t_i."""
    s = F.col("score")
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.count(F.when(s >= F.lit(float(t)), True)).alias(f"_c{i}") for i, t in enumerate(grid)]
    for name, c in (extra or {}).items():
        aggs.append(c.alias(name))
    return df.groupBy(*keys).agg(*aggs)


def _long(wide: DataFrame, keys: Sequence[str], grid: Sequence[float], prefix: str = "_c", extra: Sequence[str] = ()) -> DataFrame:
    items = [
        F.struct(F.lit(i).alias("k"), F.lit(float(t)).alias("t"), F.col(f"{prefix}{i}").alias("c"))
        for i, t in enumerate(grid)
    ]
    return wide.select(*keys, *extra, F.inline(F.array(*items)))


def grid_counts(df: DataFrame, by: Sequence[str] = ("model_id",), grid: Sequence[float] = PARITY_GRID) -> DataFrame:
    """Per (slice, group, null group kept): rows, rows with score >= each grid value, and rows at
    or above the 0.5 baseline. One scan; group-sized and written once, as it feeds both the threshold
    search and the reject-option groups."""
    base_pos = F.count(F.when(F.col("score") >= F.lit(BASELINE_THRESHOLD), True))
    return materialized(_at_grid(df, [*by, GROUP], grid, {"_base_pos": base_pos}), "grid-counts")


def optimize_thresholds(df: DataFrame, by: Sequence[str] = ("model_id",), criterion: str = "demographic_parity",
                        grid: Sequence[float] = PARITY_GRID, counts: DataFrame | None = None) -> DataFrame:
    """Per (slice, group): the grid threshold whose positive rate is nearest the slice's baseline
    rate at 0.5 (ties to the lowest threshold). Only demographic parity is supported.
    `counts` (from grid_counts over the same rows and grid) may be passed to reuse a scan."""
    if criterion != "demographic_parity":
        raise ValueError(f"unsupported fairness criterion {criterion!r}; only 'demographic_parity' is available")
    wide = counts if counts is not None else grid_counts(df, by, grid)
    w = _slice_window(by)
    wide = wide.withColumn("_b", ratio(F.sum("_base_pos").over(w), F.sum("_n").over(w))).filter(F.col(GROUP).isNotNull())
    long = _long(wide, [*by, GROUP], grid, extra=["_n", "_b"]).withColumn("rate", ratio_or_zero("c", "_n"))
    dist = F.abs(F.col("rate") - F.col("_b"))
    best = long.groupBy(*by, GROUP).agg(
        F.min_by(F.struct("t", "rate", "_b"), F.struct(dist, F.col("t"))).alias("_best")
    )
    return best.select(
        *by,
        GROUP,
        F.col("_best.t").alias("threshold"),
        r4(F.col("_best.rate")).alias("group_rate"),
        r4(F.col("_best._b")).alias("baseline_rate"),
    )


def apply_thresholds(df: DataFrame, thresholds: DataFrame, by: Sequence[str] = ("model_id",),
                     default: float = BASELINE_THRESHOLD) -> DataFrame:
    """Row decision = score >= its (slice, group) threshold; rows with no group or no threshold use
    `default`. The thresholds table is group-sized and joins by key."""
    # One threshold per (slice, group): bounded by groups, broadcast to the scored rows, whose
    # group and model keys are very uneven.
    t = thresholds.select(*by, GROUP, F.col("threshold").alias("_t"))
    out = df.join(F.broadcast(t), [*by, GROUP], "left")
    thr = F.coalesce(F.col("_t"), F.lit(float(default)))
    return out.withColumn("threshold", thr).withColumn(
        "decision", F.when(F.col("score") >= F.col("threshold"), F.lit(1)).otherwise(F.lit(0))
    ).drop("_t")


def reject_option_params(df: DataFrame, by: Sequence[str] = ("model_id",), counts: DataFrame | None = None) -> DataFrame:
    """Per slice: the privileged and unprivileged groups by baseline positive-decision rate.
    `counts` (from grid_counts over the same rows) may be passed to reuse a scan."""
    if counts is not None:
        rates = counts.filter(F.col(GROUP).isNotNull()).select(*by, GROUP, (F.col("_base_pos") / F.col("_n")).alias("_r"))
    else:
        base = threshold_decision(F.col("score"), BASELINE_THRESHOLD)
        rates = df.filter(F.col(GROUP).isNotNull()).groupBy(*by, GROUP).agg(F.avg(base).alias("_r"))
    g = F.col(GROUP)
    return rates.groupBy(*by).agg(
        F.min_by(g, F.struct(-F.col("_r"), g)).alias("_priv"),
        F.min_by(g, F.struct(F.col("_r"), g)).alias("_unpriv"),
        (F.min("_r") < F.max("_r")).alias("_differs"),
    )


def reject_option(df: DataFrame, by: Sequence[str] = ("model_id",), margin: float = REJECT_MARGIN,
                  params: DataFrame | None = None) -> DataFrame:
    """Near the boundary (|score - 0.5| <= margin) the unprivileged group gets 1 and the
    privileged group 0; other rows keep the baseline decision. Equal rates change nothing.
    `params` (from reject_option_params) may be passed when already computed for these rows."""
    # One parameter row per slice, broadcast to the scored rows.
    p = params if params is not None else reject_option_params(df, by)
    out = df.join(F.broadcast(p), list(by), "left") if by else df.crossJoin(F.broadcast(p))
    s = F.col("score")
    base = threshold_decision(s, BASELINE_THRESHOLD)
    near = s.isNotNull() & (F.abs(s - F.lit(BASELINE_THRESHOLD)) <= F.lit(float(margin))) & F.coalesce(F.col("_differs"), F.lit(False))
    dec = (
        F.when(near & (F.col(GROUP) == F.col("_unpriv")), F.lit(1))
        .when(near & (F.col(GROUP) == F.col("_priv")), F.lit(0))
        .otherwise(base)
    )
    return out.withColumn("baseline", base).withColumn("decision", dec).drop("_priv", "_unpriv", "_differs")


def mitigation_effect(before_after: DataFrame, by: Sequence[str] = ("model_id", "method")) -> DataFrame:
    """Per (slice, group): positive share, TPR and FPR before and after; per slice DI before and
    after (unrounded shares), signed improvement, compliance and percentage change.

    Input: rows with group_value, y, `before` and `after` 0/1 decisions.
    """
    y = F.col("y")

    def counts(c: str) -> list[Column]:
        d = F.col(c)
        return [
            F.sum(d).alias(f"_pos_{c}"),
            F.count(F.when((y == 1) & (d == 1), True)).alias(f"_tp_{c}"),
            F.count(F.when((y == 1) & (d == 0), True)).alias(f"_fn_{c}"),
            F.count(F.when((y == 0) & (d == 1), True)).alias(f"_fp_{c}"),
            F.count(F.when((y == 0) & (d == 0), True)).alias(f"_tn_{c}"),
        ]

    # Group-sized; written once so the per-slice summary and the group rows share one scan.
    agg = before_after.filter(F.col(GROUP).isNotNull()).groupBy(*by, GROUP).agg(
        F.count(F.lit(1)).alias("_n"), *counts("before"), *counts("after")
    )
    agg = materialized(agg, "before-after")
    for c in ("before", "after"):
        agg = (
            agg.withColumn(f"_share_{c}", ratio_or_zero(f"_pos_{c}", "_n"))
            .withColumn(f"pos_{c}", r4(F.col(f"_share_{c}")))
            .withColumn(f"tpr_{c}", r4(ratio_or_zero(F.col(f"_tp_{c}"), F.col(f"_tp_{c}") + F.col(f"_fn_{c}"))))
            .withColumn(f"fpr_{c}", r4(ratio_or_zero(F.col(f"_fp_{c}"), F.col(f"_fp_{c}") + F.col(f"_tn_{c}"))))
        )
    s = agg.groupBy(*by).agg(
        F.min("_share_before").alias("_mnb"), F.max("_share_before").alias("_mxb"),
        F.min("_share_after").alias("_mna"), F.max("_share_after").alias("_mxa"),
    )
    dib = F.when(F.col("_mxb") == 0, F.lit(0.0)).otherwise(r4(F.col("_mnb") / F.col("_mxb")))
    dia = F.when(F.col("_mxa") == 0, F.lit(0.0)).otherwise(r4(F.col("_mna") / F.col("_mxa")))
    s = s.select(*by, dib.alias("di_before"), dia.alias("di_after"))
    s = (
        s.withColumn("improvement", r4(F.col("di_after") - F.col("di_before")))
        .withColumn("compliant", F.col("di_after") >= F.lit(DI_PASS))
        .withColumn(
            "change_pct",
            F.when(F.col("di_before") != 0, F.lit(100.0) * (F.col("di_after") - F.col("di_before")) / F.abs(F.col("di_before"))),
        )
    )
    return agg.join(s, list(by), "left").select(
        *by, GROUP, "pos_before", "pos_after", "tpr_before", "tpr_after", "fpr_before", "fpr_after",
        "di_before", "di_after", "improvement", "compliant", "change_pct",
    )


def recommend(effect: DataFrame, by: Sequence[str] = ("model_id",), order: Sequence[str] = ("thresholds", "reject_option")) -> DataFrame:
    """One row per (slice, method): recommended = the larger signed improvement, earlier method on ties."""
    per = effect.groupBy(*by, "method").agg(
        F.first("di_before").alias("di_before"), F.first("di_after").alias("di_after"), F.first("improvement").alias("improvement")
    )
    prio = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("method"))
    best = per.groupBy(*by).agg(F.min_by("method", F.struct(-F.col("improvement"), prio)).alias("_best"))
    return per.join(best, list(by), "left").select(
        *by, "method", "di_before", "di_after", "improvement", (F.col("method") == F.col("_best")).alias("recommended")
    )


def threshold_sweep(df: DataFrame, by: Sequence[str] = ("model_id",), grid: Sequence[float] | None = None,
                    extra_thresholds: Sequence[float] = ()) -> DataFrame:
    """Accuracy, F1, DI and DP of `score >= t` for every t of the grid, per slice, in one scan.

    Returns one row per (slice, k) with the raw threshold and its r4, plus `legal` (DI >= 0.8 on
    unrounded DI). `extra_thresholds` are evaluated too and get k = -1, -2, ...
    """
    grid = list(grid if grid is not None else sweep_grid())
    all_t = grid + list(extra_thresholds)
    ks = list(range(len(grid))) + [-(i + 1) for i in range(len(extra_thresholds))]
    # One scan for the whole grid; the aggregate is group-sized and feeds two summaries.
    wide = materialized(_at_grid(df, [*by, GROUP, "y"], all_t), "grid-counts")
    items = [F.struct(F.lit(k).alias("k"), F.lit(float(t)).alias("threshold"), F.col(f"_c{i}").alias("c")) for i, (k, t) in enumerate(zip(ks, all_t))]
    long = wide.select(*by, GROUP, "y", "_n", F.inline(F.array(*items)))
    y = F.col("y")
    # Per (slice, k): totals over all rows, then group shares over rows with a group.
    tot = long.groupBy(*by, "k", "threshold").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(y == 1, F.col("c"))).alias("_tp"),
        F.sum(F.when(y == 0, F.col("c"))).alias("_fp"),
        F.sum(F.when(y == 1, F.col("_n") - F.col("c"))).alias("_fn"),
        F.sum(F.when(y == 0, F.col("_n") - F.col("c"))).alias("_tn"),
    )
    grp = long.filter(F.col(GROUP).isNotNull()).groupBy(*by, "k", GROUP).agg(
        ratio_or_zero(F.sum("c"), F.sum("_n")).alias("_share")
    )
    sh = grp.groupBy(*by, "k").agg(F.min("_share").alias("_mn"), F.max("_share").alias("_mx"))
    out = tot.join(sh, [*by, "k"], "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    acc = ratio_or_zero(z("_tp") + z("_tn"), F.col("_rows"))
    f1 = ratio_or_zero(F.lit(2.0) * z("_tp"), F.lit(2.0) * z("_tp") + z("_fp") + z("_fn"))
    raw_di = F.when(F.col("_mx") == 0, F.lit(0.0)).otherwise(F.col("_mn") / F.col("_mx"))
    return out.select(
        *by,
        F.col("k").cast("int").alias("k"),
        "threshold",
        r4(F.col("threshold")).alias("threshold_r4"),
        r4(acc).alias("accuracy"),
        r4(f1).alias("f1"),
        r4(raw_di).alias("di"),
        r4(F.col("_mx") - F.col("_mn")).alias("dp"),
        (raw_di >= F.lit(DI_PASS)).alias("legal"),
    )


def operating_point(sweep: DataFrame, by: Sequence[str] = ("model_id",)) -> DataFrame:
    """Best legal threshold (highest r4 F1) or, with none legal, the highest r4 DI; ties to the
    lowest threshold. Compared with the default point (k = -1, threshold 0.5)."""
    grid = sweep.filter(F.col("k") >= 0)
    default = sweep.filter(F.col("k") == -1).select(
        *by, F.col("accuracy").alias("default_accuracy"), F.col("di").alias("default_di")
    )
    pt = F.struct("threshold_r4", "f1", "di", "accuracy", "legal")
    order = F.struct(
        F.col("legal").cast("int"),
        F.when(F.col("legal"), F.col("f1")).otherwise(F.col("di")),
        -F.col("threshold"),
    )
    best = grid.groupBy(*by).agg(
        F.max_by(pt, order).alias("_p"), F.count(F.when(F.col("legal"), True)).cast("int").alias("legal_points")
    )
    # A legal point always outranks an illegal one, so max_by picks within the legal set when any exists.
    out = best.join(default, list(by), "left")
    return out.select(
        *by,
        F.col("_p.threshold_r4").alias("optimal_threshold"),
        F.col("_p.f1").alias("optimal_f1"),
        F.col("_p.di").alias("optimal_di"),
        F.col("_p.accuracy").alias("optimal_accuracy"),
        F.col("_p.legal").alias("optimal_legal"),
        "default_accuracy",
        "default_di",
        r4(F.col("default_accuracy") - F.col("_p.accuracy")).alias("accuracy_cost"),
        "legal_points",
    )
