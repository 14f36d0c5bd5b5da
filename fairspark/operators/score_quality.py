"""Are a model's scores right for every group, and do they stay that way?

Input: scored rows with `group_value`, `score` and, for calibration, `y`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairspark.functions import month_of
from fairspark.operators.fairness import GROUP, _slice_window
from fairspark.operators.quantiles import cumulative_ranks, value_counts

#: Bounds of the score bins that are compared over time, and the least share of a bin.
DRIFT_BOUNDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
LEAST_SHARE = 0.0001


def calibration(df: DataFrame, by: Sequence[str] = ("model_id",)) -> DataFrame:
    """Per (slice, group, decile): mean score against the observed rate of positive labels.

    Deciles are cut over all labelled rows of the slice, with or without a group; equal scores share
    one. `calibration_gap` is a group's mean absolute gap, weighted by the rows of its deciles.
    """
    rows = df.filter(F.col("y").isNotNull() & F.col("score").isNotNull())
    ranks = cumulative_ranks(value_counts(rows, by, "score"), by)
    decile = (1 + F.floor(10 * (F.col("_end") - F.col("_c")) / F.col("_n"))).cast("int")
    # where each decile begins: at most ten rows per slice
    cuts = ranks.groupBy(*by, decile.alias("decile")).agg(F.min("_v").alias("low"))
    cuts = cuts.groupBy(*by).agg(F.collect_list(F.struct("low", "decile")).alias("_cuts"))
    x = rows.filter(F.col(GROUP).isNotNull()).join(F.broadcast(cuts), list(by))
    begun = F.filter("_cuts", lambda c: c["low"] <= F.col("score"))
    x = x.withColumn("decile", F.array_max(F.transform(begun, lambda c: c["decile"])))
    out = x.groupBy(*by, GROUP, "decile").agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg("y").alias("approval_rate")
    )
    out = out.withColumn("gap", F.col("approval_rate") - F.col("mean_score"))
    w = _slice_window([*by, GROUP])
    total = F.sum(F.col("n") * F.abs("gap")).over(w) / F.sum("n").over(w)
    return out.withColumn("calibration_gap", total)


def score_drift(df: DataFrame, by: Sequence[str] = ("model_id",), at: str = "scored_at") -> DataFrame:
    """Per (slice, month, group): the population stability index of the scores against the slice's
    first month.

    The index adds (a - b) * ln(a / b) over ten bins of the score, where a and b are the bin's shares
    in the month and in the first one. It is null for a group that the first month lacks.
    """
    rows = df.filter(F.col("score").isNotNull())
    bins = sum((F.col("score") >= F.lit(b)).cast("int") for b in DRIFT_BOUNDS)
    per_bin = [F.count(F.when(F.col("_bin") == i, True)) for i in range(len(DRIFT_BOUNDS) + 1)]
    counts = (
        rows.select(*by, month_of(at).alias("month"), GROUP, "score", bins.alias("_bin"))
        .groupBy(*by, "month", GROUP)
        .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.array(*per_bin).alias("_bins"))
        .withColumn("baseline_month", F.min("month").over(_slice_window(by)))
    )
    base = F.max(F.when(F.col("month") == F.col("baseline_month"), F.struct("n", "_bins"))).over(_slice_window([*by, GROUP]))
    x = counts.filter(F.col(GROUP).isNotNull()).withColumn("_base", base)

    def share(count, total):
        return F.greatest(count / total, F.lit(LEAST_SHARE))

    parts = F.zip_with(
        F.transform("_bins", lambda c: share(c, F.col("n"))),
        F.transform("_base._bins", lambda c: share(c, F.col("_base.n"))),
        lambda a, b: (a - b) * F.ln(a / b),
    )
    psi = F.aggregate(parts, F.lit(0.0), lambda total, part: total + part)
    return x.select(*by, "month", GROUP, "baseline_month", "n", "mean_score", psi.alias("psi"))
