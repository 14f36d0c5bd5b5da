"""Equalized odds: corrected decisions with the same true and false positive rate in every group.

A group's decisions are corrected by two chances: `keep`, that an approval stays, and `lift`, that a
decline becomes an approval. In the plane of false and true positive rate, a group can so reach a
parallelogram: the corners are its own rates, their mirror image, and approving all or nobody. The
rates that all groups can reach are the overlap of these shapes. All of them have the corners (0, 0)
and (1, 1) in common, so the upper edge of the overlap has two sides: the flattest of the lines
through (0, 0) and the steepest of those through (1, 1). Expected errors are linear in the rates, so
the fewest lie where these lines cross or in one of the two common corners.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairspark.operators.fairness import GROUP, _slice_window
from fairspark.sources.workspace import materialized


def equalize_odds(df: DataFrame, by: Sequence[str] = ("model_id",), decision: str = "decision") -> DataFrame:
    """Per (slice, group): the chances that give all groups of the slice equal rates with the fewest
    expected errors.

    Rows without a group, label or decision are left out, and so are groups that lack one of the two
    labels, as they have no such rates. Returns n, tpr and fpr of the given decisions, keep, lift,
    tpr_after and fpr_after, and per slice errors_before and errors_after (expected). Of equally good
    rates, those where the lines cross are taken first, then approving nobody. One scan of the rows;
    the rest works on a few rows per slice.
    """
    y, d = F.col("y"), F.col(decision)
    known = df.filter(F.col(GROUP).isNotNull() & y.isNotNull() & d.isNotNull())
    counts = known.groupBy(*by, GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(y == 1, True)).alias("_pos"),
        F.count(F.when((y == 1) & (d == 1), True)).alias("_tp"),
        F.count(F.when((y == 0) & (d == 1), True)).alias("_fp"),
    )
    counts = materialized(counts.withColumn("_neg", F.col("n") - F.col("_pos")), "odds-counts").filter("_pos > 0 AND _neg > 0")
    rates = counts.withColumn("tpr", F.col("_tp") / F.col("_pos")).withColumn("fpr", F.col("_fp") / F.col("_neg"))
    # counts times counts are whole numbers, so equal rates are recognised as such
    ahead = F.col("_tp") * F.col("_neg") - F.col("_fp") * F.col("_pos")
    # of a group's rates and their mirror image, one lies on or above the diagonal
    up = F.when(ahead >= 0, F.struct(F.col("tpr").alias("t"), F.col("fpr").alias("f"))).otherwise(
        F.struct((1 - F.col("tpr")).alias("t"), (1 - F.col("fpr")).alias("f"))
    )
    rates = rates.withColumn("_ahead", ahead).withColumn("_up", up)
    # slopes of the lines from (0, 0) and to (1, 1); a vertical first line limits nothing
    first = F.when(F.col("_ahead") == 0, 1.0).when(F.col("_up.f") > 0, F.col("_up.t") / F.col("_up.f"))
    last = F.when(F.col("_ahead") == 0, 1.0).otherwise((1 - F.col("_up.t")) / (1 - F.col("_up.f")))
    w = _slice_window(by)
    x = (
        rates.withColumn("_s", F.min(first).over(w))
        .withColumn("_u", F.max(last).over(w))
        .withColumn("_p", F.sum("_pos").over(w))
        .withColumn("_m", F.sum("_neg").over(w))
        .withColumn("errors_before", F.sum(F.col("_pos") - F.col("_tp") + F.col("_fp")).over(w))
    )
    s, u = F.col("_s"), F.col("_u")
    cross = F.when(s.isNull(), 0.0).when(s > u, (1 - u) / (s - u)).otherwise(0.0)
    x = x.withColumn("_f", F.least(F.lit(1.0), cross))
    x = x.withColumn("_t", F.when(s.isNull() | (s > u), F.least(F.lit(1.0), 1 - u * (1 - F.col("_f")))).otherwise(0.0))
    points = [_point(i, t, f) for i, (t, f) in enumerate([(F.col("_t"), F.col("_f")), (F.lit(0.0),) * 2, (F.lit(1.0),) * 2])]
    x = x.withColumn("_best", F.array_min(F.array(*points)))
    t, f = F.col("_best.t"), F.col("_best.f")
    apart = F.col("tpr") - F.col("fpr")
    keep = F.when(F.col("_ahead") == 0, t).otherwise((t * (1 - F.col("fpr")) - f * (1 - F.col("tpr"))) / apart)
    lift = F.when(F.col("_ahead") == 0, t).otherwise((f * F.col("tpr") - t * F.col("fpr")) / apart)
    return x.select(
        *by,
        GROUP,
        "n",
        "tpr",
        "fpr",
        _chance(keep).alias("keep"),
        _chance(lift).alias("lift"),
        t.alias("tpr_after"),
        f.alias("fpr_after"),
        "errors_before",
        F.col("_best.errors").alias("errors_after"),
    )


def _point(order: int, t: Column, f: Column) -> Column:
    """A pair of rates, to be compared by the errors it leaves in the slice."""
    errors = F.col("_p") * (1 - t) + F.col("_m") * f
    return F.struct(errors.alias("errors"), F.lit(order).alias("order"), t.alias("t"), f.alias("f"))


def _chance(c: Column) -> Column:
    """Cuts off what rounding adds beyond [0, 1]."""
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def correct_decisions(df: DataFrame, chances: DataFrame, keys: Sequence[str], by: Sequence[str] = ("model_id",),
                      decision: str = "decision", seed: int = 0) -> DataFrame:
    """Adds `corrected`, drawn for each decision of the groups in `chances` (from `equalize_odds`).

    The draw depends on the seed and the row's `keys` only, so a repeated task or another
    partitioning gives the same decisions. Rows without a decision or of other groups are left out.
    """
    chances = chances.select(*by, GROUP, "keep", "lift")
    # one row per slice and group
    x = df.filter(F.col(decision).isNotNull()).join(F.broadcast(chances), [*by, GROUP])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(1 << 53))
    chance = F.when(F.col(decision) == 1, F.col("keep")).otherwise(F.col("lift"))
    return x.withColumn("corrected", (draw < chance).cast("int")).drop("keep", "lift")
