"""Exact order statistics (medians, quartiles, ranks) without holding a column in one task.

Spark's exact `percentile` keeps every value of a group in one buffer. Here the values are
first collapsed to (key, value, count) — a hot value is one row however often it repeats —
then cut into buckets at approximate-quantile boundaries of each key. A running count
inside each (key, bucket), plus the counts of the buckets before it, gives every distinct
value its exact cumulative rank. Boundaries only balance the work; results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def value_counts(df: DataFrame, keys: Sequence[str], value: str | Column) -> DataFrame:
    """(keys, _v, _c): non-null values of `value` with their multiplicity per key."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.select(*keys, v.cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def cumulative_ranks(vc: DataFrame, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds `_end` (rank of the last copy of each distinct value, 1-based) and `_n` (values per key)."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = vc.groupBy(*keys).agg(F.percentile_approx("_v", probs, 1000).alias("_bounds"))
    # Boundaries are one row per key and bucket counts one row per (key, bucket): both are
    # bounded by keys x buckets, so they are broadcast to the value-level rows.
    x = vc.join(F.broadcast(bounds), list(keys)) if keys else vc.crossJoin(F.broadcast(bounds))
    x = x.withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col("_v")))).drop("_bounds")
    per_b = x.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    wk = Window.partitionBy(*keys) if keys else Window.partitionBy()
    per_b = per_b.withColumn(
        "_start", F.coalesce(F.sum("_bc").over(wk.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_n", F.sum("_bc").over(wk))
    x = x.join(F.broadcast(per_b.select(*keys, "_b", "_start", "_n")), [*keys, "_b"])
    wb = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    return x.withColumn("_end", F.col("_start") + F.sum("_c").over(wb))


def value_at(rank: Column) -> Column:
    """Aggregate: the value whose rank range covers `rank` (a 1-based rank expression using _n)."""
    return F.min(F.when(F.col("_end") >= rank, F.col("_v")))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str | Column, probs: Sequence[float],
                    names: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per key: n and each quantile p by linear interpolation between order statistics at p(n-1).

    p = 0.5 gives the median (mean of the two middle values for an even count).
    """
    return counted_quantiles(value_counts(df, keys, value), keys, probs, names, buckets)


def counted_quantiles(vc: DataFrame, keys: Sequence[str], probs: Sequence[float], names: Sequence[str],
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """`exact_quantiles` of values that are already counted: (keys, _v, _c)."""
    ranked = cumulative_ranks(vc, keys, buckets)
    aggs = [F.max("_n").alias("n")]
    for p, name in zip(probs, names):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.floor(pos) + 1
        hi = F.least(lo + 1, F.col("_n"))
        aggs += [value_at(lo).alias(f"_{name}_lo"), value_at(hi).alias(f"_{name}_hi"), F.first(pos - F.floor(pos)).alias(f"_{name}_f")]
    out = ranked.groupBy(*keys).agg(*aggs)
    for name in names:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out = out.withColumn(name, lo + (hi - lo) * f)
    return out.select(*keys, "n", *names)
