"""Disparity among like applicants: groups are compared within strata of the same circumstances.

Both measures need only the counts of each stratum, so the rows are read once, and a stratum or group
that holds most of them is a few rows after that.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairspark.functions import col, group_value, r4, round_half_even
from fairspark.operators.quantiles import cumulative_ranks, value_counts
from fairspark.sources.workspace import materialized

#: Share of false alarms allowed among flagged slices.
FALSE_DISCOVERY_RATE = 0.05


def with_decile(df: DataFrame, value: str, name: str) -> DataFrame:
    """Adds the decile (1 to 10) of a value among all rows; equal values share one, null has none."""
    ranks = cumulative_ranks(value_counts(df, [], value), [])
    decile = (1 + F.floor(10 * (F.col("_end") - F.col("_c")) / F.col("_n"))).cast("int")
    starts = ranks.groupBy(decile.alias("decile")).agg(F.min("_v").alias("low"))
    cuts = starts.agg(F.collect_list(F.struct("low", "decile")).alias("_cuts"))  # at most ten
    begun = F.filter("_cuts", lambda c: c["low"] <= col(value).cast("double"))
    return df.crossJoin(F.broadcast(cuts)).withColumn(name, F.array_max(F.transform(begun, lambda c: c["decile"]))).drop("_cuts")


def _stratum(columns: Sequence[str]) -> Column:
    """The columns' values as one text, with null as a value of its own."""
    return F.to_json(F.array(*[col(c).cast("string") for c in columns]))


def explained_disparity(df: DataFrame, protected: Sequence[str], strata: Sequence[str]) -> DataFrame:
    """Per protected column and group: the gap of its approval rate to all other groups together, the
    part that the strata explain, and the rest.

    `df` has the protected columns, the columns that make up a stratum, and y (rows without are left
    out). A stratum explains as much as the others are more often in it, times its approval rate, the
    mean of both sides' rates. The rest is what remains between like applicants. A column with a
    single group has no rows.
    """
    labelled = df.where("y IS NOT NULL").select("y", _stratum(strata).alias("stratum"), *[group_value(c).alias(c) for c in protected])
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("protected_column"), col(c).alias("group_value")) for c in protected]))
    cells = labelled.select("y", "stratum", pairs).where("group_value IS NOT NULL")
    cells = cells.groupBy("protected_column", "group_value", "stratum").agg(F.count(F.lit(1)).alias("own"), F.sum("y").alias("own_yes"))
    cells = materialized(cells, "strata")

    def totals(keys: Sequence[str], n: str) -> DataFrame:
        return cells.groupBy(*keys).agg(F.sum("own").alias(n), F.sum("own_yes").alias(f"{n}_yes"))

    groups = totals(["protected_column", "group_value"], "n").join(totals(["protected_column"], "all"), "protected_column")
    x = groups.where(F.col("all") > F.col("n")).join(totals(["protected_column", "stratum"], "here"), "protected_column")
    x = x.join(cells, ["protected_column", "group_value", "stratum"], "left").na.fill(0, ["own", "own_yes"])
    others = F.col("here") - F.col("own")
    own_rate = F.try_divide("own_yes", "own")
    other_rate = F.try_divide(F.col("here_yes") - F.col("own_yes"), others)
    rate = (F.coalesce(own_rate, other_rate) + F.coalesce(other_rate, own_rate)) / 2
    shift = others / (F.col("all") - F.col("n")) - F.col("own") / F.col("n")
    gap = (F.col("all_yes") - F.col("n_yes")) / (F.col("all") - F.col("n")) - F.col("n_yes") / F.col("n")
    out = x.groupBy("protected_column", "group_value", "n", gap.alias("gap")).agg(F.sum(rate * shift).alias("explained"))
    return out.select(
        "protected_column", "group_value", "n", r4("gap").alias("gap"), r4("explained").alias("explained"),
        r4(F.col("gap") - F.col("explained")).alias("unexplained"),
    )


def chi_square_tail(x: Column) -> Column:
    """The chance that a chi-square variable with one degree of freedom reaches x."""
    t = F.sqrt(x / 2)
    # the error function of t, as the series t + t * 2t²/3 + t * 2t²/3 * 2t²/5 + ..., scaled
    first = F.struct(t.alias("term"), t.alias("total"))

    def add(sums: Column, k: Column) -> Column:
        term = sums["term"] * x / (2 * k + 1)
        return F.struct(term.alias("term"), (sums["total"] + term).alias("total"))

    series = F.aggregate(F.sequence(F.lit(1), F.lit(250)), first, add, lambda sums: sums["total"])
    tail = 1 - F.lit(2 / math.sqrt(math.pi)) * F.exp(-x / 2) * series
    # beyond 80 the chance is under 1e-18
    return F.when(x > 80, 0.0).otherwise(F.greatest(tail, F.lit(0.0)))


def screen_slices(df: DataFrame, by: str, strata: Sequence[str]) -> DataFrame:
    """Per slice: do women get more or fewer approvals than chance allows among like applicants?

    `df` has y, sex ('f' or 'm'; other rows are left out), the slice column and the strata. Approved
    women are compared with the number expected if approvals fell at random within each stratum.
    `q_value` adjusts the p-value for the number of slices, so that of all flagged slices about 5% are
    false alarms. Slices in which chance has no room are left out. All slices are ranked in one task,
    a row each.
    """
    cells = df.where("y IS NOT NULL AND sex IN ('f', 'm')").groupBy(by, _stratum(strata).alias("stratum")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("yes"),
        F.count(F.when(F.col("sex") == "f", True)).alias("women"),
        F.sum(F.when(F.col("sex") == "f", F.col("y")).otherwise(0)).alias("observed"),
    )
    n, women, yes = (F.col(x).cast("double") for x in ("n", "women", "yes"))
    variance = F.coalesce(F.try_divide(women * (n - women) * yes * (n - yes), n * n * (n - 1)), F.lit(0.0))
    slices = cells.groupBy(by).agg(
        F.sum("n").alias("n"), F.sum("observed").alias("observed"),
        F.sum(women * yes / n).alias("expected"), F.sum(variance).alias("variance"),
    ).where("variance > 0")
    slices = slices.withColumn("p", chi_square_tail((F.col("observed") - F.col("expected")) ** 2 / F.col("variance")))
    smaller = Window.orderBy("p").rangeBetween(Window.unboundedPreceding, 0)
    larger = Window.orderBy(F.desc("p")).rangeBetween(Window.unboundedPreceding, 0)
    bound = F.count(F.lit(1)).over(Window.partitionBy()) * F.col("p") / F.count(F.lit(1)).over(smaller)
    q = slices.withColumn("bound", bound).withColumn("q", F.min("bound").over(larger))
    return q.select(
        by, "n", "observed", round_half_even("expected", 6).alias("expected"), round_half_even("p", 6).alias("p_value"),
        round_half_even("q", 6).alias("q_value"), (F.col("q") <= FALSE_DISCOVERY_RATE).alias("flagged"),
    )
