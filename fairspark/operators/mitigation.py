"""Data mitigation: reweighing (Kamiran and Calders, 2012) and the disparate impact remover
(Feldman et al., 2015), with their effect on group disparity.

Reweighing needs only the (group, label) count table. The remover needs exact ranks within
each (feature, group); a plain window partitioned by group would put half the table in one
task with two groups, so ranks come from ranges of equal size plus the counts of lower
ranges, and the group quantile functions are built and interpolated in blocks of positions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairspark.functions import col, r4, ratio
from fairspark.operators.fairness import DI_PASS, GROUP
from fairspark.sources.workspace import materialized

REPAIR_LEVEL = 0.8
#: A task repairs about so many values of a column at once, and holds at most so many quantiles for it.
BLOCK_VALUES, BLOCK_CELLS = 100_000, 2_000_000


def reweigh(df: DataFrame, label: str = "y") -> DataFrame:
    """Adds sample_weight = n_g * n_y / (n * n_gy); rows without a group or label get 1.0.

    The (group, label) count table is tiny and joined back by key.
    """
    cells = df.groupBy(F.col(GROUP).alias("_g"), F.col(label).alias("_y")).agg(F.count(F.lit(1)).alias("_ngy"))
    w_all = Window.partitionBy()
    cells = (
        cells.withColumn("_n", F.sum("_ngy").over(w_all))
        .withColumn("_ng", F.sum("_ngy").over(Window.partitionBy("_g")))
        .withColumn("_ny", F.sum("_ngy").over(Window.partitionBy("_y")))
        .filter(F.col("_g").isNotNull() & F.col("_y").isNotNull())
        .select("_g", "_y", (F.col("_ng").cast("double") * F.col("_ny") / (F.col("_n").cast("double") * F.col("_ngy"))).alias("_w"))
    )
    out = df.join(F.broadcast(cells), (df[GROUP] == cells["_g"]) & (df[label] == cells["_y"]), "left")
    return out.withColumn("sample_weight", F.coalesce(F.col("_w"), F.lit(1.0))).drop("_g", "_y", "_w")


def reweighing_effect(weighted: DataFrame, label: str = "y") -> DataFrame:
    """Per group r4 plain and weighted positive rates; DI before and after, improvement, compliance."""
    y, w = F.col(label), F.col("sample_weight")
    g = weighted.filter(F.col(GROUP).isNotNull()).groupBy(GROUP).agg(
        ratio(F.sum(F.when(y == 1, 1).otherwise(0)), F.count(y)).alias("_raw"),
        ratio(F.sum(F.when(y.isNotNull(), w * y)), F.sum(w)).alias("_wraw"),
    )
    g = g.withColumn("rate", r4("_raw")).withColumn("weighted_rate", r4("_wraw"))
    allw = Window.partitionBy()

    def di(c: str):
        mx, mn = F.max(c).over(allw), F.min(c).over(allw)
        return F.when(mx == 0, F.lit(0.0)).otherwise(r4(mn / mx))

    g = g.withColumn("di_before", di("rate")).withColumn("di_after", di("weighted_rate"))
    return g.select(
        GROUP, "rate", "weighted_rate", "di_before", "di_after",
        r4(F.col("di_after") - F.col("di_before")).alias("improvement"),
        (F.col("di_after") >= F.lit(DI_PASS)).alias("compliant"),
    )


def _ranked_ranges(long: DataFrame, keys: Sequence[str], value: str, tiebreak: str) -> tuple[DataFrame, DataFrame]:
    """(rows with their rank `_k`, number of rows `_n` per keys); see `within_group_ranks`."""
    n = int(long.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = long.repartitionByRange(n, *keys, value, tiebreak).withColumn("_range", F.spark_partition_id())
    dealt = materialized(dealt, "ranges")
    # One row per range and group that it touches.
    counts = materialized(dealt.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_c")), "range-sizes")
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_range", *keys, F.coalesce(F.sum("_c").over(lower), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range", *keys).orderBy(value, tiebreak))
    ranked = dealt.withColumn("_r", within).join(F.broadcast(starts), ["_range", *keys])
    ranked = ranked.select(*long.columns, (F.col("_start") + F.col("_r") - 1).alias("_k"))
    return ranked, counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))


def within_group_ranks(long: DataFrame, keys: Sequence[str], value: str, tiebreak: str) -> DataFrame:
    """Adds `_k`, the exact 0-based rank of each row within `keys` by (value, tiebreak).

    Spark deals the rows into ranges of (keys, value, tiebreak) of about equal size, so neither a large
    group nor a value shared by a third of the table lands in one task. A rank is the number of rows of
    the same keys in lower ranges plus the row's number within its range. The ranges are written once,
    as they are read several times.
    """
    return _ranked_ranges(long, keys, value, tiebreak)[0]


def oversample_groups(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """Repeats rows of small groups, so that no group has under half the rows of the largest.

    Adds `copy`, counting from 1. A group below that size grows to exactly it, and its rows appear equally
    often or once more; which ones do depends on the seed and the key only. `key` must be unique. Rows
    without a group, and all others, appear once.
    """
    sizes = materialized(df.where(F.col(GROUP).isNotNull()).groupBy(GROUP).agg(F.count(F.lit(1)).alias("_n")), "group-sizes")
    goal = sizes.agg(F.ceil(F.max("_n") / 2).alias("_goal"))
    small = sizes.crossJoin(F.broadcast(goal)).where("_n < _goal")
    few = df.select(key, GROUP, F.xxhash64(F.lit(seed), col(key)).alias("_h")).join(small.select(GROUP), GROUP, "left_semi")
    ranked = within_group_ranks(few, [GROUP], "_h", key).join(small, GROUP)
    once_more = (F.col("_k") < F.col("_goal") % F.col("_n")).cast("bigint")
    copies = ranked.select(key, (F.floor(F.col("_goal") / F.col("_n")) + once_more).alias("_copies"))
    x = df.join(copies, key, "left")
    copy = F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)).cast("int")))
    return x.withColumn("copy", copy).drop("_copies")


def group_values(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """The non-null values of numeric columns in rows with a group: (key, group, `_f` column, `_x` value)."""
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("_f"), col(c).cast("double").alias("_x")) for c in columns]))
    long = df.filter(F.col(GROUP).isNotNull()).select(key, GROUP, kv.alias("_kv")).select(key, GROUP, "_kv._f", "_kv._x")
    return long.filter(F.col("_x").isNotNull() & ~F.isnan("_x"))


def repaired_values(values: DataFrame, key: str, level: float = REPAIR_LEVEL) -> DataFrame:
    """Disparate impact remover: each column's values moved toward the median across groups of the
    group quantile functions, keeping rank within each group.

    For a column, group g has n_g sorted non-null values (ties by `key`), rank k from 0, and
    L = max n_g. Q_g(j) is the group's values interpolated at j(n_g-1)/(L-1); M(j) is the median
    of Q_g(j) over groups; a value x of rank k gets m = M interpolated at (L-1)k/max(n_g-1, 1) and
    becomes (1-level)x + level*m, as `_rep`. Takes and returns the rows of `group_values`; columns with
    fewer than two non-empty groups are left out.
    """
    ranked, sizes = _ranked_ranges(values, ["_f", GROUP], "_x", key)
    # One row per (column, group), so all of this is small.
    per_f = Window.partitionBy("_f")
    sizes = sizes.select(
        "_f", GROUP, F.col("_n").alias("_ng"), F.max("_n").over(per_f).alias("_L"), F.sum("_n").over(per_f).alias("_all"),
        F.count(F.lit(1)).over(per_f).alias("_groups"), F.row_number().over(per_f.orderBy(GROUP)).alias("_g"),
    ).where("_groups >= 2")
    blocks = F.ceil(F.greatest(F.col("_all") / BLOCK_VALUES, F.col("_L") * F.col("_groups") / BLOCK_CELLS))
    sizes = sizes.withColumn("_blocks", F.least(blocks, F.col("_L"))).drop("_all", "_groups")

    # The positions j are cut into blocks. A value goes to the block of its own target, and a copy to each
    # other block whose quantile functions pass it: few, as only values next to a boundary have any.
    x = ranked.join(F.broadcast(sizes), ["_f", GROUP])
    x = x.withColumn("_home", F.expr("floor((_L - 1) * _k / greatest(_ng - 1, 1)) * _blocks div _L"))
    first = F.expr("greatest(floor((_L - 1) * (_k - 1) / greatest(_ng - 1, 1)) - 2, 0) * _blocks div _L")
    last = F.expr("if(_ng = 1, _L - 1, least(ceil((_L - 1) * (_k + 1) / greatest(_ng - 1, 1)) + 1, _L - 1)) * _blocks div _L")
    x = x.withColumn("_block", F.explode(F.sequence(first, last)))
    out = T.StructType([values.schema[c] for c in values.columns] + [T.StructField("_rep", T.DoubleType())])
    return x.groupBy("_f", "_block").applyInArrow(_repair_block(values.columns, level), out)


def _repair_block(columns: Sequence[str], level: float) -> Callable[[pa.Table], pa.Table]:
    """The function that repairs the values of one column whose targets lie in one block of positions."""

    def repair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("_g", "ascending"), ("_k", "ascending")])
        group, rank, size, x = (rows[c].to_numpy() for c in ("_g", "_k", "_ng", "_x"))
        block, blocks, longest = (rows[c][0].as_py() for c in ("_block", "_blocks", "_L"))
        # Positions of the block and the one after it, up to which its targets are interpolated.
        start, end = -(-block * longest // blocks), -(-(block + 1) * longest // blocks)
        j = np.arange(start, min(end, longest - 1) + 1)
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        q = np.empty((len(starts), len(j)))
        for row, at in zip(q, starts):
            pos = j * (size[at] - 1) / max(longest - 1, 1)
            lo, hi = np.floor(pos), np.ceil(pos)
            low, high = (x[at - rank[at] + p.astype(np.int64)] for p in (lo, hi))
            row[:] = low + (high - low) * (pos - lo)
        middle = np.median(q, axis=0)

        home = rows["_home"].to_numpy() == block
        rank, size, x = rank[home], size[home], x[home]
        pos = (longest - 1) * rank / np.maximum(size - 1, 1)
        lo, hi = np.floor(pos), np.ceil(pos)
        low, high = (middle[p.astype(np.int64) - start] for p in (lo, hi))
        target = low + (high - low) * (pos - lo)
        return rows.filter(pa.array(home)).select(columns).append_column("_rep", pa.array((1.0 - level) * x + level * target))

    return repair


def repair_features(df: DataFrame, columns: Sequence[str], key: str, level: float = REPAIR_LEVEL) -> DataFrame:
    """`key` and the numeric columns with their values repaired by `repaired_values`, in their original
    types; integer columns are truncated toward zero. Null values, rows without a group and columns with
    fewer than two non-empty groups are unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    t = repaired_values(group_values(df, columns, key), key, level)
    wide = t.groupBy(key).pivot("_f", list(columns)).agg(F.first("_rep"))
    out = df.select(key, *columns).join(wide.select(key, *[F.col(c).alias(f"_r_{c}") for c in columns]), key, "left")
    sel = [F.col(key)]
    for c in columns:
        dt = types[c]
        # Casting a double to an integer type truncates toward zero.
        rep = F.col(f"_r_{c}").cast(dt)
        sel.append(F.coalesce(rep, col(c)).alias(c))
    return out.select(*sel)


def repair_effect(df: DataFrame, columns: Sequence[str], key: str, level: float = REPAIR_LEVEL) -> DataFrame:
    """Per numeric column and group: the number of values and their mean before and after repair
    (unrounded, before integer columns are truncated); per column, how far the groups' means lie apart
    before and after. A column with a single group stays as it is."""
    by = ["_f", GROUP]
    values = group_values(df, columns, key)
    before = values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("mean_before"))
    after = repaired_values(values, key, level).groupBy(*by).agg(F.avg("_rep").alias("_after"))
    x = before.join(after, by, "left").withColumn("mean_after", F.coalesce("_after", "mean_before"))
    # One row per column and group.
    w = Window.partitionBy("_f")
    return x.select(
        F.col("_f").alias("feature"), GROUP, "n", "mean_before", "mean_after",
        *[(F.max(f"mean_{t}").over(w) - F.min(f"mean_{t}").over(w)).alias(f"gap_{t}") for t in ("before", "after")],
    )


def label_di(df: DataFrame, label: str = "y") -> DataFrame:
    """r4 of min/max unrounded group label rates (0 when the max is 0); one row."""
    g = df.filter(F.col(GROUP).isNotNull()).groupBy(GROUP).agg(ratio(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)), F.count(label)).alias("_r"))
    a = g.agg(F.min("_r").alias("_mn"), F.max("_r").alias("_mx"))
    return a.select(F.when(F.col("_mx") == 0, F.lit(0.0)).otherwise(r4(F.col("_mn") / F.col("_mx"))).alias("di"))


def recommend_data_mitigation(reweigh_effect: DataFrame, labelled: DataFrame) -> DataFrame:
    """Reweighing versus feature repair by DI improvement (repair leaves labels, so 0); reweighing
    wins ties."""
    # di_before, di_after and improvement repeat on every group row of the effect table.
    rw = reweigh_effect.agg(
        F.lit("reweighing").alias("method"), F.first("di_before").alias("di_before"),
        F.first("di_after").alias("di_after"), F.first("improvement").alias("improvement"),
    )
    rp = label_di(labelled).select(F.lit("repair").alias("method"), F.col("di").alias("di_before"), F.col("di").alias("di_after"), F.lit(0.0).alias("improvement"))
    u = rw.unionByName(rp)
    allw = Window.partitionBy()
    prio = F.when(F.col("method") == "reweighing", 0).otherwise(1)
    best = F.min_by(F.col("method"), F.struct(-F.col("improvement"), prio)).over(allw)
    return u.select(
        "method", "di_before", "di_after", "improvement",
        (F.col("di_after") >= F.lit(DI_PASS)).alias("compliant"),
        (F.col("method") == best).alias("recommended"),
    )
