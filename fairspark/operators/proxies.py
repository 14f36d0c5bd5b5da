"""Proxy detection: features that stand in for a protected attribute.

Three detectors, all computed from aggregates rather than dense matrices:
  correlation   Pearson r of the label-encoded attribute with each numeric feature,
                every feature in one aggregate of regression moments;
  mutual_info   count-based mutual information over a sparse long contingency table
                (numeric features cut at exact deciles, strings kept to their top 20 values);
  cramers_v     Cramer's V from the same kind of sparse table, where
                chi2 = n * (sum(o^2 / (row_total * col_total)) - 1) needs no empty cells.

Each detector can run on many slices of a table at once: `by` names the slice columns, which must
not be features. Codes, deciles and frequent values are then taken within each slice. They are
written before the rows are joined to them, so Spark knows their size: it broadcasts them while they
are small, and no task gets all rows of a common value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairspark.functions import col, guarded_corr, r4
from fairspark.operators.labels import MISSING, dense_codes
from fairspark.operators.quantiles import exact_quantiles
from fairspark.sources.workspace import materialized

METHOD_ORDER = ["correlation", "mutual_info", "cramers_v"]
CORR_REPORT, CORR_HIGH = 0.5, 0.7
MI_REPORT, MI_HIGH = 0.1, 0.3
V_REPORT, V_HIGH = 0.3, 0.5
TOP_LEVELS = 20
DECILES = [i / 10 for i in range(1, 10)]


def _protected_text(c: str):
    return F.coalesce(col(c).cast("string"), F.lit(MISSING))


def _settled(score: Column) -> Column:
    """A score without the noise of summing in another order. Small slices often lie exactly on a limit."""
    return F.round(score, 12)


def correlation_proxies(df: DataFrame, protected: Sequence[str], numeric: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Numeric features with |r| >= 0.5 against the sorted-order codes of each protected column."""
    parts = []
    for p in protected:
        vals = df.select(*by, F.lit(p).alias("column_name"), _protected_text(p).alias("value")).distinct()
        codes = dense_codes(vals, [*by, "column_name"]).select(*by, F.col("value").alias("_pv"), F.col("code").alias("_code"))
        x = df.withColumn("_pv", _protected_text(p)).join(materialized(codes, "codes"), [*by, "_pv"], "left")
        aggs = [guarded_corr(F.col("_code"), F.coalesce(col(f).cast("double"), F.lit(0.0))).alias(f"_r{i}") for i, f in enumerate(numeric)]
        wide = x.groupBy(*by).agg(*aggs)
        items = [F.struct(F.lit(f).alias("feature"), F.col(f"_r{i}").alias("r")) for i, f in enumerate(numeric)]
        parts.append(wide.select(*by, F.lit(p).alias("protected_column"), F.inline(F.array(*items))))
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    a = _settled(F.abs(F.col("r")))
    return out.filter(a >= F.lit(CORR_REPORT)).select(
        *by, "protected_column", "feature", r4(a).alias("score"),
        F.when(F.col("r") > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("direction"),
        F.when(a >= F.lit(CORR_HIGH), F.lit("HIGH")).otherwise(F.lit("MEDIUM")).alias("risk"),
    )


def feature_levels(df: DataFrame, numeric: Sequence[str], strings: Sequence[str], top: int = TOP_LEVELS,
                   by: Sequence[str] = ()) -> DataFrame:
    """Long table (row columns..., feature, level) with each feature cut to a few levels.

    Numeric (null as 0): level = number of exact deciles strictly below the value.
    String (null as 'MISSING'): its `top` most frequent values (ties: smallest), else 'other'.
    Keeps every column of `df`.
    """
    keep = [c for c in df.columns]
    parts = []
    if numeric:
        kv = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.coalesce(col(f).cast("double"), F.lit(0.0)).alias("_x")) for f in numeric]))
        nl = df.select(*keep, kv.alias("_kv")).select(*keep, "_kv.feature", "_kv._x")
        names = [f"_d{i}" for i in range(len(DECILES))]
        cuts = exact_quantiles(nl, [*by, "feature"], "_x", DECILES, names).select(*by, "feature", F.array(*names).alias("_cuts"))
        nl = nl.join(materialized(cuts, "deciles"), [*by, "feature"])
        parts.append(nl.select(*keep, "feature", F.size(F.filter("_cuts", lambda c: c < F.col("_x"))).cast("string").alias("level")))
    if strings:
        kv = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.coalesce(col(f).cast("string"), F.lit(MISSING)).alias("_s")) for f in strings]))
        sl = df.select(*keep, kv.alias("_kv")).select(*keep, "_kv.feature", "_kv._s")
        freq = sl.groupBy(*by, "feature", "_s").agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy(*by, "feature").orderBy(F.col("_c").desc(), F.col("_s"))
        topv = freq.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= top).select(*by, "feature", "_s", F.lit(True).alias("_top"))
        sl = sl.join(materialized(topv, "frequent-values"), [*by, "feature", "_s"], "left")
        parts.append(sl.select(*keep, "feature", F.when(F.col("_top"), F.col("_s")).otherwise(F.lit("other")).alias("level")))
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


def mutual_info_proxies(df: DataFrame, protected: Sequence[str], numeric: Sequence[str], strings: Sequence[str],
                        by: Sequence[str] = ()) -> DataFrame:
    """Features whose mutual information (nats) with a protected column is >= 0.1."""
    base = df.select(*by, *[_protected_text(p).alias(f"_g{i}") for i, p in enumerate(protected)], *[col(c) for c in set(numeric) | set(strings)])
    lv = feature_levels(base, numeric, strings, by=by)
    gk = F.explode(F.array(*[F.struct(F.lit(p).alias("protected_column"), F.col(f"_g{i}").alias("_g")) for i, p in enumerate(protected)]))
    cells = lv.select(*by, "feature", "level", gk.alias("_gk")).select(*by, "_gk.protected_column", "_gk._g", "feature", "level").groupBy(
        *by, "protected_column", "feature", "_g", "level"
    ).agg(F.count(F.lit(1)).alias("_o"))
    k = [*by, "protected_column", "feature"]
    wk = Window.partitionBy(*k)
    o = F.col("_o").cast("double")
    x = (
        cells.withColumn("_n", F.sum("_o").over(wk).cast("double"))
        .withColumn("_rt", F.sum("_o").over(Window.partitionBy(*k, "_g")).cast("double"))
        .withColumn("_ct", F.sum("_o").over(Window.partitionBy(*k, "level")).cast("double"))
    )
    mi = x.groupBy(*k).agg(F.sum(o / F.col("_n") * F.log(o * F.col("_n") / (F.col("_rt") * F.col("_ct")))).alias("_mi"))
    return mi.withColumn("_mi", _settled(F.col("_mi"))).filter(F.col("_mi") >= F.lit(MI_REPORT)).select(
        *k, r4("_mi").alias("score"),
        F.when(F.col("_mi") >= F.lit(MI_HIGH), F.lit("HIGH")).otherwise(F.lit("MEDIUM")).alias("risk"),
    )


def cramers_v_proxies(df: DataFrame, protected: Sequence[str], strings: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """String features with Cramer's V (r4) >= 0.3 against a protected column, over rows where
    both values are non-null, chi-square without continuity correction."""
    kv = F.explode(F.array(*[
        F.struct(F.lit(p).alias("protected_column"), col(p).cast("string").alias("_a"), F.lit(f).alias("feature"), col(f).cast("string").alias("_b"))
        for p in protected for f in strings
    ]))
    cells = df.select(*by, kv.alias("_kv")).select(*by, "_kv.*").filter(F.col("_a").isNotNull() & F.col("_b").isNotNull()).groupBy(
        *by, "protected_column", "feature", "_a", "_b"
    ).agg(F.count(F.lit(1)).alias("_o"))
    cells = materialized(cells, "pair-counts")
    k = [*by, "protected_column", "feature"]
    # One row per protected value: a feature may have as many texts as the table has rows.
    totals = materialized(cells.groupBy(*k, "_a").agg(F.sum("_o").cast("double").alias("_rt")), "group-totals")
    x = cells.withColumn("_ct", F.sum("_o").over(Window.partitionBy(*k, "_b")).cast("double")).join(totals, [*k, "_a"])
    o = F.col("_o").cast("double")
    s = x.groupBy(*k).agg(
        F.sum(o).alias("_n"),
        F.sum(o * o / (F.col("_rt") * F.col("_ct"))).alias("_s"),
        F.countDistinct("_a").alias("_la"),
        F.countDistinct("_b").alias("_lb"),
    )
    chi2 = F.greatest(F.col("_n") * (F.col("_s") - F.lit(1.0)), F.lit(0.0))
    m = F.least("_la", "_lb") - 1
    v = F.when((F.col("_la") <= 1) | (F.col("_lb") <= 1) | (F.col("_n") == 0), F.lit(0.0)).otherwise(F.sqrt(chi2 / (F.col("_n") * m)))
    out = s.select(*k, r4(v).alias("score"))
    return out.filter(F.col("score") >= F.lit(V_REPORT)).withColumn(
        "risk", F.when(F.col("score") >= F.lit(V_HIGH), F.lit("HIGH")).otherwise(F.lit("MEDIUM"))
    )


def proxy_report(correlation: DataFrame, mutual_info: DataFrame, cramers_v: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per reported (protected, feature), from the first method in priority order
    (correlation, mutual_info, cramers_v), with removal advice and report-wide counts."""
    parts = [
        correlation.select(*by, "protected_column", "feature", F.lit("correlation").alias("method"), "score", "risk", F.lit(0).alias("_prio")),
        mutual_info.select(*by, "protected_column", "feature", F.lit("mutual_info").alias("method"), "score", "risk", F.lit(1).alias("_prio")),
        cramers_v.select(*by, "protected_column", "feature", F.lit("cramers_v").alias("method"), "score", "risk", F.lit(2).alias("_prio")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy(*by, "protected_column", "feature").orderBy("_prio")
    first = u.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    allw = Window.partitionBy(*by)
    return first.select(
        *by, "protected_column", "feature", "method", "score", "risk",
        F.when(F.col("risk") == "HIGH", F.lit("remove")).otherwise(F.lit("review")).alias("advice"),
        F.count(F.when(F.col("risk") == "HIGH", True)).over(allw).alias("high_risk"),
        F.lit(False).alias("safe_to_train"),
    )


def detect_proxies(df: DataFrame, protected: Sequence[str], numeric: Sequence[str], strings: Sequence[str],
                   cramers_strings: Sequence[str] | None = None, by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """All three detectors and the merged report for a table."""
    c = correlation_proxies(df, protected, numeric, by)
    m = mutual_info_proxies(df, protected, numeric, strings, by)
    v = cramers_v_proxies(df, protected, cramers_strings if cramers_strings is not None else strings, by)
    return {"correlation": c, "mutual_info": m, "cramers_v": v, "report": proxy_report(c, m, v, by)}
