"""Data profiling of a table: shape, missing cells, duplicates, column summaries, likely
protected attributes and outcome columns, and a 0-100 data quality score.

Wide summaries are one aggregate over all columns; value frequencies come from one long
(column, value) count table, whose per-column top-k uses a ranked window with a limit that
Spark applies partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairspark.functions import col, r2, r3, round_int
from fairspark.operators.quantiles import exact_quantiles
from fairspark.sources.workspace import materialized

# Name keywords of protected attributes, in matching order (substring match on the lower-cased name).
PROTECTED_KEYWORDS = [
    "gender", "sex", "race", "ethnicity", "age", "religion", "nationality",
    "disability", "marital", "color", "origin", "caste", "tribe",
]

# Name keywords of likely outcome columns (any one gives +3).
TARGET_KEYWORDS = [
    "target", "label", "outcome", "result", "income", "default", "status",
    "loan", "approve", "hired", "decision", "output", "recidivism", "prediction",
]

IMBALANCE_PCT = 70.0

FIXED_WIDTH = {"bigint": 8, "double": 8, "timestamp": 8, "int": 4, "date": 4, "float": 4, "boolean": 1, "smallint": 2, "tinyint": 1}


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def null_cell(c: str, dt: T.DataType) -> Column:
    """True for a null cell; NaN in a floating column counts as null."""
    x = col(c)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name and type, with rows, columns and logical size in MiB."""
    cells = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t == "string":
            cells.append(F.coalesce(F.octet_length(col(f.name)), F.lit(0)).cast("long"))
        else:
            cells.append(F.when(col(f.name).isNotNull(), F.lit(FIXED_WIDTH.get(t, 8))).otherwise(F.lit(0)).cast("long"))
    row_bytes = cells[0]
    for c in cells[1:]:
        row_bytes = row_bytes + c
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes).alias("_bytes"))
    schema_rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = _spark(df).createDataFrame(schema_rows, "ordinal int, column_name string, data_type string")
    ncols = len(df.schema.fields)
    return meta.crossJoin(F.broadcast(totals)).select(
        "ordinal", "column_name", "data_type", "rows", F.lit(ncols).alias("columns"),
        r2(F.coalesce(F.col("_bytes"), F.lit(0)) / F.lit(1024.0 * 1024.0)).alias("logical_mb"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Long table (ordinal, column_name, null_count, rows) from one aggregate over all columns."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.when(null_cell(f.name, f.dataType), True)).alias(f"_n{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(i).alias("ordinal"), F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, f in enumerate(fields)]
    return wide.select(F.col("_rows").alias("rows"), F.inline(F.array(*items)))


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with at least one null cell: count and r2 percentage of rows."""
    nc = null_counts(df).filter(F.col("null_count") > 0)
    return nc.select("column_name", "null_count", r2(F.lit(100.0) * F.col("null_count") / F.col("rows")).alias("null_pct"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """rows, distinct rows over all columns (nulls equal) and their difference."""
    g = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    a = g.agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return a.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per numeric column: r3 mean, median, sample std, min, max, sample skewness (G1), null count."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    clean = {c: F.when(~null_cell(c, fields[c]), col(c).cast("double")) for c in cols}
    aggs = []
    for i, c in enumerate(cols):
        x = clean[c]
        aggs += [
            F.avg(x).alias(f"_mean{i}"), F.stddev_samp(x).alias(f"_std{i}"), F.stddev_pop(x).alias(f"_sdp{i}"),
            F.min(x).alias(f"_min{i}"), F.max(x).alias(f"_max{i}"), F.skewness(x).alias(f"_sk{i}"),
            F.count(x).alias(f"_cnt{i}"), F.count(F.when(x.isNull(), True)).alias(f"_nul{i}"),
        ]
    wide = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"_mean{i}").alias("mean"), F.col(f"_std{i}").alias("std"),
            F.col(f"_sdp{i}").alias("sdp"), F.col(f"_min{i}").alias("min"), F.col(f"_max{i}").alias("max"),
            F.col(f"_sk{i}").alias("sk"), F.col(f"_cnt{i}").alias("cnt"), F.col(f"_nul{i}").alias("null_count"),
        )
        for i, c in enumerate(cols)
    ]
    long = wide.select(F.inline(F.array(*items)))
    # Medians from one long (column, value) table, ranked exactly without a single-task buffer.
    vals = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), clean[c].alias("v")) for c in cols])).alias("_kv"))
    vals = vals.select("_kv.column_name", "_kv.v")
    med = exact_quantiles(vals, ["column_name"], "v", [0.5], ["median"]).select("column_name", "median")
    n = F.col("cnt").cast("double")
    g1 = F.when(n < 3, F.lit(None).cast("double")).when(F.col("sdp") == 0, F.lit(0.0)).otherwise(
        F.sqrt(n * (n - 1)) / (n - 2) * F.col("sk")
    )
    return rounded_numeric(long.join(med, "column_name", "left").withColumn("skew", g1))


def rounded_numeric(stats: DataFrame) -> DataFrame:
    """The numeric profile from unrounded figures per column."""
    return stats.select(
        "column_name", r3("mean").alias("mean"), r3("median").alias("median"),
        r3(F.when(F.col("cnt") >= 2, F.col("std"))).alias("std"), r3("min").alias("min"), r3("max").alias("max"),
        r3("skew").alias("skew"), F.col("null_count").cast("bigint"),
    )


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Long counts (column_name, value, rows) of string-cast values, nulls included as value null."""
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns]))
    return df.select(kv.alias("_kv")).select("_kv.column_name", "_kv.value").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def categorical_profile(df: DataFrame, columns: Sequence[str] | None = None, top: int = 10) -> DataFrame:
    """Per string column: distinct and null counts and its `top` most frequent values with r2 share."""
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return frequent_values(frequency_table(df, cols), top)


def frequent_values(freq: DataFrame, top: int = 10) -> DataFrame:
    """The categorical profile from counts (column_name, value, rows), nulls included."""
    stats = freq.groupBy("column_name").agg(
        F.count(F.col("value")).alias("distinct"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("rows"))), F.lit(0)).alias("_nonnull"),
    )
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value"))
    topk = freq.filter(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    out = stats.join(topk, "column_name", "left")
    return out.select(
        "column_name", F.col("rank").cast("int"), "value", "rows",
        r2(F.lit(100.0) * F.col("rows") / F.col("_nonnull")).alias("pct"),
        F.col("distinct").cast("bigint"), F.col("nulls").cast("bigint"),
    )


def protected_candidates(columns: Sequence[str], keywords: Sequence[str] = PROTECTED_KEYWORDS) -> list[tuple[str, str]]:
    """(column, first matching keyword) for column names containing a protected keyword."""
    out = []
    for c in columns:
        low = c.lower()
        hit = next((k for k in keywords if k in low), None)
        if hit:
            out.append((c, hit))
    return out


def protected_attributes(df: DataFrame, keywords: Sequence[str] = PROTECTED_KEYWORDS) -> DataFrame:
    """Columns named like protected attributes, with distinct count, top value and share,
    imbalance (top share > 70%) and the five smallest values."""
    candidates = protected_candidates(df.columns, keywords)
    counts = [df.groupBy(col(c).alias("_v")).agg(F.count(F.lit(1)).alias("_c")) for c, _ in candidates]
    return protected_summary(_spark(df), candidates, counts)


def protected_summary(spark: SparkSession, candidates: Sequence[tuple[str, str]], counts: Sequence[DataFrame]) -> DataFrame:
    """The protected attributes' report from (column, keyword) pairs and each column's counts (_v, _c)."""
    parts = []
    for ordinal, ((c, kw), vc) in enumerate(zip(candidates, counts, strict=True)):
        vc = vc.filter(F.col("_v").isNotNull())
        stats = vc.agg(
            F.count(F.lit(1)).alias("distinct"),
            F.sum("_c").alias("_nn"),
            F.min_by(F.col("_v").cast("string"), F.struct(-F.col("_c"), F.col("_v"))).alias("top_value"),
            F.max("_c").alias("_top"),
        )
        smallest = vc.withColumn("_r", F.row_number().over(Window.orderBy("_v"))).filter(F.col("_r") <= 5).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("_r", F.col("_v").cast("string").alias("s")))), lambda x: x["s"]).alias("samples")
        )
        part = stats.crossJoin(smallest).select(
            F.lit(ordinal).alias("_ord"), F.lit(c).alias("column_name"), F.lit(kw).alias("keyword"),
            F.col("distinct").cast("bigint"), "top_value",
            r2(F.lit(100.0) * F.col("_top") / F.col("_nn")).alias("top_pct"), "samples",
        )
        parts.append(part)
    if not parts:
        return spark.createDataFrame([], "column_name string, keyword string, distinct bigint, top_value string, top_pct double, imbalanced boolean, samples array<string>")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("imbalanced", F.coalesce(F.col("top_pct") > F.lit(IMBALANCE_PCT), F.lit(False))).select(
        "column_name", "keyword", "distinct", "top_value", "top_pct", "imbalanced", "samples"
    )


def binary_columns(df: DataFrame) -> DataFrame:
    """(ordinal, column_name, binary): exactly two distinct non-null values, in two cheap passes:
    min and max per column, then a count of values equal to neither."""
    fields = df.schema.fields
    mm = df.agg(*[F.min(col(f.name)).alias(f"_mn{i}") for i, f in enumerate(fields)], *[F.max(col(f.name)).alias(f"_mx{i}") for i, f in enumerate(fields)])
    x = df.crossJoin(F.broadcast(mm))
    others = x.agg(*[
        F.count(F.when(col(f.name).isNotNull() & (col(f.name) != F.col(f"_mn{i}")) & (col(f.name) != F.col(f"_mx{i}")), True)).alias(f"_o{i}")
        for i, f in enumerate(fields)
    ])
    both = others.crossJoin(mm)
    items = [
        F.struct(
            F.lit(i).alias("ordinal"), F.lit(f.name).alias("column_name"),
            ((F.col(f"_mn{i}") != F.col(f"_mx{i}")) & (F.col(f"_o{i}") == 0)).alias("binary"),
        )
        for i, f in enumerate(fields)
    ]
    return both.select(F.inline(F.array(*items))).withColumn("binary", F.coalesce(F.col("binary"), F.lit(False)))


def target_candidates(df: DataFrame, keywords: Sequence[str] = TARGET_KEYWORDS) -> DataFrame:
    """Columns scored as likely outcomes: +3 name keyword, +2 exactly two values, +1 last column."""
    return ranked_targets(binary_columns(df), df.columns, keywords)


def ranked_targets(b: DataFrame, columns: Sequence[str], keywords: Sequence[str] = TARGET_KEYWORDS) -> DataFrame:
    """The likely outcomes from (ordinal, column_name, binary) of all columns."""
    ncols = len(columns)
    name_hits = [(i, any(k in c.lower() for k in keywords)) for i, c in enumerate(columns)]
    hits = _spark(b).createDataFrame(name_hits, "ordinal int, name_match boolean")
    x = b.join(hits, "ordinal").withColumn("is_last", F.col("ordinal") == ncols - 1)
    score = (
        F.when(F.col("name_match"), F.lit(3)).otherwise(F.lit(0))
        + F.when(F.col("binary"), F.lit(2)).otherwise(F.lit(0))
        + F.when(F.col("is_last"), F.lit(1)).otherwise(F.lit(0))
    )
    x = x.withColumn("score", score.cast("int")).filter(F.col("score") > 0)
    w = Window.orderBy(F.col("score").desc(), F.col("ordinal"))
    return x.withColumn("rank", F.row_number().over(w)).select("column_name", "score", "name_match", "binary", "is_last", "rank", "ordinal")


def quality_from_parts(nulls: DataFrame, dups: DataFrame, protected: DataFrame, ncols: int) -> DataFrame:
    """The 0-100 quality score from the null, duplicate and protected-attribute parts."""
    n = nulls.groupBy("rows").agg(F.sum("null_count").alias("_null_cells"))
    imb = protected.agg(F.count(F.when(F.col("imbalanced"), True)).cast("int").alias("imbalanced"))
    x = n.crossJoin(dups.select("duplicate_rows")).crossJoin(imb)
    rows = F.col("rows").cast("double")
    miss = F.coalesce(F.try_divide(F.lit(100.0) * F.col("_null_cells"), rows * F.lit(float(ncols))), F.lit(0.0))
    dup = F.coalesce(F.try_divide(F.lit(100.0) * F.col("duplicate_rows"), rows), F.lit(0.0))
    d1 = F.least(F.lit(2.0) * miss, F.lit(30.0))
    d2 = F.least(F.lit(2.0) * dup, F.lit(20.0))
    d3 = F.least(F.lit(10.0) * F.col("imbalanced"), F.lit(20.0))
    score = F.greatest(round_int(F.lit(100.0) - d1 - d2 - d3), F.lit(0))
    issues = (F.when(d1 > 0, 1).otherwise(0) + F.when(d2 > 0, 1).otherwise(0) + F.when(d3 > 0, 1).otherwise(0)).cast("int")
    return x.select(
        score.alias("score"),
        F.when(score >= 80, F.lit("GOOD")).when(score >= 60, F.lit("FAIR")).otherwise(F.lit("POOR")).alias("grade"),
        r2(miss).alias("missing_pct"), r2(dup).alias("duplicate_pct"), "imbalanced", issues.alias("issues"),
        F.col("_null_cells").alias("null_cells"),
    )


def quality_score(df: DataFrame, keywords: Sequence[str] = PROTECTED_KEYWORDS) -> DataFrame:
    """Data quality 0-100 from missing cells, duplicate rows and imbalanced protected attributes."""
    q = quality_from_parts(null_counts(df), duplicate_rows(df), protected_attributes(df, keywords), len(df.columns))
    return q.drop("null_cells")


def group_distribution(df: DataFrame, value: str, group: str = "group_value") -> DataFrame:
    """Box-plot numbers per group: exact quartiles, 1.5 IQR fences, whiskers and outlier count."""
    q = exact_quantiles(df.filter(F.col(group).isNotNull()), [group], value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    # One row per group, written first: Spark then knows its size and broadcasts it while it is small.
    q = materialized(q, "quartiles")
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumn("_lo", F.col("q1") - F.lit(1.5) * iqr).withColumn("_hi", F.col("q3") + F.lit(1.5) * iqr)
    v = col(value).cast("double")
    x = df.filter(F.col(group).isNotNull() & v.isNotNull()).select(group, v.alias("_x")).join(fences.select(group, "_lo", "_hi"), group)
    inside = (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    w = x.groupBy(group).agg(
        F.min(F.when(inside, F.col("_x"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_x"))).alias("whisker_high"),
        F.count(F.when(~inside, True)).alias("outliers"),
    )
    return q.join(w, group).select(group, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def correlation_matrix(df: DataFrame, columns: Sequence[str], digits: int = 3) -> DataFrame:
    """r3 Pearson correlation of every ordered pair (diagonal included) on rows where both are
    non-null; null with under two such rows or a constant side. One aggregate for all pairs."""
    from fairspark.functions import guarded_corr, round_half_even

    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    aggs = [guarded_corr(a, b).alias(f"_r{k}") for k, (a, b) in enumerate(pairs)]
    aggs += [F.count(F.when(col(a).isNotNull() & col(b).isNotNull(), True)).alias(f"_c{k}") for k, (a, b) in enumerate(pairs)]
    wide = df.agg(*aggs)
    items = []
    for k, (a, b) in enumerate(pairs):
        r = F.when(F.col(f"_c{k}") >= 2, round_half_even(F.col(f"_r{k}"), digits))
        items.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        if a != b:
            items.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return wide.select(F.inline(F.array(*items)))


def approx_group_quantiles(df: DataFrame, value: str, group: str = "group_value", accuracy: int = 10000) -> DataFrame:
    """Approximate per-group quartiles (rank error about n/accuracy) with the exact count."""
    v = col(value).cast("double")
    d = df.filter(F.col(group).isNotNull() & v.isNotNull())
    q = d.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select(group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def approx_categorical_profile(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.02) -> DataFrame:
    """Per string column: exact null count and a HyperLogLog++ distinct estimate (relative sd `rsd`)."""
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(F.when(col(c).isNull(), True)).alias(f"_n{i}"), F.approx_count_distinct(col(c), rsd).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").alias("distinct_estimate")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*items)))


def quality_by(df: DataFrame, by: Sequence[str], protected: Sequence[str]) -> DataFrame:
    """The quality score per slice: missing cells, duplicate rows and imbalanced `protected`
    columns counted within each slice (one aggregate, one all-column grouping, value counts)."""
    fields = df.schema.fields
    ncols = len(fields)
    nulls = None
    for f in fields:
        c = F.when(null_cell(f.name, f.dataType), 1).otherwise(0)
        nulls = c if nulls is None else nulls + c
    base = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), F.sum(nulls).alias("_nulls"))
    dup_groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    dups = dup_groups.groupBy(*by).agg(F.sum(F.col("_c") - 1).alias("_dups"))
    imb_parts = []
    for c in protected:
        vc = df.filter(col(c).isNotNull()).groupBy(*by, col(c).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
        top = vc.groupBy(*by).agg((r2(F.lit(100.0) * F.max("_c") / F.sum("_c")) > F.lit(IMBALANCE_PCT)).cast("int").alias("_imb"))
        imb_parts.append(top)
    imb = imb_parts[0]
    for p in imb_parts[1:]:
        imb = imb.unionByName(p)
    imb = imb.groupBy(*by).agg(F.sum("_imb").alias("_imbalanced"))
    if by:
        x = base.join(dups, list(by), "left").join(imb, list(by), "left")
    else:
        x = base.crossJoin(dups).crossJoin(imb)
    rows = F.col("_rows").cast("double")
    miss = F.coalesce(F.try_divide(F.lit(100.0) * F.col("_nulls"), rows * F.lit(float(ncols))), F.lit(0.0))
    dup = F.coalesce(F.try_divide(F.lit(100.0) * F.coalesce(F.col("_dups"), F.lit(0)), rows), F.lit(0.0))
    nimb = F.coalesce(F.col("_imbalanced"), F.lit(0)).cast("int")
    score = F.greatest(
        round_int(F.lit(100.0) - F.least(F.lit(2.0) * miss, F.lit(30.0)) - F.least(F.lit(2.0) * dup, F.lit(20.0))
                  - F.least(F.lit(10.0) * nimb, F.lit(20.0))),
        F.lit(0),
    )
    return x.select(*by, score.alias("quality_score"), r2(miss).alias("missing_pct"), r2(dup).alias("duplicate_pct"), nimb.alias("imbalanced"))
