"""Turning raw columns into audit inputs: 0/1 outcome labels, trimmed text, integer codes,
and the request checks an audit runs before it starts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairspark.functions import col, trim_unicode

MISSING = "MISSING"
DEFAULT_CELL_CAP = 10_000_000


def _is_numeric(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.NumericType)


def label_rule(df: DataFrame, target: str) -> DataFrame:
    """One row: which of the six first-matching rules binarises `target`, and the mode for rule 6.

    Rules over the distinct non-null values: 1) all are the numbers 0 or 1; 2) trimmed,
    lower-cased all in {yes, no}; 3) all in {y, n}; 4) some lower-cased value contains '>50k';
    5) all are the numbers 1 or 2; 6) otherwise the most frequent value (ties: smallest) is 1.
    """
    numeric = _is_numeric(df, target)
    vc = df.groupBy(col(target).alias("_v")).agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_v").isNotNull())
    v = F.col("_v")
    t = F.lower(trim_unicode(v.cast("string")))
    if numeric:
        r1 = F.bool_and(v.isin(0, 1))
        r5 = F.bool_and(v.isin(1, 2))
    else:
        r1 = r5 = F.lit(False)
    params = vc.agg(
        F.coalesce(r1, F.lit(False)).alias("_r1"),
        F.coalesce(F.bool_and(t.isin("yes", "no")), F.lit(False)).alias("_r2"),
        F.coalesce(F.bool_and(t.isin("y", "n")), F.lit(False)).alias("_r3"),
        F.coalesce(F.bool_or(F.lower(v.cast("string")).contains(">50k")), F.lit(False)).alias("_r4"),
        F.coalesce(r5, F.lit(False)).alias("_r5"),
        F.min_by(v, F.struct(-F.col("_c"), v)).alias("_mode"),
    )
    rule = (
        F.when(F.col("_r1"), 1).when(F.col("_r2"), 2).when(F.col("_r3"), 3)
        .when(F.col("_r4"), 4).when(F.col("_r5"), 5).otherwise(6)
    )
    return params.select(rule.alias("rule"), F.col("_mode").alias("mode"))


def apply_rule(value: Column, rule: Column, mode: Column) -> Column:
    """The 0/1 label of `value` under a rule from `label_rule` (nulls per rule: kept or 0)."""
    t = F.lower(trim_unicode(value.cast("string")))
    return (
        F.when(rule == 1, value.cast("int"))
        .when(rule == 2, F.when(t == "yes", 1).when(t == "no", 0))
        .when(rule == 3, F.when(t == "y", 1).when(t == "n", 0))
        .when(rule == 4, F.when(F.lower(value.cast("string")).contains(">50k"), 1).otherwise(0))
        .when(rule == 5, F.when(value == 1, 1).when(value == 2, 0))
        .otherwise(F.when(value == mode, 1).otherwise(0))
        .cast("int")
    )


def binarize(df: DataFrame, target: str, out: str = "y") -> DataFrame:
    """Adds `out`, the 0/1 label of `target` by the first matching rule (one small aggregate
    picks the rule; it is attached to every row as a one-row broadcast)."""
    p = label_rule(df, target)
    x = df.crossJoin(F.broadcast(p))
    return x.withColumn(out, apply_rule(col(target), F.col("rule"), F.col("mode"))).drop("rule", "mode")


def binarize_summary(df: DataFrame, target: str, source: str) -> DataFrame:
    """One row per raw value (null included) with its row count, the rule and its label."""
    p = label_rule(df, target)
    vc = df.groupBy(col(target).alias("_v")).agg(F.count(F.lit(1)).alias("rows"))
    x = vc.crossJoin(F.broadcast(p))
    return x.select(
        F.lit(source).alias("source"),
        F.col("_v").cast("string").alias("raw_value"),
        "rows",
        F.col("rule").cast("int"),
        apply_rule(F.col("_v"), F.col("rule"), F.col("mode")).alias("y"),
    )


def trim_strings(df: DataFrame) -> DataFrame:
    """Every string cell stripped of leading and trailing Unicode white space; other columns unchanged."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            out.append(trim_unicode(f.name).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(*out)


def dense_codes(values: DataFrame, key: str | Sequence[str] = "column_name", value: str = "value", prefix_chars: int = 3) -> DataFrame:
    """0-based codes of distinct string `value`s per key column or columns, in code-point order.

    Values are first bucketed by their leading characters (an order-preserving key), so the
    ranking window runs per (key, prefix) and the prefix offsets come from a small cumulative
    table; no single task ranks a whole high-cardinality column.
    """
    keys = [key] if isinstance(key, str) else list(key)
    v = values.withColumn("_p", F.substring(F.col(value), 1, prefix_chars))
    per_p = v.groupBy(*keys, "_p").agg(F.count(F.lit(1)).alias("_pc"))
    wk = Window.partitionBy(*keys).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    per_p = per_p.withColumn("_start", F.coalesce(F.sum("_pc").over(wk), F.lit(0)))
    wr = Window.partitionBy(*keys, "_p").orderBy(value)
    ranked = v.withColumn("_r", F.row_number().over(wr)).join(per_p.select(*keys, "_p", "_start"), [*keys, "_p"])
    return ranked.withColumn("code", (F.col("_start") + F.col("_r") - 1).cast("int")).drop("_p", "_r", "_start")


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Code dictionary: per column and value (null read as 'MISSING'), its 0-based code in sorted
    order and the number of rows holding it."""
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.coalesce(col(c).cast("string"), F.lit(MISSING)).alias("value")) for c in columns]))
    freq = df.select(kv.alias("_kv")).select("_kv.column_name", "_kv.value").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return dense_codes(freq).select("column_name", "value", "code", "rows")


def encode_columns(df: DataFrame, columns: Sequence[str], dictionary: DataFrame | None = None, suffix: str = "") -> DataFrame:
    """Replace each listed string column by its integer code (null as 'MISSING'), via key joins
    against the code dictionary (which is distinct-value sized)."""
    d = dictionary if dictionary is not None else label_encode(df, columns)
    out = df
    for c in columns:
        dc = d.filter(F.col("column_name") == c).select(F.col("value").alias(f"_val_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.withColumn(f"_val_{c}", F.coalesce(col(c).cast("string"), F.lit(MISSING)))
        out = out.join(dc, f"_val_{c}", "left").drop(f"_val_{c}")
        out = out.withColumnRenamed(f"_code_{c}", c + suffix) if suffix else out.drop(c).withColumnRenamed(f"_code_{c}", c)
    return out


def validate_table(df: DataFrame, protected: str, target: str, cap: int = DEFAULT_CELL_CAP) -> DataFrame:
    """The request checks: not empty, both role columns exist (names trimmed), rows x columns <= cap."""
    names = {c.strip() for c in df.columns}
    ncols = len(df.columns)
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    checks = F.array(
        F.struct(F.lit("not_empty").alias("check"), (F.col("_rows") > 0).alias("passed"), F.col("_rows").alias("observed")),
        F.struct(F.lit("protected_column").alias("check"), F.lit(protected.strip() in names).alias("passed"), F.lit(None).cast("bigint").alias("observed")),
        F.struct(F.lit("target_column").alias("check"), F.lit(target.strip() in names).alias("passed"), F.lit(None).cast("bigint").alias("observed")),
        F.struct(F.lit("size").alias("check"), (F.col("_rows") * ncols <= F.lit(cap)).alias("passed"), (F.col("_rows") * ncols).cast("bigint").alias("observed")),
    )
    out = rows.select(F.inline(checks))
    return out.withColumn("ok", F.min(F.col("passed").cast("int")).over(Window.partitionBy()) == 1)
