"""The full profile of a table from one pass over its rows.

The pass counts how often each column holds each value, and how often each whole row occurs. These
counts are stored, and every part of the profile is worked out from them: a value that fills a third of
a column is one row there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fairspark.functions import col, r2
from fairspark.operators import profile as px
from fairspark.operators.quantiles import counted_quantiles
from fairspark.sources.workspace import scratch_tables, written

#: In place of a column's position, marks the counts of whole rows.
WHOLE_ROW = -1


def cell_text(field: T.StructField) -> Column:
    """A cell as text that tells apart exactly the values that Spark's grouping tells apart."""
    x = col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        x = x + F.lit(0.0)  # makes -0.0 equal to 0.0
    elif isinstance(field.dataType, T.TimestampType):
        x = F.unix_micros(x)  # local times repeat when clocks go back
    elif isinstance(field.dataType, T.BinaryType):
        x = F.hex(x)
    return x.cast("string")


def _from_text(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.TimestampType):
        return F.timestamp_micros(value.cast("bigint"))
    return F.unhex(value) if isinstance(kind, T.BinaryType) else value.cast(kind)


def count_values(df: DataFrame) -> DataFrame:
    """(ordinal, value, rows): how many rows hold each value, null included, in each column.

    Whole rows are counted by a digest of all their cells, as ordinal WHOLE_ROW.
    """
    cells = [cell_text(f) for f in df.schema.fields]
    rows = F.md5(F.to_json(F.array(*cells)))
    pairs = [(WHOLE_ROW, rows), *enumerate(cells)]
    long = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("ordinal"), x.alias("value")) for i, x in pairs])))
    return long.groupBy("ordinal", "value").agg(F.count(F.lit(1)).alias("rows"))


def _numeric(counts: DataFrame, columns: DataFrame) -> DataFrame:
    """The numeric profile; `counts` holds numeric columns only."""
    vc = counts.select("ordinal", F.col("value").try_cast("double").alias("_v"), F.col("rows").alias("_c"))
    vc = vc.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    sums = vc.groupBy("ordinal").agg(
        F.sum("_c").alias("cnt"), (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min("_v").alias("min"), F.max("_v").alias("max"),
    )
    # One row for each column: small enough to send to all counts.
    off = vc.join(F.broadcast(sums.select("ordinal", "mean")), "ordinal").withColumn("d", F.col("_v") - F.col("mean"))
    moments = off.groupBy("ordinal").agg(
        F.sum(F.col("_c") * F.col("d") ** 2).alias("m2"), F.sum(F.col("_c") * F.col("d") ** 3).alias("m3")
    )
    n = F.col("cnt").cast("double")
    skew = F.sqrt(n * (n - 1)) / (n - 2) * F.try_divide(F.col("m3") / n, F.pow(F.col("m2") / n, F.lit(1.5)))
    stats = (
        columns.join(sums, "ordinal", "left")
        .join(moments, "ordinal", "left")
        .join(counted_quantiles(vc, ["ordinal"], [0.5], ["median"]).drop("n"), "ordinal", "left")
        .withColumn("std", F.sqrt(F.try_divide(F.col("m2"), n - 1)))
        .withColumn("skew", F.when(n >= 3, F.when(F.col("min") == F.col("max"), 0.0).otherwise(skew)))
    )
    return px.rounded_numeric(stats)


def _summary(parts: dict[str, DataFrame], null_cells: Column, fields: list[T.StructField]) -> DataFrame:
    protected = next((c for c, _ in px.protected_candidates([f.name for f in fields])), None)
    target = parts["target_candidates"].where("rank = 1").select(F.col("column_name").alias("suggested_target"))
    n_protected = parts["protected_attributes"].agg(F.count(F.lit(1)).cast("int").alias("protected_columns"))
    one_row = parts["quality"].crossJoin(parts["duplicates"]).crossJoin(n_protected).join(target, how="left")
    return one_row.select(
        "rows", F.lit(len(fields)).alias("columns"), "duplicate_rows", null_cells.cast("bigint").alias("null_cells"),
        F.lit(sum(px.is_numeric(f.dataType) for f in fields)).alias("numeric_columns"),
        F.lit(sum(isinstance(f.dataType, T.StringType) for f in fields)).alias("string_columns"),
        "protected_columns", "suggested_target", F.lit(protected).cast("string").alias("suggested_protected"),
        F.col("score").alias("quality_score"), "grade",
    )


def store_profile(df: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Profiles a table and stores each part as a table in `folder`, which must not hold a profile yet.

    The parts are overview, missing_values, duplicates, numeric, categorical, protected_attributes,
    target_candidates, quality and summary (one row); each equals the function of that name in
    `fairspark.operators.profile`. An empty table has a profile, too.
    """
    spark, fields = df.sparkSession, df.schema.fields
    floats = [i for i, f in enumerate(fields) if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    strings = [i for i, f in enumerate(fields) if isinstance(f.dataType, T.StringType)]
    numbers = [i for i, f in enumerate(fields) if px.is_numeric(f.dataType)]
    kinds = [f.dataType.simpleString() for f in fields]
    schema = "ordinal int, column_name string, data_type string, width int"
    names = spark.createDataFrame(
        [(i, f.name, k, px.FIXED_WIDTH.get(k, 8)) for i, (f, k) in enumerate(zip(fields, kinds, strict=True))], schema
    )
    value, rows, ordinal = F.col("value"), F.col("rows"), F.col("ordinal")
    parts: dict[str, DataFrame] = {}

    def store(name: str, part: DataFrame) -> None:
        parts[name] = written(part, f"{folder}/{name}")

    with scratch_tables(spark) as keep:
        counts = keep(count_values(df), "value-counts")
        whole = counts.where(ordinal == WHOLE_ROW).agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        store("duplicates", whole.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows")))
        per_column = counts.where(ordinal != WHOLE_ROW).groupBy("ordinal").agg(
            F.sum(F.when(value.isNull() | (ordinal.isin(floats) & (value == "NaN")), rows)).alias("null_count"),
            F.count("value").alias("distinct"),
            F.sum(F.when(value.isNotNull(), rows)).alias("filled"),
            F.sum(F.when(ordinal.isin(strings), F.octet_length("value") * rows)).alias("text_bytes"),
        )
        columns = names.join(per_column, "ordinal", "left").na.fill(0).crossJoin(parts["duplicates"].select("rows"))
        columns = keep(columns, "columns")
        size = F.when(ordinal.isin(strings), F.col("text_bytes")).otherwise(F.col("filled") * F.col("width"))
        total = columns.agg(r2(F.sum(size) / F.lit(1024.0 * 1024.0)).alias("logical_mb"), F.sum("null_count").alias("null_cells"))
        store("overview", columns.crossJoin(total).select(
            "ordinal", "column_name", "data_type", "rows", F.lit(len(fields)).alias("columns"), "logical_mb"
        ))
        share = r2(F.lit(100.0) * F.col("null_count") / rows)
        store("missing_values", columns.where("null_count > 0").select("column_name", "null_count", share.alias("null_pct")))
        store("numeric", _numeric(counts.where(ordinal.isin(numbers)), columns.where(ordinal.isin(numbers))))
        texts = counts.where(ordinal.isin(strings)).join(F.broadcast(names.select("ordinal", "column_name")), "ordinal")
        store("categorical", px.frequent_values(texts))
        store("target_candidates", px.ranked_targets(
            columns.select("ordinal", "column_name", (F.col("distinct") == 2).alias("binary")), df.columns
        ))
        candidates = px.protected_candidates(df.columns)
        places = [df.columns.index(c) for c, _ in candidates]
        few = keep(counts.where(ordinal.isin(places)), "protected")
        typed = [few.where(ordinal == i).select(_from_text(value, fields[i].dataType).alias("_v"), rows.alias("_c")) for i in places]
        store("protected_attributes", px.protected_summary(spark, candidates, typed))
        quality = px.quality_from_parts(columns, parts["duplicates"], parts["protected_attributes"], len(fields))
        quality = keep(quality, "quality")
        store("quality", quality.drop("null_cells"))
        null_cells = F.lit(quality.first().null_cells)
        store("summary", _summary(parts, null_cells, fields))
    return parts
