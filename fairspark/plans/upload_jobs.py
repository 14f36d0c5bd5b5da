"""Jobs over uploaded files: parse every file by its layout, type and profile its columns,
check its preset roles, scan it for bias, and record one audit per file in the history."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairspark.functions import r2, r3
from fairspark.operators import fairness as fx
from fairspark.operators import history as hx
from fairspark.operators.profile import IMBALANCE_PCT, PROTECTED_KEYWORDS, TARGET_KEYWORDS
from fairspark.sources import uploads as ux
from fairspark.sources.tables import read_table
from fairspark.sources.workspace import materialized, read_parquet_or_none, scratch_tables, table_dir


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    files, cells = ux.parsed(_uploads(spark, data_dir))
    return ux.column_types(files, cells)


def preset_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    files, _ = ux.parsed(_uploads(spark, data_dir))
    return ux.preset_roles(files)


def upload_profiles(files: DataFrame, cells: DataFrame, columns: DataFrame | None = None) -> DataFrame:
    """Per upload: rows, columns, missing cells, duplicate rows and the 0-100 quality score
    (imbalance counted over columns whose names look protected).
    `columns` (from column_profiles over the same files) may be passed when already stored."""
    columns = columns if columns is not None else column_profiles(files, cells)
    per_column = columns.groupBy("upload_id").agg(
        F.sum("missing").alias("missing_cells"),
        F.count(F.when(F.col("keyword").isNotNull() & (F.col("top_pct") > IMBALANCE_PCT), True)).alias("imbalanced"),
    )
    rowsets = cells.groupBy("upload_id", "row_no").agg(F.sort_array(F.collect_list(F.struct("ordinal", "cell"))).alias("_row"))
    dups = rowsets.groupBy("upload_id", "_row").agg(F.count(F.lit(1)).alias("_c")).groupBy("upload_id").agg(
        F.sum(F.col("_c") - 1).alias("duplicate_rows")
    )
    ok = F.col("status") == "ok"
    x = files.join(per_column, "upload_id", "left").join(dups, "upload_id", "left")
    rows = F.when(ok, F.col("data_rows")).otherwise(F.lit(0)).cast("bigint")
    cols = F.when(ok, F.col("width")).otherwise(F.lit(0)).cast("bigint")
    mc = F.coalesce(F.col("missing_cells"), F.lit(0)).cast("bigint")
    dr = F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint")
    miss_pct = F.coalesce(F.try_divide(F.lit(100.0) * mc, (rows * cols).cast("double")), F.lit(0.0))
    dup_pct = F.coalesce(F.try_divide(F.lit(100.0) * dr, rows.cast("double")), F.lit(0.0))
    nimb = F.coalesce(F.col("imbalanced"), F.lit(0))
    score = F.greatest(
        F.rint(F.lit(100.0) - F.least(2 * miss_pct, F.lit(30.0)) - F.least(2 * dup_pct, F.lit(20.0)) - F.least(10.0 * nimb, F.lit(20.0))),
        F.lit(0.0),
    )
    return x.select(
        "upload_id", "user_name", "file_name", "layout", "status", rows.alias("rows"), cols.alias("columns"),
        mc.alias("missing_cells"), dr.alias("duplicate_rows"), F.when(ok, score).alias("quality_score"),
    )


def _first_keyword(name: Column, keywords: Sequence[str]) -> Column:
    """The first keyword that a column name contains."""
    return F.coalesce(*[F.when(F.lower(name).contains(k), F.lit(k)) for k in keywords])


def column_profiles(files: DataFrame, cells: DataFrame, top: int = 10) -> DataFrame:
    """One row per column of every parsed file: type, missing cells, distinct values, statistics of
    numeric and boolean columns, the `top` most frequent values of string columns, and how much the
    column looks like a protected attribute or an outcome.

    Everything comes from one table of typed value counts. A column's counts are no larger than its
    file, which is one row of the uploads, so medians and rankings fit a task.
    """
    key = ["upload_id", "ordinal"]
    types = ux.column_types(files, cells)
    counts = ux.value_counts(types, cells)
    v, c = F.col("number"), F.col("rows")
    filled = v.isNotNull() | F.col("text").isNotNull()
    n = F.coalesce(F.sum(F.when(filled, c)), F.lit(0))
    x = counts.groupBy(*key).agg(
        n.alias("_n"), (F.sum(c) - n).alias("missing"), F.count(F.when(filled, True)).alias("distinct"),
        F.max(F.when(filled, c)).alias("_top"), F.min(v).alias("min"), F.max(v).alias("max"),
        (F.sum(v * c) / F.sum(F.when(v.isNotNull(), c))).alias("mean"), F.percentile(v, F.lit(0.5), c).alias("median"),
    )
    # Moments around the mean, which must be known first.
    d = v - F.col("mean")
    moments = counts.filter(v.isNotNull()).join(x.select(*key, "mean"), key).groupBy(*key).agg(
        F.sum(c * d * d).alias("_m2"), F.sum(c * d * d * d).alias("_m3")
    )
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(c.desc(), "text"))
    frequent = counts.filter(F.col("text").isNotNull()).withColumn("_rank", rank).filter(F.col("_rank") <= top)
    frequent = frequent.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("_rank", "text", "rows"))).alias("_values"))
    x = types.join(x, key).join(moments, key, "left").join(frequent, key, "left")
    x = x.join(files.select("upload_id", "width", "data_rows"), "upload_id")
    size, m2 = F.col("_n").cast("double"), F.col("_m2")
    constant = F.col("min") == F.col("max")
    skew = F.when(size < 3, None).when(constant, 0.0).otherwise(
        F.sqrt(size * (size - 1)) / (size - 2) * F.col("_m3") / size / F.pow(m2 / size, F.lit(1.5))
    )
    name = F.col("column_name")
    looks = (
        F.when(_first_keyword(name, TARGET_KEYWORDS).isNotNull(), 3).otherwise(0)
        + F.when(F.col("distinct") == 2, 2).otherwise(0)
        + F.when(F.col("ordinal") == F.col("width") - 1, 1).otherwise(0)
    )
    return x.select(
        *key, "column_name", "inferred_type", "missing", r2(F.lit(100.0) * F.col("missing") / F.col("data_rows")).alias("missing_pct"),
        "distinct", r3("mean").alias("mean"), r3("median").alias("median"),
        r3(F.when(size >= 2, F.when(constant, 0.0).otherwise(F.sqrt(m2 / (size - 1))))).alias("std"),
        r3("min").alias("min"), r3("max").alias("max"), r3(skew).alias("skew"),
        F.transform("_values", lambda e: F.struct(e["text"].alias("value"), e["rows"].alias("rows"))).alias("top_values"),
        _first_keyword(name, PROTECTED_KEYWORDS).alias("keyword"), looks.cast("int").alias("target_score"),
        r2(F.lit(100.0) * F.col("_top") / F.col("_n")).alias("top_pct"),
    )


def profile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full column profile of every uploaded file that parses."""
    with scratch_tables(spark) as keep:
        files, cells = ux.files_and_cells(keep(ux.parse(_uploads(spark, data_dir)), "parsed"))
        return materialized(column_profiles(files, cells).drop("top_pct"), "column-profiles")


def labelled_rows(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows of the uploads whose preset roles are present: upload_id, group_value and the label y from
    the target column, by the first-matching rule over that file's typed values."""
    roles = ux.preset_roles(files).filter("roles_present")
    types = ux.column_types(files, cells)
    r = roles.join(files.select("upload_id", "names", "data_rows"), "upload_id")
    r = r.withColumn("_p", F.array_position("names", F.col("protected_column")) - 1).withColumn(
        "_t", F.array_position("names", F.col("target_column")) - 1
    )
    r = r.join(types.select("upload_id", F.col("ordinal").alias("_t"), F.col("inferred_type").alias("_ttype")), ["upload_id", "_t"], "left")
    x = cells.join(r.select("upload_id", "_p", "_t", "_ttype"), "upload_id")
    rows = x.groupBy("upload_id", "row_no", "_ttype").agg(
        F.max(F.when(F.col("ordinal") == F.col("_p"), F.col("cell"))).alias("group_value"),
        F.max(F.when(F.col("ordinal") == F.col("_t"), F.col("cell"))).alias("_raw"),
    )
    numeric = F.col("_ttype").isin("bigint", "double")
    v_num = F.col("_raw").try_cast("double")
    t = F.lower(F.regexp_replace(F.col("_raw"), r"(?U)^\s+|\s+$", ""))
    # Equal numbers may be written in several ways, such as 1 and 1.0.
    value = [F.when(numeric, v_num).alias("_number"), F.when(~numeric, F.col("_raw")).alias("_text")]
    vc = rows.filter(F.col("_raw").isNotNull()).groupBy("upload_id", "_ttype", *value).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_raw").alias("_raw")
    )
    # Mode: most frequent value, ties to the smallest in the column's own order.
    order_key = F.struct(-F.col("_c"), F.when(numeric, v_num), F.col("_raw"))
    rule = vc.groupBy("upload_id").agg(
        F.bool_and(numeric & v_num.isin(0.0, 1.0)).alias("_r1"),
        F.bool_and(t.isin("yes", "no")).alias("_r2"),
        F.bool_and(t.isin("y", "n")).alias("_r3"),
        F.bool_or(F.lower(F.col("_raw")).contains(">50k")).alias("_r4"),
        F.bool_and(numeric & v_num.isin(1.0, 2.0)).alias("_r5"),
        F.min_by(F.col("_raw"), order_key).alias("_mode"),
    )
    rule = rule.select(
        "upload_id", "_mode",
        F.when(F.col("_r1"), 1).when(F.col("_r2"), 2).when(F.col("_r3"), 3).when(F.col("_r4"), 4).when(F.col("_r5"), 5).otherwise(6).alias("_rule"),
    )
    lab = rows.join(rule, "upload_id", "left")
    # Typed comparison: numeric targets compare as doubles, others as text.
    rl = F.col("_rule")
    is_mode = F.when(numeric, v_num == F.col("_mode").try_cast("double")).otherwise(F.col("_raw") == F.col("_mode"))
    y = (
        F.when(rl == 1, v_num.cast("int"))
        .when(rl == 2, F.when(t == "yes", 1).when(t == "no", 0))
        .when(rl == 3, F.when(t == "y", 1).when(t == "n", 0))
        .when(rl == 4, F.when(F.lower(F.col("_raw")).contains(">50k"), 1).otherwise(0))
        .when(rl == 5, F.when(v_num == 1.0, 1).when(v_num == 2.0, 0))
        .otherwise(F.when(is_mode, 1).otherwise(0))
    )
    return lab.select("upload_id", "group_value", y.cast("int").alias("y"))


def bias_scan(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per upload with its preset roles present: the bias detection on the file's rows."""
    lab = labelled_rows(files, cells)
    r = ux.preset_roles(files).filter("roles_present").join(files.select("upload_id", "data_rows"), "upload_id")
    summary = fx.disparity_columns(fx.rate_summary(fx.with_rates(fx.group_counts(lab, ["upload_id"])), ["upload_id"]))
    out = r.select("upload_id", "layout", F.col("data_rows").alias("rows")).join(summary, "upload_id", "left")
    return out.select(
        "upload_id", "layout", "rows", F.coalesce(F.col("groups"), F.lit(0)).alias("groups"), "disparate_impact",
        "demographic_parity", "statistical_parity", "severity",
        F.coalesce(F.col("verdict"), F.lit("INSUFFICIENT_GROUPS")).alias("verdict"),
    )


def upload_bias_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    files, cells = ux.parsed(_uploads(spark, data_dir))
    return bias_scan(files, cells)


def fairness_scores(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per upload with at least one rated group: the four label metrics and the 0-100 share of them
    that pass. A single group is compared with itself."""
    m = fx.label_metrics(labelled_rows(files, cells), ["upload_id"]).filter("groups >= 1")
    names = ["disparate_impact", "demographic_parity", "statistical_parity", "theil_index"]
    passed = sum(F.coalesce(fx.metric_passed(n, F.col(n)).cast("int"), F.lit(0)) for n in names)
    return m.select("upload_id", *names, F.rint(F.lit(100.0) * passed / F.lit(len(names))).alias("fairness_score"))


def upload_audits(files: DataFrame, cells: DataFrame, columns: DataFrame) -> DataFrame:
    """One audit per upload: its profile and roles, scores, verdict, and `column_profiles`, an array as
    long as the file is wide.

    A file that cannot be parsed has no scores; one that lacks its role columns or any labelled row in a
    group has no fairness score and verdict. Neither counts as passing.
    """
    roles = ux.preset_roles(files).select("upload_id", "protected_column", "target_column", "roles_present")
    described = columns.drop("top_pct").withColumnsRenamed({"column_name": "name", "inferred_type": "type"})
    # Ordinals differ within a file, so the arrays are in the order of its columns.
    profiles = described.groupBy("upload_id").agg(
        F.array_sort(F.collect_list(F.struct(*described.columns[1:]))).alias("column_profiles")
    )
    x = upload_profiles(files, cells, columns).join(roles, "upload_id").join(profiles, "upload_id", "left")
    x = x.join(fairness_scores(files, cells), "upload_id", "left")
    score = F.col("fairness_score")
    return x.withColumn("verdict", F.when(score.isNotNull(), hx.verdict_of_score(score))).withColumn(
        "confidence_score", F.when(F.col("status") == "ok", hx.confidence_of_rows(F.col("rows")))
    )


def audit_records(audits: DataFrame) -> DataFrame:
    """The audits as records of the audit history. Record ids derive from upload ids."""
    metrics = F.struct(
        "fairness_score", F.col("quality_score").cast("double").alias("quality_score"), "confidence_score", "verdict",
        "disparate_impact", F.col("statistical_parity").alias("statistical_parity_gap"), "theil_index",
    )
    profile = F.struct("status", "layout", "roles_present", "columns", "missing_cells", "duplicate_rows", "column_profiles")
    return audits.select(
        F.sha2(F.concat(F.lit("upload|"), F.col("upload_id").cast("string")), 256).alias("result_id"),
        "user_name", "file_name", F.lit(None).cast("string").alias("slice"), "target_column", "protected_column",
        "rows", metrics.alias("metrics"),
        F.lit(None).cast("array<struct<group_value:string,rate:double>>").alias("group_rates"),
        F.to_json(profile).alias("profile_json"),
        F.current_timestamp().alias("created_at"),
    )


def _audited(spark: SparkSession, data_dir: str, history: str | None) -> DataFrame:
    """Audits every upload and appends the records that the upload history lacks, so reruns add nothing."""
    with scratch_tables(spark) as keep:
        files, cells = ux.files_and_cells(keep(ux.parse(_uploads(spark, data_dir)), "parsed"))
        columns = keep(column_profiles(files, cells), "columns")
        audits = materialized(upload_audits(files, cells, columns), "upload-audits")
    path = history or table_dir(spark, "upload_history", hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    records = audit_records(audits)
    existing = read_parquet_or_none(spark, path)
    if existing is not None:
        records = records.join(existing.select("result_id"), "result_id", "left_anti")
    records.write.mode("append").partitionBy("user_name").parquet(path)
    return audits


def analyze_upload(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Parse, validate, profile and audit every upload, and add one record for each to the upload
    history (partitioned by user). Returns the profile of each upload."""
    return _audited(spark, data_dir, history).select(
        "upload_id", "layout", "status", "rows", "columns", "missing_cells", "duplicate_rows"
    )


def audit_uploads(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Audit every upload as `analyze_upload` does, and return its scores and verdict."""
    return _audited(spark, data_dir, history).select(
        "upload_id", "status", "protected_column", "target_column", "roles_present", "rows",
        F.col("fairness_score").cast("int").alias("fairness_score"), "verdict", "disparate_impact",
        F.col("statistical_parity").alias("statistical_parity_gap"), "theil_index",
        F.col("quality_score").cast("int").alias("quality_score"), "confidence_score",
    )
