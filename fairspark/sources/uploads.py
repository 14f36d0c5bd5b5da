"""Parsing of uploaded delimited files stored one file per row (upload_id, file_name, content).

Every file is parsed on the executors with built-in string functions: its text is split into
records and those into cells. A cell in double quotes may hold separators, line breaks and doubled
quotes. Layout, header, width and status follow from the file's own row, without a shuffle; types
and profiles are plain aggregates over a long table (upload_id, row_no, ordinal, cell). So many
files are parsed in one job and no file passes through the driver.

Layouts, chosen by the first keyword found in the lower-cased file name:
    adult        comma, blanks after commas skipped, no header, the 15 census column names
    compas       comma, header
    german       single space, no header, columns col_0 .. col_20
    home_credit  ('home', 'credit' or 'loan') comma, header
    generic      anything else: comma, header
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The census layout's column names, in file order.
ADULT_COLUMNS = [
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "income",
]
GERMAN_COLUMNS = [f"col_{i}" for i in range(21)]

# Cell texts read as null (after trimming); '?' is an ordinary value.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None", "#N/A", "<NA>"]

# Preset default roles: (protected column, target column).
PRESET_ROLES = {
    "adult": ("sex", "income"),
    "compas": ("race", "two_year_recid"),
    "german": ("col_8", "col_20"),
    "home_credit": ("Gender", "Loan_Status"),
}

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def _cell_pattern(separator: str, blanks: str = "") -> str:
    """One cell: quoted, up to a separator or the record's end, or else plain text with any quotes."""
    return rf"(?:{blanks}{_QUOTED}{blanks}(?=[{separator}\n]|\z)|[^{separator}\n]*+)"


def _split_quoted(text: Column, separator: str, blanks: str = "") -> tuple[Column, Callable[[Column], Column]]:
    """The records of a text, and a function that splits a record into its cells."""
    cell = _cell_pattern(separator, blanks)
    # Each record follows a line break and each cell a separator, so that no match is empty.
    record = F.lit(rf"\n({cell}(?:{separator}{cell})*+)")
    records = F.regexp_extract_all(F.concat(F.lit("\n"), text), record, F.lit(1))
    return records, lambda r: F.regexp_extract_all(F.concat(F.lit(separator), r), F.lit(f"{separator}({cell})"), F.lit(1))


def layout_of(file_name: Column, fallback: str = "generic") -> Column:
    n = F.lower(file_name)
    return (
        F.when(n.contains("adult"), F.lit("adult"))
        .when(n.contains("compas"), F.lit("compas"))
        .when(n.contains("german"), F.lit("german"))
        .when(n.contains("home") | n.contains("credit") | n.contains("loan"), F.lit("home_credit"))
        .otherwise(F.lit(fallback))
    )


def _has_header(layout: Column) -> Column:
    return ~layout.isin("adult", "german")


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _cell_text(c: Column) -> Column:
    """A cell without outer blanks, and without the quotes around it."""
    t = _trimmed(c)
    inner = _trimmed(F.replace(t.substr(F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"')))
    return F.when(t.startswith('"') & t.rlike(rf"\A{_QUOTED}\z"), inner).otherwise(t)


def parse(uploads: DataFrame) -> DataFrame:
    """One row per upload with layout, header names, width, number of data rows, status ('empty',
    'unparsable' or 'ok') and `rows`, an array of (row_no, fields) of its data rows.

    A leading byte-order mark is dropped, CR LF counts as a line break, and blank lines are skipped.
    """
    text = F.replace(F.regexp_replace("content", "^\ufeff", ""), F.lit("\r\n"), F.lit("\n"))
    x = uploads.select("upload_id", "user_name", "file_name", layout_of(F.col("file_name")).alias("layout"), text.alias("_text"))
    german, quoted = F.col("layout") == "german", F.col("_text").contains('"')
    by_comma, comma_cells = _split_quoted(F.col("_text"), ",", "[ \\t]*+")
    by_space, space_cells = _split_quoted(F.col("_text"), " ")
    records = F.when(~quoted, F.split("_text", "\n")).when(german, by_space).otherwise(by_comma)

    def fields(record: Column) -> Column:
        plain = F.when(german, F.split(record, " ")).otherwise(F.split(record, ","))
        cells = F.when(~record.contains('"'), plain).when(german, space_cells(record)).otherwise(comma_cells(record))
        return F.transform(cells, _cell_text)

    numbered = F.transform(records, lambda r, i: F.struct(i.alias("row_no"), r.alias("record")))
    x = x.withColumn("_records", F.filter(numbered, lambda r: _trimmed(r["record"]) != ""))
    x = x.withColumn("_lines", F.transform("_records", lambda r: F.struct(r["row_no"], fields(r["record"]).alias("fields"))))
    header = _has_header(F.col("layout"))
    first = F.get("_lines", F.lit(0))["fields"]
    names = (
        F.when(F.col("layout") == "adult", F.array(*[F.lit(c) for c in ADULT_COLUMNS]))
        .when(german, F.array(*[F.lit(c) for c in GERMAN_COLUMNS]))
        .otherwise(first)
    )
    rows = F.when(header, F.filter("_lines", lambda _, i: i > 0)).otherwise(F.col("_lines"))
    x = x.select(
        "upload_id", "user_name", "file_name", "layout", names.alias("names"), F.size(first).alias("width"),
        F.coalesce(rows, F.array().cast("array<struct<row_no:int,fields:array<string>>>")).alias("rows"),
    )
    widest = F.array_max(F.transform("rows", lambda r: F.size(r["fields"])))
    status = (
        F.when(F.size("rows") == 0, F.lit("empty")).when(widest > F.col("width"), F.lit("unparsable")).otherwise(F.lit("ok"))
    )
    return x.withColumn("data_rows", F.size("rows").cast("bigint")).withColumn("status", status)


def files_and_cells(parsed_uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits the result of `parse`, best stored first, in two tables.

    files: one row per upload with everything but its rows.
    cells: (upload_id, row_no, ordinal, cell) for the data rows of 'ok' files; short rows are padded
           with nulls, and null tokens are null.
    """

    def cell(fields: Column, i: Column) -> Column:
        c = F.get(fields, i)
        return F.when(~c.isin(*NULL_TOKENS), c)

    rows = parsed_uploads.filter(F.col("status") == "ok").select("upload_id", "width", F.inline("rows"))
    padded = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: cell(F.col("fields"), i))
    return parsed_uploads.drop("rows"), rows.select("upload_id", "row_no", F.posexplode(padded).alias("ordinal", "cell"))


def parsed(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables of `files_and_cells` straight from the uploads."""
    return files_and_cells(parse(uploads))


_BIGINT_RE = r"^[+-]?[0-9]+$"
_DOUBLE_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_BOOLS = ["True", "False", "TRUE", "FALSE", "true", "false"]


def column_types(files: DataFrame, cells: DataFrame) -> DataFrame:
    """(upload_id, ordinal, column_name, non_null, inferred_type) for every parsed column."""
    c = F.col("cell")
    nn = c.isNotNull()
    is_big = c.rlike(_BIGINT_RE) & c.try_cast("bigint").isNotNull()
    agg = cells.groupBy("upload_id", "ordinal").agg(
        F.count(c).alias("non_null"),
        F.coalesce(F.bool_and(F.when(nn, is_big)), F.lit(True)).alias("_big"),
        F.coalesce(F.bool_and(F.when(nn, c.rlike(_DOUBLE_RE))), F.lit(True)).alias("_dbl"),
        F.coalesce(F.bool_and(F.when(nn, c.isin(*_BOOLS))), F.lit(True)).alias("_bool"),
    )
    t = (
        F.when(F.col("non_null") == 0, F.lit("double"))
        .when(F.col("_big"), F.lit("bigint"))
        .when(F.col("_dbl"), F.lit("double"))
        .when(F.col("_bool"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    x = agg.join(files.select("upload_id", "names"), "upload_id")
    return x.select("upload_id", F.col("ordinal").cast("int"), F.get(F.col("names"), F.col("ordinal")).alias("column_name"), "non_null", t.alias("inferred_type"))


def value_counts(types: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows per distinct value of each column, compared as typed, so that 1 and 1.0 are one value of a
    double column: (upload_id, ordinal, inferred_type, whole, number, text, rows).

    `number` is the value of numeric and boolean columns, `whole` the exact one of bigint columns and
    `text` that of string columns; all three are null for null cells.
    """
    kind, c = F.col("inferred_type"), F.col("cell")
    typed = cells.join(types.select("upload_id", "ordinal", "inferred_type"), ["upload_id", "ordinal"]).select(
        "upload_id", "ordinal", "inferred_type",
        F.when(kind == "bigint", c.try_cast("bigint")).alias("whole"),
        F.when(kind == "boolean", (F.lower(c) == "true").cast("double")).when(kind != "string", c.try_cast("double")).alias("number"),
        F.when(kind == "string", c).alias("text"),
    )
    return typed.groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("rows"))


def preset_roles(files: DataFrame) -> DataFrame:
    """Per upload: preset layout ('unknown' without a keyword), default roles and whether both
    role columns are among the parsed header names of an 'ok' file."""
    layout = layout_of(F.col("file_name"), "unknown")
    prot = F.lit(None).cast("string")
    targ = F.lit(None).cast("string")
    for name, (p, t) in PRESET_ROLES.items():
        prot = F.when(layout == name, F.lit(p)).otherwise(prot)
        targ = F.when(layout == name, F.lit(t)).otherwise(targ)
    present = (
        (F.col("status") == "ok") & prot.isNotNull()
        & F.coalesce(F.array_contains(F.col("names"), prot), F.lit(False))
        & F.coalesce(F.array_contains(F.col("names"), targ), F.lit(False))
    )
    return files.select(
        "upload_id", layout.alias("layout"), prot.alias("protected_column"), targ.alias("target_column"),
        F.coalesce(present, F.lit(False)).alias("roles_present"),
    )
