"""Parsing of uploaded files by layout, on made-up file contents built here."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
import pytest

from fairspark.operators.history import search_audits
from fairspark.plans.upload_jobs import analyze_upload, audit_uploads, bias_scan, column_profiles, profile_uploads, upload_profiles
from fairspark.sources import uploads as ux

NOW = dt.datetime(2025, 1, 1)

# Made-up uploads covering the layouts and the dirty cases: BOM, CRLF, null tokens, padded
# headers, an extra field, a header-only file and an empty file.
FILES = [
    (1, "u", "Adult_income.csv", NOW, "﻿39, Private, 1, HS, 9, Married, Sales, Husband, White, Male, 0, 0, 40, US, >50K\r\n"
                                      "20, ?, 2, HS, 9, Never, Sales, Own, Black, Female, 0, 0, 20, US, <=50K.\r\n"),
    (2, "u", "home_loans.csv", NOW, " Gender , Loan_Status \nMale,Y\nFemale,N\nFemale,NA\n\nMale,Y\n"),
    (3, "u", "german_credit.data", NOW, "A 1 x\nB 2 y\n"),
    (4, "u", "survey.csv", NOW, "a,b\n1,2,3\n"),
    (5, "u", "compas.csv", NOW, "id,race,two_year_recid\n"),
    (6, "u", "empty_loan.csv", NOW, ""),
]


@pytest.fixture()
def parsed(spark):
    df = spark.createDataFrame(FILES, "upload_id long, user_name string, file_name string, uploaded_at timestamp, content string")
    return ux.parsed(df)


def test_layouts_and_status(parsed):
    files, _ = parsed
    got = {r.upload_id: (r.layout, r.status, r.data_rows) for r in files.collect()}
    assert got[1] == ("adult", "ok", 2)
    assert got[2] == ("home_credit", "ok", 4)
    assert got[3] == ("german", "ok", 2)
    assert got[4] == ("generic", "unparsable", 1)
    assert got[5] == ("compas", "empty", 0)
    assert got[6] == ("home_credit", "empty", 0)


def test_cells_are_trimmed_and_null_tokens_read_as_null(parsed):
    files, cells = parsed
    names = {r.upload_id: r.names for r in files.collect()}
    assert names[2] == ["Gender", "Loan_Status"]
    c = {(r.upload_id, r.row_no, r.ordinal): r.cell for r in cells.collect()}
    assert c[(1, 1, 1)] == "?"
    assert c[(1, 0, 0)] == "39"
    assert c[(2, 3, 1)] is None


def test_type_inference(parsed):
    files, cells = parsed
    t = {(r.upload_id, r.column_name): r.inferred_type for r in ux.column_types(files, cells).collect()}
    assert t[(1, "age")] == "bigint" and t[(1, "workclass")] == "string"
    assert t[(3, "col_1")] == "bigint"


def test_profiles(parsed):
    files, cells = parsed
    p = {r.upload_id: r for r in upload_profiles(files, cells).collect()}
    assert (p[2].rows, p[2].columns, p[2].missing_cells, p[2].duplicate_rows) == (4, 2, 1, 1)
    assert (p[4].rows, p[4].columns) == (0, 0)


def test_preset_roles_and_bias_scan(parsed):
    files, cells = parsed
    roles = {r.upload_id: r for r in ux.preset_roles(files).collect()}
    assert roles[1].roles_present and roles[2].roles_present
    assert roles[4].layout == "unknown" and not roles[4].roles_present
    scan = {r.upload_id: r for r in bias_scan(files, cells).collect()}
    assert scan[1].groups == 2 and scan[1].disparate_impact == 0.0
    assert scan[2].groups == 2


SCHEMA = "upload_id long, user_name string, file_name string, uploaded_at timestamp, content string"
# A made-up file whose most frequent target, 9, is written in two ways.
MIXED = (7, "u", "compas_mixed.csv", NOW, "race,two_year_recid\nA,9\nA,9\nB,9.0\nB,4\nB,4\n")


def test_equal_numbers_count_together(spark):
    files, cells = ux.parsed(spark.createDataFrame([MIXED], SCHEMA))
    assert bias_scan(files, cells).first().disparate_impact == 0.3333


def test_each_upload_is_audited_once(spark, tmp_path):
    spark.createDataFrame([*FILES, MIXED], SCHEMA).write.parquet(f"{tmp_path}/uploads.parquet")
    for _ in range(2):
        profile = analyze_upload(spark, str(tmp_path), f"{tmp_path}/history")
        assert profile.count() == 7
    history = spark.read.parquet(f"{tmp_path}/history")
    records = {r.file_name: r for r in history.collect()}
    assert len(records) == history.count() == 7
    mixed = records["compas_mixed.csv"]
    assert mixed.metrics.disparate_impact == 0.3333 and mixed.metrics.verdict == "HIGH BIAS"
    columns = json.loads(mixed.profile_json)["column_profiles"]
    assert [(c["name"], c["type"], c["distinct"], c.get("max")) for c in columns] == [
        ("race", "string", 2, None),
        ("two_year_recid", "double", 2, 9.0),
    ]
    for name, status in (("survey.csv", "unparsable"), ("empty_loan.csv", "empty")):
        assert records[name].metrics.verdict is None and records[name].metrics.fairness_score is None
        assert json.loads(records[name].profile_json)["status"] == status
    passing = {r.file_name for r in search_audits(history, status="passing").collect()}
    assert not passing & {"survey.csv", "empty_loan.csv", "compas.csv", "compas_mixed.csv"}


def _parsed_rows(spark, *contents, name="survey.csv"):
    files = [(i, "u", name, NOW, text) for i, text in enumerate(contents)]
    parsed = ux.parse(spark.createDataFrame(files, SCHEMA)).orderBy("upload_id").collect()
    return [(r.status, r.names, [x.fields for x in r.rows]) for r in parsed]


# Made-up cells with separators, line breaks and quotes inside, a quote within a plain cell and one that
# never closes.
QUOTED = (
    '"full ""name""",note,y\n"Ann, ""A"" B","one\ntwo, three",1\n\n 5" pipe , "x" ,0\n"open,"a" b,\n'
)


def test_quoted_cells_keep_separators_breaks_and_quotes(spark):
    want = (
        "ok",
        ['full "name"', "note", "y"],
        [['Ann, "A" B', "one\ntwo, three", "1"], ['5" pipe', "x", "0"], ['"open', '"a" b', ""]],
    )
    endings = QUOTED.replace("\n", "\r\n")
    assert _parsed_rows(spark, QUOTED, endings, "\ufeff" + endings, QUOTED.rstrip("\n")) == [want] * 4


def test_quoted_cells_between_blanks(spark):
    assert _parsed_rows(spark, 'a "b c" d\n"e\nf" "" g\n', name="german.data")[0][2] == [["a", "b c", "d"], ["e\nf", "", "g"]]


def test_long_quoted_cells_and_wide_lines(spark):
    long, wide = 'x""' * 50_000, ",".join(['"a"'] * 20_000)
    rows = _parsed_rows(spark, f'h\n"{long}"\n', f"{wide}\n{wide}")
    assert rows[0][2] == [['x"' * 50_000]]
    assert rows[1][0] == "ok" and rows[1][2] == [["a"] * 20_000]


def test_column_profiles_match_pandas(spark):
    # Made-up values: numbers in two spellings, flags, ties among texts, an empty and a constant column.
    table = pd.DataFrame(
        {
            "wage": ["1", "1.0", "2.5", "NA", "9", "4"],
            "result": ["True", "false", "TRUE", "", "False", "true"],
            "race": ["b", "a", "a", "b", "?", "NULL"],
            "empty": [""] * 6,
            "same": ["7"] * 6,
        }
    )
    text = table.to_csv(index=False)
    files, cells = ux.parsed(spark.createDataFrame([(1, "u", "survey.csv", NOW, text)], SCHEMA))
    got = {r.column_name: r for r in column_profiles(files, cells).collect()}
    numbers = {
        "wage": pd.Series([1, 1, 2.5, 9, 4]),
        "result": pd.Series([1.0, 0, 1, 0, 1]),
        "same": pd.Series([7.0] * 6),
    }
    for name, x in numbers.items():
        r = got[name]
        want = (x.mean(), x.median(), x.std(), x.min(), x.max(), x.skew())
        assert (r.mean, r.median, r.std, r.min, r.max, r.skew) == pytest.approx(want, abs=6e-4), name
        assert (r.missing, r.distinct, r.top_values) == (6 - len(x), x.nunique(), None)
    assert got["wage"].missing_pct == 16.67 and got["wage"].keyword == "age"
    assert [tuple(v) for v in got["race"].top_values] == [("a", 2), ("b", 2), ("?", 1)]
    assert got["race"].mean is None and got["race"].keyword == "race"
    assert (got["empty"].inferred_type, got["empty"].missing, got["empty"].distinct, got["empty"].mean) == ("double", 6, 0, None)
    assert {n: r.target_score for n, r in got.items()} == {"wage": 0, "result": 5, "race": 0, "empty": 0, "same": 1}


def test_upload_audits_score_files_with_roles_only(spark, tmp_path):
    # Made-up loans: A is approved 4 of 4 times, B 2 of 4; and a file with a single group.
    loans = "Gender,Loan_Status\n" + "A,Y\n" * 4 + "B,Y\nB,N\n" * 2
    single = (9, "u", "home_single.csv", NOW, "Gender,Loan_Status\nA,Y\nA,Y\n")
    files = [*FILES, (8, "u", "home_two.csv", NOW, loans), single]
    spark.createDataFrame(files, SCHEMA).write.parquet(f"{tmp_path}/uploads.parquet")
    got = {r.upload_id: r for r in audit_uploads(spark, str(tmp_path), f"{tmp_path}/history").collect()}
    assert len(got) == len(files)
    two = got[8]
    assert (two.disparate_impact, two.statistical_parity_gap, two.rows, two.confidence_score) == (0.5, -0.5, 8, 0.8)
    assert two.fairness_score < 60 and two.verdict == "HIGH BIAS"
    assert (got[9].disparate_impact, got[9].fairness_score, got[9].verdict) == (1.0, 100, "LOW BIAS")
    for i in (3, 4, 5, 6):
        assert got[i].fairness_score is None and got[i].verdict is None
    assert (got[4].rows, got[4].quality_score, got[4].confidence_score) == (0, None, None)
    assert spark.read.parquet(f"{tmp_path}/history").count() == len(files)
    assert {r.upload_id for r in profile_uploads(spark, str(tmp_path)).collect()} == {1, 2, 3, 8, 9}
