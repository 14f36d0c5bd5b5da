"""Profiling, label rules, codes and exact order statistics on small tables built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairspark.operators import labels as lx
from fairspark.operators import profile as px
from fairspark.operators.quantiles import exact_quantiles


@pytest.mark.parametrize(
    "values, expected",
    [
        (["Yes", "No", "Yes", "No"], [1, 0, 1, 0]),
        (["Y", "N", "Y"], [1, 0, 1]),
        ([">50K", "<=50K", ">50K"], [1, 0, 1]),
        ([" yes ", "NO"], [1, 0]),
        (["red", "blue", "red", "green"], [1, 0, 1, 0]),
    ],
)
def test_label_rules_on_text(spark, values, expected):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = [r.y for r in lx.binarize(df, "t").orderBy("i").collect()]
    assert got == expected


@pytest.mark.parametrize("values, expected, rule", [([0, 1, 1, 0], [0, 1, 1, 0], 1), ([1, 2, 1, 2], [1, 0, 1, 0], 5)])
def test_label_rules_on_numbers(spark, values, expected, rule):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t long")
    assert [r.y for r in lx.binarize(df, "t").orderBy("i").collect()] == expected
    assert lx.label_rule(df, "t").first().rule == rule


def test_label_rule_keeps_nulls_for_yes_no(spark):
    df = spark.createDataFrame([(0, "yes"), (1, None), (2, "no")], "i int, t string")
    assert [r.y for r in lx.binarize(df, "t").orderBy("i").collect()] == [1, None, 0]


def test_codes_are_dense_and_sorted(spark):
    rnd = random.Random(1)
    # Made-up strings with shared prefixes so several values fall in one prefix bucket.
    vals = [rnd.choice(["aa", "ab", "abc", "b", "ba", "é", "Z"]) + str(rnd.randint(0, 30)) for _ in range(300)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    codes = lx.label_encode(df, ["s"]).orderBy("code").collect()
    distinct = sorted({v if v is not None else "MISSING" for v in vals}, key=lambda s: s.encode("utf-8"))
    assert [r.value for r in codes] == distinct
    assert [r.code for r in codes] == list(range(len(distinct)))


def test_trim_strings_is_idempotent(spark):
    # Made-up cells with tabs, no-break spaces and line breaks around the text.
    df = spark.createDataFrame([("\t a b  ",), ("\n",), (None,)], "s string")
    once = lx.trim_strings(df)
    assert [r.s for r in once.collect()] == ["a b", "", None]
    assert lx.trim_strings(once).collect() == once.collect()


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("xy"), float(rnd.randint(0, 50))) for _ in range(501)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", [0.25, 0.5, 0.75], ["q1", "med", "q3"], buckets=4).collect()}
    for k in "xy":
        vals = np.array([v for kk, v in rows if kk == k])
        assert got[k].q1 == pytest.approx(np.quantile(vals, 0.25))
        assert got[k].med == pytest.approx(np.median(vals))
        assert got[k].q3 == pytest.approx(np.quantile(vals, 0.75))


def test_duplicate_rows_compare_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string")
    r = px.duplicate_rows(df).first()
    assert (r.rows, r.distinct_rows, r.duplicate_rows) == (3, 2, 1)


def test_numeric_profile_skew_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (10.0, 5.0)], "x double, c double")
    out = {r.column_name: r for r in px.numeric_profile(df).collect()}
    x = np.array([1.0, 2.0, 10.0])
    m2 = ((x - x.mean()) ** 2).mean()
    g1 = ((x - x.mean()) ** 3).mean() / m2 ** 1.5 * np.sqrt(3 * 2) / 1
    assert out["x"].skew == round(g1, 3)
    assert out["c"].skew == 0.0 and out["c"].std == 0.0 and out["x"].median == 2.0


def test_quality_score_of_five_row_table(spark):
    # Made-up five-row table with one repeated row.
    df = spark.createDataFrame([("Male", 1), ("Male", 1), ("Female", 0), ("Female", 1), ("Male", 0)], "sex string, income long")
    q = px.quality_score(df).first()
    assert q.score == 80 and q.grade == "GOOD" and q.duplicate_pct == 20.0


def test_validate_table_checks(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    out = {r.check: r for r in lx.validate_table(df, "a", "zz", cap=1).collect()}
    assert out["not_empty"].passed and out["protected_column"].passed
    assert not out["target_column"].passed and not out["size"].passed and not out["size"].ok


def test_target_candidates_rank(spark):
    df = spark.createDataFrame([(1, "x", "Y"), (2, "y", "N")], "id long, name string, loan_status string")
    top = px.target_candidates(df).orderBy("rank").first()
    assert top.column_name == "loan_status" and top.score == 6


def test_correlation_matrix_is_symmetric(spark):
    df = spark.createDataFrame([(float(i), float(i * i), 1.0) for i in range(10)], "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.r for r in px.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert m[("a", "b")] == m[("b", "a")] and m[("a", "a")] == 1.0 and m[("a", "c")] is None
