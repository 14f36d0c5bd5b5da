"""Disparity among like applicants, on cases worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fairspark.operators import strata


def test_gap_that_the_strata_explain(spark):
    # Within each stratum both groups have the same rate (3/4 and 1/4); b is more often in the low one.
    rows = [("a", 1, y) for y in (1, 1, 1, 0)] * 3 + [("a", 2, y) for y in (1, 0, 0, 0)]
    rows += [("b", 1, y) for y in (1, 1, 1, 0)] + [("b", 2, y) for y in (1, 0, 0, 0)] * 3
    rows += [(None, 1, 1), (" ", 2, 0), ("a", 1, None)]
    df = spark.createDataFrame(rows, "who string, s int, y int").withColumn("same", F.lit("x"))
    got = {r.group_value: (r.n, r.gap, r.explained, r.unexplained) for r in strata.explained_disparity(df, ["who", "same"], ["s"]).collect()}
    assert got == {"a": (16, -0.25, -0.25, 0.0), "b": (16, 0.25, 0.25, 0.0)}


def test_gap_between_like_applicants(spark):
    rows = [("a", None, 1)] * 3 + [("a", None, 0)] + [("b", None, 1)] + [("b", None, 0)] * 3
    df = spark.createDataFrame(rows, "who string, s int, y int")
    got = {r.group_value: (r.explained, r.unexplained) for r in strata.explained_disparity(df, ["who"], ["s"]).collect()}
    assert got == {"a": (0.0, -0.5), "b": (0.0, 0.5)}


def test_chi_square_tail(spark):
    values = [0.0, 1e-9, 0.3, 1.0, 3.841458820694124, 10.0, 40.0, 79.9, 81.0, 1e6]
    df = spark.createDataFrame([(x,) for x in values], "x double")
    for r in df.select("x", strata.chi_square_tail(F.col("x")).alias("p")).collect():
        assert r.p == pytest.approx(math.erfc(math.sqrt(r.x / 2)), abs=1e-12)


def test_only_unequal_slice_is_flagged(spark):
    rows = [("fair", s, y) for s in "fm" for y in (0, 1)] * 20
    rows += [("unfair", "f", 0), ("unfair", "m", 1)] * 20 + [("one sex", "f", 1), ("one sex", "f", 0), ("fair", "x", 1)]
    df = spark.createDataFrame(rows, "place string, sex string, y int").withColumn("s", F.lit(None).cast("int"))
    got = {r.place: r for r in strata.screen_slices(df, "place", ["s"]).collect()}
    assert set(got) == {"fair", "unfair"}
    assert (got["fair"].p_value, got["fair"].q_value, got["fair"].flagged) == (1.0, 1.0, False)
    assert (got["unfair"].observed, got["unfair"].expected, got["unfair"].flagged) == (0, 10.0, True)
