"""Every part of the stored profile equals the function that computes it from the rows."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from fairspark.operators import profile as px
from fairspark.operators.full_profile import store_profile
from fairspark.sources.tables import APPLICATIONS, read_table

PARTS = {
    "overview": px.table_overview,
    "missing_values": px.missing_values,
    "duplicates": px.duplicate_rows,
    "numeric": px.numeric_profile,
    "categorical": px.categorical_profile,
    "protected_attributes": px.protected_attributes,
    "target_candidates": px.target_candidates,
    "quality": px.quality_score,
}


def _plain(x):
    # sums of doubles differ in the last digits with the order of the rows
    return float(f"{x:.12g}") if isinstance(x, float) else x


def _rows(df):
    return sorted((tuple(map(_plain, r)) for r in df.select(sorted(df.columns)).collect()), key=str)


def _check(df, folder):
    parts = store_profile(df, folder)
    assert set(parts) == {*PARTS, "summary"}
    for name, compute in PARTS.items():
        assert _rows(df.sparkSession.read.parquet(f"{folder}/{name}")) == _rows(compute(df)), name
    return parts["summary"].first()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parts_of_applications(spark, data_root, scratch_dir, folder):
    _check(read_table(spark, os.path.join(data_root, folder), APPLICATIONS), f"{scratch_dir}/profile")


def test_odd_values(spark, scratch_dir):
    at = datetime(2024, 5, 1, 12, 30, 0, 123456)
    rows = [
        (0.0, 1, "a", at, None, True), (-0.0, 1, "a", at, None, True), (float("nan"), 1, "", at, None, True),
        (None, 1, None, None, None, False), (2.5, 10, "a,b", at, None, None), (2.5, 9, '"', at, None, None),
    ]
    df = spark.createDataFrame(rows, "`x.y` double, age int, race string, `usage at` timestamp, gender string, label boolean")
    summary = _check(df, f"{scratch_dir}/profile")
    # the first two rows are equal, as 0.0 equals -0.0
    assert (summary.rows, summary.duplicate_rows, summary.null_cells) == (6, 1, 12)
    assert (summary.suggested_target, summary.suggested_protected) == ("label", "age")


def test_empty_table(spark, scratch_dir):
    empty = spark.createDataFrame([], "age int, name string")
    summary = store_profile(empty, f"{scratch_dir}/profile")["summary"].first()
    assert (summary.rows, summary.duplicate_rows, summary.null_cells, summary.quality_score) == (0, 0, 0, 100)
