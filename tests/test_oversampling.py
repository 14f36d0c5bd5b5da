"""Training tables with repeated rows of small groups. All rows are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from fairspark.operators.mitigation import oversample_groups
from fairspark.plans import data_jobs
from fairspark.sources.tables import APPLICATIONS, read_table


def _copies(df):
    return sorted((r.id, r.group_value, r.copy) for r in oversample_groups(df, "id").collect())


def test_small_groups_grow_to_half_of_the_largest(spark):
    sizes = {"a": 21, "b": 11, "c": 10, "d": 4, "e": 1, None: 3}
    rows = [(i, g) for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "id bigint, group_value string")
    got = _copies(df)
    assert Counter(g for _, g, _ in got) == {"a": 21, "b": 11, "c": 11, "d": 11, "e": 11, None: 3}
    times = Counter((g, i) for i, g, _ in got)
    assert {n for (g, _), n in times.items() if g == "d"} == {2, 3}
    assert len({(i, c) for i, _, c in got}) == len(got) and {i for i, _, c in got if c == 1} == {i for i, _ in rows}
    assert _copies(df.orderBy(df.id.desc()).repartition(3)) == got


def test_table_without_groups_gains_nothing(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id bigint, group_value string")
    assert _copies(df) == [(1, None, 1), (2, None, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_table_keeps_all_columns(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    got = data_jobs.oversample_groups(spark, data_dir, f"{scratch_dir}/balanced").toPandas()
    apps = read_table(spark, data_dir, APPLICATIONS)
    assert set(apps.columns) < set(spark.read.parquet(f"{scratch_dir}/balanced").columns)
    assert (got["copy"] == 1).sum() == apps.select("application_id").distinct().count()
    sizes = got.groupby("group_value").size()
    assert (2 * sizes >= got[got["copy"] == 1].groupby("group_value").size().max()).all()
