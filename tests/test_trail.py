"""The trail of model decisions. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from fairspark.operators.trail import decision_trail
from fairspark.plans import ingest_jobs


def _day(n: int) -> datetime:
    return datetime(2024, 1, n)


def test_versions_and_staleness(spark):
    applications = spark.createDataFrame(
        [(1, _day(2), 10, "N"), (1, _day(2), 10, "N"), (1, _day(5), 10, " y"), (1, _day(8), 12, "Y"), (2, _day(3), None, "n"), (2, _day(4), None, "?")],
        "application_id bigint, ingested_at timestamp, income int, loan_status string",
    )
    scores = spark.createDataFrame(
        [
            (100, 1, "a", _day(1), 0.1, 0), (101, 1, "a", _day(2), float("nan"), 0), (101, 1, "a", _day(2), float("nan"), 0),
            (102, 1, "a", _day(9), 0.9, 1), (103, 1, "b", _day(6), 0.5, 1), (104, 2, "a", _day(3), 0.5, 1), (105, 3, "a", _day(3), None, None),
        ],
        "score_id bigint, application_id bigint, model_id string, scored_at timestamp, score double, decision int",
    )
    models = spark.createDataFrame([("a", "1.0", _day(2))], "model_id string, model_version string, trained_at timestamp")
    got = {r.score_id: r for r in decision_trail(scores, models, applications).collect()}
    names = ("before_training", "version_at", "later_versions", "stale", "replaced_by", "outcome")
    assert {k: tuple(r[x] for x in names) for k, r in got.items()} == {
        100: (True, None, 3, None, 101, 1),
        101: (False, _day(2), 2, True, 102, 1),
        102: (False, _day(8), 0, False, None, 1),
        103: (None, _day(5), 1, True, None, 1),
        104: (False, _day(3), 1, False, None, None),
        105: (False, None, 0, None, None, None),
    }
    assert got[101].score is None and got[103].model_version is None


def test_rerun_adds_no_decision_twice(spark, sf001):
    first, second = (sorted(ingest_jobs.decision_trail(spark, sf001).collect(), key=lambda r: r.score_id) for _ in range(2))
    assert first == second and len({r.score_id for r in first}) == len(first)
