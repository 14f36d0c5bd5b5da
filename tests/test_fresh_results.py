"""Jobs read their tables anew: a changed table gives the new answer in the same session."""

from __future__ import annotations

import os
import shutil

import pytest

from fairspark.plans import data_jobs, decision_jobs, fairness_jobs, ingest_jobs, model_jobs

JOBS = {
    "group_rates": fairness_jobs.group_rates,
    "reweighing_effect": data_jobs.reweighing_effect,
    "audit_decisions": decision_jobs.audit_decisions,
    "threshold_sweep": decision_jobs.threshold_sweep,
    "prepare_features": model_jobs.prepare_features,
    "ingest_applications": ingest_jobs.ingest_applications,
    "ingest_model_scores": ingest_jobs.ingest_model_scores,
    "streaming_decision_monitor": ingest_jobs.streaming_decision_monitor,
    "streaming_fairness_by_day": ingest_jobs.streaming_fairness_by_day,
}


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", JOBS)
def test_replaced_table_gives_new_result(spark, data_root, scratch_dir, name):
    small, large = (os.path.join(data_root, x) for x in ("sf0.001", "sf0.01"))
    folder = os.path.join(scratch_dir, "tables")
    # the tables may be read-only, their copies must not be
    shutil.copytree(small, folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    before = _rows(JOBS[name](spark, folder))
    for table in ("loan_applications", "model_scores"):
        shutil.copyfile(f"{large}/{table}.parquet", f"{folder}/{table}.parquet")
    spark.catalog.refreshByPath(folder)
    after = _rows(JOBS[name](spark, folder))
    assert after != before
    assert after == _rows(JOBS[name](spark, large))


def test_stream_reads_folder_of_part_files(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "parts")
    os.makedirs(folder)
    for table in ("loan_applications", "model_scores"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(5).write.parquet(f"{folder}/{table}.parquet")
    for job in (ingest_jobs.streaming_decision_monitor, ingest_jobs.streaming_fairness_by_day):
        expected = _rows(job(spark, sf001))
        assert expected
        assert _rows(job(spark, folder)) == expected
