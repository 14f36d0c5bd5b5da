"""Ingestion and streaming jobs over the raw feeds: curated tables with quarantines, and the
daily fairness monitors run as Structured Streaming queries with checkpoints."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.operators import trail as tr
from fairspark.sources import ingest as ig
from fairspark.sources.bucketed import BucketedTable
from fairspark.sources.tables import APPLICATIONS, SCORES, current_applications, latest_rows, read_table
from fairspark.sources.workspace import read_parquet_or_none, table_dir
from fairspark.streaming import monitors as sm


def _state(spark: SparkSession, name: str, data_dir: str, *tables: str) -> str:
    """The folder in which a job keeps what it has taken in from these tables.

    New files continue it. If a known file was replaced or is gone, its rows cannot be told from the
    others any more, and the job starts anew in the next folder.
    """
    base = table_dir(spark, name, hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    paths = [f"{data_dir}/{table}.parquet" for table in tables]
    # the content is not read
    files = spark.read.format("binaryFile").load(paths).select("path", "modificationTime", "length")
    known = read_parquet_or_none(spark, f"{base}/files")
    last = known.agg(F.max("state")).first()[0] if known is not None else None
    state = last or 0
    if last is not None:
        known = known.where(F.col("state") == last).select(files.columns)
        if known.join(files, files.columns, "left_anti").isEmpty():
            files = files.join(known, files.columns, "left_anti")
        else:
            state = last + 1
    files.withColumn("state", F.lit(state)).write.mode("append").parquet(f"{base}/files")
    return f"{base}/state-{state}"


def ingest_applications(spark: SparkSession, data_dir: str, batch_id: str = "feed") -> DataFrame:
    """Merge the application feed (as one batch) into the curated applications table."""
    feed = read_table(spark, data_dir, APPLICATIONS)
    branches = read_table(spark, data_dir, "branches")
    return ig.merge_applications(spark, feed, branches, _state(spark, "curated_applications", data_dir, APPLICATIONS), batch_id)


def ingest_model_scores(spark: SparkSession, data_dir: str, batch_id: str = "feed") -> DataFrame:
    """Merge the delivered scores (as one batch) into the curated scores table."""
    feed = read_table(spark, data_dir, SCORES)
    models = read_table(spark, data_dir, "models")
    apps = read_table(spark, data_dir, APPLICATIONS).select("application_id")
    return ig.merge_scores(spark, feed, models, apps, _state(spark, "curated_scores", data_dir, SCORES), batch_id)


def _last_recorded(rows: DataFrame) -> DataFrame:
    return latest_rows(rows, ["score_id"], [F.col("recorded_at").desc()])


def decision_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trail of all model decisions, stored by score. A rerun brings stored decisions up to date and
    adds only new ones."""
    trail = tr.decision_trail(*(read_table(spark, data_dir, name) for name in (SCORES, "models", APPLICATIONS)))
    folder = _state(spark, "decision_trail", data_dir, SCORES, "models", APPLICATIONS)
    table = BucketedTable(spark, f"{folder}/table", ["score_id"], _last_recorded)
    table.add(trail.withColumn("recorded_at", F.current_timestamp()))
    rows = table.read()
    return trail if rows is None else rows.select(trail.columns)


#: Files that one micro-batch reads at most.
FILES_PER_BATCH = 1000


def _stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A file stream over one table, be it a single Parquet file or a folder of part files."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    table = f"{data_dir}/{name}.parquet"
    files = spark.read.schema(schema).parquet(table).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        # a stream reads folders only, so a single file is picked from its folder by name
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(table)


def _use_rocksdb_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def streaming_decision_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the decision monitor over the score feed to completion (restartable from its
    checkpoint) and return its daily table."""
    _use_rocksdb_state(spark)
    base = _state(spark, "decision_monitor", data_dir, SCORES, APPLICATIONS)
    scores = _stream(spark, data_dir, SCORES, ig.SCORE_SCHEMA)
    apps = current_applications(read_table(spark, data_dir, APPLICATIONS))
    sm.decision_monitor_stream(spark, scores, apps, f"{base}/result", f"{base}/checkpoint")
    return sm.read_decision_monitor(spark, f"{base}/result")


def streaming_fairness_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily DI monitor over the application feed to completion (restartable from its
    checkpoint) and return the per-day table."""
    _use_rocksdb_state(spark)
    base = _state(spark, "fairness_by_day", data_dir, APPLICATIONS)
    apps = _stream(spark, data_dir, APPLICATIONS, ig.APPLICATION_SCHEMA)
    sm.fairness_by_day_stream(spark, apps, f"{base}/counts", f"{base}/checkpoint")
    return sm.daily_disparity(sm.read_counts(spark, f"{base}/counts"))
