"""Where jobs write tables of their own (histories, reports, curated tables, checkpoints).

The root is the shared folder the cluster names in `spark.checkpoint.dir`. Only when it is
unset and Spark runs in local mode is a scratch folder created (and set as the checkpoint
folder), so a cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def root_dir(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="fairspark-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def table_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the workspace root (same path on every run)."""
    return "/".join([root_dir(spark), "fairspark", *parts])


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for one run's output."""
    return table_dir(spark, *parts, uuid.uuid4().hex)


def materialized(df: DataFrame, *name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Writes a result once and returns it as a table of its own.

    Several parts of a query can read it without computing it again. Unlike a cached plan it never
    answers for another query, so a query always sees the current rows of its input tables.
    """
    return written(df, run_dir(df.sparkSession, *name), partition_by)


def written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Writes a result to a new folder and returns it as read from there."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """For results that are only needed on the way to another: a function that writes a result under a
    name and returns it as a table. All its tables are deleted at the end."""
    folder = run_dir(spark, "scratch")
    try:
        yield lambda df, name: written(df, f"{folder}/{name}-{uuid.uuid4().hex}")
    finally:
        delete_run(spark, folder)


def delete_run(spark: SparkSession, folder: str) -> None:
    """Deletes a folder that `run_dir` named in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None
