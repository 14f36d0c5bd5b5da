"""Intermediate tables of the corpus operators."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import fairspark
from fairspark.sources.workspace import materialized


def documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(table: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared workspace and reads it back.

    What follows does not recompute it, and it outlives any lost executor.
    """
    return materialized(table, "llm", name)


@lru_cache(maxsize=1)
def _send_package(context: SparkContext) -> None:
    """Sends this package to the Python workers, so that a cluster needs no installation of it."""
    folder = os.path.dirname(os.path.abspath(fairspark.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="fairspark-"), "fairspark")
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(folder), os.path.basename(folder)))


def map_batches(
    table: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: object
) -> DataFrame:
    """`mapInArrow` with a function that uses this package."""
    _send_package(table.sparkSession.sparkContext)
    return table.mapInArrow(function, schema)
