"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns what it keeps; `run` writes every stage's
result to the shared workspace and feeds it to the next. Stages judge each row on its own, also where
doc_id is null or repeated, and all but the last keep every column. Null and empty texts pass all
filters. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.llm.decontaminate import find_contamination
from fairspark.llm.packing import pack_documents
from fairspark.llm.secrets import redact_secrets
from fairspark.llm.similarity_join import similar_groups
from fairspark.llm.tables import documents_table, stored
from fairspark.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from fairspark.sources.workspace import delete_run, run_dir, written

#: Near copies share this percentage of their shingles of so many words.
COPY_SIMILARITY = 80
COPY_SHINGLE_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops toxic documents, by a model trained on the labelled ones."""
    key, rows = _with_keys(docs)
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(rows, key, score_toxicity(_by_key(rows, key), model).where(F.col("score") >= THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group, by doc_id."""
    key, rows = _with_keys(docs)
    groups = similar_groups(_by_key(rows, key), COPY_SIMILARITY, COPY_SHINGLE_WORDS)
    names = rows.select(F.col(key).alias("row"), F.col("doc_id").alias("name"))
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(names, "row")
    place = F.struct(F.col("name").isNull().alias("unnamed"), "name", "row")
    first = members.groupBy("component_id").agg(F.min(place).alias("first")).select(F.col("first.row").alias(key))
    return rows.join(first, key, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    key, rows = _with_keys(docs)
    return _without(rows, key, find_contamination(_by_key(rows, key), benchmark).where("contaminated"))


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets by a placeholder; every document stays."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs all documents into training sequences with the corpus's mixture of sources."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _with_keys(docs: DataFrame) -> tuple[str, DataFrame]:
    """The documents with a key for each row: its doc_id, or a stored number if some are null or repeated.

    Returns the key's name, which no other column has, and the table.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return key, docs.withColumn(key, F.col("doc_id"))
    return key, stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")


def _by_key(rows: DataFrame, key: str) -> DataFrame:
    """The documents with their key as doc_id, so that verdicts are on single rows."""
    return rows.withColumn("doc_id", F.col(key)).drop(key)


def _without(rows: DataFrame, key: str, rejected: DataFrame) -> DataFrame:
    """All documents but those whose key is the doc_id of a rejected one."""
    return rows.join(rejected.select(F.col("doc_id").alias(key)), key, "left_anti").drop(key)


STAGES = [
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the packed pieces."""
    docs, folder = documents_table(spark, data_dir), None
    for name, stage in STAGES:
        done, folder = folder, run_dir(spark, "pipeline", name.replace(" ", "-"))
        docs = written(stage(spark, docs, data_dir), folder)
        if done:
            delete_run(spark, done)
    return docs
