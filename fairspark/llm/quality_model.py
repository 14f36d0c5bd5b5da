"""Quality classifier trained by co-training two views of a document.

One classifier sees the text (which kinds of characters follow each other, and how often words
repeat), the other only metadata (language, source and length). In each round, each labels all
unlabelled documents of which it is sure, for the other to learn from. In the end, the views are
calibrated on labels that neither has learned from, and combined to one score.

At most MAX_LABELLED labelled documents are fitted. Every unlabelled one takes part: the executors add
up what a training step needs to know of their documents, so the driver gets sums of a fixed size.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.llm.tables import documents_table, map_batches
from fairspark.llm.textbatch import NOT_BLANK, TextBatch, text_slices
from fairspark.sources.workspace import scratch_tables

MAX_LABELLED = 20_000
ROUNDS = 4
#: Training steps in which the views learn from the same passed-on labels.
STEPS = 2
#: A view passes on the labels of which it is at least this sure.
CONFIDENCE = 0.97
#: One in this many labelled documents is kept for calibration.
CALIBRATION = 5
#: A document is kept if its score is not below this.
THRESHOLD = 0.5

# kinds of bytes: blank, line end, digit, lower case, upper case, sentence mark, other mark, other letter
_KINDS = np.full(256, 6, dtype=np.int64)
_KINDS[[32, 9]], _KINDS[[10, 13]], _KINDS[48:58], _KINDS[97:123], _KINDS[65:91] = 0, 1, 2, 3, 4
_KINDS[[ord(x) for x in ".,;:'?-"]], _KINDS[128:] = 5, 7
_SOURCES, _LANGS = 32, 8


def text_view(texts: TextBatch) -> np.ndarray:
    """A row for each text: shares of all pairs of kinds, and three measures of repetition."""
    n = len(texts)
    kinds = _KINDS[texts.data]
    owner = np.repeat(np.arange(n), np.diff(texts.offsets))
    inside = owner[1:] == owner[:-1]
    pairs = (owner[:-1] * 64 + kinds[:-1] * 8 + kinds[1:])[inside]
    counts = np.bincount(pairs, minlength=n * 64).reshape(n, 64)
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1), 1)[:, None])
    texts.find_words(NOT_BLANK)
    words = texts.word_hashes(lower=True)
    text = texts.text_of_word(np.arange(len(words)))
    size = np.maximum(np.diff(texts.first_word), 1)
    order = np.lexsort((words, text))
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[order][1:] == words[order][:-1]) & (text[order][1:] == text[order][:-1])
    next_to = np.zeros(len(words), dtype=bool)
    next_to[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    measures = [
        np.bincount(text[order], weights=again, minlength=n) / size,
        np.bincount(text, weights=next_to, minlength=n) / size,
        np.log1p(np.diff(texts.offsets) / size),
    ]
    return np.column_stack([shares, *measures])


def metadata_view(langs: list[str | None], sources: list[str | None], sizes: list[int | None]) -> np.ndarray:
    """A row for each document: hashed source and language, and length; null counts as a value."""
    out = np.zeros((len(langs), _SOURCES + _LANGS + 3))
    rows = np.arange(len(langs))
    out[rows, [zlib.crc32((x or "").encode()) % _SOURCES for x in sources]] = 1
    out[rows, [_SOURCES + zlib.crc32((x or "").encode()) % _LANGS for x in langs]] = 1
    length = np.log1p([max(x or 0, 0) for x in sizes])
    out[:, -3], out[:, -2], out[:, -1] = length, length**2 / 10, [x is None for x in sizes]
    return out


@dataclass(frozen=True)
class Logistic:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -12, 12)


def step_sums(model: Logistic, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """What a training step needs of some rows: their number, and the slope and curvature of their
    likelihood. Sums of parts are the sums of the whole."""
    z = np.column_stack([(x - model.mean) / model.scale, np.ones(len(x))])
    p = 1 / (1 + np.exp(-model.logits(x)))
    return np.concatenate([[len(x)], z.T @ (y - p), (z.T @ (z * (p * (1 - p))[:, None])).ravel()])


def newton_step(model: Logistic, sums: np.ndarray, penalty: float = 1.0) -> tuple[Logistic, float]:
    """The model after a step with a squared penalty, and the largest change."""
    w = model.weights
    slope, curve = sums[1 : len(w) + 1], sums[len(w) + 1 :].reshape(len(w), len(w))
    step = np.linalg.solve(curve + penalty * np.eye(len(w)), slope - penalty * w)
    size = float(np.abs(step).max())
    return replace(model, weights=w + step / max(1.0, size / 2)), size


def fit_logistic(x: np.ndarray, y: np.ndarray) -> Logistic:
    model = Logistic(x.mean(axis=0), x.std(axis=0) + 1e-3, np.zeros(x.shape[1] + 1))
    for _ in range(25):
        model, change = newton_step(model, step_sums(model, x, y))
        if change < 1e-5:
            break
    return model


@dataclass(frozen=True)
class QualityModel:
    text: Logistic
    metadata: Logistic
    combined: Logistic

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Combined score, and that of each view, from 0 to 1."""
        a, b = self.text.logits(text), self.metadata.logits(metadata)
        logits = self.combined.logits(np.column_stack([a, b])), a, b
        return tuple(1 / (1 + np.exp(-x)) for x in logits)


Views = tuple[np.ndarray, np.ndarray]
Pair = tuple[Logistic, Logistic]


def learned_from_each_other(teachers: Pair, models: Pair, views: Views) -> list[np.ndarray]:
    """Sums for a step of each model on the unlabelled rows of which the other view's teacher is sure."""
    out = []
    for i, other in ((0, 1), (1, 0)):
        logits = teachers[other].logits(views[other])
        sure = np.abs(logits) >= np.log(CONFIDENCE / (1 - CONFIDENCE))
        out.append(step_sums(models[i], views[i][sure], logits[sure] > 0))
    return out


def co_train(views: Views, good: np.ndarray, unlabelled: Callable[[Pair, Pair], list[np.ndarray]]) -> QualityModel:
    """Trains both views. `good` labels the rows of `views`; `unlabelled` gives the sums of
    `learned_from_each_other` over all other documents.

    Passed-on labels weigh at most as much as the given ones together, however many there are.
    """
    spare = np.arange(len(good)) % CALIBRATION == 0
    if len(np.unique(good[spare])) < 2 or len(np.unique(good[~spare])) < 2:
        spare[:] = True  # too few labels to keep some back
    train = ~spare if not spare.all() else spare
    own = [x[train] for x in views]
    models = tuple(fit_logistic(x, good[train]) for x in own)
    for _ in range(ROUNDS):
        teachers = models
        for _ in range(STEPS):
            passed = unlabelled(teachers, models)
            weights = [min(1.0, train.sum() / max(x[0], 1)) for x in passed]
            sums = [step_sums(m, x, good[train]) + w * p for m, x, w, p in zip(models, own, weights, passed, strict=True)]
            models = tuple(newton_step(m, x)[0] for m, x in zip(models, sums, strict=True))
    logits = np.column_stack([m.logits(x[spare]) for m, x in zip(models, views, strict=True)])
    return QualityModel(*models, fit_logistic(logits, good[spare]))


_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _views(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    metadata = metadata_view(*(part.column(x).to_pylist() for x in ("lang", "source", "n_chars")))
    return text_view(TextBatch(part.column("text"))), metadata


def _stacked(part: pa.RecordBatch) -> Views:
    """Both views of rows of `_viewed`."""
    return tuple(
        part.column(x).flatten().to_numpy().reshape(part.num_rows, -1).astype(float) for x in ("text_view", "metadata_view")
    )


def _viewed(documents: DataFrame) -> DataFrame:
    """doc_id and both views of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                views = [pa.array(list(x.astype(np.float32)), pa.list_(pa.float32())) for x in _views(part)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *views], names=["doc_id", "text_view", "metadata_view"]
                )

    schema = "doc_id bigint, text_view array<float>, metadata_view array<float>"
    return map_batches(documents.select(*_COLUMNS), run, schema)


def _sums_of_all(viewed: DataFrame, teachers: Pair, models: Pair) -> list[np.ndarray]:
    """`learned_from_each_other` over a whole table."""
    shared = viewed.sparkSession.sparkContext.broadcast((teachers, models))
    sizes = [1 + len(m.weights) + len(m.weights) ** 2 for m in models]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in batches:
            if batch.num_rows:
                total += np.concatenate(learned_from_each_other(*shared.value, _stacked(batch)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

    parts = map_batches(viewed.select("text_view", "metadata_view"), run, "place bigint, part double")
    rows = parts.groupBy("place").agg(F.sum("part").alias("total")).toPandas()
    total = np.zeros(sum(sizes))
    total[rows["place"].to_numpy(dtype=int)] = rows["total"]
    shared.unpersist()
    return np.split(total, sizes[:1])


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Trains on labels with doc_id and quality (0 or 1, null left out; of several, the lowest counts).

    The labelled documents with the smallest hashed ids are fitted, up to the limit; all unlabelled ones
    take part in co-training. Without labels of both kinds there is no model.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
    known = known.agg(F.min("quality").cast("double").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED)
    with scratch_tables(documents.sparkSession) as keep:
        viewed = keep(_viewed(documents), "views")
        sample = viewed.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id")).toPandas()
        good = sample["quality"].to_numpy(dtype=float)
        if len(np.unique(good)) < 2:
            return None
        views = tuple(np.array(sample[x].tolist(), dtype=float) for x in ("text_view", "metadata_view"))
        others = keep(viewed.join(known, "doc_id", "left_anti"), "unlabelled")
        return co_train(views, good, lambda teachers, models: _sums_of_all(others, teachers, models))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id, score (0 to 1), text_score, metadata_score and kept of each document.

    Null texts are scored as empty ones. Without a model, scores are null and everything is kept.
    Repeated rows are scored one by one; other columns are ignored.
    """
    if model is None:
        nothing = F.lit(None).cast("double")
        scored = documents.select("doc_id", *(nothing.alias(x) for x in ("score", "text_score", "metadata_score")))
        return scored.withColumn("kept", F.lit(True))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                scores = shared.value.scores(*_views(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *map(pa.array, scores)],
                    names=["doc_id", "score", "text_score", "metadata_score"],
                )

    schema = "doc_id bigint, score double, text_score double, metadata_score double"
    return map_batches(documents.select(*_COLUMNS), run, schema).withColumn("kept", F.col("score") >= THRESHOLD)


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model trained on the labelled ones."""
    documents = documents_table(spark, data_dir)
    return score_quality(documents, fit_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
