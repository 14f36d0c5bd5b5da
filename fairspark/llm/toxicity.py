"""Toxicity scores by a subsequence string kernel.

Two words are similar if they share subsequences of three characters, where gaps cost a factor
each. Insults with inserted, swapped or inflected characters therefore stay close to the plain
ones. A support vector machine over this kernel is trained with Nystroem landmarks; because the
kernel is an inner product over subsequences, the trained machine folds into one weight per
subsequence, and scoring a text needs no landmark.

Labels are known for whole texts only. Words that stand almost only in toxic training texts are the
positive examples, words of other texts the negative ones. A text's score is the calibrated value of
its most insulting word.

Training uses at most MAX_TRAINING_TEXTS labelled texts; scoring covers every word of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.llm.tables import documents_table, map_batches, stored
from fairspark.llm.textbatch import NOT_BLANK, TextBatch, text_slices

#: Bound on the labelled texts that training reads, the ones with the smallest hashed ids.
MAX_TRAINING_TEXTS = 20_000
#: Bound on the words that the machine is fitted to, per class.
MAX_TRAINING_WORDS = 6_000
LANDMARKS = 400
#: Factor for each character that a subsequence spans, and the longest span.
DECAY = 0.7
GAPS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
#: Longer words are scored in pieces of this many bytes, so that an insult is not diluted.
PIECE_BYTES = 20
#: Bytes from one piece to the next. Pieces overlap by the rest, so an insult is whole in one of them.
PIECE_STEP = 4
THRESHOLD = 0.3

# 6-bit codes: letters, digits as the letters they imitate, other digits, bytes of other letters
_CODES = np.zeros(256, dtype=np.uint32)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[48:58] = [_CODES[ord(x)] if x.isalpha() else 27 for x in "oi2eas6t89"]
_CODES[128:] = 28 + np.arange(128) % 36
_MARK = NOT_BLANK & (_CODES == 0)


class Words:
    """The words of a batch as 6-bit codes, with punctuation left out.

    Runs of single characters ("i d i o t") are read as one word.
    """

    def __init__(self, texts: TextBatch):
        data, offsets = _without(texts.data, texts.offsets, _MARK[texts.data])
        batch = TextBatch.of(data, offsets)
        batch.find_words(NOT_BLANK)
        single = batch.word_end - batch.word_start == 1
        joined = single[:-1] & single[1:] & (batch.word_start[1:] - batch.word_end[:-1] == 1)
        joined &= np.diff(batch.text_of_word(np.arange(len(single)))) == 0
        drop = np.zeros(len(data), dtype=bool)
        drop[batch.word_end[:-1][joined]] = True
        batch = TextBatch.of(*_without(data, offsets, drop))
        batch.find_words(NOT_BLANK)
        self.text = batch.text_of_word(np.arange(len(batch.word_start)))
        length = batch.word_end - batch.word_start
        parts = 1 + -(-np.maximum(length - PIECE_BYTES, 0) // PIECE_STEP)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        last = np.maximum(batch.word_end - PIECE_BYTES, batch.word_start)
        self.start = np.minimum(np.repeat(batch.word_start, parts) + part * PIECE_STEP, np.repeat(last, parts))
        self.end = np.minimum(self.start + PIECE_BYTES, np.repeat(batch.word_end, parts))
        self.text = np.repeat(self.text, parts)
        self.data = batch.data
        self.codes = _CODES[batch.data]

    def __len__(self) -> int:
        return len(self.start)

    def subsequences(self) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """(weight, first position, code) of the subsequences of each gap pattern, over all data.

        Those that leave their word are included; `inside` tells how many of a word count.
        """
        for middle, last in GAPS:
            n = max(0, len(self.codes) - last)
            code = self.codes[:n] << 12 | self.codes[middle : middle + n] << 6 | self.codes[last : last + n]
            yield DECAY ** (last + 1), last, code

    def norms(self) -> np.ndarray:
        length = self.end - self.start
        squares = sum(DECAY ** (2 * last + 2) * np.maximum(length - last, 0) for _, last in GAPS)
        return np.sqrt(np.maximum(squares, 1e-9))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Inner product of each normalised word with weights by subsequence."""
        total = np.zeros(len(self))
        for factor, last, code in self.subsequences():
            sums = np.concatenate([[0.0], np.cumsum(weights[code], dtype=np.float64)])
            stop = np.maximum(self.end - last, self.start)
            inside = stop > self.start
            total[inside] += factor * (sums[stop[inside]] - sums[self.start[inside]])
        return total / self.norms()


def _without(data: np.ndarray, offsets: np.ndarray, drop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    before = np.concatenate([[0], np.cumsum(drop)])
    return data[~drop], offsets - before[offsets]


def _feature_matrix(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, subsequence code, weight) of the normalised features of single words."""
    batch = Words(TextBatch(pa.array(words, pa.string())))
    rows, codes, values = [], [], []
    norms = batch.norms()
    for factor, last, code in batch.subsequences():
        counts = np.maximum(batch.end - batch.start - last, 0)
        piece = np.repeat(np.arange(len(batch)), counts)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + batch.start[piece]
        rows.append(batch.text[piece])
        codes.append(code[at])
        values.append(factor / norms[piece])
    return np.concatenate(rows), np.concatenate(codes), np.concatenate(values)


def _kernel(words: list[str], landmarks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel of words and landmarks; also the landmarks' features, and the codes they are of."""
    row, code, value = _feature_matrix(landmarks)
    used, column = np.unique(code, return_inverse=True)
    features = np.zeros((len(used), len(landmarks)))
    np.add.at(features, (column, row), value)
    row, code, value = _feature_matrix(words)
    at = np.minimum(np.searchsorted(used, code), len(used) - 1)
    known = used[at] == code
    out = np.zeros((len(words), len(landmarks)))
    row, at, value = row[known], at[known], value[known]
    order = np.argsort(row, kind="stable")
    for part in np.array_split(order, max(1, len(order) // 4_000)):
        np.add.at(out, row[part], features[at[part]] * value[part, None])
    return out, features, used


def train_machine(words: list[str], insulting: np.ndarray, landmarks: list[str]) -> tuple[np.ndarray, float]:
    """Fits the support vector machine; returns a weight per subsequence and the bias.

    Squared hinge loss with both classes of equal weight, by Newton steps on the rows inside the
    margin.
    """
    kernel, features, used = _kernel(words, landmarks)
    own = _kernel(landmarks, landmarks)[0]
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    keep = values > 1e-6 * values[-1]
    project = vectors[:, keep] / np.sqrt(values[keep])
    x = np.column_stack([kernel @ project, np.ones(len(words))])
    y = np.where(insulting, 1.0, -1.0)
    cost = np.where(insulting, 0.5 / max(insulting.sum(), 1), 0.5 / max((~insulting).sum(), 1))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = y * (x @ w) < 1
        a = x[active] * cost[active, None]
        new = np.linalg.solve(a.T @ x[active] + 1e-6 * np.eye(len(w)), a.T @ y[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    weights = np.zeros(1 << 18, dtype=np.float32)
    weights[used] = features @ (project @ w[:-1])
    return weights, float(w[-1])


@dataclass(frozen=True)
class ToxicityModel:
    """Subsequence weights, and the logistic curve from a text's highest value to its score."""

    weights: np.ndarray
    slope: float
    middle: float

    def highest(self, texts: TextBatch) -> np.ndarray:
        words = Words(texts)
        out = np.full(len(texts), -2.0)
        np.maximum.at(out, words.text, np.maximum(words.scores(self.weights), -2.0))
        return out

    def score(self, texts: TextBatch) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (self.highest(texts) - self.middle)))


def _text_words(texts: DataFrame) -> DataFrame:
    """The distinct words of each text, as the model reads them, each with the word before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = Words(TextBatch(part.column("text")))
                data = words.data.tobytes().lower()
                ranges = zip(words.start.tolist(), words.end.tolist(), strict=True)
                names = [data[a:b].decode(errors="ignore") for a, b in ranges]
                found = dict(zip(zip(words.text.tolist(), names, strict=True), ["", *names], strict=False))
                toxic = part.column("toxic").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([word for _, word in found], pa.string()),
                        pa.array(found.values(), pa.string()),
                        pa.array([toxic[i] for i, _ in found], pa.int64()),
                    ],
                    names=["word", "previous", "toxic"],
                )

    return map_batches(_labelled(texts), run, "word string, previous string, toxic bigint")


def _labelled(texts: DataFrame) -> DataFrame:
    return texts.select("text", F.col("toxic").cast("bigint").alias("toxic"))


def _highest_values(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                highest = shared.value.highest(TextBatch(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.array(highest)], names=["toxic", "highest"]
                )

    return map_batches(
        _labelled(texts), run, "toxic bigint, highest double"
    )


def _calibrate(highest: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve, by Newton steps on smoothed targets."""
    n1, n0 = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([highest, np.ones(len(highest))])
    w = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * w)
        w += step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    slope = max(float(w[0]), 1e-3)
    return slope, -float(w[1]) / slope


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Trains on the labelled documents, at most MAX_TRAINING_TEXTS of them.

    `labels` has doc_id and toxic (0 or 1); null labels are left out. If the labels, or the words
    of the toxic texts, do not tell two classes apart, the model gives every text a score near 0.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(MAX_TRAINING_TEXTS)
    # the sample has a fixed bound, so it is sent to the texts
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = stored(texts.dropDuplicates(["text"]).select("text", "toxic"), "toxicity-sample")
    n_toxic = texts.where("toxic = 1").count()
    # near copies repeat a word with its neighbours, so a word counts once for each neighbour
    counts = _text_words(texts).groupBy("word").agg(
        F.count_distinct(F.when(F.col("toxic") == 1, F.col("previous"))).alias("bad"),
        F.sum(1 - F.col("toxic")).alias("good"),
    )
    counts = stored(counts, "toxicity-words")
    least = max(5, n_toxic // 200)
    insults = _words(counts.where((F.col("bad") >= least) & (F.col("bad") >= 4 * F.col("good"))), F.desc("bad"))
    others = _words(counts.where("good >= 2"), F.xxhash64("word"))
    if not insults or not others:
        return ToxicityModel(np.zeros(1 << 18, dtype=np.float32), 1.0, 8.0)
    # each insult also with a foreign character in the middle
    insults += [f"{x[: len(x) // 2]}x{x[len(x) // 2 :]}" for x in insults]
    landmarks = _landmarks(insults) + _landmarks(others)
    model = _fit_words(insults, others, landmarks)
    # clean words that look most like insults are added as negative examples
    scored = _score_words(counts.where("good > 0 AND bad = 0"), model)
    others += [x for x in _words(scored.where("value > -0.8"), F.desc("value")) if x not in set(others)]
    model = _fit_words(insults, others, landmarks)
    table = _highest_values(texts, model).toPandas()
    slope, middle = _calibrate(table["highest"].to_numpy(), table["toxic"].to_numpy() == 1)
    return ToxicityModel(model.weights, slope, middle)


def _words(counts: DataFrame, order: Column) -> list[str]:
    rows = counts.where("word <> ''").orderBy(order, "word").select("word").limit(MAX_TRAINING_WORDS)
    return [x.word for x in rows.collect()]


def _landmarks(words: list[str]) -> list[str]:
    return words[:: max(1, -(-len(words) * 2 // LANDMARKS))]


def _fit_words(insults: list[str], others: list[str], landmarks: list[str]) -> ToxicityModel:
    insulting = np.arange(len(insults) + len(others)) < len(insults)
    weights, bias = train_machine(insults + others, insulting, landmarks)
    return ToxicityModel(weights, 1.0, -bias)


def _score_words(words: DataFrame, model: ToxicityModel) -> DataFrame:
    """The machine's value of each word: above 0, it looks like an insult."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = shared.value.highest(TextBatch(batch.column("word"))) - shared.value.middle
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(value)], names=["word", "value"])

    return map_batches(words.select("word"), run, "word string, value double")


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, from 0 to 1, of each document.

    Null texts and texts without words score as a text of harmless words does. Repeated rows are
    scored one by one; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                score = shared.value.score(TextBatch(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    return map_batches(documents.select("doc_id", "text"), run, "doc_id bigint, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on the labels that are not held out."""
    documents = documents_table(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(documents, labels.where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
