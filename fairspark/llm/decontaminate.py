"""Benchmark decontamination: find evaluation items inside training documents.

Every run of 13 words of a benchmark item is a window; an item with fewer words is one window.
The windows are hashed and broadcast, each document is scanned once, and every hash hit is
verified word by word. Words are runs of letters and digits after lower-casing A-Z, so case,
punctuation and line breaks do not hide a copy.

The broadcast is bounded: a benchmark larger than `BLOCK_BYTES` is searched in blocks, one
scan step per block, and documents are checkpointed between groups of blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.llm.tables import documents_table, map_batches
from fairspark.llm.textbatch import ALPHANUMERIC, RangeHasher, TextBatch, text_slices

WINDOW_WORDS = 13
#: Most bytes of benchmark text in one broadcast set of windows.
BLOCK_BYTES = 8 << 20
#: Scan steps that run in one stage.
STEPS_PER_STAGE = 4

_SPANS = "array<struct<start: bigint, end: bigint>>"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Windows:
    """The windows of one length, sorted by hash; each item has a window once."""

    keys: np.ndarray
    first_word: np.ndarray
    item: np.ndarray
    maybe: np.ndarray


class WindowSet:
    """Hashed windows of a block of benchmark items, with the block's words for verification.

    It is held in flat arrays of about 6 bytes for each byte of text, as every Python worker has one.
    """

    def __init__(self, items: list[tuple[int, str]]):
        texts = TextBatch(pa.array([text for _, text in items], pa.string()))
        texts.find_words(ALPHANUMERIC)
        self._keep_words(texts)
        self.ids = np.array([item for item, _ in items], dtype=np.int64)
        hasher = RangeHasher(texts.word_hashes(lower=True))
        left = texts.words_left()
        # how many words the whole text has, for each of its words
        whole = np.repeat(np.diff(texts.first_word), np.diff(texts.first_word))
        self.by_length: dict[int, Windows] = {}
        for size in range(1, WINDOW_WORDS + 1):
            full = size == WINDOW_WORDS
            starts = np.flatnonzero((left >= size) & ((whole >= size) if full else (whole == size)))
            if len(starts):
                self.by_length[size] = self._windows(hasher(starts, starts + size), starts, texts.text_of_word(starts), size)

    def _keep_words(self, texts: TextBatch) -> None:
        """Sets `words`, all lower-cased words with a blank after each, and `at`, where each starts."""
        sizes = texts.word_end - texts.word_start
        self.at = np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.uint32)
        words = np.full(int(self.at[-1]), 32, dtype=np.uint8)
        target = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)
        words[target] = texts.data[ALPHANUMERIC[texts.data]]
        self.words = words.tobytes().lower()

    def _windows(self, keys: np.ndarray, starts: np.ndarray, items: np.ndarray, size: int) -> Windows:
        order = np.lexsort((items, keys))
        keys, starts, items = keys[order], starts[order], items[order]
        keep = np.ones(len(keys), dtype=bool)
        for i in np.flatnonzero((keys[1:] == keys[:-1]) & (items[1:] == items[:-1])) + 1:
            keep[i] = self.window(starts[i], size) != self.window(starts[i - 1], size)
        maybe = np.zeros(_FILTER_MASK + 1, dtype=bool)
        maybe[keys & np.uint64(_FILTER_MASK)] = True
        return Windows(keys[keep], starts[keep].astype(np.uint32), items[keep].astype(np.uint32), np.packbits(maybe))

    def window(self, first: int, size: int) -> bytes:
        return self.words[self.at[first] : self.at[first + size] - 1]

    def hits(self, texts: TextBatch) -> Iterator[tuple[int, int, list[int]]]:
        """(first word, number of words, item ids) of every verified window in the texts."""
        hasher = RangeHasher(texts.word_hashes(lower=True))
        left = texts.words_left()
        for size, windows in self.by_length.items():
            starts = np.flatnonzero(left >= size)
            keys = hasher(starts, starts + size)
            bits = keys & np.uint64(_FILTER_MASK)
            maybe = np.flatnonzero(windows.maybe[bits >> np.uint64(3)] >> (~bits & np.uint64(7)).astype(np.uint8) & 1)
            starts, keys = starts[maybe], keys[maybe]
            low, high = (np.searchsorted(windows.keys, keys, side) for side in ("left", "right"))
            found = np.flatnonzero(high > low)
            for start, a, b in zip(starts[found].tolist(), low[found].tolist(), high[found].tolist(), strict=True):
                words = window_words(texts, start, size)
                same = [self.window(first, size) == words for first in windows.first_word[a:b].tolist()]
                if any(same):
                    yield start, size, self.ids[windows.item[a:b][same]].tolist()


_FILTER_MASK = (1 << 22) - 1


def window_words(texts: TextBatch, start: int, size: int) -> bytes:
    """The lower-cased words of a window, joined by single spaces."""
    data = texts.data
    ranges = zip(texts.word_start[start : start + size], texts.word_end[start : start + size])
    return b" ".join(data[a:b].tobytes().lower() for a, b in ranges)


def _blocks(benchmark: DataFrame) -> Iterator[WindowSet]:
    """Reads the benchmark as a stream of blocks, so that only one is held at a time."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", "text").dropna().toLocalIterator():
        if size and size + len(text) > BLOCK_BYTES:
            yield WindowSet(block)
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield WindowSet(block)


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where benchmark items occur in each document.

    Returns one row per input row: doc_id, n_words, spans (merged ranges of hit words, end
    exclusive), item_ids (sorted, of items with a window in the text), n_hit, and contaminated,
    true when at least one word and at least 5% of all words are hit. Null and empty texts have
    no words and are never contaminated. Items without words or without an id are skipped.
    Repeated rows are judged one by one; other columns are ignored.
    """
    spark = documents.sparkSession
    found = documents.select(
        "doc_id",
        "text",
        F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast(_SPANS).alias("spans"),
        F.array().cast("array<bigint>").alias("item_ids"),
    )
    for step, windows in enumerate(_blocks(benchmark), 1):
        found = map_batches(found, _scan(spark.sparkContext.broadcast(windows)), found.schema)
        if step % STEPS_PER_STAGE == 0:
            found = found.checkpoint()
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return (
        found.drop("text")
        .withColumn("n_hit", n_hit)
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def _scan(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = TextBatch(part.column("text"))
                texts.find_words(ALPHANUMERIC)
                spans = part.column("spans").to_pylist()
                items = part.column("item_ids").to_pylist()
                new, owned = defaultdict(list), defaultdict(set)
                for start, size, owners in windows.value.hits(texts):
                    i = int(texts.text_of_word(start))
                    at = start - int(texts.first_word[i])
                    new[i].append((at, at + size))
                    owned[i].update(owners)
                for i, ranges in new.items():
                    spans[i] = _merged(ranges + [(x["start"], x["end"]) for x in spans[i]])
                    items[i] = sorted(owned[i].union(items[i]))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text"),
                        pa.array(np.diff(texts.first_word), pa.int64()),
                        pa.array(spans, _SPAN_TYPE),
                        pa.array(items, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "text", "n_words", "spans", "item_ids"],
                )

    return run


def _items_digest(items: Column) -> Column:
    names = F.array_sort(F.transform(items, lambda x: x.cast("string")))
    return F.sha2(F.concat_ws(",", names), 256)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document: hit words, matched items and the verdict."""
    found = find_contamination(
        documents_table(spark, data_dir),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _items_digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
        "spans",
    )
