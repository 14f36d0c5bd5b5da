"""Packs tokenised documents into training sequences with a fixed mixture of sources.

Every source is a queue of tokens. Deficit round-robin fills each sequence: a source earns its
share of the window, gives whole tokens, and carries the rest to the next window. So each window
has the corpus-wide proportions, and all queues run dry together.

The token streams are first cut into chunks, each with its share of every source, so that chunks
are filled in parallel. The shares are cut from running totals, which carries each source's
fraction from one chunk to the next. A chunk has a bounded number of tokens, however large a
source or a document is.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fairspark.llm.tables import documents_table, map_batches, stored
from fairspark.llm.textbatch import text_slices

SEQUENCE_TOKENS = 2048
#: Full sequences that one task fills at a time.
SEQUENCES_PER_CHUNK = 512
END_OF_TEXT = 1
#: Words whose ids a worker remembers.
CACHED_WORDS = 1_000_000

_ID = np.dtype("<u4")


# A-Z lower-cased, and each kind of white space as a space
_PLAIN = bytes(x + 32 if 65 <= x <= 90 else 32 if x in b"\t\n\r" else x for x in range(256))
#: Letters below this are normalised as they are.
_BEYOND_LATIN = "\u0250"


def _byte_symbols() -> list[str]:
    """The character by which byte-level vocabularies name each byte: itself if it is visible, else
    the next one from 256 on."""
    hidden = [x for x in range(256) if not (33 <= x <= 126 or 161 <= x <= 172 or x >= 174)]
    return [chr(256 + hidden.index(x)) if x in hidden else chr(x) for x in range(256)]


_SYMBOLS = _byte_symbols()


class WordTokenizer(dict):
    """Token ids by a vocabulary that ignores case and drops white space.

    No token reaches over white space there, so the ids of a text are those of its words in a row. This
    dictionary holds the ids of the words that were seen before. Special tokens such as <|endoftext|> are
    found in the text as it is written, before its words are.
    """

    def __init__(self, path: str, dtype: np.dtype = _ID):
        self.tokenizer = Tokenizer.from_file(path)
        # words are lower-cased first, which must not make a special token of <|ENDOFTEXT|>
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.code = {2: "H", 4: "I"}[dtype.itemsize]
        added = self.tokenizer.get_added_tokens_decoder().items()
        self.special = {x.content: array(self.code, [i]).tobytes() for i, x in added if x.special}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.borders = re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    def __call__(self, text: str) -> bytes:
        """Little-endian unsigned ids of a text."""
        if any(x in text for x in self.special):
            parts = self.borders.split(text)
            return b"".join(self.special[x] if x in self.special else self._plain_ids(x) for x in parts)
        return self._plain_ids(text)

    def _plain_ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().translate(_PLAIN).split(b" ")))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(string.punctuation)
        if letters != text and _ends_in_letter(letters):
            # letters never share a token with the marks behind them
            marks = text[len(letters) :].encode()
            ids = self[letters.encode()] + self[marks]
        elif text.isalpha() and max(text) < _BEYOND_LATIN and text == text.lower():
            # a single lower-case word needs no normalising and splitting
            symbols = text if text.isascii() else word.decode("latin-1").translate(_SYMBOLS)
            ids = array(self.code, [x.id for x in self.model.tokenize(symbols)]).tobytes()
        else:
            ids = array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


def _ends_in_letter(text: str) -> bool:
    """Whether a text still ends in a letter once it is normalised.

    Some letters turn into a letter and a mark: a capital I with a dot when it is lower-cased, some
    Indic and Hebrew letters when they are composed.
    """
    return unicodedata.normalize("NFC", text[-1:]).lower()[-1:].isalpha()


@lru_cache(maxsize=2)
def word_tokenizer(path: str, dtype: np.dtype) -> WordTokenizer:
    """This worker's tokenizer, with the words it has seen in earlier tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path, dtype)


def id_type(tokenizer_path: str) -> np.dtype:
    """The smallest type that holds each id of a vocabulary."""
    return np.dtype("<u2") if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else _ID


def tokenize(documents: DataFrame, tokenizer_path: str, dtype: np.dtype = _ID) -> DataFrame:
    """Ids of each document as little-endian `dtype`, ended by END_OF_TEXT, and its place in the task's
    source queues.

    Returns doc_id, source (null as empty), ids, doc_tokens, task, and before: tokens that earlier
    documents of the same source have in this task. Store the result before using the places.
    """
    end = np.array([END_OF_TEXT], dtype).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path, dtype)
        task = TaskContext.get().partitionId()
        seen: dict[str, int] = {}
        for batch in batches:
            for part in text_slices(batch):
                ids = [encode(x or "") + end for x in part.column("text").to_pylist()]
                sources = [x or "" for x in part.column("source").to_pylist()]
                sizes = [len(x) // dtype.itemsize for x in ids]
                before = []
                for source, size in zip(sources, sizes, strict=True):
                    before.append(seen.get(source, 0))
                    seen[source] = before[-1] + size
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sources, pa.string()),
                        pa.array(ids, pa.binary()),
                        pa.array(sizes, pa.int64()),
                        pa.array([task] * len(ids), pa.int64()),
                        pa.array(before, pa.int64()),
                    ],
                    names=["doc_id", "source", "ids", "doc_tokens", "task", "before"],
                )

    schema = "doc_id bigint, source string, ids binary, doc_tokens bigint, task bigint, before bigint"
    return map_batches(documents.select("doc_id", "source", "text"), run, schema)


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Cuts documents into pieces and lays them into sequences of at most SEQUENCE_TOKENS.

    Returns one row per piece: doc_id, source, start (tokens of its document before it), length,
    doc_tokens, sequence_id, offset (its place in the sequence) and ids (little-endian unsigned
    32-bit). Each token of each document lies in exactly one piece, offsets have no gaps, and a
    sequence is full or holds a power of two of tokens, so nothing needs padding. Null and empty
    texts still have their end token. Repeated rows are packed each; other columns are ignored.
    """
    dtype = id_type(tokenizer_path)
    tokens = stored(tokenize(documents, tokenizer_path, dtype), "tokens")
    places = tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("n"))
    total = places.agg(F.sum("n")).first()[0] or 0
    chunks = max(1, round(total / (SEQUENCE_TOKENS * SEQUENCES_PER_CHUNK)))
    # a queue holds the source's tokens of all tasks in turn; these rows are one per task and source
    places = places.selectExpr(
        "source",
        "task",
        "sum(n) OVER (PARTITION BY source ORDER BY task) - n AS queue_start",
        "sum(n) OVER (PARTITION BY source) AS queue_tokens",
    )
    # as a table its size is known, so Spark moves the tokens for the join only if it is large
    places = stored(places, "places")
    # chunk c has the tokens from queue_tokens * c / chunks on, in decimals as products may be large
    width = dtype.itemsize
    pieces = (
        tokens.join(places, ["source", "task"])
        .withColumn("at", F.col("queue_start") + F.col("before"))
        .withColumns({"first": _chunk_of("at", chunks), "last": _chunk_of("at + doc_tokens - 1", chunks)})
        .withColumn("chunk", F.explode(F.sequence("first", "last")))
        .withColumn("start", F.greatest(F.lit(0), _chunk_start("chunk", chunks) - F.col("at")))
        .withColumn("end", F.least("doc_tokens", _chunk_start("chunk + 1", chunks) - F.col("at")))
        .select(
            "chunk",
            "source",
            (F.col("at") + F.col("start")).alias("at"),
            "doc_id",
            "start",
            "doc_tokens",
            F.substr(
                "ids", (F.col("start") * width + 1).cast("int"), ((F.col("end") - F.col("start")) * width).cast("int")
            ).alias("ids"),
        )
    )
    return pieces.groupBy("chunk").applyInArrow(lambda table: _fill_chunk(table, dtype), _PIECES_SQL)


def _chunk_start(chunk: str, chunks: int):
    return F.expr(f"cast(queue_tokens AS decimal(19, 0)) * ({chunk}) div {chunks}")


def _chunk_of(at: str, chunks: int):
    return F.expr(f"(cast({at} + 1 AS decimal(19, 0)) * {chunks} - 1) div queue_tokens")


def window_sizes(total: int) -> np.ndarray:
    """Full sequences, then one for each power of two in what is left."""
    full, rest = divmod(total, SEQUENCE_TOKENS)
    powers = [1 << i for i in reversed(range(SEQUENCE_TOKENS.bit_length())) if rest >> i & 1]
    return np.array([SEQUENCE_TOKENS] * full + powers, dtype=np.int64)


def deficit_round_robin(queues: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Tokens that each window takes from each queue; rows add up to the windows, columns to the
    queues.

    A queue earns its share of every window. It gives the whole tokens it has earned, and its
    deficit is carried over; the few that are then missing come from the largest deficits.
    """
    share = queues / queues.sum()
    left = queues.astype(np.int64).copy()
    deficit = np.zeros(len(queues))
    taken = np.zeros((len(windows), len(queues)), dtype=np.int64)
    for row, window in zip(taken, windows, strict=True):
        deficit += share * window
        row += np.clip(np.floor(deficit).astype(np.int64), 0, left)
        while (missing := window - row.sum()) != 0:
            if missing > 0:
                order = np.argsort(row - deficit, kind="stable")
                order = order[left[order] > row[order]][:missing]
                row[order] += 1
            else:
                order = np.argsort(deficit - row, kind="stable")
                row[order[row[order] > 0][:-missing]] -= 1
        left -= row
        deficit -= row
    return taken


_PIECES_SQL = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def _fill_chunk(table: pa.Table, dtype: np.dtype) -> pa.Table:
    """Lays the pieces of a chunk, with ids of the given type, into its sequences."""
    table = table.sort_by([("source", "ascending"), ("at", "ascending")])
    sizes = pc.binary_length(table["ids"]).to_numpy().astype(np.int64) // dtype.itemsize
    sources, of = np.unique(table["source"].to_numpy(zero_copy_only=False), return_inverse=True)
    queues = np.bincount(of, weights=sizes, minlength=len(sources)).astype(np.int64)
    windows = window_sizes(int(queues.sum()))
    taken = deficit_round_robin(queues, windows)
    # tokens of the chunk in queue order; both documents and windows cut them
    row_end = np.cumsum(sizes)
    queue_start = np.cumsum(queues) - queues
    part_end = (queue_start[:, None] + np.cumsum(taken, axis=0).T).ravel()
    cuts = np.unique(np.concatenate([[0], row_end, part_end]))
    begin, length = cuts[:-1], np.diff(cuts)
    row = np.searchsorted(row_end, begin, side="right")
    part = np.searchsorted(part_end, begin, side="right")
    queue, window = np.divmod(part, len(windows))
    offset = (np.cumsum(taken, axis=1) - taken)[window, queue] + begin - (part_end[part] - taken[window, queue])
    skipped = begin - (row_end - sizes)[row]
    data = np.frombuffer(b"".join(table["ids"].to_pylist()), dtype).astype(_ID).tobytes()
    width = _ID.itemsize
    ids = [data[a * width : b * width] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    chunk = table["chunk"][0].as_py()
    # a chunk has at most one and a half times SEQUENCES_PER_CHUNK, and a few short ones
    first = chunk * 4 * SEQUENCES_PER_CHUNK
    return pa.table(
        {
            "doc_id": table["doc_id"].take(pa.array(row)),
            "source": table["source"].take(pa.array(row)),
            "start": table["start"].to_numpy()[row] + skipped,
            "length": length,
            "doc_tokens": table["doc_tokens"].take(pa.array(row)),
            "sequence_id": first + window,
            "offset": offset,
            "ids": pa.array(ids, pa.binary()),
        }
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(documents_table(spark, data_dir), path)
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )
