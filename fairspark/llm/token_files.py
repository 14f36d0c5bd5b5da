"""Token ids of a corpus in compact binary files, in the order of the documents.

A file holds the ids of a range of documents in blocks of BLOCK_IDS. Each block is transposed: its
planes hold the first byte (or bit) of every id, then the second, and so on. Ids of frequent words
are small, so the upper planes are nearly constant, and each plane is compressed on its own with
zstandard. An index at the end of the file tells where the planes of each block lie and where each
document ends, so a reader decodes only the blocks it needs.

Spark's own writer commits the files, so they may lie in any store, and a lost executor leaves no
half-written ones. It ends every record with a line feed, which belongs to the format:

    block planes \\n  block planes \\n  ...  index  length of the index (8 bytes)  MAGIC \\n
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.llm.packing import END_OF_TEXT, id_type, word_tokenizer
from fairspark.llm.tables import documents_table, map_batches, stored
from fairspark.llm.textbatch import text_slices
from fairspark.sources.workspace import run_dir

#: Ids in one block, the least that a reader decodes.
BLOCK_IDS = 1 << 16
#: Text of the documents in one file, about.
FILE_TEXT_BYTES = 1 << 26
MAGIC = b"IDPLANES"


def to_planes(values: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """The compressed planes of an array of integers, lowest byte or bit first.

    `plane_bits` is 8 for byte planes or 1 for bit planes.
    """
    width = values.dtype.itemsize
    planes = values.astype(values.dtype.newbyteorder("<")).view(np.uint8).reshape(-1, width)
    if plane_bits == 1:
        planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little"), axis=0)
    compress = zstandard.ZstdCompressor().compress
    return [compress(np.ascontiguousarray(plane)) for plane in planes.T]


def from_planes(planes: list[bytes], count: int, plane_bits: int = 8) -> np.ndarray:
    """The unsigned integers that `to_planes` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    columns = np.stack([np.frombuffer(expand(x), dtype=np.uint8) for x in planes], axis=1)
    if plane_bits == 1:
        columns = np.packbits(np.unpackbits(columns, axis=0, count=count), axis=1, bitorder="little")
    width = columns.shape[1]
    return np.ascontiguousarray(columns).view(f"<u{width}").reshape(count)


class TokenFileWriter:
    """Turns the ids of documents, given in order, into the records of one file."""

    def __init__(self, number: int, dtype: np.dtype, plane_bits: int = 8):
        self.number, self.dtype, self.plane_bits = number, dtype, plane_bits
        self.waiting = bytearray()
        self.position = 0
        self.blocks: list[list[int]] = []
        self.doc_ids: list[int | None] = []
        self.sizes: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.sizes.append(len(ids) // self.dtype.itemsize)
        self.waiting += ids

    def full_blocks(self, least: int = BLOCK_IDS) -> Iterator[bytes]:
        """Records of the blocks that have at least so many ids by now."""
        ids = np.frombuffer(bytes(self.waiting), self.dtype)
        done = 0
        while len(ids) - done >= least:
            block = ids[done : done + BLOCK_IDS]
            done += len(block)
            yield self._record(to_planes(block, self.plane_bits))
        del self.waiting[: done * self.dtype.itemsize]

    def close(self) -> Iterator[bytes]:
        """The last block and the index."""
        if self.waiting:
            yield from self.full_blocks(1)
        # nulls come first and have no number of their own
        unnamed = sum(x is None for x in self.doc_ids)
        columns = [np.array(self.doc_ids[unnamed:], np.int64), np.array(self.sizes, np.int64)]
        tables = [to_planes(x) for x in columns]
        index = {
            "number": self.number,
            "width": self.dtype.itemsize,
            "plane_bits": self.plane_bits,
            "ids": int(sum(self.sizes)),
            "documents": len(self.sizes),
            "unnamed": unnamed,
            "blocks": self.blocks,
            "tables": [[len(x) for x in planes] for planes in tables],
        }
        head = json.dumps(index).encode() + b"\n"
        body = head + b"".join(x for planes in tables for x in planes)
        yield body + len(body).to_bytes(8, "little") + MAGIC

    def _record(self, planes: list[bytes]) -> bytes:
        self.blocks.append([self.position, *map(len, planes)])
        record = b"".join(planes)
        self.position += len(record) + 1
        return record


class TokenFile:
    """Reads a file from its bytes, which may be a memory map."""

    def __init__(self, content: bytes | memoryview):
        self.content = memoryview(content)
        end = len(self.content) - 1 - len(MAGIC)
        if end < 8 or self.content[end:-1] != MAGIC:
            raise ValueError("not a complete file of token ids")
        size = int.from_bytes(self.content[end - 8 : end], "little")
        body = bytes(self.content[end - 8 - size : end - 8])
        head, self._tables = body.split(b"\n", 1)
        self.index = json.loads(head)

    def __len__(self) -> int:
        return self.index["ids"]

    @cached_property
    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """Ids of the documents, and the position of each one's first token, with the end at last."""
        unnamed, count = self.index["unnamed"], self.index["documents"]
        names, sizes = self.index["tables"]
        doc_ids = from_planes(_cut(self._tables, 0, names), count - unnamed).view(np.int64)
        lengths = from_planes(_cut(self._tables, sum(names), sizes), count).view(np.int64)
        return [None] * unnamed + doc_ids.tolist(), np.concatenate([[0], np.cumsum(lengths)])

    def block(self, number: int) -> np.ndarray:
        position, *sizes = self.index["blocks"][number]
        count = min(BLOCK_IDS, len(self) - number * BLOCK_IDS)
        return from_planes(_cut(self.content, position, sizes), count, self.index["plane_bits"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Token ids of a range of positions in this file."""
        if end <= start:
            return np.zeros(0, f"<u{self.index['width']}")
        first = start // BLOCK_IDS
        blocks = [self.block(x) for x in range(first, (end - 1) // BLOCK_IDS + 1)]
        return np.concatenate(blocks)[start - first * BLOCK_IDS : end - first * BLOCK_IDS]

    def checksums(self) -> list[int]:
        """crc32 of each document's ids as unsigned 32-bit integers, read block by block."""
        _, starts = self.documents
        sums = [0] * (len(starts) - 1)
        for number in range(len(self.index["blocks"])):
            low = number * BLOCK_IDS
            data = memoryview(self.block(number).astype("<u4").tobytes())
            high = low + len(data) // 4
            first = int(np.searchsorted(starts, low, side="right")) - 1
            last = int(np.searchsorted(starts, high, side="left"))
            cuts = np.clip(starts[first : last + 1], low, high).tolist()
            for doc, a, b in zip(range(first, last), cuts[:-1], cuts[1:], strict=True):
                sums[doc] = zlib.crc32(data[(a - low) * 4 : (b - low) * 4], sums[doc])
        return sums


def _cut(data: bytes | memoryview, position: int, sizes: list[int]) -> list[bytes]:
    ends = np.cumsum([position, *sizes]).tolist()
    return [bytes(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, plane_bits: int = 8) -> None:
    """Writes the ids of all documents, each ended by END_OF_TEXT, to a new folder.

    Files are numbered by the order of doc_id. Null ids come first; rows that share an id are all
    kept, in an order that depends on their texts only. Null and empty texts have just their end
    token. Other columns are ignored. An empty table gives files without documents.
    """
    dtype = id_type(tokenizer_path)
    end = np.array([END_OF_TEXT], dtype).tobytes()
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path, dtype)
        writer = TokenFileWriter(TaskContext.get().partitionId(), dtype, plane_bits)
        for batch in batches:
            for part in text_slices(batch):
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    writer.add(doc_id, encode(text or "") + end)
                for record in writer.full_blocks():
                    yield _record_batch(record)
        if writer.sizes:
            for record in writer.close():
                yield _record_batch(record)

    # the text's hash also spreads rows that share an id
    ordered = documents.select("doc_id", "text", F.xxhash64("text").alias("place"))
    ordered = ordered.repartitionByRange(1 + size // FILE_TEXT_BYTES, "doc_id", "place")
    records = map_batches(ordered.sortWithinPartitions("doc_id", "place"), run, "record binary")
    # the text writer puts the bytes of a string into the file as they are
    records.select(F.col("record").cast("string")).write.option("lineSep", "\n").text(folder)


def _record_batch(record: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], names=["record"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files, by decoding all of them.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (unsigned, of the
    ids as little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                if not content.as_buffer().size:
                    continue
                file = TokenFile(content.as_buffer())
                doc_ids, starts = file.documents
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([file.index["number"]] * len(doc_ids), pa.int64()),
                        pa.array(doc_ids, pa.int64()),
                        pa.array(starts[:-1]),
                        pa.array(np.diff(starts)),
                        pa.array(file.checksums(), pa.int64()),
                    ],
                    names=["file", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    schema = "file bigint, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint"
    files = spark.read.format("binaryFile").load(folder).select("content")
    rows = stored(map_batches(files, run, schema), "token-file-rows")
    # one row per file
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = stored(sizes.selectExpr("file", "sum(n) OVER (ORDER BY file) - n AS before"), "token-file-places")
    return rows.join(before, "file").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document in the token files of the corpus."""
    folder = run_dir(spark, "llm", "token-files")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(documents_table(spark, data_dir), path, folder)
    return read_token_files(spark, folder)
