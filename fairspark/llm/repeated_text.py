"""Removes passages that occur earlier in the corpus, with suffix arrays.

A byte is removed if a string of MIN_BYTES bytes around it also starts earlier: in a document with a
smaller id, or further up in the same one. The search is exact and takes three steps.

1. Every window of MIN_BYTES has an anchor, its smallest hashed ANCHOR_BYTES-gram. Equal windows have
   equal anchors, so windows need comparing only where anchors are equal. Windows in a row with one
   anchor form a piece. All but the first of equal pieces are repeats.
2. Different pieces with one anchor may still share windows, at the border of a copied passage. Those
   pieces are read again, joined to one text, and a suffix array and Burrows-Wheeler transform of it
   are built. Intervals of suffixes with a common prefix are extended backwards breadth-first, which
   finds common prefixes by increasing length, and the search stops at MIN_BYTES. Each interval that
   is left is a set of equal windows, of which the first is kept.
3. The repeated ranges are cut from the documents.

An anchor with more than GROUP_PIECES different pieces, as the border of a very common passage has, is
not gathered in one task: its windows are compared by their digests instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.llm.tables import documents_table, map_batches, stored
from fairspark.llm.textbatch import RangeHasher, TextBatch, byte_values, run_bounds, text_slices

MIN_BYTES = 100
ANCHOR_BYTES = 32
GROUP_PIECES = 10_000
#: Text that one suffix array covers, about.
BLOCK_BYTES = 1 << 20
#: Pieces among which a task looks for copies before it sends them on.
TASK_PIECES = 400_000

_PIECES = "anchor bigint, content bigint, doc_id bigint, start bigint, windows bigint, repeated boolean"
_RANGES = "doc_id bigint, start bigint, windows bigint"


def anchors(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, RangeHasher]:
    """For each byte where a window starts: its position, and that of the window's anchor."""
    hasher = RangeHasher(byte_values(texts.data))
    n = len(texts.data) - MIN_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), hasher
    at = np.arange(len(texts.data) - ANCHOR_BYTES + 1)
    # hash above, position below: the minimum is the leftmost gram with the smallest hash
    low = np.uint64(0xFFFFFFFF)
    smallest = (hasher(at, at + ANCHOR_BYTES) & ~low) | at.astype(np.uint64)
    width, span = 1, MIN_BYTES - ANCHOR_BYTES + 1
    while 2 * width <= span:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[:n], smallest[span - width : span - width + n])
    starts = np.arange(n)
    size = np.diff(texts.offsets)
    inside = np.repeat(texts.offsets[1:], size)[:n] - starts >= MIN_BYTES
    return starts[inside], (smallest[inside] & low).astype(np.int64), hasher


def pieces(texts: TextBatch) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, start in the text, windows, anchor and content hash."""
    starts, anchor, hasher = anchors(texts)
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    bounds = run_bounds(anchor * (len(texts) + 1) + text)
    first, windows = bounds[:-1], np.diff(bounds)
    begin, anchor, text = starts[first], anchor[first], text[first]
    return (
        text,
        begin - texts.offsets[text],
        windows,
        hasher(anchor, anchor + ANCHOR_BYTES).view(np.int64),
        hasher(begin, begin + windows + MIN_BYTES - 1).view(np.int64),
    )


def _piece_rows(documents: DataFrame) -> DataFrame:
    """All pieces; those that repeat one of the same task are marked and get an anchor at random."""

    def emit(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(x) for x in zip(*found, strict=True)]
        order = np.lexsort(columns[3::-1])
        columns = [x[order] for x in columns]
        repeated = _repeats(columns)
        # repeats need no comparison, so any task may pass them on
        columns[0] = np.where(repeated, columns[1] ^ columns[2] * 0x9E3779B1 ^ columns[3], columns[0])
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(repeated)],
            names=["anchor", "content", "doc_id", "start", "windows", "repeated"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for part in text_slices(batch):
                text, start, windows, anchor, content = pieces(TextBatch(part.column("text")))
                found.append([anchor, content, part.column("doc_id").to_numpy()[text], start, windows])
                size += len(text)
                if size >= TASK_PIECES:
                    yield emit(found)
                    found, size = [], 0
        if size:
            yield emit(found)

    return map_batches(documents.where("doc_id IS NOT NULL").select("doc_id", "text"), run, _PIECES)


def _sorted_out(rows: DataFrame, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Tells apart repeats (kind 1), pieces to compare (2) and pieces of very common anchors (3).

    Pieces that nothing is like are left out. The function reads one anchor after another and holds
    at most `group_pieces` and a batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, written, common = None, 0, None
        for batch in batches:
            new = [x.to_numpy(zero_copy_only=False) for x in batch.columns]
            columns = new if held is None else [np.concatenate(x) for x in zip(held, new, strict=True)]
            if not len(columns[0]):
                continue
            last = run_bounds(columns[0])[-2]
            if columns[0][-1] == common or len(columns[0]) - last > group_pieces:
                common = columns[0][-1]
                yield _with_kind(columns, common, written, len(columns[0]))
                # what follows is only compared with the first piece of the same content
                first = _content_bounds(columns)[-2]
                held, written = [x[first : first + 1] for x in columns], 1
            else:
                yield _with_kind(columns, common, written, last)
                held, written = [x[last:] for x in columns], written if last == 0 else 0
        if held is not None:
            yield _with_kind(held, common, written, len(held[0]))

    ordered = rows.repartition("anchor").sortWithinPartitions("anchor", "content", "doc_id", "start")
    return map_batches(ordered, run, "anchor bigint, doc_id bigint, start bigint, windows bigint, kind bigint")


def _content_bounds(columns: list[np.ndarray]) -> np.ndarray:
    """Bounds of runs of equal pieces; columns are those of _PIECES, sorted."""
    return np.union1d(run_bounds(columns[0]), run_bounds(columns[1]))


def _repeats(columns: list[np.ndarray]) -> np.ndarray:
    """Marks pieces that lie behind the first equal one."""
    doc, start = columns[2:4]
    bounds = _content_bounds(columns)
    first = np.repeat(bounds[:-1], np.diff(bounds))
    return (doc != doc[first]) | (start != start[first])


def _with_kind(columns: list[np.ndarray], common: int | None, low: int, high: int) -> pa.RecordBatch:
    repeated = _repeats(columns) | columns[5]
    original = np.zeros(len(repeated), dtype=bool)
    original[_content_bounds(columns)[:-1]] = True
    original &= ~columns[5]
    bounds = run_bounds(columns[0])
    different = np.add.reduceat(original.astype(np.int64), bounds[:-1])
    kind = np.where(np.repeat(different > 1, np.diff(bounds)), 2, 0)
    if common is not None:
        kind[columns[0] == common] = 3
    # what is left in a run is the same row once more
    kind[~original] = 0
    kind[repeated] = 1
    keep = low + np.flatnonzero(kind[low:high])
    arrays = [pa.array(x[keep]) for x in (columns[0], *columns[2:5], kind)]
    return pa.RecordBatch.from_arrays(arrays, names=["anchor", "doc_id", "start", "windows", "kind"])


def _read_again(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Adds the bytes of the chosen pieces."""
    wanted = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for doc, text, found in zip(*(x.to_pylist() for x in part.columns), strict=True):
                    data = (text or "").encode()
                    for x in found:
                        end = x["start"] + x["windows"] + MIN_BYTES - 1
                        rows.append((x["anchor"], doc, x["start"], data[x["start"] : end]))
                columns = list(zip(*rows, strict=True)) or [()] * 4
                types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                arrays = [pa.array(x, t) for x, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["anchor", "doc_id", "start", "bytes"])

    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    return map_batches(texts, run, "anchor bigint, doc_id bigint, start bigint, bytes binary")


def suffix_order(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes sorted by their first `depth` bytes or more, and the row of each suffix."""
    rank = data.astype(np.int64) + 1
    width = 1
    while True:
        following = np.zeros(len(rank), dtype=np.int64)
        following[:-width] = rank[width:]
        key = rank * (rank.max(initial=0) + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(rank)
        rank[order] = new + 1
        width *= 2
        if width >= min(depth, len(data)) or new[-1] == len(data) - 1:
            row = np.empty_like(order)
            row[order] = np.arange(len(order))
            return order, row


def common_prefix_intervals(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each the number of its interval of equal `length`-byte prefixes.

    The transform gives for each suffix the row of the one that starts a byte earlier. All intervals
    of one length are extended backwards by that byte together: rows that come from one interval with
    one byte form an interval of the next length.
    """
    order, row = suffix_order(data, length)
    first_byte = data[order]
    changes = first_byte[1:] != first_byte[:-1]
    earlier = row[order[order > 0] - 1]
    origin = np.flatnonzero(order > 0)
    interval = np.zeros(len(data), dtype=np.int32)
    extended = np.full(len(data), -1, dtype=np.int32)
    for _ in range(length):
        extended[earlier] = interval[origin]
        new = changes | (extended[1:] != extended[:-1])
        np.cumsum(new, out=interval[1:])
        if interval[-1] == len(data) - 1:
            break
    return order, interval


def repeated_windows(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where windows start that also start earlier; none reaches over an end."""
    if len(data) < MIN_BYTES:
        return np.zeros(0, dtype=np.int64)
    # a last byte of its own lets a window end where the data does
    order, interval = common_prefix_intervals(np.append(data, np.uint8(0)), MIN_BYTES)
    order, interval = order[order < len(data)], interval[order < len(data)]
    end = ends[np.searchsorted(ends, order, side="right")]
    whole = end - order >= MIN_BYTES
    order, interval = order[whole], interval[whole]
    bounds = run_bounds(interval)
    if not len(order):
        return order
    first = np.repeat(np.minimum.reduceat(order, bounds[:-1]), np.diff(bounds))
    return np.sort(order[order != first])


def _shared_windows(texts: DataFrame) -> DataFrame:
    """Repeated windows among different pieces with one anchor, as ranges."""

    def compare(found: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(found)
        rows = list(zip(*(x.to_pylist() for x in table.columns), strict=True))
        # a document that the table holds twice is compared once
        table = table.take([i for i, row in enumerate(rows) if i == 0 or row != rows[i - 1]])
        texts = TextBatch(table["bytes"])
        at = repeated_windows(texts.data, texts.offsets[1:])
        piece = texts.text_at(at)
        # windows in a row become one range
        bounds = run_bounds((at - np.arange(len(at))) * (len(texts) + 1) + piece)
        first = bounds[:-1]
        at, piece = at[first], piece[first]
        start = table["start"].to_numpy()[piece] + at - texts.offsets[piece]
        return pa.RecordBatch.from_arrays(
            [pa.array(table["doc_id"].to_numpy()[piece]), pa.array(start), pa.array(np.diff(bounds))],
            names=["doc_id", "start", "windows"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys = batch.column("anchor").to_numpy()
            sizes = np.cumsum(pc.binary_length(batch.column("bytes")).to_numpy())
            low = 0
            for high in run_bounds(keys)[1:-1].tolist() + [len(keys)]:
                if size + sizes[high - 1] - (sizes[low - 1] if low else 0) < BLOCK_BYTES and high < len(keys):
                    continue
                held.append(batch.slice(low, high - low))
                size += int(sizes[high - 1] - (sizes[low - 1] if low else 0))
                low = high
                if size >= BLOCK_BYTES and high < len(keys):
                    yield compare(held)
                    held, size = [], 0
        if held:
            yield compare(held)

    ordered = texts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    return map_batches(ordered, run, _RANGES)


def _common_windows(texts: DataFrame, group_pieces: int) -> DataFrame:
    """Repeated windows of very common anchors, each compared by its digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "bytes"):
                texts = TextBatch(part.column("bytes"))
                at = np.arange(len(texts.data))
                piece = texts.text_at(at)
                inside = texts.offsets[piece + 1] - at >= MIN_BYTES
                at, piece = at[inside], piece[inside]
                digest = pa.array(RangeHasher(byte_values(texts.data))(at, at + MIN_BYTES).view(np.int64))
                start = part.column("start").to_numpy()[piece] + at - texts.offsets[piece]
                yield pa.RecordBatch.from_arrays(
                    [
                        digest,
                        digest,
                        part.column("doc_id").take(pa.array(piece)),
                        pa.array(start),
                        pa.array(np.ones(len(at), dtype=np.int64)),
                        pa.array(np.zeros(len(at), dtype=bool)),
                    ],
                    names=["anchor", "content", "doc_id", "start", "windows", "repeated"],
                )

    return _sorted_out(map_batches(texts, run, _PIECES), group_pieces).where("kind = 1")


def repeated_ranges(documents: DataFrame, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Byte ranges of each document in which every MIN_BYTES-byte string also starts earlier.

    Returns doc_id, start and windows: the strings from `start` on, so many in a row, are repeats.
    Ranges may overlap.
    """
    found = stored(_sorted_out(_piece_rows(documents), group_pieces), "pieces")
    ranges = ["doc_id", "start", "windows"]
    shared = _shared_windows(_read_again(documents, found.where("kind = 2")))
    common = _common_windows(_read_again(documents, found.where("kind = 3")), group_pieces)
    return found.where("kind = 1").select(*ranges).union(shared).union(common.select(*ranges))


def remove_repeated_text(documents: DataFrame, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Cuts repeated passages out of all documents.

    Returns one row per input row: doc_id; n_bytes of the text in UTF-8; removed, the cut byte ranges
    as an array of (start, end); and kept, the other bytes. Strings are judged on the input, not on
    what is left. A null text is empty. Rows without a doc_id stay whole and are no one's original;
    rows that share a doc_id and a text are not repeats of each other. Other columns are ignored.
    """
    ranges = stored(repeated_ranges(documents, group_pieces), "repeated-ranges")
    by_document = ranges.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                rows = []
                for doc, text, found in zip(*(x.to_pylist() for x in part.columns), strict=True):
                    data = (text or "").encode()
                    removed, kept = cut(data, [(x["start"], x["start"] + x["windows"] + MIN_BYTES - 1) for x in found or ()])
                    rows.append({"doc_id": doc, "n_bytes": len(data), "removed": removed, "kept": kept})
                yield pa.RecordBatch.from_pylist(rows, _CUT)

    texts = documents.select("doc_id", "text").join(by_document, "doc_id", "left")
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(texts, run, schema)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CUT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(_SPAN)), ("kept", pa.binary())]
)


def cut(data: bytes, ranges: list[tuple[int, int]]) -> tuple[list[dict[str, int]], bytes]:
    """Merges sorted ranges that overlap or touch, and removes them."""
    merged: list[dict[str, int]] = []
    for start, end in ranges:
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"start": start, "end": end})
    edges = [0, *(x for r in merged for x in (r["start"], r["end"])), len(data)]
    return merged, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    result = remove_repeated_text(documents_table(spark, data_dir))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return result.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
