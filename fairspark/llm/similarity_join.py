"""Exact similarity join of documents by their word shingles, with PartEnum signatures.

Two sets with a Jaccard similarity of at least SIMILARITY differ in few elements, and the number is
bounded once their sizes are. So sets are put into bands of size. In each band the domain of all
shingles is partitioned by hash, twice: into parts and those into sections. Of two similar sets,
some part differs in at most `spare` elements, and then all but `spare` of its sections agree. Each
choice of that many sections is a signature. Similar sets therefore always share a signature, and
sets that share none need no comparison. Empty sections agree between any sets, so they don't count:
the few sets that would depend on them are partitioned anew.

Sets that share a signature only because they hold the same common passage are told apart by a few
bits for each set, which give a lower bound of their differences. Those that remain form families.
Only their texts are read again, each family is cut into blocks of bounded size, and every two blocks
of a family are compared exactly. A large family is thus spread over many tasks, and no pair is
written unless it joins two groups of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairspark.llm.components import connected_components
from fairspark.llm.tables import documents_table, map_batches, stored
from fairspark.llm.textbatch import NOT_BLANK, RangeHasher, TextBatch, mix, run_bounds, text_slices
from fairspark.sources.workspace import scratch_tables

SHINGLE_WORDS = 4
#: Smallest similarity of a link, in percent.
SIMILARITY = 85
#: Largest size of a band over its smallest.
BAND = 1.5
#: How often the domain is partitioned for sets with too many empty parts.
ATTEMPTS = 4
#: Text that one block of a family holds, about, and the most texts.
BLOCK_BYTES = 1 << 20
BLOCK_TEXTS = 1024
#: Sets of one signature that are compared at once.
BLOCK_SETS = 1 << 14


@dataclass(frozen=True)
class Scheme:
    """How the domain is partitioned for the sets of one band."""

    band: int
    top: int
    similarity: int

    def differences(self, sizes: np.ndarray) -> np.ndarray:
        """Most elements in which sets of these sizes differ from a linked set of the band."""
        other = np.minimum(self.top, sizes * 100 // self.similarity)
        return (sizes + other) * (100 - self.similarity) // (100 + self.similarity)

    @property
    def spare(self) -> int:
        """Differences that a part tolerates; small sets have too few elements for sections."""
        return 1 if self.top >= 64 else 0

    @property
    def sections(self) -> int:
        return 3 if self.spare else 1

    @cached_property
    def parts(self) -> int:
        """As many as nearly all sets of the band need to be `safe`."""
        sizes = np.array([self.top / BAND, self.top])
        needed = self.differences(sizes.astype(np.int64)) + 1
        parts = int(needed.max()) // (self.spare + 1) + 1
        while parts < self.top:
            filled = 1 - np.exp(-sizes / (parts * self.sections))
            # chances that a part has 0, 1, ... sections with elements, and how many differences each resists
            chance = [comb(self.sections, m) * filled**m * (1 - filled) ** (self.sections - m) for m in range(self.sections + 1)]
            resists = np.minimum(np.arange(self.sections + 1), self.spare + 1)
            mean = resists @ chance
            spread = np.sqrt(parts * np.maximum(resists**2 @ chance - mean**2, 0))
            if (parts * mean - 3 * spread >= needed).all():
                break
            parts += 1
        return parts

    def safe(self, filled: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether each set shares a signature of common elements with all sets it may be linked to.

        `filled` tells which sections have elements, by set, part and section. To spoil all
        signatures of a part, a difference must fall into more sections than it can spare, or into
        each that has elements. A set is safe if that takes more differences than a link allows.
        """
        return np.minimum(filled.sum(axis=2), self.spare + 1).sum(axis=1) > self.differences(sizes)


@lru_cache(maxsize=256)
def scheme_of(band: int, similarity: int) -> Scheme:
    return Scheme(band, int(np.ceil(BAND ** (band + 1))), similarity)


def band_of(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(size, 1)) / np.log(BAND) + 1e-9).astype(np.int64)


def shingle_sets(texts: TextBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, of so many words, of all texts in a row, and where those of each text start."""
    texts.find_words(NOT_BLANK)
    hasher = RangeHasher(texts.word_hashes(lower=True))
    left = texts.words_left()
    starts = np.flatnonzero(left >= words)
    count = np.diff(texts.first_word)
    short = texts.first_word[:-1][(count > 0) & (count < words)]
    ends = np.concatenate([starts + words, short + left[short]])
    starts = np.concatenate([starts, short])
    shingles, text = hasher(starts, ends), texts.text_of_word(starts)
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def set_digests(shingles: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit digests of each set, which do not depend on the order of its elements."""
    out = []
    for salt in (0x5BD1E995, 0x27D4EB2F):
        sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
        np.cumsum(mix(shingles ^ np.uint64(salt)), out=sums[1:])
        out.append((sums[first[1:]] - sums[first[:-1]]).view(np.int64))
    return out[0], out[1]


def signatures(shingles: np.ndarray, first: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, signature) of all signatures of the given sets.

    A set belongs to the band of its size, and also to the next if a similar set could be there.
    """
    sizes = np.diff(first)
    bands = band_of(sizes)
    above = band_of(sizes * 100 // similarity)
    rows, keys = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for number in np.unique([bands, above]).tolist():
        members = np.flatnonzero(((bands == number) | (above == number)) & (sizes > 0))
        # sets that are not safe are partitioned anew; two linked ones get that far together
        for attempt in range(ATTEMPTS):
            if len(members):
                row, key, safe = _band_signatures(
                    shingles, first, members, scheme_of(number, similarity), attempt, attempt == ATTEMPTS - 1
                )
                rows.append(members[row])
                keys.append(key)
                members = members[~safe]
    return np.concatenate(rows), np.concatenate(keys).view(np.int64)


def _band_signatures(
    shingles: np.ndarray, first: np.ndarray, members: np.ndarray, scheme: Scheme, attempt: int, last: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(member number, signature), and which members are safe.

    Signatures of no elements are left out, but for members that are not even safe at the last attempt.
    """
    sizes = np.diff(first)[members]
    row = np.repeat(np.arange(len(members)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[members][row]
    element = mix(shingles[at] ^ np.uint64(0x9E3779B9 + attempt))
    cells = scheme.parts * scheme.sections
    cell = (element >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)
    # the content of a cell is the sum of its elements, which no order changes
    content = np.zeros(len(members) * cells, dtype=np.uint64)
    np.add.at(content, row * cells + cell.astype(np.int64), mix(element))
    content = content.reshape(len(members), scheme.parts, scheme.sections)
    safe = scheme.safe(content != 0, sizes)
    part = np.arange(scheme.parts, dtype=np.uint64)
    rows, keys = [], []
    for number, kept in enumerate(combinations(range(scheme.sections), scheme.sections - scheme.spare)):
        own = content[:, :, list(kept)]
        place = np.uint64(scheme.band << 40 | attempt << 36 | number << 32) + part
        factors = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)[: len(kept)]
        key = mix((own * factors).sum(axis=2, dtype=np.uint64) ^ mix(place))
        i, j = np.nonzero((own != 0).any(axis=2) | (~safe & last)[:, None])
        rows.append(i)
        keys.append(key[i, j])
    return np.concatenate(rows), np.concatenate(keys), safe


def parity_bits(shingles: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its elements fall into each of 2**n cells.

    Two sets differ in at least as many elements as their bits do. There are two to four cells for
    each element, so the bits of unrelated sets differ in many more places than a link allows.
    """
    sizes = np.diff(first)
    cells = 1 << np.maximum(np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64) + 1, 6)
    start = np.concatenate([[0], np.cumsum(cells)])
    of = np.repeat(np.arange(len(sizes)), sizes)
    cell = mix(shingles ^ np.uint64(0x2545F491)) & (cells[of] - 1).astype(np.uint64)
    odd = np.bincount(start[of] + cell.astype(np.int64), minlength=start[-1]) & 1
    data = np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()
    return [data[a // 8 : b // 8] for a, b in zip(start[:-1].tolist(), start[1:].tolist(), strict=True)]


def _sets(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, digests and parity bits of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                shingles, first = shingle_sets(TextBatch(part.column("text")), words)
                one, two = set_digests(shingles, first)
                parity = pa.array(parity_bits(shingles, first), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)), pa.array(one), pa.array(two), parity],
                    names=["doc_id", "n_shingles", "digest", "digest2", "parity"],
                )

    schema = "doc_id bigint, n_shingles bigint, digest bigint, digest2 bigint, parity binary"
    return map_batches(documents.select("doc_id", "text"), run, schema)


def _signature_rows(documents: DataFrame, similarity: int, words: int) -> DataFrame:
    """doc_id and signature; of equal sets in one task, only the first has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for part in text_slices(batch):
                shingles, first = shingle_sets(TextBatch(part.column("text")), words)
                keep = np.zeros(len(part), dtype=bool)
                for i, digest in enumerate(zip(*(x.tolist() for x in set_digests(shingles, first)), strict=True)):
                    keep[i] = digest not in seen
                    seen.add(digest)
                sizes = np.diff(first)
                shingles = shingles[np.repeat(keep, sizes)]
                first = np.concatenate([[0], np.cumsum(sizes * keep)])
                row, key = signatures(shingles, first, similarity)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(key)], names=["doc_id", "signature"]
                )

    named = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    return map_batches(named, run, "doc_id bigint, signature bigint")


def similar_groups(
    documents: DataFrame, similarity: int = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Groups of documents that are linked by similar shingle sets.

    Two documents are linked if the Jaccard similarity of their sets of distinct shingles of
    `shingle_words` words is at least `similarity` percent. A shorter text is one shingle. Returns one row per
    input row: doc_id, n_shingles and component_id, the smallest doc_id that links lead to. A text
    without words is linked with nothing. Rows without a doc_id form no link and have no component;
    rows that share a doc_id count as one document with all their links. Other columns are ignored.
    """
    with scratch_tables(documents.sparkSession) as keep:
        sets = keep(_sets(documents, shingle_words), "shingle-sets")
        digest = ["digest", "digest2"]
        same = sets.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
        first = F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")).alias("first_id")
        sets = keep(sets.join(same, digest, "left").select("doc_id", "n_shingles", first, "parity"), "distinct-sets")
        crowds = keep(_crowds(_signature_rows(documents, similarity, shingle_words)), "crowds")
        families = connected_components(_near_sets(crowds, sets, similarity))
        links = _verified_links(documents, families, similarity, shingle_words, keep)
        groups = connected_components(links).withColumnRenamed("node", "first_id")
        return stored(
            sets.join(groups, "first_id", "left").select(
                "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
            ),
            "similar-groups",
        )


def _crowds(signatures: DataFrame) -> DataFrame:
    """crowd and doc_id: the documents of each signature that has several.

    Near copies share many signatures. Those with the same documents are one crowd.
    """
    shared = Window.partitionBy("signature")
    n, members = F.count("*").over(shared), F.bit_xor(F.xxhash64("doc_id")).over(shared)
    return (
        signatures.select("doc_id", n.alias("n"), members.alias("members"))
        .where("n > 1")
        .select(F.xxhash64("n", "members").alias("crowd"), "doc_id")
        .distinct()
    )


def _near_sets(crowds: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links that join the sets of each crowd if their parity bits allow a real link."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("crowd", "ascending"), ("doc_id", "ascending")])
        ids = table["doc_id"].to_numpy()
        a, b = possible_links(
            table["crowd"].to_numpy(), table["n_shingles"].to_numpy(), table["parity"].to_pylist(), similarity
        )
        return pa.table({"a": ids[a], "b": ids[b]}).filter(pc.field("a") != pc.field("b"))

    tasks = _block_tasks(crowds, "crowd", F.lit(1), BLOCK_SETS).join(sets, "doc_id")
    tasks = tasks.select("of", "i", "j", "crowd", F.col("first_id").alias("doc_id"), "n_shingles", "parity")
    return tasks.groupBy("of", "i", "j").applyInArrow(compare, "a bigint, b bigint").distinct()


def possible_links(
    crowd: np.ndarray, sizes: np.ndarray, parity: list[bytes], similarity: int
) -> tuple[np.ndarray, np.ndarray]:
    """(row, first row): for rows sorted by crowd, the first of its crowd to which possible links lead."""
    bounds = run_bounds(crowd)
    run = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # the members of a crowd are compared by as many cells as its smallest set has
    words = np.array([len(x) // 8 for x in parity], dtype=np.int64)
    cells = np.minimum.reduceat(words, bounds[:-1])[run]
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    for width in np.unique(cells):
        rows = np.flatnonzero(cells == width)
        bits = np.stack([_folded(parity[i], width) for i in rows])
        left = bounds[1:][run[rows]] - rows
        size = sizes[rows]
        # the first row that links lead to
        root = np.arange(len(rows))
        for step in range(1, int(left.max())):
            i = np.flatnonzero(left > step)
            i = i[root[i] != root[i + step]]
            i = i[100 * np.minimum(size[i], size[i + step]) >= similarity * np.maximum(size[i], size[i + step])]
            apart = np.bitwise_count(bits[i] ^ bits[i + step]).sum(axis=1, dtype=np.int64)
            i = i[(100 + similarity) * apart <= (100 - similarity) * (size[i] + size[i + step])]
            while len(i := i[root[i] != root[i + step]]):
                ends = root[i], root[i + step]
                np.minimum.at(root, np.maximum(*ends), np.minimum(*ends))
                while (root[root] != root).any():
                    root = root[root]
        moved = np.flatnonzero(root != np.arange(len(rows)))
        found.append((rows[moved], rows[root[moved]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _folded(parity: bytes, words: int) -> np.ndarray:
    """The bits for fewer cells: those of cells that fall together are added."""
    return np.bitwise_xor.reduce(np.frombuffer(parity, "<u8").reshape(-1, words), axis=0)


def _block_tasks(rows: DataFrame, key: str, size: Column, block: int) -> DataFrame:
    """Deals rows to tasks (of, i, j) in which each two rows with the same key meet.

    `rows` are a stored table; `size` says what a row counts for. Keys with up to `block` of it share a task, a larger one has a
    task for every two of its blocks.
    """
    sizes = rows.groupBy(key).agg(F.sum(size).alias("size")).select(key, F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    total = rows.agg(F.sum(size)).first()[0] or 0
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    task = F.transform(others, lambda x: F.struct(F.col(key).alias("of"), F.least(own, x).alias("i"), F.greatest(own, x).alias("j")))
    alone = F.pmod(F.xxhash64(key), F.lit(1 + total // block))
    shared = F.array(F.struct(alone.alias("of"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    task = F.explode(F.when(F.col("blocks") > 1, task).otherwise(shared))
    return rows.join(sizes, key).withColumn("task", task).select("task.*", *rows.columns)


def _verified_links(
    documents: DataFrame, families: DataFrame, similarity: int, words: int, keep: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Links that join the groups of truly similar documents of each family."""
    members = families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = members.union(families.select("component", "component").distinct())
    texts = keep(documents.select("doc_id", "text").join(members, "doc_id"), "family-texts")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        a, b = linked_pairs(table["text"], similarity, words)
        return pa.table({"a": ids[a], "b": ids[b]})

    # short texts count for more, as a task also holds a number for every two of its texts
    size = F.octet_length("text") + BLOCK_BYTES // BLOCK_TEXTS
    return _block_tasks(texts, "family", size, BLOCK_BYTES).groupBy("of", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def linked_pairs(texts: pa.ChunkedArray, similarity: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text that is similar to others, the first text that links lead to."""
    shingles, first = shingle_sets(TextBatch(texts), words)
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(shingles, kind="stable")
    bounds = run_bounds(shingles[order])
    repeated = np.diff(bounds) > 1
    column = np.repeat(np.cumsum(repeated) - 1, np.diff(bounds))
    inside = np.repeat(repeated, np.diff(bounds))
    row, column = row[order][inside], column[inside]
    common = np.zeros((len(sizes), len(sizes)), dtype=np.float32)
    step = 4096
    cuts = np.searchsorted(column, np.arange(0, repeated.sum() + step, step))
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        present = np.zeros((len(sizes), step), dtype=np.float32)
        present[row[low:high], column[low:high] % step] = 1
        common += present @ present.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = (100 * common >= similarity * union) & (common > 0)
    label = np.arange(len(sizes))
    while True:
        new = np.where(linked, label[None, :], len(sizes)).min(axis=1, initial=len(sizes))
        new = np.minimum(new, label)
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(sizes)))
    return moved, label[moved]


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return similar_groups(documents_table(spark, data_dir))
