"""Frequent phrases of a corpus and how strongly their words belong together.

Phrases grow word by word. At each length, a phrase is a pair of shorter ones: itself without its last
word, and without its first. These members are ranked by frequency, and the most frequent ones get
small ids, which divide all pairs into square tiles. A tile with many occurrences is counted by direct
address, in one dense array; the rest is sorted and counted as coordinates. The frequent pairs are
then ranked again and become the members of the next length.

A phrase can only be frequent if both its members are. A bit table of the frequent members sifts the
occurrences before they are counted. It has a fixed largest size: when it fills up, more rare pairs
get through and are dropped after counting, but no frequent one is lost.

Words and phrases are told apart by 64-bit hashes, which differ between languages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fairspark.llm.tables import documents_table, map_batches, stored
from fairspark.llm.textbatch import TextBatch, mix, run_bounds, text_slices

MAX_WORDS = 3
#: Occurrences that make a phrase a candidate.
LEAST_COUNT = 10
#: Percentage of a phrase's occurrences that lie in one longer phrase, from which on it is dropped.
CONTAINED = 50
PHRASES_PER_LANGUAGE = 2000
#: Language of documents without one.
NO_LANGUAGE = "und"

#: Most members of a pair that get an id.
RANKED = 1 << 14
#: Ids along the side of a tile.
TILE = 1 << 10
#: Occurrences in a tile, per cell, from which on it is counted by direct address.
DENSE = 1 / 16
#: Occurrences that are counted together in a task.
BUFFER = 1 << 21
#: Words that a task holds before it passes their counts on.
WAITING_ROWS = 1 << 19
#: Bits in the table of frequent phrases, at most, as a power of two.
MOST_BITS = 27

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_ENDS_PIECE
_WORD[[0x20, 0x09]] = False


@lru_cache(maxsize=4096)
def _language_key(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x9E3779B97F4A7C15) ^ right)


class Phrases:
    """The words of a batch of texts, with a key for the phrase that starts at each."""

    def __init__(self, part: pa.RecordBatch):
        self.texts = TextBatch(part.column("text"))
        self.texts.find_words(_WORD)
        starts = self.texts.word_start
        self.text = self.texts.text_of_word(np.arange(len(starts)))
        languages = np.array([_language_key(x) for x in part.column("lang").to_pylist()], dtype=np.uint64)
        self.keys = pair_keys(languages[self.text], self.texts.word_hashes(lower=True))
        # words are neighbours unless the end of a piece or of a text lies between them
        ends = np.concatenate([[0], np.cumsum(_ENDS_PIECE[self.texts.data])])
        bounds = run_bounds(ends[starts] + self.text)
        self.left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(starts))

    def pairs(self, words: int, members: Frequent) -> tuple[np.ndarray, np.ndarray]:
        """Both members of each phrase of so many words whose members may be frequent."""
        keys = self.keys
        for _ in range(words - 2):
            keys = pair_keys(keys[:-1], keys[1:])
        start = np.flatnonzero(self.left >= words)
        known = members.may_hold(keys)
        start = start[known[start] & known[start + 1]]
        return keys[start], keys[start + 1]


@dataclass
class Frequent:
    """What a task needs to know of the frequent phrases of one length."""

    #: A bit for each frequent phrase.
    bits: np.ndarray
    #: Keys of the most frequent phrases, by rank.
    ranked: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.ranked)
        self.sorted = self.ranked[self.order]

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Ranks of the keys, or -1."""
        if not len(self.ranked):
            return np.full(len(keys), -1)
        place = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        return np.where(self.sorted[place] == keys, self.order[place], -1)


def count_pairs(left: np.ndarray, right: np.ndarray, members: Frequent) -> tuple[np.ndarray, ...]:
    """Each distinct pair of keys and its count."""
    x, y = members.ids(left), members.ids(right)
    side = -(-RANKED // TILE)
    tile = np.where((x >= 0) & (y >= 0), x // TILE * side + y // TILE, side * side)
    sizes = np.bincount(tile, minlength=side * side + 1)
    dense = sizes >= DENSE * TILE * TILE
    dense[-1] = False
    found = []
    for number in np.flatnonzero(dense):
        own = tile == number
        counts = np.bincount(x[own] % TILE * TILE + y[own] % TILE)
        cell = np.flatnonzero(counts)
        row, column = cell // TILE + number // side * TILE, cell % TILE + number % side * TILE
        found.append((members.ranked[row], members.ranked[column], counts[cell]))
    sparse = ~dense[tile]
    left, right = left[sparse], right[sparse]
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    new = np.ones(len(left), dtype=bool)
    new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    start = np.flatnonzero(new)
    found.append((left[start], right[start], np.diff(np.append(start, len(left)))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _word_counts(texts: DataFrame) -> DataFrame:
    """lang, key, word and n of every word; the row of the empty word has the number of all words."""

    def counted(part: pa.RecordBatch) -> pa.Table:
        found = Phrases(part)
        keys, first, counts = np.unique(found.keys, return_index=True, return_counts=True)
        words = _lowered(found.texts.data, found.texts.word_start[first], found.texts.word_end[first])
        lang = part.column("lang")
        all_words = pa.table({"lang": lang, "n": np.bincount(found.text, minlength=len(lang))})
        all_words = all_words.group_by("lang").aggregate([("n", "sum")])
        none = [0] * len(all_words), [""] * len(all_words)
        return pa.concat_tables(
            [
                pa.table([lang.take(pa.array(found.text[first])), pa.array(keys.view(np.int64)), words, counts], _COUNTS),
                pa.table([all_words["lang"], *none, all_words["n_sum"]], _COUNTS),
            ]
        )

    def merged(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by(_COUNTS[:3]).aggregate([("n", "sum")])
        return sums.select([*_COUNTS[:3], "n_sum"]).rename_columns(_COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            waiting += map(counted, text_slices(batch))
            if sum(map(len, waiting)) > WAITING_ROWS:
                waiting = [merged(waiting)]
                if len(waiting[0]) > WAITING_ROWS // 2:
                    yield from waiting.pop().to_batches()
        if waiting:
            yield from merged(waiting).to_batches()

    found = map_batches(texts, run, "lang string, key bigint, word string, n bigint")
    return found.groupBy(_COUNTS[:3]).agg(F.sum("n").alias("n"))


_COUNTS = ["lang", "key", "word", "n"]


def _lowered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of byte ranges, with A-Z lower-cased."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    letters = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    letters = letters + np.uint8(32) * ((letters >= 65) & (letters <= 90))
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))


def _frequent(phrases: DataFrame) -> Frequent:
    """Bits and ranks of stored phrases, neither larger than a fixed size for any corpus."""
    size = F.floor(F.log2("n") * 8).cast("int")
    steps = phrases.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    bits = min(MOST_BITS, max(6, (16 * sum(r["count"] for r in steps)).bit_length()))
    place = F.shiftright(F.col("key").bitwiseAND((1 << bits) - 1), 6)
    words = phrases.groupBy(place.alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 AS int)))").alias("bits"))
    words = words.toPandas()
    table = np.zeros(1 << bits - 6, dtype=np.uint64)
    table[words.place.to_numpy(np.int64)] = words.bits.to_numpy(np.int64).view(np.uint64)
    # the highest counts, as far down as all that are alike still fit
    fits = np.cumsum([r["count"] for r in steps]) <= RANKED
    least = min((r["size"] for r, fit in zip(steps, fits, strict=True) if fit), default=None)
    top = phrases.where(F.lit(False) if least is None else size >= least).select("key", "n").toPandas()
    top = top.sort_values(["n", "key"], ascending=[False, True])
    return Frequent(table, top.key.to_numpy(np.int64).view(np.uint64))


def _longer(texts: DataFrame, shorter: DataFrame, words: int, least: int) -> DataFrame:
    """Phrases of so many words that occur at least `least` times, from those with one word less."""
    members = texts.sparkSession.sparkContext.broadcast(_frequent(shorter))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for part in text_slices(batch):
                waiting.append(Phrases(part).pairs(words, members.value))
                size += len(waiting[-1][0])
                if size > BUFFER:
                    yield rows(waiting)
                    waiting, size = [], 0
        if size:
            yield rows(waiting)

    def rows(waiting: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        left, right, count = count_pairs(*map(np.concatenate, zip(*waiting, strict=True)), members.value)
        keys = [pa.array(x.view(np.int64)) for x in (pair_keys(left, right), left, right)]
        return pa.RecordBatch.from_arrays([*keys, pa.array(count)], names=["key", "left", "right", "n"])

    pairs = map_batches(texts, run, "key bigint, left bigint, right bigint, n bigint")
    pairs = pairs.groupBy("key", "left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    left = shorter.selectExpr("key AS left", "lang", "words", "heads", "n AS left_n")
    right = shorter.selectExpr("key AS right", "element_at(words, -1) AS last", "tails", "n AS right_n")
    return stored(
        stored(pairs, "frequent-pairs")
        .join(left, "left")
        .join(right, "right")
        .select(
            "key",
            "left",
            "right",
            "lang",
            F.array_append("words", F.col("last")).alias("words"),
            "n",
            F.array_append("heads", F.col("left_n")).alias("heads"),
            F.array_append("tails", F.col("right_n")).alias("tails"),
        ),
        "phrases",
    )


#: The weakest cut of a phrase. heads holds how often its first 1, 2, ... words occur, tails the same
#: for its last words. Decimals keep the products exact.
WEAKEST_CUT = """
array_min(transform(sequence(1, size(heads)), k -> struct(
    cast(n AS decimal(15, 0)) * cast(n AS decimal(15, 0)) * 1000000
        div (cast(heads[k - 1] AS decimal(15, 0)) * cast(tails[size(heads) - k] AS decimal(15, 0))) AS score,
    k,
    heads[k - 1] AS l,
    tails[size(heads) - k] AS r
)))
"""


def find_collocations(
    documents: DataFrame,
    max_words: int = MAX_WORDS,
    least_count: int = LEAST_COUNT,
    contained: int = CONTAINED,
    top: int = PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and the pieces into
    words at blanks. Phrases of 2 to `max_words` words with at least `least_count` occurrences are
    scored: a phrase that occurs `a` times is cut in two wherever possible, and the cut with the
    smallest a * a / (l * r) counts, where l and r are the occurrences of its parts. A phrase is
    dropped if a longer one holds `contained` percent of its occurrences or more.

    Returns, for each language, the first `top` phrases: lang, rank (from 1), phrase, a, l, r, n (all
    words of the language) and score (in millionths, rounded down). Ties go to the more frequent
    phrase, then to the smaller one by bytes. Null and empty texts have no words; documents without a
    lang count as NO_LANGUAGE. Repeated rows count each; other columns are ignored. An empty table
    gives no rows.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    counts = stored(_word_counts(texts).where((F.col("n") >= least_count) | (F.col("word") == "")), "words")
    totals = counts.where("word = ''").select("lang", F.col("n").alias("total"))
    none = F.array().cast("array<bigint>")
    phrases = counts.where("word <> ''").select(
        "key", "lang", F.array("word").alias("words"), "n", none.alias("heads"), none.alias("tails")
    )
    levels = []
    for words in range(2, max_words + 1):
        phrases = _longer(texts, phrases, words, least_count)
        levels.append(phrases)
    kept = []
    for level, longer in zip(levels, [*levels[1:], None], strict=True):
        if longer is not None:
            # a phrase two words longer occurs no more often than one between them
            holders = longer.select(F.explode(F.array("left", "right")).alias("key"), F.col("n").alias("longer"))
            holders = holders.groupBy("key").agg(F.max("longer").alias("longer"))
            level = level.join(holders, "key", "left").where(
                F.expr(f"longer IS NULL OR 100 * longer < {contained} * n")
            )
        kept.append(level.select("lang", F.array_join("words", " ").alias("phrase"), "n", F.expr(WEAKEST_CUT).alias("cut")))
    found = kept[0]
    for level in kept[1:]:
        found = found.union(level)
    found = found.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the corpus."""
    return find_collocations(documents_table(spark, data_dir))
