"""Fuzzy search for licence notices.

A text is normalised to its lower-cased words, joined by single spaces. Exact phrases are found
there word by word. A notice may also occur with a few typing errors: split into one more piece
than the errors allowed, at least one piece must occur unchanged (the pigeonhole principle).
Those pieces are the seeds of one automaton; around each seed, the `regex` library's
bounded-error matching verifies the edits and reports the span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.llm.tables import documents_table, map_batches
from fairspark.llm.textbatch import ALPHANUMERIC, text_slices


@dataclass(frozen=True)
class Notice:
    """A short notice in normalised words, the label it gives, and the edits it tolerates."""

    words: str
    label: str
    edits: int = 2


PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("licensed under the apache license", "apache", 3),
    Notice("released under the mit license", "mit", 2),
    Notice("licensed under the mit license", "mit", 2),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("mozilla public license", "mpl", 2),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("licensed under cc by sa", "cc-by-sa", 0),
    Notice("licensed under cc by nc", "cc-by-nc", 0),
    Notice("all rights reserved", "all-rights-reserved", 1),
)

_NORMAL = bytes(
    (x + 32 if 65 <= x <= 90 else x) if ALPHANUMERIC[x] else 32 for x in range(256)
)


def normalised(text: str | None) -> str:
    """The words of a text, A-Z lower-cased, with one space before, between and after them."""
    words = (text or "").encode().translate(_NORMAL).split()
    return f" {b' '.join(words).decode()} " if words else " "


def pieces(notice: Notice) -> list[tuple[int, str]]:
    """Splits a notice into edits + 1 pieces of nearly equal length, with their positions."""
    n = notice.edits + 1
    cuts = [len(notice.words) * i // n for i in range(n + 1)]
    return [(a, notice.words[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=4)
def _automaton(notices: tuple[Notice, ...]):
    seeds: dict[str, list[tuple[int, int]]] = {}
    for i, notice in enumerate(notices):
        for at, piece in pieces(notice):
            seeds.setdefault(piece, []).append((i, at))
    automaton = ahocorasick.Automaton()
    for piece, owners in seeds.items():
        automaton.add_word(piece, (len(piece), owners))
    automaton.make_automaton()
    patterns = [
        regex.compile(rf"(?<= )(?be)(?:{regex.escape(x.words)}){{e<={x.edits}}}(?= )") for x in notices
    ]
    return automaton, patterns


def fuzzy_matches(text: str, notices: tuple[Notice, ...]) -> list[tuple[int, int, int, int]]:
    """(start, end, notice number, edits) of notices in a normalised text, ends on word borders.

    Matches of one notice do not overlap.
    """
    automaton, patterns = _automaton(notices)
    windows: dict[int, list[list[int]]] = {}
    for last, (size, owners) in automaton.iter(text):
        for i, at in owners:
            notice = notices[i]
            low = max(0, last + 1 - size - at - notice.edits - 1)
            high = low + len(notice.words) + 2 * notice.edits + 2
            spans = windows.setdefault(i, [])
            if spans and low <= spans[-1][1]:
                spans[-1][0] = min(spans[-1][0], low)
                spans[-1][1] = max(spans[-1][1], high)
            else:
                spans.append([low, high])
    out = []
    for i, spans in windows.items():
        # The best match of a window comes first; others may stand before and behind it.
        while spans:
            low, high = spans.pop()
            match = patterns[i].search(text, low, high)
            if match:
                start, end = match.span()
                out.append((start, end, i, sum(match.fuzzy_counts)))
                spans += [[low, start], [end, high]]
    return sorted(out)


def word_numbers(text: str, places: list[int]) -> list[int]:
    """The number of the word at each of some ascending character positions of a normalised text."""
    numbers, number, last = [], -1, 0
    for place in places:
        number += text.count(" ", last, place)
        last = place
        numbers.append(number)
    return numbers


def exact_places(text: str, phrases: dict[str, str]) -> list[tuple[int, str, int]]:
    """(character position, label, number of words) wherever a phrase's words stand consecutively."""
    out = []
    for phrase, label in phrases.items():
        at = text.find(f" {phrase} ")
        while at >= 0:
            out.append((at + 1, label, phrase.count(" ") + 1))
            at = text.find(f" {phrase} ", at + 1)
    return sorted(out)


_FOUND = pa.struct(
    [("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int64())]
)
_FOUND_SQL = "array<struct<label: string, first_word: bigint, n_words: bigint, edits: bigint>>"


def find_licenses(
    documents: DataFrame, notices: tuple[Notice, ...] = NOTICES, phrases: dict[str, str] | None = None
) -> DataFrame:
    """Licence phrases and notices in each text.

    Returns one row per input row: doc_id; n_words; phrases, every place where an exact phrase
    stands; and notices, the verified fuzzy matches. Both are arrays of (label, first_word,
    n_words, edits), sorted by place, words counted from 0. Null texts and texts without words
    have empty arrays. Repeated rows are searched one by one; other columns are ignored.
    """
    phrases = dict(PHRASES if phrases is None else phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sizes, exact, fuzzy = [], [], []
                for raw in part.column("text").to_pylist():
                    text = normalised(raw)
                    sizes.append(max(0, text.count(" ") - 1))
                    phrase_places, notice_places = exact_places(text, phrases), fuzzy_matches(text, notices)
                    exact.append(
                        [
                            {
                                "label": label,
                                "first_word": word,
                                "n_words": n,
                                "edits": 0,
                            }
                            for word, (_, label, n) in zip(
                                word_numbers(text, [x[0] for x in phrase_places]), phrase_places, strict=True
                            )
                        ]
                    )
                    fuzzy.append(
                        [
                            {
                                "label": notices[i].label,
                                "first_word": word,
                                "n_words": text.count(" ", start, end) + 1,
                                "edits": edits,
                            }
                            for word, (start, end, i, edits) in zip(
                                word_numbers(text, [x[0] for x in notice_places]), notice_places, strict=True
                            )
                        ]
                    )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(exact, pa.list_(_FOUND)),
                        pa.array(fuzzy, pa.list_(_FOUND)),
                    ],
                    names=["doc_id", "n_words", "phrases", "notices"],
                )

    schema = f"doc_id bigint, n_words bigint, phrases {_FOUND_SQL}, notices {_FOUND_SQL}"
    return map_batches(documents.select("doc_id", "text"), run, schema)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, with a score of how sure the best match is.

    The score is 1 for an exact phrase, and falls by a tenth with each edit of a fuzzy match.
    """
    found = find_licenses(documents_table(spark, data_dir))
    base, more = F.col("phrases"), F.col("notices")
    places = F.transform(base, lambda x: x["first_word"])

    def labels(matches: Column) -> Column:
        return F.transform(matches, lambda x: x["label"])

    def listed(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    fewest = F.array_min(F.transform(F.concat(base, more), lambda x: x["edits"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(labels(base)).alias("base_labels"),
        listed(F.concat(labels(base), labels(more))).alias("labels"),
        F.coalesce(1 - fewest / 10, F.lit(0.0)).alias("score"),
        more.alias("notices"),
    )
