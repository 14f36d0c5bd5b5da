"""Secret scans with a trigram index.

Each rule is a regular expression. Its parsed form gives the texts that any match must contain,
and these a Boolean trigram query: every choice of texts must be met by one of them, of which all
trigrams must occur. Every block of texts gets an inverted index from the trigrams that occur in some query to the texts
that hold them; postings are intersected, and only candidate texts are searched with the
rule's expression. A rule without a mandatory trigram is run over every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fairspark.llm.tables import documents_table, map_batches
from fairspark.llm.textbatch import TextBatch, text_slices


#: Most texts that are told apart for one place of an expression.
MAX_CHOICES = 64

_REPEATS = (_parser.MAX_REPEAT, _parser.MIN_REPEAT, _parser.POSSESSIVE_REPEAT)
_NO_WIDTH = (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT)


def _joined(heads: set[str], tails: set[str] | None) -> set[str] | None:
    """All heads followed by all tails, or None if unknown or too many."""
    if tails is None or len(heads) * len(tails) > MAX_CHOICES:
        return None
    return {a + b for a in heads for b in tails}


def _texts_of(items: Iterable[tuple]) -> set[str] | None:
    """All texts, in lower case, that a part of a parsed expression matches, or None if too many."""
    texts: set[str] | None = {""}
    for item in items:
        texts = _joined(texts, _texts_of_item(*item))
        if texts is None:
            return None
    return texts


def _texts_of_item(kind, value) -> set[str] | None:
    if kind in _NO_WIDTH:
        return {""}
    if kind is _parser.LITERAL:
        return {chr(value).lower() if value < 128 else chr(value)}
    if kind is _parser.IN:
        single = all(k is _parser.LITERAL for k, _ in value)
        return set().union(*(_texts_of([x]) for x in value)) if single else None
    if kind is _parser.BRANCH:
        branches = [_texts_of(x) for x in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is _parser.SUBPATTERN:
        return _texts_of(value[-1])
    if kind in _REPEATS and value[1] == 1:
        once = _texts_of(value[2])
        return once if once is None or value[0] else once | {""}
    return None


def required_texts(pattern: str) -> list[list[str]]:
    """Choices of texts in lower case; any match of the expression holds one text of every choice.

    Only texts with a trigram count. Parts that match too many texts separate the choices.
    """
    choices: list[list[str]] = []
    run = {""}

    def end_run(start: set[str]) -> None:
        nonlocal run
        # A text that holds another one of the choice adds nothing to it.
        shortest = sorted(x for x in run if not any(y in x for y in run if y != x))
        if all(len(x.encode()) >= 3 for x in shortest) and shortest not in choices:
            choices.append(shortest)
        run = start

    def walk(items: Iterable[tuple]) -> None:
        nonlocal run
        for kind, value in items:
            texts = _texts_of_item(kind, value)
            longer = _joined(run, texts)
            if longer is not None:
                run = longer
            elif texts is not None:
                end_run(texts)
            elif kind is _parser.SUBPATTERN:
                walk(value[-1])
            elif kind in _REPEATS and value[0]:
                walk(value[2])
                end_run({""})
            else:
                end_run({""})

    walk(_parser.parse(pattern, re.ASCII))
    end_run({""})
    return choices


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    A match counts if the given group has at least min_length characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    @cached_property
    def trigram_query(self) -> list[list[frozenset[int]]]:
        """Of each choice, one set of trigrams must be present in whole; no choices stand for every text."""
        return [[frozenset(_trigrams(x)) for x in choice] for choice in required_texts(self.pattern)]

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self.regex.finditer(text):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span()


ASSIGNMENT = Rule(
    "assign",
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    group=2,
    min_length=6,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", min_length=20)
HEX_KEY = Rule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGNMENT, ACCESS_KEY, HEX_KEY)
#: Further well-known key formats.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

_FOLD = np.arange(256, dtype=np.int32)
_FOLD[65:91] += 32


def _trigrams(literal: str) -> list[int]:
    data = literal.encode()
    return [data[i] << 16 | data[i + 1] << 8 | data[i + 2] for i in range(len(data) - 2)]


@lru_cache(maxsize=4)
def _numbered(rules: tuple[Rule, ...]) -> tuple[np.ndarray, dict[int, int]]:
    """Number of each trigram that a query uses, from 1, and the same as a dense table."""
    used = sorted({t for rule in rules for choice in rule.trigram_query for part in choice for t in part})
    table = np.zeros(1 << 24, dtype=np.uint8 if len(used) < 256 else np.uint16)
    table[used] = np.arange(1, len(used) + 1)
    return table, {t: i for i, t in enumerate(used, 1)}


def candidates(texts: TextBatch, rules: tuple[Rule, ...]) -> dict[str, np.ndarray]:
    """For each rule, the numbers of the texts that satisfy its trigram query."""
    table, numbers = _numbered(rules)
    data = _FOLD[texts.data]
    found = table[data[:-2] << 16 | data[1:-1] << 8 | data[2:]] if len(data) > 2 else data[:0]
    at = np.flatnonzero(found)
    text = np.searchsorted(texts.offsets, at, side="right") - 1
    inside = at + 3 <= texts.offsets[text + 1]
    pairs = np.unique(found[at[inside]].astype(np.int64) * len(texts) + text[inside])
    trigram, text = np.divmod(pairs, max(len(texts), 1))
    cuts = np.searchsorted(trigram, np.arange(len(numbers) + 2))
    postings = {t: text[cuts[i] : cuts[i + 1]] for t, i in numbers.items()}
    out = {}
    for rule in rules:
        matching = np.ones(len(texts), dtype=bool)
        for choice in rule.trigram_query:
            met = np.zeros(len(texts), dtype=bool)
            for part in choice:
                met |= np.bincount(np.concatenate([postings[t] for t in part]), minlength=len(texts)) == len(part)
            matching &= met
        out[rule.kind] = np.flatnonzero(matching)
    return out


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in each text: doc_id and secrets, an array of (kind, start, end).

    Positions count characters, end exclusive. The array is sorted by start, then by the order
    of the rules. Per rule, matches are leftmost and do not overlap; matches of different rules
    may. Null and empty texts have none; repeated rows are searched one by one; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = TextBatch(part.column("text"))
                spans: list[list[tuple[int, int, str, int]]] = [[] for _ in range(len(texts))]
                maybe = candidates(texts, rules)
                text = [x or "" for x in part.column("text").to_pylist()]
                for order, rule in enumerate(rules):
                    for i in maybe[rule.kind].tolist():
                        spans[i] += [(a, order, rule.kind, b) for a, b in rule.find(text[i])]
                rows = [[{"kind": k, "start": a, "end": b} for a, _, k, b in sorted(x)] for x in spans]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(rows, pa.list_(_SPAN))], names=["doc_id", "secrets"]
                )

    schema = "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return map_batches(documents.select("doc_id", "text"), run, schema)


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with each secret in `text` replaced by <SECRET>; all columns are kept.

    Overlapping secrets become one placeholder. Texts without secrets, null ones included, stay
    as they are, and no row is dropped. A column `n_chars`, if there is one, is set to the new
    length wherever a text changed.
    """
    compiled = tuple(rules)
    columns = documents.columns
    at = columns.index("text")
    length = columns.index("n_chars") if "n_chars" in columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = TextBatch(part.column("text"))
                maybe = candidates(texts, compiled)
                new = part.column("text").to_pylist()
                spans: list[list[tuple[int, int]]] = [[] for _ in new]
                for rule in compiled:
                    for i in maybe[rule.kind].tolist():
                        spans[i] += rule.find(new[i] or "")
                changed = [i for i, x in enumerate(spans) if x]
                arrays = list(part.columns)
                for i in changed:
                    new[i] = _replace(new[i], sorted(spans[i]))
                if changed:
                    arrays[at] = pa.array(new, part.column("text").type)
                    if length is not None:
                        sizes = part.column(length).to_pylist()
                        for i in changed:
                            sizes[i] = len(new[i])
                        arrays[length] = pa.array(sizes, part.column(length).type)
                yield pa.RecordBatch.from_arrays(arrays, schema=part.schema)

    return map_batches(documents, run, documents.schema)


def _replace(text: str, spans: list[tuple[int, int]]) -> str:
    out, end = [], 0
    for start, stop in spans:
        if start >= end:
            out += [text[end:start], "<SECRET>"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def _listed(secrets: Column) -> Column:
    return F.array_join(
        F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, their digest, and all spans."""
    found = find_secrets(documents_table(spark, data_dir))
    base = [rule.kind for rule in BASE_RULES]

    def count(kind: str) -> Column:
        matching = F.filter("secrets", lambda x: x["kind"] == kind)
        return F.size(matching).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(_listed(F.filter("secrets", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
