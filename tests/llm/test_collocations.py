"""Phrase mining against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairspark.llm import collocations
from fairspark.llm.collocations import Frequent, count_pairs, find_collocations

SCHEMA = "doc_id bigint, text string, lang string, word string, key string, n string"


def _plain(rows, max_words, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for m in range(1, max_words + 1):
                counts[lang].update(tuple(words[k : k + m]) for k in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = set()
        for longer, b in candidates.items():
            for m in range(2, len(longer)):
                for k in range(len(longer) - m + 1):
                    if 100 * b >= 50 * candidates[longer[k : k + m]]:
                        dropped.add(longer[k : k + m])
        rated = []
        for p, a in candidates.items():
            if p not in dropped:
                cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def _rows():
    rng = random.Random(8)
    words = ["New", "york", "city", "the", "of", "é", "naïve", "x y", "'tis", "AND", "b-c"]
    weights = [len(words) - k for k in range(len(words))]
    blanks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "; ", " \x0b"]
    rows = []
    for k in range(300):
        text = "".join(w + rng.choice(blanks) for w in rng.choices(words, weights, k=rng.randrange(30)))
        rows.append((k, text, rng.choice(["en", "en", "en", "de", None, ""]), "clash", "clash", "clash"))
    rows += [(None, None, "en", "", "", ""), (7, "", "fr", "", "", ""), (7, "once only", "fr", "", "", "")]
    return rows + [(1000, "one two three four. " * 5000, "xx", "", "", "")] + rows[:3]


@pytest.mark.parametrize(("max_words", "tile"), [(3, 1 << 10), (2, 4), (5, 4)])
def test_phrases_equal_plain_counts(spark, monkeypatch, max_words, tile):
    monkeypatch.setattr(collocations, "TILE", tile)
    rows = _rows()
    got = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(6), max_words, 10, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == _plain(rows, max_words, 10, 40)


@pytest.mark.parametrize("ranked", [0, 5, 300])
def test_dense_and_sparse_tiles_count_alike(monkeypatch, ranked):
    monkeypatch.setattr(collocations, "TILE", 16)
    rng = np.random.default_rng(ranked)
    keys = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    left, right = (keys[np.minimum(rng.geometric(0.03, 20_000), 299)] for _ in range(2))
    got = count_pairs(left, right, Frequent(np.zeros(1, np.uint64), keys[:ranked]))
    expected = Counter(zip(left.tolist(), right.tolist(), strict=True))
    assert {(a, b): n for a, b, n in zip(*(x.tolist() for x in got), strict=True)} == expected
    assert len(got[0]) == len(expected)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 123_456_789_012, 987_654_321_098, 456_789_012_345
    row = spark.createDataFrame([(a, [left], [right])], "n bigint, heads array<bigint>, tails array<bigint>")
    assert row.select(F.expr(collocations.WEAKEST_CUT).alias("cut")).first().cut.score == 10**6 * a * a // (left * right)


def test_no_documents_and_no_phrases(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert find_collocations(spark.createDataFrame([(1, "a b", None, "", "", "")], SCHEMA)).collect() == []
