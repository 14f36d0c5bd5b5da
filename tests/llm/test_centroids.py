"""Clustering against a plain search over all centroids. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from fairspark.llm import centroids
from fairspark.llm.centroids import Rotation, cluster_vectors, nearest

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, vector string, place string"


def _plain(vectors: dict[int, list[int]], clusters: int, rounds: int) -> dict[int, tuple]:
    """Every distance and every mean in Python's own integers."""
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]
    centres = [list(vectors[i]) for i in first]

    def assign():
        out = {}
        for i, v in vectors.items():
            far = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centres]
            out[i] = (far.index(min(far)), min(far))
        return out

    for _ in range(rounds):
        found = assign()
        for k in range(len(centres)):
            own = [vectors[i] for i, (c, _) in found.items() if c == k]
            if own:
                centres[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assign()
    total = sum(d for _, d in found.values())
    return {
        i: (c, d, sum(y for x, y in found.values() if x == c), total, centres[c]) for i, (c, d) in found.items()
    }


@pytest.mark.parametrize("spread", [0.0, 0.02, 0.5])
def test_clusters_equal_a_plain_search(spark, spread):
    rng = np.random.default_rng(11)
    middle = rng.normal(size=(6, 64)).astype(np.float32)
    # without spread all vectors are copies of six, so several centroids are equal or empty
    rows = [(k, (middle[k % 6] + spread * rng.normal(size=64)).astype(np.float32).tolist()) for k in range(150)]
    odd = [
        (900, None),
        (901, []),
        (902, [0.5] * 63),
        (903, [0.5] * 65),
        (904, [None] + [0.5] * 63),
        (905, [math.nan] * 64),
        (906, [math.inf] + [0.0] * 63),
        (907, [3e38] * 64),
    ]
    table = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows + odd], SCHEMA).repartition(7)
    got = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(table).collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    assert got == _plain(whole, 8, 10)


def test_bound_never_rules_out_the_nearest():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-(1 << 20), 1 << 20, (500, 64)) // rng.integers(1, 1 << 20, (500, 1))
    centres = np.concatenate([vectors[:40], vectors[:40] + 1])
    rotation = Rotation(vectors.mean(axis=0), np.cov(vectors.T.astype(float)), 5)
    number, distance = nearest(vectors, *rotation.short_form(vectors), centres, rotation)
    far = ((vectors[:, None] - centres) ** 2).sum(axis=2)
    assert (number == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_few_repeated_and_no_vectors(spark):
    one, two = [0.25] * 64, [-0.1] * 64
    rows = [(1, one), (1, one), (None, two)]
    schema = "vec_id bigint, embedding array<double>"
    got = cluster_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    assert cluster_vectors(spark.createDataFrame([], schema)).collect() == []
    assert cluster_vectors(spark.createDataFrame([(1, None)], schema)).collect() == []


def test_report_names_the_centroid(spark, scratch_dir):
    rows = [(k, [k / 7.0] * 64) for k in range(9)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    table.write.parquet(f"{scratch_dir}/embeddings.parquet")
    digest = {r.vec_id: r.centroid_sha256 for r in centroids.cluster_report(spark, scratch_dir).collect()}
    for r in cluster_vectors(table).collect():
        assert digest[r.vec_id] == hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest()
