"""Co-training of the quality classifier. All texts and labels are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from fairspark.llm import quality_model as qm


def _documents(n: int, seed: int) -> list[tuple]:
    """Good documents are sentences, mostly from source a; poor ones repeat marks, mostly from source b."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        good = i % 2 == 0
        words = [rng.choice(["river", "stone", "walked", "bright", "over", "the"]) for _ in range(rng.randrange(20, 60))]
        text = " ".join(words) + "." if good else "$$ BUY !! " * rng.randrange(5, 30)
        source = ("a" if good else "b") if rng.random() < 0.95 else "c"
        rows.append((i, text, "en", source, len(text)))
    return rows


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_sums_over_partitions_equal_those_of_the_whole(spark):
    documents = spark.createDataFrame(_documents(300, 1), SCHEMA).repartition(7)
    viewed = qm._viewed(documents)
    rows = viewed.toPandas()
    views = tuple(np.array(rows[x].tolist(), dtype=float) for x in ("text_view", "metadata_view"))
    good = rows["doc_id"].to_numpy() % 2 == 0
    models = tuple(qm.fit_logistic(x, good) for x in views)
    whole = qm.learned_from_each_other(models, models, views)
    assert whole[0][0] > 0 and whole[1][0] > 0
    for a, b in zip(qm._sums_of_all(viewed, models, models), whole, strict=True):
        np.testing.assert_allclose(a, b, rtol=1e-9, atol=1e-9)


def test_few_labels_suffice_with_unlabelled_documents(spark):
    rows = _documents(600, 2)
    odd = [(1000, None, None, None, None), (1001, "", "en", "a", 0), (0, *rows[0][1:])]
    documents = spark.createDataFrame(rows + odd, SCHEMA)
    documents = documents.selectExpr("*", "'x' AS text_view", "1 AS score", "0 AS quality")
    labels = [(i, int(i % 2 == 0)) for i in range(40)] + [(50, None), (None, 1), (4000, 1), (2, 1)]
    model = qm.fit_quality(documents, spark.createDataFrame(labels, "doc_id bigint, quality int"))
    scored = qm.score_quality(documents, model).collect()
    assert len(scored) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if 40 <= r.doc_id < 600]
    assert np.mean([r.kept == (r.doc_id % 2 == 0) for r in held]) > 0.98


def test_labels_of_one_kind_give_no_model(spark):
    documents = spark.createDataFrame(_documents(10, 3), SCHEMA)
    model = qm.fit_quality(documents, spark.createDataFrame([(0, 1), (2, 1)], "doc_id bigint, quality int"))
    assert model is None
    assert all(r.kept and r.score is None for r in qm.score_quality(documents, model).collect())
