"""Stages of the corpus pipeline on small tables, whose texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id bigint, text string"


def _words(first: int, n: int) -> list[str]:
    return [f"w{k}" for k in range(first, first + n)]


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    # 96 shingles of five words, of which a changed word takes five: 86 of 106 stay common
    near = _words(0, 100)
    near[30] = near[60] = "new"
    table = spark.createDataFrame([(1, " ".join(_words(0, 100))), (2, " ".join(near))], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, table, "").collect()] == [1]


def test_rows_with_null_and_repeated_ids_are_judged_one_by_one(spark, scratch_dir):
    item, clean = " ".join(_words(0, 20)), " ".join(_words(500, 40))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    table = spark.createDataFrame([(None, item), (1, item), (1, clean), (None, clean), (2, None)], SCHEMA)
    kept = corpus_pipeline.drop_contaminated(spark, table, scratch_dir).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, clean), (None, clean), (2, None)]))


def test_one_of_equal_rows_is_kept(spark):
    one, other = " ".join(_words(0, 40)), " ".join(_words(500, 40))
    table = spark.createDataFrame([(None, one), (3, one), (3, one), (3, other), (None, None)], SCHEMA)
    kept = corpus_pipeline.drop_near_copies(spark, table, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, one), (3, other), (None, None)]))


def test_all_stages_run_in_a_row(spark, scratch_dir):
    schema = "doc_id bigint, text string, lang string, source string, row_key string"
    clean, copied, item = (" ".join(_words(k, 60)) for k in (1000, 2000, 3000))
    # made-up insults and a made-up credential
    toxic = [" ".join([*_words(4000 + 9 * k, 8), "you", "blarghead", "and", "zorkface"]) for k in range(60)]
    rows = [(1, clean + " password=hunter2hunter2", "en", "a", "x"), (2, copied, "en", "b", None), (3, copied + " more", None, None, "y")]
    rows += [(4, item, "en", "a", "z"), (5, None, "en", "a", "z"), (None, "", "en", "a", "z")]
    rows += [(100 + k, t, "en", "a", "t") for k, t in enumerate(toxic)]
    rows += [(200 + k, " ".join(_words(9000 + 9 * k, 12)), "en", "c", "u") for k in range(60)]
    labels = [(100 + k, 0, 1) for k in range(60)] + [(200 + k, 1, 0) for k in range(60)]
    tables = {
        "documents": spark.createDataFrame(rows, schema),
        "benchmark": spark.createDataFrame([(1, item)], "item_id bigint, text string"),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    docs = tables["documents"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == tables["documents"].columns
    kept = {r.doc_id: r for r in docs.collect()}
    assert {1, 2, 5, None} <= set(kept) and not {3, 4} & set(kept)
    assert "hunter2" not in kept[1].text and kept[1].row_key == "x"
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert packed == set(kept)


def test_stages_keep_empty_tables_empty(spark, scratch_dir):
    schema = "doc_id bigint, text string, lang string, source string"
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
