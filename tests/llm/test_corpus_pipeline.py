"""Stages of the corpus pipeline on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tessera.session import WorkTables


def _text(name):
    return " ".join(f"{name}{i}" for i in range(30))


def test_null_and_repeated_ids_stay_once(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (2, "d"), (2, "e")]
    docs = spark.createDataFrame([(i, _text(t), "web") for i, t in rows], "doc_id long, text string, source string")
    with WorkTables(spark, "test") as work:
        for k, stage in enumerate((corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix)):
            docs = work.keep(stage(spark, docs, str(tmp_path)), f"stage-{k}")
        # one source gives all its words, so the mix takes each document once
        assert Counter(r.text for r in docs.collect()) == Counter(_text(t) for t in "abcde")


def test_short_benchmark_items_drop_only_their_copies(spark, tmp_path):
    items = [(1, "Yes"), (2, "what is a0"), (3, _text("q")), (4, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, "yes " + _text("a")), (2, "What is a0? Yes!"), (3, _text("b") + " " + " ".join(_text("q").split()[5:15])), (4, None), (5, "yes " * 12 + _text("c"))]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, passages string")
    assert {r.passages for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()} == {"own"}
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()} == {1, 4, 5}


def test_token_files_keep_the_order_of_the_mix(spark):
    """Source b is small, so the mix takes its documents several times."""
    rows = [(i, i, _text(f"w{i}x"), "a" if i < 270 else "b", "own") for i in range(300)]
    docs = spark.createDataFrame(rows, f"{corpus_pipeline.ROW} long, doc_id long, text string, source string, toxicity string")
    with WorkTables(spark, "test") as work:
        mixed = work.keep(corpus_pipeline.mix(spark, docs, ""), "mix")
        placed = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
        order = [r.doc_id for r in placed]
        assert Counter(order) == Counter(r.doc_id for r in mixed.collect()) and max(Counter(order).values()) > 1
    assert order != sorted(order) and sum(a == b for a, b in zip(order, order[1:])) < 5
    assert [r.start for r in placed][1:] == [r.start + r.n_tokens for r in placed][:-1]


def test_empty_tables_pass_all_stages(spark, tmp_path):
    schema = "doc_id long, text string, source string, toxicity string, __row_id string"
    for name, columns in (("documents", schema), ("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
