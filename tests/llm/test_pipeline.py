"""The corpus pipeline on documents built here."""

import os

import corpus_pipeline

from tests.llm.samples import prose


def test_each_stage_takes_effect(spark, tmp_path):
    item = prose(20, 40)
    texts = {
        1: prose(21, 80), 2: prose(21, 80), 3: "123 !", 4: None, 5: item,
        6: f"{prose(22, 60)} password=abcdefghij",  # a credential made up for this test
    }
    docs = [(i, text, "aa", "s", len(text or "")) for i, text in texts.items()]
    fields = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, fields).write.parquet(os.fspath(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    items.write.parquet(os.fspath(tmp_path / "benchmark.parquet"))
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, os.fspath(tmp_path)).collect()}
    assert sorted(found) == [1, 6]
    assert found[1].n_tokens == len(found[1].token_ids) > 0


def test_documents_without_language_labels_are_kept(spark):
    texts = [prose(23, 20), "漢字", "123 !", "", None]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1]
