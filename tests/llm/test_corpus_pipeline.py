"""Pipeline stages on small made-up documents whose ids are null or repeat."""

import corpus_pipeline


def test_stages_decide_on_rows_not_ids(spark, tmp_path):
    item = "which of these twelve invented words belongs to no known benchmark item"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    one, two = "a clean text about rivers and the towns beside them", "another clean text about hills and the roads over them"
    docs = spark.createDataFrame([(None, item), (None, one), (7, item), (7, two), (None, one), (3, two)], "doc_id long, text string")
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in clean.collect()) == [(0, one), (0, one), (3, two), (7, two)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, clean, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, one), (3, two)]


def test_a_toxic_row_takes_no_other_row_of_its_id(spark, monkeypatch, tmp_path):
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(None, "bad"), (None, "good"), (5, "bad"), (5, "good")], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "toxicity", lambda docs, labels, key: docs.selectExpr(key, "int(text = 'bad') predicted"))
    assert sorted((r.doc_id or 0, r.text) for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()) == [(0, "good"), (5, "good")]


def test_documents_are_copied_only_if_ids_do_not_tell_them_apart(spark, monkeypatch):
    copies, stored = [], corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, name: copies.append(name) or stored(df, name))
    unique = spark.createDataFrame([(4, "a made-up text"), (-2, None)], "doc_id long, text string")
    assert sorted(r._row for r in corpus_pipeline._keyed(unique).collect()) == [-2, 4] and not copies
    for ids in ([4, 4], [4, None], [None, None]):
        docs = spark.createDataFrame([(i, "a made-up text") for i in ids], "doc_id long, text string")
        assert len({r._row for r in corpus_pipeline._keyed(docs).collect()}) == 2
    assert copies == ["keyed"] * 3
