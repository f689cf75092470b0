"""The corpus pipeline from end to end on odd documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_pass_odd_rows(spark, odd_documents, no_documents, tmp_path):
    items = spark.createDataFrame([(1, "tabs and lines"), (2, None)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    for docs in (odd_documents, no_documents):
        docs.write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        left = spark.read.parquet(f"{tmp_path}/documents.parquet")
        counts = [left.count()]
        for name, stage in corpus_pipeline.STAGES[:-1]:
            left = corpus_pipeline.written(stage(spark, left, str(tmp_path)), name)
            assert left.columns == docs.columns
            counts.append(left.count())
        # Without letters: three; a repeated text: one; with the benchmark item: one.
        assert counts[:4] == ([12, 9, 8, 7] if counts[0] else [0] * 4)
    assert corpus_pipeline.run(spark, str(tmp_path)).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_rows_without_an_id_or_with_a_shared_one_are_judged_by_their_texts(spark, tmp_path):
    item = "what is the name of the river that runs through the old town"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean, other = "a story of ships and harbours in the northern winter", "quite another matter altogether than all of those before it"
    rows = [(None, item), (5, item), (5, clean), (None, clean), (None, "12 34"), (6, "56"), (6, other), (6, other), (None, "the last one of them has no id either")]
    docs = spark.createDataFrame([(*r, "en", "a", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = corpus_pipeline.written(stage(spark, left, str(tmp_path)), name)
        kept.append(sorted(((r.doc_id, r.text) for r in left.collect()), key=str))
    lettered = [r for r in rows if r[1] not in ("12 34", "56")]
    single = [(5, item), (5, clean), (6, other), rows[-1]]
    assert kept == [sorted(lettered, key=str), sorted(single, key=str), sorted(single[1:], key=str)]
