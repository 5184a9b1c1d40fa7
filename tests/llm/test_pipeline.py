"""The corpus pipeline over a small table, stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents_and_pack_them(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    schema, before = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).persist()
        assert docs.dtypes == schema and 0 < docs.count() <= before
        before = docs.count()
    assert docs.select("doc_id").distinct().count() == before
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == before


def test_near_copies_go_whatever_their_ids(documents, prose):
    a, b, c, d, e = (prose(seed, 200, 5000) for seed in range(5))
    rows = [(1, a), (7, a), (7, b), (7, c), (None, d), (None, e), (None, e), (None, c), (9, b), (9, b)]
    docs = documents([text for _, text in rows], [i for i, _ in rows])
    kept = corpus_pipeline.drop_near_copies(docs.sparkSession, docs, "").collect()
    assert {(row.doc_id, row.text) for row in kept} == {(1, a), (7, b), (7, c), (None, d), (None, e)}
    assert len(kept) == 5


def test_a_single_trusted_document_sets_the_quality_threshold(spark, documents, prose, scratch):
    good = [prose(seed, 300, 100) for seed in range(5)]
    junk = [" ".join(f"{word}#" for word in prose(seed, 300, 100).split()) for seed in range(5)]
    spark.createDataFrame([(0, 1, 0), (7, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    kept = corpus_pipeline.apply_quality_rules(spark, documents(good + junk), scratch).collect()
    assert {row.doc_id for row in kept} == set(range(5))
