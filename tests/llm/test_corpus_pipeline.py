"""The corpus pipeline from end to end on the small tables."""

from __future__ import annotations

import corpus_pipeline
from pitboss.llm.near_dedup import near_duplicates


def test_stages_keep_columns_and_take_effect(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, odd_dir)
    assert set(docs.columns) <= set(mixed.columns)
    assert 0.8 * docs.count() < mixed.count() < docs.count()
    once = mixed.where("epoch = 0").select(*docs.columns)
    assert near_duplicates(once).where("not kept").count() <= 2
    assert mixed.where("text is null").count() == 0


def test_one_of_two_documents_with_a_similarity_of_82_percent_stays(spark):
    words = [f"w{i}" for i in range(104)]
    changed = [f"new{i}" if i in (30, 70) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()] == [1]
