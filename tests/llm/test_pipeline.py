"""The whole pipeline over a small stored table."""

import os

import corpus_pipeline


def test_stages_run_over_stored_tables(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.schema == docs.schema, name
        docs = kept.cache()
        assert docs.count() > 0
    ids = {row.doc_id for row in docs.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, sf001)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == ids
