"""The stages from raw documents to packed sequences."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_dir):
    root = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        now = {r["doc_id"] for r in kept.collect()}
        assert now <= left and len(now) > 0.5 * len(left), name
        docs, left = kept, now
    packed = corpus_pipeline.run(spark, root)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == left
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
