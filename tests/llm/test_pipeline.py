"""Every stage keeps its promise on a small landing folder."""
import os

import corpus_pipeline
from marketmart.llm.decontamination import find_contamination
from marketmart.llm.near_dedup import near_duplicates


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left, seen = docs.columns, docs.count(), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        seen.append(docs.count())
    assert left >= seen[0] >= seen[1] >= seen[2] >= seen[3] > left / 2
    assert near_duplicates(docs).where("not kept").count() == 0
    assert find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated").count() == 0
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, folder).select("doc_id").collect()} == ids
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == ids
