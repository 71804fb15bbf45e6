import os

from pyspark.sql import functions as F

import corpus_pipeline
from sessionflow.llm.decontamination import find_passages
from sessionflow.llm.near_duplicates import link_fingerprints, with_fingerprints
from sessionflow.llm.secret_scan import known_secrets


def test_stages_keep_document_columns_and_take_effect(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs, counts = raw, [raw.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == raw.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[2] > counts[0] // 2 and counts[4] == counts[3]
    texts = [r["text"] for r in docs.select("text").collect()]
    assert not any(known_secrets(t or "") for t in texts)
    assert find_passages(docs, spark.read.parquet(f"{sf0001}/benchmark.parquet")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == counts[4]


def test_odd_documents_lose_no_text_of_their_own(spark, data_root):
    """NULL texts, repeated rows and repeated ids: every fingerprint that enters the duplicate stage leaves it in some form."""
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    again = docs.where("doc_id % 7 = 0").withColumn("doc_id", F.col("doc_id") + 1).unionByName(docs.where("doc_id % 50 = 0"))
    docs = docs.unionByName(again)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns == before.columns
        if name == "near_duplicates":
            prints = with_fingerprints(before, "doc_id", "text")
            groups = link_fingerprints(prints).distinct()
            kept = with_fingerprints(docs, "doc_id", "text").join(groups, "fingerprint")
            assert kept.count() == groups.select("component").distinct().count() == kept.select("component").distinct().count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() >= docs.count()


def test_no_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf0001)
        assert out.count() == 0
