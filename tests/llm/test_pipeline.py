"""The stages from raw documents to training sequences, on a few made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from skein.llm.mixing import mix_sources


def test_stages(spark, tmp_path):
    good = [(i, " ".join(f"word{(i * 7 + k * 3) % 997}" for k in range(60)), "a" if i % 2 else None, 1) for i in range(60)]
    rows = [*good, (100, good[3][1], "a", 1), (101, good[4][1] + " more", "b", 1), (102, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    bad = spark.createDataFrame([(200 + i, "%%% " * 50 + str(i), "a", 1) for i in range(60)], docs.schema)
    bad.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(60)] + [(200 + i, 0) for i in range(50)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {*range(60)} <= {r["doc_id"] for r in packed.collect()} <= {*range(60), 102}


def test_sequences_follow_the_mix(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, "some words " * rng.randrange(100, 3000), "a" if i < 300 else "b") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    packed = corpus_pipeline.training_sequences(spark, docs, "").join(mix_sources(docs).select("doc_id", "slot"), "doc_id")
    first = [r["slot"] for r in packed.groupBy("sequence_id").agg(F.min("slot").alias("slot")).orderBy("sequence_id").collect()]
    assert len(first) > 100 and first == sorted(first)
