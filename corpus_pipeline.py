"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage
before kept.  All but the last return the columns they were given.  ``run`` writes each
stage's result as Parquet below the shared checkpoint folder and reads it back for the
next, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skein.llm import exact_dedup
from skein.llm.mixing import mix_sources
from skein.llm.near_dedup import near_duplicates
from skein.llm.packing import pack_documents
from skein.llm.quality import fit_quality, score_quality
from skein.session import work_path
from skein.sources.tables import table_path

#: Documents less likely good than this are rejected.
LEAST_QUALITY = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    It is fitted on the documents that the table ``labels`` marks; without any, all stay."""
    machine = fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return score_quality(docs.withColumn("_all", F.struct(*docs.columns)), machine).filter(
        F.col("score") >= LEAST_QUALITY).select("_all.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each text."""
    return exact_dedup.distinct_texts(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put all documents in the order in which the sources are to be mixed."""
    return mix_sources(docs).orderBy("slot", "block_offset").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences, numbered in the order of the mix.

    Files are not read in the order in which they were written, so the order is made again."""
    return pack_documents(mix_sources(docs).orderBy("slot", "block_offset"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = work_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
