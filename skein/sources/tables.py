"""Typed readers for the archive's Parquet tables.

Every reader applies the table's fixed schema instead of inferring one, so a
file written by a different loader either matches the schema or fails at
scan time.  Column pruning and filters still reach the Parquet scan because the
readers return the plain relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.schema import (
    CHUNK_QUEUE_SCHEMA, FETCH_LOG_SCHEMA, LANGUAGE_ALIASES_SCHEMA,
    LEGACY_POSTS_SCHEMA, POSTS_COLUMNS, POSTS_SCHEMA, RECORDED_RESPONSES_SCHEMA, WATCH_TERMS_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet table per name."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_posts(spark: SparkSession, *paths: str) -> DataFrame:
    """The stored item table (one or more Parquet locations read as one)."""
    return spark.read.schema(POSTS_SCHEMA).parquet(*paths).select(*POSTS_COLUMNS)


def read_fetch_log(spark: SparkSession, path: str) -> DataFrame:
    """The fetch log, one row per request."""
    return spark.read.schema(FETCH_LOG_SCHEMA).parquet(path)


def read_chunk_queue(spark: SparkSession, path: str) -> DataFrame:
    """The download work queue of id ranges."""
    return spark.read.schema(CHUNK_QUEUE_SCHEMA).parquet(path)


def read_legacy_posts(spark: SparkSession, path: str) -> DataFrame:
    """The older loader's export (kids as text)."""
    return spark.read.schema(LEGACY_POSTS_SCHEMA).parquet(path).select(*POSTS_COLUMNS)


def read_language_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Word forms naming a language."""
    return spark.read.schema(LANGUAGE_ALIASES_SCHEMA).parquet(path)


def read_watch_terms(spark: SparkSession, path: str) -> DataFrame:
    """Terms whose use over time is tracked."""
    return spark.read.schema(WATCH_TERMS_SCHEMA).parquet(path)


def read_recorded_responses(spark: SparkSession, path: str) -> DataFrame:
    """Recorded answers of the service, one row per id."""
    return spark.read.schema(RECORDED_RESPONSES_SCHEMA).parquet(path)


class Archive:
    """The tables of one archive folder, read on demand with their schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def posts(self) -> DataFrame:
        return read_posts(self.spark, self.path("posts"))

    def fetch_log(self) -> DataFrame:
        return read_fetch_log(self.spark, self.path("fetch_log"))

    def chunk_queue(self) -> DataFrame:
        return read_chunk_queue(self.spark, self.path("chunk_queue"))

    def legacy_posts(self) -> DataFrame:
        return read_legacy_posts(self.spark, self.path("legacy_posts"))

    def language_aliases(self) -> DataFrame:
        return read_language_aliases(self.spark, self.path("language_aliases"))

    def watch_terms(self) -> DataFrame:
        return read_watch_terms(self.spark, self.path("watch_terms"))

    def recorded_responses(self) -> DataFrame:
        return read_recorded_responses(self.spark, self.path("recorded_responses"))
