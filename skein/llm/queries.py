"""Runnable jobs on a folder of corpus tables, one Parquet table per name.

Each job takes (spark, data_dir), applies one operator to the whole table with its
default settings and derives the columns it returns from the operator's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from skein.llm import (exact_dedup, hard_negatives, language_id, language_model, mixing, near_dedup, nearest,
                       packing, quality, quality_rules, suffix_dedup, warc, whitening)
from skein.session import work_path
from skein.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _held_out(parts: int, remainder: int) -> Column:
    """Documents kept out of training: a fixed remainder of the id's CRC-32."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == remainder


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and list what each record says."""
    folder = work_path(spark, "warc")
    captures = warc.plan_revisits(_table(spark, data_dir, "pages"))
    read = warc.read_warc(warc.write_warc(captures, folder), folder, payloads=False)
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")  # null for a page without an id
    return read.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                       page("refers_to").alias("refers_to"), "target_uri")


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one of equal text that stays: the one with the largest id."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.exact_duplicates(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    cut = suffix_dedup.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    machine = quality.fit_quality(docs.filter(~_held_out(4, 2)), _table(spark, data_dir, "labels"))
    return quality.score_quality(docs, machine).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 85 % of their five-word shingles or more."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), similarity=0.85)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return language_model.score_texts(docs, docs.filter(~_held_out(5, 1))).select(
        "doc_id", _held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.filter(~_held_out(5, 0)))
    return language_id.predict_language(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "block", "slot", "block_offset")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens that hold all documents."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), ids=False)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading components of every vector, each with variance 1 and uncorrelated.

    Entries are whole numbers of 1/64, shifted by a million; one too large for that counts as
    not finite.  ``deviation`` is null where it exceeds 64 bits."""
    entry = lambda c: F.when(F.abs(c) < float(1 << 50), F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = whitening.usable_vectors(_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", entry).alias("embedding")))
    fitted = whitening.fit_whitening(vectors)
    out = whitening.whiten(vectors, fitted)
    n, sums = F.lit(fitted.n).cast("long"), F.array(*(F.lit(int(s)).cast("long") for s in fitted.sums))
    apart = F.zip_with("embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*(F.lit(float(v / fitted.trace)) for v in fitted.values)).cast("array<double>")
    return out.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(whitening.identity_error(out)).alias("identity_error"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether it is kept."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector and its five best of the same label, the ten best others of
    a label not its own that score 30 to 90 % as high.

    Every seventh vector gets a wrong label first, and entries are whole numbers of 1/256."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    entry = lambda c: F.when(F.abs(c) < float(1 << 50), F.floor(256 * c.cast("double")).cast("double"))
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", label.alias("label"), F.transform("embedding", entry).alias("embedding"))
    return hard_negatives.hard_negatives(vectors, vectors.filter("vec_id % 100 = 0")).select(
        "anchor_id", "positive_id", "rank", "negative_id", *(F.col(c).try_cast("long").alias(c) for c in ("positive_score", "negative_score")))
