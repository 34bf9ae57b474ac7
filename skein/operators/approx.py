"""Sketch-based estimates for questions that need not be exact at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
the Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial
sketches map-side, so a hot key never gathers its raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skein.functions.text import item_tokens
from skein.functions.timecols import month_start
from skein.operators.audit import latency_seconds

# Relative standard deviation of the distinct-count sketch: 1% keeps nearly
# every estimate within 5% of the exact count.
DISTINCT_RSD = 0.01
# Sketch accuracy of percentile_approx; rank error is about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_active_authors(items: DataFrame) -> DataFrame:
    """Estimated distinct authors per month."""
    return (items.groupBy(month_start(F.col("time")).alias("month"))
            .agg(F.approx_count_distinct("by", DISTINCT_RSD).cast("long").alias("active_authors")))


def approx_score_quantiles(items: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per type."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (items.filter(F.col("type").isNotNull() & F.col("score").isNotNull())
            .groupBy("type").agg(q.alias("q"))
            .select("type", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_latency_quantiles(log: DataFrame) -> DataFrame:
    """Attempts and approximate latency percentiles per worker."""
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (latency_seconds(log).groupBy("worker_id")
            .agg(F.count("*").cast("long").alias("attempts"), q.alias("q"))
            .select("worker_id", "attempts",
                    *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p95", "p99"])]))


def distinct_tokens() -> F.Column:
    """An item's distinct tokens, a per-row summary to shuffle instead of its body."""
    return F.array_distinct(item_tokens(F.col("title"), F.col("text")))


def top_tokens(items: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tokens used by most items, from items carrying their distinct
    ``tokens``.  Counts combine map-side before the shuffle on the token."""
    toks = items.select(F.explode("tokens").alias("token"))
    return (toks.groupBy("token").agg(F.count("*").cast("long").alias("items"))
            .orderBy(F.desc("items"), "token").limit(k))


def approx_distinct_threads_per_author(items: DataFrame, min_items: int = 100) -> DataFrame:
    """Per author with at least ``min_items`` items: items and estimated
    distinct threads (a comment's thread is its parent, else its own id).
    Items are counted first, so that only those authors get a sketch."""
    thread = F.when(F.col("type") == "comment", F.col("parent")).otherwise(F.col("id"))
    prolific = items.groupBy("by").agg(F.count("*").alias("_n")).filter(F.col("_n") >= min_items).select("by")
    return (items.join(prolific, "by", "left_semi")
            .groupBy("by")
            .agg(F.count("*").cast("long").alias("items"),
                 F.approx_count_distinct(thread, DISTINCT_RSD).cast("long").alias("threads")))
