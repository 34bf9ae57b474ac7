"""Sketch-based answers stay within their stated error of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from skein.operators import approx
from skein.operators.canonical import canonical_items
from skein.plans import analysis
from skein.sources.tables import Archive
from tests.conftest import duck


def items(spark, d):
    return canonical_items(Archive(spark, d).posts())


def test_active_authors_within_five_percent(spark, sample_dir):
    got = {r["month"]: r["active_authors"] for r in analysis.approx_active_authors(spark, sample_dir).collect()}
    want = dict(duck(sample_dir).execute(analysis.APPROX_ACTIVE_AUTHORS_SQL).fetchall())
    assert got.keys() == want.keys()
    assert all(abs(got[m] - want[m]) <= 0.05 * want[m] for m in want)


def _rank_ok(values, v, q, tol=0.01):
    """v is one of the values and its rank is within tol*n of q*n."""
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol * n <= q * n <= hi + tol * n


def test_score_quantiles_rank_error(spark, sample_dir):
    it = items(spark, sample_dir).filter(F.col("score").isNotNull() & F.col("type").isNotNull())
    scores = {}
    for r in it.select("type", "score").collect():
        scores.setdefault(r["type"], []).append(r["score"])
    for r in approx.approx_score_quantiles(it).collect():
        vals = scores[r["type"]]
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p90"], 0.9) and _rank_ok(vals, r["p99"], 0.99)


def test_distinct_threads_within_five_percent(spark, sample_dir):
    it = items(spark, sample_dir)
    got = {r["by"]: (r["items"], r["threads"]) for r in approx.approx_distinct_threads_per_author(it, 20).collect()}
    thread = F.when(F.col("type") == "comment", F.col("parent")).otherwise(F.col("id"))
    exact = {r["by"]: (r["n"], r["t"]) for r in it.filter(F.col("by").isNotNull()).groupBy("by")
             .agg(F.count("*").alias("n"), F.countDistinct(thread).alias("t")).filter("n >= 20").collect()}
    assert got.keys() == exact.keys()
    for k, (n, t) in exact.items():
        assert got[k][0] == n and abs(got[k][1] - t) <= 0.05 * t


def test_top_tokens_exact_counts(spark, sample_dir):
    got = [tuple(r) for r in analysis.approx_top_tokens(spark, sample_dir).collect()]
    want = duck(sample_dir).execute(analysis.APPROX_TOP_TOKENS_SQL).fetchall()
    assert got == [tuple(r) for r in want]
