"""Words whose use jumps in a month against all months before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from skein.functions.text import item_tokens
from skein.functions.timecols import month_start


def emerging_terms(items: DataFrame, k: int = 20, least_items: int = 5) -> DataFrame:
    """(month, rank, token, items, earlier_items, score) of the ``k`` words per month that
    stand out most, from ``items`` (time, title, text).

    A word stands out if a larger part of the month's items holds it than of all earlier
    ones, by ``least_items`` at least; the score is the log-likelihood ratio of the two
    parts.  The first month has nothing to compare with and no rows."""
    dated = items.filter("time is not null").withColumn("month", month_start(F.col("time")))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = dated.groupBy("month").agg(F.count("*").alias("n")).withColumn("m", F.sum("n").over(before()))  # one row per month
    held = dated.select("month", F.explode(F.array_distinct(item_tokens(F.col("title"), F.col("text")))).alias("token"))
    held = held.groupBy("month", "token").agg(F.count("*").alias("items"))
    held = held.withColumn("earlier_items", F.coalesce(F.sum("items").over(before("token")), F.lit(0)))

    a, b, n, m = (F.col(c).cast("double") for c in ("items", "earlier_items", "n", "m"))
    both = (a + b) / (n + m)
    score = 2 * (a * F.log(a / (n * both)) + F.when(b > 0, b * F.log(b / (m * both))).otherwise(0.0))
    jumps = held.filter(F.col("items") >= least_items).join(months, "month").filter((F.col("m") > 0) & (a / n > b / m))
    best = Window.partitionBy("month").orderBy(F.desc("score"), "token")
    return jumps.withColumn("score", score).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "month", "rank", "token", "items", "earlier_items", "score")
