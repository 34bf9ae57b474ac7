"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every id of ``links`` (a, b) that is not its component's smallest.

    Links are rewired to smaller neighbours until every component is a star around its
    smallest id.  No step needs the neighbours of an id in one place, and each round is
    written to the checkpoint folder, so a lost executor costs one round at most."""
    # Every link points from its larger to its smaller id.
    stars = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        # Larger neighbours move to the smallest neighbour ...
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # ... then smaller ones do.
        least = moved.groupBy("u").agg(F.min("v").alias("m"))
        joined = moved.join(least, "u")
        stars = joined.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
