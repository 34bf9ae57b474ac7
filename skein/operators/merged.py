"""One row per item id, put together from all its stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from skein.operators.common import broadcast_if_small, flag_true

#: So many ids that are stored more than once can be sent to every task.
MAX_REPEATED = 4_000_000


def merged_items(posts: DataFrame, columns: list[str]) -> DataFrame:
    """(id, *columns): for each id the smallest non-NULL value of each column.  Ids with a
    deleted or dead row are left out.

    Nearly all ids are stored once.  Those stored more often are found from the id column
    alone, so only their texts move, unless they are too many to be sent everywhere."""
    rows = posts.filter("id is not null").select("id", *columns, "deleted", "dead")
    repeated = posts.filter("id is not null").groupBy("id").agg(F.count("*").alias("n")).filter("n > 1").select("id")
    repeated = broadcast_if_small(repeated, MAX_REPEATED)
    single = rows.join(repeated, "id", "left_anti")
    merged = rows.join(repeated, "id", "left_semi").groupBy("id").agg(
        *(F.min(c).alias(c) for c in columns), F.max("deleted").alias("deleted"), F.max("dead").alias("dead"))
    live = ~flag_true(F.col("deleted")) & ~flag_true(F.col("dead"))
    return single.unionByName(merged).filter(live).select("id", *columns)
