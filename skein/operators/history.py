"""Every version of an item that the downloader saw, with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from skein.operators.responses import valid_attempts
from skein.schema import POSTS_COLUMNS


def item_history(log: DataFrame) -> DataFrame:
    """(id, version, valid_from, valid_to, other item columns) from the fetch log.

    Valid attempts count as seen when they finished, or else when they started.  Neighbours
    in that order with the same content are one version; content that comes back after a
    change is a new one.  ``valid_to`` is NULL for the last version."""
    content = [c for c in POSTS_COLUMNS if c != "id"]
    attempts = valid_attempts(log).withColumn("seen", F.coalesce("finished_at", "started_at"))
    in_order = Window.partitionBy("id").orderBy("seen", "started_at", "body")
    before = F.lag(F.struct(*content)).over(in_order)
    changed = attempts.withColumn("_before", before).filter(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*content))).drop("_before")
    return changed.select("id", F.row_number().over(in_order).alias("version"), F.col("seen").alias("valid_from"),
                          F.lead("seen").over(in_order).alias("valid_to"), *content)
