"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

# Lookup tables below this many rows are broadcast; above it the join shuffles.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; otherwise leave the choice to
    the planner (sort-merge join, or AQE's runtime switch)."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def first_by_order(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (a total order should
    include enough columns to make the choice deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def flag_true(c: Column) -> Column:
    """NULL-safe test of a boolean flag."""
    return F.coalesce(c, F.lit(False))


def round_percent(part: Column, total: Column) -> Column:
    """100 * part / total rounded half up to two decimals, NULL when total is 0.

    Computed in decimal so that exact halves round up."""
    ratio = F.try_divide(part.cast("decimal(38,6)") * 100, total.cast("decimal(38,6)"))
    return F.round(ratio, 2).cast("double")


def committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a completed Spark write (its ``_SUCCESS``)."""
    try:
        spark.read.text(f"{folder.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True
