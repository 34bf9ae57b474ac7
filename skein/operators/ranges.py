"""The item table laid out by id range, so that lookups and inserts touch only the ranges concerned.

Every range of ids is a partition of the table, a folder of its own.  An insert reads the
ids of the ranges that its rows fall into, where they are compared with the incoming ones
without being shuffled, and adds files there; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skein.operators.common import broadcast_if_small, committed
from skein.operators.store import conform
from skein.schema import POSTS_COLUMNS, POSTS_SCHEMA
from skein.session import saved

#: Ids in a range.
RANGE_IDS = 10_000
#: Ranges up to this number are named one by one in a filter; more are limited by their bounds.
NAMED_RANGES = 1000

_SCHEMA = StructType([*POSTS_SCHEMA.fields, StructField("start_id", LongType())])


class RangeTable:
    """Items at ``location``, divided into ranges of ``size`` ids that start after its multiples."""

    def __init__(self, spark: SparkSession, location: str, size: int = RANGE_IDS):
        self.spark, self.location, self.size = spark, location, size

    def start_of(self, item_id: Column) -> Column:
        """The first id of the range that holds ``item_id``."""
        return item_id - F.pmod(item_id - 1, F.lit(self.size))

    def _write(self, rows: DataFrame, mode: str) -> None:
        placed = conform(rows).withColumn("start_id", self.start_of(F.col("id")))
        # One task writes a range, which gives it one file.
        placed.repartition("start_id").sortWithinPartitions("start_id", "id").write.mode(mode).partitionBy("start_id").parquet(self.location)

    def create(self, rows: DataFrame) -> None:
        """Lay out all ``rows``, repeated ones included, unless the table exists."""
        if not committed(self.spark, self.location):
            self._write(rows, "errorifexists")

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.location)

    def lookup(self, *ids: int) -> DataFrame:
        """The rows of ``ids``, from their ranges alone."""
        starts = {i - (i - 1) % self.size for i in ids}
        return self.read().filter(F.col("start_id").isin(*starts) & F.col("id").isin(*ids)).select(*POSTS_COLUMNS)

    def known(self, rows: DataFrame) -> DataFrame:
        """Those ids of ``rows`` (id, start_id) that are stored."""
        starts = [r[0] for r in rows.select("start_id").distinct().limit(NAMED_RANGES + 1).collect()]
        if len(starts) > NAMED_RANGES:
            bounds = rows.agg(F.min("start_id"), F.max("start_id")).first()
            concerned = F.col("start_id").between(*bounds)
        else:
            concerned = F.col("start_id").isin(*starts)
        return (self.read().filter(concerned).select("start_id", "id")
                .join(broadcast_if_small(rows.select("start_id", "id")), ["start_id", "id"], "left_semi").select("id"))

    def insert(self, rows: DataFrame) -> DataFrame:
        """Add those of ``rows``, which hold an id once, whose id is not stored; returns them."""
        rows = saved(conform(rows).withColumn("start_id", self.start_of(F.col("id"))), "incoming")
        new = saved(rows.join(self.known(rows), "id", "left_anti"), "inserted")
        if not new.isEmpty():
            self._write(new, "append")
        return new
