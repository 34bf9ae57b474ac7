"""The live item feed as a resumable stream source.

Spark's Python data source API turns the downloader into a Structured
Streaming source: the offset is the last id attempted, each micro-batch covers
the ids from the committed offset up to the service's newest id, split into
partitions of consecutive ids, and every id yields one fetch-log row (``ok``,
``absent`` or ``error``).  Offsets move past ids that failed; the audit's
``missing_ids`` sweeps those up.  The stream's checkpoint records the offset
only after the batch is written, so a restart resumes without fetching an id
twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from skein.sources.fetch import Transport, _one

FEED_SCHEMA = ("id long, status string, body string, worker_id int, "
               "started_at timestamp, finished_at timestamp")


class IdRange(InputPartition):
    """Ids ``first`` to ``last`` inclusive, read by task ``index``."""

    def __init__(self, first: int, last: int, index: int):
        self.first, self.last, self.index = first, last, index


def feed_source(transport: Transport, newest: Callable[[], int], ids_per_partition: int = 1000,
                threads: int = 16, pause: float = 0.0) -> type[DataSource]:
    """A data source class named ``item_feed`` reading the service through
    ``transport``; ``newest`` returns the service's highest id."""

    class ItemFeedReader(DataSourceStreamReader):
        def __init__(self, options):
            self.cursor = int(options.get("cursor", "0"))

        def initialOffset(self):
            return {"id": self.cursor}

        def latestOffset(self):
            return {"id": max(int(newest()), self.cursor)}

        def partitions(self, start, end):
            lo, hi = int(start["id"]) + 1, int(end["id"])
            return [IdRange(a, min(a + ids_per_partition - 1, hi), i)
                    for i, a in enumerate(range(lo, hi + 1, ids_per_partition))]

        def read(self, partition: IdRange) -> Iterator[tuple]:
            ids = range(partition.first, partition.last + 1)
            with ThreadPoolExecutor(max_workers=threads) as pool:
                for item_id, status, body, started, finished in pool.map(
                        lambda i: _one(transport, i, pause), ids):
                    yield (item_id, status, body, partition.index, started, finished)

        def commit(self, end):
            pass

    class ItemFeed(DataSource):
        @classmethod
        def name(cls):
            return "item_feed"

        def schema(self):
            return FEED_SCHEMA

        def streamReader(self, schema):
            return ItemFeedReader(self.options)

    return ItemFeed


def item_feed(spark: SparkSession, transport: Transport, newest: Callable[[], int],
              cursor: int = 0, ids_per_partition: int = 1000, threads: int = 16,
              pause: float = 0.0) -> DataFrame:
    """Streaming DataFrame of fetch-log rows for every id after ``cursor``."""
    spark.dataSource.register(feed_source(transport, newest, ids_per_partition, threads, pause))
    return spark.readStream.format("item_feed").option("cursor", str(cursor)).load()
