"""The item downloader: one request per id, run inside Spark tasks.

``fetch_items`` maps a DataFrame of ids to fetch-log rows with ``mapInArrow``.
Each task sends its ids through a bounded thread pool, so concurrency is
(running tasks) x (threads per task); cap both to respect the service.  The
transport is injected: a picklable callable taking an id and returning the
response text (``null`` when the service has no item) or raising on failure,
``FailedRequest`` if the failure came with a text.  ``RecordedService`` takes its
place to replay a download from a table of recorded answers.

Fetching has side effects and Spark may re-run a task, so write the log once
and derive everything from that copy (``download``); do not enable
speculation.  Which ids to fetch comes from the audit (missing ids), applied
before the fetch: filters cannot pass through ``mapInArrow``.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from skein.schema import FETCH_LOG_SCHEMA
from skein.session import work_path

Transport = Callable[[int], str]

#: Answers without any text are errors; this text says that there is no item.
BLANK, NO_ITEM = r"[ \t\n\x0B\f\r]*", r"[ \t\n\x0B\f\r]*null[ \t\n\x0B\f\r]*"


class FailedRequest(Exception):
    """A request that failed with an answer, whose text is ``body``."""

    def __init__(self, body: str | None):
        super().__init__(body)
        self.body = body


class RecordedService:
    """A service that answers from a table of (id, http_status, body), one row per id.

    All ids are answered at once by a join, so the table can be of any size."""

    def __init__(self, responses: DataFrame):
        self.responses = responses.select("id", "http_status", "body")

    def answer(self, ids: DataFrame) -> DataFrame:
        """Fetch-log rows for ``ids``; an id that was never recorded gets no answer."""
        missing = F.coalesce(F.col("http_status") >= 400, F.lit(True)) | F.coalesce(F.col("body").rlike(f"^{BLANK}$"), F.lit(True))
        status = F.when(missing, "error").when(F.col("body").rlike(f"^{NO_ITEM}$"), "absent").otherwise("ok")
        return ids.select("id").join(self.responses, "id", "left").select(
            "id", status.alias("status"), "body", F.spark_partition_id().alias("worker_id"),
            F.current_timestamp().alias("started_at"),
            F.when(F.col("http_status").isNotNull(), F.current_timestamp()).alias("finished_at"))

_ARROW_SCHEMA = pa.schema([
    ("id", pa.int64()), ("status", pa.string()), ("body", pa.string()),
    ("worker_id", pa.int32()), ("started_at", pa.timestamp("us", tz="UTC")),
    ("finished_at", pa.timestamp("us", tz="UTC")),
])


def http_transport(url_template: str, timeout: float = 10.0) -> Transport:
    """GET ``url_template.format(id=...)`` with a timeout; returns the body."""
    def get(item_id: int) -> str:
        try:
            with urllib.request.urlopen(url_template.format(id=item_id), timeout=timeout) as resp:
                return resp.read().decode("utf-8")
        except urllib.error.HTTPError as refused:
            raise FailedRequest(refused.read().decode("utf-8", "replace")) from refused
    return get


def http_newest(url: str, timeout: float = 10.0) -> Callable[[], int]:
    """A function that asks ``url``, which answers with one number, for the newest id."""
    def newest() -> int:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return int(resp.read())
    return newest


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _one(transport: Transport, item_id: int, pause: float):
    started = _now()
    try:
        body = transport(item_id)
        finished = _now()
        status = ("error" if body is None or re.fullmatch(BLANK, body)
                  else "absent" if re.fullmatch(NO_ITEM, body) else "ok")
    except FailedRequest as failed:
        body, finished, status = failed.body, _now(), "error"
    except Exception:
        body, finished, status = None, None, "error"
    if pause:
        time.sleep(pause)
    return item_id, status, body, started, finished


def fetch_items(ids: DataFrame, transport: Transport | RecordedService, threads: int = 16,
                pause: float = 0.0) -> DataFrame:
    """Fetch-log rows (id, status, body, worker_id, started_at, finished_at)
    for every id in ``ids`` (column ``id``).  ``worker_id`` is the Spark
    partition that made the request.  No answer or a blank one is an ``error``, the
    text ``null`` is ``absent`` and any other text is ``ok``, however damaged."""
    if isinstance(transport, RecordedService):
        return transport.answer(ids)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        worker = ctx.partitionId() if ctx is not None else None
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for batch in batches:
                id_list = batch.column("id").to_pylist()
                rows = list(pool.map(lambda i: _one(transport, i, pause), id_list))
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1] for r in rows], pa.string()),
                    pa.array([r[2] for r in rows], pa.string()),
                    pa.array([worker] * len(rows), pa.int32()),
                    pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
                    pa.array([r[4] for r in rows], pa.timestamp("us", tz="UTC")),
                ], schema=_ARROW_SCHEMA)

    return ids.select("id").mapInArrow(fetch_batches, FETCH_LOG_SCHEMA)


def id_range(spark: SparkSession, lo: int, hi: int, partitions: int) -> DataFrame:
    """Ids lo..hi inclusive in ``partitions`` contiguous ranges (chunks)."""
    if lo > hi:
        return spark.createDataFrame([], "id long")
    return spark.range(lo, hi + 1, 1, partitions)


def ids_in_ranges(ranges: DataFrame, block: int = 10_000) -> DataFrame:
    """Each id once that lies in one or more of the inclusive ranges (start_id, end_id).

    Ranges are cut at multiples of ``block``, so overlaps are merged within small blocks and
    neither a long range nor many equal ones burden one task.  Ranges that start after their
    end, or lack a bound, hold nothing."""
    cut = ranges.filter("start_id <= end_id").select("start_id", "end_id", F.explode(F.sequence(
        F.floor(F.col("start_id") / block), F.floor(F.col("end_id") / block))).alias("block"))
    pieces = (cut.select("block", F.greatest("start_id", F.col("block") * block).alias("lo"),
                         F.least("end_id", F.col("block") * block + block - 1).alias("hi"))
              .groupBy("block", "lo").agg(F.max("hi").alias("hi")))
    before = Window.partitionBy("block").orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
    fresh = pieces.withColumn("lo", F.greatest(F.col("lo"), F.coalesce(F.max("hi").over(before) + 1, "lo")))
    return fresh.filter("lo <= hi").select(F.explode(F.sequence("lo", "hi")).alias("id"))


def download(ids: DataFrame, transport: Transport | RecordedService, log_path: str, threads: int = 16,
             pause: float = 0.0) -> DataFrame:
    """Fetch ``ids`` once, append the attempts to the fetch log at
    ``log_path``, and return the attempts as written."""
    spark = ids.sparkSession
    staged = work_path(spark, "fetch-batch")
    fetch_items(ids, transport, threads, pause).write.parquet(staged)
    written = spark.read.schema(FETCH_LOG_SCHEMA).parquet(staged)
    written.write.mode("append").parquet(log_path)
    return written
