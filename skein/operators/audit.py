"""Download campaign audit: settled ids, chunk coverage, speed and errors.

An id is settled once it has a stored row or a logged ``ok`` or ``absent``
response; ``error`` attempts settle nothing.  Progress is computed from that
data rather than from the work queue's own status column, which marks chunks
complete even when some of their requests failed.

Chunk statistics are grouped on an arithmetic chunk number, so they need no
join against the id range.  Where the queue's own id ranges are used, log rows
are matched to ranges with an equi-join on a coarse id bucket followed by the
range test, never a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skein.functions.timecols import hour_start, seconds_between, truncate_micros
from skein.operators.common import broadcast_if_small, round_percent
from skein.operators.responses import ABSENT, ERROR, OK

CHUNK_SIZE = 1000
RANGE_BUCKET = 1000
STALE_AFTER_MINUTES = 15


def settled_ids(posts: DataFrame, log: DataFrame, lo: int | None = None,
                hi: int | None = None) -> DataFrame:
    """Distinct settled ids, optionally limited to [lo, hi] at the scan."""
    stored = posts.select("id")
    answered = log.filter(F.col("status").isin(OK, ABSENT)).select("id")
    if lo is not None:
        stored = stored.filter(F.col("id").between(lo, hi))
        answered = answered.filter(F.col("id").between(lo, hi))
    return stored.unionByName(answered).distinct()


def campaign_range(queue: DataFrame) -> tuple[int | None, int | None]:
    """Default range: smallest start_id to largest end_id of the queue."""
    row = queue.agg(F.min("start_id").alias("lo"), F.max("end_id").alias("hi")).first()
    return row["lo"], row["hi"]


def missing_ids(spark: SparkSession, posts: DataFrame, log: DataFrame, lo: int | None,
                hi: int | None) -> DataFrame:
    """Every id in [lo, hi] that is not settled; empty when lo > hi."""
    if lo is None or hi is None or lo > hi:
        return spark.createDataFrame([], "id long")
    ids = spark.range(lo, hi + 1)
    return ids.join(settled_ids(posts, log, lo, hi), "id", "left_anti")


def _id_flags(posts: DataFrame, log: DataFrame, lo: int, hi: int) -> DataFrame:
    """Per id in [lo, hi] that has any record: settled, fetched (an ``ok``
    response) and errored (an ``error`` response)."""
    stored = posts.select("id").filter(F.col("id").between(lo, hi)).select(
        "id", F.lit(True).alias("settled"), F.lit(False).alias("fetched"), F.lit(False).alias("errored"))
    logged = log.filter(F.col("id").between(lo, hi)).select(
        "id",
        F.col("status").isin(OK, ABSENT).alias("settled"),
        (F.col("status") == OK).alias("fetched"),
        (F.col("status") == ERROR).alias("errored"),
    )
    return stored.unionByName(logged).groupBy("id").agg(
        F.max("settled").alias("settled"), F.max("fetched").alias("fetched"),
        F.max("errored").alias("errored"))


def id_chunks(spark: SparkSession, lo: int, hi: int, size: int = CHUNK_SIZE) -> DataFrame:
    """Inclusive ranges of ``size`` ids covering [lo, hi] exactly once, the
    last one clipped at ``hi``: chunk, start_id, end_id."""
    if lo > hi:
        return spark.createDataFrame([], "chunk long, start_id long, end_id long")
    n_chunks = (hi - lo) // size + 1
    return spark.range(0, n_chunks).select(
        F.col("id").alias("chunk"),
        (F.lit(lo) + F.col("id") * size).alias("start_id"),
    ).withColumn("end_id", F.least(F.col("start_id") + size - 1, F.lit(hi)))


def chunk_coverage(spark: SparkSession, posts: DataFrame, log: DataFrame, lo: int | None,
                   hi: int | None, size: int = CHUNK_SIZE) -> DataFrame:
    """One row per chunk of ``size`` ids from ``lo`` (the last clipped at
    ``hi``): expected, settled and fetched ids, and a status from the data."""
    schema = ("chunk long, start_id long, end_id long, expected long, settled long, "
              "fetched long, status string")
    if lo is None or hi is None or lo > hi:
        return spark.createDataFrame([], schema)
    chunks = id_chunks(spark, lo, hi, size)
    flags = _id_flags(posts, log, lo, hi)
    counts = (flags.groupBy(((F.col("id") - lo) / size).cast("long").alias("chunk"))
              .agg(F.count_if("settled").alias("settled"), F.count_if("fetched").alias("fetched")))
    out = chunks.join(counts, "chunk", "left").select(
        "chunk", "start_id", "end_id",
        (F.col("end_id") - F.col("start_id") + 1).alias("expected"),
        F.coalesce("settled", F.lit(0)).cast("long").alias("settled"),
        F.coalesce("fetched", F.lit(0)).cast("long").alias("fetched"),
    )
    status = (F.when(F.col("settled") == 0, "pending")
              .when(F.col("settled") == F.col("expected"), "completed")
              .otherwise("in_progress"))
    return out.withColumn("status", status)


def ingest_progress(coverage: DataFrame) -> DataFrame:
    """Chunks in total, chunks complete and the percentage complete."""
    agg = coverage.agg(
        F.count("*").alias("total_chunks"),
        F.count_if(F.col("settled") == F.col("expected")).alias("completed_chunks"),
    )
    return agg.select(
        F.col("total_chunks").cast("long"), F.col("completed_chunks").cast("long"),
        round_percent(F.col("completed_chunks"), F.col("total_chunks")).alias("percent"))


def first_incomplete_chunks(coverage: DataFrame, k: int = 10) -> DataFrame:
    """The k chunks with the smallest start that have unsettled ids."""
    return (coverage.filter(F.col("settled") < F.col("expected"))
            .select("start_id", "end_id", (F.col("expected") - F.col("settled")).alias("missing"))
            .orderBy("start_id").limit(k))


def match_ranges(rows: DataFrame, ranges: DataFrame, bucket: int = RANGE_BUCKET) -> DataFrame:
    """Pairs of a row and a range containing its ``id``: equi-join on the id
    bucket, then the range test.  Ranges with start_id > end_id match nothing.
    Ranges are clipped to the rows' smallest and largest id before they are
    split into buckets, so an oversized range costs no more than the data."""
    b = rows.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    lo, hi = (b["lo"], b["hi"]) if b["lo"] is not None else (0, -1)
    clipped = ranges.withColumns({
        "_lo": F.greatest(F.col("start_id"), F.lit(lo)),
        "_hi": F.least(F.col("end_id"), F.lit(hi)),
    }).filter(F.col("_lo") <= F.col("_hi"))
    r = clipped.withColumn(
        "_b", F.explode(F.sequence(F.floor(F.col("_lo") / bucket), F.floor(F.col("_hi") / bucket)))
    ).drop("_lo", "_hi")
    r = broadcast_if_small(r)
    keyed = rows.withColumn("_b", F.floor(F.col("id") / bucket))
    return (keyed.join(r, "_b")
            .filter(F.col("id").between(F.col("start_id"), F.col("end_id")))
            .drop("_b"))


def chunk_throughput(log: DataFrame, queue: DataFrame) -> DataFrame:
    """Per queue chunk with log rows: ok responses, first start, last finish
    and responses per minute (0 for a zero or unknown duration)."""
    chunks = queue.select(F.col("id").alias("chunk_id"), "start_id", "end_id")
    rows = log.select("id", "status", "started_at", "finished_at")
    agg = match_ranges(rows, chunks).groupBy("chunk_id").agg(
        F.count_if(F.col("status") == OK).alias("items"),
        F.min("started_at").alias("first_start"),
        F.max("finished_at").alias("last_finish"),
    )
    secs = seconds_between(F.col("first_start"), F.col("last_finish"))
    per_minute = F.when(F.col("last_finish").isNotNull() & (secs > 0),
                        F.col("items") / secs * 60).otherwise(F.lit(0.0))
    return agg.select("chunk_id", F.col("items").cast("long"), "first_start", "last_finish",
                      per_minute.cast("double").alias("per_minute"))


def worker_totals(log: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Per worker (NULL its own group): distinct chunks of its ids, ok
    responses and all attempts."""
    chunk = F.floor((F.col("id") - 1) / size)
    return log.groupBy("worker_id").agg(
        F.countDistinct(chunk).alias("chunks"),
        F.count_if(F.col("status") == OK).alias("items"),
        F.count("*").alias("attempts"),
    ).select("worker_id", F.col("chunks").cast("long"), F.col("items").cast("long"),
             F.col("attempts").cast("long"))


def requeue_stale_chunks(queue: DataFrame, now=None,
                         minutes: int = STALE_AFTER_MINUTES) -> DataFrame:
    """In-progress chunks not updated for ``minutes`` go back to pending with
    no worker; everything else, ``updated_at`` included, is unchanged."""
    if now is None:
        now = queue.agg(F.max("updated_at").alias("now")).first()["now"]
    now_col = F.lit(now).cast("timestamp")
    stale = (F.col("status") == "in_progress") & (
        F.col("updated_at") < now_col - F.expr(f"INTERVAL {minutes} MINUTES"))
    return queue.select(
        "id", "start_id", "end_id",
        F.when(stale, F.lit("pending")).otherwise(F.col("status")).alias("status"),
        F.when(stale, F.lit(None).cast("int")).otherwise(F.col("worker_id")).alias("worker_id"),
        "created_at", "updated_at",
        F.coalesce(stale, F.lit(False)).alias("requeued"),
    )


def queue_progress(queue: DataFrame) -> DataFrame:
    """Progress as the queue records it."""
    agg = queue.agg(
        F.count("*").alias("total_chunks"),
        F.count_if(F.col("status") == "completed").alias("completed_chunks"),
        F.count_if(F.col("status") == "in_progress").alias("in_progress"),
        F.count_if(F.col("status") == "pending").alias("pending"),
    )
    return agg.select(
        *[F.col(c).cast("long") for c in ("total_chunks", "completed_chunks", "in_progress", "pending")],
        round_percent(F.col("completed_chunks"), F.col("total_chunks")).alias("percent"))


def completed_chunks_with_gaps(posts: DataFrame, log: DataFrame, queue: DataFrame) -> DataFrame:
    """Queue chunks marked completed with ids that never settled: how many
    are missing and how many of those had an error response."""
    done = queue.filter(F.col("status") == "completed").select("id", "start_id", "end_id")
    lo_hi = done.agg(F.min("start_id").alias("lo"), F.max("end_id").alias("hi")).first()
    if lo_hi["lo"] is None:
        return done.select("id", "start_id", "end_id", F.lit(0).cast("long").alias("missing"),
                           F.lit(0).cast("long").alias("errored")).limit(0)
    flags = _id_flags(posts, log, lo_hi["lo"], lo_hi["hi"])
    chunks = done.withColumnRenamed("id", "chunk_id")
    per_chunk = match_ranges(flags, chunks).groupBy("chunk_id").agg(
        F.count_if("settled").alias("settled"),
        F.count_if(F.col("errored") & ~F.col("settled")).alias("errored"))
    out = chunks.join(per_chunk, "chunk_id", "left").select(
        F.col("chunk_id").alias("id"), "start_id", "end_id",
        (F.col("end_id") - F.col("start_id") + 1 - F.coalesce("settled", F.lit(0))).cast("long").alias("missing"),
        F.coalesce("errored", F.lit(0)).cast("long").alias("errored"))
    return out.filter(F.col("missing") > 0)


def fetch_error_rates(log: DataFrame) -> DataFrame:
    """Per worker and UTC hour of request start: attempts, errors and share."""
    return (log.groupBy("worker_id", hour_start(F.col("started_at")).alias("hour"))
            .agg(F.count("*").alias("attempts"), F.count_if(F.col("status") == ERROR).alias("errors"))
            .select("worker_id", "hour", F.col("attempts").cast("long"), F.col("errors").cast("long"),
                    (F.col("errors") / F.col("attempts")).cast("double").alias("error_share")))


def retry_outcomes(log: DataFrame) -> DataFrame:
    """Per id that ever errored: its errors, attempts and final outcome."""
    per_id = log.groupBy("id").agg(
        F.count_if(F.col("status") == ERROR).alias("errors"),
        F.count("*").alias("attempts"),
        F.max(F.col("status") == OK).alias("any_ok"),
        F.max(F.col("status") == ABSENT).alias("any_absent"),
    ).filter(F.col("errors") > 0)
    outcome = (F.when(F.col("any_ok"), "ok").when(F.col("any_absent"), "absent")
               .otherwise("unresolved"))
    return per_id.select("id", F.col("errors").cast("long"), F.col("attempts").cast("long"),
                         outcome.alias("outcome"))


def log_repeats(log: DataFrame) -> DataFrame:
    """Log rows written more than once (all six columns equal, NULLs equal).

    Rows are first counted by the hash of their body; only those that then seem
    repeated are compared, and shuffled, whole."""
    cols = ["id", "status", "body", "worker_id", "started_at", "finished_at"]
    hashed = log.select(*cols, F.xxhash64(*cols).alias("_hash"))
    seen = hashed.groupBy("_hash").agg(F.count("*").alias("_n")).filter("_n > 1").select("_hash")
    return (hashed.join(seen, "_hash", "left_semi").groupBy(*cols).agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
            .select(*cols, F.col("copies").cast("long")))


def latency_seconds(log: DataFrame) -> DataFrame:
    """Request latency in seconds for finished requests, with the worker."""
    return (log.filter(F.col("finished_at").isNotNull())
            .select("worker_id", seconds_between(F.col("started_at"), F.col("finished_at")).alias("latency")))


def ten_minute_window(ts):
    """Start of the 10-minute window, aligned to the epoch, holding a timestamp."""
    return truncate_micros(ts, 600_000_000)
