"""Download campaign audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skein.operators import audit
from skein.operators.audit import campaign_range
from skein.plans.sql_fragments import CAMPAIGN_CTE, SETTLED_CTE
from skein.session import work_path
from skein.sources.tables import Archive


def _range(archive: Archive, lo: int | None, hi: int | None) -> tuple[int | None, int | None]:
    if lo is None or hi is None:
        d_lo, d_hi = campaign_range(archive.chunk_queue())
        lo = d_lo if lo is None else lo
        hi = d_hi if hi is None else hi
    return lo, hi


def missing_ids(spark: SparkSession, data_dir: str, lo: int | None = None,
                hi: int | None = None) -> DataFrame:
    """Ids in [lo, hi] not yet settled (default: the campaign range of the queue)."""
    archive = Archive(spark, data_dir)
    lo, hi = _range(archive, lo, hi)
    return audit.missing_ids(spark, archive.posts(), archive.fetch_log(), lo, hi)


def chunk_coverage(spark: SparkSession, data_dir: str, lo: int | None = None,
                   hi: int | None = None) -> DataFrame:
    """Per 1,000-id chunk of the range: ids expected, settled and fetched, and a status."""
    archive = Archive(spark, data_dir)
    lo, hi = _range(archive, lo, hi)
    return audit.chunk_coverage(spark, archive.posts(), archive.fetch_log(), lo, hi)


def ingest_progress(spark: SparkSession, data_dir: str, lo: int | None = None,
                    hi: int | None = None) -> DataFrame:
    """Chunks in total, chunks complete and the percentage, from the data."""
    return audit.ingest_progress(chunk_coverage(spark, data_dir, lo, hi))


def first_incomplete_chunks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k lowest chunks with ids not yet settled."""
    return audit.first_incomplete_chunks(chunk_coverage(spark, data_dir), k)


def chunk_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty responses per minute for each queue chunk."""
    archive = Archive(spark, data_dir)
    return audit.chunk_throughput(archive.fetch_log(), archive.chunk_queue())


def worker_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks touched, items fetched and attempts per downloader worker."""
    return audit.worker_totals(Archive(spark, data_dir).fetch_log())


def requeue_stale_chunks(spark: SparkSession, data_dir: str, now=None,
                         out_path: str | None = None) -> DataFrame:
    """Requeue stale chunks and write the updated queue to ``out_path``, a
    folder that must not exist yet (a new one under the checkpoint root by
    default); returns the written queue."""
    archive = Archive(spark, data_dir)
    updated = audit.requeue_stale_chunks(archive.chunk_queue(), now)
    out_path = out_path or work_path(spark, "chunk_queue")
    updated.write.parquet(out_path)
    return spark.read.parquet(out_path)


def queue_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress as the work queue itself records it."""
    return audit.queue_progress(Archive(spark, data_dir).chunk_queue())


def completed_chunks_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue chunks marked completed that still have unsettled ids."""
    archive = Archive(spark, data_dir)
    return audit.completed_chunks_with_gaps(archive.posts(), archive.fetch_log(), archive.chunk_queue())


def fetch_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error share per worker and UTC hour."""
    return audit.fetch_error_rates(Archive(spark, data_dir).fetch_log())


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each id that ever errored, its errors, attempts and final outcome."""
    return audit.retry_outcomes(Archive(spark, data_dir).fetch_log())


def log_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch-log rows written more than once, with their number of copies."""
    return audit.log_repeats(Archive(spark, data_dir).fetch_log())


# --- expected-result SQL (DuckDB) stating the results of the jobs above ---------

MISSING_IDS_SQL = f"""
WITH {CAMPAIGN_CTE}, {SETTLED_CTE},
ids AS (SELECT unnest(range(lo, hi + 1)) AS id FROM bounds WHERE lo <= hi)
SELECT id FROM ids WHERE id NOT IN (SELECT id FROM settled)
"""

CHUNK_COVERAGE_SQL = f"""
WITH {CAMPAIGN_CTE}, {SETTLED_CTE},
chunks AS (
  SELECT k AS chunk, lo + k * 1000 AS start_id, least(lo + k * 1000 + 999, hi) AS end_id
  FROM (SELECT lo, hi, unnest(range(0, (hi - lo) // 1000 + 1)) AS k FROM bounds WHERE lo <= hi)
),
fetched AS (SELECT DISTINCT id FROM fetch_log WHERE status = 'ok')
SELECT c.chunk, c.start_id, c.end_id, (c.end_id - c.start_id + 1)::BIGINT AS expected,
       (SELECT count(*) FROM settled s WHERE s.id BETWEEN c.start_id AND c.end_id)::BIGINT AS settled,
       (SELECT count(*) FROM fetched f WHERE f.id BETWEEN c.start_id AND c.end_id)::BIGINT AS fetched,
       CASE WHEN (SELECT count(*) FROM settled s WHERE s.id BETWEEN c.start_id AND c.end_id) = 0 THEN 'pending'
            WHEN (SELECT count(*) FROM settled s WHERE s.id BETWEEN c.start_id AND c.end_id)
                 = c.end_id - c.start_id + 1 THEN 'completed'
            ELSE 'in_progress' END AS status
FROM chunks c
"""

INGEST_PROGRESS_SQL = f"""
WITH cov AS ({CHUNK_COVERAGE_SQL})
SELECT count(*)::BIGINT AS total_chunks, count(*) FILTER (WHERE settled = expected)::BIGINT AS completed_chunks,
       CASE WHEN count(*) > 0 THEN CAST(round(100.0 * count(*) FILTER (WHERE settled = expected)
            / count(*), 2) AS DOUBLE) END AS percent
FROM cov
"""

FIRST_INCOMPLETE_CHUNKS_SQL = f"""
WITH cov AS ({CHUNK_COVERAGE_SQL})
SELECT start_id, end_id, (expected - settled)::BIGINT AS missing FROM cov
WHERE settled < expected ORDER BY start_id LIMIT 10
"""

CHUNK_THROUGHPUT_SQL = """
WITH m AS (
  SELECT q.id AS chunk_id, l.status, l.started_at, l.finished_at
  FROM chunk_queue q JOIN fetch_log l ON l.id BETWEEN q.start_id AND q.end_id
),
a AS (
  SELECT chunk_id, count(*) FILTER (WHERE status = 'ok')::BIGINT AS items,
         min(started_at) AS first_start, max(finished_at) AS last_finish
  FROM m GROUP BY chunk_id
)
SELECT chunk_id, items, first_start, last_finish,
       CASE WHEN last_finish IS NULL OR epoch_us(last_finish) - epoch_us(first_start) <= 0 THEN 0.0
            ELSE items / ((epoch_us(last_finish) - epoch_us(first_start)) / 1e6) * 60 END AS per_minute
FROM a
"""

WORKER_TOTALS_SQL = """
SELECT worker_id, count(DISTINCT (id - 1) // 1000)::BIGINT AS chunks,
       count(*) FILTER (WHERE status = 'ok')::BIGINT AS items, count(*)::BIGINT AS attempts
FROM fetch_log GROUP BY worker_id
"""

REQUEUE_STALE_CHUNKS_SQL = """
WITH n AS (SELECT max(updated_at) AS now FROM chunk_queue),
q AS (SELECT c.*, c.status = 'in_progress' AND c.updated_at < n.now - INTERVAL 15 MINUTE AS stale
      FROM chunk_queue c, n)
SELECT id, start_id, end_id, CASE WHEN stale THEN 'pending' ELSE status END AS status,
       CASE WHEN stale THEN NULL ELSE worker_id END AS worker_id, created_at, updated_at,
       coalesce(stale, false) AS requeued
FROM q
"""

QUEUE_PROGRESS_SQL = """
SELECT count(*)::BIGINT AS total_chunks, count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed_chunks,
       count(*) FILTER (WHERE status = 'in_progress')::BIGINT AS in_progress,
       count(*) FILTER (WHERE status = 'pending')::BIGINT AS pending,
       CASE WHEN count(*) > 0 THEN CAST(round(100.0 * count(*) FILTER (WHERE status = 'completed')
            / count(*), 2) AS DOUBLE) END AS percent
FROM chunk_queue
"""

COMPLETED_CHUNKS_WITH_GAPS_SQL = f"""
WITH {SETTLED_CTE},
errs AS (SELECT DISTINCT id FROM fetch_log WHERE status = 'error'),
done AS (SELECT id, start_id, end_id FROM chunk_queue WHERE status = 'completed'),
per AS (
  SELECT d.id, d.start_id, d.end_id,
         (d.end_id - d.start_id + 1
          - (SELECT count(*) FROM settled s WHERE s.id BETWEEN d.start_id AND d.end_id))::BIGINT AS missing,
         (SELECT count(*) FROM errs e WHERE e.id BETWEEN d.start_id AND d.end_id
            AND e.id NOT IN (SELECT id FROM settled))::BIGINT AS errored
  FROM done d
)
SELECT * FROM per WHERE missing > 0
"""

FETCH_ERROR_RATES_SQL = """
SELECT worker_id, make_timestamp(epoch_us(started_at) - epoch_us(started_at) % 3600000000) AS hour,
       count(*)::BIGINT AS attempts, count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_share
FROM fetch_log GROUP BY 1, 2
"""

RETRY_OUTCOMES_SQL = """
SELECT id, count(*) FILTER (WHERE status = 'error')::BIGINT AS errors, count(*)::BIGINT AS attempts,
       CASE WHEN bool_or(status = 'ok') THEN 'ok' WHEN bool_or(status = 'absent') THEN 'absent'
            ELSE 'unresolved' END AS outcome
FROM fetch_log GROUP BY id HAVING count(*) FILTER (WHERE status = 'error') > 0
"""

LOG_REPEATS_SQL = """
SELECT id, status, body, worker_id, started_at, finished_at, count(*)::BIGINT AS copies
FROM fetch_log GROUP BY ALL HAVING count(*) > 1
"""
