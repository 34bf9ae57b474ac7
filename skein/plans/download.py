"""Download jobs: request ranges of ids, finish an interrupted download, refresh the table.

The service is injected.  By default it is replayed from the archive's recorded answers,
so a job can be tried without a network; pass ``http_transport(...)`` for a live one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from skein.operators import audit, responses, store
from skein.operators.common import committed, first_by_order
from skein.operators.ranges import RANGE_IDS, RangeTable
from skein.plans.sql_fragments import ANSWER_STATUS_SQL, PARSED_CTE, POST_COLUMNS_SQL
from skein.plans.store import LEGACY_KIDS_OK
from skein.schema import FETCH_LOG_SCHEMA
from skein.session import work_path
from skein.sources.fetch import RecordedService, Transport, download, fetch_items as request_items, ids_in_ranges
from skein.sources.tables import Archive


def fetch_items(spark: SparkSession, data_dir: str, ranges: DataFrame | None = None,
                transport: Transport | RecordedService | None = None, log: str | None = None) -> DataFrame:
    """Request every id of ``ranges`` (start_id, end_id; by default all chunks of the download)
    once and append the attempts to the fetch log at ``log``.  Returns them as written, so
    reading the result sends no request again."""
    archive = Archive(spark, data_dir)
    ids = ids_in_ranges(archive.chunk_queue() if ranges is None else ranges)
    return download(ids, transport or RecordedService(archive.recorded_responses()), log or work_path(spark, "fetch-log"))


def _once(spark: SparkSession, folder: str, rows: Callable[[], DataFrame]) -> DataFrame:
    """The rows of a step of a job: computed and written the first time, read ever after.

    A try that failed leaves a folder without a success marker, which is passed over."""
    tries = 0
    while not committed(spark, f"{folder}/try={tries}"):
        try:
            rows().write.parquet(f"{folder}/try={tries}")
        except Exception as failed:
            if "PATH_ALREADY_EXISTS" not in str(failed):
                raise
            tries += 1
    return spark.read.parquet(f"{folder}/try={tries}")


def unsettled_ids(queue: DataFrame, posts: DataFrame, log: DataFrame) -> DataFrame:
    """Every id of the chunks of ``queue`` that is neither stored nor answered."""
    lo, hi = audit.campaign_range(queue)
    return ids_in_ranges(queue).join(audit.settled_ids(posts, log, lo, hi), "id", "left_anti")


def mark_chunks(queue: DataFrame, posts: DataFrame, log: DataFrame) -> DataFrame:
    """``queue`` with the status that the data give: a chunk is completed only when all its
    ids are settled, and one marked completed too early is pending again."""
    lo, hi = audit.campaign_range(queue)
    chunks = queue.select(F.col("id").alias("chunk_id"), "start_id", "end_id")
    settled = audit.match_ranges(audit.settled_ids(posts, log, lo, hi), chunks).groupBy("chunk_id").agg(F.count("*").alias("_settled"))
    whole = F.coalesce("_settled", F.lit(0)) >= F.col("end_id") - F.col("start_id") + 1
    status = F.when(whole, "completed").when(F.col("status") == "completed", "pending").otherwise(F.col("status"))
    return queue.join(settled, queue["id"] == settled["chunk_id"], "left").select(
        *(status.alias(c) if c == "status" else F.col(c) for c in queue.columns))


def resume_download(spark: SparkSession, data_dir: str, transport: Transport | RecordedService | None = None,
                    table: str | None = None, log: str | None = None, work: str | None = None) -> DataFrame:
    """Finish an interrupted download and return the rows added to the posts table.

    Requests the ids not yet settled and appends the attempts to the fetch log at ``log``,
    writes unusable bodies with a reason to ``work``/quarantine, appends to ``table`` one row
    for each id that valid bodies name and it lacks, and writes the chunks with their new
    status and the progress to ``work``.  Logged bodies come before new answers.

    Every step keeps its result in ``work`` and adds only what is not there yet, so a run that
    stopped anywhere is continued by calling the job again with the same folders."""
    archive = Archive(spark, data_dir)
    work = work or work_path(spark, "resume")
    posts = store.StoredTable(spark, table or work_path(spark, "posts"), [] if table else [archive.path("posts")])
    logged = store.StoredTable(spark, log or work_path(spark, "fetch-log"), [] if log else [archive.path("fetch_log")], FETCH_LOG_SCHEMA)
    queue, service = archive.chunk_queue(), transport or RecordedService(archive.recorded_responses())

    answers = _once(spark, f"{work}/answers", lambda: request_items(unsettled_ids(queue, posts.read(), logged.read()), service))
    attempt = ["id", "started_at"]
    logged.append(answers.join(logged.read().select(attempt), attempt, "left_anti"))

    def bodies() -> DataFrame:
        new = answers.select(*attempt, F.lit(True).alias("is_new"))
        rows = responses.parsed_responses(logged.read())
        return rows.join(new.withColumnRenamed("id", "log_id"), ["log_id", "started_at"], "left")

    parsed = _once(spark, f"{work}/bodies", bodies)
    _once(spark, f"{work}/quarantine", lambda: responses.quarantined_from(parsed))

    def added() -> DataFrame:
        old = F.col("is_new").isNull()
        order = [F.col("is_new").asc_nulls_first(), F.when(old, F.col("finished_at")).asc_nulls_last(),
                 F.when(old, F.col("started_at")).asc_nulls_last(), F.when(~old, F.col("log_id")), F.col("body")]
        return store.conform(store.unstored(first_by_order(parsed.filter("clean"), ["id"], order), posts.read()))

    rows = _once(spark, f"{work}/rows", added)
    posts.append(store.unstored(rows, posts.read()))
    chunks = _once(spark, f"{work}/chunks", lambda: mark_chunks(queue, posts.read(), logged.read()))
    _once(spark, f"{work}/progress", lambda: audit.queue_progress(chunks))
    return store.conform(rows)


def refresh_posts(spark: SparkSession, data_dir: str, catalog_table: str | None = None) -> DataFrame:
    """Bring the stored table up to date: one row per id, from its latest valid fetch if there is
    one, else as stored or as the older loader exported it.

    The result goes to a new folder.  The catalog table ``catalog_table``, if named, is read as
    the stored table when it exists, and then turned to that folder in one step: its readers
    see the old rows or the new ones."""
    archive = Archive(spark, data_dir)
    known = catalog_table and spark.catalog.tableExists(catalog_table)
    stored = spark.table(catalog_table) if known else archive.posts()
    location = work_path(spark, "posts")
    store.latest_rows(stored, archive.fetch_log(), archive.legacy_posts()).write.parquet(location)
    if catalog_table:
        store.publish(spark, catalog_table, location)
    return store.read_posts_path(spark, location)


def partition_posts(spark: SparkSession, data_dir: str, table: str | None = None, size: int = RANGE_IDS) -> DataFrame:
    """Lay the posts table out by id range at ``table``, unless that exists, and insert there every
    fetched id that it lacks.  Returns the rows of each range: ``stored`` before and ``inserted``."""
    archive = Archive(spark, data_dir)
    ranges = RangeTable(spark, table or work_path(spark, "posts-by-range"), size)
    ranges.create(archive.posts())
    new = ranges.insert(responses.first_valid_attempts(archive.fetch_log())).groupBy("start_id").agg(F.count("*").alias("inserted"))
    inserted = F.coalesce("inserted", F.lit(0)).cast("long")
    return ranges.read().groupBy("start_id").agg(F.count("*").alias("rows")).join(new, "start_id", "left").select(
        "start_id", (F.col("rows") - inserted).alias("stored"), inserted.alias("inserted"))


# --- expected-result SQL (DuckDB) stating the results of the jobs above ---------

_CAMPAIGN_IDS = "campaign AS (SELECT DISTINCT unnest(range(start_id, end_id + 1)) AS id FROM chunk_queue)"

FETCHED_ITEMS_SQL = f"""
WITH {_CAMPAIGN_IDS}
SELECT id, {ANSWER_STATUS_SQL} AS status, r.body FROM campaign LEFT JOIN recorded_responses r USING (id)
"""

# New answers get finish times after all logged ones, in the order of the ids requested.
RESUME_DOWNLOAD_SQL = f"""
WITH {_CAMPAIGN_IDS},
all_attempts AS (
  SELECT id, status, body, started_at, coalesce(finished_at, TIMESTAMP '2500-01-01') AS finished_at FROM fetch_log
  UNION ALL
  SELECT id, {ANSWER_STATUS_SQL}, r.body, NULL, TIMESTAMP '2600-01-01' + to_microseconds(id)
  FROM campaign LEFT JOIN recorded_responses r USING (id)
  WHERE id NOT IN (SELECT id FROM posts) AND id NOT IN (SELECT id FROM fetch_log WHERE status IN ('ok', 'absent'))
),
{PARSED_CTE.replace("FROM fetch_log", "FROM all_attempts")}
SELECT {POST_COLUMNS_SQL} FROM first_valid WHERE id NOT IN (SELECT id FROM posts)
"""

REFRESH_POSTS_SQL = f"""
WITH {PARSED_CTE},
every AS (
  SELECT 0 AS rank, {POST_COLUMNS_SQL}, finished_at, started_at, body FROM valid
  UNION ALL SELECT 1, {POST_COLUMNS_SQL}, NULL, NULL, NULL FROM posts
  UNION ALL SELECT 2, id, type, "by", "time", "text", url, title, score, descendants, parent,
         CASE WHEN {LEGACY_KIDS_OK} THEN CAST(CAST(kids AS JSON) AS BIGINT[]) END,
         CASE WHEN deleted THEN true END, CASE WHEN dead THEN true END, NULL, NULL, NULL
  FROM (SELECT * REPLACE (CASE WHEN json_valid(kids) THEN kids END AS kids) FROM legacy_posts)
)
SELECT {POST_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY rank, finished_at DESC NULLS LAST, started_at DESC NULLS LAST,
         body DESC NULLS LAST, score DESC NULLS LAST, len(kids) DESC NULLS LAST, descendants DESC NULLS LAST,
         "text" NULLS LAST, title NULLS LAST, type NULLS LAST, "by" NULLS LAST, "time" NULLS LAST, url NULLS LAST,
         parent NULLS LAST, kids NULLS LAST, deleted NULLS LAST, dead NULLS LAST) AS rn FROM every) WHERE rn = 1
"""

PARTITION_POSTS_SQL = f"""
WITH {PARSED_CTE},
every AS (SELECT id, 1 AS stored FROM posts UNION ALL SELECT id, 0 FROM first_valid WHERE id NOT IN (SELECT id FROM posts))
SELECT (id - 1) // 10000 * 10000 + 1 AS start_id, sum(stored)::BIGINT AS stored, sum(1 - stored)::BIGINT AS inserted
FROM every GROUP BY 1
"""
