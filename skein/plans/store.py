"""Loading jobs: decode responses, insert, append, rebuild, migrate, dedupe.

A job that stores rows works on a ``StoredTable`` whose writable folder is
``table`` (a new folder below the checkpoint root when not given) and whose
existing rows are the archive's posts table, read but never written.  In a
deployment where the posts table itself is writable, pass its path as
``table`` and no base layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from skein.functions.kids import decode_kids as decode_kids_expr
from skein.functions.kids import encode_kids as encode_kids_expr
from skein.operators import audit, canonical, responses, store
from skein.operators.common import broadcast_if_small, committed
from skein.operators.audit import campaign_range
from skein.plans.sql_fragments import PARSED_CTE, POST_COLUMNS_SQL, TIE_BREAKS_SQL
from skein.schema import POSTS_COLUMNS
from skein.session import work_path
from skein.sources.tables import Archive


def _table(spark: SparkSession, archive: Archive, table: str | None,
           keep_existing: bool = True) -> store.StoredTable:
    location = table or work_path(spark, "posts")
    base = [archive.path("posts")] if (keep_existing and table is None) else []
    return store.StoredTable(spark, location, base)


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table as written, with its fixed schema enforced."""
    return Archive(spark, data_dir).posts()


def next_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a tail-following download resumes: the highest stored id plus one."""
    return store.next_id(Archive(spark, data_dir).posts())


def posts_in_range(spark: SparkSession, data_dir: str, lo: int | None = None,
                   hi: int | None = None) -> DataFrame:
    """Stored rows with lo <= id <= hi (default: 10,000 ids from the smallest)."""
    posts = Archive(spark, data_dir).posts()
    if lo is None:
        lo = posts.agg(F.min("id").alias("lo")).first()["lo"]
        if lo is None:
            return posts.limit(0)
    if hi is None:
        hi = lo + 9999
    return posts.filter(F.col("id").between(lo, hi))


def lookup_posts(spark: SparkSession, data_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Stored rows of the given ids that have replies.  Without ``ids``, the
    set is every stored id divisible by 97, a predicate evaluated in the scan."""
    posts = Archive(spark, data_dir).posts().filter(F.col("kids").isNotNull())
    if ids is None:
        return posts.filter(F.col("id") % 97 == 0)
    return posts.join(broadcast_if_small(ids.select("id").distinct()), "id", "left_semi")


def with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with absent flags as false and an absent type as 'unknown'."""
    return canonical.with_defaults(Archive(spark, data_dir).posts())


def encode_kids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row's reply list as JSON text, for export."""
    posts = Archive(spark, data_dir).posts()
    return posts.select("id", encode_kids_expr(F.col("kids")).alias("kids_json"))


def decode_kids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older loader's reply-list text as an array of ids."""
    legacy = Archive(spark, data_dir).legacy_posts()
    return legacy.select("id", decode_kids_expr(F.col("kids")).alias("kids"))


def posts_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs per column, distinct and repeated ids, one row per column."""
    posts = Archive(spark, data_dir).posts()
    per_id = posts.groupBy("id").agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in POSTS_COLUMNS])
    totals = per_id.agg(
        F.sum("_rows").alias("rows"), F.count("*").alias("distinct_ids"),
        F.count_if(F.col("_rows") > 1).alias("repeated_ids"),
        *[F.sum(f"_n_{c}").alias(f"n_{c}") for c in POSTS_COLUMNS])
    stack = "stack({n}, {pairs}) as (column_name, nulls)".format(
        n=len(POSTS_COLUMNS), pairs=", ".join(f"'{c}', n_{c}" for c in POSTS_COLUMNS))
    return totals.select(
        F.expr(stack), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "distinct_ids", "repeated_ids",
    ).select("column_name", "rows", F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
             F.col("distinct_ids").cast("long"), F.col("repeated_ids").cast("long"))


def stored_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored more than once: copies, distinct versions, score range.

    Copies are counted on the id column alone; only the rows of repeated ids
    are compared whole."""
    posts = Archive(spark, data_dir).posts()
    repeated = (posts.groupBy("id")
                .agg(F.count("*").alias("copies"), F.min("score").alias("min_score"),
                     F.max("score").alias("max_score"))
                .filter(F.col("copies") > 1))
    versions = (posts.join(repeated.select("id"), "id", "left_semi").distinct()
                .groupBy("id").agg(F.count("*").alias("versions")))
    return repeated.join(versions, "id").select(
        "id", F.col("copies").cast("long"), F.col("versions").cast("long"), "min_score", "max_score")


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ok response decoded into the 13 item columns, with a clean flag."""
    return responses.parse_responses(Archive(spark, data_dir).fetch_log())


def valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses that become stored items, with their request times."""
    return responses.valid_responses(Archive(spark, data_dir).fetch_log())


def quarantine_responses(spark: SparkSession, data_dir: str,
                         out_path: str | None = None) -> DataFrame:
    """Set aside unusable ``ok`` responses with a reason, written to a
    quarantine folder; returns the folder's contents."""
    bad = responses.quarantined_responses(Archive(spark, data_dir).fetch_log())
    out_path = out_path or work_path(spark, "quarantine")
    bad.write.mode("append").parquet(out_path)
    return spark.read.parquet(out_path)


def first_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One item per id from the log: its first valid attempt."""
    return responses.first_per_id(Archive(spark, data_dir).fetch_log())


def new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid attempts whose id is not stored yet, before choosing one per id."""
    archive = Archive(spark, data_dir)
    return store.new_posts(archive.posts(), archive.fetch_log())


def insert_new_posts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Insert each unstored id's first valid attempt; returns the inserted rows."""
    archive = Archive(spark, data_dir)
    target = _table(spark, archive, table)
    before = target.read()
    rows = store.rows_to_insert(before, archive.fetch_log())
    staged = work_path(spark, "insert-batch")
    rows.write.parquet(staged)
    batch = store.read_posts_path(spark, staged)
    target.append(batch)
    return batch


def append_posts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append every valid attempt's row to the stored table, without checking ids."""
    archive = Archive(spark, data_dir)
    target = _table(spark, archive, table)
    target.append(store.rows_to_append(archive.fetch_log()))
    return target.read()


def full_download(spark: SparkSession, data_dir: str, table: str | None = None,
                  quarantine: str | None = None, progress: str | None = None) -> DataFrame:
    """Store every fetched id not yet stored, from its first valid attempt.

    Reads the log with its fixed schema, writes unusable responses to a
    quarantine folder with their reason, appends the new rows, and records
    chunk progress after the run in ``progress`` (a new folder under the
    checkpoint root by default)."""
    archive = Archive(spark, data_dir)
    log = archive.fetch_log()
    target = _table(spark, archive, table)
    # Decoded once for both outputs, on shared storage so that a lost executor costs nothing.
    decoded = work_path(spark, "decoded")
    responses.parsed_responses(log).write.parquet(decoded)
    parsed = spark.read.parquet(decoded)
    responses.quarantined_from(parsed).write.mode("append").parquet(quarantine or work_path(spark, "quarantine"))
    target.append(store.rows_to_insert(target.read(), log, parsed))
    after = target.read()
    lo, hi = campaign_range(archive.chunk_queue())
    coverage = audit.chunk_coverage(spark, after, log, lo, hi)
    audit.ingest_progress(coverage).write.parquet(progress or work_path(spark, "progress"))
    return after


def resume_from_tail(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Append every id past the highest stored id that has a valid attempt;
    returns the appended rows."""
    archive = Archive(spark, data_dir)
    target = _table(spark, archive, table)
    rows = store.rows_from_tail(target.read(), archive.fetch_log())
    staged = work_path(spark, "tail-batch")
    rows.write.parquet(staged)
    batch = store.read_posts_path(spark, staged)
    target.append(batch)
    return batch


def rebuild_posts(spark: SparkSession, data_dir: str, table: str | None = None,
                  catalog_table: str | None = None) -> DataFrame:
    """Rebuild the stored table from the fetch log alone.

    The catalog table ``catalog_table``, if named, holds exactly the rebuilt rows
    afterwards.  As a plain folder the table is created at ``table`` when that does
    not exist yet; files of an existing one are neither read nor deleted, and the
    rebuilt table goes to a new folder, which the returned DataFrame reads."""
    archive = Archive(spark, data_dir)
    rows = store.conform(responses.first_valid_attempts(archive.fetch_log()))
    location = table if table and not committed(spark, table) else work_path(spark, "posts")
    rows.write.parquet(location)
    if catalog_table:
        store.publish(spark, catalog_table, location)
    return store.read_posts_path(spark, location)


def dedupe_posts(spark: SparkSession, data_dir: str, table: str | None = None,
                 catalog_table: str | None = None) -> DataFrame:
    """Replace the stored table with one row per id, the newest snapshot.

    The catalog table ``catalog_table``, if named, is read when it exists and holds
    exactly the result afterwards.  The result goes to a new folder, which the returned
    DataFrame reads; the old files are left in place for the owner to remove."""
    if catalog_table and spark.catalog.tableExists(catalog_table):
        rows = spark.table(catalog_table)
    else:
        rows = _table(spark, Archive(spark, data_dir), table).read()
    location = work_path(spark, "posts")
    store.conform(canonical.newest_snapshot(rows)).write.parquet(location)
    if catalog_table:
        store.publish(spark, catalog_table, location)
    return store.read_posts_path(spark, location)


def migrate_legacy_posts(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Convert the older loader's export and add the ids the stored table lacks."""
    archive = Archive(spark, data_dir)
    target = _table(spark, archive, table)
    target.append(store.legacy_rows_to_add(target.read(), archive.legacy_posts()))
    return target.read()


def incremental_crawl(spark: SparkSession, data_dir: str, cursor_path: str | None = None,
                      table: str | None = None, n: int = 500) -> DataFrame:
    """One single-crawler run: read the cursor (default: smallest logged id
    minus one), store the next ``n`` valid items in id order, then save the
    last stored id as the new cursor.  Returns the rows taken."""
    archive = Archive(spark, data_dir)
    log = archive.fetch_log()
    target = _table(spark, archive, table)
    cursor_path = cursor_path or work_path(spark, "cursor")
    cursor = store.read_cursor(spark, cursor_path)
    if cursor is None:
        first = log.agg(F.min("id").alias("lo")).first()["lo"]
        cursor = (first - 1) if first is not None else 0
    rows = store.rows_after_cursor(log, cursor, n)
    staged = work_path(spark, "crawl-batch")
    rows.write.parquet(staged)
    batch = store.read_posts_path(spark, staged)
    target.append(batch)
    last = batch.agg(F.max("id").alias("last")).first()["last"]
    if last is not None:
        store.save_cursor(spark, cursor_path, last)
    return batch


def fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of posting, how long items waited for their first valid fetch."""
    return responses.fetch_lag(Archive(spark, data_dir).fetch_log())


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns where stored rows differ from the first valid attempt of the id."""
    archive = Archive(spark, data_dir)
    return store.snapshot_diff(archive.posts(), archive.fetch_log())


def refetch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How score, descendants and reply count moved between first and last attempt."""
    return store.refetch_drift(Archive(spark, data_dir).fetch_log())


def items_after(spark: SparkSession, data_dir: str, cursor: int = 0, n: int = 500) -> DataFrame:
    """Every stored row of the ``n`` smallest distinct ids above ``cursor``;
    the id range they span is pushed into the scan."""
    posts = Archive(spark, data_dir).posts()
    bound = store.nth_smallest_id(posts, cursor, n)
    if bound is None:
        return posts.limit(0)
    return posts.filter((F.col("id") > cursor) & (F.col("id") <= bound)).select(*POSTS_COLUMNS)


# --- expected-result SQL (DuckDB) stating the results of the jobs above ---------

LOAD_POSTS_SQL = f"SELECT {POST_COLUMNS_SQL} FROM posts"

NEXT_ID_SQL = "SELECT coalesce(max(id) + 1, 1)::BIGINT AS next_id FROM posts"

POSTS_IN_RANGE_SQL = f"""
SELECT {POST_COLUMNS_SQL} FROM posts
WHERE id BETWEEN (SELECT min(id) FROM posts) AND (SELECT min(id) FROM posts) + 9999
"""

LOOKUP_POSTS_SQL = f"SELECT {POST_COLUMNS_SQL} FROM posts WHERE id % 97 = 0 AND kids IS NOT NULL"

WITH_DEFAULTS_SQL = """
SELECT id, coalesce(type, 'unknown') AS type, "by", "time", "text", url, title, score, descendants,
       parent, kids, coalesce(deleted, false) AS deleted, coalesce(dead, false) AS dead
FROM posts
"""

ENCODE_KIDS_SQL = """
SELECT id, CASE WHEN len(kids) > 0 THEN '[' || array_to_string(kids, ',') || ']' END AS kids_json FROM posts
"""

POSTS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count(*) FROM posts)::BIGINT AS rows,
       (SELECT count(*) FROM posts WHERE "{c}" IS NULL)::BIGINT AS nulls,
       (SELECT count(DISTINCT id) FROM posts)::BIGINT AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM posts GROUP BY id HAVING count(*) > 1))::BIGINT AS repeated_ids"""
    for c in POSTS_COLUMNS)

STORED_VERSIONS_SQL = """
WITH c AS (SELECT id, count(*) AS copies, min(score) AS min_score, max(score) AS max_score
           FROM posts GROUP BY id HAVING count(*) > 1),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT * FROM posts) GROUP BY id)
SELECT id, copies::BIGINT AS copies, versions::BIGINT AS versions, min_score, max_score FROM c JOIN v USING (id)
"""

PARSE_RESPONSES_SQL = f"""
WITH {PARSED_CTE}
SELECT log_id, started_at, finished_at, {POST_COLUMNS_SQL}, reason IS NULL AS clean FROM parsed
"""

VALID_RESPONSES_SQL = f"""
WITH {PARSED_CTE}
SELECT {POST_COLUMNS_SQL}, started_at, finished_at FROM valid
"""

QUARANTINE_RESPONSES_SQL = f"""
WITH {PARSED_CTE}
SELECT log_id AS id, started_at, body, reason FROM parsed WHERE reason IS NOT NULL
"""

FIRST_PER_ID_SQL = f"""
WITH {PARSED_CTE}
SELECT {POST_COLUMNS_SQL}, finished_at FROM first_valid
"""

NEW_POSTS_SQL = f"""
WITH {PARSED_CTE}
SELECT {POST_COLUMNS_SQL}, started_at, finished_at FROM valid WHERE id NOT IN (SELECT id FROM posts)
"""

INSERT_NEW_POSTS_SQL = f"""
WITH {PARSED_CTE}
SELECT {POST_COLUMNS_SQL} FROM first_valid WHERE id NOT IN (SELECT id FROM posts)
"""

FULL_DOWNLOAD_SQL = f"""
WITH {PARSED_CTE}
SELECT {POST_COLUMNS_SQL} FROM posts
UNION ALL
SELECT {POST_COLUMNS_SQL} FROM first_valid WHERE id NOT IN (SELECT id FROM posts)
"""

APPEND_POSTS_SQL = f"""
WITH {PARSED_CTE}
SELECT {POST_COLUMNS_SQL} FROM posts
UNION ALL
SELECT {POST_COLUMNS_SQL} FROM valid
"""

REBUILD_POSTS_SQL = f"""
WITH {PARSED_CTE}
SELECT {POST_COLUMNS_SQL} FROM first_valid
"""

RESUME_FROM_TAIL_SQL = f"""
WITH {PARSED_CTE}
SELECT {POST_COLUMNS_SQL} FROM first_valid
WHERE id >= (SELECT coalesce(max(id) + 1, 1) FROM posts)
"""

INCREMENTAL_CRAWL_SQL = f"""
WITH {PARSED_CTE}
SELECT {POST_COLUMNS_SQL} FROM first_valid
WHERE id > (SELECT min(id) - 1 FROM fetch_log)
ORDER BY id LIMIT 500
"""

ITEMS_AFTER_SQL = f"""
SELECT {POST_COLUMNS_SQL} FROM posts
WHERE id IN (SELECT DISTINCT id FROM posts WHERE id > 0 ORDER BY id LIMIT 500)
"""

DEDUPE_POSTS_SQL = f"""
SELECT {POST_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC NULLS LAST, len(kids) DESC NULLS LAST,
         descendants DESC NULLS LAST, "text" NULLS LAST, title NULLS LAST, {TIE_BREAKS_SQL}) AS rn
  FROM posts) WHERE rn = 1
"""

LEGACY_KIDS_OK = ("json_valid(kids) AND json_type(kids) = 'ARRAY' AND json_array_length(kids) > 0 "
                   "AND list_bool_and(list_transform(CAST(CAST(kids AS JSON) AS JSON[]), "
                   "lambda x: json_type(x) IN ('BIGINT', 'UBIGINT')))")

DECODE_KIDS_SQL = f"""
SELECT id, CASE WHEN {LEGACY_KIDS_OK} THEN CAST(CAST(kids AS JSON) AS BIGINT[]) END AS kids
FROM (SELECT id, CASE WHEN json_valid(kids) THEN kids END AS kids FROM legacy_posts)
"""

MIGRATE_LEGACY_POSTS_SQL = f"""
WITH conv AS (
  SELECT id, type, "by", "time", "text", url, title, score, descendants, parent,
         CASE WHEN {LEGACY_KIDS_OK} THEN CAST(CAST(kids AS JSON) AS BIGINT[]) END AS kids,
         CASE WHEN deleted THEN true END AS deleted, CASE WHEN dead THEN true END AS dead,
         raw_kids
  FROM (SELECT * REPLACE (CASE WHEN json_valid(kids) THEN kids END AS kids), kids AS raw_kids
        FROM legacy_posts)
),
one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC NULLS LAST,
                 length(raw_kids) DESC NULLS LAST, "text" NULLS LAST, title NULLS LAST, "by" NULLS LAST,
                 "time" NULLS LAST) AS rn FROM conv) WHERE rn = 1
)
SELECT {POST_COLUMNS_SQL} FROM posts
UNION ALL
SELECT {POST_COLUMNS_SQL} FROM one WHERE id NOT IN (SELECT id FROM posts)
"""

REFETCH_DRIFT_SQL = f"""
WITH {PARSED_CTE},
ordered AS (
  SELECT id, score, descendants, CASE WHEN kids IS NOT NULL THEN len(kids) END AS n_kids, deleted, started_at,
         row_number() OVER (PARTITION BY id ORDER BY finished_at NULLS LAST, started_at NULLS LAST, body NULLS LAST) AS f,
         row_number() OVER (PARTITION BY id ORDER BY finished_at DESC NULLS LAST, started_at DESC NULLS LAST,
                            body DESC NULLS LAST) AS l
  FROM valid
),
ids AS (SELECT id FROM valid GROUP BY id HAVING count(DISTINCT started_at) >= 2)
SELECT a.id, (b.score - a.score)::INTEGER AS score_change,
       (b.descendants - a.descendants)::INTEGER AS descendants_change,
       (b.n_kids - a.n_kids)::INTEGER AS kids_change,
       NOT coalesce(a.deleted, false) AND coalesce(b.deleted, false) AS became_deleted
FROM ordered a JOIN ordered b ON a.id = b.id AND a.f = 1 AND b.l = 1
WHERE a.id IN (SELECT id FROM ids)
"""

FETCH_LAG_SQL = f"""
WITH {PARSED_CTE},
lags AS (
  SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER)) AS DATE) AS month,
         CAST(floor(epoch_us(finished_at) / 1000000) AS BIGINT) - "time" AS lag
  FROM first_valid WHERE "time" IS NOT NULL AND finished_at IS NOT NULL
)
SELECT month, count(*)::BIGINT AS items, min(lag)::BIGINT AS min_lag_seconds, avg(lag) AS avg_lag_seconds,
       max(lag)::BIGINT AS max_lag_seconds
FROM lags GROUP BY month
"""
