"""Streaming jobs over the fetch log and over checks of the newest published id.

Tables are read with Structured Streaming's file source and processed in micro-batches
until they are drained (``availableNow``).  Aggregates are Spark's own streaming
aggregates: their state and the offsets are in the checkpoint folder, so a stopped job
resumes where it left off.  Each micro-batch hands on the rows that it changed, marked
with its number; the latest change of a key is its current value, so a batch that is
replayed after a crash changes nothing.

Each id counts once, by its first valid attempt.  Log rows can arrive late, so the first
attempt is itself a streaming aggregate, and what is counted from it equals the answer
for the whole log once the stream has drained.  For very large logs, choose Spark's
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from skein.functions.text import item_tokens
from skein.functions.timecols import hour_start, month_start, truncate_micros
from skein.operators import store as store_ops
from skein.operators.analytics import tracked_terms
from skein.operators.common import broadcast_if_small, flag_true
from skein.operators.responses import ABSENT, ERROR, OK, valid_attempts
from skein.plans.sql_fragments import ANSWER_STATUS_SQL, PARSED_CTE, tokens_sql
from skein.schema import FETCH_LOG_SCHEMA, NEWEST_IDS_SCHEMA, POSTS_COLUMNS
from skein.session import work_path
from skein.sources.fetch import RecordedService, Transport, fetch_items
from skein.sources.tables import Archive

TEN_MINUTES_MICROS = 600_000_000
CHUNK_SIZE = 1000
#: Replies to one item are dealt to this many tasks, since a popular item draws very many.
REPLY_SHARES = 8


def table_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A table as a stream, with its fixed schema.

    ``path`` is a glob such as ``logs/*`` (every file or table that was added to a
    folder), or the path of one table, a folder or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not any(ch in path for ch in "*?[{"):
        # A stream reads a single file only by a glob; this one matches just the path.
        path = path.rstrip("/")
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def append_changes(rows: DataFrame, folder: str) -> None:
    """Add the rows that a micro-batch changed."""
    rows.write.mode("append").parquet(folder)


def kept_current(totals: DataFrame, keys: list[str], work: str) -> DataFrame:
    """Run the streaming aggregate ``totals``, one row per ``keys``, until its input is drained,
    and return its current rows.  ``work`` holds its state and its changes between runs."""
    spark, folder = totals.sparkSession, f"{work}/changes"
    schema = StructType([*totals.schema.fields, StructField("_batch", LongType())])
    spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)
    query = (totals.writeStream.outputMode("update")
             .foreachBatch(lambda rows, batch: append_changes(rows.withColumn("_batch", F.lit(batch).cast("long")), folder))
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    values = F.struct(*(c for c in totals.columns if c not in keys))
    return (spark.read.schema(schema).parquet(folder).groupBy(*keys)
            .agg(F.max_by(values, "_batch").alias("_now")).select(*keys, "_now.*"))


def first_attempts(spark: SparkSession, log_path: str, work: str, max_files: int | None = None,
                   cursor: int | None = None, **columns: Column) -> DataFrame:
    """Each id past ``cursor`` with ``columns`` of its first valid attempt, kept current as the
    log streams in."""
    rows = valid_attempts(table_stream(spark, log_path, FETCH_LOG_SCHEMA, max_files))
    if cursor is not None:
        rows = rows.filter(F.col("id") > cursor)
    made = F.struct(F.col("finished_at").isNull(), "finished_at", F.col("started_at").isNull(), "started_at", "body")
    first = rows.groupBy("id").agg(F.min_by(F.struct(*(c.alias(name) for name, c in columns.items())), made).alias("_first"))
    return kept_current(first.select("id", "_first.*"), ["id"], work)


def _live() -> Column:
    return ~flag_true(F.col("deleted")) & ~flag_true(F.col("dead"))


# --- jobs -----------------------------------------------------------------


def item_stream(spark: SparkSession, data_dir: str, cursor: int = 0,
                work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Items past ``cursor``, one per id from its first valid attempt, read from
    the log as a resumable stream; ids without a valid attempt are passed over
    while the offset still advances past them."""
    items = first_attempts(spark, Archive(spark, data_dir).path("fetch_log"), work or work_path(spark, "item-stream"),
                           max_files, cursor, **{c: F.col(c) for c in POSTS_COLUMNS if c != "id"})
    return store_ops.conform(items)


def ingest_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                  max_files: int | None = None, table: str | None = None) -> DataFrame:
    """Append each new id's first valid attempt to the posts table as the log streams in.

    Rows are appended once the log is drained, since only then the first attempt of an id is
    known, and only for ids that the table lacks: a run that stopped anywhere is continued by
    the next, and adds no id twice.  ``table`` is the posts table itself; without it, new rows
    go to a folder beside the archive's table.  Returns the whole table."""
    archive = Archive(spark, data_dir)
    work = work or work_path(spark, "ingest-stream")
    posts = store_ops.StoredTable(spark, table or f"{work}/posts", [] if table else [archive.path("posts")])
    items = first_attempts(spark, archive.path("fetch_log"), work, max_files, **{c: F.col(c) for c in POSTS_COLUMNS if c != "id"})
    posts.append(store_ops.unstored(items, posts.read()))
    return posts.read()


def item_feed(spark: SparkSession, data_dir: str, transport: Transport | RecordedService | None = None,
              cursor: int | None = None, work: str | None = None, max_files: int | None = None) -> DataFrame:
    """The service's answer for every id after ``cursor``, by default the newest stored item, up
    to the newest id that the checks of the service name.

    The checks are a stream, and the last id asked for is its state.  A check that failed or
    names an older id asks for nothing; failed and absent ids are passed like all others.  Spark
    commits that state and the written answers together, so a restart neither loses nor repeats
    an id.  ``transport`` is by default the archive's recorded answers."""
    archive = Archive(spark, data_dir)
    work = work or work_path(spark, "item-feed")
    if cursor is None:
        cursor = archive.posts().agg(F.max("id").alias("last")).first()["last"] or 0
    start = cursor

    def advance(key: tuple, checks: Iterator[pd.DataFrame], reached: GroupState) -> Iterator[pd.DataFrame]:
        last = reached.get[0] if reached.exists else start
        newest = max(int(part["newest_id"].max()) for part in checks)
        if newest > last:
            reached.update((newest,))
            yield pd.DataFrame({"lo": [last + 1], "hi": [newest]})

    checks = table_stream(spark, archive.path("newest_ids"), NEWEST_IDS_SCHEMA, max_files).filter("newest_id is not null")
    asked = checks.withColumn("service", F.lit(0)).groupBy("service").applyInPandasWithState(
        advance, "lo long, hi long", "reached long", "append", GroupStateTimeout.NoTimeout)
    # Cut into chunks first, which spreads a long range over all tasks.
    chunks = asked.select(F.explode(F.sequence("lo", "hi", F.lit(CHUNK_SIZE))).alias("lo"), "hi").repartition("lo")
    ids = chunks.select(F.explode(F.sequence("lo", F.least("hi", F.col("lo") + CHUNK_SIZE - 1))).alias("id"))
    answers = fetch_items(ids, transport or RecordedService(archive.recorded_responses()))
    (answers.writeStream.format("parquet").option("path", f"{work}/answers").option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(FETCH_LOG_SCHEMA).parquet(f"{work}/answers").select("id", "status", "body")


def term_counts_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Monthly items per tracked term, kept current as attempts arrive."""
    archive = Archive(spark, data_dir)
    items = first_attempts(spark, archive.path("fetch_log"), work or work_path(spark, "term-counts"), max_files,
                           live=_live(), month=month_start(F.col("time")),
                           terms=F.array_distinct(item_tokens(F.col("title"), F.col("text"))))
    used = items.filter("live and month is not null").select("month", F.explode("terms").alias("term"))
    return (used.join(broadcast_if_small(tracked_terms(archive.watch_terms())), "term")
            .groupBy("month", "term").agg(F.count("*").alias("items")))


def author_score_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Items and cumulative score per author as items are ingested."""
    items = first_attempts(spark, Archive(spark, data_dir).path("fetch_log"), work or work_path(spark, "author-score"),
                           max_files, live=_live(), by=F.col("by"), score=F.col("score"))
    return (items.filter(F.col("live") & F.col("by").isNotNull() & F.col("score").isNotNull())
            .groupBy("by").agg(F.count("*").alias("items"), F.sum("score").alias("total_score")))


def ingest_rate_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """New items per UTC hour of their first valid attempt's finish, late
    rows counted in their own hour."""
    items = first_attempts(spark, Archive(spark, data_dir).path("fetch_log"), work or work_path(spark, "ingest-rate"),
                           max_files, hour=hour_start(F.col("finished_at")))
    return items.filter("hour is not null").groupBy("hour").agg(F.count("*").alias("items"))


def error_burst_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Per worker and 10-minute window of request start: attempts, errors and
    whether most requests failed.  Late rows update their own window."""
    log = table_stream(spark, Archive(spark, data_dir).path("fetch_log"), FETCH_LOG_SCHEMA, max_files)
    windows = log.groupBy("worker_id", truncate_micros(F.col("started_at"), TEN_MINUTES_MICROS).alias("window_start")).agg(
        F.count("*").alias("attempts"), F.count_if(F.col("status") == ERROR).alias("errors"))
    now = kept_current(windows, ["worker_id", "window_start"], work or work_path(spark, "error-bursts"))
    return now.withColumn("burst", (F.col("attempts") >= 5) & (F.col("errors") * 2 > F.col("attempts")))


def settled_chunks_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Per chunk of 1,000 ids: attempted, settled and error-only ids, kept current as
    attempts arrive.  The state of a chunk is one bit for each of its ids."""
    log = table_stream(spark, Archive(spark, data_dir).path("fetch_log"), FETCH_LOG_SCHEMA, max_files)
    place = F.pmod(F.col("id") - 1, F.lit(CHUNK_SIZE))
    seen = log.groupBy(F.floor((F.col("id") - 1) / CHUNK_SIZE).alias("chunk")).agg(
        F.bitmap_construct_agg(place).alias("attempted"),
        F.bitmap_construct_agg(F.when(F.col("status").isin(OK, ABSENT), place)).alias("settled"))
    now = kept_current(seen, ["chunk"], work or work_path(spark, "settled-chunks"))
    return now.select("chunk", F.bitmap_count("attempted").alias("attempted"), F.bitmap_count("settled").alias("settled")).withColumn(
        "errors_only", F.col("attempted") - F.col("settled"))


def reply_notices(spark: SparkSession, data_dir: str, work: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """A notice to the author of an item for each new reply by someone else, as the log streams in.

    New replies are live comments that the posts table lacks.  The item that a reply answers may
    be stored, or arrive before or after it; if its author changed, both are told.  Spark keeps
    all replies and authors as state and commits it with the notices, so nobody is told twice,
    whatever is repeated or restarted."""
    archive = Archive(spark, data_dir)
    work = work or work_path(spark, "reply-notices")
    attempts = lambda: valid_attempts(table_stream(spark, archive.path("fetch_log"), FETCH_LOG_SCHEMA, max_files))
    posts = archive.posts().filter("id is not null")
    replies = attempts().filter(_live() & (F.col("type") == "comment") & F.col("by").isNotNull() & F.col("parent").isNotNull())
    replies = replies.select(F.col("id").alias("reply_id"), F.col("parent").alias("parent_id"), F.col("by").alias("author"))
    replies = replies.join(posts.select(F.col("id").alias("reply_id")).distinct(), "reply_id", "left_anti")

    told = lambda rows: rows.filter(F.col("by").isNotNull()).select(F.col("id").alias("parent_id"), F.col("by").alias("recipient"))
    stored = replies.join(told(posts).distinct(), "parent_id")
    share = F.pmod(F.xxhash64("reply_id"), F.lit(REPLY_SHARES)).cast("int")
    arriving = told(attempts()).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(REPLY_SHARES - 1))))
    fetched = replies.withColumn("share", share).join(arriving, ["parent_id", "share"])
    columns = ["recipient", "reply_id", "parent_id", "author"]
    notices = stored.select(*columns).union(fetched.select(*columns)).filter("recipient <> author").dropDuplicates(columns)
    (notices.writeStream.format("parquet").option("path", f"{work}/notices").option("checkpointLocation", f"{work}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(notices.schema).parquet(f"{work}/notices")


# --- expected-result SQL (DuckDB) stating the drained results of the jobs above ---

_FIRST_LIVE = """
first_live AS (SELECT * FROM first_valid
               WHERE NOT coalesce(deleted, false) AND NOT coalesce(dead, false))"""

TERM_COUNTS_STREAM_SQL = f"""
WITH {PARSED_CTE}, {_FIRST_LIVE},
toks AS (
  SELECT DISTINCT id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor("time" / 86400) AS INTEGER)) AS DATE)
         AS month, unnest(list_concat({tokens_sql('title')}, {tokens_sql('text')})) AS term
  FROM first_live WHERE "time" IS NOT NULL
),
terms AS (SELECT DISTINCT lower(trim(term)) AS term FROM watch_terms)
SELECT month, term, count(*)::BIGINT AS items FROM toks JOIN terms USING (term) GROUP BY 1, 2
"""

AUTHOR_SCORE_STREAM_SQL = f"""
WITH {PARSED_CTE}, {_FIRST_LIVE}
SELECT "by", count(*)::BIGINT AS items, sum(score)::BIGINT AS total_score FROM first_live
WHERE "by" IS NOT NULL AND score IS NOT NULL GROUP BY 1
"""

INGEST_RATE_STREAM_SQL = f"""
WITH {PARSED_CTE}
SELECT make_timestamp(epoch_us(finished_at) - epoch_us(finished_at) % 3600000000) AS hour,
       count(*)::BIGINT AS items
FROM first_valid WHERE finished_at IS NOT NULL GROUP BY 1
"""

ERROR_BURST_STREAM_SQL = """
WITH w AS (
  SELECT worker_id, make_timestamp(epoch_us(started_at) - epoch_us(started_at) % 600000000) AS window_start,
         count(*) AS attempts, count(*) FILTER (WHERE status = 'error') AS errors
  FROM fetch_log GROUP BY 1, 2
)
SELECT worker_id, window_start, attempts::BIGINT AS attempts, errors::BIGINT AS errors,
       attempts >= 5 AND errors * 2 > attempts AS burst
FROM w
"""

SETTLED_CHUNKS_STREAM_SQL = """
WITH per AS (SELECT id, bool_or(status IN ('ok', 'absent')) AS settled FROM fetch_log GROUP BY id)
SELECT ((id - 1) // 1000)::BIGINT AS chunk, count(*)::BIGINT AS attempted,
       count(*) FILTER (WHERE settled)::BIGINT AS settled,
       count(*) FILTER (WHERE NOT settled)::BIGINT AS errors_only
FROM per GROUP BY 1
"""

ITEM_FEED_SQL = f"""
WITH ids AS (SELECT unnest(range((SELECT coalesce(max(id), 0) + 1 FROM posts),
                                 (SELECT coalesce(max(newest_id), 0) + 1 FROM newest_ids))) AS id)
SELECT id, {ANSWER_STATUS_SQL} AS status, r.body FROM ids LEFT JOIN recorded_responses r USING (id)
"""

REPLY_NOTICES_SQL = f"""
WITH {PARSED_CTE},
replies AS (SELECT id, parent, "by" FROM valid WHERE type = 'comment' AND NOT coalesce(deleted, false) AND NOT coalesce(dead, false)
            AND id NOT IN (SELECT id FROM posts WHERE id IS NOT NULL)),
authors AS (SELECT id, "by" FROM posts UNION SELECT id, "by" FROM valid)
SELECT DISTINCT a."by" AS recipient, r.id AS reply_id, r.parent AS parent_id, r."by" AS author
FROM replies r JOIN authors a ON a.id = r.parent WHERE a."by" <> r."by"
"""
