"""Loading rules, chunk arithmetic and thread walks on rows built here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from skein.operators import audit, store, threads
from skein.schema import FETCH_LOG_SCHEMA, POSTS_SCHEMA

T0 = dt.datetime(2025, 3, 3, 12, 0, 0)


def log_rows(spark, rows):
    """rows: (id, status, body, seconds after T0)."""
    data = [(i, s, b, 1, T0 + dt.timedelta(seconds=t), T0 + dt.timedelta(seconds=t + 1))
            for i, s, b, t in rows]
    return spark.createDataFrame(data, FETCH_LOG_SCHEMA)


def posts_rows(spark, rows):
    full = [tuple(list(r) + [None] * (13 - len(r))) for r in rows]
    return spark.createDataFrame(full, POSTS_SCHEMA)


def test_first_valid_attempt_wins_and_insert_is_idempotent(spark, tmp_path):
    log = log_rows(spark, [
        (1, "ok", '{"id":1,"score":5}', 0),
        (1, "ok", '{"id":1,"score":9}', 100),      # later re-fetch
        (2, "ok", '{"id":2,"score":"x"}', 0),      # bad value: set aside
        (3, "absent", "null", 0),
        (4, "error", None, 0),
        (5, "ok", '{"id":5}', 50),
        (5, "ok", '{"id":5,"by":"early"}', 10),    # arrives late, finished first
        (6, "ok", '{"id":6}', 0),
    ])
    table = store.StoredTable(spark, str(tmp_path / "posts"))
    table.append(posts_rows(spark, [(6, "story")]))
    table.append(store.rows_to_insert(table.read(), log))
    first = {r["id"]: r for r in table.read().collect()}
    assert sorted(first) == [1, 5, 6]
    assert first[1]["score"] == 5 and first[5]["by"] == "early" and first[6]["type"] == "story"
    table.append(store.rows_to_insert(table.read(), log))
    assert table.read().count() == 3


def test_missing_and_settled_partition_the_range(spark):
    posts = posts_rows(spark, [(10,), (12,)])
    log = log_rows(spark, [(11, "absent", "null", 0), (13, "error", None, 0), (15, "ok", '{"id":15}', 0)])
    missing = {r["id"] for r in audit.missing_ids(spark, posts, log, 10, 16).collect()}
    settled = {r["id"] for r in audit.settled_ids(posts, log, 10, 16).collect()}
    assert missing == {13, 14, 16}
    assert missing | settled == set(range(10, 17)) and not (missing & settled)
    assert audit.missing_ids(spark, posts, log, 5, 4).count() == 0


def test_chunks_cover_range_exactly_once(spark):
    posts = posts_rows(spark, [(1,)])
    log = log_rows(spark, [(1001, "ok", '{"id":1001}', 0)])
    cov = audit.chunk_coverage(spark, posts, log, 1, 1001).orderBy("chunk").collect()
    assert [(r["start_id"], r["end_id"]) for r in cov] == [(1, 1000), (1001, 1001)]
    assert [r["status"] for r in cov] == ["in_progress", "completed"]
    progress = audit.ingest_progress(audit.chunk_coverage(spark, posts, log, 1, 1001)).first()
    assert (progress["total_chunks"], progress["completed_chunks"], progress["percent"]) == (2, 1, 50.0)
    empty = audit.ingest_progress(audit.chunk_coverage(spark, posts, log, 5, 4)).first()
    assert empty["total_chunks"] == 0 and empty["percent"] is None


def test_zero_duration_chunk_rate_is_zero(spark):
    same = dt.datetime(2025, 3, 3, 12, 0, 0)
    log = spark.createDataFrame([(5, "ok", "{}", 1, same, same)], FETCH_LOG_SCHEMA)
    queue = spark.createDataFrame([(1, 1, 1000)], "id long, start_id long, end_id long")
    row = audit.chunk_throughput(log, queue).first()
    assert row["items"] == 1 and row["per_minute"] == 0.0


def test_children_semi_join(spark):
    posts = posts_rows(spark, [(1, "story", None, None, None, None, None, None, None, None, [7, 7, 99]),
                               (7, "comment"), (7, "comment"), (8, "comment")])
    got = sorted(r["id"] for r in threads.children_of(posts, 1).collect())
    assert got == [7, 7]
    assert threads.children_of(posts, 8).count() == 0


def test_roots_depths_and_cycles(spark):
    # 1 <- 2 <- 3 <- 4 ; 5 -> 6 -> 5 (cycle) ; 7 -> 5 leads into the cycle ; 8 -> 99 (not stored)
    rows = [(1,), (2,) + (None,) * 8 + (1,), (3,) + (None,) * 8 + (2,), (4,) + (None,) * 8 + (3,),
            (5,) + (None,) * 8 + (6,), (6,) + (None,) * 8 + (5,), (7,) + (None,) * 8 + (5,),
            (8,) + (None,) * 8 + (99,)]
    posts = posts_rows(spark, rows)
    got = {r["id"]: (r["root_id"], r["depth"]) for r in threads.thread_roots(posts, partitions=3).collect()}
    assert got[1] == (1, 0) and got[2] == (1, 1) and got[4] == (1, 3)
    assert got[5] == (None, None) and got[6] == (None, None) and got[7] == (None, None)
    assert got[8] == (8, 0)
    sub = {r["id"]: r["depth"] for r in threads.thread_of(posts, 1).collect()}
    assert sub == {2: 1, 3: 2, 4: 3}
    cyc = {r["id"]: r["depth"] for r in threads.thread_of(posts, 5).collect()}
    assert cyc == {6: 1, 7: 1}


def test_results_do_not_depend_on_partitioning(spark):
    posts = posts_rows(spark, [(i,) + (None,) * 8 + ((i - 1) if i % 5 else None,) for i in range(1, 60)])
    a = sorted(tuple(r) for r in threads.thread_roots(posts, partitions=1).collect())
    b = sorted(tuple(r) for r in threads.thread_roots(posts.repartition(7), partitions=5).collect())
    assert a == b


def test_legacy_conversion(spark):
    legacy = spark.createDataFrame(
        [(1, "[2, 3]", False, True, 5), (1, "[2]", False, False, 5), (4, "NaN", True, False, None)],
        "id long, kids string, deleted boolean, dead boolean, score int")
    full = legacy.select("id", F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("by"),
                         F.lit(None).cast("long").alias("time"), F.lit(None).cast("string").alias("text"),
                         F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("title"),
                         "score", F.lit(None).cast("int").alias("descendants"),
                         F.lit(None).cast("long").alias("parent"), "kids", "deleted", "dead")
    out = {r["id"]: r for r in store.legacy_rows_to_add(posts_rows(spark, [(4,)]).limit(0), full).collect()}
    assert out[1]["kids"] == [2, 3] and out[1]["deleted"] is None and out[1]["dead"] is True
    assert out[4]["kids"] is None and out[4]["deleted"] is True


def test_cursor_at_or_past_the_end_takes_nothing(spark):
    log = log_rows(spark, [(1, "ok", '{"id":1}', 0), (3, "ok", '{"id":3}', 0), (2, "absent", "null", 0)])
    assert [r["id"] for r in store.rows_after_cursor(log, 0, 1).collect()] == [1]
    assert [r["id"] for r in store.rows_after_cursor(log, 1, 5).collect()] == [3]
    assert store.rows_after_cursor(log, 3, 5).count() == 0
    assert store.rows_after_cursor(log, 10, 5).count() == 0


def test_next_id_of_empty_and_filled_tables(spark):
    assert store.next_id(posts_rows(spark, [(1,)]).limit(0)).first()["next_id"] == 1
    assert store.next_id(posts_rows(spark, [(4,), (9,)])).first()["next_id"] == 10


def test_tail_ignores_holes_below_the_highest_stored_id(spark):
    posts = posts_rows(spark, [(5,)])
    log = log_rows(spark, [(3, "ok", '{"id":3}', 0), (6, "ok", '{"id":6}', 0), (5, "ok", '{"id":5}', 0)])
    assert [r["id"] for r in store.rows_from_tail(posts, log).collect()] == [6]


def test_hot_jump_targets_give_the_same_roots(spark):
    # one story with many replies, each with a reply of its own
    rows = [(1,)] + [(i,) + (None,) * 8 + (1,) for i in range(2, 40)] + \
           [(100 + i,) + (None,) * 8 + (i,) for i in range(2, 40)]
    posts = posts_rows(spark, rows)
    plain = sorted(tuple(r) for r in threads.thread_roots(posts, partitions=3).collect())
    split = sorted(tuple(r) for r in threads.thread_roots(posts, partitions=3, hot_rows=5).collect())
    assert plain == split
    assert all(r[1] == 1 for r in split)


def test_id_chunks_clip_the_last_range(spark):
    got = [(r["start_id"], r["end_id"]) for r in audit.id_chunks(spark, 1, 1001, 1000).orderBy("chunk").collect()]
    assert got == [(1, 1000), (1001, 1001)]
    assert audit.id_chunks(spark, 1, 1000, 1000).count() == 1
    assert audit.id_chunks(spark, 5, 4).count() == 0


def test_crawl_resumes_from_the_saved_cursor(spark, sample_dir, tmp_path):
    from skein.plans import store as jobs
    cursor, table = str(tmp_path / "cursor"), str(tmp_path / "posts")
    first = sorted(r["id"] for r in jobs.incremental_crawl(spark, sample_dir, cursor, table, n=50).collect())
    second = sorted(r["id"] for r in jobs.incremental_crawl(spark, sample_dir, cursor, table, n=50).collect())
    assert len(first) == 50 and len(second) == 50 and max(first) < min(second)
    assert store.read_cursor(spark, cursor) == max(second)
    stored = [r["id"] for r in store.read_posts_path(spark, table).collect()]
    assert sorted(stored) == first + second


def test_rebuild_creates_a_missing_table_and_never_replaces_files(spark, sample_dir, tmp_path):
    from skein.plans import store as jobs
    target = str(tmp_path / "posts")
    first = jobs.rebuild_posts(spark, sample_dir, table=target)
    files_before = sorted(os.listdir(target))
    again = jobs.rebuild_posts(spark, sample_dir, table=target)
    assert first.count() == again.count() > 0
    assert sorted(os.listdir(target)) == files_before
    assert store.read_posts_path(spark, target).count() == first.count()


def test_rebuild_and_dedupe_replace_a_catalog_table(spark, sample_dir, tmp_path):
    from skein.plans import store as jobs
    old = str(tmp_path / "old posts")
    posts_rows(spark, [(1, "story"), (1, "story"), (2, "job")]).write.parquet(old)
    store.publish(spark, "stored_posts", old)
    try:
        assert spark.table("stored_posts").count() == 3
        jobs.dedupe_posts(spark, sample_dir, catalog_table="stored_posts")
        assert sorted(r["id"] for r in spark.table("stored_posts").collect()) == [1, 2]
        rebuilt = jobs.rebuild_posts(spark, sample_dir, catalog_table="stored_posts")
        assert sorted(r["id"] for r in spark.table("stored_posts").collect()) == sorted(r["id"] for r in rebuilt.collect())
        assert store.read_posts_path(spark, old).count() == 3  # earlier files stay
    finally:
        spark.sql("DROP TABLE stored_posts")


def test_newest_id_of_a_service(tmp_path):
    from skein.sources.fetch import http_newest
    (tmp_path / "newest").write_text("41000123\n")  # made-up answer
    assert http_newest((tmp_path / "newest").as_uri())() == 41000123


def test_nth_smallest_id_with_many_copies(spark):
    ids = spark.createDataFrame([(1,)] * 50 + [(2,)] * 30 + [(5,), (9,), (9,)], "id long")
    assert store.nth_smallest_id(ids, 0, 1) == 1
    assert store.nth_smallest_id(ids, 0, 3) == 5
    assert store.nth_smallest_id(ids, 1, 2) == 5
    assert store.nth_smallest_id(ids, 0, 10) == 9
    assert store.nth_smallest_id(ids, 9, 3) is None
    assert store.nth_smallest_id(ids, 0, 0) is None
