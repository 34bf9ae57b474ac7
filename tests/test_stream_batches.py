"""Stream jobs fed one log file per micro-batch, with late rows in later
files, end equal to the answer over the whole log."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from skein.schema import FETCH_LOG_SCHEMA
from skein.streaming import jobs
from skein.plans import store
from tests.conftest import TABLES, assert_same_rows, duck

PARTS = 4


@pytest.fixture(scope="module")
def split_archive(spark, sample_dir, tmp_path_factory):
    """The sample archive with its log cut into files so that many ids have
    their first attempt in a later file than a re-fetch."""
    root = str(tmp_path_factory.mktemp("archive"))
    for t in TABLES:
        if t == "fetch_log":
            continue
        spark.read.parquet(f"{sample_dir}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    log = spark.read.schema(FETCH_LOG_SCHEMA).parquet(f"{sample_dir}/fetch_log.parquet")
    part = F.pmod(F.xxhash64("id", "started_at", "body"), F.lit(PARTS))
    log.repartition(PARTS, part).sortWithinPartitions(F.desc("finished_at")) \
        .write.parquet(f"{root}/fetch_log.parquet")
    return root


CASES = [
    ("item_stream", lambda s, d: jobs.item_stream(s, d, max_files=1), store.REBUILD_POSTS_SQL),
    ("ingest_stream", lambda s, d: jobs.ingest_stream(s, d, max_files=1), store.FULL_DOWNLOAD_SQL),
    ("term_counts_stream", lambda s, d: jobs.term_counts_stream(s, d, max_files=1), jobs.TERM_COUNTS_STREAM_SQL),
    ("author_score_stream", lambda s, d: jobs.author_score_stream(s, d, max_files=1), jobs.AUTHOR_SCORE_STREAM_SQL),
    ("ingest_rate_stream", lambda s, d: jobs.ingest_rate_stream(s, d, max_files=1), jobs.INGEST_RATE_STREAM_SQL),
    ("error_burst_stream", lambda s, d: jobs.error_burst_stream(s, d, max_files=1), jobs.ERROR_BURST_STREAM_SQL),
    ("settled_chunks_stream", lambda s, d: jobs.settled_chunks_stream(s, d, max_files=1),
     jobs.SETTLED_CHUNKS_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_over_several_batches(spark, split_archive, name, job, sql):
    assert_same_rows(job(spark, split_archive), duck(split_archive), sql, name)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_restart_after_failed_write(spark, split_archive, tmp_path, monkeypatch, name, job, sql):
    """A batch that fails during its write leaves rows behind; the next run completes it."""
    work, write, calls = str(tmp_path / "w"), jobs.append_changes, []

    def failing(rows, folder):
        calls.append(folder)
        if len(calls) == 2:
            write(rows.limit(1), folder)
            raise OSError("made up for the test: the write broke off")
        write(rows, folder)

    run = getattr(jobs, name)
    monkeypatch.setattr(jobs, "append_changes", failing)
    with pytest.raises(StreamingQueryException):
        run(spark, split_archive, work=work, max_files=1)
    assert_same_rows(run(spark, split_archive, work=work, max_files=1), duck(split_archive), sql, name)


def test_stream_reads_only_the_named_table(spark, split_archive):
    log = spark.read.parquet(f"{split_archive}/fetch_log.parquet")
    log.write.parquet(f"{split_archive}/fetch_log.parquet_backup")
    assert_same_rows(jobs.error_burst_stream(spark, split_archive), duck(split_archive), jobs.ERROR_BURST_STREAM_SQL)


def test_restart_gives_same_result(spark, split_archive, tmp_path):
    work = str(tmp_path / "w")
    first = jobs.author_score_stream(spark, split_archive, work=work, max_files=1)
    before = sorted(tuple(r) for r in first.collect())
    again = jobs.author_score_stream(spark, split_archive, work=work, max_files=1)
    assert sorted(tuple(r) for r in again.collect()) == before


def test_ingest_stream_appends_to_the_table(spark, split_archive, tmp_path):
    table, work = str(tmp_path / "posts"), str(tmp_path / "w")
    spark.read.parquet(f"{split_archive}/posts.parquet").write.parquet(table)
    for _ in range(2):  # the second run finds nothing to add
        jobs.ingest_stream(spark, split_archive, work=work, max_files=1, table=table)
        assert_same_rows(store.store.read_posts_path(spark, table), duck(split_archive), store.FULL_DOWNLOAD_SQL)


def test_item_feed_follows_the_checks(spark, split_archive, tmp_path):
    """Failed, stale and repeated checks in several batches and runs: every id once."""
    folder, work, checks = str(tmp_path / "feed"), str(tmp_path / "w"), [[None, 12], [9, 15], [None], [15, 14], [2040]]
    rows = [(i, 200, f'{{"id": {i}}}') for i in range(1, 2000) if i != 13] + [(14_000, 200, "never asked for")]
    spark.createDataFrame(rows[:10] + [(11, 200, " \n"), (12, 500, "broken")] + [r for r in rows[10:] if r[0] > 12],
                          "id long, http_status int, body string").write.parquet(f"{folder}/recorded_responses.parquet")
    spark.createDataFrame([(5,), (3,)], "id long").write.parquet(f"{folder}/posts.parquet")
    newest = []
    for i, ids in enumerate(checks):
        spark.createDataFrame([(10 * i + k, None, n) for k, n in enumerate(ids)], "check_id long, checked_at timestamp, newest_id long") \
            .coalesce(1).write.mode("append").parquet(f"{folder}/newest_ids.parquet")
        newest += [n for n in ids if n]
        if i in (0, 2, 4):
            got = {r["id"]: (r["status"], r["body"]) for r in jobs.item_feed(spark, folder, work=work, max_files=1).collect()}
            assert sorted(got) == list(range(6, max(newest) + 1))
    assert [got[i][0] for i in (10, 11, 12, 13, 14, 2000)] == ["ok", "error", "error", "error", "ok", "error"] and got[12][1] == "broken"
    assert jobs.item_feed(spark, folder, work=work).count() == 2035
    assert jobs.item_feed(spark, folder, cursor=5000).count() == 0


def test_reply_notices_over_several_batches(spark, split_archive):
    assert_same_rows(jobs.reply_notices(spark, split_archive, max_files=2), duck(split_archive), jobs.REPLY_NOTICES_SQL)


def test_reply_before_the_item_it_answers(spark, tmp_path):
    """Each run gets more of the log; a notice appears once, as soon as both sides are known."""
    folder, work = str(tmp_path / "a"), str(tmp_path / "w")
    spark.createDataFrame([(1, "ann"), (2, "eve")], "id long, by string").write.parquet(f"{folder}/posts.parquet")
    reply = lambda i, by, parent, more="": f'{{"id":{i},"type":"comment","by":"{by}","parent":{parent}{more}}}'
    steps = [([reply(11, "bob", 10), reply(12, "bob", 1), reply(13, "ann", 1), reply(2, "eve", 1), reply(14, "bob", 1, ',"dead":true')],
              {("ann", 12, 1, "bob")}),
             (['{"id":10,"type":"story","by":"cat"}', reply(12, "bob", 1)], {("cat", 11, 10, "bob")}),
             (['{"id":10,"type":"story","by":"cat"}', '{"id":10,"type":"story","by":"dan"}', "{", reply(15, "cat", 10)],
              {("dan", 11, 10, "bob"), ("dan", 15, 10, "cat")})]
    want = []
    for bodies, new in steps:
        spark.createDataFrame([(0, "ok", b, 1, None, None) for b in bodies], FETCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/fetch_log.parquet")
        want += new
        for _ in range(2):  # the second run finds nothing new
            assert sorted(tuple(r) for r in jobs.reply_notices(spark, folder, work=work).collect()) == sorted(want)
