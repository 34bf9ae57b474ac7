"""The downloader with an injected transport, and restarts of the streams."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from skein.operators import audit, responses, store
from skein.schema import FETCH_LOG_SCHEMA, POSTS_COLUMNS
from skein.sources.fetch import download, fetch_items, id_range
from skein.streaming import jobs


class FlakyService:
    """A made-up item service: ids divisible by 7 have no item, ids divisible
    by 5 fail on the first request only."""

    def __init__(self, marker_dir: str):
        self.marker_dir = marker_dir

    def __call__(self, item_id: int) -> str:
        if item_id % 7 == 0:
            return "null"
        marker = os.path.join(self.marker_dir, str(item_id))
        if item_id % 5 == 0 and not os.path.exists(marker):
            open(marker, "w").close()
            raise TimeoutError("no answer")
        return json.dumps({"id": item_id, "type": "comment", "by": f"u{item_id % 3}", "parent": 1})


def test_fetch_statuses(spark, tmp_path):
    service = FlakyService(str(tmp_path))
    rows = {r["id"]: r for r in fetch_items(id_range(spark, 1, 15, 3), service, threads=4).collect()}
    assert rows[7]["status"] == "absent" and rows[7]["body"] == "null"
    assert rows[5]["status"] == "error" and rows[5]["body"] is None and rows[5]["finished_at"] is None
    assert rows[1]["status"] == "ok" and json.loads(rows[1]["body"])["id"] == 1
    assert {r["worker_id"] for r in rows.values()} <= {0, 1, 2}


def test_second_pass_over_missing_ids_fills_the_holes(spark, tmp_path):
    service = FlakyService(str(tmp_path / "markers"))
    os.makedirs(tmp_path / "markers")
    log_path = str(tmp_path / "log")
    posts = store.StoredTable(spark, str(tmp_path / "posts"))
    download(id_range(spark, 1, 30, 4), service, log_path, threads=4)
    log = spark.read.schema(FETCH_LOG_SCHEMA).parquet(log_path)
    missing = audit.missing_ids(spark, posts.read(), log, 1, 30)
    assert sorted(r["id"] for r in missing.collect()) == [5, 10, 15, 20, 25, 30]
    download(missing, service, log_path, threads=4)
    log = spark.read.schema(FETCH_LOG_SCHEMA).parquet(log_path)
    assert audit.missing_ids(spark, posts.read(), log, 1, 30).count() == 0
    posts.append(store.rows_to_insert(posts.read(), log))
    assert posts.read().count() == 30 - 4  # 7, 14, 21, 28 have no item


def split_log(spark, sample_dir, folder, parts):
    """Copy the sample log into ``parts`` files, newest finishes first, so the
    stream sees late rows in later files."""
    log = spark.read.schema(FETCH_LOG_SCHEMA).parquet(f"{sample_dir}/fetch_log.parquet")
    bucketed = log.withColumn("_part", F.pmod(F.xxhash64("id", "started_at"), F.lit(parts)))
    for p in range(parts):
        (bucketed.filter(F.col("_part") == p).drop("_part").coalesce(1)
         .write.parquet(f"{folder}/part{p}.parquet"))
    return log


def test_first_attempt_state_converges_under_late_rows_and_restart(spark, tmp_path, small_dir):
    folder = str(tmp_path / "logdir")
    log = split_log(spark, small_dir, folder, 4)
    work = str(tmp_path / "work")
    want = {r["id"]: tuple(r) for r in store.conform(responses.first_valid_attempts(log)).collect()}
    # one file per micro-batch; a second run resumes from the checkpoint
    for _ in range(2):
        items = jobs.first_attempts(spark, folder + "/*", work, 1, **{c: F.col(c) for c in POSTS_COLUMNS if c != "id"})
        assert {r["id"]: tuple(r) for r in store.conform(items).collect()} == want


def test_item_feed_resumes_without_refetching(spark, tmp_path):
    from skein.sources.feed import item_feed
    service = FlakyService(str(tmp_path / "m"))
    os.makedirs(tmp_path / "m")
    newest = {"id": 20}
    out, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")

    def run():
        stream = item_feed(spark, service, lambda: newest["id"], cursor=0, ids_per_partition=7, threads=3)
        q = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).start())
        q.processAllAvailable()
        q.stop()
        return spark.read.schema(FETCH_LOG_SCHEMA).parquet(out)

    first = run()
    assert sorted(r["id"] for r in first.collect()) == list(range(1, 21))
    newest["id"] = 33
    second = run()
    ids = sorted(r["id"] for r in second.collect())
    assert ids == list(range(1, 34))
    statuses = {r["id"]: r["status"] for r in second.collect()}
    assert statuses[14] == "absent" and statuses[10] == "error" and statuses[11] == "ok"
