"""Download jobs on made-up answers: what is requested, how it is logged, and runs that stop midway."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skein.operators import store
from skein.plans import download as jobs
from skein.schema import FETCH_LOG_SCHEMA
from skein.sources.fetch import FailedRequest, RecordedService, fetch_items, ids_in_ranges
from skein.sources.tables import Archive

ANSWERS = {1: (200, '{"id": 1}'), 2: (200, " null\n"), 3: (200, ""), 4: (200, None), 5: (500, "out of order"), 6: (None, None),
           7: (200, "not json"), 8: (399, "[1]"), 9: (400, None), 10: (200, " \t")}
STATUSES = {1: "ok", 2: "absent", 3: "error", 4: "error", 5: "error", 6: "error", 7: "ok", 8: "ok", 9: "error", 10: "error", 11: "error"}


class Service:
    """A made-up service with those answers that counts its calls in files."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __call__(self, item_id):
        with open(f"{self.folder}/{item_id}", "a") as calls:
            calls.write("x")
        status, body = ANSWERS.get(item_id, (None, None))
        if status is None:
            raise TimeoutError
        if status >= 400:
            raise FailedRequest(body)
        return body

    def calls(self):
        return {int(name): os.path.getsize(f"{self.folder}/{name}") for name in os.listdir(self.folder)}


def ranges(spark, *pairs):
    return spark.createDataFrame(pairs, "start_id long, end_id long")


def test_recorded_and_live_answers_are_logged_alike(spark, tmp_path):
    recorded = RecordedService(spark.createDataFrame([(i, *a) for i, a in ANSWERS.items()], "id long, http_status int, body string"))
    for transport in (recorded, Service(tmp_path)):
        got = {r["id"]: r for r in fetch_items(spark.range(1, 12), transport).collect()}
        assert {i: r["status"] for i, r in got.items()} == STATUSES
        assert {i: r["body"] for i, r in got.items()} == {i: ANSWERS.get(i, (None, None))[1] for i in STATUSES}
        assert all(r["started_at"] and (r["finished_at"] is None or r["finished_at"] >= r["started_at"]) for r in got.values())


@pytest.mark.parametrize("block", [7, 10_000])
def test_ids_of_overlapping_ranges(spark, block):
    pairs = [(1, 30), (5, 9), (5, 9), (28, 44), (50, 50), (60, 59), (None, 9), (90, None), (-3, 2), (20, 21), (70, 90), (70, 80)]
    got = [r["id"] for r in ids_in_ranges(ranges(spark, *pairs), block).collect()]
    assert sorted(got) == sorted({i for lo, hi in pairs if lo is not None and hi is not None for i in range(lo, hi + 1)})
    assert ids_in_ranges(ranges(spark, (3, 1))).count() == 0


def test_each_id_is_requested_once(spark, tmp_path):
    os.makedirs(tmp_path / "calls")
    service, log = Service(tmp_path / "calls"), str(tmp_path / "log")
    got = jobs.fetch_items(spark, "", ranges(spark, (1, 6), (4, 9), (1, 6)), service, log)
    assert got.count() == 9 and len(got.collect()) == 9
    assert service.calls() == dict.fromkeys(range(1, 10), 1)
    assert spark.read.schema(FETCH_LOG_SCHEMA).parquet(log).count() == 9


def test_download_resumed_after_any_step(spark, small_dir, tmp_path, monkeypatch):
    """A run that stops after a step, or halfway through an append, ends like one that didn't."""
    archive = Archive(spark, small_dir)
    once, append = jobs._once, store.StoredTable.append

    def run(name, stop):
        table, log, work = (str(tmp_path / name / part) for part in ("posts", "log", "work"))
        archive.posts().write.parquet(table)
        archive.fetch_log().write.parquet(log)
        steps = []

        def count(step):
            steps.append(step)
            if len(steps) == stop:
                raise InterruptedError("made up for the test: the job was stopped")

        def stopping_once(spark, folder, rows):
            out = once(spark, folder, rows)
            count(folder)
            return out

        def stopping_append(self, rows):
            if len(steps) + 1 == stop:
                append(self, rows.filter(F.col("id") % 2 == 0))
            else:
                append(self, rows)
            count(self.location)

        monkeypatch.setattr(jobs, "_once", stopping_once)
        monkeypatch.setattr(store.StoredTable, "append", stopping_append)
        try:
            added = jobs.resume_download(spark, small_dir, table=table, log=log, work=work)
        except InterruptedError:
            added = jobs.resume_download(spark, small_dir, table=table, log=log, work=work)
        logged = spark.read.schema(FETCH_LOG_SCHEMA).parquet(log)
        rows = lambda df: sorted(map(str, df.collect()))
        chunks = spark.read.parquet(f"{work}/chunks/try=0")
        return ([rows(added), rows(store.read_posts_path(spark, table)), rows(logged.select("id", "status", "body")),
                 rows(chunks.select("id", "status"))], (table, log), len(steps))

    want, (table, log), steps = run("whole", None)
    assert steps == 8 and len(want[0]) > 0
    for stop in (1, 2, 3, 6):
        assert run(f"stopped{stop}", stop)[0] == want
    monkeypatch.undo()
    # Another run asks again only for what failed, and adds nothing.
    assert jobs.resume_download(spark, small_dir, table=table, log=log).count() == 0


def test_chunks_are_completed_by_their_ids(spark):
    queue = spark.createDataFrame([(1, 1, 3, "pending"), (2, 4, 6, "completed"), (3, 7, 9, "in_progress"), (4, 5, 4, "pending")],
                                  "id long, start_id long, end_id long, status string")
    posts = spark.createDataFrame([(1,), (2,), (2,), (4,)], "id long")
    log = spark.createDataFrame([(3, "absent"), (5, "ok"), (6, "error"), (7, "ok")], "id long, status string")
    got = {r["id"]: r["status"] for r in jobs.mark_chunks(queue, posts, log).collect()}
    assert got == {1: "completed", 2: "pending", 3: "in_progress", 4: "completed"}


def test_refresh_turns_a_catalog_table_in_one_step(spark, small_dir):
    old = Archive(spark, small_dir).posts().limit(5)
    old.write.saveAsTable("refreshed_posts")
    try:
        got = jobs.refresh_posts(spark, small_dir, catalog_table="refreshed_posts")
        assert spark.table("refreshed_posts").count() == got.count() == got.select("id").distinct().count() > 5
    finally:
        spark.sql("DROP TABLE refreshed_posts")
