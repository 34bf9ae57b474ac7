"""Results worked out by hand for a few rows made up here."""

from __future__ import annotations

import datetime as dt

from skein.operators import analytics, approx, audit, store
from skein.operators.canonical import canonical_items
from skein.schema import FETCH_LOG_SCHEMA
from tests.test_store_and_threads import T0, log_rows, posts_rows

MARCH = 1_741_000_000  # a time in March 2025


def test_snapshot_diff_compares_every_stored_row(spark):
    stored = posts_rows(spark, [(1, "story", "ann", 10), (1, "story", "bob", 10), (2, "story", None, 10), (3, "story", "ann", 10)])
    log = log_rows(spark, [(1, "ok", '{"id":1,"type":"story","by":"bob","time":11}', 0),
                           (1, "ok", '{"id":1,"type":"job"}', 50),  # a later attempt decides nothing
                           (2, "ok", '{"id":2,"type":"story","time":10,"kids":[4,5]}', 0),
                           (9, "ok", '{"id":9,"type":"story"}', 0)])
    got = {tuple(r) for r in store.snapshot_diff(stored, log).collect()}
    assert got == {(1, "time", "11"), (2, "kids", "[4, 5]")}


def test_thread_languages_counts_items_once(spark):
    mentions = spark.createDataFrame(
        [(1, "Go"), (2, "Go"), (3, "Go"), (3, "Rust"), (7, "Go"), (8, "Rust")], "id long, language string")
    roots = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (7, 7), (8, None)], "id long, root_id long")
    stories = spark.createDataFrame([(1,), (5,)], "id long")
    got = {tuple(r) for r in analytics.thread_languages(mentions, roots, stories).collect()}
    assert got == {(1, "Go", 3), (1, "Rust", 1)}


def test_latency_quantiles(spark):
    rows = [(i, "ok", None, 1, T0, T0 + dt.timedelta(seconds=i)) for i in range(1, 101)] + [(0, "error", None, 1, T0, None)]
    got = approx.approx_latency_quantiles(spark.createDataFrame(rows, FETCH_LOG_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, 100, 50.0, 95.0, 99.0)]


def test_repeated_requests_need_equal_rows(spark):
    log = log_rows(spark, [(1, "ok", "a", 0), (1, "ok", "a", 0), (1, "ok", "b", 0), (2, "error", None, 5), (2, "error", None, 5),
                           (2, "error", None, 6)])
    got = {(r["id"], r["body"], r["copies"]) for r in audit.log_repeats(log).collect()}
    assert got == {(1, "a", 2), (2, None, 2)}


def test_replies_to_others(spark):
    rows = [(1, "story", "ann"), (2, "comment", "bob", 1), (3, "comment", "bob", 1), (4, "comment", "ann", 1), (5, "comment", "ann", 2)]
    posts = posts_rows(spark, [(r[0], r[1], r[2], MARCH, None, None, None, None, None, *r[3:]) for r in rows])
    got = {tuple(r) for r in analytics.reply_pairs(canonical_items(posts, ["by", "parent"])).collect()}
    assert got == {("bob", "ann", 2), ("ann", "bob", 1)}


def test_language_trend_fills_missing_months(spark):
    mentions = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), "Go"), (2, dt.date(2025, 2, 1), "Go"), (3, dt.date(2025, 2, 1), "Rust")],
        "id long, month date, language string")
    got = {r["language"]: (r["months"], r["slope"]) for r in analytics.language_trend_of(mentions).collect()}
    assert got == {"Go": (2, -0.5), "Rust": (2, 0.5)}
    one = analytics.language_trend_of(mentions.filter("id = 1")).first()
    assert (one["months"], one["slope"]) == (1, None)
