"""Search, new words, linked pages and past versions, against SQL and on rows made up here."""

from __future__ import annotations

import math

import pytest

from skein.operators import links, search
from skein.operators.history import item_history
from skein.operators.merged import merged_items
from skein.plans import discovery
from tests.conftest import assert_same_rows, duck
from tests.test_store_and_threads import log_rows

CASES = [
    ("search_posts", discovery.search_posts, discovery.SEARCH_POSTS_SQL),
    ("emerging_terms", discovery.emerging_terms, discovery.EMERGING_TERMS_SQL),
    ("link_coverage", discovery.link_coverage, discovery.LINK_COVERAGE_SQL),
    ("item_history", discovery.item_history, discovery.ITEM_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, sample_dir, name, job, sql):
    assert_same_rows(job(spark, sample_dir), duck(sample_dir), sql, name)


def test_merged_items(spark):
    rows = [(1, "b", None, None), (1, "a", None, False), (2, "x", None, True), (2, "y", None, None), (3, None, True, None), (4, None, None, None), (None, "z", None, None)]
    posts = spark.createDataFrame(rows, "id long, title string, deleted boolean, dead boolean")
    assert {tuple(r) for r in merged_items(posts, ["title"]).collect()} == {(1, "a"), (4, None)}


def test_merging_leaves_texts_in_place(spark, capsys):
    """Few ids are stored twice, so the join that finds them must not sort or move all texts."""
    posts = spark.createDataFrame([(i // 2 if i < 4 else i, f"title {i}", None, None) for i in range(50)], "id long, title string, deleted boolean, dead boolean")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to be sent everywhere
    try:
        merged_items(posts, ["title"]).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_index_gathers_items_by_token(spark, tmp_path):
    """An index row lists many items, so the index doesn't move or hold a row per word."""
    items = spark.range(500).selectExpr("id", "'go rust go' AS title", "CAST(NULL AS string) AS text").coalesce(1)
    search.build_index(items, str(tmp_path / "index"))
    rows = spark.read.parquet(str(tmp_path / "index" / "postings")).collect()
    assert sorted((r["token"], len(r["ids"]), set(r["occurrences"]), set(r["lengths"])) for r in rows) == [("go", 500, {2}, {3}), ("rust", 500, {1}, {3})]
    assert spark.read.parquet(str(tmp_path / "index" / "totals")).first().asDict() == {"tokens": 1500, "items": 500}


def test_search_scores(spark, tmp_path):
    texts = {1: "rust rust go", 2: "go", 3: "go", 4: "plain words here", 5: None, 6: "C++ &amp; <b>rust</b>"}
    items = spark.createDataFrame([(i, None, t) for i, t in texts.items()], "id long, title string, text string")
    search.build_index(items, str(tmp_path / "index"))
    queries = spark.createDataFrame([("Rust go",), ("Rust go",), ("c++",), ("absent",), ("",), (None,)], "term string")
    got = {(r["term"], r["rank"]): (r["id"], r["score"]) for r in search.search(spark, str(tmp_path / "index"), queries, k=3).collect()}

    def part(holders, f, length):  # five items with 10 tokens in all
        return math.log(1 + (5 - holders + 0.5) / (holders + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / 2)

    want = {("Rust go", 1): (1, part(2, 2, 3) + part(3, 1, 3)), ("Rust go", 2): (6, part(2, 1, 2)),
            ("Rust go", 3): (2, part(3, 1, 1)), ("c++", 1): (6, part(1, 1, 2))}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1]) for k in want)


def test_search_in_nothing(spark, tmp_path):
    search.build_index(spark.createDataFrame([], "id long, title string, text string"), str(tmp_path / "index"))
    assert search.search(spark, str(tmp_path / "index"), spark.createDataFrame([("go",)], "term string")).count() == 0


def test_link_coverage(spark):
    text = ('<a href="http:&#x2F;&#x2F;WWW.site.org&#x2F;A?x=1&amp;utm_source=q#top" rel="nofollow">a</a> <A class="c" HREF="https://site.org/A?x=1">b</A> '
            '<a href="ftp://site.org/A">c</a> <a href="http://">d</a> <a href="https://caf&eacute;.org/">e</a> <b href="http://no.org">f</b>')
    rows = [(5, "ann", "https://Site.org/A?x=1", text), (3, "bob", "http://site.org/A?utm_a=1&x=1", None), (4, None, "HTTP://site.org/A/?utm_a=1", "no link"),
            (6, "bob", None, text), (7, "eve", "site.org/A", '<a href="">')]
    got = {tuple(r) for r in links.link_coverage(spark.createDataFrame(rows, "id long, by string, url string, text string")).collect()}
    assert got == {("site.org/A?x=1", 2, 2, 2, 3), ("site.org/A", 1, 0, 0, 4), ("café.org", 0, 2, 2, 5)}


def test_history_of_changes(spark):
    body = lambda score: '{"id":1,"type":"story","score":%s}' % score
    log = log_rows(spark, [(1, "ok", body(1), 0), (1, "ok", body(1), 0), (1, "ok", body(1), 5), (1, "ok", body(2), 10), (1, "ok", body(1), 20),
                           (1, "error", None, 15), (1, "ok", "{", 16), (1, "ok", '{"id":1,"type":"story","score":1,"kids":[]}', 30)])
    rows = sorted(item_history(log).collect(), key=lambda r: r["version"])
    assert [(r["version"], r["score"]) for r in rows] == [(1, 1), (2, 2), (3, 1)]
    assert [r["valid_to"] for r in rows] == [rows[1]["valid_from"], rows[2]["valid_from"], None]
