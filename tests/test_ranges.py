"""The item table laid out by id range: what inserts and lookups read and write."""

from __future__ import annotations

import os

from skein.operators.ranges import RangeTable
from skein.schema import POSTS_SCHEMA


def items(spark, *ids):
    return spark.createDataFrame([(i, *[None] * 12) for i in ids], POSTS_SCHEMA)


def files(folder):
    return {f"{at}/{name}" for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_inserts_touch_only_their_ranges(spark, tmp_path):
    table = RangeTable(spark, str(tmp_path / "posts"), 10)
    table.create(items(spark, 1, 10, 10, 11, 35, 0))
    before = files(tmp_path)
    assert {r["start_id"] for r in table.read().select("start_id").distinct().collect()} == {-9, 1, 11, 31}
    assert sorted(r["id"] for r in table.insert(items(spark, 10, 12, 13, 77)).collect()) == [12, 13, 77]
    added = files(tmp_path) - before
    assert before <= files(tmp_path) and {os.path.basename(os.path.dirname(f)) for f in added} == {"start_id=11", "start_id=71"}
    assert table.insert(items(spark, 10, 12, 13, 77)).count() == 0 and files(tmp_path) == before | added
    table.create(items(spark, 500))  # it exists
    assert sorted(r["id"] for r in table.read().collect()) == [0, 1, 10, 10, 11, 12, 13, 35, 77]
    assert [r["id"] for r in table.lookup(10, 36).collect()] == [10, 10]


def test_plans(spark, tmp_path):
    table = RangeTable(spark, str(tmp_path / "posts"), 10)
    table.create(items(spark, *range(100)))
    plan = lambda df: df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()
    assert "start_id" in plan(table.lookup(15)).split("PartitionFilters: [")[1].split("]")[0]
    rows = items(spark, 5, 500).selectExpr("id", "id - pmod(id - 1, 10) as start_id")
    known = plan(table.known(rows))
    # Stored ids are read where they lie: only the incoming ones move.
    assert "BroadcastHashJoin" in known and "Exchange hashpartitioning" not in known
