"""Reading order against a recursive walk, and influence against a dense solution, on made-up items."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from skein.operators.influence import author_influence, reply_votes
from skein.operators.reading_order import reading_order
from skein.plans import threads as jobs
from skein.sources.tables import Archive

ITEMS = "id long, parent long, kids array<long>"


def walked(rows):
    """{id: (root, depth, position)} by walking each thread from its root."""
    parents, lists, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for i, parent, kids in rows:
        parents[i] += [parent] if parent is not None else []
        lists[i] += [kids] if kids else []
    link = {i: min(own) if own else None for i, own in parents.items()}
    for i, parent in link.items():
        if parent in link:
            below[parent].append(i)
    out = dict.fromkeys(link, (None, None, None))
    for root in [i for i, parent in link.items() if parent not in link]:
        stack, position = [(root, 0)], 0
        while stack:
            i, depth = stack.pop()
            out[i], position = (root, depth, position), position + 1
            shown = min(lists[i], key=lambda kids: (-len(kids), kids), default=[])
            replies = sorted(below[i], key=lambda k: (k not in shown, shown.index(k) if k in shown else k))
            stack += [(k, depth + 1) for k in reversed(replies)]
    return out


def order_of(spark, rows, **options):
    got = reading_order(spark.createDataFrame(rows, ITEMS), **options).collect()
    assert len(got) == len({r["id"] for r in got})
    return {r["id"]: (r["root_id"], r["depth"], r["position"]) for r in got}


@pytest.mark.parametrize("group_replies", [3, 100_000])
def test_reading_order(spark, group_replies):
    rng = random.Random(group_replies)
    rows = []
    for i in range(1, 400):
        kids = [rng.randrange(1, 420) for _ in range(rng.randrange(6))] if rng.random() < 0.7 else None
        rows.append((i, rng.choice([None, 999, *[rng.randrange(max(1, i - 30), i + 1)] * 8]), kids))
    rows += [(i, parent, (kids or [])[1:]) for i, parent, kids in rows[::7]] + [rows[5], (5, 3, [9, 8]), (5, None, [8, 9])]
    # Replies in the order of their parent's list, and cycles with items below them.
    rows += [(1000, None, [1003, 1001, 1003, 5000]), (1001, 1000, []), (1002, 1000, None), (1003, 1000, None), (1004, 1003, None),
             (2000, 2001, None), (2001, 2000, [2002]), (2002, 2001, None), (2003, 2003, None), (2004, 2003, None)]
    got = order_of(spark, rows, group_replies=group_replies)
    assert got == walked(rows)
    assert [got[i][2] for i in (1000, 1003, 1004, 1001, 1002)] == [0, 1, 2, 3, 4] and got[2004] == (None, None, None)


def test_reading_order_of_a_long_chain(spark):
    rows = [(i, i - 1 if i else None, None) for i in range(10_000)]
    assert order_of(spark, rows) == {i: (0, i, i) for i in range(10_000)}


def test_nothing_to_read(spark):
    assert order_of(spark, []) == {} and order_of(spark, [(1, None, None)]) == {1: (1, 0, 0)}


def exact_influence(votes):
    """{author: (votes, influence)} by solving the equations directly."""
    names = sorted({name for pair in votes for name in pair})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for (voter, by), count in votes.items():
        passed[at[by], at[voter]] = count
    received, cast = passed.sum(1), passed.sum(0)
    passed = np.where(cast > 0, passed / np.maximum(cast, 1), 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {name: (received[i], solved[i]) for name, i in at.items()}


def check_influence(df, votes):
    got, want = {r["by"]: (r["votes"], r["influence"]) for r in df.collect()}, exact_influence(votes)
    assert got.keys() == want.keys() and sum(x for _, x in got.values()) == pytest.approx(1)
    for name, (count, value) in want.items():
        assert got[name][0] == count and got[name][1] == pytest.approx(value, rel=2e-5)


def test_influence(spark):
    rng = random.Random(4)
    votes = {(f"a{rng.randrange(60)}", f"a{int(60 * rng.random() ** 3)}"): rng.randrange(1, 9) for _ in range(200)}
    votes = {pair: n for pair, n in votes.items() if pair[0] != pair[1]}
    # Pairs and a ring that vote for nobody else, and a chain that ends.
    votes |= {("x", "y"): 1, ("y", "x"): 3, ("r1", "r2"): 1, ("r2", "r3"): 1, ("r3", "r1"): 1, ("c1", "c2"): 1, ("c2", "c3"): 1}
    df = spark.createDataFrame([(*pair, n) for pair, n in votes.items()], "voter string, by string, votes long")
    check_influence(author_influence(df), votes)
    assert author_influence(df.limit(0)).count() == 0


def test_votes(spark):
    rows = [(1, "a", None, None, None), (2, "b", 1, None, None), (2, "b", 1, None, None), (3, "a", 1, None, None), (4, "A", 1, None, None),
            (5, "c", 1, True, None), (6, "b", 5, None, None), (7, None, 1, None, None), (8, "b", 7, None, None), (9, "b", 99, None, None),
            (10, "b", 3, None, None), (11, "d", 2, None, None), (11, None, None, None, True)]
    posts = spark.createDataFrame(rows, "id long, by string, parent long, deleted boolean, dead boolean")
    assert {tuple(r) for r in reply_votes(posts).collect()} == {("b", "a", 2), ("A", "a", 1)}


def test_influence_job(spark, sample_dir):
    votes = {(r["voter"], r["by"]): r["votes"] for r in reply_votes(Archive(spark, sample_dir).posts()).collect()}
    check_influence(jobs.author_influence(spark, sample_dir), votes)
