"""Hard negatives against a comparison of all rows, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from skein.llm import queries
from skein.llm.hard_negatives import RTree, hard_negatives


def brute(rows, anchors, positives, negatives, percent=(30, 90)):
    """{(anchor, positive): [(negative, score)]} from distinct (id, label, vector) rows."""
    out = {}
    for a, label, x in anchors:
        scores = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows)
        for minus, p, _ in [s for s in scores if s[2] == label and s[1] != a][:positives]:
            near = [(i, -s) for s, i, other in scores if other != label and percent[0] * -minus <= 100 * -s <= percent[1] * -minus]
            out[a, p] = near[:negatives]
    return {key: near for key, near in out.items() if near}


def by_pair(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        out.setdefault((r["anchor_id"], r["positive_id"]), []).append((r["negative_id"], int(r["negative_score"])))
        assert r["rank"] == len(out[r["anchor_id"], r["positive_id"]])
    return out


@pytest.mark.parametrize("n,leaf", [(1, 4), (4, 4), (5, 4), (1000, 7), (3000, 128)])
def test_tree_search(n, leaf):
    rng = np.random.default_rng(n)
    x = rng.integers(-9, 10, (n, 3)).astype(float)
    ids = rng.permutation(n)
    tree = RTree(ids, ids % 2, x, leaf)
    assert sorted(tree.ids) == list(range(n))
    for _ in range(20):
        q, k, most = rng.integers(-9, 10, 3).astype(float), int(rng.integers(1, 12)), float(rng.integers(-50, 200))
        got = tree.search(q, tree.labels == 0, k, -100, most, {})
        want = sorted((-s, i) for i, s in zip(ids, x @ q) if i % 2 == 0 and -100 <= s <= most)[:k]
        assert [(-s, i) for i, s in zip(*got)] == want


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_hard_negatives(spark, block_rows):
    rng = np.random.default_rng(4)
    x = rng.integers(-20, 21, (500, 5)).astype(float)
    x[100:300] = x[100]  # a group of equal vectors, larger than a block
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(x)] + [(900, 7, x[0].tolist())]
    odd = [(901, None, x[0].tolist()), (902, 1, None), (903, 1, [1.0, None, 0.0, 0.0, 0.0]), (904, 1, [float("inf")] * 5),
           (905, 1, [2.0]), (None, 1, x[0].tolist()), rows[3], rows[100]]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").repartition(3)
    got = hard_negatives(df, df.filter("vec_id % 20 = 0 or vec_id > 890"), positives=3, negatives=4, block_rows=block_rows)
    assert by_pair(got.collect()) == brute(rows, [r for r in rows if r[0] % 20 == 0], 3, 4)
    assert hard_negatives(df.limit(0), df.limit(0)).count() == 0


def test_job(spark, tmp_path):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 8)).astype(np.float32)
    rows = [(i, i % 10, v.tolist()) for i, v in enumerate(x)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    own = [(i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.array(v))) for i, label, v in rows]
    got = queries.mined_negatives(spark, str(tmp_path)).collect()
    assert by_pair(got) == brute(own, [r for r in own if r[0] % 100 == 0], 5, 10)
    assert all(r["positive_score"] == np.dot(own[r["anchor_id"]][2], own[r["positive_id"]][2]) for r in got)
