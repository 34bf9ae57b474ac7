"""Hard negatives: rows of another label that score nearly as high as a row of the same one.

The vectors are dealt into blocks, and a task packs each block into an R-tree by
sort-tile-recursive: sorted and cut along one coordinate after the other, neighbours share
a box.  A box bounds the inner product of a query with all its vectors, coordinate by
coordinate.  Boxes wait in a queue, the highest bound first, and are passed over if no
vector in them can lie in the wanted range of scores or reach the k-th best found.
Every query visits all blocks, so results are exact.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from skein.llm.whitening import usable_vectors

#: Vectors in a block, in a leaf of its tree, and boxes in a box.
BLOCK_ROWS, LEAF_ROWS, FANOUT = 10_000, 128, 16
#: Vectors looked at to choose the coordinate that parts the blocks, which affects speed alone.
SAMPLE_ROWS = 1000


class RTree:
    """Vectors packed into nested boxes; ``levels`` holds their corners, from the leaves up."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = np.concatenate([*self._tiles(vectors, np.arange(len(ids)), np.argsort(-vectors.var(0)), leaf_rows)])
        self.ids, self.labels, self.vectors, self.leaf_rows = ids[order], labels[order], vectors[order], leaf_rows
        starts = np.arange(0, len(ids), leaf_rows)
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    @staticmethod
    def _tiles(vectors: np.ndarray, rows: np.ndarray, axes: np.ndarray, leaf_rows: int) -> Iterator[np.ndarray]:
        """``rows`` in the order of the leaves: slabs along the first axis, each cut along the next."""
        leaves = -(-len(rows) // leaf_rows)
        rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
        if leaves == 1 or len(axes) == 1:
            yield rows
            return
        slabs = int(np.ceil(leaves ** (1 / len(axes))))
        size = -(-leaves // slabs) * leaf_rows  # whole leaves
        for at in range(0, len(rows), size):
            yield from RTree._tiles(vectors, rows[at:at + size], axes[1:], leaf_rows)

    def search(self, query: np.ndarray, wanted: np.ndarray, k: int, least: float, most: float,
               scored: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` highest scores from ``least`` to ``most`` among the ``wanted``
        rows, ties by smaller id.  ``scored`` keeps the scores of leaves for the next search."""
        ids, scores, last = np.empty(0, np.int64), np.empty(0), -np.inf
        queue = [(-np.inf, len(self.levels) - 1, 0)]
        while queue:
            bound, level, node = heapq.heappop(queue)
            if -bound < last:
                break  # no box left reaches the k-th best
            if level:
                inner = slice(node * FANOUT, (node + 1) * FANOUT)
                low, high = (query * side[inner] for side in self.levels[level - 1])
                lowest, highest = np.minimum(low, high).sum(1), np.maximum(low, high).sum(1)
                slack = 1e-12 * (highest - lowest)  # for rounding, where entries aren't whole numbers
                for i in np.flatnonzero((lowest - slack <= most) & (highest + slack >= max(least, last))):
                    heapq.heappush(queue, (-min(highest[i] + slack[i], most), level - 1, node * FANOUT + int(i)))
                continue
            rows = slice(node * self.leaf_rows, (node + 1) * self.leaf_rows)
            if node not in scored:
                scored[node] = (self.vectors[rows] * query).sum(1)
            own = scored[node]
            near = np.flatnonzero((own >= max(least, last)) & (own <= most) & wanted[rows])
            if len(near):
                ids, scores = np.concatenate([ids, self.ids[rows][near]]), np.concatenate([scores, own[near]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                last = scores[-1] if len(ids) == k else -np.inf
        return ids, scores


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distinct(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row once; equal rows always share a block."""
    if len(np.unique(ids)) < len(ids):
        first = list({(i, label, x.tobytes()): row for row, (i, label, x) in enumerate(zip(ids, labels, vectors))}.values())
        ids, labels, vectors = ids[first], labels[first], vectors[first]
    return ids, labels, vectors


def _search(k: int, percent: tuple[int, int] | None):
    """Task function over rows sorted by block, the vectors before the queries.

    Without ``percent`` it finds the ``k`` best rows of the query's own label; with it, for each
    of the query's positives, those of other labels within these percentages of its score."""
    def answers(tree: RTree, query_id: int, label: int, query: np.ndarray, positives: list[dict] | None) -> Iterator[tuple]:
        same, scored = tree.labels == label, {}
        if percent is None:
            yield None, None, *tree.search(query, same & (tree.ids != query_id), k, -np.inf, np.inf, scored)
            return
        for positive in positives:
            # Bounds in whole numbers: a score is compared as 100 times itself.
            least, most = (share * positive["score"] for share in percent)
            if least <= most:
                found = tree.search(100 * query, ~same, k, least, most, scored)
                yield positive["vec_id"], positive["score"], found[0], found[1] / 100

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, tree, held = None, None, []
        for batch in batches:
            keys = list(zip(batch.column("tile").to_pylist(), batch.column("part").to_pylist(), batch.column("is_query").to_pylist()))
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            vectors, at, found = _matrix(batch.column("embedding")), 0, []
            for key, same in itertools.groupby(keys):
                rows = slice(at, at := at + len(list(same)))
                if key[:2] != block:
                    block, tree, held = key[:2], None, []
                if not key[2]:
                    held.append((ids[rows], labels[rows], vectors[rows]))
                elif held:
                    tree = tree or RTree(*_distinct(*(np.concatenate(x) for x in zip(*held))))
                    positives = batch.column("positives").slice(rows.start, rows.stop - rows.start).to_pylist()
                    for query in zip(ids[rows], labels[rows], vectors[rows], positives):
                        found += [(int(query[0]), *answer) for answer in answers(tree, *query) if len(answer[2])]
            if found:
                anchor, positive, score, near, scores = zip(*found)
                each = np.repeat(np.arange(len(found)), [len(x) for x in near])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()).take(pa.array(each)), pa.array(positive, pa.int64()).take(pa.array(each)),
                     pa.array(score, pa.float64()).take(pa.array(each)), pa.array(np.concatenate(near)), pa.array(np.concatenate(scores))],
                    names=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    return run, "anchor_id long, positive_id long, positive_score double, vec_id long, score double"


def hard_negatives(vectors: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(anchor_id, positive_id, positive_score, rank, negative_id, negative_score).

    Both tables have (vec_id, label, embedding); scores are inner products, and smaller ids come
    first in a tie.  The positives of an anchor are the ``positives`` best rows of its label other
    than itself.  For each, the result has the ``negatives`` best rows of other labels that score
    within ``percent`` of the positive; none if its score is negative.

    Rows without an id, a label or a usable vector (see ``usable_vectors``) take no part.  A
    repeated row counts once, and of different anchors under one id the smallest vector is taken."""
    def usable(df: DataFrame) -> DataFrame:
        return usable_vectors(df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                                        F.col("embedding").cast("array<double>").alias("embedding")).dropna(subset=["vec_id", "label"]))

    vectors = usable(vectors)
    sample = vectors.select("embedding").limit(SAMPLE_ROWS).collect()
    axis = int(np.var([r[0] for r in sample], axis=0).argmax()) if sample else 0
    place, blocks = F.get("embedding", F.lit(axis)), max(1, -(-vectors.count() // block_rows))
    cuts = vectors.agg(F.percentile_approx(place, [i / blocks for i in range(1, blocks)], 100 * blocks)).first()[0] if blocks > 1 else []
    tile = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < place)) if cuts else F.lit(0)
    vectors = vectors.withColumn("tile", tile)
    # Many equal vectors lie in one tile, which is then dealt out by id.
    tiles = vectors.groupBy("tile").agg(F.ceil(F.count("*") / (2 * block_rows)).cast("int").alias("parts"))
    held = vectors.join(F.broadcast(tiles), "tile").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    columns = ["tile", "part", "is_query", "vec_id", "label", "embedding", "positives"]
    no_positives = F.lit(None).cast("array<struct<vec_id: bigint, score: double>>").alias("positives")

    def search(asked: DataFrame, k: int, percent: tuple[int, int] | None) -> DataFrame:
        """The best rows of every block for every query."""
        asked = asked.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(F.broadcast(tiles), "tile")
        asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        rows = held.select("*", F.lit(False).alias("is_query"), no_positives).select(columns).union(
            asked.withColumn("is_query", F.lit(True)).select(columns))
        return rows.repartition("tile", "part").sortWithinPartitions("tile", "part", "is_query").mapInArrow(*_search(k, percent))

    def ranked(found: DataFrame, k: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    asked = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("_own")).select("vec_id", "_own.*")
    best = ranked(search(asked.select("*", no_positives), positives, None), positives, "anchor_id").groupBy(
        F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = search(asked.join(best, "vec_id"), negatives, percent)
    return ranked(found, negatives, "anchor_id", "positive_id", "positive_score").select(
        "anchor_id", "positive_id", "positive_score", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
