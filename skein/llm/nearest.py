"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors fall into cells: a few random projections, each cut into steps of one width.
A query visits its own cell and those around it in the order in which they are likeliest
to hold a near vector, in several tables, and ranks all vectors found there by their
exact inner product.  Vectors of very different length have cells of their own, and a
query that finds too few vectors is compared with all of them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: These give a recall of 0.95 on unit vectors of 64 dimensions whose nearest neighbours
#: are hardly nearer than the rest of their cluster, where a query has to visit most cells.
#: Vectors with close neighbours need far fewer probes.
TABLES, PROJECTIONS, WIDTH, PROBES = 2, 4, 2.0, 32
#: A cell with more vectors is split, and queries visit every part.
CELL_ROWS = 20_000

_STEPS = np.array(list(itertools.product((0, -1, 1), repeat=PROJECTIONS)))
#: Distance between the keys of the same cell in neighbouring ranges of length.
_RANGE_KEYS = TABLES * 4093 ** PROJECTIONS


class _Cells:
    """Cells of vectors in every table, apart for each range of length.

    ``longest`` has the length of the longest vector of each range in ascending order;
    the vectors of a range are scaled by it to a largest length of 1."""

    def __init__(self, dimension: int, longest: list[float], width: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.longest, self.width = np.array(longest), width
        # The last row belongs to a coordinate that gives all vectors length 1, so that
        # the largest inner product is the smallest distance.
        self.lines = rng.normal(size=(TABLES, dimension + 1, PROJECTIONS))
        self.shifts = rng.uniform(0, width, (TABLES, PROJECTIONS))

    def _places(self, x: np.ndarray, rest: np.ndarray) -> np.ndarray:
        return (np.einsum("nd,tdk->ntk", np.hstack([x, rest]), self.lines) + self.shifts) / self.width

    @staticmethod
    def _keys(cells: np.ndarray) -> np.ndarray:
        """A number for each cell; ``cells`` has tables and projections as last but one and last axis."""
        table = np.arange(TABLES).reshape(-1, *[1] * (cells.ndim - 3))
        out = np.broadcast_to(table, cells.shape[:-1]).astype(np.int64)
        for i in range(PROJECTIONS):
            out = out * 4093 + np.floor(cells[..., i]).astype(np.int64)
        return out

    def own(self, x: np.ndarray) -> np.ndarray:
        length = np.sqrt((x ** 2).sum(1, keepdims=True))
        # The longest vector of a range may come out longer by a rounding error.
        at = np.minimum(np.searchsorted(self.longest * (1 + 1e-9), length), len(self.longest) - 1)
        x, length = x / self.longest[at], length / self.longest[at]
        return self._keys(np.floor(self._places(x, np.sqrt(np.maximum(0, 1 - length ** 2))))) + at * _RANGE_KEYS

    def visited(self, x: np.ndarray, probes: int) -> np.ndarray:
        """Cells to visit in each range, likeliest first: the nearer the walls to cross, the likelier."""
        length = np.sqrt((x ** 2).sum(1, keepdims=True))
        place = self._places(x / length, np.zeros_like(length))[:, :, None, :]
        inside = place - np.floor(place)
        cost = (np.where(_STEPS == 0, 0, np.where(_STEPS > 0, 1 - inside, inside)) ** 2).sum(-1)
        steps = _STEPS[np.argsort(cost, axis=-1, kind="stable")[..., :probes]]
        return self._keys(np.floor(place) + steps)[..., None] + np.arange(len(self.longest)) * _RANGE_KEYS


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _distinct(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row once; equal rows always share a cell and its part."""
    if len(np.unique(ids)) < len(ids):
        first = list({(i, x.tobytes()): row for row, (i, x) in enumerate(zip(ids, vectors))}.values())
        ids, vectors = ids[first], vectors[first]
    return ids, vectors


def _search(k: int):
    """Task function over rows sorted by cell and part, the vectors before the queries."""
    def best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
        for at in range(0, len(queries), 128):
            scores = queries[at:at + 128] @ vectors.T
            scores[query_ids[at:at + 128, None] == ids] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
            for query_id, query, row, low in zip(query_ids[at:], queries[at:], scores, least):
                # Equal vectors must get equal scores, which the product of matrices doesn't promise.
                near = np.flatnonzero((row >= low - 1e-9 * (1 + abs(low)) if np.isfinite(low) else True) & np.isfinite(row))
                exact = (vectors[near] * query).sum(1)
                order = np.lexsort((ids[near], -exact))[:k]
                yield np.full(len(order), query_id), ids[near][order], exact[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, vectors = None, [], []
        for batch in batches:
            cell, part, is_query, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            x = _matrix(batch.column(4))
            cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (part[1:] != part[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            found = []
            for i, j in itertools.pairwise([0, *cuts.tolist(), len(cell)]):
                if (cell[i], part[i]) != key:
                    key, ids, vectors = (cell[i], part[i]), [], []
                if not is_query[i]:
                    ids.append(own[i:j])
                    vectors.append(x[i:j])
                elif ids:
                    ids, vectors = ([x] for x in _distinct(np.concatenate(ids), np.concatenate(vectors)))
                    found += best(ids[0], vectors[0], own[i:j], x[i:j])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["query_id", "vec_id", "score"])

    return run, "query_id long, vec_id long, score double"


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, k: int = 20, probes: int = PROBES,
                       width: float = WIDTH, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors of largest inner product found.

    Every query gets ``k`` vectors, or all if there are fewer.  Both tables have
    (vec_id, embedding).  A query is not its own neighbour; equal scores are ranked by vec_id.  Vectors that are null, zero or hold a null or a number that is
    not finite take no part, nor do those without an id or whose dimension is not the
    usual one.  A repeated vector counts once."""
    def usable(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        squares = F.aggregate(x, F.lit(0.0), lambda a, v: a + v * v)  # null or not finite if any component is
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("embedding"), squares.alias("squares")).filter(
            "vec_id is not null and squares > 0 and squares < double('infinity')").withColumn("size", F.size("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    dimension = vectors.agg(F.mode("size")).first()[0] or 1
    usual = F.col("size") == F.lit(dimension)
    vectors, queries = vectors.filter(usual), queries.filter(usual)
    steps = vectors.groupBy(F.floor(4 * F.log2("squares"))).agg(F.max("squares"), F.count("*")).collect()
    longest: list[float] = []
    for length in sorted((float(np.sqrt(r[1])) for r in steps), reverse=True):
        if not longest or length < longest[-1] / 2:  # lengths within a factor of about two share a range
            longest.append(length)
    cells = _Cells(dimension, longest[::-1] or [1.0], width)
    at_once = max(1, 1000 // len(cells.longest))

    def place(is_query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, at_once):
                    part = batch.slice(at, at_once)
                    x = _matrix(part.column("embedding"))
                    keys = (cells.visited(x, probes) if is_query else cells.own(x)).reshape(len(x), -1)
                    keys = [np.unique(row) for row in keys]
                    row = np.repeat(np.arange(len(x)), [len(own) for own in keys])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), *(part.column(c).take(pa.array(row)) for c in ("vec_id", "embedding"))],
                                                     names=["cell", "vec_id", "embedding"])
        return run, "cell long, vec_id long, embedding array<double>"

    def search(held: DataFrame, asked: DataFrame) -> DataFrame:
        """The best of each part of a cell, from (cell, part, vec_id, embedding) of vectors and queries."""
        columns = ["cell", "part", "is_query", "vec_id", "embedding"]
        both = held.withColumn("is_query", F.lit(False)).select(columns).union(asked.withColumn("is_query", F.lit(True)).select(columns))
        return both.repartition("cell", "part").sortWithinPartitions("cell", "part", "is_query").mapInArrow(*_search(k))

    def ranked(found: DataFrame) -> DataFrame:
        # A vector found in several tables has the same score and so the same rank.
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.dense_rank().over(order)).filter(F.col("rank") <= k).dropDuplicates(
            ["query_id", "rank"]).select("query_id", "rank", "vec_id", "score")

    part_of = lambda parts: F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("part")
    every_part = lambda parts: F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")
    held = vectors.select("vec_id", "embedding").mapInArrow(*place(False))
    asked = queries.select("vec_id", "embedding").mapInArrow(*place(True))
    parts = held.groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("parts"))
    near = ranked(search(held.join(parts, "cell").select("cell", part_of(F.col("parts")), "vec_id", "embedding"),
                         asked.join(parts, "cell").select("cell", every_part(F.col("parts")), "vec_id", "embedding"))).checkpoint()

    # The cells around a query may hold fewer than k vectors; then all vectors are compared.
    served = near.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(served, "vec_id", "left_anti").select("vec_id", "embedding")
    if short.isEmpty():
        return near
    blocks = F.lit(max(1, -(-sum(r[2] for r in steps) // cell_rows)))
    cell = F.lit(0).cast("long").alias("cell")
    exact = search(vectors.dropDuplicates(["vec_id", "embedding"]).select(cell, part_of(blocks), "vec_id", "embedding"),
                   short.select(cell, every_part(blocks), "vec_id", "embedding"))
    return near.join(served, near["query_id"] == served["vec_id"], "left_semi").union(ranked(exact))
