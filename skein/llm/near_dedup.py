"""Near duplicates: documents whose word shingles are almost the same.

Each text gets a signature of minimum hashes.  Documents are posted under the values
of their signature coordinates, taken several at a time, and those that meet under a
posting form a neighbourhood.  Within a neighbourhood the collisions of the single
coordinates are counted, and pairs above a match threshold are confirmed on their full
shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skein.llm.graph import components
from skein.llm.textbytes import mix, pieces, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 128
#: Postings per document, and coordinates that two documents must share to meet in one.
POSTINGS, POSTING_COORDINATES = 40, 6
#: A neighbourhood with more documents or shingles is compared block by block.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 1_000_000

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(1, 1 << 32, COORDINATES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)
_CHOSEN = np.array([_RNG.choice(COORDINATES, POSTING_COORDINATES, replace=False) for _ in range(POSTINGS)])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest hash of each non-empty set under every hash function, one row per set."""
    begins = np.cumsum([0, *map(len, sets[:-1])])
    members = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), COORDINATES), np.uint32)
    for i in range(COORDINATES):
        out[:, i] = np.minimum.reduceat(members * _FACTORS[i] + _SHIFTS[i], begins)
    return out


def postings(signature: np.ndarray) -> np.ndarray:
    """The posting keys of each signature."""
    keys = np.arange(POSTINGS, dtype=np.uint64) * np.ones((len(signature), 1), np.uint64)
    for i in range(POSTING_COORDINATES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, _CHOSEN[:, i]])
    return keys.view(np.int64)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            sets = shingle_sets(texts, width)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = postings(signatures([sets[i] for i in full])) if full else np.empty((0, POSTINGS), np.int64)
            count = np.zeros(len(texts), np.int64)
            count[full] = POSTINGS
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.ListArray.from_arrays(np.cumsum([0, *count], dtype=np.int32), keys.ravel())],
                names=["doc_id", "n_shingles", "set_key", "postings"])

    return run, "doc_id long, n_shingles long, set_key binary, postings array<long>"


def link_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the number of the first set that a chain of links leads to.

    Sets are linked when intersection / union is ``similarity`` at least.  Only pairs
    that are not yet joined by a chain are looked at; of these, pairs with too few
    colliding coordinates are skipped (the threshold is six standard deviations below
    the expected number), and the rest are confirmed on the full sets."""
    n = len(sets)
    label = np.arange(n)
    if n < 2:
        return label
    signature = signatures(sets)
    spread = math.sqrt(similarity * (1 - similarity) * COORDINATES)
    threshold = max(1, math.floor(similarity * COORDINATES - 6 * spread))
    prefix = COORDINATES - threshold + 1  # a pair above the threshold collides in these
    size = np.array([len(s) for s in sets])
    begins = np.cumsum([0, *size])
    members = np.concatenate(sets)
    values, places, times = np.unique(members, return_inverse=True, return_counts=True)
    # Members that no other set here has can't be in any intersection.
    shared = np.add.reduceat(times[places] > 1, begins[:-1])
    inside = np.zeros(len(values), bool)
    for x in range(1, n):
        most = np.minimum(shared[:x], shared[x])
        others = np.flatnonzero((label[:x] != label[x]) & (most >= similarity * (size[:x] + size[x] - most) - 1e-6))
        others = others[(signature[others, :prefix] == signature[x, :prefix]).any(1)]
        others = others[(signature[others] == signature[x]).sum(1) >= threshold]
        if not len(others):
            continue
        own = places[begins[x]:begins[x + 1]]
        inside[own] = True
        for at in range(0, len(others), 256):
            part = others[at:at + 256]
            part = part[label[part] != label[x]]
            if not len(part):
                continue
            both = np.add.reduceat(inside[np.concatenate([places[begins[y]:begins[y + 1]] for y in part])].astype(np.int64),
                                   np.cumsum([0, *size[part[:-1]]]))
            # Whole numbers decide, so a pair right at the limit counts.
            linked = part[np.round(both * 10_000) >= np.round(similarity * 10_000) * (size[part] + size[x] - both)]
            if len(linked):
                old = np.unique(np.append(label[linked], label[x]))
                label[np.isin(label, old)] = old[0]
        inside[own] = False
    return label


def _compare(width: int, similarity: float):
    """Task function over rows sorted by neighbourhood and block pair: links found."""
    def links(ids: list[int], texts: list[bytes], whole: bool) -> pa.RecordBatch:
        own = dict(zip(ids, texts))  # a repeated row counts once
        ids = sorted(own)
        label = link_sets(shingle_sets([own[i] for i in ids], width), similarity)
        rows = [(ids[i], ids[j], whole) for i, j in enumerate(label.tolist()) if i != j]
        a, b, w = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(w, pa.bool_())],
                                          names=["a", "b", "whole"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, texts = None, [], []
        for part, found in pieces(batches):
            keys = zip(*(part.column(c).to_pylist() for c in ("root", "i", "j")))
            for k, doc, text in zip(keys, part.column("doc_id").to_pylist(), found):
                if k != key:
                    if len(ids) > 1:
                        yield links(ids, texts, key[1] == key[2])
                    key, ids, texts = k, [], []
                ids.append(doc)
                texts.append(text)
        if len(ids) > 1:
            yield links(ids, texts, key[1] == key[2])

    return run, "a long, b long, whole boolean"


def near_duplicates(docs: DataFrame, *, similarity: float = SIMILARITY, width: int = SHINGLE_WORDS,
                    block_docs: int = BLOCK_DOCS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when the distinct runs of ``width`` words they share are at
    least ``similarity`` of all they have together.  ``component_id`` is the smallest id
    that a chain of links leads to, and ``kept`` marks the document that has it.  A text
    with fewer words has its whole word sequence as its one run; a null text or one
    without words has none and is linked with nothing.  Repeated rows get equal results;
    rows without an id are linked with nothing and kept.

    Documents with equal sets are compared once.  A neighbourhood too large for one task
    is split into blocks, and each two blocks meet in a task of their own; only links
    that join something leave a task, never all pairs."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    run, schema = _sketch(width)
    sketches = docs.mapInArrow(run, schema).checkpoint()

    # One document stands for all with the same set.
    named = sketches.filter("n_shingles > 0 and doc_id is not null")
    sets = named.groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "postings")).alias("s")).select("set_key", "s.*").checkpoint()
    posted = sets.select("doc_id", F.explode("postings").alias("posting"))
    first = posted.groupBy("posting").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    met = posted.join(first, "posting").filter("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    near = components(met)
    near = near.union(near.select(F.col("root").alias("node"), "root").distinct())

    sized = near.join(sets.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / block_docs), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda o: o != F.col("own")),
                    lambda o: F.struct(F.least(o, F.col("own")).alias("i"), F.greatest(o, F.col("own")).alias("j"))))
    placed = near.join(blocks, "root").withColumn("own", own).select(F.col("node").alias("doc_id"), "root", pairs.alias("pairs"))
    rows = docs.join(placed, "doc_id").select("doc_id", "text", "root", F.explode("pairs").alias("pair")).select(
        "doc_id", "text", "root", "pair.i", "pair.j")
    run, schema = _compare(width, similarity)
    links = rows.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j").mapInArrow(run, schema).checkpoint()

    # Links of undivided neighbourhoods already lead to the smallest id.
    done = links.filter("whole").select(F.col("a").alias("node"), F.col("b").alias("root"))
    split = links.filter("not whole").select("a", "b")
    joined = done if split.isEmpty() else done.union(components(split))
    classes = sets.select("set_key", F.col("doc_id").alias("node")).join(joined, "node", "left").select(
        "set_key", F.coalesce("root", "node").alias("component_id"))
    out = sketches.drop("postings").join(classes, "set_key", "left")
    smallest = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    out = out.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce(smallest, "doc_id")))
    return out.select("doc_id", "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept"))
