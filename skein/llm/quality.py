"""Text quality by a factorisation machine.

The inputs are hashed words, statistics of the text's structure and its size.  The
machine adds a weight per input and an inner product per pair of inputs; the sum over
pairs is taken as half of (square of the sum - sum of the squares) per factor, so a
text is scored in time linear in its words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skein.llm.textbytes import pieces, span_hashes, word_spans

#: Labelled documents that the machine is fitted on, at most: those with the smallest
#: hashes of their ids.
TRAIN_DOCS = 8000
WORD_BUCKETS = 1 << 15
BINS = 16
FACTORS = 4
EPOCHS = 12
#: Score from which a text counts as good.
THRESHOLD = 0.7

_BYTE_KINDS = np.zeros((4, 256), np.float32)
_BYTE_KINDS[0, [*range(65, 91), *range(97, 123), *range(128, 256)]] = 1  # letters
_BYTE_KINDS[1, 48:58] = 1  # digits
_BYTE_KINDS[2, [b for b in range(33, 127) if not chr(b).isalnum()]] = 1  # punctuation
_BYTE_KINDS[3, [10, 13]] = 1  # line ends


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start of each text's inputs, input numbers, values), one start more than texts."""
    n = len(texts)
    data, starts, ends, first = word_spans(texts)
    words = span_hashes(data, starts, ends)
    count = np.diff(first)
    own = np.repeat(np.arange(n), count)
    cell, times = np.unique(own * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    row = cell // WORD_BUCKETS
    value = np.sqrt(times / count[row]).astype(np.float32)

    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum([0, *(sizes[:-1] + 1)])
    many, size = np.maximum(count, 1), np.maximum(sizes, 1)
    repeats = np.bincount(own[1:], weights=(words[1:] == words[:-1]) & (own[1:] == own[:-1]), minlength=n)
    stats = [np.add.reduceat(kind[data], begins) / size for kind in _BYTE_KINDS]
    stats[3] = np.sqrt(stats[3])
    stats += [
        np.bincount(row, minlength=n) / many,  # different words
        repeats / many,
        np.bincount(own, weights=ends - starts, minlength=n) / many / 16,  # length of words
        np.bincount(own, weights=_BYTE_KINDS[2][data[ends - 1]], minlength=n) / many,  # words that end in punctuation
        np.bincount(own, weights=_BYTE_KINDS[2][data[starts]], minlength=n) / many,
        np.log1p(sizes) / 16,
    ]
    bins = np.minimum(np.array(stats).T * BINS, BINS - 1).astype(np.int64) + np.arange(len(stats)) * BINS
    row = np.concatenate([row, np.repeat(np.arange(n), len(stats))])
    index = np.concatenate([cell % WORD_BUCKETS, bins.ravel() + WORD_BUCKETS])
    value = np.concatenate([value, np.full(bins.size, 0.5, np.float32)])
    order = np.argsort(row, kind="stable")
    return np.searchsorted(row[order], np.arange(n + 1)), index[order], value[order]


class FactorisationMachine:
    """Logistic factorisation machine, fitted by Adagrad on small batches."""

    def __init__(self, size: int = WORD_BUCKETS + 10 * BINS, seed: int = 1):
        # Column 0 holds the weights, the others the factors.
        self.table = np.zeros((size, 1 + FACTORS), np.float32)
        self.table[:, 1:] = np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS))
        self.bias = 0.0

    def _sums(self, begin: np.ndarray, index: np.ndarray, value: np.ndarray) -> tuple:
        terms = self.table[index] * value[:, None]
        total = np.add.reduceat(terms, begin[:-1])
        squares = np.add.reduceat(terms[:, 1:] ** 2, begin[:-1])
        return terms, total, self.bias + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(1)

    def score(self, begin: np.ndarray, index: np.ndarray, value: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(begin, index, value)[2], -30, 30)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rate: float = 0.1) -> None:
        seen, rng = np.full(self.table.shape, 1e-6, np.float32), np.random.default_rng(2)
        self.bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), 64):
                part = order[at:at + 64]
                begin = np.cumsum([0, *(len(rows[i][0]) for i in part)])
                index, value = (np.concatenate([rows[i][k] for i in part]) for k in (0, 1))
                terms, total, raw = self._sums(begin, index, value)
                error = np.repeat((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[part]) / len(part), np.diff(begin))
                slope = np.repeat(total, np.diff(begin), axis=0) - terms
                slope[:, 0] = 1
                slope *= (error * value)[:, None]
                order_in = np.argsort(index, kind="stable")
                cells, first = np.unique(index[order_in], return_index=True)
                step = np.add.reduceat(slope[order_in], first) + 1e-6 * self.table[cells]
                seen[cells] += step ** 2
                self.table[cells] -= rate * step / np.sqrt(seen[cells])


def fit_quality(docs: DataFrame, labels: DataFrame, *, train_docs: int = TRAIN_DOCS) -> FactorisationMachine | None:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    A document labelled twice takes the lower label.  Without labelled documents
    there is no machine: the result is None."""
    marks = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    marked = docs.select("doc_id").join(marks, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs)
    sample = docs.select("doc_id", "text").join(F.broadcast(marked.distinct()), "doc_id").select("text", "quality")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            begin, index, value = features(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column("quality").cast(pa.int32()), pa.ListArray.from_arrays(begin.astype(np.int32), index.astype(np.int32)),
                 pa.ListArray.from_arrays(begin.astype(np.int32), value)], names=["quality", "index", "value"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, marks = [], []
        for batch in batches:
            marks += batch.column(0).to_pylist()
            rows += [(i.values.to_numpy(), v.values.to_numpy()) for i, v in zip(batch.column(1), batch.column(2))]
        if rows:
            machine = FactorisationMachine()
            machine.fit(rows, np.array(marks, np.float32))
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(machine)]})

    inputs = sample.mapInArrow(read, "quality int, index array<int>, value array<float>")
    # train_docs bounds this task; sorted rows give the same machine in every run.
    model = inputs.repartition(1).sortWithinPartitions(*inputs.columns).mapInArrow(fit, "model binary").first()
    return pickle.loads(model[0]) if model else None


def score_quality(docs: DataFrame, machine: FactorisationMachine | None) -> DataFrame:
    """All columns of ``docs`` and ``score``, from 0 to 1; higher is better.

    A null text counts as empty; empty texts have a score too.  Without a machine
    nothing speaks against a text, so every score is 1.  An input column named
    ``score`` is replaced."""
    docs = docs.drop("score")
    if machine is None:
        return docs.withColumn("score", F.lit(1.0))

    @F.pandas_udf("double")
    def score(text):
        import pandas as pd
        batch = pa.RecordBatch.from_arrays([pa.array(text, pa.string())], names=["text"])
        parts = [machine.score(*features(texts)) for _, texts in pieces([batch])]
        return pd.Series(np.concatenate(parts) if parts else np.empty(0), dtype="float64")

    return docs.withColumn("score", score("text"))
