"""Log-probabilities of texts under a hashed maximum-entropy model.

Every word that occurs often enough is predicted by itself: classes of words are split into
halves of about equal use until single words are left, and the probability of a word is that
of all choices that lead to it.  Each choice starts from the share of each half and is
corrected by hashed features of the words before: single words, pairs, and words further back
with those between skipped.  So a step of the training touches a dozen choices, not the whole
vocabulary.  Rare words share classes by their last letters, within which their counts decide,
so words never seen have a probability too.

Text is split into words as in ``textbytes``, and each text closes with an end token.
Words are told apart by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from skein.llm.textbytes import mix, pieces, span_hashes, word_spans

#: Classes of rare words by ending, and how often a word occurs that is predicted by itself.
ENDINGS, LEAST_COUNT = 256, 4
#: Weights of all features at all choices, and how many of them are exchanged as one row.
WEIGHT_BITS = 22
BLOCK = 1 << 16
#: Choices are grouped by so many levels.  A feature's weights at a group lie side by side and share a step size.
LEVELS = 4
ROW = 1 << LEVELS
#: Counts of the most frequent tokens, at most so many, go to every task; those of all
#: others are joined.
HEAD_TOKENS = 1 << 19
ROUNDS = 1
#: A task learns on about so many tokens or more, since each one returns a model of its own.
TASK_TOKENS = 3_000_000
FIRST_BATCH, BATCH, RATE = 256, 1024, np.float32(0.25)

END = np.uint64(0xE5D0F7E47)
COUNTS = "token long, ending int, count long"


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token, class by ending, first token of each text) with an end token after each text."""
    data, starts, ends, first = word_spans(texts)
    words = span_hashes(data, starts, ends)
    tail = data[ends - 1].astype(np.uint64) * np.uint64(257) + np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)], 0)
    ending = (mix(tail) % np.uint64(ENDINGS)).astype(np.int32)
    places = first[1:]
    return np.insert(words, places, END), np.insert(ending, places, 0), first + np.arange(len(first))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in pieces(batches):
        token, ending, _ = tokens(texts)
        own, at, times = np.unique(token, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(ending[at]), pa.array(times.astype(np.int64))],
                                         names=["token", "ending", "count"])


#: The choices of a group are numbered as in a heap; number 0 is free.  For each place where a path
#: leaves the group: the choices that lead there, and whether each goes right.
SLOTS = np.arange(2 * ROW) >> np.arange(1, LEVELS + 1)[:, None]
RIGHT = ((np.arange(2 * ROW) >> np.arange(LEVELS)[:, None] & 1) | (SLOTS == 0)).astype(np.float32)


class ClassModel:
    """Choices between halves of a class, down to single words and to classes of rare ones.

    ``token`` has the counted tokens in order, of which those with a ``count`` of ``least`` or
    more are predicted by themselves; ``rest`` is the mass of all others by ending."""

    def __init__(self, token: np.ndarray, count: np.ndarray, rest: np.ndarray, least: int = LEAST_COUNT):
        own = np.flatnonzero(count >= least)
        mass = np.concatenate([rest, count[own] + 0.5])
        order = np.argsort(-mass, kind="stable")
        place = np.empty(len(mass), np.int32)
        place[order] = np.arange(len(mass))
        self.token, self.by_ending = token, place[:len(rest)]
        self.place = np.full(len(token), -1, np.int32)  # of tokens predicted by themselves
        self.place[own] = place[len(rest):]
        self.members, self.weights = len(mass), np.zeros(1 << WEIGHT_BITS, np.float32)
        self.mass = np.append(0, np.cumsum(mass[order]))
        # Most tokens are found by their last bits alone; of those that share them, the most frequent one is.
        self.quick = np.zeros(1 << 20, np.int32)
        by_count = np.argsort(count, kind="stable")
        self.quick[token[by_count] & np.uint64(len(self.quick) - 1)] = by_count

    def find(self, token: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(member, row among the counted tokens, whether it is counted) of each token."""
        if not len(self.token):
            return self.by_ending[ending], np.zeros(len(token), np.int64), np.zeros(len(token), bool)
        at = self.quick.take((token & np.uint64(len(self.quick) - 1)).view(np.int64))
        known = self.token.take(at) == token
        other = np.flatnonzero(~known)
        at[other] = np.minimum(np.searchsorted(self.token, token[other]), len(self.token) - 1)
        known[other] = self.token[at[other]] == token[other]
        place = np.where(known, self.place.take(at), -1)
        return np.where(place < 0, self.by_ending[ending], place), at, known

    def to_learn(self) -> ClassModel:
        """Copy with weights of its own, ready to learn.

        ``astype`` also gives them numpy's own type object: to an array that came by pickle, as a
        task's model does, ``np.add.at`` adds some 25 times slower."""
        own = copy(self)
        own.weights = self.weights.astype(np.float32)
        own.open_paths()
        return own

    def open_paths(self) -> None:
        """List the groups of choices that lead to each member; every task does this for itself."""
        total, groups, level = self.mass, 0, 0
        low, high = np.array([0]), np.array([self.members])
        member, leaf = np.arange(self.members), np.ones(self.members, np.int64)
        steps, bias = [], []
        while len(low):
            if level % LEVELS == 0:
                group, slot = groups + np.arange(len(low)), np.ones(len(low), np.int64)
                groups += len(low)
            cut = np.clip(np.searchsorted(total, (total[low] + total[high]) / 2), low + 1, high - 1)
            bias.append((ROW * group + slot, np.log((total[high] - total[cut]) / (total[cut] - total[low]))))
            size = high - low
            leaf = 2 * leaf + (member >= np.repeat(cut, size))
            low, high = np.stack([low, cut], 1).ravel(), np.stack([cut, high], 1).ravel()
            own, group, slot = np.repeat(group, size), np.repeat(group, 2), 2 * np.repeat(slot, 2) + np.tile([0, 1], len(cut))
            more = high - low > 1
            level += 1
            going = np.repeat(more, high - low)
            out = ~going if level % LEVELS else np.ones(len(member), bool)
            steps.append((member[out], 2 * ROW * own[out] + leaf[out]))
            member, leaf = member[going], leaf[going] if level % LEVELS else np.ones(going.sum(), np.int64)
            low, high, group, slot = low[more], high[more], group[more], slot[more]
        # A free number is passed for certain.
        self.bias = np.full(ROW * groups, 100, np.float32)
        for at, value in bias:
            self.bias[at] = value
        member, step = (np.concatenate(c) for c in zip(*steps))
        self.path = step[np.argsort(member, kind="stable")].astype(np.int32)
        self.groups = np.bincount(member, minlength=self.members)
        self.start = np.cumsum(self.groups) - self.groups

    @staticmethod
    def features(token: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Hashes of the features of each token: the word before, the pair before, and the
        second and third word back alone."""
        place = np.arange(len(token)) - np.repeat(first[:-1], np.diff(first))
        back = [np.where(place >= i, np.roll(token, i), np.uint64(i)) for i in (1, 2, 3)]
        keys = [back[0], mix(back[0] + np.uint64(5)) + back[1], back[1] ^ np.uint64(0xABCDEF), back[2] ^ np.uint64(0x123457)]
        return np.stack([(mix(k + np.uint64(i)) >> np.uint64(32)).astype(np.uint32) for i, k in enumerate(keys)]).T

    def choices(self, features: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All choices that lead to the tokens, by level and group: (first group of each token, rows
        of weights by feature, weights, whether the right half is chosen, its log-odds)."""
        groups = self.groups[members]
        first = np.cumsum(groups) - groups
        at = np.repeat(np.arange(len(members)), groups)
        step = self.path.take(np.arange(len(at)) + (self.start[members] - first).take(at))
        group, leaf = step >> LEVELS + 1, step & 2 * ROW - 1
        rows = features.T.take(at, 1)
        rows ^= group.view(np.uint32) * np.uint32(0x9E3779B1)
        rows *= np.uint32(0x85EBCA6B)
        rows >>= np.uint32(32 + LEVELS - WEIGHT_BITS)
        rows = rows.astype(np.int64)
        slots = SLOTS.take(leaf, 1)
        cells = (rows << LEVELS) + slots[:, None]
        return first, rows, cells, RIGHT.take(leaf, 1), self.bias.take(slots + (group << LEVELS)) + self.weights.take(cells).sum(1)

    def log_probability(self, features: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token's member."""
        first, _, _, right, odds = self.choices(features, members)
        lost = np.maximum((1 - 2 * right) * odds, 0).sum(0) + np.log((1 + np.exp(-np.abs(odds))).prod(0))
        return -np.add.reduceat(lost, first)

    def learn(self, features: np.ndarray, members: np.ndarray, seen: np.ndarray) -> None:
        """One gradient step (Adagrad by row) on a batch; ``seen`` collects squared errors."""
        _, rows, cells, right, odds = self.choices(features, members)
        error = right - 1 / (1 + np.exp(-odds))
        np.add.at(seen, rows.ravel(), np.tile((error * error).sum(0), len(rows)))
        np.add.at(self.weights, cells.ravel(), (error[:, None] * (RATE / np.sqrt(seen.take(rows)))).ravel())


LEARNED = "block int, cells binary, used binary, weights binary"


def _learned(block: int, cells: np.ndarray, used: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    """Weights of a block: their places in it, their use and their values."""
    columns = [cells.astype(np.uint16), used.astype(np.float32), weights.astype(np.float32)]
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                                      names=["block", "cells", "used", "weights"])


def _learn(model: ClassModel):
    """Task function: learn on a partition's texts, return the changed weights and their use."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.to_learn()
        seen, learned = np.ones(len(own.weights) // ROW, np.float32), 0
        for _, texts in pieces(batches):
            token, ending, first = tokens(texts)
            features, members = own.features(token, first), own.find(token, ending)[0]
            at = 0
            while at < len(features):
                size = min(BATCH, FIRST_BATCH + learned // 8)  # the first steps are many and small
                own.learn(features[at:at + size], members[at:at + size], seen)
                at, learned = at + size, learned + size
        for block, start in enumerate(range(0, len(own.weights), BLOCK)):
            cells = np.flatnonzero(own.weights[start:start + BLOCK] != model.weights[start:start + BLOCK])
            if len(cells):
                yield _learned(block, cells, seen[(start + cells) // ROW] - 1, own.weights[start + cells])

    return run, LEARNED


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of each weight over the tasks that used it, by its use."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, *columns in zip(*(c.to_pylist() for c in batch.columns)):
            cells, used, weights = (np.frombuffer(c, kind) for c, kind in zip(columns, (np.uint16, np.float32, np.float32)))
            total = sums.setdefault(block, np.zeros((2, BLOCK)))
            total[0, cells] += used
            total[1, cells] += used * weights
    for block, (used, total) in sums.items():
        cells = np.flatnonzero(used)
        yield _learned(block, cells, used[cells], total[cells] / used[cells])


def score_texts(docs: DataFrame, training: DataFrame, *, head_tokens: int = HEAD_TOKENS, rounds: int = ROUNDS) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) by a model of all texts of ``training``.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score): the tokens of
    the text with its end token, those that occur in training, and the base-10
    log-probability of the text by smoothed token counts alone and by the model.
    Unknown words have the smoothed share of a token never seen.

    Each round, every task takes gradient steps on its own part of the training texts,
    and the weights are averaged by their use.  A null text is empty; repeated
    rows are scored one by one.  Without training texts the model is uniform over the
    classes of rare words."""
    training = training.select("text")
    counts = training.mapInArrow(_count, COUNTS).groupBy("token").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")).checkpoint()
    total, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    floor = total + 0.5 * (kinds + 1)

    # The smallest count whose tokens, with all more frequent ones, still fit the head.
    sizes = sorted(counts.groupBy("count").agg(F.count("*")).collect(), reverse=True)
    fits = np.flatnonzero(np.cumsum([n for _, n in sizes]) <= head_tokens)
    least = sizes[fits[-1]][0] if len(fits) else total + 1
    head = counts.filter(F.col("count") >= least).select("token", "count").toPandas()
    head_token, head_count = head["token"].to_numpy(np.int64).view(np.uint64), head["count"].to_numpy(np.int64)
    order = np.argsort(head_token)
    head_token, head_count = head_token[order], head_count[order]

    # Each class of rare words also holds the share of one word never seen.
    single = max(least, LEAST_COUNT)
    rest = np.full(ENDINGS, 0.5)
    for r in counts.filter(F.col("count") < single).groupBy("ending").agg((F.sum("count") + 0.5 * F.count("*")).alias("mass")).collect():
        rest[r["ending"]] += r["mass"]
    model = ClassModel(head_token, head_count, rest, single)

    for _ in range(rounds):
        texts = training.coalesce(max(1, total // TASK_TOKENS))
        learned = texts.mapInArrow(*_learn(model)).repartition("block").mapInArrow(_average, LEARNED)
        for r in learned.select("block", "cells", "weights").toLocalIterator():
            model.weights[r["block"] * BLOCK + np.frombuffer(r["cells"], np.uint16).astype(np.int64)] = np.frombuffer(r["weights"], np.float32)

    head_log, rest_log, single_log = np.log10(np.append(head_count, 0) + 0.5), np.log10(rest), np.log10(single)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        own = copy(model)
        own.open_paths()
        for part, texts in pieces(batches):
            token, ending, first = tokens(texts)
            features, (members, at, known) = own.features(token, first), own.find(token, ending)
            base = np.where(known, head_log[at], 0.0)
            by_class = np.concatenate([own.log_probability(features[i:i + BATCH], members[i:i + BATCH])
                                       for i in range(0, len(token), BATCH)]) / np.log(10)
            by_class -= np.where(base >= single_log, base, rest_log[ending]) - np.log10(floor)
            doc = np.repeat(np.arange(len(texts)), np.diff(first))
            unknown = np.append(0, np.cumsum(np.bincount(doc[~known], minlength=len(texts)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(len(texts))), part.column("doc_id"), pa.array(np.diff(first)),
                pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])), pa.array(np.add.reduceat(base, first[:-1])),
                pa.array(np.add.reduceat(by_class, first[:-1])),
                pa.ListArray.from_arrays(unknown, token[~known].view(np.int64))],
                names=["row", "doc_id", "n_tokens", "head_known", "head_score", "by_class", "rest"])
            row += len(texts)

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, head_known long, head_score double, by_class double, rest array<long>").checkpoint()
    others = scored.select("row", F.explode("rest").alias("token")).join(counts.select("token", "count"), "token", "left")
    others = others.groupBy("row").agg(F.count("count").alias("known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("sum"))
    out = scored.drop("rest").join(others, "row", "left")
    base = F.col("head_score") + F.coalesce("sum", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(floor))
    return out.select("doc_id", "n_tokens", (F.col("head_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                      F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("by_class")).alias("score"))
