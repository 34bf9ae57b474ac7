"""Repeated passages: long byte strings that occur before in the corpus.

A suffix array over every position would be many times the size of the text, so only
sampled suffixes are sorted across the cluster.  Every window of ``length`` bytes picks
one start inside it, the one whose leading token (the next ``TOKEN`` bytes) has the
smallest hash.  Equal windows pick the same start, so they meet under one leading token.

1. Neighbouring windows with the same pick form a span.  Spans are range-partitioned by
   leading token and content between sampled splitters and sorted.  Equal spans repeat
   as a whole.  Spans that share the token but differ, and those at the edge of a
   partition, stay open.
2. The text of the open spans is dealt out by leading token.  There all their suffixes
   are sorted byte by byte, and equal neighbours are compared by place.  The windows of
   very frequent tokens are matched by two hashes instead, so that a passage with
   different text around it in each document needs no task that holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from skein.llm.textbytes import pieces, span_hashes

LENGTH = 100
TOKEN = 32
#: Open spans of a more frequent leading token are compared window by window.
FREQUENT = 5000
#: Suffixes that a task sorts at a time.
SORTED_AT_ONCE = 1_000_000


def _spans(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text number, start, windows, leading token, content) of all spans."""
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    windows = len(data) - length + 1
    if windows <= 0:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = np.arange(len(data) - TOKEN + 1)
    token = span_hashes(data, grams, grams + TOKEN)
    # The place in the low bits makes the first of equal tokens the smallest.
    best, width, want = (token >> np.uint64(28) << np.uint64(28)) | grams.astype(np.uint64), 1, length - TOKEN + 1
    while width < want:
        step = min(width, want - width)
        best, width = np.minimum(best[:-step], best[step:]), width + step
    text = np.repeat(np.arange(len(texts)), sizes)
    inside = np.flatnonzero(text[:windows] == text[length - 1:])
    if not len(inside):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    pick = best[inside]
    cut = np.flatnonzero((pick[1:] != pick[:-1]) | (text[inside[1:]] != text[inside[:-1]])) + 1
    first, last = inside[np.append(0, cut)], inside[np.append(cut, len(inside)) - 1]
    lead = token[(best[first] & np.uint64((1 << 28) - 1)).astype(np.int64)]
    begins = np.cumsum(sizes) - sizes
    return text[first], first - begins[text[first]], last - first + 1, lead, span_hashes(data, first, last + length)


def _sample(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            text, start, windows, lead, content = _spans(texts, length)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([
                pa.array(lead.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[text].astype(np.int64)),
                pa.array(start * 128 + windows)], names=["lead", "content", "doc_id", "place"])

    return run, "lead long, content long, doc_id long, place long"


def _resolve(length: int):
    """Task function over one sorted range of spans: those that repeat and those still open."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([(c, pa.int64()) for c in ("lead", "content", "doc_id", "place")]))
        lead, content, doc, place = (table.column(i).to_numpy() for i in range(4))
        if not len(lead):
            return
        new_lead = np.append(True, lead[1:] != lead[:-1])
        new = new_lead | np.append(True, content[1:] != content[:-1])
        group, span = np.cumsum(new_lead) - 1, np.flatnonzero(new)
        first = span[np.cumsum(new) - 1]
        # The same row twice is one place, not a repetition.
        repeats = (doc != doc[first]) | (place != place[first])
        # A neighbouring range may hold more spans of the outermost tokens.
        many = np.bincount(group[span]) > 1
        many[[0, -1]] = True
        at = np.flatnonzero(repeats | new & many[group])
        for i in range(0, len(at), 50_000):
            own = at[i:i + 50_000]
            start = place[own] >> 7
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[own]), pa.array(start), pa.array(start + (place[own] & 127) - 1 + length),
                pa.array(lead[own], mask=repeats[own])], names=["doc_id", "start", "end", "lead"])

    return run, "doc_id long, start long, end long, lead long"


def _cut_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each document's open spans, without those of frequent tokens."""
    for part, texts in pieces(batches):
        rows = [(span["lead"], doc, span["start"], text[span["start"]:span["end"]])
                for doc, text, spans in zip(part.column("doc_id").to_pylist(), texts, part.column("spans").to_pylist())
                for span in spans or () if not span["frequent"]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.binary()))], names=["token", "doc_id", "start", "part"])


def _windows(length: int):
    """Task function: two independent hashes of every window in open spans of frequent tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            for doc, text, spans in zip(part.column("doc_id").to_pylist(), texts, part.column("spans").to_pylist()):
                own = [(s["start"], s["end"]) for s in spans or () if s["frequent"]]
                if not own:
                    continue
                data = np.frombuffer(b"".join(text[a:b] for a, b in own), np.uint8)
                begins = np.cumsum([0, *(b - a for a, b in own[:-1])])
                at = np.concatenate([np.arange(i, i + b - a - length + 1) for i, (a, b) in zip(begins, own)])
                start = np.concatenate([np.arange(a, b - length + 1) for a, b in own])
                hashes = [span_hashes(d, at, at + length).view(np.int64) for d in (data, data ^ np.uint8(0xA5))]
                yield pa.RecordBatch.from_arrays([*map(pa.array, hashes), pa.array(np.full(len(at), doc)), pa.array(start)],
                                                 names=["token", "check", "doc_id", "start"])

    return run, "token long, check long, doc_id long, start long"


def later_windows(windows: DataFrame, parts: int) -> DataFrame:
    """The rows of ``windows`` (token, check, doc_id, start) whose hashes also occur earlier.

    The occurrences of a window are dealt to ``parts`` groups.  All but the first of
    each group repeat; only the firsts, one a group, meet to find the first of all."""
    place = F.struct("doc_id", "start")
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts))
    dealt = windows.withColumn("_group", group).withColumn("_first", F.min(place).over(Window.partitionBy("token", "check", "_group")))
    # -1 is the group of the firsts; the others stay in theirs.
    dealt = dealt.withColumn("_next", F.when(F.col("_first") == place, F.lit(-1)).otherwise(F.col("_group")))
    first = F.min(place).over(Window.partitionBy("token", "check", "_next"))
    return dealt.withColumn("_first", first).filter((F.col("_next") >= 0) | (F.col("_first") != place)).select(*windows.columns)


def equal_suffixes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A number for each start in ``at``, the same where the next ``length`` bytes are.

    Multikey quicksort with eight bytes as one character: sort by a character, then
    go on with the next only among suffixes that are still equal."""
    wide = np.zeros(max(len(data) - 7, 0), np.uint64)
    for i in range(8):
        wide = (wide << np.uint64(8)) | data[i:i + len(wide)]
    group, live = np.zeros(len(at), np.int64), np.arange(len(at))
    for depth in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        character = wide[at[live] + depth]
        order = np.lexsort((character, group[live]))
        live, character = live[order], character[order]
        own = group[live]
        new = np.append(True, (own[1:] != own[:-1]) | (character[1:] != character[:-1]))
        number = np.cumsum(new) - 1
        group[live] = number + group.max() + 1
        live = live[np.bincount(number)[number] > 1]
        if not len(live):
            break
    return group


def _compare_open(length: int):
    """Task function over open spans sorted by token: the bytes that repeat earlier ones."""
    def repeated(rows: list[tuple]) -> pa.RecordBatch:
        _, docs, starts, parts = zip(*rows)
        windows = np.array([len(p) for p in parts]) - length + 1
        row = np.repeat(np.arange(len(rows)), windows)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        begins = np.cumsum([0, *(len(p) for p in parts[:-1])])
        group = equal_suffixes(np.frombuffer(b"".join(parts), np.uint8), begins[row] + offset, length)
        doc, start = np.array(docs)[row], np.array(starts)[row] + offset
        order = np.lexsort((start, doc, group))
        new = np.append(True, group[order][1:] != group[order][:-1])
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        again = order[(doc[order] != doc[first]) | (start[order] != start[first])]
        again = again[np.lexsort((start[again], doc[again]))]
        doc, start = doc[again], start[again]
        cut = np.flatnonzero((doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)) + 1
        begin = np.append(0, cut) if len(again) else np.empty(0, np.int64)
        last = np.append(cut, len(again)) - 1 if len(again) else begin
        return pa.RecordBatch.from_arrays([pa.array(doc[begin]), pa.array(start[begin]), pa.array(start[last] + length)],
                                          names=["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if size >= SORTED_AT_ONCE and row[0] != rows[-1][0]:
                    yield repeated(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3]) - length + 1
        if rows:
            yield repeated(rows)

    return run, "doc_id long, start long, end long"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in pieces(batches):
        found, kept = [], []
        for text, spans in zip(texts, part.column("spans").to_pylist()):
            runs: list[list[int]] = []
            for start, end in sorted((s["start"], min(s["end"], len(text))) for s in spans or ()):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([start, end])
            edges = [0, *(x for run in runs for x in run), len(text)]
            found.append([{"start": a, "end": b} for a, b in runs])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
            pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, *, length: int = LENGTH, frequent: int = FREQUENT) -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same document.  Texts
    are judged as given, as UTF-8 bytes, and no string crosses documents.  Returns
    (doc_id, n_bytes, removed, kept) for every row of ``docs`` (doc_id, text): the bytes
    removed as maximal runs, and the others joined, which may cut a character.

    A null text is empty.  Rows without an id are neither cut nor compared.  A repeated
    row is one occurrence, so its copies do not remove each other.  ``length`` must lie
    between 40 and 158."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = ["lead", "content", "doc_id", "place"]
    sampled = docs.filter("doc_id is not null").mapInArrow(*_sample(length))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Sampled splitters share out even a token or span that very many documents have.
    ranges = sampled.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    found = ranges.mapInArrow(*_resolve(length)).checkpoint()

    unclear = found.filter("lead is not null")
    common = unclear.groupBy("lead").count().filter(F.col("count") > frequent).select("lead", F.lit(True).alias("frequent"))
    spans = unclear.join(common, "lead", "left").groupBy("doc_id").agg(F.collect_list(
        F.struct("start", "end", "lead", F.coalesce("frequent", F.lit(False)).alias("frequent"))).alias("spans"))
    # Both joins with the texts are outer ones, so that they share one shuffle of the texts.
    unresolved = docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    cut = unresolved.mapInArrow(_cut_open, "token long, doc_id long, start long, part binary")
    compared = cut.repartition("token").sortWithinPartitions("token").mapInArrow(*_compare_open(length))
    later = later_windows(unresolved.mapInArrow(*_windows(length)), parts)
    removed = found.filter("lead is null").select("doc_id", "start", "end").union(compared).union(
        later.select("doc_id", "start", F.col("start") + length))
    removed = removed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return docs.join(removed, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
