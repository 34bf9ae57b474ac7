"""Exact duplicates: documents whose whole texts are the same bytes."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from skein.llm.radix import RadixTrie
from skein.llm.textbytes import column_bytes

#: Bytes of text a task's trie holds before it sends on or spills a part.
TRIE_BYTES = 64 << 20
BATCH_BYTES = 4 << 20

_SCHEMA = "n_bytes long, text_sha256 string, text binary, keep_id long, group_size long"
_ARROW = pa.schema([("n_bytes", pa.int64()), ("text_sha256", pa.string()), ("text", pa.binary()),
                    ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _owners(keep: str, combine: bool, budget: int):
    """Task function: insert (text, id, count) rows into a radix trie, one row out per text.

    With ``combine`` a full trie is sent on and emptied, since the rows meet again
    after the shuffle; without, it spills by subtree."""
    better = min if keep == "smallest" else max

    def merge(a: tuple, b: tuple) -> tuple:
        ids = [x for x in (a[0], b[0]) if x is not None]
        return better(ids) if ids else None, a[1] + b[1], a[2]

    def flush(trie: RadixTrie) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for text, (owner, count, sha) in trie.drain():
            rows.append((len(text), sha, text if combine else None, owner, count))
            size += len(text) + 100
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = RadixTrie(merge, budget=float("inf") if combine else budget)
        for batch in batches:
            columns = (batch.column(i).to_pylist() for i in (1, 3, 4))
            for text, sha, owner, count in zip(column_bytes(batch.column(2)), *columns):
                trie.insert(text, (owner, count, sha))
                if combine and trie.held > budget:
                    yield from flush(trie)
        yield from flush(trie)

    return run


def text_owners(docs: DataFrame, *, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text",
                budget: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct text: (n_bytes, text_sha256, keep_id, group_size).

    Each input task first merges its own copies in a trie, so a text that very many
    rows share crosses the shuffle once per task.  The texts are then dealt out by
    length and content hash, and the trie of each partition compares them byte by
    byte."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("text_sha256"),
                       text.alias("text"), F.col(id_col).cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    order = ["n_bytes", "text_sha256", "text", "keep_id", "group_size"]
    local = rows.select(*order).mapInArrow(_owners(keep, True, budget), _SCHEMA)
    dealt = local.repartition("n_bytes", "text_sha256")
    return dealt.select(*order).mapInArrow(_owners(keep, False, budget), _SCHEMA).drop("text")


def exact_duplicates(docs: DataFrame, *, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text",
                     budget: int = TRIE_BYTES) -> DataFrame:
    """All rows of ``docs`` with keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the smallest (or largest) id among the rows of equal text, and
    ``kept`` marks the row that has it.  A null text equals an empty one.  Rows
    without an id never own a text unless no row of that text has one; then all of
    them are kept.  Rows that repeat an id and its text count one by one and are kept
    together.  Input columns with the names of the results are replaced."""
    owners = text_owners(docs, keep=keep, id_col=id_col, text_col=text_col, budget=budget)
    marked = docs.drop("keep_id", "group_size", "kept", "text_sha256", "_n_bytes")
    marked = marked.withColumn("text_sha256", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    out = marked.join(owners.drop("n_bytes"), "text_sha256", "left")
    return out.withColumn("kept", F.col("keep_id").eqNullSafe(F.col(id_col)))


def distinct_texts(docs: DataFrame, *, keep: str = "smallest", id_col: str = "doc_id", text_col: str = "text",
                   budget: int = TRIE_BYTES) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` marks as kept, with their own columns.

    Rows are picked by id and text hash together, so the copies of a very frequent text
    spread over all tasks."""
    owners = text_owners(docs, keep=keep, id_col=id_col, text_col=text_col, budget=budget)
    sha = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    return docs.join(owners, docs[id_col].eqNullSafe(owners["keep_id"]) & (sha == owners["text_sha256"]), "left_semi")
