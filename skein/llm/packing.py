"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import functools
import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skein.llm.textbytes import PIECE_BYTES, pieces

CAPACITY = 2048
END_ID = 0
#: A Python worker remembers the tokens of about this many distinct words.
CACHED_WORDS = 1_500_000
#: A task places this many pieces at a time, longest first.
PLACED_AT_ONCE = 10_000

SCHEMA = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long, ids array<int>")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others in order from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokenizer(dict):
    """Token ids of words and whole texts, for a tokenizer that splits at white space
    and around punctuation and ignores case.

    Each distinct word is encoded once and remembered as little-endian unsigned
    32-bit ids; a text's ids are those of its words in order."""

    _letters = _byte_letters()
    #: Lower-casing this capital before the tokenizer sees it could join it with a mark that follows.
    _marked = re.compile(rb"[A-Z](?=[\xCC-\xF4])")
    #: A stop or comma that ends a word is a token of its own.
    _closing = re.compile(rb"[.,](?<=[a-z][.,])(?=[\x20\x09-\x0D]|\Z)")

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Tokens such as an end mark are found anywhere in a text, within words too.
        added = [re.escape(token.content.lower().encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile(b"|".join(added) or rb"(?!)")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            # Plain words need none of the tokenizer's clean-up, only its merges.
            got = self.model.tokenize(text if text.isascii() else word.decode("latin-1").translate(self._letters))
            ids = [token.id for token in got]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = out = struct.pack(f"<{len(ids)}I", *ids)
        return out

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return [self._whole(text) if self._marked.search(text) or self._added.search(text.lower())
                else b"".join(map(self.__getitem__, self._closing.sub(rb" \g<0>", text.lower()).split())) for text in texts]

    def _whole(self, text: bytes) -> bytes:
        """The ids of a text that can't be split into words first."""
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that its words serve later tasks too."""
    return WordTokenizer(path)


class SumOfSquares:
    """Online bin packing: each piece goes where the squared numbers of open bins
    per residual gap add up to the least afterwards; ties go to the fullest bin."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open = np.zeros(capacity + 1, np.int64)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def place(self, size: int) -> tuple[int, int]:
        """(bin, offset in it) for a piece of ``size``."""
        full = self.capacity
        if size == full:
            self.made += 1
            return self.made - 1, 0
        # Moving a bin from gap g to g - size changes the sum by 2 * (open[g - size] - open[g]) + 2.
        change = 2 * (self.open[:full + 1 - size] - self.open[size:]) + 2
        change[0] = 1 - 2 * self.open[size]  # a filled bin is no longer open
        change[-1] = 2 * self.open[full - size] + 1  # a new bin
        change[:-1][self.open[size:-1] == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        if left == full - size:
            at, self.made = self.made, self.made + 1
        else:
            at = self.bins[left + size].pop()
            self.open[left + size] -= 1
        if left:
            self.bins[left].append(at)
            self.open[left] += 1
        return at, full - left - size


def pack_documents(docs: DataFrame, tokenizer: str | None = None, *, capacity: int = CAPACITY,
                   ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and pack them into sequences of at most ``capacity`` tokens.

    A document is the ids of its text followed by one end id, so a null or empty
    text is one token.  Only documents longer than a sequence are cut.  Returns one
    row per piece: its number and first token in the document, its length, the CRC-32
    of its ids, its sequence and its place there, and the ids unless ``ids`` is False.
    Rows that repeat an id are packed one by one.  Each task packs its own documents,
    which needs no shuffle, and numbers its sequences in the order of their first
    pieces, so sorted input gives sequences in nearly the same order; at most a few
    sequences per task stay partly empty.

    ``tokenizer`` is the tokenizer's file; the default is word_bpe_49k.json in the
    folder that the environment variable TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def cut(batches: Iterator[pa.RecordBatch], encode) -> Iterator[tuple]:
        end = np.array([END_ID], "<u4").tobytes()
        for part, texts in pieces(batches, size=PIECE_BYTES):
            for doc, data in zip(part.column("doc_id").to_pylist(), encode(texts)):
                data += end
                for i, at in enumerate(range(0, len(data), 4 * capacity)):
                    piece = data[at:at + 4 * capacity]
                    yield doc, i, at // 4, len(piece) // 4, zlib.crc32(piece), piece if ids else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = SumOfSquares(capacity), TaskContext.get().partitionId() << 40
        held: list[tuple] = []
        numbers: dict[int, int] = {}  # of the packer's bins, in the order of their first pieces

        def place() -> Iterator[pa.RecordBatch]:
            placed = [(0, 0)] * len(held)
            for i in sorted(range(len(held)), key=lambda i: -held[i][3]):
                placed[i] = packer.place(held[i][3])
            for at in range(0, len(held), 2000):
                rows = held[at:at + 2000]
                spots = [(numbers.setdefault(s, len(numbers)), o) for s, o in placed[at:at + 2000]]
                doc, piece, start, length, crc, data = zip(*rows)
                tokens = pa.ListArray.from_arrays(
                    np.cumsum([0, *length], dtype=np.int32), np.frombuffer(b"".join(data), "<u4").astype(np.int32)
                ) if ids else pa.nulls(len(rows), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                    pa.array([first + s for s, _ in spots], pa.int64()), pa.array([o for _, o in spots], pa.int64()),
                    tokens], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"])
            held.clear()

        for row in cut(batches, word_tokenizer(path).encode):
            held.append(row)
            if len(held) >= PLACED_AT_ONCE:
                yield from place()
        yield from place()

    out = docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
    return out if ids else out.drop("ids")
