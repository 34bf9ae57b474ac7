"""Words and hashes of whole texts, computed for many texts at once.

Texts are handled as UTF-8 bytes.  A word is a run of bytes other than space and
the controls 0x09-0x0D, with A-Z lower-cased; a null text counts as empty.
Hashes are 64 bits wide and equal on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in pieces of about this many bytes, which bounds the memory
#: of a task; a longer text makes a piece of its own.
PIECE_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of the input."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair of positions, from one running sum."""
    n = len(data)
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            grown = np.full(n + (n >> 2), base, np.uint64)
            grown[:1] = 1
            _powers[i] = np.cumprod(grown, dtype=np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[0][:n], dtype=np.uint64, out=sums[1:])
    inverse = _powers[1][np.minimum(starts, max(n - 1, 0))] if n else np.empty(0, np.uint64)
    return mix((sums[ends] - sums[starts]) * inverse)


def column_bytes(column: pa.Array) -> list[bytes]:
    """The values of a text column as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into runs of rows holding about ``size`` bytes of ``column``."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                part = batch.slice(start, end - start)
                yield part, column_bytes(part.column(column))


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(lower-cased bytes of all texts, word starts, word ends, first word of each text).

    The last array has one entry more than there are texts."""
    data = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    edges = np.flatnonzero(np.diff(IN_WORD[data].view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return data, starts, ends, np.searchsorted(starts, begins)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, first word of each text, one entry more than texts)."""
    data, starts, ends, first = word_spans(texts)
    return span_hashes(data, starts, ends), first


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words has its whole word sequence as the only member; a
    text without words has none."""
    words, first = word_hashes(texts)
    n = len(words)
    runs = np.zeros(max(n - width + 1, 0), np.uint64)
    for i in range(width):
        runs = runs * np.uint64(_BASE) + words[i:i + len(runs)]
    runs = mix(runs)
    out = []
    for start, end in zip(first.tolist(), first[1:].tolist()):
        if end - start >= width:
            own = np.sort(runs[start:end - width + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for i in range(start, end):
                whole = mix(whole * np.uint64(_BASE) + words[i:i + 1])
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
    return out
