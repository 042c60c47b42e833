"""Vectorised word and shingle hashing over Arrow text columns.

Texts are handled as UTF-8 bytes.  A word is a run of bytes other than space
and the control characters 9 to 13, with A-Z in lower case.  Hashes are 64-bit
and the same in every process, so they can be shuffled and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Letters of any script: every byte but ASCII signs, digits and controls.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[128:] = NOT_LETTER[65:91] = NOT_LETTER[97:123] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for key, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[key] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, end to end, and the offsets of its rows.  Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type)
                                  or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges [a, b) of about ``size`` bytes each; a longer row stands alone."""
    a, rows = 0, len(offsets) - 1
    while a < rows:
        b = int(np.searchsorted(offsets, offsets[a] + size, side="right")) - 1
        b = min(max(b, a + 1), rows)
        yield a, b
        a = b


@dataclass
class Words:
    """Words of consecutive rows: byte range, row and hash of each word, and the
    index of each row's first word (one more entry than there are rows)."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def hash_words(raw: np.ndarray, offsets: np.ndarray,
               separator: np.ndarray = IS_SPACE) -> Words:
    """Words of the rows that ``offsets`` cuts out of ``raw``.

    ``separator`` tells which bytes lie between words.
    """
    raw = raw[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    n = len(raw)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~separator[raw]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a row ends and the next begins within a run
    begins[cuts] = True
    stops[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    up, down = powers(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[LOWER[raw]] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(start, end, row, hashes, first)


def shingles(words: Words, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``k`` words within a row.

    A row of fewer words has its whole sequence as its only shingle; a row
    without words has none.
    """
    w = words.hash
    counts = np.diff(words.first)
    long_rows = counts >= k
    m = max(len(w) - k + 1, 0)
    total = np.full(m, k, dtype=np.uint64)
    for i in range(k):
        total = total * np.uint64(_BASE) + w[i:i + m]
    whole = words.row[:m] == words.row[k - 1:k - 1 + m] if m else np.zeros(0, bool)
    rows, out = words.row[:m][whole], mix(total[whole])
    short = np.flatnonzero((counts > 0) & ~long_rows)
    if len(short):
        extra = np.empty(len(short), dtype=np.uint64)
        for j, r in enumerate(short):
            value = int(counts[r])
            for h in w[words.first[r]:words.first[r + 1]].tolist():
                value = (value * _BASE + h) & 0xFFFFFFFFFFFFFFFF
            extra[j] = value
        rows, out = np.concatenate([rows, short]), np.concatenate([out, mix(extra)])
    return rows, out


def distinct(words: Words, raw: np.ndarray, start: int = 0) -> tuple[np.ndarray, list[str]]:
    """Each word's index among the distinct words, and those words as strings.

    ``raw`` holds the texts, the first of which begins at ``start``.
    """
    _, at, index = np.unique(words.hash, return_index=True, return_inverse=True)
    text = raw.tobytes() if start == 0 else raw[start:].tobytes()
    return index, [text[a:b].decode("utf-8", "replace")
                   for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]
