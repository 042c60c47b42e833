"""Removes passages that an earlier document holds, by a distributed suffix sort.

A passage is any string of 50 bytes.  Only the suffixes at anchors are sorted: an
anchor is the 16-byte gram of least hash in some passage, so equal passages hold
the same anchor at the same place, and each passage is judged at its anchor alone.

Texts are split into runs.  Each run first sends the hashes of its anchors to
their owners, who tell it which of them occur elsewhere too.  It sorts the
suffixes at those, joins equal ones, and sends them front-coded: only the bytes
that differ from the suffix before.  The owner merges the runs with a loser tree
that keeps common-prefix lengths, so bytes known to be equal are never compared
again.  All three steps on texts read the same shuffle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.words import mix, text_bytes

PASSAGE = 50
GRAM = 16
REACH = PASSAGE - GRAM  # how far before its anchor a passage can start
KEY = PASSAGE + REACH + 2  # bytes from the anchor on, bytes before it backwards, least and most reach
BLOCK_BYTES = 1 << 16
RUN_BYTES = 16 << 20
OWNER_BYTES = 16 << 20

PRINT_BYTES = 5


def _packed(values: np.ndarray, width: int = 8) -> bytes:
    """Whole numbers below 256**width, compressed byte plane by byte plane."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(width, -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, :width] = planes.T
    return values.view("<i8").ravel()


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    x = raw.astype(np.uint64)
    for width in (1, 2, 4):
        x = x[:-width] | (x[width:] << np.uint64(8 * width))
    return mix(mix(x[:-8]) + x[8:])


def anchors(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all passages in the rows that ``offsets`` cuts out of ``raw``.

    Returns the place of each anchor, its hash, and the least and most bytes by
    which the passages that chose it start before it.
    """
    found = []
    for start in range(0, len(raw) - PASSAGE + 1, BLOCK_BYTES):
        piece = raw[start:start + BLOCK_BYTES + PASSAGE - 1]
        hashes = _gram_hashes(piece)
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < REACH + 1:  # the leftmost least gram among REACH + 1 places
            step = min(width, REACH + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        at = np.arange(len(least))
        row_end = offsets[np.searchsorted(offsets, at + start, side="right")]
        at = at[at + start + PASSAGE <= row_end]
        if not len(at):
            continue
        chosen = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        place = chosen[first]
        found.append((place + start, hashes[place], place - at[last], place - at[first]))
    if not found:
        return tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(column) for column in zip(*found))


def _keys(raw: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """What is compared at each anchor; bytes outside its passages are zero."""
    keys = np.zeros((KEY, len(place)), np.uint8)
    for j in range(PASSAGE):
        keys[j] = np.where(j < PASSAGE - low, raw[np.minimum(place + j, len(raw) - 1)], 0)
    for j in range(REACH):
        keys[PASSAGE + j] = np.where(j < high, raw[np.maximum(place - 1 - j, 0)], 0)
    keys[-2], keys[-1] = low, high
    return np.ascontiguousarray(keys.T)


def _order(keys: np.ndarray) -> np.ndarray:
    width = keys.shape[1]
    column = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(keys),
                                                  [None, pa.py_buffer(np.ascontiguousarray(keys))])
    return pc.sort_indices(column).to_numpy()


def _common(keys: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row shares with the row before it."""
    common = np.zeros(len(keys), np.int64)
    for a in range(1, len(keys), 1 << 16):
        b = min(a + (1 << 16), len(keys))
        differs = keys[a:b] != keys[a - 1:b - 1]
        common[a:b] = np.where(differs.any(axis=1), differs.argmax(axis=1), keys.shape[1])
    return common


@dataclass
class Run:
    """The texts of one run in a fixed order, end to end."""

    rows: pa.Table
    raw: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table) -> Run:
        rows = texts.sort_by([("id", "ascending"), ("text_key", "ascending")])
        return cls(rows, *text_bytes(rows["text"]))

    def by_owner(self, owners: int) -> Iterator[tuple[int, np.ndarray, tuple[np.ndarray, ...]]]:
        """(owner, fingerprints, (place, least reach, most reach)) of the run's anchors."""
        place, hashes, low, high = anchors(self.raw, self.offsets)
        owner = (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64) % owners
        prints = (mix(hashes) >> np.uint64(64 - 8 * PRINT_BYTES)).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        cuts = np.flatnonzero(np.diff(owner[order], prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            mine = order[a:b]
            yield int(owner[mine[0]]), prints[mine], (place[mine], low[mine], high[mine])


def _shared(table: pa.Table) -> pa.Table:
    """For each run, which of its distinct fingerprints other runs have too."""
    prints = [np.cumsum(_unpacked(p, PRINT_BYTES)) for p in table["prints"].to_pylist()]
    _, index, count = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    flags = np.split(count[index] > 1, np.cumsum([len(p) for p in prints])[:-1])
    return pa.table({"run": table["run"], "owner": table["owner"],
                     "flags": pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())})


def _sorted_suffixes(run: Run, place: np.ndarray, low: np.ndarray,
                     high: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Front-coded suffixes in order, and the ids and places of all that have them."""
    keys = _keys(run.raw, place, low, high)
    order = _order(keys)
    keys, place = keys[order], place[order]
    common = _common(keys)
    new = np.flatnonzero(common < KEY)
    keys, common = keys[new], common[new]
    times = np.diff(np.append(new, len(place)))
    rest = keys[np.arange(KEY) >= common[:, None]]
    front = b"".join([len(new).to_bytes(8, "little"), times.astype("<i8").tobytes(),
                      common.astype(np.uint8).tobytes(), rest.tobytes()])
    ids = run.rows["id"].to_numpy()[np.searchsorted(run.offsets, place, side="right") - 1]
    return zstandard.ZstdCompressor(level=3).compress(front), _packed(ids), _packed(place)


def _decoded(front: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of a front-coded run and how often each occurs."""
    data = zstandard.ZstdDecompressor().decompress(front)
    n = int.from_bytes(data[:8], "little")
    times = np.frombuffer(data, "<i8", n, 8)
    common = np.frombuffer(data, np.uint8, n, 8 + 8 * n)
    keys = np.zeros((n, KEY), np.uint8)
    sent = np.arange(KEY) >= common[:, None]
    keys[sent] = np.frombuffer(data, np.uint8, offset=8 + 9 * n)
    rows = np.arange(n)
    for j in range(KEY):  # a byte not sent is that of the last row that sent it
        keys[:, j] = keys[np.maximum.accumulate(np.where(sent[:, j], rows, 0)), j]
    return keys, times


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of equally long strings with a loser tree.

    Each run is its strings and the prefix length each shares with the one
    before.  Returns the run of each merged string, and the prefix length it
    shares with the merged string before it.  All strings waiting in the tree
    know their prefix in common with the last winner; the longer prefix wins
    unseen, and only equal ones are compared, from there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    feeds = [iter(zip(*run)) for run in runs] + [iter(())] * (size - len(runs))
    done = (b"", -1)
    text, common = map(list, zip(*(next(feed, done) for feed in feeds)))

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser)"""
        known = common[a]
        if known != common[b]:
            return (a, b) if known > common[b] else (b, a)
        if known < 0:
            return a, b
        x, y, end = text[a], text[b], len(text[a])
        while known < end and x[known] == y[known]:
            known += 1
        if known == end or x[known] < y[known]:
            common[b] = known
            return a, b
        common[a] = known
        return b, a

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    merged, shared = [], []
    while common[winner] >= 0:
        merged.append(winner)
        shared.append(common[winner])
        text[winner], common[winner] = next(feeds[winner], done)
        node = (winner + size) >> 1
        while node:
            other = losers[node]
            if common[other] != common[winner]:  # decided by known prefixes
                if common[other] > common[winner]:
                    losers[node], winner = winner, other
            else:
                winner, losers[node] = play(winner, other)
            node >>= 1
    return merged, shared


def _least_ids(keys: np.ndarray, shared: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each reach, the least id that holds the passage of each sorted suffix.

    Passages are equal when both the bytes after the anchor and those before it
    are; either side's classes follow from sorted order and common prefixes.
    """
    before = keys[:, PASSAGE:PASSAGE + REACH]
    order = _order(before)
    before_shared = _common(before[order])
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.arange(len(keys))
    low, high = keys[:, -2], keys[:, -1]
    for reach in range(REACH + 1):
        least = ids.copy()
        rows = np.flatnonzero((low <= reach) & (reach <= high))
        after_class = np.cumsum(shared < PASSAGE - reach)[rows]
        before_class = np.cumsum(before_shared < reach)[rank[rows]]
        passage = after_class * (len(keys) + 1) + before_class
        by_passage = np.argsort(passage, kind="stable")
        starts = np.flatnonzero(np.diff(passage[by_passage], prepend=-1))
        if len(starts):
            group = np.minimum.reduceat(ids[rows[by_passage]], starts)
            least[rows[by_passage]] = np.repeat(group, np.diff(np.append(starts, len(rows))))
        yield reach, least


def _repeated(table: pa.Table) -> pa.Table:
    """For each run, spans around the anchors of one owner that a smaller id holds too."""
    runs, counts = zip(*map(_decoded, table["front"].to_pylist()))
    ids = [_unpacked(data) for data in table["ids"].to_pylist()]
    sizes = [len(i) for i in ids]
    ids = np.concatenate(ids)
    places = np.concatenate([_unpacked(data) for data in table["places"].to_pylist()])
    keys, times = np.concatenate(runs), np.concatenate(counts)
    cuts = np.cumsum([0, *map(len, runs)]).tolist()
    strings = keys.tobytes()
    merged, shared = merge_runs([
        ([strings[i * KEY:(i + 1) * KEY] for i in range(a, b)], _common(keys[a:b]).tolist())
        for a, b in zip(cuts[:-1], cuts[1:])])
    # The merge takes each run's suffixes in order.
    order = np.empty(len(keys), np.int64)
    order[np.argsort(np.array(merged), kind="stable")] = np.arange(len(keys))

    suffix = np.empty(len(keys), np.int64)
    suffix[order] = np.arange(len(keys))
    suffix = np.repeat(suffix, times)
    least_here = np.minimum.reduceat(ids, np.cumsum(times) - times)[order]
    keys = keys[order]
    low, high = keys[suffix, -2], keys[suffix, -1]
    start, stop = np.full(len(ids), -1), np.full(len(ids), -1)
    for reach, least in _least_ids(keys, np.array(shared), least_here):
        hit = np.flatnonzero((least[suffix] < ids) & (low <= reach) & (reach <= high))
        start[hit] = places[hit] - reach
        hit = hit[stop[hit] < 0]
        stop[hit] = places[hit] - reach + PASSAGE
    out = []
    for run, a, b in zip(table["run"].to_pylist(), np.cumsum(sizes) - sizes, np.cumsum(sizes)):
        found = a + np.flatnonzero(stop[a:b] >= 0)
        if len(found):
            found = found[np.argsort(start[found])]
            out.append((run, _packed(np.diff(start[found], prepend=0)),
                        _packed(stop[found] - start[found])))
    names = ("run", "starts", "lengths")
    return pa.Table.from_pylist([dict(zip(names, row)) for row in out], schema=pa.schema(
        [("run", pa.int64()), ("starts", pa.binary()), ("lengths", pa.binary())]))


def _cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """The texts of one run without the spans."""
    run = Run.of(texts)
    n = len(run.raw)
    gone = np.zeros(n, bool)
    if len(spans):
        starts = np.concatenate([np.cumsum(_unpacked(s)) for s in spans["starts"].to_pylist()])
        stops = starts + np.concatenate([_unpacked(s) for s in spans["lengths"].to_pylist()])
        order = np.argsort(starts)
        starts, reached = starts[order], np.maximum.accumulate(stops[order])
        first = np.flatnonzero(np.append(True, starts[1:] > reached[:-1]))
        last = np.append(first[1:], len(starts)) - 1
        for a, b in zip(starts[first].tolist(), reached[last].tolist()):
            gone[a:b] = True
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    firsts = run.offsets[:-1][np.diff(run.offsets) > 0]
    begins[firsts] = gone[firsts]

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[run.offsets])

    removed = per_text(gone)
    left = run.raw[~gone].tobytes()
    ends = np.cumsum(np.diff(run.offsets) - removed).tolist()
    kept = [left[a:b] for a, b in zip([0, *ends], ends)]
    return pa.table({"doc_id": run.rows["doc_id"], "n_bytes": np.diff(run.offsets),
                     "n_removed": removed.astype(np.int64), "n_spans": per_text(begins).astype(np.int64),
                     "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                     "kept": pa.array(kept, pa.binary())})


def drop_repeated_passages(docs: DataFrame, run_bytes: int = RUN_BYTES,
                           owner_bytes: int = OWNER_BYTES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Removes every byte of a 50-byte string that also starts in a document with a
    smaller doc_id, as the texts stood before any removal.  Returns doc_id,
    n_bytes, n_removed, n_spans (runs removed), kept_sha256 and kept, the bytes
    that stay.  A null text counts as empty; a null doc_id counts as larger than
    any other; rows of the same doc_id remove nothing from each other.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs, owners = (max(1, math.ceil(total / size)) for size in (run_bytes, owner_bytes))
    largest = F.lit((1 << 63) - 1)
    texts = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), largest).alias("id"),
        F.xxhash64("text").alias("text_key"), "text")
    texts = texts.withColumn("run", F.pmod(F.xxhash64("id", "text_key"), F.lit(runs)))

    def prints(table: pa.Table) -> pa.Table:
        rows = [{"run": table["run"][0].as_py(), "owner": owner,
                 "prints": _packed(np.diff(np.unique(found), prepend=0), PRINT_BYTES)}
                for owner, found, _ in Run.of(table).by_owner(owners)]
        return pa.Table.from_pylist(rows, schema=pa.schema(
            [("run", pa.int64()), ("owner", pa.int64()), ("prints", pa.binary())]))

    def suffixes(table: pa.Table, shared: pa.Table) -> pa.Table:
        flags = dict(zip(shared["owner"].to_pylist(), shared["flags"].to_pylist()))
        run, rows = Run.of(table), []
        for owner, found, places in run.by_owner(owners):
            _, index, count = np.unique(found, return_inverse=True, return_counts=True)
            elsewhere = np.unpackbits(np.frombuffer(flags[owner], np.uint8), count=len(count))
            again = ((count > 1) | (elsewhere > 0))[index]
            if again.any():
                front, ids, where = _sorted_suffixes(run, *(p[again] for p in places))
                rows.append({"run": table["run"][0].as_py(), "owner": owner,
                             "front": front, "ids": ids, "places": where})
        return pa.Table.from_pylist(rows, schema=pa.schema(
            [("run", pa.int64()), ("owner", pa.int64()), ("front", pa.binary()),
             ("ids", pa.binary()), ("places", pa.binary())]))

    shared = (texts.groupBy("run").applyInArrow(prints, "run long, owner long, prints binary")
              .groupBy("owner").applyInArrow(_shared, "run long, owner long, flags binary"))
    spans = (texts.groupBy("run").cogroup(shared.groupBy("run"))
             .applyInArrow(suffixes, "run long, owner long, front binary, ids binary, places binary")
             .groupBy("owner").applyInArrow(_repeated, "run long, starts binary, lengths binary"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.groupBy("run").cogroup(spans.groupBy("run")).applyInArrow(
        _cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
