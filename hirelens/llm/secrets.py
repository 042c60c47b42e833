"""Secret scanning: known shapes and strings of high entropy.

Three known shapes are always reported: values assigned to secret-like names,
access keys and long hexadecimal runs.  Beyond them, every long run of
token characters is a candidate.  A window slides over it, with letter counts
updated at each step, and its Shannon entropy is held against the limit of its
character class.  Windows above the limit merge into spans, unless an allow-list
pattern explains the string.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hirelens.llm.columns import from_text
from hirelens.llm.words import chunks, text_bytes

WINDOW = 20
HEX_RUN = 16
ACCESS_LETTERS = 18
ASSIGNED_LETTERS = 12
KINDS = ("assign", "access", "hex", "entropy")

# Limits in bits per letter over a window of 20 letters.
CLASSES = (
    ("hex", re.compile(rb"[0-9A-Fa-f]+"), 3.0),
    ("alphanumeric", re.compile(rb"[0-9A-Za-z]+"), 3.7),
    ("base64", re.compile(rb"[0-9A-Za-z+/_=-]+"), 3.8),
)

ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    rb"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
JOINTS = b"+/_.=-"

# Long strings that are no secrets.
ALLOWED = re.compile(
    rb"[A-Z]+|[a-z]*([A-Z][a-z]+)*[0-9]{0,4}"          # words, run together or numbered
    rb"|[0-9.+_=-]+"                                   # numbers, dates, rules
    rb"|([A-Za-z]+[-_./=+])+[A-Za-z]*"                 # words joined by signs, paths, hosts
    rb"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")  # record ids


def _table(letters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(letters)] = True
    return out


_UPPER, _DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
_HEX = _table(_DIGITS + b"abcdef")
_TOKEN = _table(_UPPER + _UPPER.lower() + _DIGITS + b"+/_.=-")


def long_runs(raw: np.ndarray, offsets: np.ndarray, letters: np.ndarray,
              least: int) -> list[tuple[int, int]]:
    """Byte ranges of runs of ``letters`` of at least ``least`` bytes within one row."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = letters[raw]
    steps = np.diff(inside)
    start, end = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    keep = end - start >= least
    out = []
    for a, b in zip(start[keep].tolist(), end[keep].tolist()):
        cuts = offsets[np.searchsorted(offsets, a, "right"):np.searchsorted(offsets, b, "left")]
        edges = [a, *cuts.tolist(), b]
        out += [(x, y) for x, y in zip(edges, edges[1:]) if y - x >= least]
    return out


_XLOGX = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def entropy_spans(run: bytes, limit: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Merged ranges of all windows whose entropy reaches ``limit`` bits per letter."""
    counts = [0] * 256
    total, spans = 0.0, []
    for i, letter in enumerate(run):
        total += _XLOGX[counts[letter] + 1] - _XLOGX[counts[letter]]
        counts[letter] += 1
        if i >= window - 1:
            if math.log2(window) - total / window >= limit:
                start = i - window + 1
                if spans and spans[-1][1] >= start:
                    spans[-1][1] = i + 1
                else:
                    spans.append([start, i + 1])
            old = run[i - window + 1]
            counts[old] -= 1
            total += _XLOGX[counts[old]] - _XLOGX[counts[old] + 1]
    return [(a, b) for a, b in spans]


def uncovered(candidate: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges of at least a window outside ``spans``, without the signs that join them to a span."""
    out, at = [], 0
    for start, end in [*sorted(spans), (len(candidate), len(candidate))]:
        a, b = at, start
        while a and a < b and candidate[a] in JOINTS:
            a += 1
        while b < len(candidate) and a < b and candidate[b - 1] in JOINTS:
            b -= 1
        if b - a >= WINDOW:
            out.append((a, b))
        at = max(at, end)
    return out


def high_entropy(candidate: bytes, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of high entropy in a candidate outside its ``known`` spans.

    Each character class searches what the classes before it left.
    """
    if ALLOWED.fullmatch(candidate):
        return []
    found: list[tuple[int, int]] = []
    for _, letters, limit in CLASSES:
        for start, end in uncovered(candidate, known + found):
            for run in letters.finditer(candidate, start, end):
                text = run.group()
                if len(text) >= WINDOW and not ALLOWED.fullmatch(text):
                    found += [(run.start() + a, run.start() + b) for a, b in entropy_spans(text, limit)]
    return found


def find_spans(raw: np.ndarray, offsets: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Per row: (start byte, end byte, kind) within the row, in order of start, then kind."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(offsets) - 1)]
    base = offsets.tolist()

    def row_of(at: int) -> int:
        return int(np.searchsorted(offsets, at, "right")) - 1

    for a, b in long_runs(raw, offsets, _HEX, HEX_RUN):
        row = row_of(a)
        found[row].append((a - base[row], b - base[row], 2))
    for row in range(len(found)):
        text = raw[base[row]:base[row + 1]].tobytes()
        if b":" in text or b"=" in text:
            found[row] += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text)
                           if len(m.group(2)) >= ASSIGNED_LETTERS]
        if b"AKIA" in text:
            found[row] += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)
                           if len(m.group()) >= ACCESS_LETTERS]
    # Candidates and the spans of each kind both come in order, so each is passed once.
    row, by_kind, passed = -1, [], []
    for a, b in long_runs(raw, offsets, _TOKEN, WINDOW):
        if row_of(a) != row:
            row = row_of(a)
            by_kind = [[s for s in found[row] if s[2] == kind] for kind in range(3)]
            passed = [0, 0, 0]
        start, end = a - base[row], b - base[row]
        known = []
        for kind, spans in enumerate(by_kind):
            while passed[kind] < len(spans) and spans[passed[kind]][1] <= start:
                passed[kind] += 1
            at = passed[kind]
            while at < len(spans) and spans[at][0] < end:
                known.append((max(spans[at][0], start) - start, min(spans[at][1], end) - start))
                at += 1
        found[row] += [(x + start, y + start, 3) for x, y in high_entropy(raw[a:b].tobytes(), known)]
    return [sorted(spans, key=lambda s: (s[0], s[2])) for spans in found]


def _joined(text: np.ndarray, spans: list[tuple[int, int, int]]) -> list[tuple[int, str]]:
    """(kind, ``kind:start:end``) with positions in code points."""
    if not spans:
        return []
    points = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    return [(k, f"{KINDS[k]}:{points[a]}:{points[b]}") for a, b, k in spans]


def _scan(texts: pa.Array) -> list[pa.Array]:
    raw, offsets = text_bytes(texts)
    counts, digests, joined = [[], [], []], [], []
    for a, b in chunks(offsets):
        part = raw[offsets[a]:offsets[b]]
        cuts = offsets[a:b + 1] - offsets[a]
        for row, spans in enumerate(find_spans(part, cuts)):
            named = _joined(part[cuts[row]:cuts[row + 1]], spans)
            for kind in range(3):
                counts[kind].append(sum(k == kind for k, _ in named))
            known = ",".join(name for k, name in named if k < 3)
            digests.append(hashlib.sha256(known.encode()).hexdigest())
            joined.append(",".join(name for _, name in named))
    return [*(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()),
            pa.array(joined, pa.string())]


def scan_secrets(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and what is found in the whole text.

    n_assign, n_access and n_hex count the known shapes, base_sha256 is the digest
    of their spans, and spans lists all spans as ``kind:start:end`` in code
    points.  A null text counts as empty and has no spans.
    """
    return from_text(docs, keep, "n_assign long, n_access long, n_hex long, base_sha256 string, "
                                 "spans string", _scan)
