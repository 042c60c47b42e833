"""Encodes texts of any length with a BPE vocabulary file, and decodes them again.

Long texts are encoded as a tree.  A text is halved until its pieces are short,
and the pieces are encoded by many tasks at once.  Then neighbours are joined:
a window around the cut is encoded anew and grows until, on both sides, it has
tokens in common with the pieces.  A BPE encoding is right when every two
adjacent tokens are what their joint text encodes to, so what lies beyond the
common tokens needs no second look, and the result equals that of the whole text.

White space always separates tokens.  Each distinct stretch between spaces and
line ends is therefore encoded once per worker and then looked up.

A null text counts as empty and gives no tokens.  Rows are handled one by one, so
repeated rows give repeated results; other columns are passed on as they are.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.columns import from_text
from hirelens.llm.stored import free_name, numbered

PIECE_CHARS = 1 << 16   # longer texts are halved
FIRST_REACH = 64        # characters on each side of a cut that the first window covers
MARGIN = 32             # tokens nearer to the cut than this are always taken from the window
KNOWN_STRETCHES = 500_000
LEARNED_AT_ONCE = 64    # the library's time for one text grows faster than its length
BATCH_CHARS = 1 << 22



class Tokens:
    """Token ids of one text with each token's first character and the one after its last."""

    def __init__(self, ids: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.ids, self.start, self.end = ids, start, end

    def cut(self, a: int, b: int) -> Tokens:
        return Tokens(self.ids[a:b], self.start[a:b], self.end[a:b])

    def moved(self, by: int) -> Tokens:
        return Tokens(self.ids, self.start + by, self.end + by)

    def whole(self, a: int, b: int) -> dict[tuple[int, int, int], int]:
        """Place of each token within the characters a to b that shares no character with others."""
        first, last = np.searchsorted(self.start, a), np.searchsorted(self.end, b, side="right")
        out = {}
        for i in range(int(first), int(last)):
            if ((i == 0 or self.end[i - 1] <= self.start[i])
                    and (i + 1 == len(self.ids) or self.start[i + 1] >= self.end[i])):
                out[int(self.start[i]), int(self.end[i]), int(self.ids[i])] = i
        return out


def _gather(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``counts`` values from ``first`` on, end to end."""
    ends = np.cumsum(counts)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - counts), counts)]


class _Numbers(dict):
    """Numbers strings from 0 on in the order in which they are first asked for;
    ``new`` lists those numbered since it was last emptied."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class Encoder:
    """Encodes many texts at once and remembers the stretches it has seen."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        table = [None] * (max(names.values(), default=-1) + 1)
        for name, i in names.items():
            table[i] = name
        self.names = pa.array(table, pa.string())

    def _forget(self) -> None:
        self.known = _Numbers()
        self.first, self.ids = array("q", [0]), array("i")
        self.start, self.end = array("i"), array("i")

    def _learn(self, stretches: list[str]) -> None:
        for a in range(0, len(stretches), LEARNED_AT_ONCE):
            some = stretches[a:a + LEARNED_AT_ONCE]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            sizes = np.fromiter(map(len, some), np.int64, len(some)) + 1
            ends = np.cumsum(sizes)
            spans = np.array(found.offsets, np.int64).reshape(-1, 2)
            owner = np.searchsorted(ends, spans[:, 0], side="right")
            spans -= (ends - sizes)[owner, None]
            before = len(self.ids)
            self.ids.extend(found.ids)
            self.start.frombytes(spans[:, 0].astype(np.int32).tobytes())
            self.end.frombytes(spans[:, 1].astype(np.int32).tobytes())
            last = before + np.searchsorted(owner, np.arange(len(some)), side="right")
            self.first.frombytes(last.astype(np.int64).tobytes())

    def encode(self, texts: list[str], spans: bool = False) -> tuple[np.ndarray, Tokens]:
        """(number of tokens of each text, all tokens end to end); ``spans`` also gives their
        places, each counted within its own text."""
        if len(self.known) > KNOWN_STRETCHES:
            self._forget()
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        flat = list(chain.from_iterable(parts))
        code = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        self._learn(self.known.new)
        self.known.new.clear()
        first = np.frombuffer(self.first, np.int64)
        counts = np.diff(first)[code]
        of_text = np.fromiter(map(len, parts), np.int64, len(parts))
        until = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(of_text)])]
        ids = _gather(np.frombuffer(self.ids, np.int32) if len(self.ids) else np.empty(0, np.int32),
                      first[code], counts)
        start = end = np.empty(0, np.int64)
        if spans and len(ids):
            sizes = np.fromiter(map(len, flat), np.int64, len(flat)) + 1
            at = np.cumsum(sizes) - sizes
            at -= np.repeat(at[np.cumsum(of_text) - of_text], of_text)
            at = np.repeat(at, counts)
            start = _gather(np.frombuffer(self.start, np.int32), first[code], counts) + at
            end = _gather(np.frombuffer(self.end, np.int32), first[code], counts) + at
        return np.diff(until), Tokens(ids, start, end)

    def one(self, text: str) -> Tokens:
        return self.encode([text], spans=True)[1]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of ids, as the vocabulary's own decoder gives them."""
        if self.tokenizer.decoder is not None:
            return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False),
                            pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values)), " ")


def join(encoder: Encoder, text: str, left: Tokens, right: Tokens, begin: int, cut: int,
         stop: int) -> Tokens:
    """Tokens of text[begin:stop] from those of its parts before and after ``cut``."""
    reach = FIRST_REACH
    while True:
        a, b = max(cut - reach, begin), min(cut + reach, stop)
        window = encoder.one(text[a:b]).moved(a)
        i = k = 0
        j, m = len(right.ids), len(window.ids)
        agreed = True
        if a > begin:
            shared = left.whole(a, cut - MARGIN)
            hits = [(shared[t], at) for t, at in window.whole(a, cut - MARGIN).items() if t in shared]
            agreed = bool(hits)
            i, k = max(hits, default=(0, 0))
        if b < stop:
            shared = right.whole(cut + MARGIN, b)
            hits = [(shared[t], at) for t, at in window.whole(cut + MARGIN, b).items() if t in shared]
            agreed = agreed and bool(hits)
            j, m = min(hits, default=(0, 0))
        if agreed:
            parts = [left.cut(0, i), window.cut(k, m), right.cut(j, len(right.ids))]
            return Tokens(*(np.concatenate([getattr(p, name) for p in parts])
                            for name in ("ids", "start", "end")))
        reach *= 2


def join_pieces(encoder: Encoder, texts: list[str], pieces: list[Tokens]) -> Tokens:
    """Joins consecutive pieces pairwise until one is left; places in ``pieces`` count
    within each piece."""
    text = "".join(texts)
    edges = np.cumsum([0, *map(len, texts)]).tolist()
    level = [(p.moved(a), a, b) for p, a, b in zip(pieces, edges, edges[1:])]
    while len(level) > 1:
        joined = [(join(encoder, text, x, y, a, cut, b), a, b)
                  for (x, a, cut), (y, _, b) in zip(level[::2], level[1::2])]
        level = joined + ([level[-1]] if len(level) % 2 else [])
    return level[0][0]


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                    pa.array(values, pa.int32()))


_ENCODERS: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    """This worker's encoder of a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def _runs(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts of about BATCH_CHARS characters at a time."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= BATCH_CHARS:
            yield run
            run, size = [], 0
    yield run


def _encode_short(docs: DataFrame, path: str, keep: list[str]) -> DataFrame:
    def compute(texts: pa.Array) -> list[pa.Array]:
        encoder, found, names = _encoder(path), [], []
        for run in _runs(texts):
            counts, tokens = encoder.encode(run)
            found.append(_lists(counts, tokens.ids))
            names.append(encoder.decode(found[-1]))
        return [pa.concat_arrays(found), pa.concat_arrays(names)]

    return from_text(docs, keep, "token_ids array<int>, decoded string", compute)


def _encode_long(docs: DataFrame, path: str, keep: list[str], piece_chars: int) -> DataFrame:
    row = free_name(docs, "row")
    docs = numbered(docs, row, "long-texts")
    halvings = F.ceil(F.log2(F.length("text") / piece_chars)).cast("int")
    parts = F.pow(F.lit(2), halvings).cast("int")

    def edge(piece: Column) -> Column:
        return F.floor(F.length("text") * piece.cast("long") / parts).cast("int")

    piece = F.col("piece")
    pieces = (docs.select(F.col(row).alias("row"), "text",
                          F.explode(F.sequence(F.lit(0), parts - 1)).alias("piece"))
              .select("row", "piece", F.substring("text", edge(piece) + 1, edge(piece + 1) - edge(piece))
                      .alias("text"))
              .repartition("row", "piece"))

    def encode(texts: pa.Array) -> list[pa.Array]:
        encoder, out = _encoder(path), ([], [], [])
        for text in texts:
            tokens = encoder.one(text.as_py())
            for column, values in zip(out, (tokens.ids, tokens.start, tokens.end)):
                column.append(values)
        return [pa.array(column, pa.list_(pa.int32())) for column in out]

    encoded = from_text(pieces, ["row", "piece", "text"],
                        "ids array<int>, starts array<int>, ends array<int>", encode)

    def assemble(table: pa.Table) -> pa.Table:
        encoder = _encoder(path)
        table = table.sort_by("piece")
        columns = [[np.asarray(v.values, np.int64) for v in table[c]] for c in ("ids", "starts", "ends")]
        tokens = join_pieces(encoder, table["text"].to_pylist(), [Tokens(*x) for x in zip(*columns)])
        ids = _lists(np.array([len(tokens.ids)]), tokens.ids)
        return pa.table({"row": table["row"][:1], "token_ids": ids,
                         "decoded": encoder.decode(ids)})

    joined = encoded.groupBy("row").applyInArrow(assemble, "row long, token_ids array<int>, decoded string")
    return (docs.select(*keep, row).join(joined.withColumnRenamed("row", row), row)
            .select(*keep, "token_ids", "decoded"))


def encode(docs: DataFrame, path: str, keep: list[str], piece_chars: int = PIECE_CHARS) -> DataFrame:
    """The columns ``keep`` of ``docs``, then ``token_ids`` of the column ``text`` and the
    text ``decoded`` from them.  ``path`` is a vocabulary file that every worker can read."""
    is_long = F.coalesce(F.length("text") > piece_chars, F.lit(False))
    return (_encode_short(docs.where(~is_long), path, keep)
            .unionByName(_encode_long(docs.where(is_long), path, keep, piece_chars)))
