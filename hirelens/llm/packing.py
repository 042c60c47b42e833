"""Packs documents into training sequences next to their lexical neighbours.

Documents are tokenised, dealt to shards of bounded size by topic, and indexed in
each shard by BM25 over token ids.  Topics are the leaves of a tree that halves
the documents again and again by the terms in which they differ most, so
documents that share many telling terms mostly share a shard.  A seed document
queries its shard's index with all its terms, and its unused neighbours fill the
window greedily.  A document cut at the end of a window seeds the next one.  The
index's term statistics cover all documents.
"""

from __future__ import annotations

import json
import math
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.stored import stored
from hirelens.llm.words import mix

SEQUENCE_TOKENS = 2048
END_ID = 1
SHARD_TOKENS = 3_000_000
TOPIC_AXES = 64
LEAF_DOCUMENTS = 8
COMMON_SHARE = 8
K1, B = 1.2, 0.75
CACHE_PIECES = 1_000_000

# How a byte-level BPE vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_TOKENIZERS: dict[str, "PieceTokenizer"] = {}


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 bytes stand for themselves, the others for letters from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class PieceTokenizer:
    """Token ids of whole texts, with a cache of the pieces between single spaces.

    A byte-level BPE vocabulary never joins letters across a space that stands
    alone between two other characters, so such pieces, each with its leading
    space, are encoded once.  Texts with other white space around spaces are
    encoded whole.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in described["model"]["vocab"].items() if token not in special}
        self.coder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special, self.cache = list(special), {}

    def _ids(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            ids = self.coder.encode(text, allowed_special="all")
        else:
            ids = self.coder.encode_ordinary(text)
        return array("I", ids).tobytes()

    def _joined(self, text: str) -> bytes | None:
        """Ids by pieces, or None where a space stands at an end or beside other white space."""
        first, *parts = text.split(" ")
        if parts and (not first or first[-1].isspace()):
            return None
        found, cache = [self._ids(first)], self.cache
        for part in parts:
            ids = cache.get(part)
            if ids is None:
                ends_in_space = part[-1:].isspace()
                if not part or part[0].isspace() or (ends_in_space and part is not parts[-1]):
                    return None
                ids = self._ids(" " + part)
                if not ends_in_space:
                    cache[part] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        out = []
        for text in texts:
            if len(self.cache) > CACHE_PIECES:
                self.cache.clear()
            ids = self._joined(text)
            out.append(self._ids(text) if ids is None else ids)
        return out


def _tokenizer(path: str) -> PieceTokenizer:
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = PieceTokenizer(path)
    return _TOKENIZERS[path]


class TopicTree:
    """Numbers documents so that those with many telling terms in common get close numbers.

    A document is the sum of a random vector for each of its terms, longer for
    rare terms.  Every node of the tree halves its documents along the direction
    in which they spread most.
    """

    def __init__(self, idf: np.ndarray):
        self.idf = idf
        self.table: np.ndarray | None = None
        self.axes, self.cuts = np.zeros((0, TOPIC_AXES), np.float32), np.zeros(0, np.float32)

    def vector(self, ids: np.ndarray) -> np.ndarray:
        if self.table is None:
            codes = mix(mix(np.arange(1, len(self.idf) + 1, dtype=np.uint64)))
            signs = codes[:, None] >> np.arange(TOPIC_AXES, dtype=np.uint64) & np.uint64(1)
            self.table = (signs.astype(np.float32) * 2 - 1) * self.idf[:, None]
        terms, n = np.unique(ids, return_counts=True)
        total = (n / (n + K1)).astype(np.float32) @ self.table[np.minimum(terms, len(self.idf) - 1)]
        return total / max(float(np.linalg.norm(total)), 1e-9)

    def grow(self, vectors: np.ndarray) -> None:
        depth = max(0, (len(vectors) // LEAF_DOCUMENTS).bit_length() - 1)
        self.axes = np.zeros(((1 << depth) - 1, TOPIC_AXES), np.float32)
        self.cuts = np.zeros(len(self.axes), np.float32)
        parts = [vectors]
        for node in range(len(self.axes)):  # node i has the children 2i+1 and 2i+2
            part, parts[node] = parts[node], vectors[:0]
            along = np.zeros(len(part))
            if len(part) > 1:
                self.axes[node] = np.linalg.eigh(np.cov(part, rowvar=False))[1][:, -1]
                along = part @ self.axes[node]
                self.cuts[node] = np.median(along)
            parts += [part[along <= self.cuts[node]], part[along > self.cuts[node]]]

    def topics(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), dtype=np.int64)
        for _ in range(len(self.axes).bit_length()):
            node = 2 * node + 1 + ((vectors * self.axes[node]).sum(axis=1) > self.cuts[node])
        return node


def topic_tree(docs: DataFrame, tokenizer_path: str) -> TopicTree:
    """A tree grown on one document in a hundred, and some more of a small table."""
    n_docs = docs.count()
    wanted = min(200_000, 2000 + n_docs // 100)
    some = docs.sample(min(1.0, wanted / max(n_docs, 1)), seed=1)
    some = stored(tokenized(some, tokenizer_path, TopicTree(np.ones(1, np.float32))), "topic-sample")
    tree = TopicTree(inverse_frequency(some, some.count()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [tree.vector(_wide(x)).tobytes() for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(vectors, pa.binary())], names=["vector"])

    rows = some.select("ids").mapInArrow(place, "vector binary").collect()
    vectors = np.frombuffer(b"".join(bytes(r["vector"]) for r in rows), np.float32).reshape(-1, TOPIC_AXES)
    grown = TopicTree(tree.idf)
    grown.grow(vectors)
    return grown


def tokenized(docs: DataFrame, tokenizer_path: str, tree: TopicTree) -> DataFrame:
    """(doc_id, ids, n_tokens, topic) of each document, with an end id after its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(tokenizer_path), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [x + end for x in tokenizer.encode([t or "" for t in part["text"].to_pylist()])]
                topics = np.zeros(len(ids), dtype=np.int64)
                if len(tree.axes):
                    topics = tree.topics(np.array([tree.vector(np.frombuffer(x, "<u4")) for x in ids]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([_narrow(x) for x in ids], pa.binary()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(topics, pa.int64())],
                    names=["doc_id", "ids", "n_tokens", "topic"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, "doc_id long, ids binary, n_tokens long, topic long")


def _narrow(ids: bytes) -> bytes:
    """Ids in 16 bits each where they all fit, marked by the first byte."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max(initial=0) < 1 << 16 else b"\x04" + ids


def _wide(stored_ids: bytes) -> np.ndarray:
    return np.frombuffer(stored_ids, "<u2" if stored_ids[0] == 2 else "<u4", offset=1).astype("<u4")


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        for ids in batch["ids"].to_pylist():
            distinct = np.unique(_wide(ids))
            if distinct[-1] >= len(counts):
                counts = np.concatenate([counts, np.zeros(int(distinct[-1]) + 1 - len(counts), np.int64)])
            counts[distinct] += 1
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], names=["id", "n"])


def inverse_frequency(tokens: DataFrame, n_docs: int) -> np.ndarray:
    """BM25's weight of each token id by the number of documents that hold it."""
    held = tokens.select("ids").mapInArrow(_holders, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = held.collect()  # one row per vocabulary entry
    idf = np.full(max([r["id"] for r in rows], default=0) + 2, math.log(2 * n_docs + 2), dtype=np.float32)
    for r in rows:
        idf[r["id"]] = math.log(1 + (n_docs - r["n"] + 0.5) / (r["n"] + 0.5))
    return idf


class ShardIndex:
    """BM25 index of one shard's documents.

    Terms that many of them hold have a dense row of weights, the others a list
    of postings.
    """

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float):
        self.free = np.ones(len(docs), dtype=bool)
        terms, owners, weights = [], [], []
        for i, ids in enumerate(docs):
            distinct, n = np.unique(ids, return_counts=True)
            terms.append(distinct)
            owners.append(np.full(len(distinct), i, dtype=np.int32))
            weights.append((idf[distinct] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(ids) / mean))).astype(np.float32))
        self.terms = terms
        every = np.concatenate(terms)
        order = np.argsort(every, kind="stable")
        self.owners, self.weights = np.concatenate(owners)[order], np.concatenate(weights)[order]
        self.starts = np.searchsorted(every[order], np.arange(len(idf) + 1))
        common = np.flatnonzero(np.diff(self.starts) * COMMON_SHARE > len(docs))
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        self.dense = np.zeros((len(common), len(docs)), dtype=np.float32)
        for row, term in enumerate(common.tolist()):
            a, b = self.starts[term], self.starts[term + 1]
            self.dense[row, self.owners[a:b]] = self.weights[a:b]

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share a term with the seed, best first."""
        rows = self.row[self.terms[seed]]
        asked = np.zeros(len(self.dense), dtype=np.float32)
        asked[rows[rows >= 0]] = 1
        total = asked @ self.dense
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in self.terms[seed][rows < 0].tolist()]
        if spans:
            total = total + np.bincount(np.concatenate([self.owners[s] for s in spans]),
                                        np.concatenate([self.weights[s] for s in spans]), minlength=len(total))
        found = np.flatnonzero(self.free & (total > 0))
        yield from found[np.argsort(-total[found], kind="stable")].tolist()


def reading_order(docs: list[np.ndarray], idf: np.ndarray, mean: float, window: int) -> list[int]:
    """The shard's documents in the order in which they fill windows."""
    index, order, filled = ShardIndex(docs, idf, mean), [], 0
    seed, next_free = 0, 0

    def take(i: int) -> None:
        nonlocal filled
        index.free[i] = False
        order.append(i)
        filled += len(docs[i])

    while len(order) < len(docs):
        if not order or filled % window == 0:
            while not index.free[next_free]:
                next_free += 1
            take(next_free)
        seed, end = order[-1], (filled // window + 1) * window
        for i in index.neighbours(seed):
            take(i)
            if filled >= end:
                break
        else:
            if len(order) < len(docs) and filled < end:
                while not index.free[next_free]:
                    next_free += 1
                take(next_free)
    return order


def window_ends(total: int, window: int) -> list[int]:
    """Where sequences end: full windows, then lengths that are powers of two."""
    ends = list(range(window, total + 1, window))
    at = ends[-1] if ends else 0
    while at < total:
        at += 1 << (total - at).bit_length() - 1
        ends.append(at)
    return ends


def pack(docs: DataFrame, tokenizer_path: str, window: int = SEQUENCE_TOKENS,
         shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pieces of documents in sequences of ``window`` tokens.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    Every token of every document lies in one piece.  A shard's last tokens form
    sequences whose lengths are powers of two, which need no padding.  A null or
    empty text is its end id alone.
    """
    tokens = stored(tokenized(docs, tokenizer_path, topic_tree(docs, tokenizer_path)), "tokens")
    size = tokens.agg(F.count("*").alias("n"), F.sum("n_tokens").alias("total")).first()
    n_docs, total = size["n"], size["total"] or 0
    idf = inverse_frequency(tokens, n_docs)
    mean = total / max(n_docs, 1)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        ids, texts, number = [], [], TaskContext.get().partitionId() << 32

        def shard() -> pa.RecordBatch:
            nonlocal number
            ends = iter(window_ends(sum(map(len, texts)), window))
            out, at, begin, end = [], 0, 0, next(ends)
            for i in reading_order(texts, idf, mean, window):
                start, tokens_here = 0, texts[i]
                while start < len(tokens_here):
                    if at == end:
                        begin, end, number = end, next(ends), number + 1
                    length = min(len(tokens_here) - start, end - at)
                    out.append((ids[i], start, length, zlib.crc32(tokens_here[start:start + length].tobytes()),
                                len(tokens_here), number, at - begin))
                    start, at = start + length, at + length
            number += 1
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=PIECE)

        held_tokens = 0
        for batch in batches:
            for doc_id, blob in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                ids.append(doc_id)
                texts.append(_wide(blob))
                held_tokens += len(texts[-1])
                if held_tokens >= 2 * shard_tokens:
                    yield shard()
                    ids, texts, held_tokens = [], [], 0
        if texts:
            yield shard()

    shards = max(1, math.ceil(total / shard_tokens))
    dealt = tokens.repartitionByRange(shards, "topic", F.xxhash64("doc_id", "n_tokens"))
    return dealt.select("doc_id", "ids").mapInArrow(fill, ", ".join(f"{c} long" for c in PIECE))


PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
