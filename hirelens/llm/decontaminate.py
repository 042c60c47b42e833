"""Finds benchmark items that occur in documents.

Every item is compared with document windows of its own length in words; a
shorter document is one window.  SimHash
fingerprints of the windows are looked up in a multi-index: the fingerprint is
cut into blocks, and two fingerprints within the radius agree in some block up
to a few bits, so no near fingerprint is missed.  Candidates are then verified
by the exact weighted Jaccard similarity of their word shingles.  Windows without
any shingle of the benchmark have similarity 0 and get no fingerprint.

The benchmark is the query set.  It is searched for in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.columns import from_text
from hirelens.llm.words import NOT_LETTER, SHINGLE_WORDS, Words, chunks, hash_words, mix, text_bytes

SIMILARITY = 0.8
BLOCK_ITEMS = 4096
BLOCKS = 8
BLOCK_RADIUS = 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1

# Letters and digits make words, so that changed punctuation or case hides nothing.
NOT_WORD = NOT_LETTER.copy()
NOT_WORD[48:58] = False
_BITS = np.arange(64, dtype=np.uint64)


def grams(words: Words, k: int) -> np.ndarray:
    """Hash of the k words from each word on; runs that leave the row are 0."""
    m = max(len(words.hash) - k + 1, 0)
    total = np.full(m, k, dtype=np.uint64)
    for i in range(k):
        total = mix(total + words.hash[i:i + m])
    total[words.row[:m] != words.row[k - 1:k - 1 + m]] = 0
    return np.concatenate([total, np.zeros(len(words.hash) - m, np.uint64)])


def simhash(votes: np.ndarray) -> np.ndarray:
    """Fingerprints from the summed votes of each of 64 bits."""
    return ((votes > 0).astype(np.uint64) << _BITS).sum(axis=-1, dtype=np.uint64)


def item_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[Counter]]:
    """(number of words, words per shingle, shingles) of each item."""
    words = hash_words(*text_bytes(texts), NOT_WORD)
    length = np.diff(words.first)
    by_item = np.minimum(length, SHINGLE_WORDS)
    by_k = {k: grams(words, k) for k in set(by_item.tolist()) if k}
    return length, by_item, [
        Counter(by_k[k][words.first[i]:words.first[i + 1] - k + 1].tolist() if k else [])
        for i, k in enumerate(by_item.tolist())]


def shingle_weights(benchmark: DataFrame) -> dict[int, float]:
    """Weights of the shingles that several items of the whole benchmark hold; all others weigh 1.

    A shingle that many items share tells less.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for item in item_shingles(batch.column("text"))[2] for s in item]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.uint64).view(np.int64))], names=["shingle"])

    held = benchmark.select("text").mapInArrow(run, "shingle long").groupBy("shingle").count().where("count > 1")
    return {r["shingle"] % (1 << 64): 1 / (1 + math.log(r["count"])) for r in held.collect()}


class ItemBlock:
    """Fingerprints, shingles and multi-index of some benchmark items."""

    def __init__(self, ids: list, texts: list[str], weight: dict[int, float]):
        self.ids, self.weight = ids, weight
        self.length, self.k, self.shingles = item_shingles(pa.array(texts, pa.string()))
        self.prints = np.array([self.fingerprint(list(c.elements())) for c in self.shingles], dtype=np.uint64)
        self.known = {k: np.unique(np.array([s for i in np.flatnonzero(self.k == k).tolist()
                                             for s in self.shingles[i]], dtype=np.uint64))
                      for k in set(self.k.tolist()) if k}
        # near[block][value]: items whose block differs from the value in few bits.
        parts = self.prints[None, :] >> (np.arange(BLOCKS, dtype=np.uint64) * np.uint64(8))[:, None] & np.uint64(255)
        values = np.arange(256, dtype=np.uint64)
        self.near = np.bitwise_count(parts[:, None, :] ^ values[None, :, None]) <= BLOCK_RADIUS

    def weights(self, hashes: np.ndarray) -> np.ndarray:
        return np.array([self.weight.get(h, 1.0) for h in hashes.tolist()])

    def votes(self, hashes: np.ndarray) -> np.ndarray:
        signs = ((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.float64) * 2 - 1
        return signs * self.weights(hashes)[:, None]

    def fingerprint(self, hashes: list[int]) -> int:
        return int(simhash(self.votes(np.array(hashes, dtype=np.uint64)).sum(axis=0))) if hashes else 0

    def similarity(self, item: int, window: Counter) -> float:
        mine, shared, total = self.shingles[item], 0.0, 0.0
        for s in mine.keys() | window.keys():
            w = self.weight.get(s, 1.0)
            shared += w * min(mine[s], window[s])
            total += w * max(mine[s], window[s])
        return shared / total if total else 0.0

    def search(self, hashes: np.ndarray, k: int, hits: np.ndarray) -> dict[int, float]:
        """Items found in one row, given its k-word shingles and those of the benchmark."""
        best: dict[int, float] = {}
        mine = np.flatnonzero(self.k == k)
        for length in np.unique(self.length[mine]).tolist():
            items = mine[self.length[mine] == length]
            n = min(length - k + 1, len(hashes))
            # Starts of windows that hold a known shingle.
            starts = np.unique(np.clip((hits[:, None] - np.arange(n)).ravel(), 0, len(hashes) - n))
            for part in np.array_split(starts, max(1, len(starts) // 4096)):
                low, high = int(part[0]), int(part[-1]) + n
                if high - low > 4 * (len(part) + n):  # far apart: sum each window by itself
                    sums = np.array([self.votes(hashes[s:s + n]).sum(axis=0) for s in part.tolist()])
                else:
                    run = np.zeros((high - low + 1, 64))
                    np.cumsum(self.votes(hashes[low:high]), axis=0, out=run[1:])
                    sums = run[part - low + n] - run[part - low]
                    sums[np.abs(sums) < 1e-9] = 0
                prints = simhash(sums)
                found = np.zeros((len(part), len(items)), dtype=bool)
                for block in range(BLOCKS):
                    value = (prints >> np.uint64(8 * block) & np.uint64(255)).astype(np.int64)
                    found |= self.near[block][value][:, items]
                found &= np.bitwise_count(prints[:, None] ^ self.prints[items][None, :]) <= RADIUS
                for at, j in np.argwhere(found).tolist():
                    item, start = int(items[j]), int(part[at])
                    if best.get(item, 0) < 1:
                        score = self.similarity(item, Counter(hashes[start:start + n].tolist()))
                        if score >= SIMILARITY:
                            best[item] = max(best.get(item, 0.0), score)
        return best

    def find(self, texts: pa.Array) -> list[dict[int, float]]:
        """For each text, the items it holds and their similarity."""
        raw, offsets = text_bytes(texts)
        out: list[dict[int, float]] = [{} for _ in range(len(texts))]
        for a, b in chunks(offsets):
            words = hash_words(raw, offsets[a:b + 1], NOT_WORD)
            for k, known in self.known.items():
                hashes = grams(words, k)
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hits: dict[int, list[int]] = defaultdict(list)
                for at in np.flatnonzero((known[place] == hashes) & (hashes != 0)).tolist():
                    hits[int(words.row[at])].append(at)
                for row, at in hits.items():
                    first, end = words.first[row], words.first[row + 1] - k + 1
                    out[a + row].update(self.search(hashes[first:end], k, np.array(at) - first))
        return out


def item_blocks(benchmark: DataFrame, size: int = BLOCK_ITEMS) -> Iterator[ItemBlock]:
    """The benchmark's items (item_id, text) in blocks of about ``size``."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    parts = -(-items.count() // size)
    weight = shingle_weights(items) if parts else {}
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        if rows:
            yield ItemBlock([r["item_id"] for r in rows], [r["text"] for r in rows], weight)


def contaminated(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(doc_id, item_id, similarity) for every benchmark item found in a document.

    Similarity is the best of the document's windows, 0.8 or more.  Null texts and
    texts without words hold no item and are held by none.  Repeated rows are
    reported each.  Results don't depend on ``block_items``, the items searched for at once.
    """
    found = []
    for block in item_blocks(benchmark, block_items):
        def hits(texts: pa.Array, block: ItemBlock = block) -> list[pa.Array]:
            rows = [[{"item": block.ids[i], "similarity": s} for i, s in sorted(r.items())] for r in block.find(texts)]
            return [pa.array(rows, pa.list_(pa.struct([("item", pa.int64()), ("similarity", pa.float64())])))]

        found.append(from_text(docs, ["doc_id"], "hits array<struct<item:bigint,similarity:double>>", hits))
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double")
    return (reduce(DataFrame.union, found).select("doc_id", F.explode("hits").alias("hit"))
            .select("doc_id", F.col("hit.item").alias("item_id"), F.col("hit.similarity").alias("similarity")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    columns, names = docs.columns, {c.lower() for c in docs.columns}
    flag = "holds_item"
    while flag in names:
        flag += "_"
    for block in item_blocks(benchmark):
        def clean(texts: pa.Array, block: ItemBlock = block) -> list[pa.Array]:
            return [pa.array([bool(r) for r in block.find(texts)], pa.bool_())]

        docs = from_text(docs, columns, f"{flag} boolean", clean).where(~F.col(flag)).select(columns)
    return docs
