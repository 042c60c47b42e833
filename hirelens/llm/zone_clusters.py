"""Exact k-means over vectors that lie in blocks along a Hilbert curve.

Vectors are turned into whole numbers, sorted along a Hilbert curve through a
coarse grid of all their components, and cut into blocks.  Each block keeps the
box that holds its vectors and their sum.  In every round, the nearest and the
farthest distance from a box to each centroid tell which centroids can be the
nearest one of any vector in it.  Only those are compared, and a block with a
single candidate adds its sum without a look at its vectors.

Vectors count if they have exactly ``dims`` components, none of them null, NaN or
infinite; all others are left out.  Components beyond 2**27 in size count as that.
Repeated rows are vectors of their own.  Ties go to the centroid with the smaller
number.  With fewer vectors than centroids, each vector starts one centroid; an
empty table gives no rows.  Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.stored import stored

BLOCK_VECTORS = 256
GRID_BITS = 2
LARGEST = 1 << 27


def whole_vectors(table: DataFrame, vector_id: str, vector: str, dims: int, scale: int) -> DataFrame:
    """(vec_id, v) of every complete vector, with components floor(scale * x)."""
    v = F.col(vector)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    part = F.when((F.size(v) == dims) & ~odd, F.transform(v, lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")))
    return table.select(F.col(vector_id).alias("vec_id"), part.alias("v")).where("v IS NOT NULL")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Each row's place on the Hilbert curve, as bytes, first byte first.

    ``cells`` has a row per point and a column per dimension, with values below 2**bits.
    """
    x = cells.astype(np.uint8).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = np.uint8((1 << bit) - 1)
        for axis in x:  # turn and mirror the smaller cubes as the curve enters them
            upper = (axis >> bit) & 1 == 1
            swap = np.where(upper, np.uint8(0), (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, np.uint8((1 << bit) - 1), np.uint8(0))
    x ^= turn
    planes = np.concatenate([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)])
    return np.packbits(planes.T, axis=1)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _spread(vectors: DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, squares = 0, np.zeros(dims), np.zeros(dims)
        for batch in batches:
            m = _matrix(batch.column(0), dims).astype(np.float64)
            n, total, squares = n + len(m), total + m.sum(0), squares + (m * m).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(dims)), pa.array([n] * dims), pa.array(total),
                                          pa.array(squares)], names=["i", "n", "total", "squares"])

    parts = vectors.select("v").mapInArrow(run, "i long, n long, total double, squares double")
    rows = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).orderBy("i").collect()
    n, total, squares = (np.array([r[c] for r in rows], float) for c in ("n", "total", "squares"))
    mean = total / np.maximum(n, 1)
    return mean, np.sqrt(np.maximum(squares / np.maximum(n, 1) - mean * mean, 0))


def build_blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """A stored row per block: its ids, vectors, box and sum.

    ``vectors`` has ``vec_id`` and whole-number components ``v``.
    """
    mean, deviation = _spread(vectors, dims)
    edges = [mean - 0.7 * deviation, mean, mean + 0.7 * deviation]

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = _matrix(batch.column(1), dims)
            keys = hilbert_keys(sum((m > e).astype(np.uint8) for e in edges), GRID_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, _binary(keys)], names=["vec_id", "v", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = _matrix(batch.column(1), dims).astype(np.int32)
            starts = range(0, len(m), BLOCK_VECTORS)
            parts = [m[a:a + BLOCK_VECTORS] for a in starts]
            ids = pa.ListArray.from_arrays(pa.array([*starts, len(m)], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [ids, _binary(parts), _binary([p.min(0) for p in parts]), _binary([p.max(0) for p in parts]),
                 _binary([p.sum(0, dtype=np.int64) for p in parts])],
                names=["ids", "vectors", "low", "high", "total"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    keyed = stored(vectors.mapInArrow(add_keys, f"vec_id {kind}, v array<int>, place binary"), "placed")
    ranged = keyed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    return stored(ranged.select("vec_id", "v").mapInArrow(
        cut, f"ids array<{kind}>, vectors binary, low binary, high binary, total binary"), "blocks")


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector between ``low`` and ``high``."""
    low, high = low.astype(np.int64), high.astype(np.int64)
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    across = np.maximum(np.abs(centroids - low), np.abs(high - centroids))
    return np.flatnonzero((outside ** 2).sum(1) <= (across ** 2).sum(1).min())


def nearest(vectors: np.ndarray, centroids: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each vector's nearest centroid out of ``among``."""
    apart = np.stack([((vectors - centroids[c]) ** 2).sum(1) for c in among])
    best = apart.argmin(0)
    return among[best], apart[best, np.arange(len(vectors))]


def _block_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for ids, vectors, *edges in zip(*(batch.column(c) for c in ("ids", "vectors", "low", "high"))):
        low, high = (np.frombuffer(e.as_py(), np.int32) for e in edges)
        yield ids, vectors, low, high


def _sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number and exact sum of the vectors nearest to each centroid that has any."""
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            for (ids, vectors, low, high), whole in zip(_block_rows(batch), batch.column("total")):
                among = candidates(low, high, centroids)
                if len(among) == 1:
                    count[among] += len(ids)
                    total[among] += np.frombuffer(whole.as_py(), np.int64)
                    continue
                m = np.frombuffer(vectors.as_py(), np.int32).reshape(-1, dims).astype(np.int64)
                number, _ = nearest(m, centroids, among)
                for c in among:
                    mine = number == c
                    count[c] += mine.sum()
                    total[c] += m[mine].sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), dims)), pa.array(np.tile(np.arange(dims), k)),
             pa.array(np.repeat(count, dims)), pa.array(total.ravel())], names=["cluster", "i", "n", "total"])

    parts = blocks.mapInArrow(run, "cluster long, i long, n long, total long").where("n > 0")
    rows = (parts.groupBy("cluster", "i").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)"))
                                              .alias("total")).orderBy("cluster", "i").collect())
    out: dict[int, tuple[int, list[int]]] = {}
    for r in rows:  # one row per centroid and component
        out.setdefault(r["cluster"], (r["n"], []))[1].append(int(r["total"]))
    return out


def _assigned(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    dims = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, low, high in _block_rows(batch):
                m = np.frombuffer(vectors.as_py(), np.int32).reshape(-1, dims).astype(np.int64)
                number, apart = nearest(m, centroids, candidates(low, high, centroids))
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(number.astype(np.int32)), pa.array(apart)],
                                                 names=["vec_id", "cluster", "distance"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(run, f"vec_id {kind}, cluster int, distance long")


def cluster(table: DataFrame, k: int = 8, rounds: int = 10, vector_id: str = "vec_id",
            vector: str = "embedding", dims: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every complete vector.

    The first centroids are the vectors whose seeded id has the smallest SHA-256;
    each round moves them to the mean of their vectors, rounded down.
    """
    vectors = whole_vectors(table, vector_id, vector, dims, scale)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = vectors.orderBy(F.sha2(name, 256), "v").limit(k).collect()
    if not first:
        return vectors.select("vec_id", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))])
    centroids = np.array([r["v"] for r in first], np.int64)
    blocks = build_blocks(vectors, dims)
    for _ in range(rounds):
        moved = centroids.copy()
        for c, (n, total) in _sums(blocks, centroids).items():
            moved[c] = [t // n for t in total]
        if (moved == centroids).all():
            break  # further rounds would repeat this one
        centroids = moved
    assigned = stored(_assigned(blocks, centroids), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = F.create_map(*[x for c, total in sorted(inertia.items()) for x in (F.lit(c), F.struct(
        F.lit(total).cast("long").alias("inertia"),
        F.lit(hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()).alias("sha")))])
    own = facts[F.col("cluster")]
    return assigned.select("vec_id", "cluster", "distance", own["inertia"].alias("cluster_inertia"),
                           F.lit(sum(inertia.values())).cast("long").alias("inertia"),
                           own["sha"].alias("centroid_sha256"))
