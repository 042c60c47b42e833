"""Exact self-join of documents whose word shingles have Jaccard similarity 0.8 or more.

The join works with pivots:

1. Documents with equal shingle sets are one point.
2. Every point enters regions, one for each of its rarest shingles.  Two points
   within the distance share at least one region, because two sets that similar
   can't differ in all of their rarest shingles.  Documents without a common
   region are never compared.
3. Each region has several pivots.  Points within the distance of a pivot are
   linked to it, which settles most regions without comparing all members.
4. Where a region still holds several components, each is boxed in: the sizes of its
   sets, and the bits that all or any of them have.  Members are compared with other
   components only as far as the boxes leave a link possible.

Distances are first bounded from below by comparing small parity bitmaps, which
never rules out a true link, and then computed from the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.components import components
from hirelens.llm.stored import free_name, numbered, stored
from hirelens.llm.words import chunks, hash_words, mix, shingles, text_bytes

PERCENT = 80
SKETCH_BITS = 24
SLICE_BITS = 16
NEEDED_BITS = 26
PIVOTS = 4

FOLD_WORDS = 8

SHINGLE = np.dtype("<u8")


def shingle_sets(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, sorted distinct shingles of a run of rows, offsets of each row's set)."""
    for a, b in chunks(offsets):
        rows, hashes = shingles(hash_words(raw, offsets[a:b + 1]))
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        keep = np.ones(len(rows), dtype=bool)
        keep[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        rows, hashes = rows[keep], hashes[keep]
        yield a, hashes, np.searchsorted(rows, np.arange(b - a + 1))


def fingerprints(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One 64-bit value per set; equal sets have equal values."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(7)), dtype=np.uint64)])
    return mix(total[cuts[1:]] - total[cuts[:-1]] + np.diff(cuts).astype(np.uint64)).view(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's shingle counts by leading hash bits, in slices."""
    counts = np.zeros(1 << SKETCH_BITS, dtype=np.uint8)
    for batch in batches:
        for _, hashes, _ in shingle_sets(*text_bytes(batch["text"])):
            at, n = np.unique((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), return_counts=True)
            counts[at] = np.minimum(counts[at].astype(np.int64) + n, 255)
    slices = counts.reshape(-1, 1 << SLICE_BITS)
    for i in np.flatnonzero(slices.any(axis=1)).tolist():
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([slices[i].tobytes()])],
                                         names=["slice", "counts"])


def _add_counts(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << SLICE_BITS, dtype=np.int64)
    for batch in batches:
        for blob in batch["counts"]:
            total += np.frombuffer(blob.as_buffer(), dtype=np.uint8)
    # Steps of a power of two order rare and common shingles well enough in a byte.
    steps = np.minimum(np.where(total < 64, total, 64 + 8 * np.log2(np.maximum(total, 64) / 64)), 255)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()),
                                      pa.array([steps.astype(np.uint8).tobytes()])], names=["slice", "counts"])


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """How common the shingles with the same leading hash bits are, over all documents.

    Its size is fixed.  Any values give right results; good ones keep regions small.
    """
    rarity = np.zeros((1 << (SKETCH_BITS - SLICE_BITS), 1 << SLICE_BITS), dtype=np.uint8)
    counted = docs.select("text").mapInArrow(_count_shingles, "slice int, counts binary")
    for r in counted.groupBy("slice").applyInArrow(_add_counts, "slice int, counts binary").collect():
        rarity[r["slice"]] = np.frombuffer(bytes(r["counts"]), dtype=np.uint8)
    return rarity.ravel()


def _regions(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """(row, doc_id, size, point, regions, bits, fold); the last three are null where
    the task had the same set before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, points, regions, bits, folds = [], [], [], [], []
            for _, hashes, cuts in shingle_sets(*text_bytes(batch["text"])):
                found = fingerprints(hashes, cuts)
                size = np.diff(cuts)
                common = rarity[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]
                for i, (point, n) in enumerate(zip(found.tolist(), size.tolist())):
                    if n == 0 or point in seen:
                        regions.append(None)
                        bits.append(None)
                        folds.append(None)
                        continue
                    seen.add(point)
                    mine = hashes[cuts[i]:cuts[i + 1]]
                    first = n - -(-PERCENT * n // 100) + 1
                    order = np.argsort(common[cuts[i]:cuts[i + 1]], kind="stable")[:first]
                    regions.append(mine[order].view(np.int64))
                    bits.append(parity_bits(mine))
                    folds.append(np.frombuffer(parity_bits(mine, 64 * FOLD_WORDS), "<i8"))
                sizes.append(size)
                points.append(found)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"],
                 pa.array(np.concatenate(sizes) if n else [], pa.int64()),
                 pa.array(np.concatenate(points) if n else [], pa.int64()),
                 pa.array(regions, pa.list_(pa.int64())), pa.array(bits, pa.binary()),
                 pa.array(folds, pa.list_(pa.int64()))],
                names=["row", "doc_id", "size", "point", "regions", "bits", "fold"])

    return docs.select("row", "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, size long, point long, regions array<long>, bits binary, "
             "fold array<long>")


def parity_bits(hashes: np.ndarray, size: int = 0) -> bytes:
    """A bitmap of ``size`` bits, or about one per shingle; each bit is the parity of its
    shingles' number."""
    size = size or max(64, 1 << max(len(hashes) - 1, 1).bit_length())
    at = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(at.astype(np.uint8), bitorder="little").tobytes()


def _needed(points: DataFrame) -> np.ndarray:
    """A fixed-size bit table that holds every given point, and few others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << NEEDED_BITS, dtype=bool)
        for batch in batches:
            bits[batch["point"].to_numpy().view(np.uint64) >> np.uint64(64 - NEEDED_BITS)] = True
        at = np.flatnonzero(bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(at)], names=["at"])

    bits = np.zeros(1 << NEEDED_BITS, dtype=bool)
    slices = (points.mapInArrow(run, "at long").groupBy(F.shiftright("at", 16).alias("slice"))
              .agg(F.collect_set(F.pmod("at", F.lit(1 << 16)).cast("int")).alias("low")))
    for r in slices.toLocalIterator():
        bits[(r["slice"] << 16) + np.array(r["low"])] = True
    return np.packbits(bits, bitorder="little")


def _point_sets(docs: DataFrame, needed: np.ndarray) -> DataFrame:
    """(point, shingles) of the points in ``needed``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            points, sets = [], []
            for _, hashes, cuts in shingle_sets(*text_bytes(batch["text"])):
                found = fingerprints(hashes, cuts)
                at = found.view(np.uint64) >> np.uint64(64 - NEEDED_BITS)
                wanted = (needed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
                for i in np.flatnonzero(wanted & (np.diff(cuts) > 0)).tolist():
                    if found[i] not in seen:
                        seen.add(found[i])
                        mine = hashes[cuts[i]:cuts[i + 1]]
                        points.append(int(found[i]))
                        sets.append(mine.astype(SHINGLE).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(points, pa.int64()), pa.array(sets, pa.binary())], names=["point", "shingles"])

    return docs.select("text").mapInArrow(run, "point long, shingles binary")


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of shingles that only one of two sets has."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    while len(x) > len(y):
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _maybe_linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for n, m, x, y in zip(batch["a_size"].to_pylist(), batch["b_size"].to_pylist(),
                              batch["a_bits"].to_pylist(), batch["b_bits"].to_pylist()):
            # |A and B| is at most (n + m - difference) / 2.
            shared = (n + m - least_difference(x, y)) // 2
            keep.append(100 * shared >= PERCENT * (n + m - shared))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["a_shingles"], batch["b_shingles"]):
            x = np.frombuffer(x.as_buffer(), SHINGLE)
            y = np.frombuffer(y.as_buffer(), SHINGLE)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _beside(pairs: DataFrame, about: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` (a, b) with what ``about`` says of both points."""
    for side in ("a", "b"):
        pairs = pairs.join(about.select(F.col("point").alias(side),
                                        *(F.col(c).alias(f"{side}_{c}") for c in columns)), side)
    return pairs


def true_links(docs: DataFrame, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose similarity reaches the limit.

    ``sketches`` (point, size, bits) rules most others out; only the rest's shingles
    are taken from ``docs`` again.
    """
    sized = _beside(pairs, sketches, "size", "bits").where(
        (100 * F.least("a_size", "b_size")) >= PERCENT * F.greatest("a_size", "b_size"))
    close = stored(sized.mapInArrow(_maybe_linked, "a long, b long"), "close-pairs")
    needed = _needed(close.select(F.explode(F.array("a", "b")).alias("point")))
    sets = stored(_point_sets(docs, needed), "point-sets")
    # Several tasks may have the same set; any of them will do.
    return stored(_beside(close, sets, "shingles").mapInArrow(_linked, "a long, b long").distinct(), "true-links")


def _may_link(a: str, b: str, both_sizes: F.Column) -> F.Column:
    """Whether parity bitmaps leave a link possible between two sides, each one or more sets.

    ``{side}_every`` has the bits that all sets of a side have, ``{side}_any`` those that any
    has.  Bits that every set of one side and none of the other has tell shingles apart, and
    of two linked sets' sizes together, at most (100 - PERCENT) / (100 + PERCENT) may differ.
    """
    differing = F.lit(0)
    for x, y in ((a, b), (b, a)):
        for i in range(FOLD_WORDS):
            differing += F.bit_count(F.col(f"{x}_every")[i].bitwiseAND(F.bitwise_not(F.col(f"{y}_any")[i])))
    return (100 + PERCENT) * differing <= (100 - PERCENT) * both_sizes


def point_links(docs: DataFrame, points: DataFrame) -> DataFrame:
    """(node, component) of all points that are linked with another point."""
    members = points.where(F.col("regions").isNotNull()).select(F.explode("regions").alias("region"), "point")
    picks = [F.min("point"), F.max("point")] + [
        F.min_by("point", F.xxhash64("point", F.lit(i))) for i in range(PIVOTS - 2)]
    shared = (members.groupBy("region").agg(*(p.alias(f"pivot{i}") for i, p in enumerate(picks)))
              .where("pivot0 <> pivot1"))
    members = stored(members.join(shared, "region").distinct(), "regions")
    sketches = (points.where(F.col("regions").isNotNull()).select("point", "size", "bits", "fold")
                .join(members.select("point").distinct(), "point", "left_semi").dropDuplicates(["point"]))
    sketches = stored(sketches, "sketches")
    near = members.select(
        "point", F.explode(F.array(*(f"pivot{i}" for i in range(PIVOTS)))).alias("pivot"))
    pairs = near.where("point <> pivot").select(
        F.least("point", "pivot").alias("a"), F.greatest("point", "pivot").alias("b")).distinct()
    links = true_links(docs, pairs, sketches)
    found = stored(components(links), "pivot-components")

    # Regions that still hold several components: compare these components' members.
    grouped = (members.select("region", "point").join(found, F.col("point") == F.col("node"), "left")
               .select("region", F.coalesce("component", "point").alias("part")).distinct())
    parts = sketches.join(found, F.col("point") == F.col("node"), "left").select(
        "point", "size", "fold", F.coalesce("component", "point").alias("part"))
    boxes = stored(parts.groupBy("part").agg(
        F.min("size").alias("least"), F.max("size").alias("most"),
        F.array(*(F.bit_and(F.col("fold")[i]) for i in range(FOLD_WORDS))).alias("every"),
        F.array(*(F.bit_or(F.col("fold")[i]) for i in range(FOLD_WORDS))).alias("any")), "component-boxes")
    several = (grouped.groupBy("region").agg(F.min("part").alias("low"), F.max("part").alias("high"))
               .where("low <> high").select("region"))
    open_parts = stored(grouped.join(several, "region").join(boxes, "part"), "open-regions")

    def named(df: DataFrame, name: str, *shared: str) -> DataFrame:
        return df.select(*shared, *(F.col(c).alias(f"{name}_{c}") for c in df.columns if c not in shared))

    both = (named(open_parts, "a", "region").join(named(open_parts, "b", "region"), "region")
            .where((F.col("a_part") < F.col("b_part"))
                   & (100 * F.col("a_most") >= PERCENT * F.col("b_least"))
                   & (100 * F.col("b_most") >= PERCENT * F.col("a_least"))
                   & _may_link("a", "b", F.col("a_most") + F.col("b_most")))
            .select("a_part", "b_part").distinct())
    members = parts.select("part", "point", "size", F.col("fold").alias("every"), F.col("fold").alias("any"))
    # First the members of one component that the other's box lets through, then the pairs.
    entering = (both.join(named(boxes, "b"), "b_part").join(named(members, "a"), "a_part")
                .where((100 * F.col("a_size") >= PERCENT * F.col("b_least"))
                       & (100 * F.col("b_most") >= PERCENT * F.col("a_size"))
                       & _may_link("a", "b", F.col("a_size") + F.col("b_most")))
                .select("b_part", "a_point", "a_size", "a_every", "a_any"))
    crossing = (entering.join(named(members, "b"), "b_part")
                .where((100 * F.least("a_size", "b_size") >= PERCENT * F.greatest("a_size", "b_size"))
                       & _may_link("a", "b", F.col("a_size") + F.col("b_size")))
                .select(F.col("a_point").alias("a"), F.col("b_point").alias("b")))
    more = true_links(docs, crossing, sketches)
    return stored(components(links.union(more)), "point-components")


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``row`` distinct, ``doc_id``, ``text``).

    Returns row, doc_id, n_shingles (size of the shingle set) and component_id,
    the smallest doc_id that links lead to.  Null and empty texts and texts
    without words have no shingles and stay alone.  Rows with a null doc_id take
    the smallest known id of their component, or null.
    """
    docs = docs.select("row", F.col("doc_id").cast("long").alias("doc_id"), "text")
    points = stored(_regions(docs, shingle_rarity(docs)), "shingle-points")
    found = point_links(docs, points)
    rows = (points.select("row", "doc_id", "size", "point").join(found, F.col("point") == F.col("node"), "left")
            .withColumn("part", F.when(F.col("size") > 0, F.coalesce("component", "point"))))
    least = stored(rows.where("size > 0").groupBy("part").agg(F.min("doc_id").alias("component_id"),
                                                              F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
                                                              .getField("row").alias("first_row")), "least-ids")
    return rows.join(least, "part", "left").select(
        "row", "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        ((F.col("size") == 0) | (F.col("row") == F.col("first_row"))).alias("first"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component, the one of smallest doc_id."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    found = similar_documents(rows.select(F.col(row).alias("row"), "doc_id", "text"))
    return rows.join(found.where("first").select(F.col("row").alias(row)), row, "left_semi").select(docs.columns)
