"""Exact deduplication through an extendible-hash index on shared files.

Texts are equal when their bytes are identical after lower-casing A-Z.  Each
task first chains the equal texts of its own input, so that a text travels once
per task however many copies there are.  The remaining texts go to buckets of a
directory over the leading bits of their hash.  The directory doubles wherever
a bucket is overfull, so each bucket is a key range that fits one owner task.
The owner chains texts of equal hash and compares their bytes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.stored import free_name, numbered, stored
from hirelens.llm.words import LOWER, chunks, text_bytes

BUCKET_BYTES = 8 << 20
HELD_BYTES = 32 << 20
AT_ONCE_BYTES = 2 << 20
MAX_DEPTH = 40

ENTRY = ("row long, doc_id long, text_sha256 string, key long, lead long, n_bytes long, "
         "body binary")


class Chains:
    """Texts seen so far by hash; equal texts get the number of the first one."""

    def __init__(self, held_bytes: int | None = None):
        self.limit, self.size, self.by_key = held_bytes, 0, {}

    def first(self, key: int, body: bytes, row: int) -> int:
        chain = self.by_key.setdefault(key, [])
        for other, lead in chain:
            if other == body:
                return lead
        if self.limit is not None and self.size + len(body) > self.limit:
            # Forgetting texts only makes more of them travel to their owners.
            self.by_key, self.size, chain = {}, 0, []
            self.by_key[key] = chain
        chain.append((body, row))
        self.size += len(body)
        return row


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of some AT_ONCE_BYTES of text, as each is copied several times."""
    for batch in batches:
        for start, end in chunks(text_bytes(batch["text"])[1], AT_ONCE_BYTES):
            yield batch.slice(start, end - start)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chains = Chains(HELD_BYTES)
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()),
                        ("text_sha256", pa.string()), ("key", pa.int64()),
                        ("lead", pa.int64()), ("n_bytes", pa.int64()), ("body", pa.binary())])
    for batch in _pieces(batches):
        raw, offsets = text_bytes(batch["text"])
        whole = LOWER[raw].tobytes()
        rows, cuts = batch["row"].to_pylist(), offsets.tolist()
        digests, keys, leads, bodies = [], [], [], []
        for i, row in enumerate(rows):
            body = whole[cuts[i]:cuts[i + 1]]
            digest = hashlib.sha256(body)
            key = int.from_bytes(digest.digest()[:8], "big", signed=True)
            lead = chains.first(key, body, row)
            digests.append(digest.hexdigest())
            keys.append(key)
            leads.append(lead)
            bodies.append(body if lead == row else None)
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(digests, pa.string()),
             pa.array(keys, pa.int64()), pa.array(leads, pa.int64()),
             pa.array(offsets[1:] - offsets[:-1]), pa.array(bodies, pa.binary())], schema=schema)


def _owner(table: pa.Table) -> pa.Table:
    """Chain one bucket's texts; return the leads that equal an earlier one."""
    chains, leads, firsts = Chains(), [], []
    table = table.sort_by("row")
    for batch in table.to_batches():
        for row, key, body in zip(batch["row"].to_pylist(), batch["key"].to_pylist(),
                                  batch["body"]):
            first = chains.first(key, body.as_buffer().to_pybytes(), row)
            if first != row:
                leads.append(row)
                firsts.append(first)
    return pa.table({"lead": pa.array(leads, pa.int64()), "first": pa.array(firsts, pa.int64())})


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def bucket_of(entries: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> Column:
    """The bucket of each entry, from a directory that doubles where buckets overflow.

    The directory starts with buckets about half full.  Each doubling looks only
    at overfull buckets, and a bucket whose texts all share one hash is not
    split further.
    """
    total = entries.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1.0, 2 * total / bucket_bytes))))
    waiting, bucket = entries, None
    levels = []
    while depth < MAX_DEPTH:
        overfull = [r["prefix"] for r in (
            waiting.groupBy(_prefix(depth).alias("prefix"))
            .agg(F.sum("n_bytes").alias("held"), F.min("key").alias("low"),
                 F.max("key").alias("high"))
            .where((F.col("held") > bucket_bytes) & (F.col("low") < F.col("high")))
            .select("prefix").collect())]
        if not overfull:
            break
        levels.append((depth, overfull))
        waiting = waiting.where(_prefix(depth).isin(overfull))
        depth += 1
    bucket = F.struct(F.lit(depth).alias("depth"), _prefix(depth).alias("prefix"))
    for level, overfull in reversed(levels):
        bucket = F.when(_prefix(level).isin(overfull), bucket).otherwise(
            F.struct(F.lit(level).alias("depth"), _prefix(level).alias("prefix")))
    return bucket


def with_rows(docs: DataFrame, row: str = "row") -> DataFrame:
    """``docs`` with a distinct number for each row, fixed once the index is written."""
    return docs.withColumn(row, F.monotonically_increasing_id())


def equal_texts(docs: DataFrame, row: str = "row",
                bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per row of ``docs`` (``row`` distinct, ``doc_id``, ``text``).

    Returns row, doc_id, keep_id, group_size, kept and text_sha256.  Of equal
    texts the row with the largest doc_id stays; a null doc_id loses to any
    other, and of rows with the same doc_id one stays.  A null text counts as
    empty.  Other columns of ``docs`` are ignored.
    """
    source = docs.select(F.col(row).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                         F.col("text"))
    index = stored(source.mapInArrow(_entries, ENTRY), "text-index")
    leads = index.where(F.col("body").isNotNull())
    merged = (leads.select("row", "key", "body", bucket_of(leads, bucket_bytes).alias("bucket"))
              .groupBy("bucket").applyInArrow(_owner, "lead long, first long"))
    members = (index.select("row", "doc_id", "text_sha256", "lead").join(merged, "lead", "left")
               .withColumn("first", F.coalesce("first", "lead")))
    members = stored(members, "text-groups")
    groups = members.groupBy("first").agg(F.max(F.struct("doc_id", "row")).alias("best"),
                                          F.count("*").alias("group_size"))
    return members.join(groups, "first").select(
        "row", "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    kept = equal_texts(rows, row).where("kept").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)
