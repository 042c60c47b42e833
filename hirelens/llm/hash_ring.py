"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns several points of the ring.  A row hashes to an arc and belongs
to the shard whose point ends it.  A full shard takes no more: the arc's
remaining rows continue clockwise to the next point whose shard has room.
Capacities add up to the number of rows, so shard sizes differ by one at most,
and only overflowing rows leave the shard that plain consistent hashing gives.

Only the number of rows on each arc reaches the Spark driver.  From these counts
follow the intervals of each arc's ranks that go to each shard, so every arc
places its own rows independently.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POINTS_PER_SHARD = 256
RING_BITS = 16


def ring(shards: int, points: int = POINTS_PER_SHARD) -> list[int]:
    """The shard that owns each cell of the ring, found clockwise at the next point.

    A shard's points don't depend on the number of shards.
    """
    cells = 1 << RING_BITS
    owner_at: dict[int, int] = {}
    for shard in range(shards):
        places = np.random.default_rng([shard, 0x51A2D]).integers(0, cells, points)
        for place in places.tolist():
            owner_at.setdefault(place, shard)
    owners, current = [0] * cells, owner_at[min(owner_at)]
    for cell in range(cells - 1, -1, -1):
        current = owner_at.get(cell, current)
        owners[cell] = current
    return owners


def flows(counts: dict[int, int], owners: list[int],
          shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where each cell's rows go: (cell, first rank, end rank, shard, first slot).

    Rows first fill their own shard.  What finds it full moves clockwise, cell by
    cell, until every row is placed.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, out = [0] * shards, []

    def place(cell: int, start: int, end: int, shard: int) -> int:
        take = min(end - start, room[shard] - used[shard])
        if take:
            out.append((cell, start, start + take, shard, used[shard]))
            used[shard] += take
        return start + take

    waiting = []
    for cell in sorted(counts):
        start = place(cell, 0, counts[cell], owners[cell])
        if start < counts[cell]:
            waiting.append((cell, start, counts[cell]))
    for cell, start, end in waiting:
        at = cell
        while start < end:
            at = (at + 1) % len(owners)
            start = place(cell, start, end, owners[at])
    return out


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Each row's shard and its gapless slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``rows``: shard counts differ by one at most), shard, slot and grown_shard
    (null: under this law a further shard also moves rows between old ones).
    Repeated rows and null ids are placed like any other row; a null text has no
    bytes.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    ).withColumn("place", F.xxhash64("doc_id", "size", "text_crc32")).withColumn(
        "cell", F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - RING_BITS).cast("int"))
    counts = {r["cell"]: r["count"]
              for r in docs.select(F.shiftrightunsigned(F.xxhash64(F.col("doc_id")),
                                                        64 - RING_BITS).cast("int").alias("cell"))
              .groupBy("cell").count().collect()}
    by_cell = defaultdict(list)
    for cell, start, end, shard, slot in flows(counts, ring(shards), shards):
        by_cell[cell].append((start, end, shard, slot))
    intervals = docs.sparkSession.createDataFrame(
        [(cell, parts) for cell, parts in by_cell.items()],
        "cell int, parts array<struct<start:long,end:long,shard:int,slot:long>>")
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("place")) - 1
    part = F.filter("parts", lambda p: (p["start"] <= F.col("rank")) & (F.col("rank") < p["end"]))
    return (rows.withColumn("rank", rank).join(F.broadcast(intervals), "cell")
            .withColumn("part", part[0])
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    F.col("part.shard").alias("shard"),
                    (F.col("part.slot") + F.col("rank") - F.col("part.start")).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
