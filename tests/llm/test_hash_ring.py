import random
import zlib
from collections import Counter, defaultdict

from hirelens.llm.hash_ring import assign_shards, flows, ring
from tests.llm.rows import doc, prose, table


def check(rows, found, shards):
    def size(text):
        return len((text or "").encode()) + 1

    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (i, size(t), zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(2)
    rows = [doc(i * 7, prose(rng, 5)) for i in range(1003)]
    rows += [doc(1, None), doc(2, ""), doc(3, "é"), doc(3, "é"), doc(None, "x"), doc(None, None)]
    check(rows, assign_shards(table(spark, rows), 16).collect(), 16)
    check(rows[:5], assign_shards(table(spark, rows[:5]), 16).collect(), 16)
    assert assign_shards(table(spark, []), 16).count() == 0


def test_only_overflow_leaves_its_own_shard():
    owners = ring(16)
    rng = random.Random(3)
    counts = Counter(rng.randrange(len(owners)) for _ in range(200_000))
    placed = flows(counts, owners, 16)
    own = Counter()
    for cell, count in counts.items():
        own[owners[cell]] += count
    overflow = sum(max(0, n - 200_000 // 16) for n in own.values())
    moved = sum(end - start for cell, start, end, shard, _ in placed if shard != owners[cell])
    assert moved <= overflow


def test_a_further_shard_takes_points_only_for_itself():
    before, after = ring(16), ring(17)
    assert all(a == b or a == 16 for a, b in zip(after, before))
