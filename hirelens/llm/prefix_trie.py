"""A trie of conversations that begin with the same turns.

Every turn gets a fixed-width id, the first bytes of a digest of its role and
text, and a conversation is the run of its turns' ids.  The runs are sorted over
the cluster, and each task builds adaptive radix trees over consecutive ones.
Path compression keeps a long conversation as one branch; only where a byte depth
ends a turn does the tree give a node.

Conversations with the same turns are first packed together, so a very common one
reaches a tree as few rows.  A node whose turns also begin the first or the last
conversation of a tree may go on in a neighbouring tree.  Such open nodes, a few
per tree, are then merged in order.

Null roles and texts count as empty.  Turns go by number, null first; turns with
the same number go by role, then by how their text begins.  Repeated rows are turns
of their own.  Turns without a conv_id are left out.  An empty table gives no nodes;
further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.radix_tree import RadixTree
from hirelens.llm.stored import stored

ID_BYTES = 16
PACKED_IDS = 4096
TREE_KEYS = 50_000
TREE_BYTES = 1 << 26
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) with the id and the number of characters of each turn, in order."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256))
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), F.substring(text, 1, 16).alias("head"),
                    F.substring(digest, 1, ID_BYTES).alias("id"), F.length(text).alias("chars"))
    return (conversations.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"], t["chars"])).alias("turns")))


def branch_off(sequences: DataFrame, every: int = 100, most: int = 6) -> DataFrame:
    """Conversations that branch off an earlier one.

    The first h turns come from the last conversation whose id is a multiple of
    ``every``, where h is a hash of the own id below ``most``; own turns follow
    after the first h.
    """
    base = (sequences.where(F.col("conv_id") % every == 0)
            .select(F.col("conv_id").alias("base"), F.slice("turns", 1, most - 1).alias("before")))
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    own = sequences.withColumn("h", h).withColumn("base", F.col("conv_id") - F.col("conv_id") % every)
    before = F.when(F.col("before").isNull() | (F.col("h") == 0), F.slice("turns", 1, 0)).otherwise(
        F.slice("before", 1, F.greatest("h", F.lit(1))))
    after = F.slice("turns", F.col("h") + 1, F.greatest(F.size("turns"), F.lit(1)))
    return own.join(base, "base", "left").select("conv_id", F.concat(before, after).alias("turns"))


def _key(turns: str) -> Column:
    return F.unhex(F.array_join(F.transform(turns, lambda t: F.hex(t["id"])), ""))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for up to PACKED_IDS consecutive conversations with the same turns."""
    for batch in batches:
        keys = batch.column("key").to_pylist()
        ids = batch.column("conv_id").to_pylist()
        starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        starts = [a for s, e in zip(starts, [*starts[1:], len(keys)]) for a in range(s, e, PACKED_IDS)]
        ends = [*starts[1:], len(keys)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(starts, pa.int64())),
             batch.column("chars").take(pa.array(starts, pa.int64())),
             pa.array([ids[a] for a in starts], pa.int64()),
             pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
             pa.array([",".join(map(str, ids[a:b])) for a, b in zip(starts, ends)], pa.string())],
            names=["key", "chars", "first", "n", "ids"])


@dataclass
class Below:
    """What lies in the part of a node's subtree that is finished."""

    convs: int = 0
    least: int | None = None
    leaves: int = 0
    saved: int = 0
    children: int = 0
    orphans: list[int] = field(default_factory=list)   # rows that wait for their parent's conv_id
    sample: tuple[bytes, list[int]] | None = None      # a key below, and its turns' lengths

    def add(self, other: Below) -> None:
        self.convs += other.convs
        self.least = min((x for x in (self.least, other.least) if x is not None), default=None)
        self.leaves += other.leaves
        self.saved += other.saved
        self.children += other.children
        self.orphans += other.orphans
        self.sample = self.sample or other.sample


class Nodes:
    """Rows of one tree's nodes.  Open nodes carry a number, their turn and its length."""

    COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               "ends_sha256", "above", "open", "turn", "chars"]
    SCHEMA = f"{NODE}, above long, open long, turn binary, chars long"

    def __init__(self, tree: RadixTree, first: bytes, last: bytes, number: int):
        self.rows: list[list] = []
        common = 0
        while common * ID_BYTES < min(len(first), len(last)) and (
                first[common * ID_BYTES:(common + 1) * ID_BYTES] == last[common * ID_BYTES:(common + 1) * ID_BYTES]):
            common += 1
        # Open nodes are numbered along the first conversation, then along the last.
        along_last = number + len(first) // ID_BYTES - common
        found = list(tree.branches())
        below = [Below() for _ in found]
        for i in range(len(found) - 1, -1, -1):
            branch, parent, begin, end = found[i]
            here = below[i]
            ends = None
            if branch.record is not None:
                n, least, ends, key, lengths = branch.record
                here.add(Below(n, least, sample=(key, lengths)))
            key, lengths = here.sample
            for depth in range(end // ID_BYTES, begin // ID_BYTES, -1):
                at = depth * ID_BYTES
                own_ends = ends if at == end and ends else NO_ENDS
                chars = lengths[depth - 1] if depth else 0
                if first.startswith(key[:at]):
                    here = self._open(here, depth, number + depth, own_ends, key, chars)
                elif last.startswith(key[:at]):
                    here = self._open(here, depth, along_last + depth, own_ends, key, chars)
                else:
                    here = self._closed(here, depth, own_ends, chars)
            if parent >= 0:
                below[parent].add(here)
            below[i] = None
        self.used = along_last + len(last) // ID_BYTES + 1 - number

    def _closed(self, here: Below, depth: int, ends: str, chars: int) -> Below:
        leaves, saved = here.leaves or 1, here.saved + (here.convs - 1) * chars
        for row in here.orphans:
            self.rows[row][2] = here.least
        self.rows.append([here.least, depth, None, here.convs, here.children, leaves, saved, ends,
                          None, None, None, None])
        return Below(here.convs, here.least, leaves, saved, 1, [len(self.rows) - 1], here.sample)

    def _open(self, here: Below, depth: int, number: int, ends: str, key: bytes, chars: int) -> Below:
        for row in here.orphans:
            self.rows[row][8] = number
        self.rows.append([here.least, depth, None, here.convs, here.children, here.leaves, here.saved, ends,
                          None, number, key[(depth - 1) * ID_BYTES:depth * ID_BYTES] if depth else b"", chars])
        return Below(sample=here.sample)

    def batch(self) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()] + [pa.int64()] * 2 + [pa.binary(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*self.rows), kinds)],
                                          names=self.COLUMNS)


def _grow(batches: Iterator[pa.RecordBatch], tree_keys: int) -> Iterator[pa.RecordBatch]:
    """Trees over the packed conversations of one range, in the order of their keys."""
    number = TaskContext.get().partitionId() << 40
    tree, keys, size, first = RadixTree(), 0, 0, b""
    last = lengths = least = digest = None
    n = 0

    def close() -> None:
        tree.insert(last, (n, least, digest.hexdigest(), last, lengths))

    for batch in batches:
        for key, chars, low, count, ids in zip(*(batch.column(c).to_pylist() for c in (
                "key", "chars", "first", "n", "ids"))):
            if key == last:
                n += count
                digest.update(b"," + ids.encode())
                continue
            if last is not None:
                close()
                keys, size = keys + 1, size + len(last)
                if keys >= tree_keys or size >= TREE_BYTES:
                    nodes = Nodes(tree, first, last, number)
                    number += nodes.used
                    yield nodes.batch()
                    tree, keys, size, first = RadixTree(), 0, 0, key
            else:
                first = key
            last, lengths, least, n, digest = key, chars, low, count, hashlib.sha256(ids.encode())
    if last is not None:
        close()
        yield Nodes(tree, first, last, number).batch()


@dataclass
class Open:
    """A node that several trees share, as far as they have been read."""

    numbers: list[int]
    turn: bytes
    chars: int
    ends: str
    below: Below


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the open ones, which come in the order of their numbers."""
    path: list[Open] = []
    done: list[tuple] = []

    def finish() -> None:
        node = path.pop()
        b, parent = node.below, path[-1] if path else None
        leaves, saved = b.leaves or 1, b.saved + (b.convs - 1) * node.chars
        done.append((b.least, len(path), None, b.convs, b.children, leaves, saved, node.ends,
                     parent.numbers[0] if parent else None, node.numbers))
        if parent:
            parent.below.add(Below(b.convs, b.least, leaves, saved, 1))

    def rows() -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string(), pa.int64(), pa.list_(pa.int64())]
        names = [*Nodes.COLUMNS[:9], "numbers"]
        out = pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], k) for i, k in enumerate(kinds)], names=names)
        done.clear()
        return out

    for batch in batches:
        for r in batch.to_pylist():
            depth = r["depth"]
            if len(path) > depth and path[depth].turn != r["turn"]:
                while len(path) > depth:
                    finish()
            if len(path) == depth:
                path.append(Open([], r["turn"], r["chars"], NO_ENDS, Below()))
            node = path[depth]
            node.numbers.append(r["open"])
            node.ends = r["ends_sha256"] if r["ends_sha256"] != NO_ENDS else node.ends
            node.below.add(Below(r["n_convs"], r["conv_id"], r["n_leaves"], r["saved_tokens"], r["n_children"]))
        yield rows()
    while path:
        finish()
    yield rows()


def prefix_nodes(sequences: DataFrame, tree_keys: int = TREE_KEYS) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``sequences``.

    ``sequences`` has ``conv_id`` and ``turns`` as :func:`turn_sequences` gives them.
    A node is named by its smallest conversation and its depth; ``saved_tokens`` counts
    the characters that sharing the turns of its subtree saves.  A tree holds at most
    ``tree_keys`` different conversations.
    """
    keyed = stored(sequences.select(_key("turns").alias("key"), F.col("turns.chars").alias("chars"), "conv_id"),
                   "turn-keys")
    packed = stored(keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
                    .mapInArrow(_pack, "key binary, chars array<int>, first long, n long, ids string"), "packed")
    grown = stored(packed.repartitionByRange("key").sortWithinPartitions("key", "first")
                   .mapInArrow(lambda rows: _grow(rows, tree_keys), Nodes.SCHEMA), "trees")
    shared = stored(grown.where("open IS NOT NULL").coalesce(1).sortWithinPartitions("open")
                    .mapInArrow(_merge, f"{NODE}, above long, numbers array<long>"), "shared-nodes")

    columns = [c.split(" ")[0] for c in NODE.split(", ")]
    parents = shared.select(F.explode("numbers").alias("above"), F.col("conv_id").alias("parent"))
    inner = grown.where("open IS NULL AND above IS NULL")
    waiting = grown.where("open IS NULL AND above IS NOT NULL").select(*columns, "above").union(
        shared.where("above IS NOT NULL").select(*columns, "above"))
    named = waiting.join(parents, "above").withColumn("parent_conv_id", F.col("parent"))
    return (inner.select(*columns).union(named.select(*columns))
            .union(shared.where("above IS NULL").select(*columns)))
