import hashlib
import random
import zlib
from collections import defaultdict

from hirelens.llm import prefix_trie as P
from hirelens.llm.radix_tree import RadixTree

TURNS = "conv_id long, turn int, role string, text string"


def plain_nodes(sequences):
    """Node rows from a dictionary of all beginnings."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in sequences.items():
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    out = set()
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                 len(children[node]), leaves[node], saved[node],
                 hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return out


def plain_sequences(rows):
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    out = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 6
        out[c] = tuple(own.get(c - c % 100, [])[:h] + own[c][h:])
    return out


def made_up_turns():
    rng = random.Random(3)
    rows = []
    for conv in [*range(60), *range(100, 160), *range(205, 260)]:  # conversation 200 is missing
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, None if turn == 0 and conv % 7 == 0 else turn, rng.choice(["user", None]),
                         rng.choice(["hello", "é", "", None, "what is this"]) if turn else "hello"))
    return rows + rows[:5]


def test_nodes_equal_a_plain_trie(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "text AS key", "turn AS n").repartition(3)
    want = plain_nodes(plain_sequences(rows))
    for tree_keys in (1, 7, 1000):
        got = P.prefix_nodes(P.branch_off(P.turn_sequences(turns)), tree_keys).collect()
        assert len(got) == len(want)
        assert {tuple(r) for r in got} == want


def test_common_and_long_conversations(spark):
    rows = [(c, 0, "user", "same") for c in range(9000)]
    rows += [(20_000, t, "user", f"turn {t}") for t in range(3000)]
    turns = P.turn_sequences(spark.createDataFrame(rows, TURNS))
    got = {tuple(r) for r in P.prefix_nodes(turns).collect()}
    assert got == plain_nodes({**{c: (("user", "same"),) for c in range(9000)},
                               20_000: tuple(("user", f"turn {t}") for t in range(3000))})
    assert P.prefix_nodes(turns.limit(0)).collect() == []


def test_tree_keeps_every_key_in_every_layout():
    rng = random.Random(4)
    keys = {bytes([a, b % 5]) * rng.randrange(1, 4) for a in range(256) for b in range(3)} | {b""}
    tree = RadixTree()
    for key in sorted(keys, key=lambda k: rng.random()):
        tree.insert(key, key)
    found = [(branch.record, end) for branch, _, _, end in tree.branches() if branch.record is not None]
    assert {k for k, _ in found} == keys
    assert all(end == len(k) for k, end in found)
