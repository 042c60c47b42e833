import hashlib
import random

from hirelens.llm.suffix_dedup import drop_repeated_passages, merge_runs
from tests.llm.rows import doc, prose, table

LAST = float("inf")


def expected(rows):
    """Every 50-byte string looked up in a plain dictionary of least ids."""
    texts = [(LAST if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    least = {}
    for i, text in texts:
        for p in range(len(text) - 49):
            least[text[p:p + 50]] = min(i, least.get(text[p:p + 50], LAST))
    out = []
    for (i, text), row in zip(texts, rows):
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if least[text[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        left = bytes(c for c, g in zip(text, gone) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((row[0], len(text), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out, key=repr)


def found(docs, **sizes):
    rows = drop_repeated_passages(docs, **sizes).collect()
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows), key=repr)


def test_removes_what_a_plain_lookup_of_all_strings_removes(spark):
    rng = random.Random(4)
    passages = [prose(rng, n) for n in (9, 12, 13, 14, 30, 200)] + ["é" * 40, "x" * 49, "y" * 50, "\0" * 70]
    rows = [doc(i, " ".join(rng.choice([prose(rng, rng.randrange(20)), rng.choice(passages)])
                            for _ in range(rng.randrange(8)))) for i in range(200)]
    rows += [doc(300 + i, rows[3 + i % 2][1]) for i in range(60)]
    rows += [doc(None, rows[5][1]), doc(None, passages[4]), doc(7, None), doc(8, ""), doc(-3, passages[5]),
             doc(9, rows[9][1]), doc(9, passages[4]), doc(400, "ab" * 3000), doc(401, "ba" * 2000 + "c")]
    rng.shuffle(rows)
    docs = table(spark, rows).repartition(3)
    assert found(docs) == expected(rows)
    assert found(docs, run_bytes=2000, owner_bytes=5000) == expected(rows)


def test_long_texts_across_blocks(spark):
    rng = random.Random(5)
    text = prose(rng, 300_000, 10**6)
    middle = (1 << 20) - 30
    rows = [doc(1, text[middle:middle + 60]), doc(2, text), doc(3, text[1000:1500])]
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in drop_repeated_passages(table(spark, rows)).collect()}
    assert got == {1: (0, 0), 2: (60, 1), 3: (500, 1)}


def test_merge_gives_sorted_order_and_common_prefixes():
    rng = random.Random(6)

    def prefix(a, b):
        return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))

    for n in (1, 2, 5, 8):
        runs = [sorted({bytes(rng.choices(b"ab", k=6)) for _ in range(rng.randrange(30))}) for _ in range(n)]
        merged, shared = merge_runs([(r, [0, *map(prefix, r, r[1:])][:len(r)]) for r in runs])
        feeds = [iter(r) for r in runs]
        strings = [next(feeds[i]) for i in merged]
        assert strings == sorted(s for r in runs for s in r)
        assert shared[1:] == list(map(prefix, strings, strings[1:]))


def test_empty_table_and_clashing_columns(spark):
    assert drop_repeated_passages(table(spark, [])).count() == 0
    docs = spark.createDataFrame([(2, "a" * 60, "x", "y"), (1, "a" * 55, "x", "y")],
                                 "doc_id int, text string, id string, spans string")
    assert {(r.doc_id, r.n_removed) for r in drop_repeated_passages(docs).collect()} == {(1, 0), (2, 60)}
