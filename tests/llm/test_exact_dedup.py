import hashlib
import random
import string

import pyarrow as pa

from hirelens.llm.exact_dedup import AT_ONCE_BYTES, _entries, drop_equal_texts, equal_texts, with_rows
from tests.llm.rows import DOCS, doc, prose, table

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    out = []
    for text, ids in groups.items():
        best = max(ids, key=lambda i: (i is not None, i or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, best, len(ids), digest) for i in ids]
    return sorted(out, key=repr)


def rows_with_copies():
    rng = random.Random(1)
    texts = [prose(rng, 30) for _ in range(40)] + ["", "É", "é", "Straße", "a" * 300_000]
    rows = [doc(i, rng.choice(texts)) for i in range(300)]
    rows += [doc(1000 + i, texts[0].upper()) for i in range(200)]
    return rows + [doc(5, None), doc(7, ""), doc(None, texts[1]), doc(3, texts[2]), doc(3, texts[2])]


def test_groups_equal_a_plain_grouping_at_any_bucket_size(spark):
    rows = rows_with_copies()
    docs = table(spark, rows).repartition(5)
    for bucket_bytes in (500, 8 << 20):
        found = equal_texts(with_rows(docs), bucket_bytes=bucket_bytes).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found),
                      key=repr) == expected(rows)
        kept = [r for r in found if r.kept]
        assert len(kept) == len({r.text_sha256 for r in found})
        assert all(r.doc_id == r.keep_id for r in kept)


def test_dropping_copies_keeps_columns_and_one_row_of_each_text(spark):
    rows = [(r[0], r[1], "x", i) for i, r in enumerate(rows_with_copies())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, kept int")
    left = drop_equal_texts(docs)
    assert left.columns == docs.columns
    texts = [(r.text or "").translate(LOWER) for r in left.collect()]
    assert sorted(texts) == sorted({(r[1] or "").translate(LOWER) for r in rows})


def test_a_large_batch_is_indexed_in_pieces():
    texts = [f"{i:04d}" * 5_000 for i in range(400)]
    batch = pa.record_batch({"row": pa.array(range(400)), "doc_id": pa.array(range(400)), "text": texts})
    made = list(_entries(iter([batch])))
    assert [row for part in made for row in part["row"].to_pylist()] == list(range(400))
    assert max(part["body"].nbytes for part in made) < 1.1 * AT_ONCE_BYTES


def test_empty_table(spark):
    docs = table(spark, [])
    assert equal_texts(with_rows(docs)).count() == 0
    assert drop_equal_texts(docs).count() == 0
    assert DOCS.count(",") + 1 == len(docs.columns)
