import random

from hirelens.llm.decontaminate import contaminated, drop_contaminated
from tests.llm.rows import doc, prose, table


def test_passages_are_found_whatever_surrounds_them(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, n)) for i, n in enumerate([3, 12, 40, 41, 90])] + [(5, None), (6, ""), (7, "...")]
    other = [prose(rng, 200) for _ in range(6)]
    words = items[4][1].split()
    words[50] = "changed"
    rows = [doc(0, other[0]), doc(1, f"{other[1]} {items[1][1]} {other[2]}"),
            doc(2, f"“{items[2][1].upper().replace(' ', ', ')}”"), doc(3, f"{other[3]} {' '.join(words)}"),
            doc(4, " ".join(items[3][1].split()[:20])), doc(5, None), doc(6, ""),
            doc(7, other[4] * 200 + " " + items[3][1]), doc(1, f"{other[1]} {items[1][1]} {other[2]}")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in contaminated(table(spark, rows), benchmark).collect())
    assert found == [(1, 1), (1, 1), (2, 2), (3, 4), (7, 3)]
    left = drop_contaminated(table(spark, rows).withColumnRenamed("source", "holds_item"), benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [0, 4, 5, 6]
    assert contaminated(table(spark, rows), benchmark.limit(0)).count() == 0
    assert contaminated(table(spark, []), benchmark).count() == 0


def test_an_item_without_its_last_words_is_found(spark):
    rng = random.Random(9)
    item = prose(rng, 40)
    benchmark = spark.createDataFrame([(1, item), (2, prose(rng, 60))], "item_id long, text string")
    docs = table(spark, [doc(1, " ".join(item.split()[:38])), doc(2, " ".join(item.split()[:25])), doc(3, "w1 w2")])
    found = contaminated(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, round(r.similarity, 4)) for r in found] == [(1, 1, round(34 / 36, 4))]
    assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [2, 3]


def test_similarity_is_the_same_for_any_block_size(spark):
    rng = random.Random(12)
    opening = prose(rng, 12)
    items = [f"{opening} {prose(rng, 25)}" for _ in range(12)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    changed = []
    for item in items:
        words = item.split()
        words[rng.randrange(20, 30)] = "other"
        changed.append(" ".join(words))
    docs = table(spark, [doc(i, f"{prose(rng, 30)} {t}") for i, t in enumerate(items + changed)])
    found = [sorted(map(tuple, contaminated(docs, benchmark, size).collect())) for size in (3, 4096)]
    assert found[0] == found[1] and len(found[0]) >= len(items)
