import random
import re

from hirelens.llm.exact_dedup import with_rows
from hirelens.llm.jaccard_join import drop_similar, similar_documents
from tests.llm.rows import doc, prose, table


def shingle_set(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = [shingle_set(r[1]) for r in rows]
    part = list(range(len(rows)))

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                part[max(root(i), root(j))] = min(root(i), root(j))
    least = {}
    for i, r in enumerate(rows):
        least[root(i)] = min(least.get(root(i), r[0]), r[0])
    return sorted((r[0], len(sets[i]), least[root(i)]) for i, r in enumerate(rows))


def rows_with_chains():
    rng = random.Random(7)
    rows, common = [], prose(rng, 60).split()
    for group in range(12):
        words = prose(rng, rng.choice([6, 30, 120, 400])).split()
        for _ in range(rng.choice([1, 2, 5, 12])):
            for _ in range(max(1, len(words) // 60)):  # copies of copies drift apart
                words[rng.randrange(len(words))] = f"e{rng.randrange(10 ** 6)}"
            rows.append(" ".join(words))
    rows += [" ".join(common + prose(rng, 12).split()) for _ in range(15)]
    rows += [" ".join(common) + " x", " ".join(common).upper(), "a b", "A  b", "a b c", "", None, "\t", "É", "é",
             "r " * 50_000]
    rng.shuffle(rows)
    return [doc(i * 3, t) for i, t in enumerate(rows)]


def test_components_equal_comparing_all_pairs(spark):
    rows = rows_with_chains()
    found = similar_documents(with_rows(table(spark, rows).repartition(4))).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute(rows)
    kept = {r.doc_id for r in found if r["first"]}
    assert kept == {i for i, n, c in brute(rows) if n == 0 or i == c}


def test_one_document_of_each_component_stays(spark):
    rows = [(1, "a b c d e f", 1), (2, "A b c d e f", 2), (2, "a b c d e f", 3), (None, "a b c d e f", 4),
            (5, None, 5), (6, "", 6), (None, "z z", 7)]
    left = drop_similar(spark.createDataFrame(rows, "doc_id long, text string, row int"))
    assert left.columns == ["doc_id", "text", "row"]
    assert sorted(r["row"] for r in left.collect()) == [1, 5, 6, 7]
    assert drop_similar(left.limit(0)).count() == 0
