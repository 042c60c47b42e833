import random

import numpy as np

from hirelens.llm.quality import both_views, fit, measured, pseudo_label_sums, score, step_sums
from tests.llm.rows import doc, prose, table


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(12)
    rows, labels = [], []
    for i in range(500):
        good = i % 3 > 0
        text = prose(rng, 80) if good else " ".join(f"w{rng.randrange(5)}###" for _ in range(80))
        rows.append(doc(i, text, source=f"{'good' if good else 'bad'}{rng.randrange(3)}"))
        labels.append((i, int(good)))
    odd = [(None, None, None, None, None), doc(900, ""), doc(901, "x" * 300_000)]
    docs = table(spark, rows + odd)
    model = fit(docs, spark.createDataFrame(labels[:250] + [(3, None)], "doc_id long, quality int"))
    found = {r.doc_id: r.score for r in score(docs, model).collect()}
    assert len(found) == len(rows) + 3 and all(0 <= s <= 1 for s in found.values())
    assert sum((found[i] > 0.5) == good for i, good in labels[250:]) >= 245


def test_views_teach_each_other(spark):
    """Labels cover one source of each kind; what the other sources are, only the text view can tell."""
    rng = random.Random(13)
    rows, labels = [], []
    for i in range(900):
        good, site = i % 2, rng.randrange(6) if i >= 80 else 0
        text = prose(rng, 60) if good else " ".join(f"w{rng.randrange(5)}###" for _ in range(60))
        rows.append(doc(i, text, source=f"{'good' if good else 'bad'}{site}"))
        labels.append((i, good))
    docs = table(spark, rows)
    known = spark.createDataFrame(labels[:80], "doc_id long, quality int")
    unseen = [i for i, r in enumerate(rows) if not str(r).count("good0") and not str(r).count("bad0")]
    right = []
    for rounds in (0, 4):
        found = {r.doc_id: r.metadata_score for r in score(docs, fit(docs, known, rounds=rounds)).collect()}
        right.append(sum((found[i] > 0.5) == (i % 2) for i in unseen) / len(unseen))
    assert right[0] < 0.7 and right[1] > 0.97, right


def test_sums_of_a_step_don_t_depend_on_how_documents_are_dealt(spark):
    rng = random.Random(14)
    docs = table(spark, [doc(i, prose(rng, 20), source=f"s{i % 3}") for i in range(60)] + [(None,) * 5])
    facts = measured(docs)
    x = both_views(facts.toArrow()["facts"])
    teachers = [np.append(np.zeros(v.shape[1] - 1), 9.0) for v in x]
    weights = [np.full(v.shape[1], 0.1) for v in x]
    for parts in (1, 7):
        told = pseudo_label_sums(facts.repartition(parts), teachers, weights)
        for i in (0, 1):
            assert np.allclose(told[i][1], step_sums(x[i], 1, weights[i])) and told[i][1][0] == 61
            assert not told[i][0].any()


def test_without_labels(spark):
    docs = table(spark, [doc(1, "a")])
    assert fit(docs, spark.createDataFrame([], "doc_id long, quality int")) is None
    assert score(docs, None).first().score == 0.5
    assert score(docs.limit(0), None).count() == 0
