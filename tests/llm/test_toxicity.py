"""The words that stand for abuse here are made up for the tests."""

import random

from hirelens.llm.toxicity import REJECT, Lexicon, fit, score
from tests.llm.rows import doc, prose, table

BAD = ["grumpolt", "vexnarg", "dratskul"]


def labelled(rng, n):
    rows, labels = [], []
    for i in range(n):
        words = prose(rng, 60).split()
        toxic = i % 3 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(BAD) + rng.choice(["", ",", "!"]))
        rows.append(doc(i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_learned_terms_misspellings_and_quotations(spark):
    rng = random.Random(5)
    rows, labels = labelled(rng, 400)
    known = spark.createDataFrame(labels + [(1, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    model = fit(table(spark, rows), known)
    assert {t.rstrip("$") for t in model.lexicon.exact} == set(BAD)
    clean = prose(rng, 80)
    cases = [clean, f"{clean} grumpolt and vexnarg {clean} dratskul", None, "",
             f"{clean} Grumpolk vexnrag vexnaarg dratskull dr@tskul {clean}",
             f"{clean} they called it “grumpolt” {clean}", f"{clean} grumpolt {clean}"]
    found = [r.score for r in score(table(spark, [doc(i, t) for i, t in enumerate(cases)]).coalesce(1),
                                    model, ["doc_id"]).orderBy("doc_id").collect()]
    assert found[0] < REJECT and found[2] == found[3] == found[0]
    assert found[1] >= REJECT and found[4] >= REJECT
    assert found[5] < found[6]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(6)
    terms = ["".join(rng.choices("ab", k=rng.randint(3, 7))) for _ in range(12)]
    lexicon = Lexicon({t + "$": 1.0 for t in terms})
    for _ in range(2000):
        word = "".join(rng.choices("abc", k=rng.randint(2, 8)))
        least = min(distance(word, t) for t in terms)
        hit = lexicon.near(word)
        assert (hit[1] if hit else None) == (least if least < 2 else None), (word, terms, hit)


def test_short_terms_and_first_letters_may_be_misspelled(spark):
    rng = random.Random(7)
    rows, labels = labelled(rng, 400)
    rows = [(i, text.replace("grumpolt", "zulk"), *rest) for i, text, *rest in rows]
    model = fit(table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int"))
    clean = prose(rng, 80)
    cases = [clean, f"{clean} zolk zulkk {clean} zuk", f"{clean} bexnarg {clean} tratskul exnarg"]
    found = [r.score for r in score(table(spark, [doc(i, t) for i, t in enumerate(cases)]).coalesce(1),
                                    model, ["doc_id"]).orderBy("doc_id").collect()]
    assert found[0] < REJECT <= min(found[1:])


def test_nothing_to_learn_from(spark):
    docs = table(spark, [doc(1, "text"), doc(2, None)])
    assert fit(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int")) is None
    assert [r.score for r in score(docs, None, ["doc_id"]).collect()] == [0.0, 0.0]
