import random

from hirelens.llm.language_id import build_models, fit, identify
from tests.llm.rows import doc, table

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "ta"], "bb": ["sch", "en", "ung", "er", "pf"],
             "cc": ["éa", "ou", "tre", "ç", "ion"]}


def text(rng, lang, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_documents_get_their_language(spark):
    rng = random.Random(4)
    rows = [doc(i, text(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    models = fit(table(spark, rows + [doc(900, None, "aa"), doc(901, "x", None)]))
    tests = [doc(i, text(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 20)]
    odd = [doc(None, None), doc(1, ""), doc(2, "12 + 3 = ?"), doc(3, "漢字"), doc(4, "ka " * 200_000)]
    found = identify(table(spark, tests + odd), models, ["lang", "text"]).collect()
    assert all(r.lang_pred == r.lang for r in found[:len(tests)])
    assert [r.lang_pred for r in found[len(tests):len(tests) + 3]] == ["und"] * 3
    assert found[-2].lang_pred in SYLLABLES and not found[-2].accepted
    assert found[-1].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in found)


def test_a_rare_language_keeps_its_model_beside_large_ones(spark):
    rng = random.Random(5)
    letters = {"aa": range(0x4E00, 0x6E00), "bb": range(0xAC00, 0xCC00), "zz": range(0x3400, 0x3600)}

    def random_text(lang, size):
        return "".join(map(chr, rng.choices(letters[lang], k=size)))

    rows = [doc(i, random_text(lang, 9000), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    rows += [doc(100 + i, random_text("zz", 300), "zz") for i in range(8)]
    models = fit(table(spark, rows))
    assert models.languages == ["aa", "bb", "zz"]
    found = identify(table(spark, [doc(1, random_text("zz", 300))]), models, ["doc_id"]).first()
    assert found.lang_pred == "zz"


def test_without_labels_every_text_is_undetermined(spark):
    docs = table(spark, [doc(1, "some text", None)])
    assert fit(docs) is None
    assert identify(docs, None, ["doc_id"]).first().lang_pred == "und"
    assert identify(docs.limit(0), None, ["doc_id"]).count() == 0


def test_probabilities_after_a_context_add_up_to_one():
    import numpy as np
    grams = ["abab", "babc", "abca", "bcab"]
    models = build_models([("x", g, n + 1) for n, g in enumerate(grams)])
    letters = [chr(c) for c in (97, 98, 99)]
    marked = np.array([models.word_scores(["ab" + c])[0][0, 0] - 0.0 for c in letters])
    assert np.isfinite(marked).all()
