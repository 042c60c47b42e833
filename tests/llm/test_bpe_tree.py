import os
import random

import pytest

from hirelens.llm import bpe_tree
from tests.llm.rows import doc, prose, table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def odd_text(rng, length):
    """Runs of letters, signs, scripts and marks that rarely hold a space; made up for the test."""
    parts = rng.sample(["abcdefgh", "a", "the", "ing", "é", "é", "日本語", "!!", "'s", "'re", "12",
                        "<|endoftext|>", "<|endof", "İ", "😀", "aaaa", "Σ", "\x1c", "\xa0", "한국"], 6)
    space = rng.choice([0, 0.02, 0.2])
    return "".join(" " if rng.random() < space else rng.choice(parts) for _ in range(length))


def test_joined_pieces_equal_the_whole_text(path, library):
    encoder, rng = bpe_tree.Encoder(path), random.Random(5)
    for _ in range(300):
        text = odd_text(rng, rng.randrange(2, 400))
        pieces = rng.choice([2, 3, 8])
        edges = [len(text) * i // pieces for i in range(pieces + 1)]
        parts = [text[a:b] for a, b in zip(edges, edges[1:])]
        joined = bpe_tree.join_pieces(encoder, parts, [encoder.one(p) for p in parts])
        assert joined.ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_rows_equal_the_library(spark, path, library):
    rng = random.Random(6)
    texts = [None, "", " \n ", "Hello, World's\tend<|endoftext|>", "ab" * 3000, odd_text(rng, 2000),
             odd_text(rng, 900), prose(rng, 900), prose(rng, 20), prose(rng, 20)]
    docs = table(spark, [doc(i, t) for i, t in enumerate(texts)] + [doc(3, texts[3])])
    clash = docs.selectExpr("*", "source AS row", "lang AS piece")
    rows = bpe_tree.encode(clash, path, ["doc_id", "row"], piece_chars=500).collect()
    assert sorted(r["doc_id"] for r in rows) == [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9]
    for r in rows:
        want = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["token_ids"] == want
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)
    assert bpe_tree.encode(docs.limit(0), path, ["doc_id"]).collect() == []
