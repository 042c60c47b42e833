import functools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from hirelens.llm.packing import PieceTokenizer, ShardIndex, pack, window_ends
from tests.llm.rows import doc, prose, table


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.cache
def tokenizer(path):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


def plain_ids(path, text):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


def test_pieces_give_the_tokenizer_s_ids(vocabulary):
    rng = random.Random(9)
    texts = ["".join(rng.choices(["a", "B", "é", " ", " ", "\n", "'s", "1", "!", "\t", " ", "\x1c", "漢"], k=40))
             for _ in range(400)]
    texts += ["", " ", "a ", " a", "a  b", "x <|endoftext|> y", "it 's", "a\n b", "a \n", "one two three"]
    for text, ids in zip(texts, PieceTokenizer(vocabulary).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain_ids(vocabulary, text), repr(text)


def test_every_token_is_packed_once(spark, vocabulary):
    rng = random.Random(10)
    rows = [doc(i, prose(rng, rng.choice([3, 50, 600, 3000]))) for i in range(150)]
    rows += [doc(1000, None), doc(1001, ""), doc(1002, "é" * 9000)]
    expected = {r[0]: [*plain_ids(vocabulary, r[1]), 1] for r in rows}
    for shard_tokens in (3_000_000, 20_000):
        pieces = pack(table(spark, rows), vocabulary, shard_tokens=shard_tokens).collect()
        by_doc, by_sequence = defaultdict(list), defaultdict(list)
        for p in pieces:
            by_doc[p.doc_id].append(p)
            by_sequence[p.sequence_id].append(p)
            ids = expected[p.doc_id][p.start:p.start + p.length]
            assert p.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
            assert p.doc_tokens == len(expected[p.doc_id])
        assert by_doc.keys() == expected.keys()
        for found in [*([(p.start, p.length) for p in ps] for ps in by_doc.values()),
                      *([(p.offset, p.length) for p in ps] for ps in by_sequence.values())]:
            at = 0
            for start, length in sorted(found):
                assert start == at
                at += length
        lengths = [sum(p.length for p in ps) for ps in by_sequence.values()]
        assert all(n <= 2048 and n & (n - 1) == 0 for n in lengths)
        assert sum(lengths) == sum(map(len, expected.values()))


def test_similar_documents_share_sequences(spark, vocabulary):
    rng = random.Random(11)
    rows = [doc(i, " ".join(f"{'abcdefgh'[i % 8]}{rng.randrange(50)}q" for _ in range(150))) for i in range(160)]
    groups = defaultdict(set)
    for p in pack(table(spark, rows), vocabulary).collect():
        groups[p.sequence_id].add(p.doc_id % 8)
    assert sum(map(len, groups.values())) / len(groups) < 2.5


def test_similar_documents_share_sequences_across_many_shards(spark, vocabulary):
    rng = random.Random(12)
    words = sorted(w[1:] for w in tokenizer(vocabulary).get_vocab() if w[0] == "Ġ" and w[1:].isascii() and w[1:].isalpha())
    rng.shuffle(words)
    rows = [doc(i, " ".join(rng.choices(words[i % 32 * 200:][:200], k=400))) for i in range(320)]
    groups, lengths = defaultdict(set), defaultdict(int)
    for p in pack(table(spark, rows), vocabulary, shard_tokens=16_000).collect():
        groups[p.sequence_id].add(p.doc_id % 32)
        lengths[p.sequence_id] += p.length
    assert len({sequence >> 32 for sequence in groups}) > 4
    full = [len(groups[sequence]) for sequence, n in lengths.items() if n == 2048]
    assert sum(full) / len(full) < 3


def test_neighbours_are_ranked_by_all_shared_terms():
    rare, shared = np.arange(100, 120), np.arange(20)
    docs = [np.concatenate([rare, shared]), np.concatenate([shared, np.arange(200, 220)]),
            np.arange(300, 340), np.concatenate([shared[:3], np.arange(400, 437)])]
    idf = np.ones(500, dtype=np.float32)
    idf[rare] = 2
    assert list(ShardIndex(docs, idf, 40.0).neighbours(0))[1:] == [1, 3]


def test_odd_tables(spark, vocabulary):
    assert pack(table(spark, []), vocabulary).count() == 0
    found = pack(table(spark, [doc(None, None), doc(3, "a"), doc(3, "a")]), vocabulary).collect()
    assert sorted((p.doc_id or 0, p.length) for p in found) == [(0, 1), (3, 1), (3, 1), (3, 2)] or sum(
        p.length for p in found) == 5
    assert window_ends(2048 + 5, 2048) == [2048, 2052, 2053] and window_ends(0, 2048) == []
