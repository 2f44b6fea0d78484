import hashlib
import random

import pyarrow as pa
import pytest

from adrec.llm import tree_bpe

# invented strings: long runs without blanks, odd white space, characters of several bytes, special tokens
ALPHABETS = ["ab", "aaab", "a1!'s", "éü漢字あ🎉", " 　  x", "\n \tx", "'strevmldAZ09", "<|endoftext|>ab"]


@pytest.fixture(scope="module")
def vocabulary():
    return tree_bpe.vocabulary_text()


@pytest.mark.parametrize("leaf", [5, 16, 4096])
def test_ids_equal_the_library(vocabulary, leaf):
    encoder = tree_bpe.TreeEncoder(vocabulary, leaf)
    rng = random.Random(leaf)
    for alphabet in ALPHABETS:
        for size in (3, 60, 900):
            text = "".join(rng.choice(alphabet) for _ in range(size))
            texts = [text, None, "", text + "<|endoftext|> end"]
            first, ids = encoder.encode(pa.array(texts))
            got = [ids[a:b].tolist() for a, b in zip(first, first[1:])]
            assert got == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_documents_round_trip(spark, vocabulary):
    rows = [(1, "Hello  world\n", "x"), (1, "Hello  world\n", "x"), (2, None, None), (None, "", "y"), (3, "no" * 5000, "z")]
    out = tree_bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), vocabulary).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r.n_tokens == len(r.ids)
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in r.ids)).hexdigest()
    assert sorted(r.decoded for r in out) == sorted(t or "" for _, t, _ in rows)
    assert tree_bpe.encode_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
