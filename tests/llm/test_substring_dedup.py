import hashlib
import random

import pytest
from brute import by_id, plain_words

from adrec.llm import substring_dedup


def brute(rows, size):
    low = {}
    for i, text in rows:
        w = plain_words(text)
        for p in range(len(w) - size + 1) if i is not None else ():
            low[tuple(w[p:p + size])] = min(low.get(tuple(w[p:p + size]), i), i)
    out = []
    for i, text in rows:
        w = plain_words(text)
        gone = set()
        for p in range(len(w) - size + 1) if i is not None else ():
            if low[tuple(w[p:p + size])] < i:
                gone.update(range(p, p + size))
        out.append((i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)))
    return by_id(out)


@pytest.mark.parametrize("size", [4, 7, 50])
def test_equals_comparing_all_windows(spark, size):
    rng = random.Random(size)
    lines = [[rng.choice("abcd") for _ in range(3 * size)] for _ in range(5)]
    rows = []
    for i in range(60):
        parts = [rng.choice(lines)[rng.randint(0, size):rng.randint(size, 3 * size)] for _ in range(rng.randint(0, 3))]
        rows.append((i, "  ".join(" ".join(p) for p in parts)))
    rows += [(5, "a " * 2 * size), (None, " ".join(lines[0])), (7, None), (8, ""), rows[9], rows[9]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, node int, first int")
    assert by_id(substring_dedup.remove_repeated(docs, size).collect()) == brute(rows, size)


def test_empty_table(spark):
    assert substring_dedup.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_other_columns_and_clean_texts_stay(spark):
    long = " ".join(f"w{i}" for i in range(80))
    rows = [(1, f" {long}\n", "a"), (2, f"new {long} end", "b"), (3, long, "c"), (4, "short\ttext ", "d"), (5, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    assert by_id(substring_dedup.without_repeats(docs).collect()) == by_id([rows[0], (2, "new end", "b"), rows[3], rows[4]])


def test_digest_of_what_is_left(spark, tmp_path):
    passage = " ".join(f"ä{i}" for i in range(60))
    rows = [(1, f"{passage} one"), (2, f"two\t{passage}  end"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digests = [hashlib.sha256(t.encode()).hexdigest() for t in (f"{passage} one", "two end", "")]
    assert by_id(substring_dedup.document_repeats(spark, str(tmp_path)).collect()) == [
        (1, 61, 0, digests[0]), (2, 62, 60, digests[1]), (3, 0, 0, digests[2])]
