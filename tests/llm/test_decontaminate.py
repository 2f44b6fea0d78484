import hashlib
import random

import pytest
from brute import alnum_words, by_id

from adrec.llm import decontaminate


def brute(rows, items, size=10):
    windows = {}
    for i, text in items:
        w = alnum_words(text)
        k = min(size, len(w))
        for p in range(len(w) - k + 1) if k else ():
            windows.setdefault(tuple(w[p:p + k]), set()).add(i)
    out = []
    for i, text in rows:
        w, hit, found = alnum_words(text), set(), set()
        for k in {len(x) for x in windows}:
            for p in range(len(w) - k + 1):
                if tuple(w[p:p + k]) in windows:
                    hit.update(range(p, p + k))
                    found |= windows[tuple(w[p:p + k])]
        out.append((i, len(w), len(hit), len(found),
                    hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit)))
    return by_id(out)


@pytest.mark.parametrize("broadcast", [decontaminate.BROADCAST_BYTES, -1])
def test_equals_comparing_all_windows(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", broadcast)
    rng = random.Random(1)
    line = [rng.choice(["a", "B", "é", "É", "7", "dd"]) for _ in range(400)]
    items = [(i, " ".join(line[20 * i:20 * i + n])) for i, n in enumerate([10, 25, 11, 9, 3, 1, 14, 0])]
    items += [(8, None), (9, "..."), (0, items[1][1]), (10, items[1][1])]
    rows = [(i, "; ".join(line[a:a + rng.randint(0, 60)])) for i, a in enumerate(rng.choices(range(380), k=60))]
    rows += [(3, rows[3][1]), (3, "other"), (None, rows[0][1]), (70, None), (71, ""), (72, "\n".join(line * 20))]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, hash string, w string")
    bench = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, width string")
    for kept in (items, items[:3], items[-1:], []):
        report = decontaminate.contamination_report(docs, bench.limit(0) if not kept else spark.createDataFrame(kept, "item_id long, text string"))
        assert by_id(report.collect()) == brute(rows, kept)
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns
    assert by_id((r.doc_id,) for r in clean.collect()) == by_id((r[0],) for r in brute(rows, items) if not r[-1])


def test_shuffled_runs_carry_only_the_words_around_them(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(decontaminate.F, "broadcast", None)  # would fail if it were called
    text = " ".join(f"w{i}" for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, text[:200_000])], "doc_id long, text string")
    item = " ".join(f"w{i}" for i in range(59_985, 60_000))
    found = decontaminate.contamination_report(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert by_id((r.doc_id, r.n_hit, r.n_items) for r in found.collect()) == [(1, 15, 1), (2, 0, 0)]
