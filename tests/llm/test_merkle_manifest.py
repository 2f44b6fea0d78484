import hashlib

import pytest
from brute import by_id
from pyspark.sql import functions as F

from adrec.llm import merkle_manifest


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """(root, for each node the list of (left, right) siblings on its way up)."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            start = p // 8 * 8
            paths[i].append(("".join(nodes[start:p]), "".join(nodes[p + 1:start + 8])))
        nodes = [h("".join(nodes[s:s + 8])) for s in range(0, len(nodes), 8)]
        place = [p // 8 for p in place]
    return nodes[0], paths


def brute(rows, copies):
    """Result of ``verify_copy`` for rows (doc_id, source, lang, n_chars, text) and their copied texts."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted(((r[0] is not None, r[0] or 0, leaf(r), leaf((*r[:4], c))) for r, c in zip(rows, copies) if r[2] == lang)) for lang in langs]
    subtrees = [tree([g[2] for g in group]) for group in groups]
    root, tops = tree([s for s, _ in subtrees])
    out = []
    for group, (subroot, paths), top in zip(groups, subtrees, tops):
        for (known, i, own, found), path in zip(group, paths):
            for left, right in path + top:
                found = h(left + found + right)
            proof = h("".join(a + b for a, b in path + top))
            out.append((i if known else None, own, subroot, root, proof, found, found == root))
    return by_id(out)


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1], [513, 64, 1, 65], [4100, 3]])
def test_equals_plain_tree(spark, sizes):
    names = [None, "", "en", "ä", "de"]
    rows = [(i * 7 % 5003, f"s{i % 3}" if i % 4 else None, names[g], i, f"Text É {i}" if i % 5 else None)
            for g, size in enumerate(sizes) for i in range(size)]
    rows += [rows[0], (None, None, None, None, ""), (None, None, None, None, None)] if len(sizes) > 1 else []
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, path string")
    changed = F.when(F.col("doc_id") % 3 == 0, F.translate("text", "T", "t")).otherwise(F.col("text"))
    copies = [r[4].replace("T", "t") if r[4] and r[0] is not None and r[0] % 3 == 0 else r[4] for r in rows]
    got = merkle_manifest.verify_copy(docs.repartition(5), changed)
    assert by_id(got.collect()) == brute(rows, copies)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert merkle_manifest.verify_copy(docs, F.col("text")).count() == 0
