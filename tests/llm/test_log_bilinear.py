import math
import random
from collections import Counter

import numpy as np
import pytest
from brute import plain_words

from adrec.llm import log_bilinear


def tokens(text):
    return [*plain_words((text or "").lower()), None]


def chain(rng, n):
    """A text in which each word depends on the one before."""
    at, out = rng.randrange(40), []
    for _ in range(n):
        at = (3 * at + rng.choice([0, 0, 0, 1, 2])) % 40
        out.append(f"word{at}")
    return " ".join(out)


def test_scores_of_known_and_new_texts(spark):
    rng = random.Random(4)
    train = [(i, chain(rng, 60)) for i in range(300)]
    new = [(1000 + i, chain(rng, 60)) for i in range(20)] + [(1, None), (2, ""), (3, "Unseen WORD7 unseen"), (3, "Unseen WORD7 unseen"), (None, "word1")]
    schema = "doc_id long, text string, hash long, n int"
    model, counts, total, kinds = log_bilinear.fit(spark.createDataFrame([(*r, 1, 1) for r in train], schema))
    seen = Counter(t for _, text in train for t in tokens(text))
    assert (total, kinds) == (sum(seen.values()), len(seen))
    found = log_bilinear.score(spark.createDataFrame([(*r, 1, 1) for r in new], schema), model, counts, total, kinds).collect()
    assert sum(r.rows for r in found) == len(new)
    texts = dict(new)
    for r in found:
        t = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(t), sum(x in seen for x in t))
        assert r.base_score == pytest.approx(sum(math.log10((seen[x] + 0.5) / (total + 0.5 * (kinds + 1))) for x in t))
        assert r.score < 0
    held_out = [r for r in found if (r.doc_id or 0) >= 1000]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_training_recovers_pair_probabilities():
    rng = np.random.default_rng(1)
    true = rng.dirichlet(np.full(12, 0.5), 12)
    learnt = np.exp(log_bilinear.train(true * 1e5, width=12))
    assert np.allclose(learnt.sum(1), 1)
    assert np.abs(learnt - true).mean() < 0.02


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert log_bilinear.score(nothing, *log_bilinear.fit(nothing)).count() == 0
