from brute import by_id, plain_words

from adrec.llm import token_counts


def greedy(word, pieces):
    """Longest match by trying every length."""
    rest, count = b" " + word.encode(), 0
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if rest[:n] in pieces), None)
        if size is None:
            return 1
        rest, count = rest[size:], count + 1
    return count


def test_counts_equal_greedy_matching(spark):
    # invented pieces: dead ends after long prefixes, and letters without a piece
    pieces = {b" ", b" a", b" abcd", b" abx", b"b", b"c", b"bc", b"cdcd", b"d", b"dc", b"a", b"\xc3\xa9"}
    texts = ["abcdc abcdcd abx", "abc\tabcq dcdc", "é éa q", "", None, "   ", "abcdcdabcd" * 300, "a" * 3 + " q" * 4]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[0]])], "doc_id long, text string, n_words string")
    want = [(i, len(plain_words(t)), sum(greedy(w, pieces) for w in plain_words(t))) for i, t in enumerate([*texts, texts[0]])]
    assert by_id(token_counts.token_counts(docs, pieces).collect()) == by_id(want)


def test_public_vocabulary(spark):
    pieces = token_counts.read_pieces()
    text = "Unbelievably long wordpieces, naïve façades and 1234567890!"
    got = token_counts.token_counts(spark.createDataFrame([(1, text)], "doc_id int, text string"), pieces).first()
    assert got.n_tokens == sum(greedy(w, set(pieces)) for w in plain_words(text))
    assert token_counts.token_counts(spark.createDataFrame([], "doc_id int, text string"), pieces).count() == 0
