import re

from brute import by_id

from adrec.llm import secret_scan

# all credentials in this file are made up for the test
RANDOM = "q7ZkP2vX9sLw4TnB8yRc"
HEX = "0123456789abcdef" * 2
TEXTS = [
    "PassWord = 'hunter2hunter2' and api_key:short and APIKEY=longenough",
    f"éè AKIA{'Q7' * 8} AKIA123 {HEX} {HEX[1:]} token={HEX}",
    "token=token:abcdefghij",  # the first value ends at the colon and is too short; nothing else starts there
    "ſecret=abcdefghijk toKen=abcdefghijk",  # letters that only fold to s and k
    f"Authorization: Bearer {RANDOM}",
    f"the session of the meeting about nothing {'x ' * 60}{RANDOM}",  # too far from any sensitive word
    "the key of com.example.application2.properties and https://www.example.com/users/12",
    "", None,
]


def brute(text):
    text, out = text or "", []
    for m in re.finditer(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m.group(2)) >= 8:
            out.append((m.start(), 0, "assign", m.end()))
    for order, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 16), (2, "hex", "[0-9a-f]+", 32)):
        out += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if len(m.group()) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def scanned(spark, texts):
    rows = [(i, t, "other", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, start int")
    return {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.secret_spans(docs).collect()}


def test_patterns_equal_plain_matching(spark):
    found = scanned(spark, TEXTS + [" ".join(t or "" for t in TEXTS) * 300])
    for i, text in enumerate(TEXTS):
        assert [s for s in found[i] if s[0] != "novel"] == brute(text)
    assert [s for s in found[len(TEXTS)] if s[0] != "novel"] == brute(" ".join(t or "" for t in TEXTS) * 300)


def test_random_strings_in_sensitive_places_are_reported(spark):
    found = scanned(spark, TEXTS)
    start = TEXTS[4].index(RANDOM)
    assert found[4] == [("novel", start, start + len(RANDOM))]
    assert found[5] == [] and found[6] == []


def test_digests_and_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, TEXTS[0]), (1, TEXTS[0]), (None, TEXTS[4]), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = by_id(secret_scan.document_secrets(spark, str(tmp_path)).select("doc_id", "n_assign", "n_access", "n_hex", "spans").collect())
    listed = ",".join(f"{k}:{s}:{e}" for k, s, e in brute(TEXTS[0]))
    assert got == by_id([(1, 2, 0, 0, listed), (1, 2, 0, 0, listed), (None, 0, 0, 0, "novel:22:42"), (2, 0, 0, 0, "")])
    assert secret_scan.secret_spans(docs.limit(0)).count() == 0
