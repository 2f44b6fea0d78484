import random

from brute import alnum_words, by_id

from adrec.llm import license_scan


def brute(rows):
    out = []
    for i, text in rows:
        w = alnum_words(text)
        places, labels = [], set()
        for phrase, label in license_scan.PHRASES.items():
            p = phrase.split()
            found = [k for k in range(len(w) - len(p) + 1) if w[k:k + len(p)] == p]
            places += found
            labels |= {label} if found else set()
        out.append((i, len(w), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))))
    return by_id(out)


def test_phrases_equal_a_search_word_by_word(spark):
    rng = random.Random(3)
    some = "GNU general public license Apache cc by MIT x".split()
    rows = [(i, rng.choice([" ", "-", "\n"]).join(rng.choice(some) for _ in range(rng.randint(0, 40)))) for i in range(200)]
    # odd rows; a phrase that is there in part, three times, isn't there
    rows += [(201, None), (202, ""), (None, "the MIT-license"), rows[7], rows[7]] + [(203, "gnu general x")] * 3
    docs = spark.createDataFrame([(*r, "a", 5) for r in rows], "doc_id long, text string, label string, rows int")
    found = license_scan.scan_licenses(docs)
    assert by_id(found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels").collect()) == brute(rows)


def test_notice_with_changed_words(spark):
    notice = next(t for t, label in license_scan.NOTICES.items() if label == "mit-notice").split()
    changed = notice[:9] + ["kindly"] + notice[9:]
    rows = [(1, " ".join(changed)), (2, " ".join(notice[:6])), (3, "a " * 50_000 + " ".join(notice))]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].labels for k in (1, 2, 3)] == ["mit-notice", "", "mit-notice"]
    assert 0.7 <= found[1].score < 1 and found[2].score == 0 and found[3].score == 1


def test_parts_of_a_notice_are_no_notice(spark):
    apache = "licensed under the apache license version 2 0".split()
    rows = [(1, "licensed under the licensed under the apache"), (2, " ".join(reversed(apache))), (3, "x ".join(f"{a} {b} " for a, b in zip(apache, apache[1:]))),
            (4, " ".join(apache[:4] * 9)), (5, " ".join(apache[:6] + ["version", "2.0"]))]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].labels for k in range(1, 6)] == ["", "", "apache", "", "apache,apache-2.0"]
    assert found[1].score == 0 and found[5].score == 1


def test_empty_table(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
