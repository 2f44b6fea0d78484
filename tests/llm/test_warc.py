import base64
import gzip
import hashlib

from brute import by_id

from adrec.llm import warc


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_pages_come_back_whole(spark, tmp_path):
    # invented pages; one url tries to add a header line
    rows = [(1, "http://a/1", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "http://a/9", "<p>é</p>"), (3, "x\r\nWARC-Type: metadata", "\r\n\r\nWARC/1.1\r\n"),
            (4, "u", None), (5, "u", ""), (6, "u", "long " * 300_000), (7, "u", "twice"), (7, "u", "twice"), (None, "u", "twice")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, sha1 string")
    back = warc.archive_pages(pages, f"file://{tmp_path}/archives").collect()
    newest = {}
    for i, _, html in rows:
        newest[html or ""] = max(newest.get(html or "", -1), i or -1)
    want = []
    for i, _, html in rows:
        other = newest[html or ""]
        want.append((i, len((html or "").encode()), digest(html), "response" if other == i else "revisit", None if other == i else other))
    assert by_id(r[:5] for r in back) == by_id(want)
    assert all(bytes(r.payload).decode() == next(h or "" for i, _, h in rows if i == r.page_id) for r in back if r.record_type == "response")


def test_members_and_index_stand_alone(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(20)], "page_id long, url string, html string").coalesce(1)
    index = warc.normalise_archives(warc.write_archives(warc.record_types(pages), f"file://{tmp_path}/a")).collect()
    assert len(index) == 20
    for r in index:
        data = open(r.path.removeprefix("file://"), "rb").read()[r.offset:r.offset + r.length]
        assert gzip.decompress(data).endswith(f"page {r.page_id}\r\n\r\n".encode())
    beside = open(f"{index[0].path.removeprefix('file://')}.idx").read().splitlines()
    assert beside == [f"{r.page_id}\t{r.offset}\t{r.length}" for r in index]


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(pages, f"file://{tmp_path}/b").count() == 0
