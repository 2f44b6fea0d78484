"""WARC archives: writing, normalising and reading them.

Pages are first written as archives compressed in one gzip stream, as crawlers often leave them. The
normaliser inflates such a stream once, writes each record as a gzip member of its own and an offset index
beside the file, so that any record can then be read alone. All files lie in the shared folder; a task that
runs again writes new files, and only those of finished tasks are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.llm import words
from adrec.session import checkpoint_folder, cut_lineage
from adrec.sources.tables import read_table

LEVEL = 4
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id string, path string, offset long, length long"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address such as ``hdfs://host/x``, ``s3://bucket/x`` or a shared local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record_types(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with sha1, and refers_to: the largest page_id with an equal payload where that is another page.

    Payloads under ``least_bytes`` are never merged. Null html counts as empty.
    """
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    newest = hashed.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").select("sha1", "newest")
    return hashed.join(newest, "sha1", "left").withColumn(
        "refers_to", F.when(~F.col("newest").eqNullSafe(F.col("page_id")), F.col("newest"))).drop("newest")


def warc_record(page_id, url, html: bytes, refers_to) -> bytes:
    """One response record, or a revisit record (headers only) where ``refers_to`` names the page with the payload."""
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += html
    else:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(headers, block, whole record) of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        raw, headers = [line], {}
        while (line := stream.readline()).strip():
            raw.append(line)
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        yield headers, block, b"".join([*raw, line, block, b"\r\n\r\n"])


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """(path, records): one archive per partition of ``record_types(...)``, each a single gzip stream."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        count, out = 0, None
        for batch in words.text_slices(batches, "html"):
            if out is None:
                store.create_dir(path.rpartition("/")[0], recursive=True)
                raw = store.open_output_stream(path, compression=None)
                out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=LEVEL)
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url")),
                           batch.column("html").cast(pa.binary()).to_pylist(), batch.column("refers_to").to_pylist()):
                out.write(warc_record(*row))
                count += 1
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"path": pa.array([f"{folder}/{path.rpartition('/')[2]}"]), "records": pa.array([count])})
    return cut_lineage(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "path string, records long"))


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite each archive of column ``path`` with one gzip member per record and an index beside it.

    Returns the index: page_id, path, offset and length of each member. The input may be one gzip
    stream or many; it is inflated once, record by record. A task takes the archives of one partition, and
    ``write_archives`` returns one in each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (p for batch in batches for p in batch.column("path").to_pylist()):
            target = f"{source.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}.members.warc.gz"
            store, path = open_store(target)
            rows, offset = [], 0
            with store.open_input_stream(open_store(source)[1], compression=None) as packed, \
                    store.open_output_stream(path, compression=None) as out:
                for headers, _, record in read_records(gzip.GzipFile(fileobj=packed)):
                    member = gzip.compress(record, LEVEL, mtime=0)
                    out.write(member)
                    rows.append((headers["warc-record-id"][10:-1], target, offset, len(member)))
                    offset += len(member)
            with store.open_output_stream(f"{path}.idx", compression=None) as index:
                index.write("".join(f"{i}\t{o}\t{n}\n" for i, _, o, n in rows).encode())
            names = ("page_id", "path", "offset", "length")
            for a in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[a:a + 10_000])], list(names))
    return cut_lineage(archives.select("path").mapInArrow(run, INDEX))


def read_members(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read each record of the index on its own: page_id, payload_bytes and payload_digest of the full
    payload, record_type, refers_to and, with ``with_payload``, the payload that the record itself holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            rows, size = [], 0
            for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length"))):
                if path != opened:
                    store, local = open_store(path)
                    opened, file = path, store.open_input_file(local)
                data = zlib.decompress(file.read_at(length, offset), 31)
                (headers, block, _), = read_records(io.BytesIO(data))
                http, _, body = block.partition(b"\r\n\r\n")
                full = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
                if headers["warc-type"] == "response" and digest != base64.b32encode(hashlib.sha1(body).digest()).decode():
                    raise ValueError(f"payload of {headers['warc-record-id']} in {path} doesn't match its digest")
                rows.append((headers["warc-record-id"][10:-1] or None, full, digest, headers["warc-type"],
                             headers.get("warc-refers-to", "")[10:-1] or None, *([body] * with_payload)))
                size += len(body)
                if size > words.SLICE_BYTES:
                    yield _frame(rows, with_payload)
                    rows, size = [], 0
            if rows:
                yield _frame(rows, with_payload)
    return index.select("path", "offset", "length").mapInArrow(
        run, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string" + ", payload binary" * with_payload)


def _frame(rows: list[tuple], with_payload: bool) -> pa.RecordBatch:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def archive_pages(pages: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``, normalise them and read them back.

    Of pages with equal payloads the one with the largest page_id is the response and the others revisit it. Rows
    that repeat that page_id are responses too. A null page_id always revisits an equal page that has one.
    """
    index = normalise_archives(write_archives(record_types(pages), folder))
    kind = pages.schema["page_id"].dataType
    back = read_members(index, with_payload)
    return back.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in the shared folder and list the records as read back."""
    target = f"{checkpoint_folder(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    return archive_pages(read_table(spark, folder, "pages"), target, with_payload=False)
