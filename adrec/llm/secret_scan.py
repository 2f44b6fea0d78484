"""Secrets in texts: known forms by pattern, others by how little zstandard can compress them.

Three patterns find passwords and tokens that are assigned, cloud access keys and long hex strings. Further
candidates are long strings of letters and digits that follow a word like ``auth`` or ``credential``. A candidate's
novelty is the number of bytes by which it lengthens its compressed surroundings, for each of its own bytes. The
compressor starts with a dictionary of common identifiers, so names, paths and addresses add little, while random
strings add all they have.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.llm.words import documents, text_slices

KINDS = ("assign", "access", "hex", "novel")
"""Kinds of spans in the order in which spans with the same start are listed."""

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED_LENGTH = 8  # of the value
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
LONG_HEX = re.compile(r"[0-9a-f]{32,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
SENSITIVE = re.compile(r"pass|pwd|secret|token|key|auth|bearer|credential|private|signature|session|cookie", re.ASCII | re.IGNORECASE)
SENSITIVE_REACH = 60
"""A sensitive word counts if it ends at most this many characters before the candidate."""
SURROUNDINGS = 200
"""Characters on each side of a candidate that it is compressed with."""
NOVELTY = 0.8

IDENTIFIERS = """
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 2020-01-01T00:00:00 00000000-0000-0000-0000-000000000000
import export return function class public private static final const string number boolean integer value values name names type
get set add remove update delete create read write open close start stop init config configuration default option options parameter
request response client server service connection database user users account accounts timeout timestamp version index count total
result error message status process handler manager provider factory controller application environment variable resource resources
header headers content length directory file path example.com http:// https:// www. localhost 127.0.0.1 .properties .json .html .yaml .xml
password secret token access_key private_key session_id cookie signature credentials authorization Authorization: Bearer Basic api_key
_id _name _key _url _path _token _secret Id Name Key Url Path Token Secret Header Provider Manager Client Config Connection
"""
"""Names that are common in code and configuration; the compressor's dictionary unless another is given."""


class Novelty:
    """Compressed bytes that a string adds to its surroundings, for each of its own bytes."""

    def __init__(self, identifiers: str):
        known = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=19)
        self._compressor = zstandard.ZstdCompressor(dict_data=known, level=19, write_content_size=False)

    def of(self, text: str, start: int, end: int) -> float:
        around = (text[max(0, start - SURROUNDINGS):start] + text[end:end + SURROUNDINGS]).encode()
        own = text[start:end].encode()
        return (len(self._compressor.compress(around + own)) - len(self._compressor.compress(around))) / len(own)


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in ``KINDS``, end) of all matches of the three patterns, in this order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= ASSIGNED_LENGTH]
    spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    return sorted(spans)


def novel_spans(text: str, known: list[tuple[int, int, int]], novelty: Novelty, least: float) -> Iterator[tuple[int, int, int]]:
    """Spans of novel strings of letters and digits in a sensitive place that no known span touches."""
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        own = m.group()
        if not (any(c.isdigit() for c in own) and any(c.isalpha() for c in own)):
            continue
        if not SENSITIVE.search(text, max(0, start - SENSITIVE_REACH), start) or any(s < end and start < e for s, _, e in known):
            continue
        if novelty.of(text, start, end) >= least:
            yield start, 3, end


def _scan(identifiers: str, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty(identifiers)
        for batch in text_slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                known = known_spans(text or "")
                spans = sorted([*known, *novel_spans(text or "", known, novelty, least)])
                found.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "spans": pa.array(found, kind)})
    return run


def secret_spans(docs: DataFrame, identifiers: str = IDENTIFIERS, least: float = NOVELTY) -> DataFrame:
    """(doc_id, spans) for every row: all secrets as (kind, start, end) in characters from 0, end exclusive.

    Spans are in order of their start, then of ``KINDS``. Spans of different kinds may overlap, but a ``novel``
    one overlaps no other. Null and empty texts have none; repeated rows and null ids are scanned like all others.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _scan(identifiers, least), f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those found by pattern, and the list of all."""
    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "novel")
    return secret_spans(documents(spark, folder)).select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        F.sha2(_listed(by_pattern), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
