"""Words of whole text columns, split and hashed inside Arrow tasks.

Separators are ASCII only, so a text's UTF-8 bytes can be mapped through a 256-entry table and
split without decoding. Hashes are computed once per distinct word of a batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.sources.tables import read_table

SLICE_BYTES = 8 << 20
"""Text handled at once inside a task; bounds a Python worker's memory (a longer text stands alone)."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(separators: Iterable[int], lower: bool) -> bytes:
    """Translation table: separators become blanks and, with ``lower``, A-Z become a-z."""
    table = bytearray(range(256))
    if lower:
        table[65:91] = table[97:123]
    for b in separators:
        table[b] = 0x20
    return bytes(table)


_WHITE = (0x20, *range(0x09, 0x0E))
PLAIN = byte_table(_WHITE, lower=False)
"""Words are runs of anything but ASCII white space."""
PLAIN_LOWER = byte_table(_WHITE, lower=True)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, text): the key that tells apart rows which share a doc_id.

    Rows equal in both id and text get equal keys, and every operator gives them equal results.
    """
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice's texts hold about ``max_bytes`` at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array, table: bytes | None = None) -> tuple[np.ndarray, bytes]:
    """(offsets, data): the column's UTF-8 bytes in one piece; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = bytes(memoryview(data)[at[0]:at[-1]]) if data is not None and at[-1] > at[0] else b""
    return at - at[0], raw.translate(table) if table else raw


def split_words(texts: pa.Array, table: bytes) -> tuple[np.ndarray, pa.Array]:
    """(first, words): all words of the column in order; text i has words[first[i]:first[i + 1]]."""
    at, data = text_bytes(texts, table)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(np.ascontiguousarray(at)), pa.py_buffer(data))
    lists = pc.ascii_split_whitespace(plain)
    words = lists.values
    full = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(full)])
    return before[lists.offsets.to_numpy()], words.filter(pa.array(full))


def hash_words(words: pa.Array) -> np.ndarray:
    """64-bit hash of every word."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[coded.indices.to_numpy()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hash of any run of words in constant time, from prefix sums of a polynomial modulo 2^64."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self._inverse = np.full(n + 1, _INVERSE, np.uint64)
        self._inverse[0] = 1
        np.multiply.accumulate(self._inverse, out=self._inverse)
        power = np.full(n, _BASE, np.uint64)
        power[:1] = 1
        np.multiply.accumulate(power, out=power)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * power, out=self._sums[1:])

    def spans(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self._sums[start + length] - self._sums[start]) * self._inverse[start])

    def windows(self, k: int) -> np.ndarray:
        """Hashes of all runs of ``k`` words, also those across two texts; the caller leaves these out."""
        n = len(self._sums) - 1
        return mix((self._sums[k:] - self._sums[:n + 1 - k]) * self._inverse[:n + 1 - k]) if n >= k else np.zeros(0, np.uint64)
