"""Byte-level BPE encoding and decoding of whole texts, exact to the tokenizers library.

Texts are cut where a blank or line feed follows a visible character: the vocabulary's split pattern
always starts a new piece there, so the chunks encode on their own. Each distinct chunk of a batch
is encoded once. A chunk that stays long (text without blanks) is encoded by tree concatenation:
its halves are encoded apart, then a growing window around each join is encoded again until the
window's outer tokens equal those it replaces on both sides. A sequence in which every neighbouring
pair of tokens encodes to itself is the text's only BPE encoding, so the joined tokens are exact.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from adrec.llm import words

LEAF_CHARS = 4096
"""Pieces up to this length are encoded directly; longer ones by tree concatenation."""

CHUNKS = 1 << 13
"""Distinct chunks encoded at once; the library's result objects take far more memory than the ids."""


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def join_encodings(left: list, right: list, encode, window: int = 8) -> list:
    """Tokens of the concatenated text from the tokens of its two sides.

    Tokens are (id, string); ``encode`` maps a string to such a list.
    """
    if not left or not right:
        return left or right
    while True:
        a, b = max(0, len(left) - window), min(len(right), window)
        middle = encode("".join(s for _, s in left[a:] + right[:b]))
        if (a == 0 or middle[0] == left[a]) and (b == len(right) or middle[-1] == right[b - 1]):
            return left[:a] + middle + right[b:]
        window *= 2


def encode_tree(piece: str, encode, leaf: int = LEAF_CHARS) -> list:
    """Encode leaves of ``leaf`` characters, then join neighbours pair by pair up the tree."""
    level = [encode(piece[i:i + leaf]) for i in range(0, len(piece), leaf)]
    while len(level) > 1:
        level = [join_encodings(level[i], level[i + 1], encode) if i + 1 < len(level) else level[i]
                 for i in range(0, len(level), 2)]
    return level[0] if level else []


class TreeEncoder:
    """Encodes Arrow text columns with a byte-level BPE vocabulary (the JSON text of its file)."""

    def __init__(self, vocabulary: str, leaf: int = LEAF_CHARS):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf = leaf
        self.special = {t["content"]: t["id"] for t in json.loads(vocabulary).get("added_tokens", [])}
        alphabet = byte_alphabet()
        by_id = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.bytes_of = pa.array([bytes(alphabet[c] for c in by_id[i]) if i in by_id else b""
                                  for i in range(max(by_id) + 1)], pa.binary())

    def _model(self, piece: str) -> list:
        return [(t.id, t.value) for t in self.tokenizer.model.tokenize(piece)]

    def encode_long(self, text: str) -> list[int]:
        """Ids of a long text: special tokens first, then the split pattern's pieces, each by the tree."""
        for mark, number in self.special.items():
            if mark in text:
                parts = [self.encode_long(p) for p in text.split(mark)]
                return [i for k, p in enumerate(parts) for i in ([number] * (k > 0) + p)]
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if text else []
        return [i for piece, _ in pieces for i, _ in encode_tree(piece, self._model, self.leaf)]

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        short = [c for c in chunks if len(c) <= self.leaf]
        done = iter(self.tokenizer.encode_batch_fast(short, add_special_tokens=False))
        return pa.array([next(done).ids if len(c) <= self.leaf else self.encode_long(c) for c in chunks], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(first, ids): text i has ids[first[i]:first[i + 1]]."""
        at, data = words.text_bytes(texts)
        raw = np.frombuffer(data, np.uint8)
        cut = np.zeros(len(raw) + 1, bool)
        # before a blank or line feed that follows a visible ASCII character or a letter U+00C0 to U+00FF
        blank = (raw == 0x20) | (raw == 0x0A)
        visible = (raw > 0x20) & (raw < 0x7F)
        visible[1:] |= raw[:-1] == 0xC3
        cut[1:-1] = blank[1:] & visible[:-1]
        cut[at] = True
        starts = np.flatnonzero(cut)
        chunks = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)) \
            if len(starts) > 1 else pa.array([], pa.string())
        coded = chunks.dictionary_encode()
        parts = [self._encode_chunks(coded.dictionary[i:i + CHUNKS].to_pylist()) for i in range(0, max(1, len(coded.dictionary)), CHUNKS)]
        per_chunk = pa.concat_arrays(parts).take(coded.indices)
        tokens_before = per_chunk.offsets.to_numpy() if len(per_chunk) else np.zeros(1, np.int32)
        return tokens_before[np.searchsorted(starts, at)], per_chunk.values.to_numpy()

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, memoryview]:
        """(ends, data): the UTF-8 bytes of all tokens and where each token's bytes begin."""
        taken = self.bytes_of.take(pa.array(ids))
        _, offsets, data = taken.buffers()
        return np.frombuffer(offsets, np.int32)[:len(ids) + 1], memoryview(data or b"")


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TreeEncoder:
    """One encoder a Python worker: its tasks share the vocabulary's tables."""
    return TreeEncoder(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str, extra: tuple[str, ...] = ("ids", "decoded")) -> DataFrame:
    """Encode ``text`` of every row and decode it again; ``vocabulary`` is the tokenizer file's text.

    Returns doc_id, n_tokens, ids_sha256 (ids as little-endian 32-bit integers), decoded_sha256 and
    those of ``extra`` that are asked for: the ids and the decoded text. Null and empty texts have no tokens; repeated
    rows stay; further columns are left out. A text that isn't valid UTF-8 decodes with replacement
    characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder = _encoder(shared.value)
        for batch in words.text_slices(batches, max_bytes=4 << 20):
            first, ids = encoder.encode(batch.column("text"))
            ids = np.ascontiguousarray(ids, "<u4")
            at, data = encoder.decode(ids)
            spans = list(zip(first.tolist(), first[1:].tolist()))
            texts = [bytes(data[at[a]:at[b]]).decode("utf-8", "replace") for a, b in spans]
            out = {
                "doc_id": batch.column("doc_id"),
                "n_tokens": pa.array(np.diff(first).astype(np.int64)),
                "ids_sha256": pa.array([hashlib.sha256(ids[a:b]).hexdigest() for a, b in spans], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts], pa.string()),
            }
            if "ids" in extra:
                out["ids"] = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
            if "decoded" in extra:
                out["decoded"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_pydict(out)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * ("ids" in extra) + ", decoded string" * ("decoded" in extra))


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file's text; the default is the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_documents(words.documents(spark, folder), vocabulary_text(), extra=())
