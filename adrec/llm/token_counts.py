"""Word-piece token counts without building the pieces.

A vocabulary trie gets failure links and, for each link, the number of pieces that are complete once it
is followed. Greedy longest-match then needs one pass over a word's bytes: follow the trie, and where
it ends, add the link's count and go on from its target. All distinct words of a batch advance
through the automaton together, one byte at a time.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adrec.llm import words

NONE = -1


@dataclass
class Automaton:
    """Trie nodes by number, the root being 0. An edge's key is node * 256 + byte, in rising order."""

    keys: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    popped: np.ndarray
    left: np.ndarray
    """Pieces still to come when the word ends at a node; NONE where its rest has no pieces."""


def build_automaton(pieces: Iterable[bytes]) -> Automaton:
    """Automaton of a vocabulary whose pieces at a word's start begin with a blank."""
    edges: list[dict[int, int]] = [{}]
    whole = [False]
    for piece in pieces:
        node = 0
        for b in piece:
            if b not in edges[node]:
                edges[node][b] = len(edges)
                edges.append({})
                whole.append(False)
            node = edges[node][b]
        whole[node] = node > 0
    link, popped = [NONE] * len(edges), [0] * len(edges)
    left = [NONE] * len(edges)
    left[0] = 0
    queue = deque([0])
    while queue:
        node = queue.popleft()
        for b, child in edges[node].items():
            queue.append(child)
            if whole[child]:
                link[child], popped[child] = 0, 1
            else:
                at, count = link[node], popped[node]
                while at != NONE and b not in edges[at]:
                    at, count = link[at], count + popped[at]
                if at != NONE:
                    link[child], popped[child] = edges[at][b], count
            if link[child] != NONE and left[link[child]] != NONE:
                left[child] = popped[child] + left[link[child]]
    rows = sorted((node * 256 + b, child) for node, out in enumerate(edges) for b, child in out.items())
    keys, targets = np.array(rows, np.int64).reshape(-1, 2).T
    return Automaton(keys.copy(), targets.copy(), *(np.array(x, np.int64) for x in (link, popped, left)))


def count_pieces(automaton: Automaton, distinct: pa.Array) -> np.ndarray:
    """Number of pieces of each word; 1 (the unknown piece) for a word that has no pieces."""
    at, data = words.text_bytes(distinct)
    raw = np.frombuffer(data, np.uint8).astype(np.int64)
    size = np.diff(at)
    order = np.argsort(-size, kind="stable")
    start, size = at[:-1][order], size[order]
    node, count = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    last = len(automaton.keys) - 1
    active = len(order)
    for step in range(-1, int(size[0]) if len(size) else 0):
        if step >= 0:
            active = int(np.searchsorted(-size, -step, side="left"))  # words with more than ``step`` bytes
            byte = raw[start[:active] + step]
        else:
            byte = np.full(active, 0x20, np.int64)  # the blank before each word
        todo = np.flatnonzero(node[:active] != NONE)
        while len(todo):
            key = node[todo] * 256 + byte[todo]
            edge = np.minimum(np.searchsorted(automaton.keys, key), last)
            found = automaton.keys[edge] == key
            node[todo[found]] = automaton.targets[edge[found]]
            todo = todo[~found]
            count[todo] += automaton.popped[node[todo]]
            node[todo] = automaton.link[node[todo]]
            todo = todo[node[todo] != NONE]
    rest = np.where(node == NONE, NONE, automaton.left[node])
    result = np.empty(len(order), np.int64)
    result[order] = np.where(rest == NONE, 1, count + rest)
    return result


def token_counts(docs: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row; words stand between ASCII white space.

    Null, empty and blank texts have no words and no tokens. Repeated rows stay; further columns are
    left out. A word of any length is read to its end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.text_slices(batches):
            first, found = words.split_words(batch.column("text"), words.PLAIN)
            coded = found.dictionary_encode()
            per_word = count_pieces(shared.value, coded.dictionary)[coded.indices.to_numpy()]
            before = np.concatenate([[0], np.cumsum(per_word)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(first).astype(np.int64)),
                "n_tokens": pa.array(np.diff(before[first]).astype(np.int64))})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")


def read_pieces(path: str | None = None) -> list[bytes]:
    """Pieces of a rank file (base64 piece and rank per line); the default lies in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return [base64.b64decode(line.split()[0]) for line in f if line.strip()]


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-piece token counts of every document with the 50k byte-level vocabulary's pieces."""
    return token_counts(words.documents(spark, folder), read_pieces())
