"""Packing documents into training sequences next to documents that resemble them.

Each task reads its documents in shards of bounded size and builds a BM25
inverted index over each. A document's full windows are sequences by
themselves. What is left of it seeds a sequence, and the index returns the
unused documents closest to the seed's most telling tokens, which fill the
window in that order. The last one is cut where the window ends, and its rest
waits for another sequence, so that only the last sequence of a shard has
padding.

Null text counts as empty; every document has at least its end token. Rows
that repeat a doc_id are packed one by one. A document longer than a shard is
a shard of its own. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import batch
from pomona.llm.tokens import encoder

WINDOW = 2048
END = 1
SHARD_TOKENS = 1 << 20
"""Tokens of documents indexed together; a shard lives in one task's memory."""
QUERY_TOKENS = 16
"""The seed's tokens with the highest BM25 weight, which make up the query."""
K1, B = 1.2, 0.75

_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.list_(pa.int32())),
])


class Index:
    """BM25 over a shard's leftover pieces: postings by token, with weights worked out beforehand."""

    def __init__(self, pieces: list[np.ndarray]):
        lengths = np.array([len(p) for p in pieces])
        owner, ids = np.repeat(np.arange(len(pieces)), lengths), np.concatenate(pieces).astype(np.int64)
        pairs, counts = np.unique(ids * len(pieces) + owner, return_counts=True)
        token, self.owner = np.divmod(pairs, len(pieces))
        self.tokens, self.starts, spread = np.unique(token, return_index=True, return_counts=True)
        self.starts = np.r_[self.starts, len(token)]
        idf = np.log1p((len(pieces) - spread + 0.5) / (spread + 0.5))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weight = np.repeat(idf, spread) * counts * (K1 + 1) / (counts + norm[self.owner])
        # Query tokens of each piece: the heaviest that occur in another piece too.
        shared = np.flatnonzero(np.repeat(spread, spread) > 1)
        order = shared[np.lexsort((-self.weight[shared], self.owner[shared]))]
        self.column = np.repeat(np.arange(len(self.tokens)), spread)[order]
        self.query = np.searchsorted(self.owner[order], np.arange(len(pieces) + 1))

    def near(self, piece: int) -> np.ndarray:
        """Pieces that share query tokens with this one, best first."""
        a, b = self.query[piece], self.query[piece + 1]
        found = [slice(self.starts[c], self.starts[c + 1]) for c in self.column[a : min(b, a + QUERY_TOKENS)]]
        if not found:
            return np.zeros(0, np.int64)
        scores = np.bincount(np.concatenate([self.owner[s] for s in found]), np.concatenate([self.weight[s] for s in found]))
        hits = np.flatnonzero(scores)
        return hits[np.argsort(-scores[hits], kind="stable")]


def sequences(documents: list[np.ndarray], window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Pack a shard: lists of (document, start, stop) that fill one window each, all but the last without a gap."""
    starts, rest = [], []
    for d, ids in enumerate(documents):
        full = len(ids) // window * window
        for at in range(0, full, window):
            yield [(d, at, at + window)]
        if full < len(ids):
            starts.append((d, full))
            rest.append(ids[full:])
    if not rest:
        return
    index, left, at, used = Index(rest), len(rest), [0] * len(rest), np.zeros(len(rest), bool)
    following = 0
    while left:
        while used[following]:
            following += 1
        room, out, seed = window, [], following

        def put(piece: int) -> None:
            nonlocal room, left
            d, begin = starts[piece]
            take = min(room, len(rest[piece]) - at[piece])
            out.append((d, begin + at[piece], begin + at[piece] + take))
            at[piece] += take
            room -= take
            if at[piece] == len(rest[piece]):
                used[piece] = True
                left -= 1

        put(seed)
        for piece in index.near(seed).tolist():
            if not room:
                break
            if not used[piece]:
                put(piece)
        while room and left:
            while used[following]:
                following += 1
            put(following)
        yield out


def _packed(vocabulary: str, window: int, shard_tokens: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(vocabulary), TaskContext.get().partitionId() << 40
        names, documents, held = [], [], 0

        def shard() -> pa.RecordBatch:
            nonlocal number
            rows = []
            for pieces in sequences(documents, window):
                offset = 0
                for d, a, b in pieces:
                    ids = documents[d][a:b]
                    rows.append((names[d], a, b - a, zlib.crc32(ids.astype("<u4").tobytes()), len(documents[d]), number, offset, ids.astype(np.int32) if with_ids else None))
                    offset += b - a
                number += 1
            return batch(dict(zip(_PIECES.names, zip(*rows))), _PIECES)

        for b in batches:
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"].to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(END))
                if documents and held + len(ids) > shard_tokens:
                    yield shard()
                    names, documents, held = [], [], 0
                names.append(doc_id)
                documents.append(ids)
                held += len(ids)
        if documents:
            yield shard()

    return run


def packed(docs: DataFrame, vocabulary: str, window: int = WINDOW, with_ids: bool = True, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` and the token ``ids``.

    A document is its token ids and an end token; every id lies in one piece.
    ``vocabulary`` is the path of a tokenizer's JSON file on every executor.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    out = docs.mapInArrow(_packed(vocabulary, window, shard_tokens, with_ids), columns)
    return out if with_ids else out.drop("ids")
