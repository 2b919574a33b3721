"""Long passages that repeat across documents, found on a compacted graph of token k-mers.

Every window of SPAN words holds at least one anchor: the k-mer with the
smallest hash in it. An anchor is an edge of a De Bruijn graph, and all places
where it occurs meet there. If the words around an anchor are the same at every
place, no path branches near it, and all windows that hold it stand in the same
documents; one comparison of document numbers settles them together. Only near
branches, where copies begin, end or differ, are windows compared one by one.
The places of each document are then joined back to its text, where the covered
words are removed.

The first document by doc_id keeps a passage. Null text has no words. Rows that
repeat a doc_id are parts of one document and do not remove each other's words.
A null doc_id comes before all others. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import batch, saved
from pomona.llm.words import Words, mix, split_words, text_buffer, row_slices, window_hashes

SPAN = 50
EDGE = 16
"""Words of an anchor. Longer ones repeat less by chance, shorter ones are needed less often."""
REACH = SPAN - EDGE

_FIRST_ID = -(1 << 63)


def _whole(w: Words, size: int) -> np.ndarray:
    """Whether the window of ``size`` words from each word on lies in one row; only for starts that have such a window at all."""
    rows = w.rows()
    return rows[size - 1 :] == rows[: len(rows) - size + 1] if len(rows) >= size else np.zeros(0, bool)


def anchors(w: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of all anchors, the start of each window and the number of its anchor. ``hashes`` are those of the words."""
    inside = _whole(w, SPAN)
    if not inside.any():
        none = np.zeros(0, np.int64)
        return none, none.view(np.uint64), none, none
    edges = window_hashes(hashes, EDGE)
    places = np.uint64((1 << 26) - 1)  # a slice has fewer words than this unless one text is longer
    low = edges & ~places | np.arange(len(edges), dtype=np.uint64) & places
    reach = 1
    while reach * 2 <= REACH + 1:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    rest = REACH + 1 - reach
    low = np.minimum(low[: len(low) - rest], low[rest:]) if rest else low
    starts = np.flatnonzero(inside)
    at = (low[starts] & places).astype(np.int64)
    at += (starts - at + (1 << 26) - 1 >> 26) << 26
    # Anchors never go back from one window to the next within a text.
    new = np.r_[True, at[1:] != at[:-1]]
    return at[new], edges[at[new]], starts, np.cumsum(new) - 1


def _surroundings(w: Words, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of all words that a window with each anchor can hold."""
    row = w.rows()[at]
    a, b = np.maximum(at - REACH, w.first[row]), np.minimum(at + SPAN, w.first[row + 1])
    sums = np.zeros((2, len(hashes) + 1), np.uint64)
    # Each word counts by its distance from the anchor, for which powers of an odd number stand.
    up, down = _powers(len(hashes))
    np.cumsum(mix(hashes) * up[:-1], out=sums[0, 1:])
    ranges = (sums[0, b] - sums[0, a]) * down[at]
    return mix(ranges + mix((at - a).astype(np.uint64) << np.uint64(32) | (b - at).astype(np.uint64)))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n >= len(_TABLE[0]):
        odd = 0xA0761D6478BD642F
        for k, base in enumerate((odd, pow(odd, -1, 1 << 64))):
            steps = np.full(2 * n + 1, base, np.uint64)
            steps[0] = 1
            _TABLE[k] = np.cumprod(steps)
    return _TABLE[0][: n + 1], _TABLE[1][: n + 1]


_TABLE = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_PLACES = pa.schema([("edge", pa.int64()), ("around", pa.int64()), ("id", pa.int64())])


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        data, starts = text_buffer(b["text"])
        ids = b["id"].to_numpy()
        for i, j in row_slices(starts):
            w = split_words(data, starts[i : j + 1])
            hashes = w.hashes()
            at, edges, _, _ = anchors(w, hashes)
            if len(at):
                yield batch({"edge": edges.view(np.int64), "around": _surroundings(w, hashes, at).view(np.int64), "id": ids[i:j][w.rows()[at]]}, _PLACES)


def _member(values: np.ndarray, rows: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its row."""
    if lists.null_count == len(lists):
        return np.zeros(len(values), bool)
    lists = lists.fill_null([])
    flat = lists.flatten().to_numpy().view(np.uint64)
    owner = np.repeat(np.arange(len(lists), dtype=np.uint64), pc.list_value_length(lists).to_numpy())
    known = np.sort(flat ^ mix(owner + np.uint64(1)))
    asked = values ^ mix(rows.astype(np.uint64) + np.uint64(1))
    at = np.searchsorted(known, asked)
    return known[np.minimum(at, len(known) - 1)] == asked if len(known) else np.zeros(len(values), bool)


def _kept_texts(w: Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of each row, joined by single spaces."""
    lengths = (w.ends - w.starts)[keep] + 1
    ends = np.cumsum(lengths)
    if not len(ends):
        return [b""] * (len(w.first) - 1)
    at = np.arange(ends[-1]) + np.repeat(w.starts[keep] - (ends - lengths), lengths)
    out = w.data[np.minimum(at, len(w.data) - 1)]
    out[ends - 1] = 32
    cuts = np.r_[0, ends][np.searchsorted(np.flatnonzero(keep), w.first)]
    line = out.tobytes()
    return [line[a : max(a, b - 1)] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]


_RESULT = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()), ("text", pa.string()), ("settled", pa.list_(pa.int64())), ("windows", pa.list_(pa.int64()))])
_RESULT_DDL = "id long, n_words long, n_removed long, kept binary, text string, settled array<long>, windows array<long>"


def _judged(last: bool, digest: bool):
    """Remove covered words. Rows with windows still to compare come out with their text and these windows instead, unless this is the last pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, starts = text_buffer(b["text"])
            for i, j in row_slices(starts):
                part = b.slice(i, j - i)
                w = split_words(data, starts[i : j + 1])
                hashes, n, words = w.hashes(), j - i, len(w.starts)
                covered, open_rows, pending = np.zeros(words + 1, np.int64), np.zeros(n, bool), None
                at, edges, inside, chosen = anchors(w, hashes)
                if len(at):
                    rows = w.rows()
                    repeated = _member(edges, rows[at], part["settled"])[chosen]
                    if last:
                        begin = inside[repeated | _member(window_hashes(hashes, SPAN)[inside], rows[inside], part["repeated"])]
                    else:
                        begin, ask = inside[repeated], inside[_member(edges, rows[at], part["branching"])[chosen]]
                        open_rows[rows[ask]] = True
                        if len(ask):
                            values = window_hashes(hashes, SPAN)[ask].view(np.int64)
                            pending = pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[ask], np.arange(n + 1)), pa.int32()), pa.array(values))
                    np.add.at(covered, begin, 1)
                    np.add.at(covered, begin + SPAN, -1)
                keep = np.cumsum(covered)[:-1] == 0
                counts = np.diff(np.r_[0, np.cumsum(~keep)][w.first])
                kept = _kept_texts(w, keep)
                open_only = pa.array(np.arange(n), mask=~open_rows)
                yield batch({
                    "id": part["id"], "n_words": np.diff(w.first), "n_removed": counts,
                    "kept": [None if o else hashlib.sha256(k).digest() if digest else k for k, o in zip(kept, open_rows.tolist())],
                    "text": part["text"].take(open_only), "settled": part["settled"].take(open_only),
                    "windows": pending if pending is not None else pa.nulls(n, pa.list_(pa.int64())),
                }, _RESULT)

    return run


def without_repeats(docs: DataFrame, digest: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces.

    A word is removed if a window of SPAN words that covers it also starts in a
    document with a smaller doc_id. With ``digest``, ``kept`` is the SHA-256 of that text.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_ID)).alias("id"), "text")
    places = saved(docs.mapInArrow(_placed, "edge long, around long, id long"))
    edges = places.groupBy("edge").agg(F.min("id").alias("first"), F.max("id").alias("last"), (F.min("around") != F.max("around")).alias("branches")).where("first < last")
    found = places.select("edge", "id").join(edges, "edge").where("branches or first < id")
    per_document = found.groupBy("id").agg(F.collect_set(F.when(~F.col("branches"), F.col("edge"))).alias("settled"), F.collect_set(F.when(F.col("branches"), F.col("edge"))).alias("branching"))
    first = saved(docs.join(per_document, "id", "left").select("id", "text", "settled", "branching").mapInArrow(_judged(False, digest), _RESULT_DDL))
    pending = first.where("text is not null")
    windows = pending.select("id", F.explode(F.array_distinct("windows")).alias("window"))
    shared = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    repeated = windows.join(shared, "window").where("first < id").groupBy("id").agg(F.collect_set("window").alias("repeated"))
    second = pending.select("id", "text", "settled").join(repeated, "id", "left").mapInArrow(_judged(True, digest), _RESULT_DDL)
    columns = [F.when(F.col("id") > _FIRST_ID, F.col("id")).alias("doc_id"), "n_words", "n_removed", F.col("kept") if digest else F.col("kept").cast("string").alias("kept")]
    return first.where("text is null").select(*columns).union(second.select(*columns))
