"""SentencePiece BPE encoding with merge-dropout, and exact decoding.

An agenda of candidate merges takes the best-ranked pair of neighbouring pieces
first. With dropout, a keyed hash of the seed, the document and the place skips
a share of the candidates, so that each seed gives other segmentations of the
same text, the same on every run and machine. As no piece spans the start of a
word, the agendas of all words advance together, one merge a turn.

Characters outside the vocabulary, and the space mark itself, become byte
pieces, so decoding gives back every text. Null stays null; the empty text has
no pieces. Rows that repeat a doc_id and text get equal pieces. An empty table
gives an empty result.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import batch
from pomona.llm.words import mix, row_slices, text_buffer

SPACE = "▁"
LONG = 200
"""Runs of more characters than this have an agenda of their own, whose time does not grow with the square of the length."""
_NEVER = np.int64(1 << 62)


@dataclass
class Vocabulary:
    """A BPE model: ``character`` maps code points to pieces (-1: none), ``rank`` orders merges, ``slots`` holds pairs and their merge."""

    character: np.ndarray
    rank: np.ndarray
    first_byte: int
    slots: np.ndarray
    merges: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    data: np.ndarray

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two neighbours form, or -1."""
        pair = left.astype(np.int64) << 32 | right.astype(np.int64)
        out, todo = np.full(len(pair), -1, np.int64), np.flatnonzero((left >= 0) & (right >= 0))
        at = _slot(pair[todo], len(self.slots))
        while len(todo):
            found = self.slots[at]
            hit = found == pair[todo]
            out[todo[hit]] = self.merges[at[hit]]
            more = ~hit & (found >= 0)
            todo, at = todo[more], (at[more] + 1) & (len(self.slots) - 1)
        return out


def _slot(pairs: np.ndarray, size: int) -> np.ndarray:
    return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) & (size - 1)


@functools.cache
def vocabulary(model: str) -> Vocabulary:
    """Read a SentencePiece BPE model with byte fallback."""
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = range(sp.get_piece_size())
    plain = {sp.id_to_piece(i): i for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
    if any(SPACE in p.lstrip(SPACE) for p in plain):
        raise ValueError("pieces that span the start of a word are not supported")
    character = np.full(0x110000, -1, np.int32)
    pairs, merges = [], []
    for piece, i in plain.items():
        if len(piece) == 1:
            character[ord(piece)] = i
        for cut in range(1, len(piece)):
            if piece[:cut] in plain and piece[cut:] in plain:
                pairs.append(plain[piece[:cut]] << 32 | plain[piece[cut:]])
                merges.append(i)
    size = 1 << (4 * len(pairs)).bit_length()
    slots, results = np.full(size, -1, np.int64), np.zeros(size, np.int32)
    for pair, i, at in zip(pairs, merges, _slot(np.array(pairs), size).tolist()):
        while slots[at] >= 0:
            at = (at + 1) % size
        slots[at], results[at] = pair, i
    first_byte = sp.piece_to_id("<0x00>")
    # Merges are ordered by score, equal ones by place.
    scores = np.array([sp.get_score(i) for i in ids])
    rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
    written = [bytes([i - first_byte]) if sp.is_byte(i) else sp.id_to_piece(i).replace(SPACE, " ").encode() if sp.id_to_piece(i) in plain else b"" for i in ids]
    lengths = np.array([len(w) for w in written])
    return Vocabulary(character, rank, first_byte, slots, results, lengths, np.cumsum(lengths) - lengths, np.frombuffer(b"".join(written), np.uint8))


def _order(v: Vocabulary, merge: np.ndarray, place: np.ndarray, key: np.ndarray, dropout: float) -> np.ndarray:
    """Where a candidate stands in the agenda, by rank, then place. Skipped ones and pairs that do not merge never come up."""
    order = np.where(merge >= 0, v.rank[merge] << 40 | place, _NEVER)
    if dropout > 0:
        chance = mix(key ^ mix(place.astype(np.uint64) << np.uint64(20) ^ merge.astype(np.uint64))) >> np.uint64(11)
        order = np.where(chance < np.uint64(dropout * (1 << 53)), _NEVER, order)
    return order


def _long_run(v: Vocabulary, pieces: list[int], places: np.ndarray, key: np.uint64, dropout: float) -> np.ndarray:
    """The agenda of one long run, as a heap. Returns the pieces, -2 for those merged into the one before."""
    n = len(pieces)
    after, before, agenda = list(range(1, n + 1)), list(range(-1, n - 1)), []

    def candidate(i: int) -> None:
        if i >= 0 and after[i] < n:
            merge = v.merged(np.array([pieces[i]]), np.array([pieces[after[i]]]))
            order = int(_order(v, merge, places[i : i + 1], np.array([key]), dropout)[0])
            if order < _NEVER:
                heapq.heappush(agenda, (order, i, after[i], pieces[i], pieces[after[i]], int(merge[0])))

    first = v.merged(np.array(pieces[:-1]), np.array(pieces[1:]))
    orders = _order(v, first, places[:-1], np.full(n - 1, key), dropout)
    for i in np.flatnonzero(orders < _NEVER).tolist():
        agenda.append((int(orders[i]), i, i + 1, pieces[i], pieces[i + 1], int(first[i])))
    heapq.heapify(agenda)
    while agenda:
        _, i, j, left, right, merge = heapq.heappop(agenda)
        if pieces[i] != left or after[i] != j or pieces[j] != right:
            continue
        pieces[i], pieces[j] = merge, -2
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        candidate(before[i])
        candidate(i)
    return np.array(pieces)


def encode(v: Vocabulary, texts: list[str], keys: np.ndarray, dropout: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts one after the other, and the start of each text. ``keys`` are 64-bit numbers, one per text."""
    codes = np.frombuffer("".join(" " + t if t else "" for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) + 1 if t else 0 for t in texts])
    begins = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(texts)), lengths)
    mark = v.character[ord(SPACE)]
    result = np.where(codes == ord(SPACE), -1, np.where(codes == 32, mark, v.character[codes])).astype(np.int64)
    n = len(codes)
    if n:
        space = codes == 32
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[begins[lengths > 0]] = True
        starts = np.flatnonzero(opens)
        sizes = np.diff(np.r_[starts, n])
        place = np.arange(n) - begins[row]
        for a, size in zip(starts[sizes > LONG].tolist(), sizes[sizes > LONG].tolist()):
            result[a : a + size] = _long_run(v, result[a : a + size].tolist(), place[a : a + size], keys[row[a]], dropout)
        # at: where a piece begins; the other arrays follow it. The last piece of a run never merges.
        at = np.flatnonzero(np.repeat((sizes <= LONG) & (sizes > 1), sizes))
        last = np.r_[opens[1:], True][at]
        piece = result[at]
        order = np.full(len(at), _NEVER)
        inner = np.flatnonzero(~last)
        order[inner] = _order(v, v.merged(piece[inner], piece[inner + 1]), place[at[inner]], keys[row[at[inner]]], dropout)
        while len(at):
            heads = np.r_[0, np.flatnonzero(last)[:-1] + 1]
            best = np.minimum.reduceat(order, heads)
            size = np.diff(np.r_[heads, len(at)])
            active = best < _NEVER
            if not active.all():
                done = np.repeat(~active, size)
                result[at[done]] = piece[done]
                at, last, piece, order = (x[~done] for x in (at, last, piece, order))
                best, size = best[active], size[active]
                if not len(at):
                    break
            i = np.flatnonzero(order == np.repeat(best, size))
            piece[i] = v.merged(piece[i], piece[i + 1])
            last[i] = last[i + 1]
            order[i] = _NEVER
            result[at[i + 1]] = -2
            keep = np.ones(len(at), bool)
            keep[i + 1] = False
            i -= np.arange(len(i))
            at, last, piece, order = (x[keep] for x in (at, last, piece, order))
            # New neighbours: the merged piece with the one after it, and the one before with the merged piece.
            ahead = i[~last[i]]
            behind = i[i > 0] - 1
            new = np.concatenate([ahead, behind[~last[behind]]])
            order[new] = _order(v, v.merged(piece[new], piece[new + 1]), place[at[new]], keys[row[at[new]]], dropout)
    kept = np.flatnonzero(result != -2)
    pieces, row = result[kept], row[kept]
    unknown = np.flatnonzero(pieces == -1)
    if len(unknown):
        spelt = ["".join(map(chr, codes[kept[unknown]].tolist()))]
        written = [c.encode("utf-8", "surrogatepass") for c in spelt[0]]
        width = np.ones(len(pieces), np.int64)
        width[unknown] = [len(w) for w in written]
        pieces, row = np.repeat(pieces, width), np.repeat(row, width)
        pieces[pieces == -1] = np.frombuffer(b"".join(written), np.uint8).astype(np.int64) + v.first_byte
    return pieces.astype(np.int32), np.searchsorted(row, np.arange(len(texts) + 1))


def decode(v: Vocabulary, pieces: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The UTF-8 text of each run of pieces."""
    lengths = v.lengths[pieces]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    data = v.data[np.arange(total) + np.repeat(v.starts[pieces] - (ends - lengths), lengths)].tobytes()
    cuts = np.r_[0, ends][starts].tolist()
    return [data[a + 1 : b] if b > a else b"" for a, b in zip(cuts[:-1], cuts[1:])]


_ENCODED = pa.schema([("doc_id", pa.int64()), ("pieces", pa.list_(pa.int32())), ("restored", pa.bool_())])


def segmented(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Encode every document and decode it again: ``doc_id``, ``pieces``, ``n_pieces``, and whether the text was ``restored``.

    ``model`` is the path of a SentencePiece model on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model)
        for b in batches:
            data, starts = text_buffer(b["text"])
            keys = mix(b["doc_id"].fill_null(-1).to_numpy().astype(np.int64).view(np.uint64) + mix(np.array([seed + 1], np.uint64)))
            for i, j in row_slices(starts, 1 << 20):
                texts = b["text"].slice(i, j - i)
                pieces, begins = encode(v, texts.fill_null("").to_pylist(), keys[i:j], dropout)
                back = decode(v, pieces, begins)
                same = [data[x:y].tobytes() == t for x, y, t in zip(starts[i:j].tolist(), starts[i + 1 : j + 1].tolist(), back)]
                null = texts.is_null().to_numpy(zero_copy_only=False)
                offsets = pa.array(begins.astype(np.int32), mask=np.r_[null, False])
                yield batch({"doc_id": b["doc_id"].slice(i, j - i), "pieces": pa.ListArray.from_arrays(offsets, pa.array(pieces)), "restored": same}, _ENCODED)

    out = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, pieces array<int>, restored boolean")
    return out.withColumn("n_pieces", F.size("pieces").cast("long"))
