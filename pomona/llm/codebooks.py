"""Product quantisation: vectors as four short codes, with codebooks learned by a distributed Lloyd iteration.

A vector is cut into parts, and each part position has a codebook. The parts
live with the entry that is nearest to them: rows are partitioned by position,
entry and lane, and stay in their partition from round to round. The owner of an
entry sums its resident members, and the codebooks, which are a few hundred kilobytes at
most, go to all tasks. Only parts whose nearest entry changes move, in the next
shuffle. Lanes spread the members of an entry over several partitions, so that
an entry may hold any share of all parts.

Components are scaled to integers, so every sum and distance is exact and the
result depends neither on the order of rows nor on the cluster. Vectors that
are null or hold null, NaN or infinite components are left out. The others must
have one length, which the number of parts divides, and components below 4096
in size; anything else is an error. Vectors that repeat an id count one by one.
With fewer vectors than entries, the codebooks are shorter. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import batch, join_shared, saved

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE, LIMIT = 1024, 4096
OWNED = 128
"""Pairs of entry and lane that a partition owns."""

SLICE = 4096
"""Parts compared with a codebook at once."""


def _integers(vectors: pa.Array) -> np.ndarray:
    """Scaled vectors of one length as rows."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) and np.abs(flat).max() >= LIMIT:
        raise ValueError(f"vector components must be below {LIMIT} in size")
    return np.floor(flat * SCALE).astype(np.int32).reshape(len(vectors), -1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry, the lower one on ties, and the squared distance. Sums stay below 2**53, so they are exact."""
    entries = entries.astype(np.float64)
    index, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for i in range(0, len(parts), SLICE):
        x = parts[i : i + SLICE].astype(np.float64)
        d = (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)
        index[i : i + SLICE] = d.argmin(axis=1)
        distance[i : i + SLICE] = d.min(axis=1)
    return index, distance


def _by_owner(position: int, entry: np.ndarray, lane: np.ndarray, parts: np.ndarray) -> Iterator[tuple]:
    """Blocks of parts with the same owner: ((position, entry, lane), parts)."""
    order = np.lexsort((lane, entry))
    entry, lane, parts = entry[order], lane[order], parts[order]
    cuts = np.flatnonzero(np.r_[True, (entry[1:] != entry[:-1]) | (lane[1:] != lane[:-1])]) if len(entry) else []
    for a, b in zip(cuts, [*cuts[1:], len(entry)]):
        yield (position, int(entry[a]), int(lane[a])), parts[a:b]


def _residents(blocks: Iterator[tuple]) -> Iterator[tuple]:
    """One block per owner."""
    found: dict[tuple, list] = {}
    for owner, parts in blocks:
        found.setdefault(owner, []).append(parts)
    for owner, parts in found.items():
        yield owner, np.concatenate(parts)


def learned(vectors: DataFrame, first: np.ndarray) -> np.ndarray:
    """Codebooks (part position, entry, component) after all rounds. ``first`` holds the vectors that they start from; ``vectors`` has ``id`` and ``vector``."""
    context = vectors.sparkSession.sparkContext
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lanes = max(1, partitions * OWNED // (PARTS * ENTRIES))
    books = np.stack(np.split(first, PARTS, axis=1))
    sent = context.broadcast(books)

    def owner(key: tuple) -> int:
        position, entry, lane = key
        return (position * ENTRIES + entry) * lanes + lane

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each part with its first entry, as blocks."""
        for b in batches:
            x = _integers(b["vector"])
            lane = b["id"].fill_null(0).to_numpy() % lanes
            for position, parts in enumerate(np.split(x, PARTS, axis=1)):
                for (_, entry, own), block in _by_owner(position, nearest(parts, sent.value[position])[0], lane, parts):
                    yield pa.RecordBatch.from_pydict({"position": [position], "entry": [entry], "lane": [own], "parts": [block.tobytes()]})

    width = first.shape[1] // PARTS
    blocks = vectors.mapInArrow(placed, "position long, entry long, lane long, parts binary").rdd
    keyed = blocks.map(lambda r: ((r.position, r.entry, r.lane), np.frombuffer(r.parts, np.int32).reshape(-1, width)))
    members = keyed.partitionBy(partitions, owner).mapPartitions(_residents, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    held = [members]
    for turn in range(ROUNDS):
        sums = members.map(lambda m: (m[0][:2], np.r_[len(m[1]), m[1].sum(axis=0, dtype=np.int64)])).reduceByKey(np.add, 8)
        books = books.copy()
        for (position, entry), total in sums.collect():  # at most one row per entry
            books[position, entry] = total[1:] // total[0]
        if turn == ROUNDS - 1:
            break
        sent_now = context.broadcast(books)

        def judged(blocks: Iterator[tuple], sent=sent_now) -> Iterator[tuple]:
            """Members that stay with their owner, marked True, and those that leave, under their next owner."""
            for (position, entry, lane), parts in blocks:
                to = nearest(parts, sent.value[position])[0]
                stays = to == entry
                if stays.any():
                    yield (position, entry, lane), (True, parts[stays])
                for key, block in _by_owner(position, to[~stays], np.full((~stays).sum(), lane), parts[~stays]):
                    yield key, (False, block)

        split = members.mapPartitions(judged, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        stay = split.filter(lambda m: m[1][0]).mapValues(lambda v: v[1])
        move = split.filter(lambda m: not m[1][0]).mapPartitions(lambda ms: ((k, v[1]) for k, v in ms)).partitionBy(partitions, owner)
        members = stay.union(move).mapPartitions(_residents, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        held += [split, members]
    for rdd in held:
        rdd.unpersist()
    return books


def compressed(vectors: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Codes of all usable vectors: the id, ``code``, ``error``, ``label_error``, ``codebooks_sha256``.

    ``code`` names the nearest entry of each part by two hex digits. ``error``
    is the squared distance between the scaled vector and its code, and
    ``label_error`` the sum of errors over all vectors with the same label.
    """
    v = vectors[f"`{vector}`"]
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(usable).select(vectors[f"`{vector_id}`"].cast("long").alias("id"), v.alias("vector"), vectors[f"`{label}`"].alias("label"))
    first = kept.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).toArrow()
    if not first.num_rows:
        books = np.zeros((PARTS, 0, 0), np.int32)
    else:
        books = learned(kept.select("id", "vector"), _integers(first["vector"].combine_chunks()))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    sent = vectors.sparkSession.sparkContext.broadcast(books)
    schema = pa.schema([("id", pa.int64()), ("code", pa.string()), ("error", pa.int64())])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                found = [nearest(p, book) for p, book in zip(np.split(_integers(b["vector"]), PARTS, axis=1), sent.value)]
                codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
                out = batch({"id": b["id"], "code": [c.tobytes().hex() for c in codes], "error": sum(f[1] for f in found)}, schema)
                yield out.append_column("label", b["label"])

    coded_rows = saved(kept.mapInArrow(coded, f"id long, code string, error long, label {kept.schema['label'].dataType.simpleString()}"))
    by_label = saved(coded_rows.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("code").alias("n")))
    out = join_shared(coded_rows, by_label, "label", "n")
    return out.select(F.col("id").alias(vector_id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
