"""Exact duplicates by sorting content.

Texts without white space are range-partitioned at sampled splitters and
sorted, so that equal texts lie next to each other, and each row is compared in
full with the one before. The sort key is the first 64 bytes and the SHA-256
of all, so that sampled keys stay small however long the texts are. The sort
also orders equal texts by length and doc_id, so a splitter may cut a group of copies: a group of any size spreads
over several tasks, and only the groups at the two ends of each partition have
to be matched with those of other partitions.

Null counts as the empty text, and empty texts are copies of each other. Rows
that repeat a doc_id count one by one. A null doc_id comes before all others.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import batch, saved

SPACES = b" \t\n\x0b\x0c\r"
HEAD = 64

_NORMAL = pa.schema([("doc_id", pa.int64()), ("neg_points", pa.int64()), ("text_hash", pa.int64()), ("head", pa.binary()), ("digest", pa.binary()), ("content", pa.binary())])
_GROUPED = pa.schema([
    ("doc_id", pa.int64()), ("keep_id", pa.int64()), ("keep_points", pa.int64()), ("group_size", pa.int64()),
    ("first", pa.bool_()), ("text_hash", pa.int64()), ("digest", pa.binary()), ("open_run", pa.int64()),
])
_GROUPED_DDL = "doc_id long, keep_id long, keep_points long, group_size long, first boolean, text_hash long, digest binary, open_run long"


def _normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Text bytes without white space, and the length of the original in code points."""
    for b in batches:
        texts = b["text"].fill_null("")
        content = [t.translate(None, SPACES) for t in texts.cast(pa.binary()).to_pylist()]
        yield batch({"doc_id": b["doc_id"], "neg_points": -np.asarray(pc.utf8_length(texts), np.int64), "text_hash": b["text_hash"], "head": [c[:HEAD] for c in content], "digest": [hashlib.sha256(c).digest() for c in content], "content": content}, _NORMAL)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbours. The first of a run is the one to keep; runs that may go on elsewhere are marked."""
    partition, content, digest, ids, points, kept_hash, first_run = TaskContext.get().partitionId(), None, b"", [], 0, 0, True

    def done(last: bool) -> pa.RecordBatch:
        n = len(ids)
        return batch({
            "doc_id": ids, "keep_id": [ids[0]] * n, "keep_points": np.full(n, points), "group_size": np.full(n, n),
            "first": np.arange(n) == 0, "text_hash": np.full(n, kept_hash), "digest": [digest] * n,
            "open_run": [2 * partition + last if first_run or last else None] * n,
        }, _GROUPED)

    for b in batches:
        out = []
        for doc_id, neg, text_hash, own_digest, text in zip(*(b[c].to_pylist() for c in ("doc_id", "neg_points", "text_hash", "digest", "content"))):
            if text != content:
                if content is not None:
                    out.append(done(False))
                    first_run = False
                content, digest, ids, points, kept_hash = text, own_digest, [], -neg, text_hash
            ids.append(doc_id)
        if out:
            yield from pa.Table.from_batches(out).combine_chunks().to_batches()
    if content is not None:
        yield done(True)


def _judged(docs: DataFrame) -> DataFrame:
    """Verdicts with ``text_hash``, which tells the row to keep from others of its doc_id."""
    spark = docs.sparkSession
    normal = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    normal = normal.mapInArrow(_normalised, "doc_id long, neg_points long, text_hash long, head binary, digest binary, content binary")
    order = ["head", "digest", "neg_points", "doc_id"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = saved(normal.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(_runs, _GROUPED_DDL))
    # At most two open runs per partition, one row each: small enough to send everywhere.
    ends = runs.where("first and open_run is not null")
    best = F.min(F.struct((-F.col("keep_points")).alias("p"), F.col("keep_id").alias("id"), F.col("open_run").alias("run")))
    whole = ends.groupBy(F.col("digest").alias("whole")).agg(best.alias("best"), F.sum("group_size").alias("size"))
    out = runs.join(F.broadcast(whole), F.col("open_run").isNotNull() & (F.col("digest") == F.col("whole")), "left")
    elsewhere = F.col("best").isNotNull()
    return out.select(
        "doc_id",
        F.when(elsewhere, F.col("best.id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("size", "group_size").alias("group_size"),
        (F.col("first") & (~elsewhere | (F.col("best.run") == F.col("open_run")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )


def grouped(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal if they are identical without white space. Of equal texts,
    the row with the most code points stays, then the smallest ``doc_id``.
    """
    return _judged(docs).drop("text_hash")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, in its columns: one of each group of equal texts."""
    doc_id = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(-(1 << 63)))
    stays = _judged(docs).where("kept").select(doc_id("doc_id").alias("__id"), F.col("text_hash").alias("__text"))
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("d"), doc_id("doc_id").alias("__id"), F.xxhash64("text").alias("__text"))
    return rows.join(stays, ["__id", "__text"], "left_semi").dropDuplicates(["__id", "__text"]).select("d.*")
