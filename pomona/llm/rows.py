"""Helpers shared by the corpus operators: row identity, joins back to rows, saved intermediate tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.session import ensure_checkpoint_dir

KEY = ["__id", "__text"]


def identity(text: str = "text") -> list[Column]:
    """Columns that identify a row: its doc_id and a hash of its text. Repeated rows share them."""
    return [F.col("doc_id").alias("__id"), F.xxhash64(F.col(text)).alias("__text")]


def join_back(rows: DataFrame, found: DataFrame, how: str = "left") -> DataFrame:
    """Join what was found per row identity to the rows; ``found`` has one row per identity. A null doc_id matches itself."""
    found = found.withColumnsRenamed({k: f"{k}_found" for k in KEY})
    on = rows["__id"].eqNullSafe(found["__id_found"]) & (rows["__text"] == found["__text_found"])
    return rows.join(found, on, how).drop(*(f"{k}_found" for k in KEY))


def saved(df: DataFrame) -> DataFrame:
    """Write a result that is read more than once to the shared checkpoint folder, which survives lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """Like :func:`saved`, for jobs with many steps: once the result is written, the shuffle files behind it are deleted.

    Otherwise they stay on the executors' disks until the driver happens to collect garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP, None)
    conf.set(_CLEAN_UP, "true")
    try:
        return saved(df.select("*"))
    finally:
        conf.unset(_CLEAN_UP) if before is None else conf.set(_CLEAN_UP, before)


def training_split(parts: int) -> Column:
    """A stable number from 0 to parts - 1 for each document: CRC-32 of its doc_id as text. A null doc_id gives 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def batch(columns: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch of these columns in the schema's order and types."""
    arrays = [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in schema]
    return pa.RecordBatch.from_arrays([a if a.type == f.type else a.cast(f.type) for a, f in zip(arrays, schema)], schema=schema)


def join_shared(rows: DataFrame, facts: DataFrame, on: str, holders: str) -> DataFrame:
    """Left join with ``facts``, which has one row per value of ``on`` and counts in ``holders`` the rows that have it. Null matches null.

    Values that more than one row in a thousand has go to every task: there are
    at most a thousand. Only rows with other values are shuffled, so no task
    gets the many rows of a common value. ``rows`` is read twice.
    """
    total = facts.agg(F.sum(holders)).first()[0] or 0
    facts = facts.withColumnRenamed(on, "__on")
    common, rare = facts.where(F.col(holders) * 1000 > total), facts.where(F.col(holders) * 1000 <= total)
    same = rows[on].eqNullSafe(F.col("__on"))
    with_common = rows.join(F.broadcast(common), same)
    others = rows.join(F.broadcast(common.select("__on")), same, "left_anti")
    return with_common.unionByName(others.join(rare, others[on].eqNullSafe(F.col("__on")), "left")).drop("__on", holders)
