"""Nearest neighbours among stored vectors, without comparing all pairs.

Vectors are sorted into cells around centres, and each is compared with the
members of the cells nearest to it. How many cells that takes is measured: the
true neighbours of some vectors are found by comparing these with all others,
and so many cells are looked at that they hold the wanted share of those
neighbours. Large cells are compared block by block, so that no task holds more
than two blocks. Equal vectors count as one until the end, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.functions.vectors import to_vector
from pomona.operators.reduction import arrow_matrix
from pomona.session import ensure_checkpoint_dir

BLOCK = 4096
"""Vectors on either side of one comparison."""

FITTED = 64
"""Vectors per cell that the centres are fitted to."""

MEASURED = 256
"""Vectors whose true neighbours are found to choose the number of cells."""

ONE_CELL = 2000
"""Up to this many vectors are compared with all others."""

_FOUND = "node string, found array<struct<distance: double, other: string>>"


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two matrices."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)


def _nearest(k: int, dim: int):
    """For each vector of one side, the k nearest others on the other side."""

    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        nodes, others = queries["node"].to_pylist(), np.array(members["other"].to_pylist() + [None], object)[:-1]
        found = []
        if len(others):
            x, y = arrow_matrix(queries["features"], dim), arrow_matrix(members["vector"], dim)
            for start in range(0, len(x), 256):
                part = x[start : start + 256]
                d = _squares(part, y)
                near = np.argpartition(d, k, axis=1)[:, : k + 1] if len(y) > k + 1 else np.tile(np.arange(len(y)), (len(part), 1))
                exact = np.sqrt(((part[:, None, :] - y[near]) ** 2).sum(axis=2))
                for node, ds, js in zip(nodes[start:], exact.tolist(), near):
                    found.append(sorted((d, o) for d, o in zip(ds, others[js]) if o != node)[:k])
        rows = [[{"distance": d, "other": o} for d, o in f] for f in found] or [[] for _ in nodes]
        kind = pa.list_(pa.struct([("distance", pa.float64()), ("other", pa.string())]))
        return pa.table({"node": pa.array(nodes, pa.string()), "found": pa.array(rows, kind)})

    return run


def _in_cells(centres: np.ndarray, probes: int, dim: int):
    """Each vector with the numbers of its nearest cells, the nearest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, 1024):
                part = b.slice(start, 1024)
                cells = np.argsort(_squares(arrow_matrix(part["features"], dim), centres), axis=1, kind="stable")[:, :probes]
                yield part.append_column("cells", pa.array(cells.astype(np.int32).tolist(), pa.list_(pa.int32())))

    return run


def _probes(nodes: DataFrame, centres: np.ndarray, k: int, dim: int, share: float) -> int:
    """How many cells hold ``share`` of the true neighbours of the measured vectors."""
    sample = nodes.select("node", "features").orderBy(F.xxhash64("node"), "node").limit(MEASURED).toArrow()
    names, x = sample["node"].to_pylist(), arrow_matrix(sample["features"], dim)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                y, others = arrow_matrix(b["features"], dim), b["node"].to_pylist()
                d, cells = _squares(x, y), _squares(y, centres).argmin(axis=1)
                near = np.argsort(d, axis=1)[:, : k + 1]
                rows = [(q, float(d[q, j]), int(cells[j])) for q in range(len(x)) for j in near[q] if others[j] != names[q]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(), pa.float64(), pa.int64())], ["query", "distance", "cell"])

    found = nodes.select("node", "features").mapInArrow(run, "query long, distance double, cell long")
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance"))
    true = found.withColumn("place", place).where(F.col("place") <= k).select("query", "cell").toArrow()
    order = np.argsort(np.argsort(_squares(x, centres), axis=1), axis=1)
    ranks = order[true["query"].to_numpy(), true["cell"].to_numpy()]
    return int(np.quantile(ranks, share, method="higher")) + 1


def similar_vectors(vectors: DataFrame, dim: int, k: int = 5, share: float = 0.97) -> DataFrame:
    """The k nearest other vectors of each: path, rank (from 1), neighbour, distance. ``vectors`` has one row per path, with features.

    About ``share`` of the neighbours are the true ones; the others are
    almost as near. Distances are exact. With fewer than k others, all are listed.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    same = ["hash_a", "hash_b"]
    keyed = vectors.select("path", "features", F.xxhash64("features").alias("hash_a"), F.xxhash64(F.lit(1), "features").alias("hash_b"))
    nodes = keyed.groupBy(same).agg(F.min("path").alias("node"), F.first("features").alias("features")).checkpoint()
    n = nodes.count()
    cells = 1 if n <= ONE_CELL else int(n**0.5 / 2)
    centres, probes = np.zeros((1, dim)), 1
    if cells > 1:
        fitted = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < 1_000_000 * min(1.0, FITTED * cells / n))
        fit = KMeans(k=cells, maxIter=8, initMode="random", seed=1).fit(fitted.select(to_vector("features").alias("features")))
        centres = np.array(fit.clusterCenters())
        probes = _probes(nodes, centres, k, dim, share)
    placed = nodes.select("node", "features").mapInArrow(_in_cells(centres, probes, dim), "node string, features array<float>, cells array<int>").checkpoint()
    asked = placed.select("node", "features", F.posexplode("cells").alias("near", "cell"))
    # One row per cell: few enough to send everywhere, as their number is half the root of the number of vectors.
    parts = lambda count: F.ceil(count / BLOCK).cast("int")
    sizes = asked.groupBy("cell").agg(parts(F.count("node")).alias("lanes"), F.greatest(parts(F.sum((F.col("near") == 0).cast("int"))), F.lit(1)).alias("blocks"))
    asked = asked.join(F.broadcast(sizes), "cell")
    spread = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    queries = asked.select("cell", spread("lanes").alias("lane"), every("blocks").alias("block"), "node", "features")
    members = asked.where("near = 0").select(F.col("cell").alias("in_cell"), every("lanes").alias("in_lane"), spread("blocks").alias("in_block"), F.col("node").alias("other"), F.col("features").alias("vector"))
    compared = queries.groupBy("cell", "lane", "block").cogroup(members.groupBy("in_cell", "in_lane", "in_block")).applyInArrow(_nearest(k, dim), _FOUND)
    nearest = compared.groupBy("node").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found"))
    # A path needs k others: k + 1 paths of its own and the nearest vectors are enough, wherever it stands among them.
    paths = keyed.join(nodes.select(*same, "node"), same).select("path", "node").checkpoint()
    first = paths.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("path"))).where(F.col("place") <= k + 1)
    first = first.groupBy(F.col("node").alias("other")).agg(F.collect_list("path").alias("paths"))
    reached = nearest.select("node", F.explode("found").alias("f")).select("node", "f.*").union(nodes.select("node", F.lit(0.0), F.col("node")))
    lists = reached.join(first, "other").select("node", F.transform("paths", lambda p: F.struct(F.col("distance"), p.alias("neighbour"))).alias("near"))
    lists = lists.groupBy("node").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k + 1).alias("near"))
    own = paths.join(lists, "node").select("path", F.posexplode(F.slice(F.filter("near", lambda s: s["neighbour"] != F.col("path")), 1, k)).alias("rank", "s"))
    return own.select("path", (F.col("rank") + 1).alias("rank"), "s.neighbour", "s.distance")
