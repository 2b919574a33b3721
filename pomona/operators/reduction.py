"""Distributed PCA, uncentred truncated SVD and projection of feature vectors.

Two ways to reach the top-k axes, both driven by distributed passes:

* Narrow vectors (``dim <= EXACT_MAX_DIM``): one pass accumulates n, the
  column sums and X'X. Each task folds its Arrow batches into one partial
  result, which is cut into fixed-size chunks; chunks are summed by a
  shuffle on the chunk number, so no task or the driver sees more than one
  d x d matrix. The driver then solves the d x d eigenproblem exactly.
* Wide vectors: block subspace iteration. Each pass multiplies the rows by a
  broadcast d x l basis (l = k + oversampling) and sums X'(XQ) the same way;
  only d x l numbers move. It stops when the leading Ritz values settle.

Centred PCA removes the mean only for the fit; projections never subtract
it. Axes are signed so that their largest-magnitude loading is positive
(lowest index on ties). Inputs should be persisted by the caller when more
than one pass is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.session import shuffle_files_freed

EXACT_MAX_DIM = 4096
CHUNK = 1 << 16
LANES = 32
OVERSAMPLE = 16


@dataclass
class Basis:
    """Fitted axes: ``axes`` is d x k (unit columns), ``values`` the eigenvalues."""

    axes: np.ndarray
    values: np.ndarray
    n: int
    mean: np.ndarray | None = None
    total_variance: float | None = None
    centred: bool = True
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return self.axes.shape[1]

    def loadings(self, spark: SparkSession, model: str) -> DataFrame:
        """One row per component and element: model, component (1..k), dim, loading."""
        rows = [(model, j + 1, i, float(self.axes[i, j])) for j in range(self.k) for i in range(self.axes.shape[0])]
        schema = "model string, component int, dim int, loading double"
        return spark.createDataFrame(rows, schema)


def sign_fix(axes: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude element is positive (first index on ties)."""
    out = axes.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


def arrow_matrix(arr: pa.Array, dim: int) -> np.ndarray:
    """Equal-length vectors as an (n, dim) float64 matrix.

    Accepts ``list<float|double>`` columns and packed ``binary`` columns of
    little-endian float32 values (``dim`` x 4 bytes per row, no nulls).
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if pa.types.is_binary(arr.type) or pa.types.is_large_binary(arr.type):
        width = np.int64 if pa.types.is_large_binary(arr.type) else np.int32
        offsets = np.frombuffer(arr.buffers()[1], dtype=width)[arr.offset:arr.offset + len(arr) + 1]
        data = np.frombuffer(arr.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
        return data.view("<f4").astype(np.float64).reshape(len(arr), dim)
    values = arr.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(arr), dim)


def _chunk_rows(flat: np.ndarray):
    for c, start in enumerate(range(0, flat.size, CHUNK)):
        yield c, flat[start:start + CHUNK]


_PARTIAL_SCHEMA = T.StructType([
    T.StructField("chunk", T.IntegerType(), False),
    T.StructField("vals", T.ArrayType(T.DoubleType(), True), False),
])


def _add_chunks(batches):
    """Element-wise sum per chunk number of the partial results that reach a task, added as they arrive."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, vals in zip(batch.column("chunk").to_pylist(), batch.column("vals")):
            vals = vals.values.to_numpy(zero_copy_only=False)
            sums[chunk] = sums[chunk] + vals if chunk in sums else vals.copy()
    for chunk, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([total], pa.list_(pa.float64()))], names=["chunk", "vals"])


def _sum_chunks(partials: DataFrame, size: int) -> np.ndarray:
    """Element-wise sum of chunked partial results across tasks, reassembled on the driver.

    Partials of one chunk are first added in several lanes, then the lanes are
    added, so that no task reads the partials of every other task. A task holds
    one sum per chunk, however many partials it adds. The summed chunks come
    back through Arrow.
    """
    lanes = partials.repartition("chunk", F.spark_partition_id() % LANES).mapInArrow(_add_chunks, _PARTIAL_SCHEMA)
    with shuffle_files_freed(partials.sparkSession):
        table = lanes.repartition("chunk").mapInArrow(_add_chunks, _PARTIAL_SCHEMA).toArrow()
    out = np.zeros(size, dtype=np.float64)
    chunks = table.column("chunk").to_numpy()
    values = table.column("vals").combine_chunks()
    for i, chunk in enumerate(chunks):
        vals = values[i].values.to_numpy(zero_copy_only=False)
        start = int(chunk) * CHUNK
        out[start:start + vals.size] = vals
    return out


def _by_core(df: DataFrame, column: str) -> DataFrame:
    """The vectors in one partition for each core. A partial result is as large as the basis or matrix, however few rows it comes from."""
    return df.select(column).coalesce(df.sparkSession.sparkContext.defaultParallelism)


def gram_statistics(df: DataFrame, column: str, dim: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, column sums, X'X) of the vectors in ``column`` over all rows, in one pass."""
    tri = np.triu_indices(dim)
    size = 1 + dim + tri[0].size

    def partial(batches):
        n = 0
        s = np.zeros(dim)
        g = np.zeros((dim, dim))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = arrow_matrix(batch.column(0), dim)
            n += x.shape[0]
            s += x.sum(axis=0)
            g += x.T @ x
        if n == 0:
            return
        flat = np.concatenate([[float(n)], s, g[tri]])
        chunks, vals = zip(*_chunk_rows(flat))
        yield pa.RecordBatch.from_arrays(
            [pa.array(chunks, pa.int32()), pa.array([v for v in vals], pa.list_(pa.float64()))],
            names=["chunk", "vals"],
        )

    flat = _sum_chunks(_by_core(df, column).mapInArrow(partial, _PARTIAL_SCHEMA), size)
    n = int(round(flat[0]))
    s = flat[1:1 + dim]
    g = np.zeros((dim, dim))
    g[tri] = flat[1 + dim:]
    g = g + np.triu(g, 1).T
    return n, s, g


def gram_by_group(df: DataFrame, group: str, column: str, dim: int) -> DataFrame:
    """X'X of the vectors of each group: the group, ``n`` and ``gram`` (doubles as bytes, row-major), in one pass for all groups.

    Rows of a group are neighbours in each partition, and so are its partial
    sums, so a task holds one matrix at a time.
    """
    kind = df.schema[group].dataType
    schema = T.StructType([T.StructField(group, kind), T.StructField("n", T.LongType()), T.StructField("gram", T.BinaryType())])

    def summed(add):
        """Add up neighbours of the same group; ``add`` gives the count and matrix of some rows."""

        def run(batches):
            current, n, total = None, 0, None
            done = lambda: pa.RecordBatch.from_arrays([current, pa.array([n], pa.int64()), pa.array([total.tobytes()], pa.binary())], names=[group, "n", "gram"])
            for batch in batches:
                start, runs = 0, pc.run_end_encode(batch[group])
                for i, end in enumerate(runs.run_ends.to_pylist()):
                    name = runs.values.slice(i, 1)
                    if current is None or name != current:
                        if current is not None:
                            yield done()
                        current, n, total = name, 0, np.zeros((dim, dim))
                    count, part = add(batch.slice(start, end - start))
                    n, total, start = n + count, total + part, end
            if current is not None:
                yield done()

        return run

    def of_vectors(rows):
        x = arrow_matrix(rows[column], dim)
        return len(x), x.T @ x

    def of_sums(rows):
        return sum(rows["n"].to_pylist()), sum(np.frombuffer(g.as_buffer(), np.float64).reshape(dim, dim) for g in rows["gram"])

    partial = df.select(group, column).sortWithinPartitions(group).mapInArrow(summed(of_vectors), schema)
    return partial.repartition(group).sortWithinPartitions(group).mapInArrow(summed(of_sums), schema)


def top_axes(m: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix and their signed unit vectors as columns."""
    values, vectors = np.linalg.eigh(m)
    order = np.argsort(values)[::-1][:k]
    return values[order], sign_fix(vectors[:, order])


def _times_basis(df: DataFrame, column: str, dim: int, q: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
    """(n, sum of all squares, column sums, X'(XQ)) for a broadcast d x l basis Q, in one pass."""
    spark = df.sparkSession
    l = q.shape[1]
    bq = spark.sparkContext.broadcast(q)
    size = 2 + dim + dim * l

    def partial(batches):
        basis = bq.value
        n, squares = 0, 0.0
        s = np.zeros(dim)
        y = np.zeros((dim, l))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = arrow_matrix(batch.column(0), dim)
            n += x.shape[0]
            squares += float(np.vdot(x, x))
            s += x.sum(axis=0)
            y += x.T @ (x @ basis)
        if n == 0:
            return
        flat = np.concatenate([[float(n), squares], s, y.ravel()])
        chunks, vals = zip(*_chunk_rows(flat))
        yield pa.RecordBatch.from_arrays(
            [pa.array(chunks, pa.int32()), pa.array(list(vals), pa.list_(pa.float64()))], names=["chunk", "vals"]
        )

    flat = _sum_chunks(_by_core(df, column).mapInArrow(partial, _PARTIAL_SCHEMA), size)
    bq.unpersist()
    return int(round(flat[0])), float(flat[1]), flat[2:2 + dim], flat[2 + dim:].reshape(dim, l)


def subspace_iteration(df: DataFrame, column: str, dim: int, k: int, centred: bool,
                       max_passes: int = 60, tol: float = 1e-10, seed: int = 7,
                       oversample: int = OVERSAMPLE, min_passes: int = 1) -> Basis:
    """Top-k axes of the (centred) covariance or of X'X by block subspace iteration.

    Each pass is one distributed product with a broadcast d x l basis; the
    driver only orthonormalises d x l matrices and solves l x l problems.
    Raises an error if the values have not settled after ``max_passes``;
    ``tol=0`` runs exactly that many passes and takes their result.
    """
    rng = np.random.default_rng(seed)
    l = min(dim, k + oversample)
    q, _ = np.linalg.qr(rng.standard_normal((dim, l)))
    prev = None
    n, mean, total = 0, np.zeros(dim), None
    passes, settled = 0, tol == 0
    ritz_vals, ritz_vecs = None, None
    while passes < max_passes:
        n, squares, s, y = _times_basis(df, column, dim, q)
        passes += 1
        if n < (2 if centred else 1):
            break
        mean = s / n
        # Changes below rounding errors of the sums do not count.
        noise = 1e-13 * squares
        total = squares
        if centred:
            noise /= n - 1
            total = (squares - n * float(mean @ mean)) / (n - 1)
            y = (y - n * np.outer(mean, mean @ q)) / (n - 1)
        b = q.T @ y
        b = (b + b.T) / 2
        vals, vecs = np.linalg.eigh(b)
        order = np.argsort(vals)[::-1]
        ritz_vals, ritz_vecs = vals[order], q @ vecs[:, order]
        top = ritz_vals[:k]
        q, _ = np.linalg.qr(y @ vecs[:, order])
        if tol and prev is not None and passes >= min_passes and np.all(np.abs(top - prev) <= tol * np.abs(top) + noise):
            settled = True
            break
        prev = top
    if ritz_vals is None:
        return Basis(np.zeros((dim, 0)), np.zeros(0), n, mean, None, centred, {"passes": passes})
    if not settled:
        raise RuntimeError(f"the first {k} axes have not settled after {max_passes} passes; raise max_passes, oversample or tol")
    axes = sign_fix(ritz_vecs[:, :k])
    return Basis(axes, ritz_vals[:k], n, mean, total, centred, {"passes": passes})


def pca_fit(df: DataFrame, column: str, dim: int, k: int = 2) -> Basis:
    """Top-k eigenvectors of the sample covariance (mean removed) of the vectors in ``column``."""
    if dim > EXACT_MAX_DIM:
        return subspace_iteration(df, column, dim, k, centred=True)
    n, s, g = gram_statistics(df, column, dim)
    if n < 2:
        return Basis(np.zeros((dim, 0)), np.zeros(0), n, None, None, True)
    mean = s / n
    cov = (g - n * np.outer(mean, mean)) / (n - 1)
    values, axes = top_axes(cov, k)
    return Basis(axes, values, n, mean, float(np.trace(cov)), True)


def svd_fit(df: DataFrame, column: str, dim: int, k: int = 2) -> Basis:
    """Top-k right singular vectors of the uncentred matrix (eigenvectors of X'X)."""
    if dim > EXACT_MAX_DIM:
        return subspace_iteration(df, column, dim, k, centred=False)
    n, s, g = gram_statistics(df, column, dim)
    if n < 1:
        return Basis(np.zeros((dim, 0)), np.zeros(0), n, None, None, False)
    values, axes = top_axes(g, k)
    return Basis(axes, values, n, s / n, float(np.trace(g)), False)


def randomized_pca_fit(df: DataFrame, column: str, dim: int, k: int = 2, power_passes: int = 4,
                       oversample: int = 10, seed: int = 11) -> Basis:
    """Approximate centred axes from a fixed, small number of passes (randomised range finder)."""
    return subspace_iteration(df, column, dim, k, centred=True, max_passes=power_passes + 1,
                              tol=0.0, seed=seed, oversample=oversample, min_passes=power_passes + 1)


def matrix_project(df: DataFrame, column: str, matrix: np.ndarray, names: list[str],
                   keep: list[str] | None = None) -> DataFrame:
    """Multiply each row's vector by a d x m matrix (broadcast); keys travel with their rows.

    Runs as one Arrow pass with a NumPy product per batch, in double.
    """
    spark = df.sparkSession
    matrix = np.asarray(matrix, dtype=np.float64)
    dim = matrix.shape[0]
    bm = spark.sparkContext.broadcast(matrix)
    keep = keep if keep is not None else [c for c in df.columns if c != column]
    in_schema = df.select(*keep).schema
    out_schema = T.StructType(list(in_schema.fields) + [T.StructField(n, T.DoubleType(), True) for n in names])

    def project(batches):
        m = bm.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = arrow_matrix(batch.column(column), dim)
            p = x @ m
            cols = [batch.column(c) for c in keep] + [pa.array(p[:, j], pa.float64()) for j in range(m.shape[1])]
            yield pa.RecordBatch.from_arrays(cols, names=keep + names)

    return df.select(*keep, column).mapInArrow(project, out_schema)


def matrix_project_by_model(df: DataFrame, column: str, matrices: dict[str, np.ndarray], names: list[str],
                            keep: list[str], model_col: str = "model") -> DataFrame:
    """One pass over rows of several models, each multiplied by its own d x m matrix.

    Each Arrow batch is split by model and every slice is one NumPy product;
    the per-model matrices are broadcast once. Rows of models without a
    matrix are dropped.
    """
    spark = df.sparkSession
    bm = spark.sparkContext.broadcast({k: np.asarray(v, dtype=np.float64) for k, v in matrices.items()})
    cols = list(dict.fromkeys(keep + [model_col]))
    in_schema = df.select(*keep).schema
    out_schema = T.StructType(list(in_schema.fields) + [T.StructField(n, T.DoubleType(), True) for n in names])

    def project(batches):
        mats = bm.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            models = batch.column(model_col)
            for name, m in mats.items():
                part = batch.filter(pc.equal(models, name))
                if part.num_rows == 0:
                    continue
                p = arrow_matrix(part.column(column), m.shape[0]) @ m
                arrays = [part.column(c) for c in keep] + [pa.array(p[:, j], pa.float64()) for j in range(m.shape[1])]
                yield pa.RecordBatch.from_arrays(arrays, names=keep + names)

    return df.select(*cols, column).mapInArrow(project, out_schema)


def project_scores(df: DataFrame, column: str, basis: Basis, keep: list[str] | None = None,
                   prefix: str = "F") -> DataFrame:
    """Uncentred scores ``x · v_j`` for every axis, as columns ``F1..Fk``."""
    names = [f"{prefix}{j + 1}" for j in range(basis.k)]
    return matrix_project(df, column, basis.axes, names, keep)


def explained_variance_rows(model: str, basis: Basis) -> list[tuple]:
    """(model, component, n, eigenvalue, ratio to total variance) for each fitted component."""
    total = basis.total_variance
    return [
        (model, j + 1, basis.n, float(basis.values[j]), float(basis.values[j] / total) if total else None)
        for j in range(basis.k)
    ]


def persisted(df: DataFrame) -> DataFrame:
    """Keep multi-pass inputs on executors (memory, spilling to disk)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
