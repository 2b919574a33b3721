"""PCA, uncentred SVD, subspace iteration and projection against NumPy on small clouds."""

from __future__ import annotations

import numpy as np
import pytest

from pomona.operators import reduction as red


def cloud(n=40, d=6, mean=100.0, seed=3):
    rng = np.random.default_rng(seed)
    scales = np.linspace(5.0, 0.5, d)
    return mean + rng.standard_normal((n, d)) * scales


def frame(spark, x, partitions=3):
    rows = [(f"k{i:03d}", [float(v) for v in r]) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "key string, v array<double>").repartition(partitions)


def numpy_axes(m, k):
    vals, vecs = np.linalg.eigh(m)
    order = np.argsort(vals)[::-1][:k]
    return vals[order], red.sign_fix(vecs[:, order])


def test_pca_matches_numpy_and_is_centred(spark):
    x = cloud()
    basis = red.pca_fit(frame(spark, x), "v", x.shape[1], 2)
    vals, axes = numpy_axes(np.cov(x, rowvar=False), 2)
    assert np.allclose(basis.axes, axes, atol=1e-9)
    assert np.allclose(basis.values, vals)
    for j in range(2):
        i = int(np.argmax(np.abs(basis.axes[:, j])))
        assert basis.axes[i, j] > 0


def test_svd_is_uncentred(spark):
    x = cloud()
    basis = red.svd_fit(frame(spark, x), "v", x.shape[1], 2)
    vals, axes = numpy_axes(x.T @ x, 2)
    assert np.allclose(basis.axes, axes, atol=1e-9)
    pca = red.pca_fit(frame(spark, x), "v", x.shape[1], 2)
    assert not np.allclose(np.abs(basis.axes[:, 0]), np.abs(pca.axes[:, 0]), atol=1e-3)


def test_results_do_not_depend_on_partitioning(spark):
    x = cloud(seed=9)
    a = red.pca_fit(frame(spark, x, 1), "v", 6, 2).axes
    b = red.pca_fit(frame(spark, x, 7), "v", 6, 2).axes
    assert np.allclose(a, b, atol=1e-12)


def test_subspace_iteration_matches_exact(spark):
    rng = np.random.default_rng(1)
    low = rng.standard_normal((60, 4)) @ rng.standard_normal((4, 30)) * np.array([6, 3, 1.5, 1.0])[:, None].sum()
    x = 50 + low + 0.01 * rng.standard_normal((60, 30))
    df = frame(spark, x)
    wide = red.subspace_iteration(df, "v", 30, 2, centred=True)
    _, axes = numpy_axes(np.cov(x, rowvar=False), 2)
    assert np.allclose(np.abs(wide.axes.T @ axes), np.eye(2), atol=1e-6)
    wide_svd = red.subspace_iteration(df, "v", 30, 2, centred=False)
    _, axes_svd = numpy_axes(x.T @ x, 2)
    assert np.allclose(np.abs(wide_svd.axes.T @ axes_svd), np.eye(2), atol=1e-6)


def test_randomized_fit_captures_variance(spark):
    x = cloud(n=80, d=12, seed=4)
    c = np.cov(x, rowvar=False)
    basis = red.randomized_pca_fit(frame(spark, x), "v", 12, 2)
    v = basis.axes
    assert np.allclose(v.T @ v, np.eye(2), atol=1e-6)
    top = np.sort(np.linalg.eigvalsh(c))[::-1][:2].sum()
    assert np.trace(v.T @ c @ v) >= 0.99 * top


def test_projection_keeps_keys_and_mean(spark):
    x = cloud()
    df = frame(spark, x, 4)
    basis = red.pca_fit(df, "v", 6, 2)
    scores = {r.key: (r.F1, r.F2) for r in red.project_scores(df, "v", basis, keep=["key"]).collect()}
    want = x @ basis.axes
    for i in range(len(x)):
        assert scores[f"k{i:03d}"] == pytest.approx(tuple(want[i]), rel=1e-12)
    assert abs(np.mean([s[0] for s in scores.values()])) > 1.0


def test_scaling_vectors_scales_scores(spark):
    x = cloud(seed=12)
    b1 = red.pca_fit(frame(spark, x), "v", 6, 2)
    b2 = red.pca_fit(frame(spark, 3 * x), "v", 6, 2)
    assert np.allclose(b1.axes, b2.axes, atol=1e-9)


def test_too_few_rows_give_no_axes(spark):
    x = cloud(n=1)
    assert red.pca_fit(frame(spark, x, 1), "v", 6, 2).k == 0


def test_scores_on_embeddings_match_independent_values(spark):
    """Scores of three rows of the 64-wide sf0.01 embeddings, computed independently with NumPy and DuckDB."""
    import os

    emb = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet"))
    vecs = emb.select("vec_id", "embedding")
    expected = {
        0: ((-0.056718, -0.089873), (-0.052500, -0.078892)),
        1: ((0.087888, -0.182341), (0.073990, -0.189812)),
        2: ((-0.263072, 0.042400), (-0.236498, 0.085422)),
    }
    pca = red.pca_fit(vecs, "embedding", 64, 2)
    svd = red.svd_fit(vecs, "embedding", 64, 2)
    assert pca.values[0] == pytest.approx(0.027568, abs=1e-6) and pca.values[1] == pytest.approx(0.027221, abs=1e-6)
    assert svd.values[0] == pytest.approx(13.816892, abs=1e-5) and svd.values[1] == pytest.approx(13.591149, abs=1e-5)
    first = vecs.where("vec_id < 3")
    got_pca = {r.vec_id: (r.F1, r.F2) for r in red.project_scores(first, "embedding", pca, keep=["vec_id"]).collect()}
    got_svd = {r.vec_id: (r.F1, r.F2) for r in red.project_scores(first, "embedding", svd, keep=["vec_id"]).collect()}
    for vid, (p, s) in expected.items():
        assert got_pca[vid] == pytest.approx(p, abs=1e-6)
        assert got_svd[vid] == pytest.approx(s, abs=1e-6)


def test_wide_cloud_uses_no_square_matrix(spark):
    rng = np.random.default_rng(21)
    d = 100_352
    basis_rows = rng.standard_normal((3, d))
    coef = rng.standard_normal((12, 3)) * np.array([9.0, 4.0, 1.0])
    x = 50.0 + coef @ basis_rows
    df = spark.createDataFrame([(i, x[i].astype(np.float32).tolist()) for i in range(12)], "k int, v array<float>")
    x = np.stack([np.asarray(r.v, np.float32).astype(float) for r in df.orderBy("k").collect()])
    fit = red.pca_fit(df, "v", d, 2)
    centred = x - x.mean(axis=0)
    _, _, vt = np.linalg.svd(centred, full_matrices=False)
    want = red.sign_fix(vt[:2].T)
    assert np.allclose(np.abs(np.sum(fit.axes * want, axis=0)), 1.0, atol=1e-8)
    svd = red.svd_fit(df, "v", d, 2)
    _, _, ut = np.linalg.svd(x, full_matrices=False)
    assert np.allclose(np.abs(np.sum(svd.axes * red.sign_fix(ut[:2].T), axis=0)), 1.0, atol=1e-8)


def test_empty_and_constant_inputs(spark):
    empty = spark.createDataFrame([], "key string, v array<double>")
    assert red.pca_fit(empty, "v", 4, 2).k == 0 and red.svd_fit(empty, "v", 4, 2).k == 0
    const = frame(spark, np.ones((5, 4)) * 3.0)
    fit = red.pca_fit(const, "v", 4, 2)
    assert np.allclose(fit.values, 0.0) and fit.axes.shape == (4, 2)


def test_exact_and_iterative_fits_fill_the_same_fields(spark):
    x = np.random.default_rng(5).standard_normal((90, 12)) * np.array([9, 5, *[0.5] * 10]) + 3
    df = frame(spark, x)
    for centred, fit in ((True, red.pca_fit), (False, red.svd_fit)):
        exact, iterative = fit(df, "v", 12, 2), red.subspace_iteration(df, "v", 12, 2, centred=centred, oversample=4)
        assert np.allclose(exact.total_variance, iterative.total_variance)
        assert np.allclose(exact.values, iterative.values)
        assert np.allclose(exact.mean, iterative.mean)
        ratios = [[row[4] for row in red.explained_variance_rows("m", b)] for b in (exact, iterative)]
        assert np.allclose(*ratios)


def test_unsettled_fit_raises(spark):
    x = np.random.default_rng(6).standard_normal((60, 20))
    with pytest.raises(RuntimeError, match="not settled"):
        red.subspace_iteration(frame(spark, x), "v", 20, 2, centred=True, max_passes=2, oversample=0)


def test_iterative_fit_of_one_line_settles(spark):
    """The second axis has no variance, so its value is rounding error."""
    x = np.outer(np.arange(1.0, 31), np.ones(8))
    fit = red.subspace_iteration(frame(spark, x), "v", 8, 2, centred=True, oversample=2)
    assert np.isclose(fit.values[0], fit.total_variance) and abs(fit.values[1]) < 1e-9


def test_passes_make_one_partial_result_for_each_core(spark, monkeypatch):
    parts, summed = [], red._sum_chunks
    monkeypatch.setattr(red, "_sum_chunks", lambda p, size: parts.append(p.rdd.getNumPartitions()) or summed(p, size))
    cores = spark.sparkContext.defaultParallelism
    df = frame(spark, np.random.default_rng(3).standard_normal((60, 5)), 5 * cores)
    exact = red.pca_fit(df, "v", 5, 2)
    assert np.allclose(exact.values, red.subspace_iteration(df, "v", 5, 2, centred=True).values)
    assert set(parts) == {cores}
