"""Jobs over the stored feature vectors: validation, statistics, reductions, inference.

Fits read the kept vectors of one model (usable, latest per path, repeats
once), persist them for the passes of the fit, and release them afterwards.
Only fit statistics and the d x k basis reach the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.catalog import model_dim, table
from pomona.operators import features as feat
from pomona.operators import reduction as red
from pomona.operators.classify import classified
from pomona.operators.inference import DenseRelu, batch_infer, broadcast_model, formula_matrix
from pomona.operators.projections import class_centroids as centroids_of
from pomona.operators.similar import similar_vectors
from pomona.session import ensure_checkpoint_dir, scratch_path
from pomona.sources.files import write_small_file

TINY_MODEL_OUTPUTS = 8


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "image_features"), table(spark, tables_dir, "feature_models")


def validate_features(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status of every stored row; rows that are not 'ok' are written to a quarantine table."""
    features, models = _tables(spark, tables_dir)
    status = feat.validate_features(features, models)
    out = quarantine_dir or scratch_path(spark, "feature-quarantine")
    status.where(F.col("status") != "ok").write.mode("overwrite").parquet(out)
    return status


def latest_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent usable extraction per image and model."""
    return feat.latest_features(*_tables(spark, tables_dir))


def feature_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and position: count, mean, variance and share of zeros of the kept vectors."""
    return feat.feature_column_stats(*_tables(spark, tables_dir))


@dataclass
class Fit:
    """A fitted basis with the kept input it came from (persisted until released)."""

    model: str
    dim: int
    basis: red.Basis
    kept: DataFrame
    invalid_rows: int | None = None

    def release(self) -> None:
        self.kept.unpersist()


def fit_model(spark: SparkSession, tables_dir: str, model: str, method: str = "pca", k: int = 2,
              count_invalid: bool = False) -> Fit:
    """Fit ``method`` ('pca', 'svd' or 'randomized') on the kept vectors of ``model``."""
    features, models = _tables(spark, tables_dir)
    dim = model_dim(spark, tables_dir, model)
    kept = red.persisted(feat.kept_vectors(features, models, model))
    if method == "pca":
        basis = red.pca_fit(kept, "features", dim, k)
    elif method == "svd":
        basis = red.svd_fit(kept, "features", dim, k)
    elif method == "randomized":
        basis = red.randomized_pca_fit(kept, "features", dim, k)
    else:
        raise ValueError(f"unknown method {method!r}")
    invalid = None
    if count_invalid:
        rows = features.where(F.col("model") == model)
        invalid = rows.count() - feat.usable_rows(rows, models, model).count()
    return Fit(model, dim, basis, kept, invalid)


def _loadings(spark: SparkSession, fit: Fit, with_sigma: bool = False) -> DataFrame:
    rows = []
    for j in range(fit.basis.k):
        sigma = float(np.sqrt(max(fit.basis.values[j], 0.0)))
        for i in range(fit.dim):
            row = (fit.model, j + 1, i, float(fit.basis.axes[i, j]))
            rows.append(row + (sigma,) if with_sigma else row)
    schema = "model string, component int, dim int, loading double" + (", sigma double" if with_sigma else "")
    return spark.createDataFrame(rows, schema)


def pca_fit(spark: SparkSession, tables_dir: str, model: str = "cnn_a_pool", k: int = 2) -> DataFrame:
    """Loadings of the top-k centred principal axes of ``model``'s kept vectors."""
    fit = fit_model(spark, tables_dir, model, "pca", k)
    fit.release()
    return _loadings(spark, fit)


def svd_fit(spark: SparkSession, tables_dir: str, model: str = "cnn_a_pool", k: int = 2) -> DataFrame:
    """Loadings and singular values of the top-k right singular vectors (uncentred)."""
    fit = fit_model(spark, tables_dir, model, "svd", k)
    fit.release()
    return _loadings(spark, fit, with_sigma=True)


def randomized_pca_fit(spark: SparkSession, tables_dir: str, model: str = "cnn_a_pool", k: int = 2) -> DataFrame:
    """Approximate centred axes from a fixed small number of passes over the data."""
    fit = fit_model(spark, tables_dir, model, "randomized", k)
    fit.release()
    return _loadings(spark, fit)


def explained_variance(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Leading covariance eigenvalues per model and their share of the total variance."""
    features, models = _tables(spark, tables_dir)
    present = [r["model"] for r in features.select("model").distinct().join(models.select("model"), "model").collect()]
    rows = []
    for model in sorted(present):
        fit = fit_model(spark, tables_dir, model, "pca", k)
        fit.release()
        if fit.basis.n >= 2:
            rows.extend(red.explained_variance_rows(model, fit.basis))
    return spark.createDataFrame(rows, "model string, component int, n bigint, eigenvalue double, ratio double")


def pca_transform(spark: SparkSession, tables_dir: str, model: str = "cnn_b_pool", k: int = 2) -> DataFrame:
    """Uncentred scores on the fitted axes for every usable row of ``model`` (older rows and repeats too)."""
    features, models = _tables(spark, tables_dir)
    fit = fit_model(spark, tables_dir, model, "pca", k)
    fit.release()
    rows = feat.usable_rows(features, models, model).select("path", "extracted_at", "features")
    return red.project_scores(rows, "features", fit.basis, keep=["path", "extracted_at"])


def _catalogue_dims(models: DataFrame) -> dict[str, int]:
    """Model name to vector length, from the (small, fixed) catalogue."""
    return {r["model"]: int(r["dim"]) for r in models.select("model", "dim").collect()}


def matrix_project(spark: SparkSession, tables_dir: str, matrix_fn=formula_matrix) -> DataFrame:
    """Every usable vector times a supplied dim x 2 matrix (``matrix_fn(dim, 2)``), keys kept, in one pass."""
    features, models = _tables(spark, tables_dir)
    usable = feat.usable_rows(features, models).select("path", "model", "extracted_at", "features")
    matrices = {m: matrix_fn(d, 2) for m, d in _catalogue_dims(models).items()}
    return red.matrix_project_by_model(usable, "features", matrices, ["P1", "P2"], keep=["path", "model", "extracted_at"])


def batch_infer_features(spark: SparkSession, tables_dir: str, batch_size: int = 64) -> DataFrame:
    """A supplied dense+ReLU model (8 outputs) over every usable stored vector, in one pass."""
    features, models = _tables(spark, tables_dir)
    usable = feat.usable_rows(features, models).select("path", "model", "extracted_at", "features")
    nets = {m: DenseRelu(formula_matrix(d, TINY_MODEL_OUTPUTS)) for m, d in _catalogue_dims(models).items()}
    handle = broadcast_model(spark, nets)
    return batch_infer(usable, handle, "features", "outputs", None, TINY_MODEL_OUTPUTS,
                       keep=["path", "model", "extracted_at"], batch_size=batch_size, model_col="model")


def _fit_report(spark: SparkSession, out: str, fit: Fit) -> None:
    info = {"model": fit.model, "kept_vectors": fit.basis.n, "invalid_rows_left_out": fit.invalid_rows,
            "eigenvalues": [float(v) for v in fit.basis.values]}
    write_small_file(spark, f"{out.rstrip('/')}_fit.json", json.dumps(info).encode())


def reduce_features_pca(spark: SparkSession, tables_dir: str, model: str = "cnn_b_pool", k: int = 2,
                        out: str | None = None) -> DataFrame:
    """Centred PCA fit on kept vectors; uncentred scores per path written as Parquet (overwrite)."""
    fit = fit_model(spark, tables_dir, model, "pca", k, count_invalid=True)
    scores = red.project_scores(fit.kept.select("path", "features"), "features", fit.basis, keep=["path"])
    out = out or scratch_path(spark, f"pca-{model}")
    scores.write.mode("overwrite").parquet(out)
    fit.release()
    _fit_report(spark, out, fit)
    return spark.read.parquet(out)


def global_index(df: DataFrame, order_col, name: str = "idx") -> DataFrame:
    """0-based rank by ``order_col`` without a single-partition window.

    A global sort range-partitions the rows; each row's id within its
    partition comes from ``monotonically_increasing_id`` and partition offsets
    (one count per partition) are added back. The sorted table is
    checkpointed so that counts and ids come from the same partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    mask = (1 << 33) - 1
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_pos", F.col("_mid").bitwiseAND(mask))
    ordered = ordered.checkpoint(eager=True)
    counts = sorted((r["_pid"], r["n"]) for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    offs = spark.createDataFrame(offsets, "_pid bigint, _off bigint")
    return ordered.join(F.broadcast(offs), "_pid").withColumn(name, F.col("_off") + F.col("_pos")) \
        .drop("_mid", "_pid", "_pos", "_off")


def reduce_features_svd(spark: SparkSession, tables_dir: str, model: str = "cnn_b_pool", k: int = 2,
                        out: str | None = None) -> DataFrame:
    """Uncentred truncated SVD of the kept vectors, saved as a semicolon CSV ``;F1;F2;Path``."""
    from pomona.sources.csv_out import write_indexed_csv

    fit = fit_model(spark, tables_dir, model, "svd", k, count_invalid=True)
    scores = red.project_scores(fit.kept.select("path", "features"), "features", fit.basis, keep=["path"])
    indexed = global_index(scores, "path")
    out = out or scratch_path(spark, f"svd-{model}") + ".csv"
    write_indexed_csv(indexed, out, [f"F{j + 1}" for j in range(k)])
    fit.release()
    _fit_report(spark, out, fit)
    return indexed.select("idx", "path", *[f"F{j + 1}" for j in range(k)])


def class_centroids(spark: SparkSession, tables_dir: str, model: str = "cnn_b_pool") -> DataFrame:
    """Mean first-plane position of each class, from the PCA scores of ``model``."""
    fit = fit_model(spark, tables_dir, model, "pca", 2)
    scores = red.project_scores(fit.kept.select("path", "features"), "features", fit.basis, keep=["path"])
    ensure_checkpoint_dir(spark)
    result = centroids_of(scores).checkpoint(eager=True)
    fit.release()
    return result


def similar_images(spark: SparkSession, tables_dir: str, model: str = "cnn_b_pool", k: int = 5) -> DataFrame:
    """For every image, the k others that look most like it by their stored features."""
    kept = feat.kept_vectors(*_tables(spark, tables_dir), model)
    return similar_vectors(kept.select("path", "features"), model_dim(spark, tables_dir, model), k)


def classify_images(spark: SparkSession, tables_dir: str, model: str = "cnn_b_pool", out: str | None = None) -> DataFrame:
    """What a classifier takes each image for that was trained without it. The classifier of all images is saved in ``out``."""
    names = F.split("path", "/")
    kept = feat.kept_vectors(*_tables(spark, tables_dir), model).where(F.size(names) >= 6)
    vectors = red.persisted(kept.select("path", F.get(names, 4).alias("label"), "features"))
    result, classifier = classified(vectors, model_dim(spark, tables_dir, model))
    if classifier:
        classifier.save(spark, out or scratch_path(spark, "classifier"))
    return result
