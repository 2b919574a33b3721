"""Feature-store operators: validation, latest extraction, coverage and staleness.

The store has one row per extraction: path, model, extracted_at, features.
``feature_models`` is a fixed catalogue (one row per extractor); it is the
only table broadcast explicitly, after its row count is checked.
"""

from __future__ import annotations

from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.functions.vectors import is_usable, to_array, to_vector, vector_status
from pomona.operators.inventory import IMAGE_GLOB, image_rows

# A model catalogue larger than this is joined without a broadcast hint.
CATALOGUE_BROADCAST_ROWS = 10_000


def catalogue(models: DataFrame) -> DataFrame:
    """``feature_models`` reduced to (model, dim), broadcast when its size is within bound."""
    dims = models.select("model", "dim")
    if dims.count() <= CATALOGUE_BROADCAST_ROWS:
        return F.broadcast(dims)
    return dims


def with_dims(features: DataFrame, models: DataFrame) -> DataFrame:
    """Add the model's ``dim`` (NULL for models not in the catalogue)."""
    return features.join(catalogue(models), "model", "left")


def validate_features(features: DataFrame, models: DataFrame) -> DataFrame:
    """Every row with its first problem ('null', 'unknown_model', 'wrong_length', 'not_finite') or 'ok'."""
    joined = with_dims(features, models)
    return joined.select(
        "path", "model", "extracted_at",
        vector_status("features", F.col("dim").isNotNull(), "dim").alias("status"),
        F.size("features").alias("length_raw"),
        F.col("features").isNull().alias("_null"),
    ).select("path", "model", "extracted_at", "status",
             F.when(~F.col("_null"), F.col("length_raw")).cast("int").alias("length"))


def usable_rows(features: DataFrame, models: DataFrame, model: str | None = None) -> DataFrame:
    """Rows of known models whose vector is non-NULL, of the model's length and finite."""
    rows = features if model is None else features.where(F.col("model") == model)
    return with_dims(rows, models).where(is_usable("features", "dim")).drop("dim")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row with the greatest extracted_at (ties: greatest vector), as an aggregate.

    ``max`` combines map-side, so a key with many extractions is reduced
    before the shuffle instead of being gathered into one task.
    """
    best = F.max(F.struct("extracted_at", "features"))
    return rows.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, F.col("_best.extracted_at").alias("extracted_at"), F.col("_best.features").alias("features")
    )


def latest_features(features: DataFrame, models: DataFrame) -> DataFrame:
    """Most recent usable extraction per (path, model); broken later rows are ignored."""
    return latest_per_key(usable_rows(features, models), ["path", "model"])


def kept_vectors(features: DataFrame, models: DataFrame, model: str) -> DataFrame:
    """The fitting input for one model: usable, latest per path, repeats once."""
    return latest_per_key(usable_rows(features, models, model), ["path", "model"])


def feature_column_stats(features: DataFrame, models: DataFrame) -> DataFrame:
    """Per model and position: count, mean, sample variance and share of exact zeros.

    Uses MLlib's ``Summarizer`` (a JVM aggregate with partial aggregation) on
    the kept vectors of every model.
    """
    kept = latest_per_key(usable_rows(features, models), ["path", "model"])
    vec = kept.select("model", to_vector("features").alias("v"))
    summary = Summarizer.metrics("count", "mean", "variance", "numNonZeros")
    stats = vec.groupBy("model").agg(summary.summary(F.col("v")).alias("s")).select(
        "model",
        F.col("s.count").alias("n"),
        to_array(F.col("s.mean")).alias("mean"),
        to_array(F.col("s.variance")).alias("variance"),
        to_array(F.col("s.numNonZeros")).alias("nnz"),
    )
    per_dim = stats.select(
        "model", "n",
        F.inline(F.arrays_zip(
            F.sequence(F.lit(0), F.size("mean") - 1).alias("dim"),
            F.col("mean").alias("mean"), F.col("variance").alias("variance"), F.col("nnz").alias("nnz"),
        )),
    )
    return per_dim.select(
        "model", F.col("dim").cast("int").alias("dim"), "n",
        F.col("mean").cast("double").alias("mean"),
        F.when(F.col("n") >= 2, F.col("variance")).cast("double").alias("variance"),
        (1.0 - F.col("nnz") / F.col("n")).cast("double").alias("zero_fraction"),
    )


def orphan_features(features: DataFrame, files: DataFrame) -> DataFrame:
    """(path, model) groups of stored rows whose path is not in the bucket listing."""
    orphans = features.join(files.select("path"), "path", "left_anti")
    return orphans.groupBy("path", "model").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("extracted_at").alias("last_extracted")
    )


def stale_features(features: DataFrame, models: DataFrame, files: DataFrame, model: str) -> DataFrame:
    """Paths whose latest usable vector of ``model`` predates the file's modification time."""
    latest = kept_vectors(features, models, model).select("path", "extracted_at")
    listing = files.select("path", "modificationTime")
    return latest.join(listing, "path", "inner").where(F.col("extracted_at") < F.col("modificationTime")) \
        .select("path", "extracted_at", "modificationTime")


def images_missing_features(features: DataFrame, models: DataFrame, files: DataFrame, model: str,
                            glob: str = IMAGE_GLOB) -> DataFrame:
    """Non-empty image files with no usable vector of ``model``: the backfill work list."""
    have = usable_rows(features.select("path", "model", "features"), models, model).select("path")
    todo = image_rows(files.select("path", "modificationTime", "length"), glob).where(F.col("length") > 0)
    return todo.join(have, "path", "left_anti").select("path", "modificationTime", "length")


def feature_coverage_by_class(features: DataFrame, models: DataFrame, files: DataFrame,
                              glob: str = IMAGE_GLOB) -> DataFrame:
    """Per model and class folder: image files, files with a usable vector of the model, and the share covered.

    One row per model of the catalogue and class with image files, also where
    none is covered; the NULL class is the flat layout.
    """
    from pomona.functions.paths import class_of

    images = image_rows(files.select("path", "length"), glob).where(F.col("length") > 0) \
        .select("path", class_of("path").alias("class"))
    totals = images.groupBy("class").agg(F.count(F.lit(1)).alias("files"))
    covered = usable_rows(features.select("path", "model", "features"), models).select("path", "model").distinct() \
        .join(images, "path", "inner").groupBy("model", "class").agg(F.count(F.lit(1)).alias("covered"))
    names = sorted(r["model"] for r in models.select("model").distinct().collect())
    every = totals.select("class", "files", F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("model"))
    found = F.coalesce(covered["covered"], F.lit(0).cast("long"))
    return every.join(covered, (every["model"] == covered["model"]) & every["class"].eqNullSafe(covered["class"]), "left").select(
        every["model"], every["class"], "files", found.alias("covered"), (found / F.col("files")).alias("coverage"))
