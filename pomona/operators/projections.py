"""Analysis of saved projections: labels, class numbering, plot planes, diagnostics.

Per-file results are aggregates (one row per file) joined back to the points;
no window is partitioned by file, so one very large file never has to fit in
a single task. The per-file tables are small and AQE broadcasts them once
their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from pomona.functions.paths import canonical_s3, class_of, label_from_path, run_config_of_projection


def with_labels(points: DataFrame, path_col: str = "image_path") -> DataFrame:
    """Add ``label``: segment 4 of the image path, as written, NULL for short paths."""
    return points.withColumn("label", label_from_path(path_col))


def class_numbers(labelled: DataFrame) -> DataFrame:
    """(file, label, class_index): 0-based rank of each distinct non-NULL label within its file.

    The ranking runs over the distinct (file, label) pairs only, a table with
    one row per class and file, so it stays small whatever the point count.
    """
    pairs = labelled.where(F.col("label").isNotNull()).select("file", "label").distinct()
    w = Window.partitionBy("file").orderBy(F.col("label").asc())
    return pairs.select("file", "label", (F.dense_rank().over(w) - 1).cast("int").alias("class_index"))


def label_groups(projection: DataFrame) -> DataFrame:
    """file, idx, label and the label's 0-based series number within its file."""
    labelled = with_labels(projection)
    numbered = class_numbers(labelled)
    return labelled.join(numbered, ["file", "label"], "left").select("file", "idx", "label", "class_index")


def plane_bounds(projection: DataFrame, xlim=None, ylim=None) -> DataFrame:
    """Symmetric limits ``±1.1·max(|F1|, |F2|)`` per file; ``xlim``/``ylim`` override an axis."""
    stats = projection.groupBy("file").agg(
        (F.max(F.greatest(F.abs("F1"), F.abs("F2"))) * 1.1).alias("b"),
        F.count(F.lit(1)).alias("n_points"),
    )
    x_min = F.lit(float(xlim[0])) if xlim is not None else -F.col("b")
    x_max = F.lit(float(xlim[1])) if xlim is not None else F.col("b")
    y_min = F.lit(float(ylim[0])) if ylim is not None else -F.col("b")
    y_max = F.lit(float(ylim[1])) if ylim is not None else F.col("b")
    return stats.select(
        "file", x_min.alias("x_min"), x_max.alias("x_max"), y_min.alias("y_min"), y_max.alias("y_max"), "n_points"
    )


def factor_plane_points(parsed: DataFrame, axis_ranks: list[tuple[int, int]], text: str | None = None) -> DataFrame:
    """Points on each requested 0-based axis pair (d1, d2); pairs with d2 >= n_comp are skipped.

    ``parsed`` carries ``components`` (all of a file's components) and ``n_comp``.
    ``text`` names an optional column carried along as each point's annotation.
    """
    planes = F.array(*[
        F.struct(F.lit(d1).alias("x_axis"), F.lit(d2).alias("y_axis"),
                 F.get("components", d1).alias("x"), F.get("components", d2).alias("y"))
        for d1, d2 in axis_ranks
    ])
    kept = F.filter(planes, lambda p: p["y_axis"] < F.col("n_comp"))
    extra = [F.col(text).alias("text")] if text else []
    return with_labels(parsed).select("file", "idx", F.inline(kept), "label", *extra)


def analyze_projection_files(projection: DataFrame) -> DataFrame:
    """Points with label, class number and the symmetric bound of their file's first plane."""
    labelled = with_labels(projection)
    numbered = class_numbers(labelled)
    bounds = projection.groupBy("file").agg((F.max(F.greatest(F.abs("F1"), F.abs("F2"))) * 1.1).alias("bound"))
    return (
        labelled.join(numbered, ["file", "label"], "left")
        .join(bounds, "file", "inner")
        .select("file", "idx", "image_path", "label", "class_index",
                F.col("F1").alias("x"), F.col("F2").alias("y"), "bound")
    )


def projection_diagnostics(projection: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per file with at least two rows: means, raw cosine, correlation, which variance is larger.

    ``layouts`` maps file to 'wide' or 'vector'. Uncentred fits show a tiny
    cosine but a clear correlation; centred fits show the reverse.
    """
    stats = projection.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("F1").alias("f1_mean"), F.avg("F2").alias("f2_mean"),
        F.sum(F.col("F1") * F.col("F2")).alias("sxy"),
        F.sum(F.col("F1") * F.col("F1")).alias("sxx"),
        F.sum(F.col("F2") * F.col("F2")).alias("syy"),
        F.covar_samp("F1", "F2").alias("cov"),
        F.var_samp("F1").alias("v1"), F.var_samp("F2").alias("v2"),
    ).where(F.col("n_rows") >= 2)
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    return stats.join(layouts, "file", "left").select(
        "file", "layout", "n_rows", "f1_mean", "f2_mean",
        F.when(denom != 0, F.col("sxy") / denom).alias("cosine"),
        F.try_divide("cov", F.sqrt(F.col("v1") * F.col("v2"))).alias("correlation"),
        (F.col("v1") > F.col("v2")).alias("f1_var_larger"),
    )


def repeat_run_agreement(projection: DataFrame) -> DataFrame:
    """Images scored in at least two files of one configuration, with the spread of their scores."""
    nb_images, nb_slaves = run_config_of_projection("file")
    pts = projection.select(
        nb_images.alias("nb_images"), nb_slaves.alias("nb_slaves"),
        canonical_s3("image_path").alias("image"), "file", "F1", "F2",
    )
    return pts.groupBy("nb_images", "nb_slaves", "image").agg(
        F.count_distinct("file").alias("files"),
        (F.max("F1") - F.min("F1")).alias("f1_range"),
        (F.max("F2") - F.min("F2")).alias("f2_range"),
    ).where(F.col("files") >= 2)


def attach_paths(projection: DataFrame, files: DataFrame) -> DataFrame:
    """Pair projected rows with image files by path (``s3``/``s3n`` read as ``s3a``), never by position."""
    proj = projection.withColumn("_key", canonical_s3("image_path"))
    listing = files.select(
        canonical_s3("path").alias("_key"), F.col("path").alias("file_path"), "length", "modificationTime"
    )
    return proj.join(listing, "_key", "inner").select(
        "file", "idx", F.col("file_path").alias("image_path"), "F1", "F2", "length", "modificationTime"
    )


def class_centroids(scores: DataFrame) -> DataFrame:
    """Mean (F1, F2) per class folder of the path; NULL class for flat paths."""
    return scores.groupBy(class_of("path").alias("class")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("F1").alias("f1_mean"), F.avg("F2").alias("f2_mean")
    )
