"""Jobs over a folder of run reports and a folder of projection files.

Each job reads the files under a root (Hadoop URI: local, HDFS or an object
store), parses them in SQL and returns a DataFrame. Jobs that must persist a
result write it below ``out`` (default: a fresh folder under the shared
checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pomona.operators import projections as proj
from pomona.operators import runs
from pomona.session import scratch_path
from pomona.sources import projections as psrc
from pomona.sources import reports as rsrc


def collect_run_reports(spark: SparkSession, root: str, out: str | None = None,
                        glob: str = rsrc.REPORT_GLOB) -> DataFrame:
    """Every report file under ``root`` as one metrics table, stored as Parquet.

    Also writes ``<out>_problems``: files with no data row or an unparsable field.
    """
    metrics = rsrc.read_run_reports(spark, root, glob)
    out = out or scratch_path(spark, "run-metrics")
    rsrc.write_metrics_table(metrics, out)
    rsrc.report_problems(spark, root, glob).write.mode("overwrite").parquet(out + "_problems")
    return spark.read.parquet(out)


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return rsrc.read_run_reports(spark, root)


def filter_runs(spark: SparkSession, root: str, column: str = "nb_images", value: int = 512) -> DataFrame:
    return runs.filter_runs(_metrics(spark, root), column, value)


def scaling_by_workers(spark: SparkSession, root: str) -> DataFrame:
    return runs.scaling_by_workers(_metrics(spark, root))


def scaling_by_size(spark: SparkSession, root: str) -> DataFrame:
    return runs.scaling_by_size(_metrics(spark, root))


def scaling_analysis(spark: SparkSession, root: str) -> DataFrame:
    return runs.scaling_analysis(_metrics(spark, root))


def distinct_run_configs(spark: SparkSession, root: str) -> DataFrame:
    return runs.distinct_run_configs(_metrics(spark, root))


def run_name(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_names(_metrics(spark, root))


def run_scaling_summary(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_scaling_summary(_metrics(spark, root))


def speedup_over_one_worker(spark: SparkSession, root: str) -> DataFrame:
    return runs.speedup_over_one_worker(runs.run_scaling_summary(_metrics(spark, root)))


def throughput_by_config(spark: SparkSession, root: str) -> DataFrame:
    return runs.throughput_by_config(runs.run_scaling_summary(_metrics(spark, root)))


def cost_model_fit(spark: SparkSession, root: str) -> DataFrame:
    return runs.cost_model_fit(_metrics(spark, root))


def run_outliers(spark: SparkSession, root: str, threshold: float = 2.0) -> DataFrame:
    return runs.run_outliers(_metrics(spark, root), threshold)


def approx_elapsed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return runs.approx_elapsed_percentiles(_metrics(spark, root))


def runs_with_outputs(spark: SparkSession, report_root: str, projection_root: str) -> DataFrame:
    """Each run found by name in either folder, with its report and projection file counts."""
    from pomona.plans.runs_tables import match_runs
    from pomona.sources.files import list_files, list_paths

    return match_runs(list_paths(list_files(spark, report_root, "*")),
                      list_paths(list_files(spark, projection_root, "*")))


def _projection(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    return psrc.read_projection_csv(spark, root, k)


def read_projection_csv(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    return _projection(spark, root, k)


def expand_components(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    return psrc.expand_components(psrc.read_projection_files(spark, root), k)


def write_projection_csv(spark: SparkSession, root: str, out: str | None = None, k: int = 2) -> DataFrame:
    """Rewrite every projection file in the wide layout and read the written files back."""
    out = out or scratch_path(spark, "projections-wide")
    psrc.write_projection_csv(_projection(spark, root, k), out, k)
    return psrc.read_written_projections(spark, out, k)


def factor_plane_points(spark: SparkSession, root: str, axis_ranks=((0, 1), (1, 2))) -> DataFrame:
    return proj.factor_plane_points(psrc.read_projection_files(spark, root), list(axis_ranks))


def label_groups(spark: SparkSession, root: str) -> DataFrame:
    return proj.label_groups(_projection(spark, root))


def plane_bounds(spark: SparkSession, root: str, xlim=None, ylim=None) -> DataFrame:
    return proj.plane_bounds(_projection(spark, root), xlim, ylim)


def analyze_projection_files(spark: SparkSession, root: str) -> DataFrame:
    return proj.analyze_projection_files(_projection(spark, root))


def projection_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    parsed = psrc.read_projection_files(spark, root)
    layouts = parsed.select("file", "layout").distinct()
    return proj.projection_diagnostics(psrc.components_as_columns(parsed, 2), layouts)


def repeat_run_agreement(spark: SparkSession, root: str) -> DataFrame:
    return proj.repeat_run_agreement(_projection(spark, root))


def attach_paths(spark: SparkSession, projection_root: str, files: DataFrame) -> DataFrame:
    """Projection rows joined by path to a bucket listing (``files``: path, length, modificationTime)."""
    return proj.attach_paths(_projection(spark, projection_root), files)
