"""Jobs that match run outputs by name, from the folder listings kept as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.catalog import table
from pomona.functions.paths import run_key_of_projection, run_key_of_report

RUNS_WITH_OUTPUTS_SQL = """
WITH r AS (
  SELECT regexp_extract(string_split(path, '/')[-1],
         '^report_([0-9]+_[0-9]+_[0-9]{8}_[0-9]{6})( \\([0-9]+\\))?\\.csv$', 1) AS run FROM report_files
), p AS (
  SELECT regexp_extract(string_split(path, '/')[-1], '^pca_([0-9]+_[0-9]+_[0-9]{8}_[0-9]{6})\\.csv$', 1) AS run
  FROM projection_files
), t AS (
  SELECT run, 1 AS r, 0 AS p FROM r WHERE run <> ''
  UNION ALL SELECT run, 0, 1 FROM p WHERE run <> ''
)
SELECT run, sum(r)::BIGINT AS report_files, sum(p)::BIGINT AS projection_files,
       sum(r) > 0 AND sum(p) > 0 AS has_both
FROM t GROUP BY run
"""


LATE_REPORT_UPLOADS_SQL = """
WITH r AS (
  SELECT path, modificationTime AS uploaded,
         try_strptime(regexp_extract(string_split(path, '/')[-1], '[0-9]{8}_[0-9]{6}', 0), '%Y%m%d_%H%M%S') AS run_ts
  FROM report_files WHERE regexp_matches(string_split(path, '/')[-1], '^report_.*\\.csv$')
)
SELECT path, run_ts, uploaded, (epoch_us(uploaded) - epoch_us(run_ts)) / 3600e6 AS lateness_hours
FROM r WHERE run_ts IS NOT NULL AND (epoch_us(uploaded) - epoch_us(run_ts)) / 3600e6 > 24
"""


def late_uploads(report_files: DataFrame, hours: float = 24.0) -> DataFrame:
    """Report files uploaded more than ``hours`` after the run start stamped in their name."""
    from pomona.functions.paths import name_matches, stamp_from_name

    rows = report_files.where(name_matches("path", "report_*.csv")).select(
        "path", stamp_from_name("path").alias("run_ts"), F.col("modificationTime").alias("uploaded"))
    lateness = (F.unix_micros("uploaded") - F.unix_micros("run_ts")) / 3600e6
    return rows.where(F.col("run_ts").isNotNull()).select("path", "run_ts", "uploaded", lateness.alias("lateness_hours")) \
        .where(F.col("lateness_hours") > hours)


def late_report_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that reached the bucket more than a day after their run started: the lateness streams must allow."""
    return late_uploads(table(spark, tables_dir, "report_files").select("path", "modificationTime"))


def match_runs(report_paths: DataFrame, projection_paths: DataFrame) -> DataFrame:
    """Per run name: report and projection file counts and whether both exist."""
    reports = report_paths.select(run_key_of_report("path").alias("run"))
    projections = projection_paths.select(run_key_of_projection("path").alias("run"))
    tagged = reports.where(F.col("run").isNotNull()).select("run", F.lit(1).alias("r"), F.lit(0).alias("p")) \
        .unionByName(projections.where(F.col("run").isNotNull()).select("run", F.lit(0).alias("r"), F.lit(1).alias("p")))
    return tagged.groupBy("run").agg(
        F.sum("r").cast("bigint").alias("report_files"), F.sum("p").cast("bigint").alias("projection_files")
    ).withColumn("has_both", (F.col("report_files") > 0) & (F.col("projection_files") > 0))


def runs_with_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs found by file name in the report or projection listings (content is not read)."""
    return match_runs(table(spark, tables_dir, "report_files").select("path"),
                      table(spark, tables_dir, "projection_files").select("path"))


def union_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All run reports under one another, whatever columns each has: one table per distinct header line, matched by column name."""
    from pomona.functions.paths import name_matches
    from pomona.sources import reports as source

    wanted = ["nb_images", "nb_slaves", "elapsed", "nb_cores"]
    files = spark.read.parquet(f"{tables_dir}/report_files.parquet").where(name_matches("path", "report_*.csv")).select("path", "content")
    header = F.split(F.get(source.text_lines(F.col("content")), F.lit(0)), ";")
    # A header counts by which of the four columns it names, so there are at most sixteen tables. One that names none has rows of nulls.
    headed = files.withColumn("columns", F.concat_ws(";", F.filter(F.array(*map(F.lit, wanted)), lambda c: F.array_contains(header, c))))
    kinds = sorted(r["columns"] for r in headed.select("columns").distinct().collect())
    tables = [source.parse_run_reports(headed.where(F.col("columns") == k).select("path", "content")).select(*k.split(";") if k else [F.lit(None).cast("int").alias("nb_images")]) for k in kinds]
    every = spark.createDataFrame([], "nb_images int, nb_slaves int, elapsed double, nb_cores int")
    return source.union_reports(every, *tables)
