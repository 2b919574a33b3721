"""Run reports: the small semicolon CSV files each run leaves behind.

A report has a header whose first field is an unnamed 0-based index, for
example ``;nb_images;nb_slaves;elapsed``, and one data row. Files differ in
their columns, line ends and decimal marks, so each file is parsed by its own
header name in SQL, rather than by position with one schema for all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.paths import stamp_from_name
from pomona.sources.files import read_text_files

REPORT_GLOB = "report_*.csv"


def text_lines(content) -> F.Column:
    """Lines of a text, each without its trailing CR; the text after the last LF is the final element.

    CR-LF pairs are folded to LF on the whole text first, which gives the same
    lines as stripping each line's trailing CR, in one pass over the text.
    """
    return F.split(F.regexp_replace(content, "\r\n", "\n"), "\n", -1)


def _field(fields, header, name: str) -> F.Column:
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.get(fields, (pos - 1).cast("int")))


def _number(text: F.Column, kind: str) -> F.Column:
    """Parse a decimal number written with '.', NULL for empty or malformed text."""
    trimmed = F.trim(text)
    ok = trimmed.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, trimmed.try_cast(kind))


def parse_run_reports(files: DataFrame) -> DataFrame:
    """Parse report texts (``path``, ``content``) into one row per data line.

    Columns: path, idx, nb_images, nb_slaves, elapsed, nb_cores, run_ts. Fields
    are matched by header name; a missing, empty or malformed field is NULL.
    ``run_ts`` is the ``YYYYMMDD_HHMMSS`` stamp of the file name, in UTC.
    """
    lines = files.select("path", text_lines(F.col("content")).alias("lines"))
    with_header = lines.select(
        "path",
        F.split(F.get("lines", 0), ";", -1).alias("header"),
        F.slice("lines", 2, 1 << 30).alias("body"),
    )
    rows = with_header.select("path", "header", F.explode("body").alias("line")).where(F.trim("line") != "")
    fields = F.split("line", ";", -1)
    return rows.select(
        "path",
        _number(F.get(fields, 0), "bigint").alias("idx"),
        _number(_field(fields, F.col("header"), "nb_images"), "int").alias("nb_images"),
        _number(_field(fields, F.col("header"), "nb_slaves"), "int").alias("nb_slaves"),
        _number(_field(fields, F.col("header"), "elapsed"), "double").alias("elapsed"),
        _number(_field(fields, F.col("header"), "nb_cores"), "int").alias("nb_cores"),
        stamp_from_name("path").alias("run_ts"),
    )


def read_run_reports(spark: SparkSession, root: str, glob: str = REPORT_GLOB, recursive: bool = True) -> DataFrame:
    """Read every report file under ``root`` matching ``glob`` into one metrics table."""
    return parse_run_reports(read_text_files(spark, root, glob, recursive))


def report_problems(spark: SparkSession, root: str, glob: str = REPORT_GLOB, recursive: bool = True) -> DataFrame:
    """Report files that yield no data row or have an unparsable field: path, problem."""
    files = read_text_files(spark, root, glob, recursive)
    parsed = parse_run_reports(files)
    no_rows = files.select("path").join(parsed.select("path").distinct(), "path", "left_anti") \
        .select("path", F.lit("no_data_row").alias("problem"))
    bad = parsed.where(
        F.col("idx").isNull() | F.col("nb_images").isNull() | F.col("nb_slaves").isNull()
        | F.col("elapsed").isNull() | F.col("run_ts").isNull()
    ).select("path", F.lit("unparsable_field").alias("problem"))
    return no_rows.unionByName(bad).distinct()


def write_metrics_table(metrics: DataFrame, out: str) -> None:
    """Store the parsed metrics as Parquet, replacing earlier contents."""
    metrics.write.mode("overwrite").parquet(out)


def write_run_report(spark: SparkSession, path: str, nb_images: int, nb_slaves: int, elapsed: float) -> None:
    """Write one run's timing report as a single semicolon file with a leading 0-based index."""
    from pomona.sources.files import write_small_file

    text = f";nb_images;nb_slaves;elapsed\n0;{nb_images};{nb_slaves};{elapsed!r}\n"
    write_small_file(spark, path, text.encode("utf-8"))


def union_reports(*tables: DataFrame) -> DataFrame:
    """UNION ALL of report tables by column name; columns missing from a table are NULL."""
    if not tables:
        raise ValueError("at least one table is needed")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
