"""File-folder sources and small-file sinks.

Folders are listed by tasks, and so are the contents of the files that a job
wants to read. Unlike Spark's ``binaryFile`` source, this keeps the list of
files out of the driver's memory, includes zero-length files, and lets a job
drop files by path before any of them is opened.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona import jvm
from pomona.functions.paths import name_matches
from pomona.session import ensure_checkpoint_dir

BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path as file listings spell it (``file:/x``, ``s3a://b/x``)."""
    fs, hpath = _hadoop_fs(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def list_files(spark: SparkSession, root: str, glob: str = "*", recursive: bool = True) -> DataFrame:
    """Files under ``root`` whose name matches ``glob``: path, modificationTime (in milliseconds), length. Empty files are included.

    Tasks list the folders, one level of the tree after the other, so neither
    files nor folders pass through the driver. A folder is listed by one task.
    Matching is case-sensitive on the last name segment; directories never
    match. Hidden names (with a leading ``.`` or ``_``) are left out, as in
    Spark's own scans.
    """
    if not path_exists(spark, root):
        raise FileNotFoundError(root)
    ensure_checkpoint_dir(spark)
    tasks = spark.sparkContext.defaultParallelism
    name = F.element_at(F.split("path", "/"), -1)
    hidden = name.startswith(".") | (name.startswith("_") & ~name.contains("="))
    folders, levels = spark.range(1).select(F.lit(qualify(spark, root)).alias("folder")), []
    while True:
        entries = folders.select(F.inline(jvm.list_folder(spark, "folder"))).where(~hidden).checkpoint()
        levels.append(entries.where(~F.col("is_folder") & name_matches("path", glob)).drop("is_folder"))
        folders = entries.where("is_folder").select(F.col("path").alias("folder"))
        if not recursive or folders.isEmpty():
            break
        folders = folders.repartition(tasks)
    return functools.reduce(DataFrame.union, levels)


def with_content(files: DataFrame) -> DataFrame:
    """Read listed files (``path``, ``length``): adds ``content``. Choose the files first; the others are never opened."""
    spark = files.sparkSession
    spread = files.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return spread.withColumn("content", jvm.read_file(spark, "path", "length"))


def scan_binary_files(spark: SparkSession, root: str, glob: str = "*.jpg", recursive: bool = True) -> DataFrame:
    """One row per file under ``root`` whose name matches ``glob``: path, modificationTime, length, content. See :func:`list_files`."""
    return with_content(list_files(spark, root, glob, recursive))


def write_files(files: DataFrame) -> int:
    """Write each row's ``content`` (bytes) to its ``path``, in tasks; returns the number of files.

    A file is written under a hidden name and then renamed, replacing an
    earlier one: a repeated task or run leaves the same files.
    """
    written = files.select(jvm.write_file(files.sparkSession, "path", "content").alias("length"))
    return written.agg(F.count("length")).first()[0]


def list_paths(files: DataFrame, glob: str | None = None) -> DataFrame:
    """Paths of a file listing, optionally only names matching ``glob``; never touches content."""
    out = files.select("path")
    if glob is not None:
        out = out.where(name_matches("path", glob))
    return out


def read_text_files(spark: SparkSession, root: str, glob: str, recursive: bool = True) -> DataFrame:
    """Whole text files as rows: path, modificationTime, length, content (UTF-8 string)."""
    files = scan_binary_files(spark, root, glob, recursive)
    return files.select("path", "modificationTime", "length", F.decode("content", "UTF-8").alias("content"))


def write_small_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file (a run report) from the driver, replacing any earlier one."""
    fs, hpath = _hadoop_fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, made: str) -> None:
    """Delete a scratch folder that the calling job made itself in this run."""
    fs, hpath = _hadoop_fs(spark, made)
    fs.delete(hpath, True)


def glob_names(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Names of the entries of one folder matching ``glob`` (a short, bounded listing)."""
    fs, hpath = _hadoop_fs(spark, folder.rstrip("/") + "/" + glob)
    found = fs.globStatus(hpath)
    return [] if found is None else [st.getPath().getName() for st in found]
