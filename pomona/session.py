"""Session helpers: a sensible local session and the shared scratch folder.

Jobs that cut lineage or stage intermediate tables write under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage. A
folder is created only when the setting is missing (local runs and tests).
"""

from __future__ import annotations

import contextlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "pomona", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for small inputs: UTC, AQE on, no web UI."""
    parts = shuffle_partitions or cores
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .config("spark.executorEnv.MKL_NUM_THREADS", "1")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder.

    If none is set, a local session gets a temporary one. Executors on other
    machines could not see such a folder, so elsewhere that is an error.
    """
    current = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="pomona-ckpt-")
    spark.conf.set(_CHECKPOINT_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def shuffle_files_freed(spark: SparkSession):
    """Delete the shuffle files behind each result as soon as it is there.

    Otherwise they stay on the executors' disks until the driver happens to collect garbage.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def local_os_path(path: str) -> str:
    """The operating-system path of a ``file:`` URI or plain path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_package(spark: SparkSession, archive: str) -> str:
    """Zip the ``pomona`` package to ``archive`` (a driver path) and add it to every executor.

    Equivalent to ``spark-submit --py-files``: Python workers on the executors
    can then import the package that the Arrow batch functions live in.
    """
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    with zipfile.ZipFile(local_os_path(archive), "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg):
            for name in names:
                if name.endswith((".py", ".java")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(local_os_path(archive))
    return archive
