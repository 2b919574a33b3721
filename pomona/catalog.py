"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table.

Tables used by the jobs:

- ``image_files``: bucket listing in the binary-file schema (path, modificationTime, length, content).
- ``image_features``: feature store, one row per extraction (path, model, extracted_at, features).
- ``report_files``: run report files as text (path, modificationTime, length, content).
- ``projection_files``: projection files as text, same schema as ``report_files``.
- ``feature_models``: catalogue of extractors (model, dim, input size, output shape, channel order and means).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def model_row(spark: SparkSession, tables_dir: str, model: str):
    """The catalogue row of one model (a fixed, tiny table)."""
    rows = table(spark, tables_dir, "feature_models").where(f"model = '{model}'").collect()
    if not rows:
        raise KeyError(f"model {model!r} is not in feature_models")
    return rows[0]


def model_dim(spark: SparkSession, tables_dir: str, model: str) -> int:
    return int(model_row(spark, tables_dir, model)["dim"])
