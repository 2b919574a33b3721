"""Jobs over uploaded photos, whose bytes are in a table column rather than in files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.catalog import table
from pomona.operators import images as img
from pomona.operators import reduction as red
from pomona.operators.inference import Preparation, broadcast_model, featurize_images
from pomona.operators.networks import ConvNetwork
from pomona.session import scratch_path
from pomona.sources.files import path_exists, qualify, scan_binary_files, write_files

NETWORK_INPUT = Preparation(224, 224, "BGR", (103.939, 116.779, 123.68))
"""Input size, channel order and channel means of the networks in ``network_layers``."""


def decode_images_from_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pixels of every upload that is a whole image."""
    return img.decode_images(img.decode_column(table(spark, tables_dir, "photo_uploads").select("upload_id", "content")))


def featurize_column(rows: DataFrame, key: str, network: ConvNetwork, out: str, prep: Preparation = NETWORK_INPUT) -> None:
    """Write the feature vectors of encoded images in ``content`` to ``<out>/features``, and unusable rows with a reason to ``<out>/quarantine``.

    Reasons: ``missing`` (null), ``empty``, ``not_image`` and ``truncated``. The
    images are decoded and go through the network once.
    """
    images = img.decode_column(rows.select(key, img.reason_if_bad().alias("reason"), "content"))
    shape = network.output_shape(prep.height, prep.width)
    handle = broadcast_model(rows.sparkSession, network)
    result = red.persisted(featurize_images(images, handle, prep, shape[0] * shape[1] * shape[2], extra=["reason"], keep_invalid=True, key=key))
    result.where("features is not null").select(key, "features").write.mode("overwrite").parquet(f"{out}/features")
    result.where("features is null").select(key, "reason").write.mode("overwrite").parquet(f"{out}/quarantine")
    result.unpersist()


def featurize_uploads(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Feature vectors of all usable uploads, from the network in ``network_layers``."""
    out = out or scratch_path(spark, "upload-features")
    network = ConvNetwork.from_table(table(spark, tables_dir, "network_layers"))
    featurize_column(table(spark, tables_dir, "photo_uploads"), "upload_id", network, out)
    return spark.read.parquet(f"{out}/features")


def export_uploads(uploads: DataFrame, root: str) -> DataFrame:
    """Write every upload that is a whole image to ``<root>/data_uploads/<upload_id>.jpg``, byte for byte, and list these files.

    All get the ending .jpg, as the jobs that read folders tell the format from
    the bytes. A repeated run leaves the same files. Returns upload_id, path,
    length and content, read back from the folder.
    """
    spark = uploads.sparkSession
    folder = f"{qualify(spark, root)}/data_uploads"
    images = img.decode_column(uploads.select("upload_id", F.col("content").alias("bytes"), "content"))
    path = F.concat(F.lit(folder + "/"), F.col("upload_id").cast("string"), F.lit(".jpg"))
    if not write_files(images.where("valid").select(path.alias("path"), F.col("bytes").alias("content"))) and not path_exists(spark, folder):
        return spark.createDataFrame([], "upload_id long, path string, length long, content binary")
    number = F.regexp_extract("path", r"([0-9-]+)\.jpg$", 1).cast("long")
    return scan_binary_files(spark, folder).select(number.alias("upload_id"), "path", "length", "content")
