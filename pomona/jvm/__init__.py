"""SQL functions that run in the JVM: folder listings, reading and writing files, and image decoding.

They are a page of Java, which the compiler inside Spark builds when a session
first needs them. The resulting jar goes to all executors, so nothing has to be
installed there, and no row passes through Python.
"""

from __future__ import annotations

import importlib.resources
import tempfile
import zipfile

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX = "pomona_"
_LISTING = "array<struct<path: string, is_folder: boolean, modificationTime: timestamp, length: bigint>>"
_IMAGE = "struct<height: int, width: int, n_channels: int, data: binary>"


def _compiled(spark: SparkSession):
    """A class loader that knows the functions; executors get them as a jar. Done once per application."""
    context = spark.sparkContext
    if not hasattr(context, "_pomona_functions"):
        compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.setParentClassLoader(context._jvm.org.apache.spark.util.Utils.getContextOrSparkClassLoader())
        compiler.cook(importlib.resources.files(__name__).joinpath("FileFunctions.java").read_text("utf-8"))
        classes = compiler.getBytecodes()
        with tempfile.NamedTemporaryFile(prefix="pomona-functions-", suffix=".jar", delete=False) as f, zipfile.ZipFile(f, "w") as jar:
            for name in classes.keySet():
                jar.writestr(name.replace(".", "/") + ".class", bytes(classes.get(name)))
        context._jsc.addJar(f.name)
        context._pomona_functions = compiler.getClassLoader()
    return context._pomona_functions


def _call(spark: SparkSession, name: str, *columns: Column | str) -> Column:
    if not spark.catalog.functionExists(PREFIX + name):
        types = (spark._jsparkSession.parseDataType(T._parse_datatype_string(t).json()) for t in (_LISTING, _IMAGE))
        _compiled(spark).loadClass("pomona.FileFunctions").getConstructor(None).newInstance(None).register(spark._jsparkSession, PREFIX, *types)
    return F.call_function(PREFIX + name, *columns)


def list_folder(spark: SparkSession, folder: Column | str) -> Column:
    """Entries of a folder as an array of (path, is_folder, modificationTime, length); none if it does not exist."""
    return _call(spark, "list_folder", folder)


def read_file(spark: SparkSession, path: Column | str, length: Column | str) -> Column:
    """The bytes of a file of known length."""
    return _call(spark, "read_file", path, length)


def write_file(spark: SparkSession, path: Column | str, content: Column | str) -> Column:
    """Write bytes to a file, whole or not at all; gives their number."""
    return _call(spark, "write_file", path, content)


def decode_image(spark: SparkSession, content: Column | str) -> Column:
    """An encoded image as (height, width, n_channels, data), null if it is not a whole one."""
    return _call(spark, "decode_image", content)
