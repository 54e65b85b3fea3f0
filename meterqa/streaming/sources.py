"""Streaming readers of the feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching ``file_glob``).

    Files are picked up in modification-time order; ``max_files_per_trigger``
    bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any file system that Spark reaches, is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType, **kw) -> DataFrame:
    """Stream table ``name`` of a tables folder, whether it is one file or a folder of files."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    if is_folder(spark, path):
        return read_feed_stream(spark, path, schema, **kw)
    return read_feed_stream(spark, tables_dir, schema, file_glob=f"{name}.parquet", **kw)
