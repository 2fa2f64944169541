"""File-system checks on paths of any Hadoop file system (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _status(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = _status(spark, path)
    return fs.exists(jvm_path)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = _status(spark, path)
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def read_text(spark: SparkSession, path: str) -> str:
    fs, jvm_path = _status(spark, path)
    stream = fs.open(jvm_path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, replacing an earlier one."""
    fs, jvm_path = _status(spark, path)
    stream = fs.create(jvm_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
