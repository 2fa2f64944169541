"""Reading the weighing-line tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from weighline.functions.time import DATE_PARTITION
from weighline.schemas import TABLES, conform


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the four weighing-line tables from a folder of Parquet files.

    The declared schema is applied with casts that are no-ops for a matching
    file, so Spark still prunes columns and pushes filters into the scan. A table
    landed by date keeps its partition column ``created_date``, by which the
    reports skip the dates they do not need.
    """
    stored = spark.read.parquet(table_path(folder, name))
    schema = TABLES[name]
    if DATE_PARTITION in stored.columns:
        schema = StructType([*schema.fields, StructField(DATE_PARTITION, DateType())])
    return conform(stored, schema)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of ``name``'s schema at an explicit path (file or folder)."""
    return conform(spark.read.parquet(path), TABLES[name])


def weighings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weighings")


def carcass_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "carcass_exports")


def live_matrix_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "live_matrix_counts")


def tare_board(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tare_board")
