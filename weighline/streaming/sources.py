"""Arriving rows of a table as a stream, read with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weighline.schemas import TABLES


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files of table ``name`` in ``folder`` as they arrive.

    ``file_glob`` narrows the files read when the folder holds other tables.
    """
    reader = spark.readStream.schema(TABLES[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
