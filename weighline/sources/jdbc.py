"""JDBC sources and sinks: the plant's history and live databases, and dashboard tables.

Reads are split into parallel range queries on a numeric or time column when
bounds are given, so a large history table is not pulled through one
connection. Times are read as ``TIMESTAMP_NTZ`` so no session zone shifts
plant-local time stamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weighline.schemas import conform


def _reader(spark: SparkSession, url: str, properties: dict | None):
    reader = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", "true")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A table or view by qualified name, optionally read as ``num_partitions`` range queries."""
    reader = _reader(spark, url, properties).option("dbtable", table).option("fetchsize", fetch_size)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions or 1)
        )
    df = reader.load()
    return conform(df, schema) if schema is not None else df


def read_jdbc_query(
    spark: SparkSession, url: str, query: str, schema: StructType | None = None, properties: dict | None = None
) -> DataFrame:
    """The rows of one ``SELECT`` run in the source database."""
    df = _reader(spark, url, properties).option("query", query).load()
    return conform(df, schema) if schema is not None else df


def append_jdbc(
    df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000
) -> None:
    """Append rows to a database table; each partition inserts in batches over its own connection."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
