"""The scheduled jobs against their databases: history and live sources, dashboard sinks.

The plant keeps the weighing and export history in one database and the
live per-code view in another; the dashboards are tables in a third. These
functions read the sources over JDBC (the history split into parallel range
reads on its id or time column) and hand the DataFrames to the same report
and job code as the Parquet runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from weighline.plans import jobs
from weighline.schemas import CARCASS_EXPORTS, LIVE_MATRIX_COUNTS, WEIGHINGS
from weighline.sources import landing
from weighline.sources.jdbc import read_jdbc_table
from weighline.sources.sinks import JdbcTable


@dataclass(frozen=True)
class Source:
    """A table or view in a database, optionally read as parallel range queries."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: object = None
    upper_bound: object = None
    num_partitions: int | None = None

    def read(self, spark: SparkSession, schema) -> DataFrame:
        return read_jdbc_table(
            spark,
            self.url,
            self.table,
            schema,
            self.properties,
            self.partition_column,
            self.lower_bound,
            self.upper_bound,
            self.num_partitions,
        )


def cbs_diff_job(spark: SparkSession, history: Source, as_of, agreement: JdbcTable, modes: JdbcTable) -> DataFrame:
    """The daily check-scale job from the history database to the dashboard tables."""
    return jobs.cbs_diff_job(history.read(spark, WEIGHINGS), as_of, agreement, modes)


def tarra_job(spark: SparkSession, history: Source, as_of, board: JdbcTable) -> DataFrame:
    """The half-hourly tare job from the history database to the tare board; returns the board."""
    return jobs.tarra_job(history.read(spark, WEIGHINGS), as_of, board)


def matrix_code_job(spark: SparkSession, live: Source, history: Source, as_of) -> DataFrame:
    """The missing-code report line from the live database and the history database."""
    return jobs.matrix_code_job(live.read(spark, LIVE_MATRIX_COUNTS), history.read(spark, CARCASS_EXPORTS), as_of)


def land_weighings(spark: SparkSession, history: Source, path: str) -> DataFrame:
    """Land the weighing history from its database into a date-partitioned table (replacing it)."""
    return landing.land_weighings(history.read(spark, WEIGHINGS), path)


def weighings_incremental_load(spark: SparkSession, history: Source, path: str) -> DataFrame:
    """Land the readings not landed yet, by id."""
    return landing.weighings_incremental_load(history.read(spark, WEIGHINGS), path)


def land_carcass_exports(spark: SparkSession, history: Source, path: str) -> DataFrame:
    """Land the export history from its database into a date-partitioned table (replacing it)."""
    return landing.land_carcass_exports(history.read(spark, CARCASS_EXPORTS), path)


def carcass_exports_incremental_load(spark: SparkSession, history: Source, path: str) -> DataFrame:
    """Land the export records that the table lacks."""
    return landing.carcass_exports_incremental_load(history.read(spark, CARCASS_EXPORTS), path)


def snapshot_live_matrix_counts(spark: SparkSession, live: Source, as_of, path: str) -> DataFrame:
    """Copy the live per-code view into the snapshot table, stamped with the run instant."""
    return jobs.snapshot_live_matrix_counts(live.read(spark, LIVE_MATRIX_COUNTS), as_of, path)
