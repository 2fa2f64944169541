"""The dashboard's daily tables rebuilt over the whole history and switched in one step."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighline.plans import history as h
from weighline.plans import reports as r
from weighline.schemas import MISSING_CODE_DAILY, MODE_SHARE, SCALE_AGREEMENT
from weighline.sources.slots import current, publish

DASHBOARD = {"agreement": SCALE_AGREEMENT, "mode": MODE_SHARE, "missing_code": MISSING_CODE_DAILY}


def dashboard_rebuild(weighings: DataFrame, carcass_exports: DataFrame, path: str) -> DataFrame:
    """Write all daily tables anew, make them current together and return the log of what was written.

    Readers keep the old tables until all new ones are complete; a run that is stopped
    leaves them in place. The log counts the rows and the NULLs of each table and date as stored.
    """
    dated = r.on_scales(weighings.where(F.col("created_at").isNotNull()), r.REPORTED_SCALES)
    exported = carcass_exports.where(F.col("created_at").isNotNull()).withColumn("report_date", F.to_date("created_at"))
    tables = {
        "agreement": h.all_days_agreement(weighings),
        "mode": h.mode_share_rows(dated.withColumn("report_date", F.to_date("created_at"))),
        "missing_code": r.missing_code_figures(exported, ["report_date"]),
    }

    def write(folder: str) -> None:
        for name, schema in DASHBOARD.items():
            tables[name].select(schema.fieldNames()).write.mode("overwrite").parquet(f"{folder}/{name}")

    spark = weighings.sparkSession
    publish(spark, path, write)
    return reduce(DataFrame.union, [written(read_dashboard(spark, path, name), name) for name in DASHBOARD])


def written(table: DataFrame, name: str) -> DataFrame:
    """Rows and NULLs per date of a stored table."""
    nulls = sum((F.col(c).isNull().cast("bigint") for c in table.columns), start=F.lit(0))
    return table.groupBy(F.lit(name).alias("table_name"), "report_date").agg(
        F.count("*").alias("rows_written"), F.sum(nulls).cast("bigint").alias("null_values")
    )


def read_dashboard(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One of the current daily tables: agreement, mode or missing_code."""
    version = current(spark, path)
    return spark.read.schema(DASHBOARD[name]).parquet(f"{version.folder}/{name}") if version else spark.createDataFrame([], DASHBOARD[name])
