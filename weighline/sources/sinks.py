"""Writing report rows: plain appends, and tables kept at one set of rows per day."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weighline.functions.time import date_lit
from weighline.session import fresh_dir
from weighline.sources.jdbc import append_jdbc
from weighline.sources.paths import exists


@dataclass(frozen=True)
class JdbcTable:
    """A dashboard table in a database."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)


def append(df: DataFrame, target) -> None:
    """Append rows to a Parquet folder or a :class:`JdbcTable`. A rerun appends again."""
    if isinstance(target, JdbcTable):
        append_jdbc(df, target.url, target.table, target.properties)
    else:
        df.write.mode("append").parquet(target)


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table folder; an empty table when nothing was written yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_day(df: DataFrame, path: str, day, partition: str = "report_date") -> None:
    """Make ``day``'s partition of the table hold exactly ``df``'s rows; other days are untouched.

    The partition folder is overwritten even when ``df`` is empty, so a rerun
    that finds nothing leaves no row from an earlier run of that day.
    """
    df.drop(partition).write.mode("overwrite").parquet(f"{path}/{partition}={day.isoformat()}")


def replace_days(df: DataFrame, path: str, partition: str = "report_date") -> None:
    """Overwrite only the day partitions present in ``df`` (dynamic partition overwrite).

    The write is one job: stopped before its commit it leaves the table as it
    was, and a restart writes every day again.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def replace_range(df: DataFrame, path: str, first_day, last_day, partition: str = "report_date") -> DataFrame:
    """Make the days from ``first_day`` to ``last_day`` hold exactly ``df``'s rows; returns the rows of these days.

    The report is computed once, into a folder of its own. Days that have rows in
    the table but none in ``df`` are emptied, the others overwritten; a run that is
    stopped in between is completed by running it again. Only the emptied dates
    reach the driver.
    """
    spark = df.sparkSession
    staged = fresh_dir(spark, "range")
    df.write.parquet(staged)
    rows = spark.read.schema(df.schema).parquet(staged)
    in_range = F.col(partition).between(date_lit(first_day), date_lit(last_day))
    before = read_folder(spark, path, df.schema).where(in_range).select(partition).distinct()
    for day in before.join(rows, partition, "left_anti").collect():
        replace_day(rows.limit(0), path, day[0], partition)
    replace_days(rows.repartition(partition), path, partition)  # one file a day
    return read_folder(spark, path, df.schema).where(in_range).select(df.columns)


def _connection(spark: SparkSession, target: JdbcTable):
    jvm = spark.sparkContext._jvm
    driver = target.properties.get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    props = jvm.java.util.Properties()
    for key, value in target.properties.items():
        if key != "driver":
            props.setProperty(key, str(value))
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def _table_exists(connection, table: str) -> bool:
    meta = connection.getMetaData()
    for name in {table, table.upper(), table.lower()}:
        found = meta.getTables(None, None, name, None)
        try:
            if found.next():
                return True
        finally:
            found.close()
    return False


def replace_day_jdbc(df: DataFrame, target: JdbcTable, day, column: str = "report_date") -> None:
    """Make a database table hold exactly ``df``'s rows for ``day``.

    The day's old rows are deleted with one statement on a connection of the
    Spark driver (the column quoted as Spark's JDBC dialect for the database
    quotes it when it creates the table), then the new rows are appended by
    the executors. The two
    steps are not one transaction: a run stopped in between leaves the day
    empty or partial, and rerunning the day repairs it.
    """
    spark = df.sparkSession
    connection = _connection(spark, target)
    try:
        if _table_exists(connection, target.table):
            dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(target.url)
            quoted = dialect.quoteIdentifier(column)
            statement = connection.prepareStatement(f"DELETE FROM {target.table} WHERE {quoted} = ?")
            try:
                statement.setDate(1, spark.sparkContext._jvm.java.sql.Date.valueOf(day.isoformat()))
                statement.executeUpdate()
            finally:
                statement.close()
    finally:
        connection.close()
    append_jdbc(df, target.url, target.table, target.properties)
