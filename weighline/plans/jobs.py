"""The scheduled jobs: compute a report and publish it to its dashboard table.

Plain ``append`` jobs reproduce the dashboards' insert-only tables (a rerun
adds its rows again). The ``publish_*_by_day`` and ``tare_board_*`` jobs are
the rerun-safe forms: a day's rows are replaced, and a tare reading is added
to the board only once.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from weighline.functions.text import joined_line, timestamp_text, ymd
from weighline.functions.time import date_lit, instant, report_day
from weighline.plans import history as h
from weighline.plans import reports as r
from weighline.schemas import MISSING_CODE_DAILY, MODE_SHARE, SCALE_AGREEMENT, TARE_BOARD, conform
from weighline.session import ensure_checkpoint_dir, fresh_dir
from weighline.sources.jdbc import read_jdbc_table
from weighline.sources.sinks import JdbcTable, append, read_folder, replace_day, replace_day_jdbc, replace_days
from weighline.sources.slots import finish_replacement, replace_in_place
from weighline.sources.tables import read_parquet

log = logging.getLogger(__name__)


def agreement_table_rows(weighings: DataFrame, as_of) -> DataFrame:
    """The agreement report in the agreement dashboard table's column shape."""
    return r.scale_agreement(weighings, as_of).select(
        F.col("report_date").alias("date"),
        F.col("pair_count").alias("ok"),
        F.col("element_count").alias("all_rec"),
        F.col("pair_pct").alias("percent"),
        F.col("avg_diff").alias("diff"),
    )


def mode_table_rows(weighings: DataFrame, as_of) -> DataFrame:
    """The mode-share report in the mode dashboard table's column shape."""
    return r.mode_share(weighings, as_of).select(
        F.col("report_date").alias("date"),
        F.col("reading_count").alias("total_day"),
        F.col("share_pct").alias("percent"),
        "mode",
        F.col("scale_id").alias("scale"),
    )


def append_report(rows: DataFrame, table, name: str) -> DataFrame:
    """Compute a report once, append it to its table, log its row and NULL counts and return the rows appended.

    The counts come from the write itself (Spark's ``Observation``).
    """
    spark = rows.sparkSession
    written, staged = Observation(name), fresh_dir(spark, name)
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in rows.columns]
    rows.observe(written, F.count("*").alias("rows"), *nulls).write.parquet(staged)
    counts = written.get
    log.info("%s: %s rows appended; NULLs: %s", name, counts["rows"], {c: counts[c] for c in rows.columns if counts[c]} or "none")
    stored = spark.read.schema(rows.schema).parquet(staged)
    append(stored, table)
    return stored


def cbs_motion_publish(weighings: DataFrame, as_of, mode_table) -> DataFrame:
    """Append yesterday's mode shares to the mode table; returns the rows appended."""
    return append_report(mode_table_rows(weighings, as_of), mode_table, "mode_share")


def cbs_diff_job(weighings: DataFrame, as_of, agreement_table, mode_table) -> DataFrame:
    """The daily check-scale job: append the agreement row, then the mode rows.

    The mode rows are written even when no element qualified, so an empty
    agreement day does not lose its mode report. Returns the agreement rows
    appended.
    """
    rows = append_report(agreement_table_rows(weighings, as_of), agreement_table, "scale_agreement")
    cbs_motion_publish(weighings, as_of, mode_table)
    return rows


def read_board(spark: SparkSession, board) -> DataFrame:
    """The tare board from a Parquet folder or a :class:`JdbcTable`."""
    if isinstance(board, JdbcTable):
        return read_jdbc_table(spark, board.url, board.table, TARE_BOARD, board.properties)
    return read_parquet(spark, board, "tare_board")


def tarra_job(weighings: DataFrame, as_of, board) -> DataFrame:
    """The half-hourly tare job: append the current sample to the board as it is.

    ``board`` is a Parquet folder or a :class:`JdbcTable`. Returns the board
    after the run.
    """
    spark = weighings.sparkSession
    append(r.tare_sample(weighings, as_of), board)
    return read_board(spark, board)


def tare_table_rows(weighings: DataFrame, as_of) -> DataFrame:
    """The tare sample in the column shape of the original tare dashboard table, with the time as text."""
    return r.tare_sample(weighings, as_of).select(
        F.col("weighing_id").alias("ID"),
        F.col("scale_id").alias("Scales"),
        F.col("tare").alias("Tarra"),
        timestamp_text(F.col("created_at")).alias("dtCreated"),
    )


def tare_table_publish(weighings: DataFrame, as_of, tare_table) -> DataFrame:
    """Append the current tare sample to a table of that shape; returns the rows appended."""
    return append_report(tare_table_rows(weighings, as_of), tare_table, "tare_sample")


def matrix_code_job(live_matrix_counts: DataFrame, carcass_exports: DataFrame, as_of) -> DataFrame:
    """The missing-code report with its printed line; nothing is stored."""
    row = r.missing_code_report(live_matrix_counts, carcass_exports, as_of)
    return row.withColumn(
        "report_line",
        joined_line(
            [*[F.col(c) for c in ("live_missing", "hist_total", "hist_missing", "hist_missing_pct")], ymd(F.col("report_date"))]
        ),
    )


def _publish_runs(spark: SparkSession, runs: Iterable, target, build, schema) -> DataFrame:
    """Run ``build`` for each instant in turn, each replacing its day in a Parquet folder or database table."""
    for as_of in runs:
        if isinstance(target, JdbcTable):
            replace_day_jdbc(build(as_of), target, report_day(as_of))
        else:
            replace_day(build(as_of), target, report_day(as_of))
    if isinstance(target, JdbcTable):
        return conform(read_jdbc_table(spark, target.url, target.table, properties=target.properties), schema)
    return read_folder(spark, target, schema).select(schema.fieldNames())


def publish_scale_agreement_by_day(weighings: DataFrame, runs: Iterable, target) -> DataFrame:
    """Run the agreement report for each instant in turn, each replacing its day's row.

    ``target`` is a Parquet folder partitioned by ``report_date`` or a
    :class:`JdbcTable`.
    """
    return _publish_runs(
        weighings.sparkSession, runs, target, lambda a: r.scale_agreement(weighings, a), SCALE_AGREEMENT
    )


def publish_mode_share_by_day(weighings: DataFrame, runs: Iterable, target) -> DataFrame:
    """Run the mode-share report for each instant in turn, each replacing its day's rows."""
    return _publish_runs(weighings.sparkSession, runs, target, lambda a: r.mode_share(weighings, a), MODE_SHARE)


def publish_missing_code_history_by_day(carcass_exports: DataFrame, runs: Iterable, target) -> DataFrame:
    """Run the missing-code history for each instant in turn, each replacing its day's row."""
    def build(as_of):
        return r.missing_code_history(carcass_exports, as_of).withColumn("report_date", date_lit(report_day(as_of)))

    return _publish_runs(carcass_exports.sparkSession, runs, target, build, MISSING_CODE_DAILY)


def tare_board_merge(weighings: DataFrame, as_of, board) -> DataFrame:
    """Add the current sample's readings that are not on the board yet; returns the board.

    The sample has at most ``n`` rows, so its ids are fetched and looked up on
    the board with a filter that reaches the board's Parquet scan or, for a
    :class:`JdbcTable`, the database's query.
    """
    spark = weighings.sparkSession
    sample = r.tare_sample(weighings, as_of).collect()
    ids = [x["weighing_id"] for x in sample]
    current = read_board(spark, board)
    on_board = {x[0] for x in current.where(F.col("weighing_id").isin(ids)).select("weighing_id").distinct().collect()}
    new = [tuple(x) for x in sample if x["weighing_id"] not in on_board]
    if new:
        append(spark.createDataFrame(new, TARE_BOARD), board)
    return read_board(spark, board)


def tare_board_backfill(weighings: DataFrame, first, last, board_path: str, n: int = r.TARE_SAMPLE_SIZE) -> DataFrame:
    """Add the samples of every half hour in ``[first, last)`` whose readings are not on the board.

    The new rows are checkpointed before the append, so the write never reads
    the board it is adding to; a rerun finds them on the board and adds nothing.
    """
    spark = weighings.sparkSession
    ensure_checkpoint_dir(spark)
    board = read_parquet(spark, board_path, "tare_board")
    samples = h.tare_sample_windows(weighings, n=n, first=instant(first), last=instant(last))
    new = (
        samples.select(TARE_BOARD.fieldNames())
        .join(board.select("weighing_id").distinct(), "weighing_id", "left_anti")
        .select(TARE_BOARD.fieldNames())
        .checkpoint()
    )
    append(new, board_path)
    return read_parquet(spark, board_path, "tare_board")


def _overwrite(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)


def replace_board(rows: DataFrame, board_path: str) -> None:
    """Make ``rows`` the whole board; they are safe in a folder beside it before the board is touched."""
    replace_in_place(rows, board_path, _overwrite, f"{board_path.rstrip('/')}_replacing")


def whole_board(spark: SparkSession, board_path: str) -> DataFrame:
    """The board, after completing a replacement that was stopped."""
    finish_replacement(spark, board_path, TARE_BOARD, _overwrite, f"{board_path.rstrip('/')}_replacing")
    return read_parquet(spark, board_path, "tare_board")


def tare_board_dedupe(board_path: str, spark: SparkSession) -> DataFrame:
    """Rewrite the board with each distinct row once (NULLs equal to each other); a rerun completes a stopped one."""
    replace_board(whole_board(spark, board_path).distinct(), board_path)
    return read_parquet(spark, board_path, "tare_board")


def snapshot_live_matrix_counts(live_matrix_counts: DataFrame, as_of, path: str) -> DataFrame:
    """Store the live per-code counts stamped with the run instant; a rerun replaces its snapshot."""
    spark = live_matrix_counts.sparkSession
    at = instant(as_of)
    key = at.strftime("%Y%m%dT%H%M%S%f")
    rows = live_matrix_counts.select(
        "matrix_code", "carcass_count", F.lit(at.isoformat(" ")).cast("timestamp_ntz").alias("snapshot_at")
    )
    rows.write.mode("overwrite").parquet(f"{path}/snapshot_id={key}")
    return spark.read.parquet(f"{path}/snapshot_id={key}").select("matrix_code", "carcass_count", "snapshot_at")


def publish_element_count_sketches(weighings: DataFrame, path: str) -> DataFrame:
    """Store each date's distinct-element sketch, replacing the dates present in ``weighings``.

    Dashboards then count distinct carcasses over any range of days from the
    stored sketches (``reports.weekly_element_counts_approx`` or an
    ``hll_union_agg`` of their own) without reading the readings again.
    Returns the stored sketches.
    """
    replace_days(r.element_count_sketches(weighings), path)
    return weighings.sparkSession.read.parquet(path)
