"""The streaming jobs as functions of ``(spark, folder)``.

Each run streams the table's file(s) in ``folder`` into fresh output and
checkpoint folders below the shared folder, processes everything available
(``availableNow``), waits for the query to finish and returns its result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weighline.schemas import CARCASS_EXPORTS, WEIGHINGS
from weighline.session import fresh_dir
from weighline.sources.paths import is_dir
from weighline.sources.tables import read_parquet, table_path
from weighline.streaming import agreement, jobs
from weighline.streaming.sources import table_stream
from weighline.streaming.unexported import read_unexported
from weighline.streaming.unexported import unexported_carcasses_stream as keep_unexported


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table's files: a folder ``<name>.parquet`` of parts, or one file of that name among others."""
    path = table_path(folder, name)
    if is_dir(spark, path):
        return table_stream(spark, path, name)
    return table_stream(spark, folder, name, file_glob=f"{name}.parquet")



def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def weighings_stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "weighings_stream_landing")
    jobs.land_stream(_stream(spark, folder, "weighings"), out, ck).awaitTermination()
    return jobs.read_landed_stream(spark, out, WEIGHINGS)


def carcass_exports_stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "carcass_exports_stream_landing")
    jobs.land_stream(_stream(spark, folder, "carcass_exports"), out, ck).awaitTermination()
    return jobs.read_landed_stream(spark, out, CARCASS_EXPORTS)


def mode_share_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "mode_share_stream")
    jobs.mode_share_stream(_stream(spark, folder, "weighings"), out, ck).awaitTermination()
    return jobs.read_mode_share(spark, out)


def missing_code_history_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "missing_code_history_stream")
    jobs.missing_code_history_stream(_stream(spark, folder, "carcass_exports"), out, ck).awaitTermination()
    return jobs.read_missing_code_history(spark, out)


def tare_sample_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "tare_sample_stream")
    jobs.tare_sample_stream(_stream(spark, folder, "weighings"), out, ck).awaitTermination()
    return jobs.read_tare_samples(spark, out)


def scale_agreement_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "scale_agreement_stream")
    agreement.scale_agreement_stream(_stream(spark, folder, "weighings"), out, ck).awaitTermination()
    return agreement.read_agreement(spark, out)


def tare_board_stream_merge(spark: SparkSession, folder: str, board_path: str) -> DataFrame:
    """Adds the samples to the board at ``board_path`` and returns it."""
    out, ck = _folders(spark, "tare_board_stream_merge")
    jobs.tare_board_stream_merge(_stream(spark, folder, "weighings"), board_path, out, ck).awaitTermination()
    return read_parquet(spark, board_path, "tare_board")


def unexported_carcasses_stream(spark: SparkSession, folder: str) -> DataFrame:
    out, ck = _folders(spark, "unexported_carcasses_stream")
    keep_unexported(_stream(spark, folder, "weighings"), _stream(spark, folder, "carcass_exports"), out, ck).awaitTermination()
    return read_unexported(spark, out)
