"""Streaming landing, daily counts and tare samples.

Each function starts a query and returns its ``StreamingQuery``; the
checkpoint folder holds the source progress (and state), so a stopped query
restarted with the same folders resumes where it was without loss or double
counting. Result tables are read with the ``read_*`` helpers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StructField,
    StructType,
    TimestampNTZType,
)

from weighline.functions.numeric import truncated_percent
from weighline.operators.round_robin import round_robin
from weighline.operators.shares import share_of_partition
from weighline.plans import reports as r
from weighline.plans.history import WINDOW_COLUMNS
from weighline.plans.jobs import replace_board, whole_board
from weighline.schemas import MISSING_CODE_DAILY, MODE_SHARE, TARE_BOARD
from weighline.sources.paths import exists
from weighline.sources.sinks import read_folder
from weighline.sources.slots import finish_replacement, replace_in_place


def start(writer, checkpoint: str, once: bool, interval: str = "1 minute") -> StreamingQuery:
    """Start with ``availableNow`` (process what is there, then stop) or a batch every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def land_stream(
    stream: DataFrame, path: str, checkpoint: str, once: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Append arriving rows, plus ``created_date``, to a date-partitioned Parquet table.

    The file sink commits each batch in its metadata log, so a replayed batch
    is never landed twice; rows land in their own date however late they are.
    Every batch writes new files, so a longer ``interval`` gives fewer and
    larger files.
    """
    rows = stream.withColumn("created_date", F.to_date("created_at"))
    writer = rows.writeStream.format("parquet").option("path", path).partitionBy("created_date").outputMode("append")
    return start(writer, checkpoint, once, interval)


def read_landed_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_folder(spark, path, StructType([*schema.fields, StructField("created_date", DateType())]))


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def mode_share_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    scales: Sequence[int] = r.REPORTED_SCALES,
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep per-date mode shares current: streaming counts per (date, scale, mode), shares per batch.

    The state holds one count per group; each batch receives all of them and
    rewrites the small result table, which makes a replayed batch harmless.
    """
    counts = (
        stream.where(F.col("scale_id").isin(list(scales)) & F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("report_date"), "scale_id", "mode")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        _overwrite(_share_rows(batch.select("report_date", "scale_id", "mode", "n")), path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, once, interval)


def _share_rows(grouped: DataFrame) -> DataFrame:
    shares = share_of_partition(grouped.withColumnRenamed("n", "reading_count"), "reading_count", ["report_date", "scale_id"])
    return shares.select(MODE_SHARE.fieldNames())


def read_mode_share(spark: SparkSession, path: str) -> DataFrame:
    return read_folder(spark, path, MODE_SHARE)


def missing_code_history_stream(
    stream: DataFrame, path: str, checkpoint: str, once: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Keep per-date export totals and missing-code counts current from streaming counts."""
    counts = (
        stream.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("report_date"))
        .agg(
            F.count("element_id").alias("hist_total"),
            F.count(F.when(F.col("matrix_code").isNull(), F.col("element_id"))).alias("hist_missing"),
        )
    )

    def publish(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.withColumn("hist_missing_pct", truncated_percent(F.col("hist_missing"), F.col("hist_total")))
        _overwrite(rows.select(MISSING_CODE_DAILY.fieldNames()), path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return start(writer, checkpoint, once, interval)


def read_missing_code_history(spark: SparkSession, path: str) -> DataFrame:
    return read_folder(spark, path, MISSING_CODE_DAILY)


def tare_candidates_of(rows: DataFrame, scales, mode, n, minutes) -> DataFrame:
    """A batch's readings that can still be in their window's sample: the n lowest ids per (window, scale)."""
    eligible = r.tare_candidates(rows.where(F.col("created_at").isNotNull()), scales, mode).withColumn(
        "window_start", F.window("created_at", f"{minutes} minutes").start
    )
    rank = F.row_number().over(Window.partitionBy("window_start", "scale_id").orderBy("weighing_id"))
    return eligible.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def tare_samples_from(candidates: DataFrame, n: int) -> DataFrame:
    """The window samples dealt from a set of candidate readings."""
    return round_robin(candidates, ["window_start"], "scale_id", "weighing_id", n).select(WINDOW_COLUMNS)


SAMPLE_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("position", IntegerType()),
        *TARE_BOARD.fields,
        StructField("window_date", DateType()),
    ]
)


def _replace_dates(df: DataFrame, path: str) -> None:
    (
        df.repartition("window_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_date")
        .parquet(path)
    )


def tare_sample_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    scales: Sequence[int] = r.REPORTED_SCALES,
    mode: int = r.AUTOMATIC_MODE,
    n: int = r.TARE_SAMPLE_SIZE,
    minutes: int = r.TARE_MINUTES,
    on_samples=None,
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep every window's tare sample current, late readings included.

    A reading's place in its window only worsens as readings arrive (a new
    lower id moves it down), so a reading once out of the sample never comes
    back: the current samples are all the state a window needs. Each batch
    keeps its candidates (the ``n`` lowest ids per window and scale), deals
    them together with the current samples of the window dates it touches,
    and rewrites only those date partitions. A reading is kept once by its
    id, so merging the same batch twice gives the same samples and a
    replayed batch is harmless. The per-batch work is the batch plus the
    samples of its dates, however long the history. The merged samples are
    stored apart before their dates are replaced, and a replacement that was
    stopped is completed at the next start, so no sample is lost.
    ``on_samples(samples)`` receives the rewritten dates' samples.
    """
    samples_path, pending = f"{path}/samples", f"{path}/replacing"
    finish_replacement(stream.sparkSession, samples_path, SAMPLE_SCHEMA, _replace_dates, pending)

    def publish(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        candidates = tare_candidates_of(batch, scales, mode, n, minutes).select(WINDOW_COLUMNS[:1] + WINDOW_COLUMNS[2:])
        # The batch's distinct dates: as many as the days it spans, not its rows.
        dates = [x[0] for x in candidates.select(F.to_date("window_start")).distinct().collect()]
        if not dates:
            return
        current = (
            read_folder(spark, samples_path, SAMPLE_SCHEMA)
            .where(F.col("window_date").isin(dates))
            .select(candidates.columns)
        )
        merged = tare_samples_from(current.unionByName(candidates).dropDuplicates(["weighing_id"]), n)
        merged = merged.withColumn("window_date", F.to_date("window_start")).select(SAMPLE_SCHEMA.fieldNames())
        replace_in_place(merged, samples_path, _replace_dates, pending)
        if on_samples is not None:
            on_samples(read_folder(spark, samples_path, SAMPLE_SCHEMA).where(F.col("window_date").isin(dates)))

    return start(stream.writeStream.foreachBatch(publish), checkpoint, once, interval)


def read_tare_samples(spark: SparkSession, path: str) -> DataFrame:
    return read_folder(spark, f"{path}/samples", SAMPLE_SCHEMA).select(WINDOW_COLUMNS)


def tare_board_stream_merge(
    stream: DataFrame,
    board_path: str,
    path: str,
    checkpoint: str,
    once: bool = True,
    interval: str = "1 minute",
    **sample_options,
) -> StreamingQuery:
    """Add the samples' readings to the board at ``board_path`` as they arrive, each once.

    The ids on the board are saved at the first start; their rows are never touched.
    A record of the readings that this job added tells which ones a late reading has
    pushed out of their window, so that they are taken off again. After a stop the batch
    is replayed: it takes off what it may have added and adds it again, so nothing
    is there twice. The board is rewritten with each batch, and is small beside the readings.
    """
    spark = stream.sparkSession
    before, added_path = f"{path}/board_ids", f"{path}/added"
    if not exists(spark, f"{before}/_SUCCESS"):
        ids = whole_board(spark, board_path).select("weighing_id").where(F.col("weighing_id").isNotNull())
        ids.distinct().write.mode("overwrite").parquet(before)

    def merge(samples: DataFrame) -> None:
        spark = samples.sparkSession
        new = samples.join(spark.read.parquet(before), "weighing_id", "left_anti").select(ADDED.fieldNames())
        earlier = read_folder(spark, added_path, ADDED).join(samples.select("window_date").distinct(), "window_date", "left_semi")
        taken_off = earlier.select("weighing_id").union(new.select("weighing_id")).distinct()
        kept = whole_board(spark, board_path).join(taken_off, "weighing_id", "left_anti")
        replace_board(kept.select(TARE_BOARD.fieldNames()).union(new.select(TARE_BOARD.fieldNames())), board_path)
        # The flag row keeps a date's folder when all of its readings were on the board before.
        dates = samples.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TARE_BOARD], "window_date").distinct()
        _replace_dates(new.union(dates), added_path)

    return tare_sample_stream(
        stream, f"{path}/tare", checkpoint, on_samples=merge, once=once, interval=interval, **sample_options
    )


ADDED = StructType([*TARE_BOARD.fields, StructField("window_date", DateType())])
