"""Carcasses that were weighed on a check scale but not exported, kept as both histories arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weighline.plans import reports as r
from weighline.schemas import WEIGHINGS
from weighline.sources.slots import current, publish
from weighline.streaming.jobs import start

READING = ["weighing_id", "scale_id", "net_weight", "created_at"]
UNEXPORTED = StructType([WEIGHINGS[c] for c in ("element_id", *READING)])


def _tagged(df: DataFrame) -> DataFrame:
    return df.where(F.col("element_id").isNotNull() & (F.col("element_id") != 0))


def carcass_changes(weighings: DataFrame, carcass_exports: DataFrame, scales: Sequence[int]) -> DataFrame:
    """Per tagged element its last reading on ``scales`` (NULL before the first) and whether it was exported.

    Works on streams and on tables: both inputs feed one aggregation, whose state per
    element is the reading with the highest id and a flag. Neither depends on the
    order in which rows arrive, and repeated rows don't change them.
    """
    readings = _tagged(r.on_scales(weighings, scales)).select("element_id", *READING, F.lit(False).alias("exported"))
    nothing = [F.lit(None).cast(WEIGHINGS[c].dataType).alias(c) for c in READING]
    exports = _tagged(carcass_exports).select("element_id", *nothing, F.lit(True).alias("exported"))
    last = [F.max_by(c, "weighing_id").alias(c) for c in READING[1:]]
    return readings.union(exports).groupBy("element_id").agg(F.max("weighing_id").alias("weighing_id"), *last, F.max("exported").alias("exported"))


def unexported_carcasses_stream(
    weighings: DataFrame,
    carcass_exports: DataFrame,
    path: str,
    checkpoint: str,
    scales: Sequence[int] = (r.CHECK_SCALE_A, r.CHECK_SCALE_B),
    once: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep the list of check-weighed carcasses without an export record current.

    Every batch brings the present state of the elements that it touched. Their rows
    on the list are replaced, or go if an export record has come, whether before or
    after the reading. The list is rewritten in the table's free slot, so a stop leaves
    it whole, and a batch that is replayed gives the same list. A batch costs its own
    rows plus the list, which holds only what is missing, not the history.
    """

    def update(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # the changes are read twice; losing them only computes the batch again
        try:
            listed = batch.where(~F.col("exported") & F.col("weighing_id").isNotNull()).select(UNEXPORTED.fieldNames())
            kept = read_unexported(spark, path).join(batch.select("element_id"), "element_id", "left_anti")
            rows = kept.select(UNEXPORTED.fieldNames()).union(listed)
            publish(spark, path, lambda folder: rows.write.mode("overwrite").parquet(folder))
        finally:
            batch.unpersist()

    changes = carcass_changes(weighings, carcass_exports, scales)
    return start(changes.writeStream.outputMode("update").foreachBatch(update), checkpoint, once, interval)


def read_unexported(spark: SparkSession, path: str) -> DataFrame:
    """The list as of the last complete batch."""
    version = current(spark, path)
    return spark.read.schema(UNEXPORTED).parquet(version.folder) if version else spark.createDataFrame([], UNEXPORTED)
