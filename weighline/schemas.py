"""Declared schemas of the weighing-line tables and helpers to conform to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

WEIGHT = DecimalType(12, 3)
PERCENT = DecimalType(10, 2)

# One row per stored reading of a scale.
WEIGHINGS = StructType(
    [
        StructField("weighing_id", LongType(), False),
        StructField("element_id", LongType()),
        StructField("scale_id", IntegerType()),
        StructField("mode", IntegerType()),
        StructField("net_weight", WEIGHT),
        StructField("tare", WEIGHT),
        StructField("created_at", TimestampNTZType()),
    ]
)

# One row per carcass record exported to the packing system.
CARCASS_EXPORTS = StructType(
    [
        StructField("element_id", LongType()),
        StructField("matrix_code", IntegerType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

# The live export view: carcass count per matrix code.
LIVE_MATRIX_COUNTS = StructType(
    [
        StructField("matrix_code", IntegerType()),
        StructField("carcass_count", LongType()),
    ]
)

# The tare dashboard table.
TARE_BOARD = StructType(
    [
        StructField("weighing_id", LongType()),
        StructField("scale_id", IntegerType()),
        StructField("tare", WEIGHT),
        StructField("created_at", TimestampNTZType()),
    ]
)

SCALE_AGREEMENT = StructType(
    [
        StructField("report_date", DateType()),
        StructField("pair_count", LongType()),
        StructField("element_count", LongType()),
        StructField("pair_pct", PERCENT),
        StructField("avg_diff", PERCENT),
    ]
)

SCALE_AGREEMENT_RUN = StructType([StructField("run_at", TimestampNTZType()), *SCALE_AGREEMENT.fields])

MODE_SHARE = StructType(
    [
        StructField("report_date", DateType()),
        StructField("reading_count", LongType()),
        StructField("share_pct", PERCENT),
        StructField("mode", IntegerType()),
        StructField("scale_id", IntegerType()),
    ]
)

MISSING_CODE_DAILY = StructType(
    [
        StructField("report_date", DateType()),
        StructField("hist_total", LongType()),
        StructField("hist_missing", LongType()),
        StructField("hist_missing_pct", IntegerType()),
    ]
)

TABLES = {
    "weighings": WEIGHINGS,
    "carcass_exports": CARCASS_EXPORTS,
    "live_matrix_counts": LIVE_MATRIX_COUNTS,
    "tare_board": TARE_BOARD,
}

def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in its order, cast to its types.

    Casting is a no-op for columns that already have the declared type, so this
    costs nothing on a source that matches; it fixes sources (JDBC, CSV) that
    report wider or narrower types.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
