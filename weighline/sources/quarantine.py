"""Validation of source rows: clean rows to one table, rule breakers to another with a reason."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighline.schemas import CARCASS_EXPORTS, WEIGHINGS


def first_broken(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose test is true, or NULL when the row breaks none."""
    out = None
    for name, broken in reversed(rules):
        out = F.when(broken, F.lit(name)) if out is None else F.when(broken, F.lit(name)).otherwise(out)
    return out


def weighing_rules(max_weight=1000) -> Column:
    """What the reports need of a reading: element, scale, mode, a plausible weight and a time.

    Element 0, unlisted scales, a NULL tare and odd dates are data, not errors.
    """
    weight = F.col("net_weight")
    return first_broken(
        [
            ("no_element", F.col("element_id").isNull()),
            ("no_scale", F.col("scale_id").isNull()),
            ("no_mode", F.col("mode").isNull()),
            ("no_weight", weight.isNull()),
            ("bad_weight", (weight < 0) | (weight > F.lit(Decimal(str(max_weight))))),
            ("no_time", F.col("created_at").isNull()),
        ]
    )


def export_rules() -> Column:
    """An export record counts when it has an element and a time; a NULL code is data."""
    return first_broken(
        [
            ("no_element", F.col("element_id").isNull()),
            ("no_time", F.col("created_at").isNull()),
        ]
    )


def split(df: DataFrame, reason: Column, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write rows breaking no rule unchanged to ``clean_path``, the others with ``reason`` to ``quarantine_path``.

    The two filters are complementary, so every row lands in exactly one table.
    Returns the quarantined rows as written.
    """
    tagged = df.withColumn("reason", reason)
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return df.sparkSession.read.parquet(quarantine_path)


def weighings_quarantine(weighings: DataFrame, clean_path: str, quarantine_path: str, max_weight=1000) -> DataFrame:
    """Quarantine readings the reports cannot use; returns (weighing_id, reason) of each."""
    out = split(weighings.select(WEIGHINGS.fieldNames()), weighing_rules(max_weight), clean_path, quarantine_path)
    return out.select("weighing_id", "reason")


def carcass_exports_quarantine(exports: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Quarantine export records no missing-code count can use; repeats kept on both sides."""
    out = split(exports.select(CARCASS_EXPORTS.fieldNames()), export_rules(), clean_path, quarantine_path)
    return out.select(*CARCASS_EXPORTS.fieldNames(), "reason")
