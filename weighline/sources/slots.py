"""Tables that are replaced as a whole without ever being half there.

A table's folder has two slots. A new version is written to the slot that readers
don't use, and a small marker then makes it the current one. A run that is stopped
before that leaves the earlier version as it was, and running it again starts over.
One version may hold several tables, which then change together. A reader that began
before a switch can finish: its files go only when the version after next is written.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weighline.sources.paths import exists, read_text, write_text


class Version(NamedTuple):
    number: int
    folder: str
    note: str


def _marker(path: str, slot: int) -> str:
    return f"{path}/slot-{slot}.json"


def current(spark: SparkSession, path: str) -> Version | None:
    """The newest complete version of the table at ``path``, or None before the first."""
    found = []
    for slot in (0, 1):
        if exists(spark, _marker(path, slot)):
            text = read_text(spark, _marker(path, slot))
            # A marker cut off by a stop ends without its last character and doesn't count.
            if text.endswith("}"):
                held = json.loads(text)
                found.append(Version(held["number"], f"{path}/slot-{slot}", held["note"]))
    return max(found, default=None)


def publish(spark: SparkSession, path: str, write: Callable[[str], None], note: str = "") -> Version:
    """Let ``write`` fill the free slot's folder and make it current; ``note`` is kept with the version."""
    before = current(spark, path)
    slot = 1 if before and before.folder.endswith("0") else 0
    number = before.number + 1 if before else 1
    write(f"{path}/slot-{slot}")
    write_text(spark, _marker(path, slot), json.dumps({"note": note, "number": number}))
    return Version(number, f"{path}/slot-{slot}", note)


def replace_in_place(rows: DataFrame, target: str, replace: Callable[[DataFrame, str], None], pending: str) -> None:
    """Replace parts of the plain table at ``target`` so that a stop at any moment loses nothing.

    The new rows are complete in the folder ``pending`` before ``replace`` touches the
    table. If it is stopped midway, :func:`finish_replacement` repeats it from there.
    """
    spark = rows.sparkSession
    publish(spark, pending, lambda folder: rows.write.mode("overwrite").parquet(folder))
    finish_replacement(spark, target, rows.schema, replace, pending)


def finish_replacement(spark: SparkSession, target: str, schema: StructType, replace: Callable[[DataFrame, str], None], pending: str) -> None:
    """Complete a replacement that was stopped; does nothing if there is none."""
    held, done = current(spark, pending), f"{pending}/replaced"
    if held and not (exists(spark, done) and read_text(spark, done) == str(held.number)):
        replace(spark.read.schema(schema).parquet(held.folder), target)
        write_text(spark, done, str(held.number))
