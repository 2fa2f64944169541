"""Mix documents of many sources to target shares of words.

Each document gets a rate, the times it should be seen. Rates stay as close as
possible (in bounded relative entropy) to the documents' prior rates while each
source's words add up to its target. The dual of that problem is convex, with
one multiplier a source: a document's rate is its prior rate, tilted by the
exponential of its source's multiplier and held below ``MAX_RATE``. Newton's
method finds the multipliers; every step sums gradient and curvature over all
documents in Spark. Rates are then rounded to whole copies so that the words
taken follow the target closely.

One row a source reaches the driver: sources with a share of their own are
counted in thousands at most. Rounding deals each source's documents to blocks
of bounded size, so a source that holds most rows is spread like any other.

Odd rows: null and empty texts have size 0 and take 0 words; a null source is a
source of its own, ordered last; repeated rows are rounded one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighline.llm.tables import keep, read
from weighline.llm.words import Words, slices

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_PERCENT = 150
MAX_RATE = 2.0
#: Newton stops when every source is within this part of its target.
TOLERANCE = 1e-7
MAX_STEPS = 60
#: Multiplier of a source whose target is all it can give: its documents run at the highest rate.
HIGHEST = 40.0
ROWS_PER_BLOCK = 20_000


def with_sizes(documents: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the size in words of each text, without the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(Words(batch.column("text")).counts)], [*columns, "size"])

    chosen = documents.select(*columns, "text")
    schema = chosen.drop("text").schema.add("size", "long")
    return chosen.mapInArrow(count, schema)


def source_targets(sizes: list[int], weights: list[float], total: float, max_rate: float = MAX_RATE) -> list[float]:
    """Share ``total`` by weight; what a source can't take, at most ``max_rate`` times its size, goes to the others."""
    targets, free, left = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0], float(total)
    while free:
        weight = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / weight > max_rate * sizes[i]]
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = max_rate * sizes[i]
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


def _tilted(prior, multiplier, max_rate: float):
    """The prior rate tilted by exp(multiplier), between 0 and ``max_rate``."""
    weight = prior * F.exp(multiplier)
    return F.lit(max_rate) * weight / (F.lit(max_rate) - prior + weight)


def solve_multipliers(
    sized: DataFrame, targets: dict[int, float], full: set[int], max_rate: float = MAX_RATE
) -> DataFrame:
    """Newton's steps on the dual, for documents (source_no, size, prior); returns (source_no, multiplier).

    ``full`` names the sources that are to be taken at the highest rate.
    """
    spark, at = sized.sparkSession, {no: HIGHEST if no in full else 0.0 for no in targets}
    table = lambda: spark.createDataFrame(list(at.items()), "source_no int, multiplier double")
    for _ in range(MAX_STEPS):
        rate = _tilted(F.col("prior"), F.col("multiplier"), max_rate)
        sums = (
            sized.join(F.broadcast(table()), "source_no").withColumn("rate", rate).groupBy("source_no")
            .agg(F.sum(F.expr("size * rate")).alias("words"), F.sum(F.expr(f"size * rate * (1 - rate / {max_rate})")).alias("slope"))
            .collect()
        )
        done = True
        for no, words, slope in sums:
            gap = targets[no] - words
            if abs(gap) > TOLERANCE * max(targets[no], 1.0) and abs(at[no]) < HIGHEST:
                done = False
                at[no] += float(np.clip(gap / max(slope, 1e-12), -4, 4))
        if done:
            break
    return table()


def _round_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for one block, largest documents first, each carrying on what the last ones left."""
    rows = rows.sort_values(["size", "place", "doc_id"], ascending=[False, True, True])
    copies, carried = np.zeros(len(rows), np.int64), 0.0
    for i, (size, rate) in enumerate(zip(rows["size"].tolist(), rows["rate"].tolist(), strict=True)):
        if size:
            carried += size * rate
            copies[i] = min(max(int(carried / size + 0.5), 0), int(MAX_RATE))
            carried -= size * copies[i]
        else:
            copies[i] = int(rate + 0.5)
    return rows[["doc_id", "source_no", "size"]].assign(copies=copies)


def mix(documents: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, total_percent: float = TOTAL_PERCENT) -> DataFrame:
    """Size, source size, target, copies and words taken of each document (doc_id, text, source).

    ``weights`` repeat over the sources in code point order.
    """
    spark = documents.sparkSession
    sized = keep(with_sizes(documents, "doc_id", "source"), "document_sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = source_targets(
        [r["size"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))],
        sum(r["size"] for r in sources) * total_percent / 100,
    )
    rows = [
        (i, r.source, r["size"], target, -(-r.documents // ROWS_PER_BLOCK))
        for i, (r, target) in enumerate(zip(sources, targets, strict=True))
    ]
    plan = spark.createDataFrame(rows, "source_no int, source string, source_size long, target double, blocks long")
    numbered = sized.join(F.broadcast(plan.select("source_no", F.col("source").alias("name"), "blocks")), F.expr("source <=> name"))
    numbered = numbered.select("doc_id", "source_no", "size", "blocks", F.lit(1.0).alias("prior"))
    full = {i for i, r in enumerate(sources) if targets[i] >= MAX_RATE * r["size"]}
    multipliers = solve_multipliers(numbered, dict(enumerate(targets)), full)
    copies = (
        numbered.join(F.broadcast(multipliers), "source_no")
        .select(
            "doc_id", "source_no", "size", _tilted(F.col("prior"), F.col("multiplier"), MAX_RATE).alias("rate"),
            F.xxhash64("doc_id", "size").alias("place"), F.expr("pmod(xxhash64(doc_id, size, 1), blocks)").alias("block"),
        )
        .groupBy("source_no", "block").applyInPandas(_round_block, "doc_id long, source_no int, size long, copies long")
    )
    return copies.join(F.broadcast(plan.select("source_no", "source_size", "target")), "source_no").select(
        "doc_id", "size", "source_size", "target", F.expr("size * copies").alias("taken"), "copies"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the folder's documents."""
    return mix(read(spark, folder, "documents"))
