"""Hard negatives for contrastive training: vectors of another label that lie close to an anchor.

An anchor's positives are the nearest vectors of its own label, by inner product of
components scaled by 256 and rounded down. For each positive, the negatives are the
nearest vectors of other labels whose score is from 50 % to 95 % of the positive's:
near enough to be hard, far enough not to be positives with a wrong label.

Anchors and vectors are packed into blocks, and every block of anchors meets every
block of vectors in a join on generated numbers, so that a task multiplies two bounded
matrices. Of each product only what can still be in the result is passed on: an
anchor's best few positives, and in a second round, when their scores are known, the
best few negatives of each positive's window. These scores are shuffled by anchor and
sorted by (anchor, descending score, id). An iterator reads each partition as a stream:
a positive opens its window, the negatives that follow fill it. It holds one
anchor's open windows and no list of its scores.

Rows without an id, label or vector, and vectors with null or non-finite components,
take no part; vectors of different lengths are not compared. Rows that repeat an id
count as one vector. Equal scores go by the smaller id. So that sums stay exact,
components are held within a bound, about 16,000 in size for vectors of 64. Columns other than
vec_id, embedding and label are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weighline.llm.tables import keep

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
LOW_PERCENT, HIGH_PERCENT = 50, 95
#: Anchors and vectors of a block; block places must fit in 12 bits.
ANCHOR_ROWS, VECTOR_ROWS = 1024, 4096
#: Blocks of vectors that share a task with a copy of the anchors.
BLOCKS_TOGETHER = 4

_BLOCKS = "block long, size int, ids binary, labels binary, vectors binary, scores binary"
_SCORES = "anchor_id long, score long, other_id long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_NONE = np.iinfo(np.int64).min


def _pack(rows: DataFrame, most: int) -> DataFrame:
    """Blocks of up to ``most`` vectors (vec_id, label, embedding, scores) of equal length, by rising id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
            vectors, scores = batch.column(2), batch.column(3).to_pylist()
            sizes = np.array([len(v) for v in vectors], np.int64)
            out = []
            for size in np.unique(sizes).tolist():
                same = np.flatnonzero(sizes == size)
                values = np.array(vectors.take(pa.array(same)).to_pylist(), np.float64).reshape(len(same), size)
                limit = isqrt(2**50 // max(size, 1))
                fit = np.isfinite(values).all(axis=1)
                values = np.clip(np.floor(values[fit] * SCALE), -limit, limit).astype(np.int32)
                order = np.argsort(ids[same[fit]])
                same, values = same[fit][order], values[order]
                for start in range(0, len(same), most):
                    part = same[start : start + most]
                    known = np.array([scores[i] for i in part], np.int64).tobytes()
                    out.append((int(ids[part[0]]), size, ids[part].tobytes(), labels[part].tobytes(), values[start : start + most].tobytes(), known))
            columns = list(zip(*out, strict=True)) or [()] * 6
            kinds = (pa.int64(), pa.int32(), *[pa.binary()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["block", "size", "ids", "labels", "vectors", "scores"])

    return rows.select("vec_id", "label", "embedding", "scores").mapInArrow(pack, _BLOCKS)


def _meet(anchors: DataFrame, blocks: DataFrame, anchor_blocks: int, vector_blocks: int) -> DataFrame:
    """Every block of anchors beside every block of vectors, spread over tasks in both directions."""
    lots = ceil(vector_blocks / BLOCKS_TOGETHER)
    number, lot = (F.pmod(F.xxhash64("block"), F.lit(n)) for n in (anchor_blocks, lots))
    every_number, every_lot = (F.explode(F.expr(f"sequence(0L, {n - 1}L)")) for n in (anchor_blocks, lots))
    left = anchors.withColumn("number", number).withColumn("lot", every_lot)
    right = blocks.drop("scores").withColumn("lot", lot).withColumn("number", every_number)
    right = right.select("number", "lot", "size", *[F.col(c).alias(f"other_{c}") for c in ("ids", "labels", "vectors")])
    return left.join(right, ["number", "lot", "size"]).select("size", "ids", "labels", "vectors", "scores", "other_ids", "other_labels", "other_vectors")


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the highest allowed scores of each row, the first of equal ones."""
    keys = np.where(allowed, scores * VECTOR_ROWS - np.arange(scores.shape[1]), _NONE)
    top = np.argpartition(keys, -count, axis=1)[:, -count:] if count < keys.shape[1] else np.broadcast_to(np.arange(keys.shape[1]), keys.shape)
    row, place = np.nonzero(np.take_along_axis(keys, top, axis=1) > _NONE)
    return row, top[row, place]


def _score(pairs: DataFrame, positives: int, negatives: int, low: int, high: int, windows: bool) -> DataFrame:
    """The best positives of each pair of blocks, or with ``windows`` the best negatives for each known positive score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, ids, labels, vectors, known, *others in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, labels, other_ids, other_labels = (np.frombuffer(x, np.int64) for x in (ids, labels, *others[:2]))
                a, b = (np.frombuffer(x, np.int32).reshape(n, size).astype(np.float64) for x, n in ((vectors, len(ids)), (others[2], len(other_ids))))
                scores = (a @ b.T).astype(np.int64)
                alike = labels[:, None] == other_labels
                if windows:
                    found = []
                    for wanted in np.frombuffer(known, np.int64).reshape(len(ids), positives).T[:, :, None]:
                        within = (100 * scores >= low * wanted) & (100 * scores <= high * wanted) & (wanted >= 0)
                        found.append(_best(scores, within & ~alike, negatives))
                    places = np.unique(np.concatenate([np.stack(x) for x in found], axis=1), axis=1)
                else:
                    places = np.stack(_best(scores, alike & (ids[:, None] != other_ids), positives))
                columns = [ids[places[0]], scores[places[0], places[1]], other_ids[places[1]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "score", "other_id"])

    return pairs.mapInArrow(score, _SCORES)


def _fill_windows(scores: DataFrame, negatives: int, low: int, high: int) -> DataFrame:
    """The result from positives and candidates (anchor_id, score, other_id, positive), sorted as they stream by."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([*((c, pa.int64()) for c in ("anchor_id", "positive_id")), ("rank", pa.int32()), *((c, pa.int64()) for c in ("negative_id", "positive_score", "negative_score"))])
        out = []
        for anchor, scored in groupby(rows(batches), lambda r: r[0]):
            windows = []
            for _, score, other, positive in scored:
                if positive:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    if window[2] < negatives and low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], other, window[1], score))
                windows = [w for w in windows if w[2] < negatives and 100 * score >= low * w[1]]
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], schema=kinds)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], schema=kinds)

    keys = ["anchor_id", F.desc("score"), F.desc("positive"), "other_id"]
    return scores.repartition("anchor_id").sortWithinPartitions(*keys).mapInArrow(stream, _RESULT)


def mine(
    embeddings: DataFrame, anchors: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT,
) -> DataFrame:
    """The hard negatives for each positive of each anchor among ``embeddings`` (vec_id, embedding, label).

    ``anchors`` is the SQL condition that makes a row an anchor. An anchor without
    positives, or a positive without negatives in its window, has no rows.
    """
    usable = embeddings.where("vec_id is not null and label is not null and embedding is not null and not exists(embedding, x -> x is null)")
    rows = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").dropDuplicates(["vec_id"])
    rows = rows.withColumn("scores", F.expr("array_repeat(-1L, 0)"))
    blocks = keep(_pack(rows, VECTOR_ROWS), "vector_blocks")
    chosen = keep(rows.where(anchors), "anchors")
    total, vector_blocks = chosen.count(), blocks.count()
    number = max(1, ceil(total / ANCHOR_ROWS))

    def compare(wanted: DataFrame, windows: bool) -> DataFrame:
        packed = _pack(wanted.repartition(number), ANCHOR_ROWS)
        return _score(_meet(packed, blocks, number, max(1, vector_blocks)), positives, negatives, low_percent, high_percent, windows)

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    best = compare(chosen, windows=False).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= positives)
    best = keep(best.select("anchor_id", "score", "other_id", F.lit(True).alias("positive")), "positives")
    # Missing positives count as -1, a score whose window is empty.
    known = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("found"))
    padded = F.expr(f"slice(concat(found, array_repeat(-1L, {positives})), 1, {positives})")
    close = compare(chosen.join(known, "vec_id").withColumn("scores", padded), windows=True)
    return _fill_windows(best.union(close.withColumn("positive", F.lit(False))), negatives, low_percent, high_percent)
