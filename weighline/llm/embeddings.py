"""Near duplicates among embeddings with the same label, by passes over sorted random projections.

In each pass, every vector gets the signs of many random projections, concatenated to
one hash, and the vectors of a label are put in the order of these hashes. Similar
vectors agree in most signs, so they tend to share the first ones and to lie near one
another. Each vector is compared with its neighbours in that order, at least
``BLOCK_ROWS`` to either side, and the pairs found in all passes join vectors into
components. Every pass has its own projections. Their number follows from the size
of the label, so that misses stay rare however large it is.

Projections are taken from the centre of the label, since vectors that all point one
way would otherwise share most signs.

Links are then counted in full within the components. Vectors close enough to the
centre of a large component are all linked to one another without a comparison, and
only the remaining ones are compared, block by block.

Vectors that are null, zero, or hold null or non-finite numbers, and those
without a label, link with nothing. Vectors of different lengths never link. Rows
that repeat an id count as one vector. Columns other than vec_id, embedding and label
are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighline.llm.components import components
from weighline.llm.tables import keep, read

LEAST_COSINE = 0.93
#: Chance that two vectors at the least cosine never lie near each other, if their label is evenly spread.
MISSED = 1e-4
#: Share of the signs in which such vectors agree: 0.88 from the origin, somewhat less from a label's centre.
AGREEING = 0.85
BLOCK_ROWS = 1024
SIGNS = 62

_UNITS = "vec_id long, label long, size int, unit binary"
_HASHED = "label long, size int, pass int, hash long, vec_id long"


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """The usable vectors (vec_id, embedding, label), scaled to length 1, in double precision."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, label, vector in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "embedding")), strict=True):
                values = np.array([np.nan if v is None else v for v in vector], np.float64)
                top = np.abs(values).max(initial=0)  # kept apart, so that very small and large numbers don't leave the range
                if np.isfinite(top) and top > 0:
                    values /= top
                    rows.append((vec_id, label, len(values), (values / np.linalg.norm(values)).tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["vec_id", "label", "size", "unit"])

    usable = embeddings.where("vec_id is not null and label is not null and embedding is not null").dropDuplicates(["vec_id"])
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").mapInArrow(scale, _UNITS)


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def passes(rows: int) -> int:
    """Passes over a label of so many vectors after which a pair is missed with a chance of ``MISSED`` at most.

    Two vectors are neighbours if they share the signs that divide the label into blocks.
    """
    shared = AGREEING ** max(0.0, np.log2(rows / BLOCK_ROWS))
    return 1 if shared == 1 else int(np.ceil(np.log(MISSED) / np.log1p(-shared)))


def _project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each vector and pass, with the pass's signs as one number."""
    for batch in batches:
        kinds = np.stack([batch.column(c).to_numpy() for c in ("label", "size", "rows")])
        for label, size, rows in np.unique(kinds, axis=1).T.tolist():
            part = batch.filter(pa.array((kinds.T == (label, size, rows)).all(axis=1)))
            vectors = _vectors(part.column("unit"), size) - np.array(part.column("total")[0].as_py()) / rows
            for k in range(passes(rows)):
                signs = vectors @ np.random.default_rng((k, size)).standard_normal((size, SIGNS)) > 0
                hashes = signs @ (np.int64(1) << np.arange(SIGNS, dtype=np.int64)[::-1])
                columns = [*(part.column(c) for c in ("label", "size")), pa.array(np.full(len(part), k, np.int32)), pa.array(hashes, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, part.column("vec_id")], [c.split()[0] for c in _HASHED.split(", ")])


def _link_block(rim: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Links that join the similar vectors of one pair of blocks, one a vector at most."""
    if not len(rim) or not len(members):
        return pd.DataFrame({"a": [], "b": []}).astype("int64")
    left, right = (np.frombuffer(b"".join(x["unit"]), np.float64).reshape(len(x), -1) for x in (rim, members))
    near, ids, others = left @ right.T >= LEAST_COSINE, rim["vec_id"].to_numpy(), members["vec_id"].to_numpy()
    done, reached = np.zeros(len(ids), bool), np.zeros(len(others), bool)
    found = [np.zeros((0, 2), np.int64)]
    for i in range(len(ids)):
        rows = np.array([] if done[i] else [i], np.int64)
        while len(rows):
            done[rows] = True
            columns = np.flatnonzero(near[rows].any(axis=0) & ~reached)
            reached[columns] = True
            rows = np.flatnonzero(near[:, columns].any(axis=1) & ~done)
            joined = np.concatenate([others[columns], ids[rows]])
            found.append(np.stack([np.full(len(joined), ids[i]), joined], axis=1))
    links = np.concatenate(found)
    return pd.DataFrame(links[links[:, 0] != links[:, 1]], columns=["a", "b"])


def _count_block(rim: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """Links between rim vectors and others of one pair of blocks, for both ends."""
    if not len(rim) or not len(members):
        return pd.DataFrame({"vec_id": [], "links": []}).astype("int64")
    left, right = (np.frombuffer(b"".join(x["unit"]), np.float64).reshape(len(x), -1) for x in (rim, members))
    linked = (left @ right.T >= LEAST_COSINE) & (rim["vec_id"].to_numpy()[:, None] != members["vec_id"].to_numpy())
    core = members["core"].to_numpy()
    ids = np.concatenate([rim["vec_id"], members["vec_id"][core]])
    return pd.DataFrame({"vec_id": ids, "links": np.concatenate([linked.sum(axis=1), linked[:, core].sum(axis=0)])})


def _totals(members: DataFrame) -> DataFrame:
    """The sum (total) of the vectors of each component (component, unit)."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the vectors of each component within a batch, by place."""
        for batch in batches:
            table = pd.DataFrame({"component": batch.column("component").to_pylist(), "unit": batch.column("unit").to_pylist()})
            for component, units in table.groupby("component")["unit"]:
                total = np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1).sum(axis=0)
                columns = [np.full(len(total), component), np.arange(len(total)), total]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["component", "place", "total"])
    sums = members.select("component", "unit").mapInArrow(spread, "component string, place long, total double")
    sums = sums.groupBy("component", "place").agg(F.sum("total").alias("total"))
    return sums.groupBy("component").agg(F.expr("transform(array_sort(collect_list(struct(place, total))), x -> x.total)").alias("total"))


def _compare(members: DataFrame, block: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> tuple[DataFrame, DataFrame]:
    """Core vectors of each component (component, vec_id, unit), and what ``block`` finds between the others and all.

    Core vectors are all linked to one another.
    """
    half = float(np.cos(np.arccos(LEAST_COSINE) / 2 - 1e-6))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whether each vector lies within half the greatest angle of its component's centre."""
        for batch in batches:
            core = []
            for unit, centre in zip(batch.column("unit").to_pylist(), batch.column("centre").to_pylist(), strict=True):
                middle = np.array(centre or 0.0)
                core.append(centre is not None and bool(np.frombuffer(unit, np.float64) @ middle >= half * np.linalg.norm(middle) > 0))
            columns = [*(batch.column(c) for c in ("component", "vec_id", "unit")), pa.array(core, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["component", "vec_id", "unit", "core"])

    centres = _totals(members).withColumnRenamed("total", "centre")
    marked = keep(members.join(centres, "component", "left").select("component", "vec_id", "unit", "centre").mapInArrow(
        mark, "component string, vec_id long, unit binary, core boolean"), "marked_vectors")
    blocks = marked.groupBy("component").agg(
        F.count_if("core").alias("in_core"), F.expr("min(vec_id) filter (where core)").alias("first"), F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"),
        F.ceil(F.count_if(~F.col("core")) / BLOCK_ROWS).alias("rim_blocks"),
    )
    dealt = marked.join(blocks, "component")
    own = "cast(pmod(xxhash64(vec_id), {}) as long)"
    every = "explode(sequence(0L, {} - 1))"
    rim = dealt.where("not core").select("component", F.expr(own.format("rim_blocks")).alias("i"), F.expr(every.format("blocks")).alias("j"), "vec_id", "unit")
    facing = dealt.toDF(*dealt.columns).where("rim_blocks > 0").select(
        "component", F.expr(every.format("rim_blocks")).alias("i"), F.expr(own.format("blocks")).alias("j"), "vec_id", "unit", "core"
    )
    keys = ("component", "i", "j")
    compared = rim.groupBy(*keys).cogroup(facing.groupBy(*keys)).applyInPandas(block, schema)
    return dealt.where("core"), compared


def sorted_places(hashed: DataFrame) -> DataFrame:
    """The rows with the number of the block that each falls into when all are sorted.

    Every task numbers its own part of the order; the sizes of the parts before it, one
    row for each task, make that a place in the whole.
    """
    order = ["label", "size", "pass", "hash", "vec_id"]
    numbered = hashed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")
    )
    numbered = keep(numbered, "sorted_vectors")
    parts = numbered.groupBy("part").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    block = F.expr(f"(before + place) div {BLOCK_ROWS}").alias("block")
    return numbered.join(parts.select("part", before.alias("before")), "part").select("label", "size", "pass", "vec_id", block)


def find_links(units: DataFrame) -> DataFrame:
    """Links (a, b) that join the similar vectors (vec_id, label, size, unit) of each label."""
    component = F.concat_ws(" ", "label", "size").alias("component")
    sizes = units.groupBy("label", "size").agg(F.count("*").alias("rows")).withColumn("component", component)
    sizes = sizes.join(_totals(units.select(component, "unit")), "component").drop("component")
    places = sorted_places(units.join(sizes, ["label", "size"]).mapInArrow(_project, _HASHED))
    # Each block is compared with itself and the next one.
    facing = places.select("*", F.explode(F.expr("array(false, true)")).alias("next")).withColumn("block", F.col("block") - F.col("next").cast("long"))
    facing = facing.join(units.select("vec_id", "unit"), "vec_id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _link_block(rows[~rows["next"]], rows)

    return facing.groupBy("label", "size", "pass", "block").applyInPandas(compare, "a long, b long").distinct()


def count_links(members: DataFrame) -> DataFrame:
    """Exact number of links of each vector (component, vec_id, unit) within its component."""
    members = members.select(F.col("component").cast("string"), "vec_id", "unit")
    core, compared = _compare(members, _count_block, "vec_id long, links long")
    certain = core.select("vec_id", (F.col("in_core") - 1).alias("links"))
    return certain.union(compared).groupBy("vec_id").agg(F.sum("links").alias("n_links"))


def near_duplicates(embeddings: DataFrame) -> DataFrame:
    """Links, component and whether it is kept, for each vector (vec_id, embedding, label)."""
    units = keep(unit_vectors(embeddings), "unit_vectors")
    found = components(find_links(units)).withColumnRenamed("id", "vec_id")
    links = count_links(units.join(found, "vec_id"))
    return (
        embeddings.select(F.col("vec_id").cast("long")).distinct().join(found, "vec_id", "left").join(links, "vec_id", "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
            (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among the folder's embeddings."""
    return near_duplicates(read(spark, folder, "embeddings"))
