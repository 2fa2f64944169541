"""Removal of passages that an earlier document already holds, found by sorting suffixes.

Every byte is removed that lies in a string of ``least_bytes`` bytes which also
starts in a document with a smaller id. Strings never cross documents and are
judged on the texts as given.

A suffix array of the whole corpus would hold a row for each byte, so suffixes are
first gathered around seeds: of the short byte strings in a window of
``least_bytes`` bytes, the one with the lowest hash. Equal windows have the same
seed at the same place, so only windows around equal seeds need comparing:

1. Consecutive windows with one seed form a stretch. If an earlier document holds
   the same stretch, all of its windows are repeats, and nothing else is looked at.
   That settles all but the edges of a passage and the copies of a document.
2. Where different stretches share a seed, the suffixes that start in them are merge
   sorted. Two suffixes are compared in a logarithmic number of steps: a binary
   search over prefix hashes finds how far they agree, and the next byte decides.
   Neighbours that agree over the whole length are compared byte by byte and then
   belong to the document with the smallest id among them.

A seed around which more than ``MOST_STRETCHES`` stretches differ, as in a phrase
that a large part of the corpus uses, would be a burden to one task. Its windows are
dealt out one by one, by their content, and each is compared with the first document
that has it.

Null texts are empty. Rows without an id neither lose anything nor count as earlier
documents. Rows that repeat an id are one document, whose texts should be equal.
Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weighline.llm.tables import keep, read
from weighline.llm.words import mix

LEAST_BYTES = 50
SEED_BYTES = 20
#: Different stretches around one seed that one task sorts together.
MOST_STRETCHES = 20_000
#: Bytes of text hashed or sorted at a time.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_SEEDS = "seed long, stretch long, doc_id long, place long"
_REPEATS = "doc_id long, start long, length long"
_CLEANED = "doc_id long, n_bytes long, removed array<struct<start:long,length:long>>, kept binary"


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and where each value starts and ends."""
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    held = values.buffers()[2]
    data = np.frombuffer(held, np.uint8)[bounds[0] : bounds[-1]] if held is not None else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


class Prefixes:
    """Polynomial hashes of the prefixes of some bytes, from which any part's hash follows."""

    def __init__(self, data: np.ndarray):
        powers = [np.full(len(data) + 1, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 2**64))]
        for p in powers:
            p[0] = 1
            np.cumprod(p, out=p)
        self.inverse = powers[1]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers[0][:-1], out=self.sums[1:])

    def part(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _stretches(data: np.ndarray, text_end: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Seed, hash, start, length and the seed's offset of each stretch; windows end before their ``text_end``."""
    if len(data) < least:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hashes = Prefixes(data)
    seeds = mix(hashes.part(np.arange(len(data) - SEED_BYTES + 1), SEED_BYTES))
    low_bits = np.uint64((1 << int(len(seeds)).bit_length()) - 1)
    lowest = _lowest((seeds & ~low_bits) | np.arange(len(seeds), dtype=np.uint64), least - SEED_BYTES + 1)
    at = (lowest & low_bits).astype(np.int64)
    start = np.flatnonzero(np.arange(len(at)) + least <= text_end[: len(at)])
    at, end = at[start], text_end[start]
    first = np.ones(len(start), bool)
    first[1:] = (at[1:] != at[:-1]) | (end[1:] != end[:-1])
    first = np.flatnonzero(first)
    last = np.append(first[1:], len(start)) - 1
    begin, length = start[first], start[last] + least - start[first]
    offset = at[first] - begin
    content = mix(hashes.part(begin, length)) + offset.astype(np.uint64)
    return seeds[at[first]], content, begin, length, offset


def seed_rows(documents: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """A row for each stretch of each document (doc_id, text).

    ``place`` packs start, length and the seed's offset. If the same batch of rows
    holds the stretch in an earlier document, that settles it: the row gets a seed
    of its own and a negative place, so copies by the thousand spread over all tasks.
    """
    unit = 2 * least

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = _flat(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            parts = []
            for low in range(0, len(data), PIECE_BYTES):
                # Pieces overlap by what a window needs, so that each window is in one piece.
                high = min(low + PIECE_BYTES + least - 1, len(data))
                row = np.searchsorted(bounds, np.arange(low, high), side="right") - 1
                seed, content, begin, length, offset = _stretches(data[low:high], bounds[row + 1] - low, least)
                text = row[begin]
                parts.append((seed, content, ids[text], ((begin + low - bounds[text]) * unit + length) * unit + offset))
            if not parts:
                continue
            seed, content, doc, place = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((doc, seed ^ content))
            seed, content, doc, place = seed[order], content[order], doc[order], place[order]
            new = np.ones(len(seed), bool)
            new[1:] = (seed[1:] != seed[:-1]) | (content[1:] != content[:-1])
            settled = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
            seed[settled] = mix(doc[settled].view(np.uint64) * np.uint64(_BASE) + place[settled].view(np.uint64))
            place[settled] = -place[settled]
            columns = [seed.view(np.int64), content.view(np.int64), doc, place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "stretch", "doc_id", "place"])

    return documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(find, _SEEDS)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, group: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes within their groups by their first ``depth`` bytes.

    Returns their indices in order, and whether each equals the one before it. Runs of
    doubling length are merged, all groups at once: a suffix's new place is its place
    in its own run plus the number of smaller suffixes in the run beside it.
    """
    hashes = Prefixes(data)
    padded = np.append(data, np.uint8(0))
    order = np.argsort(group, kind="stable")
    group = group[order]
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    opening = np.flatnonzero(new)
    sizes = np.diff(np.append(opening, len(group)))
    low, size = np.repeat(opening, sizes), np.repeat(sizes, sizes)

    def agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many of the first ``depth`` bytes two suffixes share."""
        same, most = np.zeros(len(a), np.int64), np.full(len(a), depth)
        while (same < most).any():
            middle = (same + most + 1) // 2
            equal = hashes.part(a, middle) == hashes.part(b, middle)
            same, most = np.where(equal, middle, same), np.where(equal, most, middle - 1)
        return same

    run = 1
    while len(sizes) and run < sizes.max():
        moving = np.flatnonzero(size > run)
        base, end = low[moving], low[moving] + size[moving]
        within = moving - base
        side = within // run
        beside = base + (side ^ 1) * run
        first, last = np.minimum(beside, end), np.minimum(beside + run, end)
        mine, left, right = starts[order[moving]], first.copy(), last.copy()
        while True:
            open_ = np.flatnonzero(left < right)
            if not len(open_):
                break
            middle = (left[open_] + right[open_]) // 2
            a, b = mine[open_], starts[order[middle]]
            same = agreeing(a, b)
            # Of equal suffixes, those of the left run stay in front.
            before = np.where(same == depth, side[open_] % 2 == 1, padded[b + same] < padded[a + same])
            left[open_], right[open_] = np.where(before, middle + 1, left[open_]), np.where(before, right[open_], middle)
        place = base + side // 2 * (2 * run) + within % run + left - first
        merged = order.copy()
        merged[place] = order[moving]
        order, run = merged, 2 * run

    equal = ~new
    pairs = np.flatnonzero(equal)
    for i in range(depth):
        pairs = pairs[data[starts[order[pairs]] + i] == data[starts[order[pairs - 1]] + i]]
    equal[:] = False
    equal[pairs] = True
    return order, equal


def _sorted_repeats(rows: pa.Table, least: int) -> pa.RecordBatch:
    """The repeats among the stretches of whole seeds."""
    data, bounds = _flat(rows["bytes"].combine_chunks())
    seed, doc, start, offset = (rows[c].to_numpy() for c in ("seed", "doc_id", "start", "offset"))
    windows = np.diff(bounds) - least + 1
    row = np.repeat(np.arange(len(windows)), windows)
    within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    new_seed = np.ones(len(seed), np.int64)
    new_seed[1:] = seed[1:] != seed[:-1]
    group = np.cumsum(new_seed)[row] * least + offset[row] - within
    order, equal = sort_suffixes(data, bounds[row] + within, group, least)
    doc_of = doc[row]
    opening = np.flatnonzero(~equal)
    first = np.minimum.reduceat(doc_of[order], opening) if len(opening) else doc_of
    repeated = np.zeros(len(row) + 1, bool)
    repeated[order] = doc_of[order] > np.repeat(first, np.diff(np.append(opening, len(row))))
    joined = np.zeros(len(row) + 1, bool)
    joined[1:-1] = repeated[1:-1] & repeated[:-2] & (row[1:] == row[:-1])
    begin = np.flatnonzero(repeated & ~joined)
    end = np.flatnonzero(repeated[:-1] & ~joined[1:])
    columns = [doc_of[begin], start[row[begin]] + within[begin], end - begin + least]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "length"])


def _edge_repeats(documents: DataFrame, edges: DataFrame, least: int) -> DataFrame:
    """Repeats within the stretches ``edges`` (doc_id, seed, start, length, offset, crowded), whose seeds others share."""
    names = ["seed", "doc_id", "start", "offset", "bytes"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                held = (text or "").encode()
                for e in found:
                    rows.append((e["seed"], doc, e["start"], e["offset"], held[e["start"] : e["start"] + e["length"]], e["crowded"]))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [*names, "crowded"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
            seeds = held["seed"].to_numpy()
            whole = int(np.searchsorted(seeds, seeds[-1])) if len(seeds) else 0
            if whole:
                yield from (_sorted_repeats(part, least) for part in _parts(held.slice(0, whole)))
                held = held.slice(whole)
        if held is not None and len(held):
            yield _sorted_repeats(held, least)

    by_doc = edges.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "start", "length", "offset", "crowded")).alias("edges"))
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(by_doc, "doc_id")
    cuts = keep(texts.mapInArrow(cut, "seed long, doc_id long, start long, offset long, bytes binary, crowded boolean"), "edges")
    sorted_ = cuts.where("not crowded").select(names).repartition("seed").sortWithinPartitions("seed").mapInArrow(compare, _REPEATS)

    windows = cuts.where("crowded").select("doc_id", "start", F.explode(F.expr(f"sequence(1, length(bytes) - {least} + 1)")).alias("at"), "bytes")
    windows = windows.select("doc_id", (F.col("start") + F.col("at") - 1).alias("start"), F.expr(f"substring(bytes, at, {least})").alias("window"))
    first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = windows.join(first, "window").where("doc_id > first").select("doc_id", "start", F.lit(least).cast("long").alias("length"))
    return sorted_.union(single)


def _parts(rows: pa.Table) -> Iterator[pa.Table]:
    """Cut sorted rows between seeds into parts of about ``PIECE_BYTES`` of text."""
    seeds, sizes = rows["seed"].to_numpy(), pc.binary_length(rows["bytes"]).to_numpy()
    totals, start = np.cumsum(sizes), 0
    while start < len(seeds):
        end = int(np.searchsorted(totals, (totals[start - 1] if start else 0) + PIECE_BYTES, side="right"))
        end = len(seeds) if end >= len(seeds) else int(np.searchsorted(seeds, seeds[end]))
        if end <= start:
            end = int(np.searchsorted(seeds, seeds[start], side="right"))
        yield rows.slice(start, end - start)
        start = end


def repeats(documents: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """Parts of documents (doc_id, start, length in bytes) that an earlier document holds; they may overlap."""
    if least <= SEED_BYTES:
        raise ValueError(f"passages must be longer than {SEED_BYTES} bytes")
    by_seed, by_stretch = Window.partitionBy("seed"), Window.partitionBy("seed", "stretch")
    found = seed_rows(documents, least).select(
        "*",
        F.min("doc_id").over(by_stretch).alias("first"),
        (F.min("doc_id").over(by_seed) < F.max("doc_id").over(by_seed)).alias("shared"),
        (F.min("stretch").over(by_seed) < F.max("stretch").over(by_seed)).alias("differ"),
        F.count("*").over(by_seed).alias("rows"),
    )
    settled = F.col("doc_id") > F.col("first")
    packed = F.abs("place")
    marks = found.where((F.col("place") < 0) | settled | (F.col("shared") & F.col("differ"))).select(
        "doc_id", "seed",
        F.expr(f"abs(place) div {4 * least * least}").alias("start"),
        (F.expr(f"abs(place) div {2 * least}") % (2 * least)).alias("length"),
        (packed % (2 * least)).alias("offset"),
        ((F.col("place") < 0) | settled).alias("settled"),
        (F.col("rows") > MOST_STRETCHES).alias("crowded"),
    )
    marks = keep(marks, "repeats")
    known = marks.where("settled").select("doc_id", "start", "length")
    return known.union(_edge_repeats(documents, marks.where("not settled"), least))


def remove_repeats(documents: DataFrame, least: int = LEAST_BYTES) -> DataFrame:
    """For each document its length, the removed parts in order, and the bytes that remain."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, starts, lengths in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                held, spans = (text or "").encode(), []
                for start, length in sorted(zip(starts or (), lengths or (), strict=True)):
                    end = min(start + length, len(held))
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    elif start < end:
                        spans.append([start, end])
                edges = [0, *(x for span in spans for x in span), len(held)]
                sizes.append(len(held))
                removed.append([{"start": a, "length": b - a} for a, b in spans])
                kept.append(b"".join(held[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    found = repeats(documents, least).groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("length").alias("lengths"))
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(found, "doc_id", "left")
    return texts.select("doc_id", "text", "starts", "lengths").mapInArrow(clean, _CLEANED)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the folder's documents goes, and a digest of what stays."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (total, part) -> total + part.length)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
