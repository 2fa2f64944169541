"""Near copies among texts, by MinHash bands and odd sketches.

A text is its set of distinct word shingles. Texts with equal sets form classes,
and one member stands for each. MinHash values of a set are grouped into bands;
texts that agree in a band are candidates. The same values are folded into an
odd sketch, a short bitmap in which every value flips one bit: the number of bits
in which two sketches differ tells precisely how many values differ when texts are
much alike, so most false candidates end there. The rest are confirmed on their
full sets.

Pairs within a band are not enumerated. Each band's members are first compared
with one of them, the text that shares most bands with others, as the original of
many copies does. What is thereby known to belong together needs no comparison
any more; only texts that share a band but no component yet are compared directly.
Their number of pairs grows with the square of the copies of one text, so each pair
costs no more than a few machine words: an odd sketch of the full set never differs
in more bits than the sets differ in shingles, which rules out nearly all of them.

A text of fewer words than a shingle is one shingle; null and empty texts, and
rows without an id, link with nothing. Rows that repeat an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighline.llm.components import components
from weighline.llm.tables import keep, read
from weighline.llm.words import Words, mix, slices

SHINGLE_WORDS = 2
LEAST_PERCENT = 80
#: At 80 % similarity, one pair in 14,000 shares none of 24 bands of 5 values.
BANDS, BAND_VALUES = 24, 5
SKETCH_BITS = 256
#: Bits in which the sketches of two similar texts may differ: 40 are expected at 80 %, with a deviation of 6.
MOST_APART = 70
#: Members of a band that the others are compared with when its first one leaves some apart.
MORE_HUBS = 6

SKETCHES = "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>, sketch array<long>"

_random = np.random.default_rng(3)
_FACTORS = (_random.integers(0, 2**31, BANDS * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 2**32, BANDS * BAND_VALUES, dtype=np.uint32)[:, None]
_PLACES = np.arange(BANDS * BAND_VALUES, dtype=np.uint64)
_CHUNK = 1024


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found = Words(texts, lower=True)
    hashes = found.hashes()
    codes = hashes
    for i in range(1, words):
        codes = mix(codes[: len(hashes) - i]) + hashes[i:]
    codes = mix(codes)
    for start, end in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if end - start >= words:
            yield np.unique(codes[start : end - words + 1])
        else:
            short = np.zeros(min(end - start, 1), np.uint64)
            for i in range(start, end):
                short = mix(short) + hashes[i] + np.uint64(1)
            yield short


def min_values(codes: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty set."""
    low, out = codes.astype(np.uint32), None
    for start in range(0, len(low), _CHUNK):
        least = (low[start : start + _CHUNK] * _FACTORS + _SHIFTS).min(axis=1)
        out = least if out is None else np.minimum(out, least)
    return out.astype(np.uint64)


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for each band, different between bands."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_VALUES).T:
        keys = mix(keys + column)
    return keys


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """The parity of the number of values that fall on each of ``SKETCH_BITS`` bits."""
    bits = (mix(values * np.uint64(BANDS * BAND_VALUES) + _PLACES) % np.uint64(SKETCH_BITS)).astype(np.intp)
    parity = np.bincount(bits, minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def parity_sketch(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An odd sketch of a full set with two to four bits a shingle, and the same folded to half its length.

    Two sketches of equal length differ in at most as many bits as the sets have shingles apart.
    """
    size = max(128, 1 << (2 * len(codes) - 1).bit_length()) if len(codes) else 128
    places = (codes & np.uint64(size - 1)).astype(np.intp)
    parity = (np.bincount(places, minlength=size) & 1).astype(np.uint8)
    return np.packbits(parity).view(np.int64), np.packbits(parity[: size // 2] ^ parity[size // 2 :]).view(np.int64)


def sketch_texts(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Set size, fingerprint, band keys and odd sketch of each text (doc_id, text)."""
    names = [part.split()[0] for part in SKETCHES.split(", ")]

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, sums, bands, sketch = [], [], [], []
            for codes in shingle_sets(batch.column("text"), words):
                sizes.append(len(codes))
                sums.append((codes.sum(dtype=np.uint64), mix(codes).sum(dtype=np.uint64)))
                values = min_values(codes) if len(codes) else None
                bands.append(band_keys(values).view(np.int64) if len(codes) else [])
                sketch.append(odd_sketch(values) if len(codes) else [])
            first, second = np.array(sums, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (bands, sketch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(first), pa.array(second), *lists], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketches, SKETCHES)


def _full_sets(documents: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(codes.view(np.int64), *parity_sketch(codes)) for codes in shingle_sets(batch.column("text"), words)]
            lists = [pa.array([x[i] for x in found], pa.list_(pa.int64())) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists], ["id", "shingles", "parity", "folded"])

    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return texts.mapInArrow(sets, "id long, shingles array<long>, parity array<long>, folded array<long>").dropDuplicates(["id"])


def _may_match(a: str, b: str, least_percent: float) -> Column:
    """Whether sizes and odd sketches of two texts allow the similarity."""
    apart = " + ".join(f"bit_count({a}.sketch[{i}] ^ {b}.sketch[{i}])" for i in range(SKETCH_BITS // 64))
    sizes = f"100 * least({a}.n_shingles, {b}.n_shingles) >= {least_percent} * greatest({a}.n_shingles, {b}.n_shingles)"
    return F.expr(f"{sizes} and {apart} <= {MOST_APART}")


def _sets_may_match(a: str, b: str, least_percent: float) -> Column:
    """Whether the parity sketches of two full sets allow the similarity; never false for sets that have it."""
    apart = lambda x, y: f"aggregate(zip_with({x}, {y}, (p, q) -> bit_count(p ^ q)), 0, (n, m) -> n + m)"
    return F.expr(
        f"(100 + {least_percent}) * case when size({a}.parity) = size({b}.parity) then {apart(f'{a}.parity', f'{b}.parity')} "
        f"when size({a}.parity) > size({b}.parity) then {apart(f'{a}.folded', f'{b}.parity')} else {apart(f'{a}.parity', f'{b}.folded')} end "
        f"<= (100 - {least_percent}) * ({a}.text.n_shingles + {b}.text.n_shingles)"
    )


def _confirm(pairs: DataFrame, sets: DataFrame, least_percent: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    enough = f"(100 + {least_percent}) * size(array_intersect(a_set, b_set)) >= {least_percent} * (size(a_set) + size(b_set))"
    sets = sets.select("id", "shingles")
    return pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b").where(enough).select("a", "b")


def _parted(members: DataFrame, joined: DataFrame) -> DataFrame:
    """The members of bands whose texts aren't all in one component yet."""
    text = F.struct("id", "n_shingles", "sketch").alias("text")
    placed = members.join(joined, "id", "left").select("band", text, F.coalesce("component", "id").alias("component"))
    parted = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return keep(placed.join(parted, "band", "left_semi"), "parted_bands")


def link_texts(documents: DataFrame, words: int = SHINGLE_WORDS, least_percent: float = LEAST_PERCENT) -> DataFrame:
    """Set size, component and whether it is kept, for each document (doc_id, text)."""
    sketched = keep(sketch_texts(documents, words), "sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = keep(sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id")), "classes")
    singles = sketched.withColumnRenamed("doc_id", "id").join(classes, ["id", *same], "left_semi").dropDuplicates(["id"])
    banded = singles.select(F.explode("bands").alias("band"), "id", "n_shingles", "sketch")
    shared = banded.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    members = keep(banded.join(shared, "band"), "band_members")
    sets = keep(_full_sets(documents, members.select("id").distinct(), words), "shingle_sets")

    company = members.groupBy("id").agg(F.sum("texts").alias("company"))
    text = F.struct("id", "n_shingles", "sketch")
    hubs = members.join(company, "id").groupBy("band").agg(F.max_by(text, F.struct("company", -F.col("id"))).alias("hub"))
    near_hub = members.select("band", text.alias("member")).join(hubs, "band").where("member.id != hub.id")
    near_hub = near_hub.where(_may_match("member", "hub", least_percent)).select(F.col("member.id").alias("a"), F.col("hub.id").alias("b"))
    links = keep(_confirm(near_hub.distinct(), sets, least_percent), "hub_links")
    joined = components(links)

    # Copies of one original may be less alike than each is to it: try other members before comparing all that is left.
    left = _parted(members, joined)
    picks = [F.min_by(F.struct("text", "component"), F.xxhash64("text.id", "band", F.lit(k))) for k in range(MORE_HUBS)]
    hubs = left.groupBy("band").agg(F.array(*picks).alias("hubs")).select("band", F.explode("hubs").alias("hub"))
    near_hub = left.join(hubs, "band").where("component != hub.component").select("text", F.col("hub.text").alias("hub"))
    near_hub = near_hub.where(_may_match("text", "hub", least_percent)).select(F.col("text.id").alias("a"), F.col("hub.id").alias("b"))
    links = keep(links.union(_confirm(near_hub.distinct(), sets, least_percent)), "hub_links")
    joined = components(links)

    # Texts that are alike but not enough end within the join, so little more than links leaves it.
    left = _parted(members, joined).join(sets.select(F.col("id").alias("set_id"), "parity", "folded"), F.expr("text.id = set_id"))
    apart = left.alias("x").join(
        left.toDF(*left.columns).alias("y"),
        F.expr("x.band = y.band and x.component < y.component") & _may_match("x.text", "y.text", least_percent) & _sets_may_match("x", "y", least_percent),
    )
    more = _confirm(apart.select(F.col("x.text.id").alias("a"), F.col("y.text.id").alias("b")).distinct(), sets, least_percent)
    joined = components(links.union(more))

    found = classes.join(joined, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketched.select("doc_id", *same).join(found, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the folder's documents."""
    return link_texts(read(spark, folder, "documents"))
