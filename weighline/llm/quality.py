"""Quality rules: drop broken texts, and texts unlike those that people trust.

Two multinomials over hashed byte trigrams are compared: one of documents
labelled as good, one of the whole corpus. A document's verdict is the mean
log ratio of the two over its trigrams. Prose of any language in the corpus
lies near 0, since both multinomials hold its trigrams in like shares; markup
residue, symbol noise and shouting lie well below.

Before that, plain counts reject texts that are too short or repeat themselves.

Odd rows: a null or empty text has no words and is rejected; repeated rows get
equal verdicts; a document with several labels counts as good if all say so.
Without any label, only the plain counts decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighline.llm.tables import read
from weighline.llm.words import Words, mix, slices

BUCKETS = 1 << 16
#: Good documents whose trigrams make the trusted multinomial, picked by a hash of their id.
TRUSTED_ROWS = 20_000
#: Least mean log ratio (in nats) of a document that is kept.
LEAST_RATIO = -0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True

VERDICTS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, log_ratio double, kept boolean"
)


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of each byte trigram, the last two bytes having none."""
    wide = data.astype(np.uint32)
    code = wide[:-2] + wide[1:-1] * np.uint32(257) + wide[2:] * np.uint32(66_049)
    return ((code * np.uint32(2_654_435_761)) >> np.uint32(16)).astype(np.intp)


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[np.maximum(ends, starts)] - total[starts]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in slices(batches):
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
        for k, part in enumerate((batch, batch.filter(pa.array(trusted)))):
            texts = Words(part.column("text"))
            if len(texts.data) > 2:
                inside = np.ones(len(texts.data), bool)
                for back in (1, 2):  # trigrams that would reach into the next text
                    ends = texts.text_offsets[1:]
                    inside[ends[ends >= back] - back] = False
                counts[k] += np.bincount(trigram_buckets(texts.data)[inside[:-2]], minlength=BUCKETS)
    seen = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], ["bucket", "raw", "good"])


def trigram_log_ratios(documents: DataFrame, labels: DataFrame, trusted_rows: int = TRUSTED_ROWS) -> np.ndarray:
    """Log ratio of the trusted to the whole corpus's trigram shares, by bucket.

    Counts are summed within each task first; ``BUCKETS`` sums reach the driver,
    however large the corpus is.
    """
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("least")).where("least = 1")
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_rows).select("doc_id", F.lit(True).alias("is_good"))
    marked = documents.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left")
    marked = marked.select("text", F.coalesce("is_good", F.lit(False)).alias("trusted"))
    rows = (
        marked.mapInArrow(_count_trigrams, "bucket long, raw long, good long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toPandas()
    )
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[rows.bucket] += rows.raw
    target[rows.bucket] += rows.good
    if target.sum() == BUCKETS:
        return np.zeros(BUCKETS)
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def repeated_words(texts: Words, window: int = WINDOW) -> np.ndarray:
    """Words of each text that lie in a window found at least twice in it, the first time included."""
    hashes, n = texts.hashes(), len(texts.starts)
    if n < window:
        return np.zeros(texts.count, np.int64)
    owner = texts.text_index
    code = owner[: n - window + 1].astype(np.uint64)
    for i in range(window):
        code = mix(code + hashes[i : n - window + 1 + i])
    at = np.flatnonzero(owner[: n - window + 1] == owner[window - 1 :])
    order = at[np.argsort(code[at])]
    same = code[order][1:] == code[order][:-1]
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + window, -1)
    return _range_sums(np.cumsum(cover[:-1]) > 0, texts.first[:-1], texts.first[1:])


def repeated_lines(texts: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier one."""
    data, offsets = texts.data, texts.text_offsets
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, offsets[1:]])
    starts.sort()
    ends.sort()
    owner = np.searchsorted(offsets, starts, side="right") - 1
    with_word = np.searchsorted(texts.starts, starts) < np.searchsorted(texts.starts, ends)
    starts, ends, owner = starts[with_word], ends[with_word], owner[with_word]
    code = mix(texts.hash_ranges(starts, ends) + owner.astype(np.uint64))
    distinct = owner[np.unique(code, return_index=True)[1]]
    return np.bincount(owner, minlength=texts.count) - np.bincount(distinct, minlength=texts.count)


def _verdicts(batch: pa.RecordBatch, log_ratios: np.ndarray, least_ratio: float) -> list[np.ndarray]:
    """The columns of ``VERDICTS`` after the id, for some texts."""
    texts = Words(batch.column("text"))
    data, start, end = texts.data, texts.text_offsets[:-1], texts.text_offsets[1:]
    words, repeated = texts.counts, repeated_words(texts)
    in_words = np.zeros(len(data) + 1, np.int8)
    in_words[texts.starts] += 1
    in_words[texts.ends] -= 1
    letters = (np.cumsum(in_words[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)
    weights = log_ratios[trigram_buckets(data)] if len(data) > 2 else np.zeros(0)
    last = np.minimum(np.maximum(end - 2, start), len(weights))
    ratio = _range_sums(weights, np.minimum(start, last), last) / np.maximum(end - start - 2, 1)
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    return [
        words, _range_sums(letters, start, end), _range_sums(_IS_SYMBOL[data], start, end),
        repeated_lines(texts), repeated, failed, ratio, ~failed & (ratio >= least_ratio),
    ]


def judge(documents: DataFrame, log_ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The counts and the verdict of every document (doc_id, text), without a shuffle."""
    names = [part.split()[0] for part in VERDICTS.split(", ")]

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = _verdicts(batch, log_ratios, least_ratio)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(verdicts, VERDICTS)


def keep_good(documents: DataFrame, log_ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The documents whose verdict is to keep them, with all their columns."""

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_verdicts(batch, log_ratios, least_ratio)[-1]))

    return documents.mapInArrow(good, documents.schema)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, log ratio and verdict of each document of the folder."""
    documents = read(spark, folder, "documents")
    return judge(documents, trigram_log_ratios(documents, read(spark, folder, "labels")))
