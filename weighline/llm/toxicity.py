"""Toxicity scores from many weak voters.

Voters are words and word beginnings. A bounded sample of labelled texts shows
which of them lean towards toxic texts; all that do so beyond chance become voters. A
generative label model then treats a text's true class as hidden and estimates,
by expectation maximisation, how often each voter speaks in either class.
Voters that speak together (a word and its own beginnings) are correlated
opinions: each vote weighs the inverse of its correlated company, so a word and
beginnings with nearly the same texts count as about one vote. The
posterior labels train a linear classifier over the same voters, and it scores
every text in full.

Odd rows: null and empty texts get the score of a text without any vote;
repeated rows score alike; without labels of both classes every score is the
prior, 0 if nothing is labelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighline.llm.tables import keep, read
from weighline.llm.words import Words, mix, slices

#: Labelled texts to learn from, picked by a hash of their id.
LABELLED_ROWS = 40_000
#: Bytes of the word beginnings that may vote; 0 is the whole word.
BEGINNINGS = (0, 4, 5, 6)
THRESHOLD = 0.3

SCORES = "doc_id long, held_out boolean, score double, predicted int"


def _voter_codes(texts: Words) -> Iterator[np.ndarray]:
    """For each kind of voter the code of every word; words too short for a beginning get 0."""
    size = texts.ends - texts.starts
    # Closing punctuation isn't part of the word.
    last = texts.data[np.maximum(texts.ends - 1, 0)] if len(size) else np.zeros(0, np.uint8)
    ends = texts.ends - ((last < 0x30) | ((last > 0x39) & (last < 0x61))).astype(np.int64) * (size > 1)
    for length in BEGINNINGS:
        stop = ends if not length else np.minimum(texts.starts + length, ends)
        code = mix(texts.hash_ranges(texts.starts, stop) + np.uint64(length))
        yield code if not length else np.where(ends - texts.starts > length, code, np.uint64(0))


def _votes(texts: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, code) pairs."""
    codes = np.concatenate(list(_voter_codes(texts)))
    owner = np.tile(texts.text_index, len(BEGINNINGS))
    keep_ = codes != 0
    codes, owner = codes[keep_], owner[keep_]
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], codes[new]


def _with_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the least hash of each text's three-word shingles, which most near copies of a text share."""
    for batch in slices(batches):
        texts = Words(batch.column("text"), lower=True)
        hashes = np.concatenate([texts.hashes(), np.zeros(2, np.uint64)])
        codes = mix(hashes[:-2] + mix(hashes[1:-1] + mix(hashes[2:])))
        marks, (first, last) = np.zeros(len(batch), np.uint64), (texts.first[:-1], texts.first[1:])
        full = np.flatnonzero(last > first)
        if len(full):
            # A text's last two shingles reach into the next text; they count in texts without others only.
            inner = np.arange(len(codes)) < np.repeat(np.maximum(last - 2, first + 1), texts.counts)
            marks[full] = np.minimum.reduceat(np.where(inner, codes, np.uint64(2**64 - 1)), first[full])
        yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("toxic"), pa.array(marks.view(np.int64))], ["text", "toxic", "mark"])


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        owner, codes = _votes(Words(batch.column("text"), lower=True))
        weight = batch.column("weight").to_numpy(zero_copy_only=False)
        toxic = weight * (batch.column("toxic").to_numpy(zero_copy_only=False) == 1)
        distinct, place = np.unique(codes, return_inverse=True)
        hits = np.bincount(place, toxic[owner], minlength=len(distinct))
        total = np.bincount(place, weight[owner], minlength=len(distinct))
        yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(hits), pa.array(np.maximum(total - hits, 0))], ["code", "toxic", "other"])


def find_voters(labelled: DataFrame, toxic: float, other: float) -> np.ndarray:
    """Sorted codes of all words and beginnings that lean towards toxic texts by more than chance.

    The log likelihood ratio of a voter against chance must pass the log of a tenth of the words
    tried, so that chance alone lifts about ten of them that far, which the label model weighs. Words of a single text can't show anything.
    """
    share = toxic / (toxic + other)
    evidence = f"toxic * ln(toxic / ((toxic + other) * {share})) + if(other = 0, 0, other * ln(other / ((toxic + other) * {1 - share})))"
    counts = labelled.mapInArrow(_count_codes, "code long, toxic double, other double").groupBy("code")
    tried = keep(counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic + other > 1.5"), "tried_voters")
    least = float(np.log(2 + tried.count() / 10))
    leaning = tried.where(f"toxic > (toxic + other) * {share}").where(f"{evidence} >= {least}")
    return np.sort(leaning.select("code").toPandas()["code"].to_numpy(np.int64).view(np.uint64))


def _match(voters: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Positions among the voters, -1 for codes that don't vote."""
    if not len(voters):
        return np.full(len(codes), -1)
    at = np.minimum(np.searchsorted(voters, codes), len(voters) - 1)
    return np.where(voters[at] == codes, at, -1)


class Ballots:
    """Sparse votes of a sample of weighted texts: text and voter of each vote."""

    def __init__(self, weight: np.ndarray, owner: np.ndarray, voter: np.ndarray, voters: int):
        self.weight, self.texts, self.owner, self.voter, self.voters = weight, len(weight), owner, voter, voters

    def by_text(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.voter], minlength=self.texts)

    def by_voter(self, values: np.ndarray) -> np.ndarray:
        """Weighted sums over the texts that each voter speaks on."""
        return np.bincount(self.voter, (values * self.weight)[self.owner], minlength=self.voters)


def company(ballots: Ballots, labels: np.ndarray, signs: int = 1024, block: int = 4096) -> np.ndarray:
    """How many voters speak with each voter: itself, and each other one by its squared correlation.

    Correlations are taken within the classes, since voters for the same class meet in its
    texts anyway. A voter's texts are summed up by random signs, and the angle between two such sums
    estimates the correlation. The sum over all pairs then needs one small matrix and no pair by itself.
    """
    root = np.sqrt(ballots.weight)
    random = np.random.default_rng(5).integers(0, 2, (ballots.texts, signs), np.int8).astype(np.float32) * 2 - 1
    random *= root[:, None]
    order = np.argsort(ballots.voter, kind="stable")
    owner, first = ballots.owner[order], np.searchsorted(ballots.voter[order], np.arange(ballots.voters + 1))
    # What a voter would do if it spoke in each class by chance is taken off.
    chance = []
    for label in (0, 1):
        inside = labels == label
        share = ballots.by_voter(inside.astype(float)) / max(float(ballots.weight[inside].sum()), 1e-9)
        chance.append((share.astype(np.float32), random[inside].sum(axis=0)))

    def sums(start: int) -> np.ndarray:
        stop = min(start + block, ballots.voters)
        found = np.stack([random[owner[first[v] : first[v + 1]]].sum(axis=0) for v in range(start, stop)])
        for share, total in chance:
            found -= share[start:stop, None] * total
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-6)

    starts = range(0, ballots.voters, block)
    angles = sum((x.T @ x for x in map(sums, starts)), np.zeros((signs, signs), np.float32))
    squares = [np.einsum("ij,ij->i", x @ angles, x) for x in map(sums, starts)]
    # Unrelated voters seem correlated by 1 / signs on average.
    return np.maximum((np.concatenate([np.zeros(0), *squares]) - ballots.voters / signs) / (1 - 1 / signs), 1.0)


def posterior_labels(ballots: Ballots, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of the toxic class under the label model; the given labels are one more, fallible voter."""
    total = lambda values: float((ballots.weight * values).sum())
    prior = np.clip(total(labels) / total(1), 1e-4, 1 - 1e-4)
    belief, weight = np.where(labels == 1, 0.95, 0.05), 1 / company(ballots, labels)
    for _ in range(rounds):
        in_toxic = (ballots.by_voter(belief) + 0.05) / (total(belief) + 1)
        in_other = (ballots.by_voter(1 - belief) + 0.05) / (total(1 - belief) + 1)
        told = np.clip([total(belief * labels) / total(belief), total((1 - belief) * labels) / total(1 - belief)], 0.005, 0.995)
        odds = np.log(prior / (1 - prior)) + ballots.by_text(weight * np.log(in_toxic / in_other))
        odds += np.where(labels == 1, np.log(told[0] / told[1]), np.log((1 - told[0]) / (1 - told[1])))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_classifier(ballots: Ballots, belief: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic classifier on soft labels, by accelerated gradient steps."""
    weights, speed = np.zeros(ballots.voters), np.zeros(ballots.voters)
    bias, drift = float(np.log((belief.mean() + 1e-6) / (1 - belief.mean() + 1e-6))), 0.0
    curvature = 0.25 * ballots.by_voter(np.bincount(ballots.owner, minlength=ballots.texts).astype(float)) + 1.0
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(ballots.by_text(weights + 0.9 * speed) + bias + 0.9 * drift, -30, 30)))
        gap = belief - guess
        speed = 0.9 * speed + (ballots.by_voter(gap) - 0.02 * weights) / curvature
        drift = 0.9 * drift + (ballots.weight * gap).sum() / (0.25 * ballots.weight.sum() + 1)
        weights, bias = weights + speed, bias + drift
    return weights, bias


def train(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Voters, their weights and the intercept, learnt from at most ``labelled_rows`` labelled texts."""
    marks = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    marked = keep(texts.mapInArrow(_with_marks, "text string, toxic int, mark long"), "labelled_texts")
    # Copies and near copies of one text weigh as much as one text together.
    alike = marked.groupBy("mark", "toxic").agg((1 / F.count("*")).alias("weight"))
    labelled = marked.join(F.broadcast(alike), ["mark", "toxic"])
    found = alike.groupBy("toxic").agg(F.count("*").cast("double").alias("texts")).collect()
    sizes = {r.toxic: r.texts for r in found}
    if len(sizes) < 2:
        return np.zeros(0, np.uint64), np.zeros(0), 30.0 if sizes.get(1) else -30.0
    voters = find_voters(labelled, sizes[1], sizes[0])

    def ballots_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owner, codes = _votes(Words(batch.column("text"), lower=True))
            at = _match(voters, codes)
            owner, at = owner[at >= 0], at[at >= 0]
            offsets = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("weight"), pa.ListArray.from_arrays(offsets, pa.array(at, pa.int32()))], ["toxic", "weight", "votes"])

    rows = labelled.mapInArrow(ballots_of, "toxic int, weight double, votes array<int>").toPandas()
    counts = rows["votes"].map(len).to_numpy()
    cast = np.concatenate(rows["votes"].to_list()).astype(np.int64)
    ballots = Ballots(rows["weight"].to_numpy(), np.repeat(np.arange(len(rows)), counts), cast, len(voters))
    return voters, *fit_classifier(ballots, posterior_labels(ballots, rows["toxic"].to_numpy()))


def score(documents: DataFrame, labels: DataFrame, held_out: str = "crc32(cast(doc_id as string)) % 4 = 2") -> DataFrame:
    """Score of every text, learnt from the labels for which the SQL condition ``held_out`` isn't true."""
    condition = f"coalesce({held_out}, false)"
    voters, weights, bias = train(documents, labels.where(f"not {condition}"))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = Words(batch.column("text"), lower=True)
            sums = np.full(len(batch), bias)
            cast = []
            for codes in _voter_codes(texts):
                at = _match(voters, codes)
                hit = np.flatnonzero(at >= 0)
                cast.append(np.unique(texts.text_index[hit] * max(len(voters), 1) + at[hit]))
            if len(voters):
                votes = np.unique(np.concatenate(cast))
                sums += np.bincount(votes // len(voters), weights[votes % len(voters)], minlength=len(batch))
            score = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    chosen = documents.select(F.col("doc_id").cast("long"), "text", F.expr(condition).alias("held_out"))
    return chosen.mapInArrow(scores, SCORES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of each document of the folder."""
    return score(read(spark, folder, "documents"), read(spark, folder, "labels"))
