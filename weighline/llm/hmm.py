"""Hidden Markov language model of a corpus, trained and applied in Spark.

Hidden states follow one another along a text and emit word classes: short words
are their own class, longer ones share the class of their ending, hashed to a
fixed number. Within a class, a word's share is its share of the training
tokens. States come to stand for languages and registers, which a plain word
count can't tell apart.

Training is Baum-Welch: every round reads all training texts, each task sums its
expected counts, and the sums of all tasks make the next model. Likelihoods come from the exact scaled forward recursion over whole
texts; all texts of a block are walked side by side, one token of each at a time.

A word's count in the corpus must reach every text that has the word. Texts are
dealt to blocks of bounded size, each block asks for its distinct words once, and
the counts return to the block. No table of words is sent to every task.

Odd rows: a null or empty text is the end token alone; repeated rows are scored
alike; without any training text all counts are 0 and the score is that of
unseen words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighline.llm.tables import keep, read
from weighline.llm.words import Words, mix, slices

SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)
SLICE = 4 << 20
STATES = 6
CLASSES = 1 << 14
ROUNDS = 4
#: Longest word in bytes that is a class of its own, before hashing.
SHORT_WORD = 5
SUFFIX = 4
BLOCK_BYTES = 8 << 20
END = np.uint64(0x5DEECE66D)


class Tokens:
    """Word hashes and classes of some texts, each text followed by the end token."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        parts = [self._tokens(part.column(0)) for part in slices(iter([pa.record_batch([texts], ["text"])]))]
        empty = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))
        self.lengths, self.hashes, self.classes = (np.concatenate(x) for x in zip(empty, *parts, strict=True))
        self.first = np.concatenate([[0], np.cumsum(self.lengths)])

    @staticmethod
    def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words(texts, lower=True)
        lengths = words.counts + 1
        at = np.arange(len(words.starts)) + words.text_index
        hashes = np.full(lengths.sum(), END)
        hashes[at] = words.hashes()
        size = words.ends - words.starts
        tail = words.hash_ranges(np.where(size > SHORT_WORD, words.ends - SUFFIX, words.starts), words.ends)
        classes = np.zeros(len(hashes), np.int32)
        classes[at] = 1 + (mix(tail + (size > SHORT_WORD).astype(np.uint64)) % np.uint64(CLASSES - 1)).astype(np.int32)
        return lengths, hashes, classes


class Model:
    """Start, transition and emission probabilities (states by classes)."""

    def __init__(self, start: np.ndarray, step: np.ndarray, emit: np.ndarray):
        self.start, self.step, self.emit = start, step, emit

    @classmethod
    def initial(cls, states: int = STATES) -> Model:
        """States that stay put and emit classes at random weights, so that training can part them."""
        emit = np.random.default_rng(11).gamma(2.0, 1.0, (states, CLASSES)) + 0.2
        step = np.full((states, states), 0.02 / max(states - 1, 1))
        np.fill_diagonal(step, 0.98)
        return cls(np.full(states, 1 / states), step, emit / emit.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, start: np.ndarray, step: np.ndarray, emit: np.ndarray) -> Model:
        """The smoothed model of expected counts; each state leans on the classes' overall shares."""
        overall = emit.sum(axis=0) + 0.5
        emit = emit + 20 * overall / overall.sum()
        start, step = start + 1, step + 0.5
        return cls(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


class Sweep:
    """The tokens of some texts in the order in which all texts are walked at once.

    Texts are sorted by length, so that those still running at step ``t`` are the
    first ``running[t]``, and their tokens lie together from ``at[t]`` on.
    """

    def __init__(self, tokens: Tokens):
        self.order = np.argsort(-tokens.lengths, kind="stable")
        lengths = tokens.lengths[self.order]
        steps = int(lengths[0]) if len(lengths) else 0
        self.running = len(lengths) - np.searchsorted(lengths[::-1], np.arange(steps), side="right")
        self.at = np.concatenate([[0], np.cumsum(self.running)])
        text = np.repeat(self.order, lengths)
        place = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        rank = np.repeat(np.arange(len(lengths)), lengths)
        self.classes = np.empty(len(text), np.int32)
        self.classes[self.at[place] + rank] = tokens.classes[tokens.first[text] + place]
        self.rank = np.empty(len(text), np.int32)
        self.rank[self.at[place] + rank] = rank


def _forward(model: Model, sweep: Sweep, emitted: np.ndarray, held: np.ndarray | None = None) -> np.ndarray:
    """The scale of every token; fills ``held`` with the scaled state weights if given."""
    scales = np.empty(len(emitted), np.float32)
    step, now = model.step.astype(np.float32), None
    for t, n in enumerate(sweep.running.tolist()):
        at = sweep.at[t]
        now = emitted[at : at + n] * (now[:n] @ step if t else model.start.astype(np.float32))
        total = now @ np.ones(len(step), np.float32)
        scales[at : at + n] = total
        now /= total[:, None]
        if held is not None:
            held[at : at + n] = now
    return scales


def log_likelihoods(model: Model, tokens: Tokens) -> np.ndarray:
    """Natural log probability of each text's class sequence, by the forward recursion."""
    sweep = Sweep(tokens)
    scales = _forward(model, sweep, model.emit.T.astype(np.float32)[sweep.classes])
    out = np.empty(len(tokens.lengths))
    out[sweep.order] = np.bincount(sweep.rank, np.log(scales, dtype=np.float64), minlength=len(out))
    return out


def expected_counts(model: Model, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch's expected start, transition and emission counts of some texts."""
    sweep, states = Sweep(tokens), len(model.start)
    emitted = model.emit.T.astype(np.float32)[sweep.classes]
    held = np.empty_like(emitted)
    emitted /= _forward(model, sweep, emitted, held)[:, None]
    step, moves = model.step.astype(np.float32), np.zeros((states, states))
    behind = np.ones((len(tokens.lengths), states), np.float32)
    for t in range(len(sweep.running) - 1, -1, -1):
        at, n = sweep.at[t], sweep.running[t]
        ahead = emitted[at : at + n] * behind[:n]
        held[at : at + n] *= behind[:n]
        if t:
            before = sweep.at[t - 1]
            moves += held[before : before + n].T @ ahead
            behind[:n] = ahead @ step.T
    emit = np.stack([np.bincount(sweep.classes, held[:, k], minlength=CLASSES) for k in range(states)])
    return held[: sweep.at[min(1, len(sweep.running))]].sum(axis=0, dtype=np.float64), moves * model.step, emit


def train(texts: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Fit the model to texts (text), every round reading all of them."""
    model = Model.initial(states)
    columns = [f"s{k}" for k in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((states, CLASSES + states + 1))
        for batch in slices(batches, limit=SLICE):
            start, moves, emit = expected_counts(model, Tokens(batch.column("text")))
            sums += np.concatenate([emit, moves.T, start[:, None]], axis=1)
        seen = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(row) for row in sums[:, seen])], ["row", *columns])

    schema = "row long, " + ", ".join(f"{c} double" for c in columns)
    for _ in range(rounds):
        rows = texts.select("text").mapInArrow(count, schema).groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
        sums = np.zeros((states, CLASSES + states + 1))
        sums[:, rows["row"]] = rows[columns].to_numpy().T
        model = Model.from_counts(sums[:, -1], sums[:, CLASSES:-1].T, sums[:, :CLASSES])
    return model


def _block_words(rows: pa.Table) -> pa.Table:
    """The distinct tokens of a block, with their class and count in its training texts."""
    tokens = Tokens(rows.column("text"))
    known, at, place = np.unique(tokens.hashes, return_index=True, return_inverse=True)
    trained = np.repeat(~rows.column("held_out").to_numpy(), tokens.lengths)
    counts = np.bincount(place, trained, minlength=len(known)).astype(np.int64)
    block = np.full(len(known), rows.column("block")[0].as_py())
    return pa.table({"block": block, "word": known.view(np.int64), "class": tokens.classes[at], "n": counts})


def score(documents: DataFrame, held_out: str = "crc32(cast(doc_id as string)) % 5 = 1", states: int = STATES) -> DataFrame:
    """Log10 probability of every text under a word count model and under the hidden Markov model.

    Both learn from the documents for which the SQL condition ``held_out`` isn't true.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").withColumn("held_out", F.expr(f"coalesce({held_out}, false)"))
    model = train(texts.where("not held_out"), states)
    size = texts.agg(F.expr("coalesce(sum(octet_length(text)), 0) + count(*)")).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    dealt = texts.withColumn("block", F.expr(f"pmod(xxhash64(doc_id), {blocks})"))
    asked = keep(dealt.groupBy("block").applyInArrow(_block_words, "block long, word long, class int, n long"), "block_words")
    counts = asked.groupBy("word").agg(F.max("class").alias("class"), F.sum("n").alias("count")).where("count > 0")
    by_class = counts.groupBy("class").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).toPandas()
    tokens_of, words_of = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens_of[by_class["class"]], words_of[by_class["class"]] = by_class["tokens"], by_class["words"]
    total, base_mass = int(tokens_of.sum()), tokens_of.sum() + 0.5 * (words_of.sum() + 1)
    class_mass = np.log10(tokens_of + 0.5 * (words_of + 1))

    def score_block(rows: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens(rows.column("text"))
        owner = np.repeat(np.arange(len(tokens.lengths)), tokens.lengths)
        words, found = answers.column("word").to_numpy().view(np.uint64), answers.column("count").to_numpy()
        order = np.argsort(words)
        count = np.concatenate([found[order], [0]])
        at = np.searchsorted(words[order], tokens.hashes)
        hit = np.concatenate([words[order], [0]])[at] == tokens.hashes
        count = np.where(hit, count[at], 0)
        sums = lambda values: np.bincount(owner, values, minlength=len(tokens.lengths))
        weight = np.log10(count + 0.5)
        return pa.table({
            "doc_id": rows.column("doc_id"), "held_out": rows.column("held_out"), "n_tokens": tokens.lengths,
            "n_known": sums(count > 0).astype(np.int64), "train_tokens": np.full(len(tokens.lengths), total),
            "base_score": sums(weight) - tokens.lengths * np.log10(base_mass),
            "score": log_likelihoods(model, tokens) / np.log(10) + sums(weight - class_mass[tokens.classes]),
        })

    answers = asked.select("block", "word").join(counts.select("word", "count"), "word")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score_block, SCORES)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The scores of the folder's documents."""
    return score(read(spark, folder, "documents"))
