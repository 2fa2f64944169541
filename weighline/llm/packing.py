"""Pack tokenised documents into training windows of several lengths.

A document is its token ids and an end token. By length it is routed to a tier of
windows; what is longer than the longest window is cut into full ones first.
Tiers are packed from the longest down, largest piece first. Gaps that remain in
a window are filled with whole pieces of shorter tiers, and at last with a piece
cut to measure, so windows are full. The few tokens left over at the end go to
windows whose lengths are powers of two. Sequences are then dealt to step groups
of nearly equal token counts.

Documents are packed in blocks of some megabytes as Spark's tasks read them, so
nothing is shuffled and no block depends on another.

Odd rows: a null or empty text is its end token alone; repeated rows are packed
once each.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from weighline.llm.tables import read
from weighline.llm.words import Words, slices

TIERS = (256, 1024, 4096)
END_ID = 2
BLOCK_BYTES = 8 << 20
#: Tokens of one training step.
STEP_TOKENS = 64 * 4096
TOKENIZER = "word_bpe_49k.json"
#: Words whose ids a Python worker remembers.
REMEMBERED = 2_000_000
BATCH = 20_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, step_id long"
)

# Words of these characters alone need no Unicode normalisation beyond lower case.
_PLAIN = regex.compile(r"[\x21-\x7e\xa1-\xff]*")


class WordTokenizer:
    """Token ids of whole texts, worked out once for each distinct word.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are those of its words one after the other.
    """

    def __init__(self, path: str):
        self.full, self.merges = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # Special tokens hold no white space; words that contain one are left to the whole tokenizer.
        self.special = tuple(token.content for token in self.full.get_added_tokens_decoder().values())
        # The splitting rule, read from the file; applied here once a word instead of by the tokenizer.
        self.split = regex.compile(_split_pattern(path))
        self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()

    def forget(self) -> None:
        self.words, self.starts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        pieces: dict[str, list[int]] = {}
        plan: list[list[str] | None] = []
        for word in words:
            if _PLAIN.fullmatch(word) and not any(token in word for token in self.special):
                word = word.lower()
                parts = [word] if word.isalpha() else self.split.findall(word)
                plan.append(parts)
                for part in parts:
                    pieces[part] = []
            else:
                plan.append(None)
        rest: dict[str, list[int]] = {word: [] for word, parts in zip(words, plan, strict=True) if parts is None}
        for tokenizer, found in ((self.merges, pieces), (self.full, rest)):
            texts = list(found)
            for i in range(0, len(texts), BATCH):
                part = texts[i : i + BATCH]
                encoded = tokenizer.encode_batch_fast(part, add_special_tokens=False)
                found.update((text, item.ids) for text, item in zip(part, encoded, strict=True))
        return [rest[w] if p is None else [i for part in p for i in pieces[part]] for w, p in zip(words, plan, strict=True)]

    def _learn(self, texts: Words, codes: np.ndarray, places: np.ndarray) -> None:
        if len(self.words) + len(codes) > REMEMBERED:
            self.forget()
        encoded = self._encode([texts.word(i) for i in places.tolist()])
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))])
        words = np.concatenate([self.words, codes])
        order = np.argsort(words, kind="stable")
        self.words, self.starts = words[order], np.concatenate([self.starts, starts])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by the end token, and where each text's ids begin."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]
        for part in slices(iter([pa.record_batch([column], ["text"])])):
            found, offsets = self._encode_slice(part.column(0))
            ids.append(found)
            lengths.append(np.diff(offsets))
        return np.concatenate(ids), np.cumsum(np.concatenate(lengths))

    def _encode_slice(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Words(column)
        codes, first, place = np.unique(texts.hashes(), return_index=True, return_inverse=True)
        new = ~np.isin(codes, self.words, assume_unique=True)
        if len(self.words) + new.sum() > REMEMBERED:
            self.forget()
            new[:] = True
        if new.any():
            self._learn(texts, codes[new], first[new])
        known = np.searchsorted(self.words, codes)
        at = np.arange(len(place)) + texts.text_index
        starts = np.full(len(place) + texts.count, len(self.ids))
        lengths = np.ones(len(starts), np.int64)
        starts[at], lengths[at] = self.starts[known][place], self.lengths[known][place]
        ends = np.cumsum(lengths)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
        offsets = np.concatenate([[0], ends[texts.first[1:] + np.arange(texts.count)]])
        return np.append(self.ids, np.uint32(END_ID))[source], offsets


def _split_pattern(path: str) -> str:
    """The regular expression by which the tokenizer splits text, from its file."""
    with open(path, encoding="utf-8") as file:
        steps = json.load(file)["pre_tokenizer"]["pretokenizers"]
    return next(step["pattern"]["Regex"] for step in steps if step["type"] == "Split")


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, which remembers words from one task to the next."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


Piece = tuple[int, int, int]  # length, document's place, start


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of the documents once, each as long as a power of two."""
    longest, sequences = tiers[-1], []
    pools: list[list[Piece]] = [[] for _ in tiers]

    def route(piece: Piece) -> None:
        if piece[0]:
            insort(pools[next(k for k, tier in enumerate(tiers) if piece[0] <= tier)], piece)

    for document, length in enumerate(lengths):
        whole = length - length % longest
        sequences += [[(longest, document, start)] for start in range(0, whole, longest)]
        route((length - whole, document, whole))
    for k in range(len(tiers) - 1, -1, -1):
        while pools[k]:
            window = [pools[k].pop()]
            gap = tiers[k] - window[0][0]
            while gap:
                for pool in pools[k::-1]:
                    if fits := bisect_right(pool, (gap, len(lengths), 0)):
                        window.append(pool.pop(fits - 1))
                        gap -= window[-1][0]
                        break
                else:
                    # Every piece left is longer than the gap: cut the shortest one to measure.
                    pool = next((pool for pool in pools[: k + 1] if pool), None)
                    if pool is None:
                        break
                    length, document, start = pool.pop(0)
                    window.append((gap, document, start))
                    route((length - gap, document, start + gap))
                    gap = 0
            sequences += [window] if not gap else _powers_of_two(window)
    return sequences


def _powers_of_two(window: list[Piece]) -> list[list[Piece]]:
    """The last, unfilled window as sequences whose lengths are powers of two."""
    left, sequences = sum(piece[0] for piece in window), []
    window = window[::-1]
    while left:
        size = room = 1 << (left.bit_length() - 1)
        sequences.append([])
        while room:
            length, document, start = window.pop()
            taken = min(length, room)
            sequences[-1].append((taken, document, start))
            if taken < length:
                window.append((length - taken, document, start + taken))
            room -= taken
        left -= size
    return sequences


def step_groups(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group for each sequence so that groups have nearly equal token counts."""
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    chosen = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        total, g = groups[0]
        chosen[i] = g
        heapq.heapreplace(groups, (total + sizes[i], g))
    return chosen


def pack_documents(documents: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """One row for each piece of each document (doc_id, text); ``with_ids`` adds its token ids.

    ``tokenizer`` is the path of the tokenizer's file on every machine, by default
    the one in the folder that ``TOKENIZER_DIR`` names there.
    """
    schema = PIECES + ", ids array<long>" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        sequence = step = TaskContext.get().partitionId() << 36
        for batch in slices(batches, limit=BLOCK_BYTES):
            ids, offsets = encoder.encode(batch.column("text"))
            packed = pack(np.diff(offsets).tolist())
            groups = step_groups([sum(piece[0] for piece in window) for window in packed])
            rows = []
            for i, (window, group) in enumerate(zip(packed, groups, strict=True)):
                offset = 0
                for length, document, start in window:
                    rows.append((document, start, length, sequence + i, offset, step + group))
                    offset += length
            sequence, step = sequence + len(packed), step + max(groups, default=-1) + 1
            document, start, length, in_sequence, offset, in_step = np.array(rows, np.int64).reshape(-1, 6).T
            begin = offsets[document] + start
            raw = memoryview(ids.astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            columns = [
                batch.column("doc_id").take(pa.array(document)), start, length, pa.array(sums, pa.int64()),
                np.diff(offsets)[document], in_sequence, offset, in_step,
            ]
            if with_ids:
                columns.append(pa.array([ids[a : a + n] for a, n in zip(begin, length, strict=True)], pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of the folder's documents."""
    return pack_documents(read(spark, folder, "documents"))
