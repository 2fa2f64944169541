"""Runs of repeated words within texts, and texts with each run cut to its first period.

A run is a stretch of consecutive words with smallest period q that is at least
``least_words`` and two periods long and can't be extended with that period.

Every run holds a Lyndon word of its period's length (smaller than all its own
endings) which is also the longest one to start at its place, for one of two orders
of the words, the second being the first reversed. So the work is:

1. Each word of a run lies in a short series of words that occurs twice in the text.
   Only stretches covered by such series go on; most texts have none.
2. The longest Lyndon word at each place, for both orders, comes from the first phase
   of a suffix sorter that groups suffixes: groups are taken from the greatest down,
   and each extends the suffixes right before its members, which so form new groups
   (:func:`lyndon_lengths`). No suffix array is needed.
3. Each such word is extended to both sides for as long as its period holds, by binary
   search over prefix hashes.

Null and empty texts, and texts of white space, have no words and no runs. Rows are
handled one by one, so repeated rows and rows without an id keep their own results.
Columns other than doc_id and text are ignored. One text is handled in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighline.llm.words import Words, mix, slices

LEAST_WORDS = 12

_BASE = 0xD6E8FEB86659FD93
_RUNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place of ``codes``; 0 separates independent parts.

    A group holds the suffixes known to begin with the same Lyndon word. It is named
    by where it starts in the order of suffixes, so a greater name is a greater word.
    """
    by_code = np.argsort(codes, kind="stable")
    in_order = codes[by_code]
    new = np.ones(len(codes), bool)
    new[1:] = in_order[1:] != in_order[:-1]
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(codes)).tolist()
    names = np.empty(len(codes), np.int64)
    names[by_code] = np.repeat(starts, np.diff(np.append(starts, len(codes))))
    group, place = names.tolist(), by_code.tolist()
    members = {s: place[s:e] for s, e in zip(starts.tolist(), ends, strict=True)}
    end_of, ending_at = dict(zip(members, ends, strict=True)), dict(zip(ends, members, strict=True))
    separators = int((codes == 0).sum())
    length, before, top = [1] * len(codes), [-1] * len(codes), len(codes)
    while top > separators:
        name = ending_at[top]
        own = [i for i in members.pop(name) if group[i] == name]
        size, pointers = length[own[0]], {}
        for i in sorted(own):
            j = i - 1
            while j >= 0 and group[j] >= name:
                j = before[j]
            before[i] = j
            if j >= 0 and group[j] >= separators:
                pointers[j] = pointers.get(j, 0) + 1
        moved = {}
        for j, times in pointers.items():
            moved.setdefault((-times, group[j]), []).append(j)
        # The more often the word follows, the greater the new group.
        for (times, old), suffixes in sorted(moved.items()):
            end = end_of[old]
            fresh = end - len(suffixes)
            for j in suffixes:
                group[j] = fresh
                length[j] -= times * size
            if fresh > old:  # some members stay behind
                end_of[old], ending_at[fresh] = fresh, old
            members[fresh], end_of[fresh], ending_at[end] = suffixes, end, fresh
        top = name
    return np.array(length, np.int64)


def _agree(sums: np.ndarray, inverse: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many values from ``a`` and ``b`` on are equal, forwards (step 1) or backwards (-1), up to ``most``."""
    same = np.zeros(len(a), np.int64)
    while (open_ := np.flatnonzero(same < most)).size:
        middle = (same[open_] + most[open_] + 1) // 2
        x, y = (a[open_], b[open_]) if step > 0 else (a[open_] - middle + 1, b[open_] - middle + 1)
        equal = (sums[x + middle] - sums[x]) * inverse[x] == (sums[y + middle] - sums[y]) * inverse[y]
        same[open_], most[open_] = np.where(equal, middle, same[open_]), np.where(equal, most[open_], middle - 1)
    return same


def runs_of(codes: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Start, length and period of every run among codes from 1 up, by start and period; 0 separates parts."""
    powers = [np.full(len(codes) + 1, x, np.uint64) for x in (_BASE, pow(_BASE, -1, 2**64))]
    for p in powers:
        p[0] = 1
        np.cumprod(p, out=p)
    # Separators differ from one another, so that no run crosses them.
    values = np.where(codes > 0, codes, -1 - np.arange(len(codes))).astype(np.int64).view(np.uint64)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(values) * powers[0][:-1], out=sums[1:])
    found = []
    for order in (codes, np.where(codes > 0, codes.max(initial=0) + 1 - codes, 0)):
        period = lyndon_lengths(order)
        at = np.flatnonzero((codes > 0) & (np.arange(len(codes)) + period <= len(codes)))
        period = period[at]
        right = _agree(sums, powers[1], at, at + period, len(codes) - at - period, 1)
        left = _agree(sums, powers[1], at - 1, at + period - 1, at.copy(), -1)
        length = left + period + right
        enough = length >= np.maximum(least_words, 2 * period)
        found.append(np.stack([at - left, length, period], axis=1)[enough])
    return np.unique(np.concatenate(found), axis=0)


def _repeated(codes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """The words that lie in a series of ``size`` words occurring at least twice in their text."""
    covered = np.zeros(len(codes) + 1, np.int64)
    if len(codes) >= size:
        series = mix(text[: len(codes) - size + 1].astype(np.uint64))
        for i in range(size):
            series = mix(series + codes[i : len(codes) - size + 1 + i].astype(np.uint64))
        whole = np.flatnonzero(text[size - 1 :] == text[: len(codes) - size + 1])
        order = whole[np.argsort(series[whole])]
        equal = np.zeros(len(order) + 1, bool)
        equal[1:-1] = series[order[1:]] == series[order[:-1]]
        twice = order[equal[1:] | equal[:-1]]
        covered[twice] += 1
        covered[twice + size] -= 1
    return np.cumsum(covered)[:-1] > 0


def _text_runs(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs (first word, length, period; words are numbered over all texts), and which words stay."""
    codes, text = np.unique(words.hashes(), return_inverse=True)[1] + 1, words.text_index
    kept = np.zeros(len(codes) + 1, np.int64)
    inside = np.flatnonzero(_repeated(codes, text, least_words // 2))
    if not len(inside):
        return np.zeros((0, 3), np.int64), kept[:-1] == 0
    apart = np.zeros(len(inside), np.int64)
    apart[1:] = (inside[1:] != inside[:-1] + 1) | (text[inside[1:]] != text[inside[:-1]])
    place = np.arange(len(inside)) + np.cumsum(apart)
    parts, origin = np.zeros(place[-1] + 1, np.int64), np.zeros(place[-1] + 1, np.int64)
    parts[place], origin[place] = np.unique(codes[inside], return_inverse=True)[1] + 1, inside
    runs = runs_of(parts, least_words)
    runs[:, 0] = origin[runs[:, 0]]
    np.add.at(kept, runs[:, 0] + runs[:, 2], 1)
    np.add.at(kept, runs[:, 0] + runs[:, 1], -1)
    return runs, np.cumsum(kept)[:-1] == 0


def _joined(words: Words, stays: np.ndarray) -> pa.Array:
    """Each text's remaining words, joined by one space."""
    held = np.flatnonzero(stays)
    text = words.text_index[held]
    last = np.ones(len(held), bool)
    last[:-1] = text[1:] != text[:-1]
    # The character after a word that isn't its text's last is white space and becomes the space.
    starts, ends = words.starts[held], words.ends[held] + ~last
    taken = np.zeros(len(words.data) + 1, np.int8)
    taken[starts] += 1
    np.subtract.at(taken, ends, 1)
    data = words.data.copy()
    data[words.ends[held][~last]] = 0x20
    sizes = np.bincount(text, weights=ends - starts, minlength=words.count).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data[np.cumsum(taken, dtype=np.int8)[:-1] > 0])]
    return pa.Array.from_buffers(pa.large_string(), words.count, buffers).cast(pa.string())


def collapse_runs(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The runs of each document (doc_id, text) by start and period, and its text without their repeats.

    In ``text`` the words that no run repeats are joined by one space; a word stays if
    it belongs to the first period of every run that it lies in.
    """
    kind = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"))
            runs, stays = _text_runs(words, least_words)
            text = words.text_index[runs[:, 0]]
            start = runs[:, 0] - words.first[text]
            fields = [pa.array(x, pa.int64()) for x in (start, runs[:, 1], runs[:, 2])]
            bounds = np.searchsorted(text, np.arange(words.count + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, fields=list(kind)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed, _joined(words, stays)], ["doc_id", "runs", "text"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, _RUNS)


def run_summaries(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Per document the number of runs, its longest one, and digests of all runs and of the text without repeats."""
    # Of equally long runs, the first one is the greatest.
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS start, -r.period AS period)))")
    found = collapse_runs(documents, least_words).withColumn("longest", longest)
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
