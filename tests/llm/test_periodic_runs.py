"""Runs of repeated words against a plain search on small made-up texts."""

import hashlib

import numpy as np
import pytest

from weighline.llm import periodic_runs as pr


def plain_runs(words: list, least: int) -> list:
    """All runs, from every period at every place."""
    n, found = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j - i >= q and (i, j + q) not in found:
                found[i, j + q] = q
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items() if e - s >= max(least, 2 * q))


def kept(words: list, runs: list) -> list:
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def fibonacci(n: int) -> list:
    a, b = ["a"], ["a", "b"]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def test_lyndon_words_are_the_longest():
    rng = np.random.default_rng(1)
    for size in range(1, 40):
        codes = rng.integers(1, 4, size)
        text = codes.tolist()
        want = [max(e - i for e in range(i + 1, size + 1) if all(text[i:e] < text[k:e] for k in range(i + 1, e))) for i in range(size)]
        assert pr.lyndon_lengths(codes).tolist() == want
    assert pr.lyndon_lengths(np.array([1, 2, 0, 2, 3])).tolist()[3:] == [2, 1]


@pytest.mark.parametrize("least", [4, 12])
def test_runs_match_a_plain_search(spark, least):
    rng = np.random.default_rng(4)
    texts = [fibonacci(150), ["x"] * 40, [], ["one"], ["a", "b"] * 6, ["a", "b", "c", "d"] * 3 + ["a"], [f"w{i}" for i in range(30)] * 3]
    for _ in range(60):
        own = [str(x) for x in rng.integers(0, int(rng.integers(2, 30)), int(rng.integers(0, 90)))]
        unit = [str(x) for x in rng.integers(0, 9, int(rng.integers(1, 14)))]
        texts.append(own + unit * int(rng.integers(0, 6)) + unit[:3] + own[:20])
    rows = [(i, "\t " + " \n".join(t) + " " * (i % 2), "clash") for i, t in enumerate(texts)] + [(900, None, None), (900, None, None), (None, "z " * 15, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    found = {r.doc_id: r for r in pr.collapse_runs(frame, least).collect()}
    assert frame.count() == len(rows) == pr.collapse_runs(frame, least).count()
    for i, words in enumerate(texts):
        want = plain_runs(words, least)
        assert [tuple(x) for x in found[i].runs] == want, (i, words)
        assert found[i].text == " ".join(kept(words, want))
    assert (found[900].runs, found[900].text, found[None].text) == ([], "", "z")


def test_summaries(spark):
    rows = [(1, "a b " * 8 + "c " + "d e f g " * 4), (2, "no run here"), (3, None)]
    found = {r.doc_id: r for r in pr.run_summaries(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    one = found[1]
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 16, 2, 8000)
    assert one.runs_sha256 == hashlib.sha256(b"0,16,2\n17,16,4\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d e f g").hexdigest()
    for i, text in ((2, b"no run here"), (3, b"")):
        assert tuple(found[i])[1:6] == (0, None, None, None, None)
        assert (found[i].runs_sha256, found[i].collapsed_sha256) == (hashlib.sha256(b"").hexdigest(), hashlib.sha256(text).hexdigest())
    assert pr.run_summaries(spark.createDataFrame([], "doc_id long, text string")).count() == 0
