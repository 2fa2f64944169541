"""Removal of repeated passages against a plain search on small made-up texts."""

import numpy as np
import pytest

from weighline.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, start long, seed string"


def plain(texts: dict, least: int) -> dict:
    """Bytes that stay and the removed parts, from a dictionary of all strings of the length."""
    first, out = {}, {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        hit = np.zeros(len(data) + 1, bool)
        for s in range(len(data) - least + 1):
            if first.setdefault(data[s : s + least], i) < i:
                hit[s : s + least] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(int)]))).tolist()
        out[i] = (bytes(b for b, h in zip(data, hit, strict=False) if not h), list(zip(edges[::2], edges[1::2], strict=True)))
    return out


def check(spark, texts: dict, least: int = 50):
    frame = spark.createDataFrame([(i, t, 1, "clash") for i, t in texts.items()], SCHEMA).repartition(3)
    rows = rp.remove_repeats(frame, least).collect()
    want = plain(texts, least)
    assert len(rows) == len(texts)
    for r in rows:
        assert (bytes(r.kept), [(x.start, x.start + x.length) for x in r.removed]) == want[r.doc_id], r.doc_id
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())


def passages() -> dict:
    """Made-up texts that share words, lines, passages of 49 to 300 bytes, edges and whole copies."""
    rng = np.random.default_rng(5)
    words = np.array([f"wörd{i}" for i in range(60)])
    base = [" ".join(rng.choice(words, 80)) for _ in range(6)]
    texts = {}
    for i in range(60):
        own = " ".join(rng.choice(words, int(rng.integers(0, 60))))
        b, n = base[int(rng.integers(6))], int(rng.integers(20, 300))
        s = int(rng.integers(0, len(b) - n))
        texts[i] = own + b[s : s + n] + " ".join(rng.choice(words, 10))
    return texts | {60: None, 61: "", 62: texts[3], 63: texts[3] + "x", 64: "a" * 49, 65: "a" * 50, 66: "a" * 500, 67: "ab" * 300, 68: base[0] * 40}


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_repeats_match_a_plain_search(spark, monkeypatch, crowd):
    monkeypatch.setattr(rp, "MOST_STRETCHES", crowd)
    check(spark, passages())


def test_texts_longer_than_a_piece(spark):
    rng = np.random.default_rng(8)
    long = " ".join(rng.choice(np.array([f"w{i}" for i in range(900)]), rp.PIECE_BYTES // 4))
    assert len(long) > rp.PIECE_BYTES
    check(spark, {1: long[rp.PIECE_BYTES - 200 : rp.PIECE_BYTES + 200], 2: long, 3: "new " + long[500:]})


def test_other_lengths_and_no_rows(spark):
    check(spark, passages(), 31)
    with pytest.raises(ValueError, match="longer"):
        rp.repeats(spark.createDataFrame([], SCHEMA), 10)
    assert rp.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    text = passages()[5] * 2
    frame = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    left = sorted((r.doc_id or 0, len(r.kept)) for r in rp.remove_repeats(frame).collect())
    size = len(text.encode())
    assert left == [(0, size), (0, size), (1, size), (1, size), (2, 0)]


def test_suffixes_are_sorted_within_groups():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 600).astype(np.uint8)
    starts = rng.permutation(560)
    group = rng.integers(0, 5, 560)
    order, equal = rp.sort_suffixes(data, starts, group, 12)
    keys = [(group[i], data[starts[i] : starts[i] + 12].tobytes()) for i in order]
    assert keys == sorted(keys)
    assert equal.tolist() == [False] + [a == b for a, b in zip(keys, keys[1:], strict=False)]
