"""Ruling out pairs of texts that are alike but not enough, without comparing their full sets."""

import numpy as np

from weighline.llm.near_copies import _sets_may_match, parity_sketch


def test_sketches_rule_out_only_texts_that_are_not_similar(spark):
    # Made-up sets: each pair shares a part of its shingles; sizes lie on both sides of a change in sketch length.
    random, rows = np.random.default_rng(5), []
    for size in (3, 60, 70, 250, 300, 500, 530, 4000):
        for kept in (0.8, 0.85, 0.9, 0.95, 1.0):
            for _ in range(5):
                codes = random.integers(0, 2**63, 2 * size, dtype=np.uint64)
                shared = int(size * kept)
                both = codes[:size], np.concatenate([codes[:shared], codes[size : size + int((size - shared) * random.random())]])
                similarity = shared / (size + len(both[1]) - shared)
                sides = [(((len(x),), *(part.tolist() for part in parity_sketch(x)))) for x in both]
                rows.append((*sides, similarity, size))
    side = "struct<text:struct<n_shingles:long>,parity:array<long>,folded:array<long>>"
    pairs = spark.createDataFrame(rows, f"a {side}, b {side}, similarity double, size int")
    found = pairs.select("similarity", "size", _sets_may_match("a", "b", 80).alias("ab"), _sets_may_match("b", "a", 80).alias("ba")).collect()
    assert all(x.ab == x.ba for x in found)
    assert all(x.ab for x in found if x.similarity >= 0.8)
    unlike = [x.ab for x in found if x.similarity < 0.75 and x["size"] >= 250]
    assert len(unlike) > 10 and not any(unlike)


def test_any_number_of_shingles_has_a_sketch():
    for size in (0, 1, 64, 65, 1000):
        whole, folded = parity_sketch(np.arange(size, dtype=np.uint64))
        assert len(whole) == 2 * len(folded) and 64 * len(whole) >= 2 * size
