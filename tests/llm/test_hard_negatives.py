"""Hard negatives against a plain search over all pairs of small made-up vectors."""

import numpy as np
import pytest

from weighline.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, scores string, block int"


def plain(rows: list, positives: int, negatives: int) -> set:
    usable = {i: ([int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label, *_ in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a, (vector, label) in usable.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, w, strict=True)), i, other) for i, (w, other) in usable.items() if i != a and len(w) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            within = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i, _) in enumerate(within[:negatives])}
    return out


@pytest.mark.parametrize(("positives", "negatives", "rows_per_block"), [(5, 3, 4096), (2, 7, 4096), (5, 3, 16)])
def test_matches_a_plain_search(spark, monkeypatch, positives, negatives, rows_per_block):
    monkeypatch.setattr(hn, "ANCHOR_ROWS", rows_per_block)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=8)
    vectors = [(centre + rng.normal(size=8)).round(1).tolist() for _ in range(150)]
    rows = [(i, v, int(rng.integers(0, 4)), "clash", 1) for i, v in enumerate(vectors)]
    # Ties, a vector that many rows share, zeros, one of another length, and vectors that take no part.
    rows += [(i, vectors[0], i % 3, None, None) for i in range(200, 260)] + [(i, [0.0] * 8, i % 2, None, None) for i in range(300, 306)]
    rows += [(400, [1.0], 1, None, None), (405, None, 1, None, None), (410, [None] * 8, 1, None, None), (415, [float("nan")] * 8, 1, None, None)]
    rows += [(420, vectors[1], None, None, None), (None, vectors[1], 1, None, None), (425, [float("inf")] * 8, 1, None, None), (430, [], 1, None, None)]
    frame = spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)
    found = [tuple(r) for r in hn.mine(frame, "vec_id % 5 = 0", positives, negatives).collect()]
    want = plain(rows, positives, negatives)
    assert len(found) == len(set(found)) == len(want)
    assert set(found) == want


def test_no_rows_and_no_anchors(spark):
    assert hn.mine(spark.createDataFrame([], SCHEMA), "vec_id % 5 = 0").count() == 0
    assert hn.mine(spark.createDataFrame([(1, [1.0], 1, None, None), (2, [1.0], 2, None, None)], SCHEMA), "vec_id = 5").count() == 0
