"""Randomised checks: the per-element agreement equals the literal pair join; rounding is exact."""

import datetime as dt
import random
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from weighline.functions.numeric import rounded_ratio, truncated_percent
from weighline.plans import reports as r
from weighline.schemas import WEIGHINGS

AS_OF = dt.datetime(2021, 4, 15, 6, 0)
DAY = dt.date(2021, 4, 14)


def random_history(rng: random.Random, n: int) -> list[tuple]:
    """Invented readings: few elements so pairs repeat, NULLs, both scales, several days."""
    rows = []
    for i in range(1, n + 1):
        element = rng.choice([None, 0, 1, 2, 3, 4, 5])
        scale = rng.choice([48, 49, 49, 22])
        mode = rng.choice([None, 1, 3, 3, 3])
        weight = None if rng.random() < 0.1 else Decimal(rng.randint(90000, 100000)) / 1000
        when = dt.datetime(2021, 4, 13) + dt.timedelta(minutes=rng.randint(0, 3 * 24 * 60))
        rows.append((i, element, scale, mode, weight, Decimal("1.000"), when))
    return rows


def half_up(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute_force(rows, tolerance):
    a = [x for x in rows if x[2] == 48 and x[1] is not None and x[6].date() == DAY]
    b = [x for x in rows if x[2] == 49 and x[1] is not None and x[6] <= AS_OF]
    qualified = set()
    for e in {x[1] for x in a}:
        am = [x[4] for x in a if x[1] == e and x[3] == 3 and x[4] is not None]
        bm = [x[4] for x in b if x[1] == e and x[3] == 3 and x[4] is not None]
        if am and bm and -tolerance <= max(am) - max(bm) <= tolerance:
            qualified.add(e)
    pairs = [(x, y) for x in a if x[1] in qualified for y in b if y[1] == x[1]]
    if not pairs:
        return []
    seen = {x[1] for x in rows if x[2] in (48, 49) and x[1] is not None and x[6].date() == DAY}
    diffs = [x[4] - y[4] for x, y in pairs if x[4] is not None and y[4] is not None]
    avg = half_up(sum(diffs) / len(diffs)) if diffs else None
    return [(DAY, len(pairs), len(seen), half_up(Decimal(100 * len(pairs)) / len(seen)), avg)]


def test_agreement_equals_pair_join_on_random_histories(spark):
    rng = random.Random(7)
    for case in range(12):
        rows = random_history(rng, rng.randint(5, 60))
        tolerance = rng.choice([1, 3, 5])
        got = [tuple(x) for x in r.scale_agreement(spark.createDataFrame(rows, WEIGHINGS), AS_OF, tolerance=tolerance).collect()]
        assert got == brute_force(rows, Decimal(tolerance)), case


def test_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(11)
    # Ratios stay within DECIMAL(10,2), and percentages are of a part of its whole.
    dens = [rng.randint(1, 10**6) for _ in range(300)]
    cases = [(rng.randint(-d * 10**5, d * 10**5), d) for d in dens]
    cases += [(1, 8), (-1, 8), (5, 1000), (-5, 1000), (29, 100), (2, 3), (0, 7), (1, 0)]
    parts = [(rng.randint(0, d), d) for d in dens]
    df = spark.createDataFrame(cases, "num long, den long").select(
        "num", "den",
        rounded_ratio(F.col("num"), F.col("den")).alias("r"),
    )
    for row in df.collect():
        if row.den == 0:
            assert row.r is None
            continue
        exact = Decimal(row.num) / Decimal(row.den)
        want = (abs(exact)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) * (1 if exact >= 0 else -1)
        assert row.r == want, (row.num, row.den)
    pct = spark.createDataFrame(parts + [(29, 100), (2, 3), (0, 0)], "num long, den long").select(
        "num", "den", truncated_percent(F.col("num"), F.col("den")).alias("p")
    )
    for row in pct.collect():
        if row.den == 0:
            assert row.p is None
        else:
            assert row.p == int((Decimal(100 * row.num) / Decimal(row.den)).to_integral_value(rounding=ROUND_DOWN))
