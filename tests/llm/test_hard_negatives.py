"""Hard negatives against a loop over all pairs, with ties, repeated vectors and unusable rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebook.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score int, rank string"


def expected(rows, scale, positives, negatives, low, high):
    usable = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for a, own, anchor in usable:
        if a % 10:
            continue
        found = sorted((-sum(x * y for x, y in zip(anchor, v)), i, label) for i, label, v in usable)
        for p, positive, _ in [r for r in found if r[2] == own and r[1] != a][:positives]:
            fits = [(n, i) for n, i, label in found if label != own and low * -p <= -100 * n <= high * -p]
            want += [(a, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(fits[:negatives])]
    return sorted(want)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [[round(rng.gauss(0.3, 1), 2) for _ in range(6)] for _ in range(40)]
    found = [(i, rng.randint(0, 2), np.float32(rng.choice(made)).tolist()) for i in range(300)]
    found += [(300, 1, None), (310, None, made[0]), (None, 1, made[1]), (320, 1, [math.nan] * 6), (330, 1, [math.inf] * 6),
              (340, 1, [None] * 6), (350, 1, []), (360, 2, [0.5, 0.25])]
    return found


@pytest.mark.parametrize("anchors, components", [(128, 4_000_000), (3, 100)])
def test_hard_negatives_equal_a_loop(monkeypatch, spark, rows, anchors, components):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "COMPONENTS", components)
    df = spark.createDataFrame([(*row, 7, "clash") for row in rows], SCHEMA).repartition(5)
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, positives=4, negatives=6)
    assert sorted(map(tuple, found.collect())) == expected(rows, 256, 4, 6, 30, 90)


def test_scores_beyond_doubles_stay_exact():
    rng = random.Random(1)
    a, b = ([[float(rng.randrange(2 ** 26)) for _ in range(4)] for _ in range(n)] for n in (3, 5))
    want = [[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a]
    assert hard_negatives.scores(np.array(a), np.array(b)).tolist() == want


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
