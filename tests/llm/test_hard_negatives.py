"""Hard negatives against a search of all rows, with ties and odd rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from xmlyard.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)


def expected(rows, every=10):
    known = [
        (i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for i, label, v in (r for r in known if r[0] % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in known)
        for minus, p, _ in [s for s in scored if s[2] == label and s[1] != i][:5]:
            near = [(j, -s) for s, j, other in scored if other != label and 30 * -minus <= 100 * -s <= 90 * -minus][:10]
            out += [(i, p, n, j, -minus, s) for n, (j, s) in enumerate(near, 1)]
    return sorted(out)


def mined(df, every=10):
    return sorted(tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % every == 0).collect())


@pytest.fixture
def small_pages(monkeypatch):
    """Several pages and boxes from few rows."""
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "HELD", 1_500)


def test_equals_search_of_all_rows(spark, small_pages):
    rnd = random.Random(3)
    point = lambda: [float(rnd.choice([-0.5, 0.0, 0.25, 0.5, 0.75])) for _ in range(6)]
    rows = [(i, rnd.randrange(3), point()) for i in range(700)]
    got = mined(vectors(spark, rows))
    assert got and got == expected(rows)


def test_odd_rows(spark):
    rnd = random.Random(4)
    point = lambda: [rnd.random() for _ in range(4)]
    rows = [(i, i % 3, point()) for i in range(60)] + [(100 + i, 1, [0.5] * 4) for i in range(30)]
    odd = [(200, None, point()), (210, 1, None), (220, 1, [0.1, None, 0.2, 0.3]), (230, 2, [0.1, math.nan, 0.2, 0.3]), (240, 2, [0.1, math.inf, 0.2, 0.3])]
    too_short = [(250, 1, [0.5]), (260, 2, []), (None, 1, point())]
    stored = [(i, label, v and [float(np.float32(x)) if x is not None else None for x in v]) for i, label, v in rows + odd]
    assert mined(vectors(spark, stored + too_short)) == expected(stored)


def test_no_rows_and_no_anchors(spark):
    assert mined(vectors(spark, [])) == []
    assert mined(vectors(spark, [(1, 1, [0.5]), (2, 2, [0.5])])) == []
    assert mined(vectors(spark, [(10, 1, [0.5]), (2, 2, [0.5])])) == []


def test_large_numbers_stay_exact(spark):
    rows = [(0, 1, [2.0**21, 1.0]), (1, 1, [2.0**21, 2.0]), (2, 2, [2.0**20, 1.0]), (3, 2, [2.0**20, 2.0])]
    assert mined(vectors(spark, rows)) == expected(rows)


def test_tiles_hold_every_row_once():
    points = np.random.default_rng(1).integers(0, 5, (5_000, 3))
    pages = list(hard_negatives.tiles(points, np.arange(5_000), np.arange(3)))
    assert sorted(np.concatenate(pages).tolist()) == list(range(5_000))
    assert max(map(len, pages)) <= hard_negatives.PAGE
