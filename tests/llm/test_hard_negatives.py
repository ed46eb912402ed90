from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellforge.llm import hard_negatives as hn


def expected(rows: list[tuple]) -> set[tuple]:
    """Every pair scored by a plain product; the first row of an id counts."""
    good = {}
    for i, vector, label in sorted(r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all()):
        good.setdefault(i, (label, np.floor(np.array(vector, "f4").astype(float) * 256).astype(int)))
    out = set()
    for i in (i for i in good if i % 10 == 0):
        label, own = good[i]
        scored = sorted((-int(own @ v), j, other) for j, (other, v) in good.items() if j != i and len(v) == len(own))
        for score, j, _ in [x for x in scored if x[2] == label][:5]:
            under = [(-s, k) for s, k, other in scored if other != label and -80 * score <= -100 * s <= -100 * score][:5]
            out |= {(i, j, rank, k, -score, s) for rank, (s, k) in enumerate(under, 1)}
    return out


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(hn, "ANCHORS", 16)
    monkeypatch.setattr(hn, "CANDIDATES", 50)


def frame(spark, rows):
    made = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, rank string")
    return made.withColumn("parts", hn.whole_parts(F.col("embedding")))


def test_negatives_equal_those_of_all_pairs(spark, small_blocks):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=11) / 3).round(1).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    rows += [(1000 + i, rows[10][1], i % 2) for i in range(60)]  # many equal vectors, so many ties
    rows += [(2000, None, 1), (2010, [1.0] * 11, None), (2020, [float("nan")] * 11, 1), (2030, [None] * 11, 1)]
    rows += [(2040, [float("inf")] * 11, 1), (2050, [1.0, 2.0], 1), (2051, [1.0, 1.0], 1), (2052, [1.0, 1.0], 2), (2060, [], 1)]
    got = hn.hard_negatives(frame(spark, rows + rows[:3]), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == expected(rows)
    assert hn.hard_negatives(frame(spark, rows).limit(0), F.col("vec_id") % 10 == 0).count() == 0


@pytest.mark.parametrize("size", [1, 200, 100_000])
def test_lookups_give_exact_products(size):
    rng = np.random.default_rng(size)
    rows, anchors = rng.integers(-size, size + 1, (70, 19)), rng.integers(-size, size + 1, (9, 19))
    assert (hn.inner_products(rows, anchors) == rows @ anchors.T).all()


def test_products_beyond_64_bits_are_refused():
    with pytest.raises(OverflowError):
        hn.inner_products(np.full((2, 3), 2**40), np.full((1, 3), 2**20))
