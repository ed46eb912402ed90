"""Approximate neighbours, layouts and the tables drawn from them."""

from __future__ import annotations

import numpy as np
import pytest

from cellforge.operators import graph


@pytest.fixture(scope="module")
def groups(spark):
    """Six groups of cells in ten dimensions, in two samples, and a cell of its own."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 10)) * 4
    rows = [(s, f"c{i:04d}", (centres[i % 6] + rng.normal(size=10)).tolist()) for s, n in (("a", 900), ("b", 120)) for i in range(n)]
    return spark.createDataFrame([*rows, ("c", "only", [1.0] * 10)], "sample string, barcode string, vec array<double>").cache()


def neighbours(table) -> dict:
    found = {}
    for r in table.collect():
        found.setdefault((r["sample"], r.barcode), set()).add(r.neighbor)
    return found


def test_approximate_search_finds_nine_of_ten_neighbours(spark, groups):
    exact = neighbours(graph.knn(groups, 20))
    near = neighbours(graph.knn_approx(groups, 20, list_size=30, probes=8))
    assert near.keys() == exact.keys()
    assert sum(len(near[c] & exact[c]) for c in exact) >= 0.9 * sum(map(len, exact.values()))
    assert all(c[1] in near[c] for c in near)
