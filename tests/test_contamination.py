"""Contamination estimates and fitted hashtag cutoffs on made-up counts."""

from __future__ import annotations

import numpy as np
import pytest
from cellforge.plans import jobs
from cellforge.sources.tables import TABLE_SCHEMAS

COUNTS = "sample string, barcode string, feature string, value double"
LABELS = "sample string, barcode string, cluster int"


def _cells(rho: float, groups: int = 8, size: int = 60):
    """Cells of ``groups`` types with 10 genes of their own each and 60 shared ones, and background of share rho."""
    rng = np.random.default_rng(8)
    own = 10
    profiles = np.zeros((groups, groups * own + 60))
    for g in range(groups):
        profiles[g, g * own : (g + 1) * own] = 5
        profiles[g, groups * own :] = 0.5
    profiles /= profiles.sum(1, keepdims=True)
    soup = profiles.mean(0)
    rows, labels = [], []
    for c in range(groups * size):
        g = c % groups
        x = rng.poisson(300 * ((1 - rho) * profiles[g] + rho * soup))
        rows += [("s", f"c{c:03d}", f"g{i:03d}", float(v)) for i, v in enumerate(x) if v]
        labels.append(("s", f"c{c:03d}", g))
    return rows, labels, [("s", f"g{i:03d}", float(b)) for i, b in enumerate(soup)]


def test_counts_for_markers_are_spread_out_when_read(spark, tmp_path, monkeypatch, capsys):
    rows = [("s", "filtered", f"c{i}", [0, 1], [1.0, 2.0]) for i in range(4)]
    droplets = spark.createDataFrame(rows, TABLE_SCHEMAS["droplet_matrix"])
    genes = [("s", "filtered", i, f"id{i}", f"g{i}", "Gene Expression") for i in range(2)]
    droplets.write.parquet(f"{tmp_path}/droplet_matrix.parquet")
    spark.createDataFrame(genes, TABLE_SCHEMAS["matrix_features"]).write.parquet(f"{tmp_path}/matrix_features.parquet")
    labels = spark.createDataFrame([("s", "c0", 0)], LABELS)
    monkeypatch.setattr(jobs, "find_clusters", lambda *_: labels)
    counts, _ = jobs._early_clusters(spark, str(tmp_path))
    counts.explain()
    assert "Generate" in capsys.readouterr().out  # a stored table would only be scanned
    assert counts.count() == 8
