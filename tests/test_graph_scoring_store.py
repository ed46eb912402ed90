"""Neighbour graphs, clustering, gene-set scores, simulated pairs and the matrix store."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellforge.operators import graph
from cellforge.sources import store

DROPLETS = "sample string, matrix string, barcode string, indices array<int>, data array<double>"


def test_snn_weights_and_pruning(spark):
    # Two cells with 20 neighbours each (themselves included), sharing exactly s of them.
    def table(shared: int):
        rows = []
        for cell, prefix in (("a", "x"), ("b", "y")):
            nbrs = [f"s{i}" for i in range(shared)] + [f"{prefix}{i}" for i in range(20 - shared)]
            rows += [("u", cell, n, i + 1, 0.0) for i, n in enumerate(nbrs)]
        return spark.createDataFrame(
            rows, "sample string, barcode string, neighbor string, rank int, distance double"
        )

    two = graph.snn_graph(table(2)).filter("src = 'a' AND dst = 'b'").collect()
    three = graph.snn_graph(table(3)).filter("src = 'a' AND dst = 'b'").collect()
    assert two == []
    assert three[0].weight == pytest.approx(0.081081, abs=1e-6)


def test_snn_pairs_are_counted_as_numbers_where_they_are_spread_out(spark, capsys):
    rng = np.random.default_rng(3)
    names = [f"c{i:02}" for i in range(60)]
    # Lists of 20 cells each, with c00 in nearly all of them; two units with the same barcodes.
    lists = {(u, c): {c, "c00", *rng.choice(names[:: 1 + (u == "v")], 18, replace=False)} for u in "uv" for c in names}
    rows = [(u, c, n, i + 1, 0.0) for (u, c), near in lists.items() for i, n in enumerate(sorted(near))]
    table = spark.createDataFrame(rows, "sample string, barcode string, neighbor string, rank int, distance double")
    got = graph.snn_graph(table)
    expected = {}
    for (u, a), near in lists.items():
        for b in names:
            s = len(near & lists[u, b])
            if a != b and s / (40 - s) >= 1 / 15:
                expected[u, a, b] = s / (40 - s)
    found = got.collect()
    assert len(found) == len(expected)
    assert {(r["sample"], r.src, r.dst): r.weight for r in found} == pytest.approx(expected)
    got.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    counting = plan[plan.index("count(1)") : plan.index("explode(others")]
    assert "Exchange" not in counting


def _two_triangles(spark):
    und = [("a", "b"), ("b", "c"), ("a", "c"), ("d", "e"), ("e", "f"), ("d", "f"), ("c", "d")]
    rows = [("u", s, d, 1.0) for s, d in und] + [("u", d, s, 1.0) for s, d in und]
    return spark.createDataFrame(rows, "sample string, src string, dst string, weight double")


def test_louvain_splits_two_triangles(spark):
    edges = _two_triangles(spark)
    labels = {r.barcode: r.cluster for r in graph.louvain(edges).collect()}
    assert labels["a"] == labels["b"] == labels["c"]
    assert labels["d"] == labels["e"] == labels["f"]
    assert labels["a"] != labels["d"]
    assert sorted(set(labels.values())) == [0, 1]
    lab = spark.createDataFrame(
        [("u", n, labels[n]) for n in labels], "sample string, node string, community int"
    )
    q = graph.modularity(edges, lab).first()["modularity"]
    assert q == pytest.approx(0.457143, abs=1e-6)


def test_louvain_finds_planted_clusters_and_keeps_lone_cells(spark):
    import numpy as np

    rng = np.random.default_rng(2)
    size, groups = 15, 6
    rows = []
    for i in range(size * groups):
        for j in range(i):
            if rng.random() < (0.6 if i // size == j // size else 0.02):
                rows += [("u", f"c{i:02d}", f"c{j:02d}", 0.5), ("u", f"c{j:02d}", f"c{i:02d}", 0.5)]
    cells = spark.createDataFrame([("u", "c00"), ("u", "lone"), ("v", "only")], "sample string, barcode string")
    edges = spark.createDataFrame(rows, "sample string, src string, dst string, weight double")
    got = {(r.sample, r.barcode): r.cluster for r in graph.louvain(edges, cells=cells).collect()}
    found = [{got["u", f"c{g * size + i:02d}"] for i in range(size)} for g in range(groups)]
    assert sorted(map(sorted, found)) == [[g] for g in range(groups)]
    assert (got["u", "lone"], got["v", "only"]) == (groups, 0)


def test_markers_against_all_pairs_of_cells(spark):
    from math import erfc, log2, sqrt

    from cellforge.operators import markers

    counts = {"a": [4, 0, 1], "b": [2, 0, 2], "c": [0, 3, 1], "d": [0, 1, 1], "e": [0, 0, 0], "f": [1, 1, 2]}
    clusters = dict(zip(counts, [0, 0, 1, 1, 1, 0]))
    droplets = [
        ("s", "filtered", b, [i for i in range(3) if v[i]], [float(x) for x in v if x]) for b, v in counts.items()
    ]
    features = [("s", "filtered", i, f"g{i}", f"G{i}", "Gene Expression") for i in range(4)]
    got = markers.cluster_markers(
        spark.createDataFrame(droplets, DROPLETS),
        spark.createDataFrame(
            features,
            "sample string, matrix string, feature_idx int, feature_id string, feature string, modality string",
        ),
        spark.createDataFrame(
            [("s", b, c) for b, c in clusters.items()] + [("t", "x", 0)], "sample string, barcode string, cluster int"
        ),
    ).collect()
    assert len(got) == 6
    for r in got:
        x = {b: 1e4 * v[r.feature_idx] / max(sum(v), 1) for b, v in counts.items()}
        inside = [x[b] for b in x if clusters[b] == r.cluster]
        outside = [x[b] for b in x if clusters[b] != r.cluster]
        auc = sum((i > o) + (i == o) / 2 for i in inside for o in outside) / 9
        tied = sum(k**3 - k for k in (list(x.values()).count(v) for v in set(x.values())))
        z = (auc * 9 - 4.5) / sqrt(9 / 12 * (7 - tied / 30))
        assert r.auc == pytest.approx(auc) and r.p_value == pytest.approx(erfc(abs(z) / sqrt(2)))
        assert r.pct_in == sum(v > 0 for v in inside) / 3 and r.pct_out == sum(v > 0 for v in outside) / 3
        assert r.log2_fc == pytest.approx(log2((1 + sum(inside) / 3) / (1 + sum(outside) / 3)))


def test_exact_knn_against_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    pts = rng.normal(size=(60, 3))
    vecs = spark.createDataFrame(
        [("u", f"c{i:02d}", [float(v) for v in p]) for i, p in enumerate(pts)],
        "sample string, barcode string, vec array<double>",
    )
    got = graph.knn(vecs, k=5, block_size=16).collect()
    by = {}
    for r in got:
        by.setdefault(r.barcode, []).append((r.rank, r.neighbor))
    for i, p in enumerate(pts):
        d = np.sqrt(((pts - p) ** 2).sum(1))
        order = sorted(range(60), key=lambda j: (d[j], f"c{j:02d}"))[:5]
        assert [n for _, n in sorted(by[f"c{i:02d}"])] == [f"c{j:02d}" for j in order]


def test_store_upsert_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "store")
    first = [("s", "filtered", "a", [0, 2], [1.0, 3.0]), ("s", "raw", "a", [], [])]
    second = [("s", "filtered", "a", [0, 2], [1.0, 3.0]), ("t", "filtered", "b", [1], [5.0])]
    store.upsert_matrices(spark, spark.createDataFrame(first + first, DROPLETS), path)
    store.upsert_matrices(spark, spark.createDataFrame(second, DROPLETS), path)
    store.upsert_matrices(spark, spark.createDataFrame(second, DROPLETS), path)
    rows = sorted(store.read_store(spark, path).collect(), key=lambda r: (r.sample, r.matrix))
    assert [(r.sample, r.matrix, r.barcode, r.n_stored, r.total) for r in rows] == [
        ("s", "filtered", "a", 2, 4.0),
        ("s", "raw", "a", 0, 0.0),
        ("t", "filtered", "b", 1, 5.0),
    ]
    assert store.read_store(spark, path).agg(F.count("*")).first()[0] == 3


def test_large_graphs_shrink_in_rounds_to_the_same_clusters(spark, monkeypatch):
    rows = []
    for i in range(40):
        for j in range(40):
            if i != j and (i // 10 == j // 10 or (i % 10 == 0 and j % 10 == 0)):
                rows.append(("s", f"c{i:02d}", f"c{j:02d}", 1.0 if i // 10 == j // 10 else 0.1))
    edges = spark.createDataFrame(rows, "sample string, src string, dst string, weight double")

    def groups() -> set:
        found = {}
        for r in graph.louvain(edges).collect():
            found.setdefault(r.cluster, set()).add(r.barcode)
        return {frozenset(g) for g in found.values()}

    expected = {frozenset(f"c{10 * g + i:02d}" for i in range(10)) for g in range(4)}
    assert groups() == expected
    monkeypatch.setattr(graph, "LOCAL_LINKS", 100)
    assert groups() == expected
