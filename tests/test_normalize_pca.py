"""PCA of variable-gene residuals checked against an independent NumPy calculation."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cellforge.functions.joins import materialize
from cellforge.operators import embed, expression
from cellforge.plans import jobs


def _numpy_pca(tables_dir: str, theta: float = 100.0, n_top: int = 3000, n_comp: int = 50):
    drops = pq.read_table(f"{tables_dir}/droplet_matrix.parquet").to_pandas()
    feats = pq.read_table(f"{tables_dir}/matrix_features.parquet").to_pandas()
    drops = drops[drops.matrix == "filtered"].drop_duplicates(["sample", "barcode"])
    genes = feats[(feats.matrix == "filtered") & (feats.modality == "Gene Expression")]
    out = {}
    for sample, cells in drops.groupby("sample"):
        g = genes[genes["sample"] == sample].sort_values("feature_idx")
        pos = {fi: i for i, fi in enumerate(g.feature_idx)}
        names = g.feature.to_numpy()
        idx = g.feature_idx.to_numpy()
        x = np.zeros((len(cells), len(g)))
        for r, (ind, dat) in enumerate(zip(cells["indices"], cells["data"])):
            for i, v in zip(ind, dat):
                if i in pos:
                    x[r, pos[i]] = v
        n = x.shape[0]
        n_c = x.sum(axis=1)
        keep = (x > 0).sum(axis=0) >= 5
        p = x.sum(axis=0)[keep] / n_c.sum()
        mu = np.outer(n_c, p)
        sd = np.sqrt(mu + mu * mu / theta)
        with np.errstate(invalid="ignore", divide="ignore"):
            z = np.where(mu > 0, (x[:, keep] - mu) / sd, 0.0)
        var = np.clip(z, -np.sqrt(n), np.sqrt(n)).var(axis=0, ddof=1)
        order = sorted(
            range(len(var)), key=lambda j: (-round(var[j], 9), names[keep][j], idx[keep][j])
        )[:n_top]
        zc = np.clip(z[:, order], -np.sqrt(n / 30), np.sqrt(n / 30))
        r = zc - zc.mean(axis=0)
        vals, vecs = np.linalg.eigh(r.T @ r / (n - 1))
        o = np.argsort(vals)[::-1][: min(n_comp, n - 1, len(order))]
        vals, vecs = vals[o], vecs[:, o]
        for j in range(vecs.shape[1]):
            if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
                vecs[:, j] *= -1
        scores = r @ vecs
        if len(o):
            out[sample] = (list(cells.barcode), np.sqrt(np.maximum(vals, 0)), scores)
    return out


@pytest.mark.parametrize("dataset", ["sf0.001"])
def test_pca_matches_numpy(spark, data_root, dataset):
    tables_dir = str(data_root / dataset)
    expected = _numpy_pca(tables_dir)
    got = jobs.pca(spark, tables_dir).toPandas()
    assert set(got["sample"]) == set(expected)
    for sample, (barcodes, sdev, scores) in expected.items():
        g = got[got["sample"] == sample]
        k = len(sdev)
        assert g["k"].max() == k
        gaps = np.abs(np.diff(np.concatenate([[np.inf], sdev**2, [-np.inf]])))
        distinct = [j for j in range(k) if min(gaps[j], gaps[j + 1]) > 1e-6 * max(1.0, sdev[0] ** 2)]
        by = g.pivot(index="barcode", columns="k", values="score").loc[barcodes]
        sd = g.groupby("k")["sdev"].first().sort_index().to_numpy()
        np.testing.assert_allclose(sd, sdev, rtol=1e-6, atol=1e-8)
        for j in distinct:
            np.testing.assert_allclose(by[j + 1].to_numpy(), scores[:, j], rtol=1e-5, atol=1e-6)


def test_pca_scores_have_stated_variance(spark, data_root):
    got = jobs.pca(spark, str(data_root / "sf0.001")).toPandas()
    for (_, _), g in got.groupby(["sample", "k"]):
        assert abs(g["score"].std(ddof=1) - g["sdev"].iloc[0]) <= 1e-6 * max(1, g["sdev"].iloc[0])
        assert abs(g["score"].mean()) < 1e-8 * max(1, g["sdev"].iloc[0]) * len(g)


def test_pearson_residual_example(spark):
    from pyspark.sql import functions as F

    from cellforge.operators.normalize import pearson_z

    df = spark.createDataFrame([(0.0,), (6.0,)], "x double")
    got = [r.z for r in df.select(pearson_z(F.col("x"), F.lit(2.0), theta=2.0).alias("z")).collect()]
    assert got == pytest.approx([-1.0, 2.0])
    assert pd.notna(got[0])


@pytest.mark.parametrize("job", [jobs.pearson_residuals, jobs.regress_out])
def test_dense_residuals_are_not_shuffled(spark, data_root, capsys, job):
    job(spark, str(data_root / "sf0.001")).explain()
    after_residuals = capsys.readouterr().out.split("FlatMapCoGroupsInPandas")[0]
    assert "Generate" in after_residuals
    assert not any(step in after_residuals for step in ("Exchange", "Join", "Window"))


def _bytes(folder):
    return sum(f.stat().st_size for f in Path(folder.removeprefix("file:")).rglob("*") if f.is_file())


def test_long_counts_are_stored_without_repeating_their_names(spark):
    folder = spark.sparkContext.getCheckpointDir()
    rows = spark.range(200_000).selectExpr("'a sample with a name' AS sample", "concat('cell', id div 1000) AS barcode", "int(id % 1000) AS feature_idx")
    before = _bytes(folder)
    assert materialize(rows).count() == 200_000
    assert _bytes(folder) - before < 200_000 * 10


def test_components_need_no_stored_dense_vectors(spark):
    folder, n_cells, n_genes = spark.sparkContext.getCheckpointDir(), 300, 1500
    rng = np.random.default_rng(1)
    cells = [("s", "filtered", f"c{i:03}", sorted(map(int, rng.choice(n_genes, 40, replace=False))), [1.0 + i % 3] * 40) for i in range(n_cells)]
    droplets = spark.createDataFrame(cells, "sample string, matrix string, barcode string, indices array<int>, data array<double>")
    genes = [("s", "filtered", i, f"g{i}", f"g{i}", "Gene Expression") for i in range(n_genes)]
    features = spark.createDataFrame(genes, "sample string, matrix string, feature_idx int, feature_id string, feature string, modality string")
    data = expression.expression(droplets, features)
    before = _bytes(folder)
    vectors = expression.residual_vectors(data)
    whole = embed.principal_components(vectors, 5)
    scores = materialize(embed.score_rows(vectors, whole))
    assert scores.count() == n_cells
    assert _bytes(folder) - before < n_cells * n_genes * 4
    parts = embed.principal_components(vectors, 5, cells_per_chunk=100, small_unit=10)
    for a, b in zip(whole.orderBy("k").collect(), parts.orderBy("k").collect(), strict=True):
        assert np.isclose(a.eigenvalue, b.eigenvalue) and np.allclose(a.loading, b.loading, atol=1e-6)


def test_components_of_one_chunk_are_found_in_one_task(spark, monkeypatch):
    rng = np.random.default_rng(2)
    cells = [("s", f"c{i:02}", [int(x) for x in sorted(rng.choice(30, 8, replace=False))], [1.0] * 8, 60, 0) for i in range(60)]
    table = spark.createDataFrame(cells, "sample string, barcode string, indices array<int>, data array<double>, n_cells bigint, chunk int")
    models = spark.createDataFrame([("s", list(range(30)))], "sample string, idx array<int>")

    def make(rows, model):
        x = np.zeros((len(rows), 30))
        for i, at in enumerate(rows["indices"]):
            x[i, at] = 1
        return x - 8 / 30

    shared = []

    def per_chunk(cells, models, run, schema):
        if "row array" in schema:  # parts of a gene by gene matrix, to be added up by others
            shared.append(cells.count())
        return expression.per_chunk(cells, models, run, schema)

    monkeypatch.setattr(embed, "per_chunk", per_chunk)
    vectors = expression.Vectors(table, models, make)
    one_task = embed.principal_components(vectors, 4, cells_per_chunk=60, small_unit=10)
    assert shared == [0]
    for a, b in zip(one_task.orderBy("k").collect(), embed.principal_components(vectors, 4).orderBy("k").collect(), strict=True):
        assert np.isclose(a.eigenvalue, b.eigenvalue) and np.allclose(a.loading, b.loading, atol=1e-6)
