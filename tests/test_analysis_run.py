"""Whole runs: stored stages, restarts, merged samples and exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellforge.config import load_run_config
from cellforge.plans import analysis, jobs
from cellforge.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root) -> Tables:
    return Tables(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def finished(spark, tables, tmp_path_factory):
    """A whole run."""
    config = load_run_config(tables.params, jobs.STUDY_RUN)
    run = analysis.Run(spark, tables, config, str(tmp_path_factory.mktemp("run")))
    return run, run.tables()


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_stopped_run_resumes_to_the_same_result(spark, tables, finished, tmp_path):
    whole, results = finished
    assert len(whole.stage.computed) == len(set(whole.stage.computed))
    stopped = analysis.Run(spark, tables, whole.config, str(tmp_path))
    stopped.doublets.count()
    resumed = analysis.Run(spark, tables, whole.config, str(tmp_path))
    found = resumed.tables()
    assert not set(stopped.stage.computed) & set(resumed.stage.computed)
    for name in ("doublet_classes", "cell_qc", "clusters"):
        assert same(found[name], results[name]), name


def test_filters_take_effect(finished):
    _, results = finished
    cells = results["cells"].select("sample", "barcode")
    kept = results["cell_qc"].where("qc_pass").select("sample", "barcode")
    assert same(cells, kept)
    assert results["doublet_classes"].where("class = 'doublet'").join(cells, ["sample", "barcode"]).isEmpty()


def test_export_reads_back_with_matching_cells(finished, tmp_path):
    units = finished[0].units
    written = analysis.export_bundle(units, str(tmp_path))
    cells = written["cells"]
    assert same(cells.select("sample", "barcode", "cluster"), units.clusters.select("sample", "barcode", "cluster"))
    assert cells.select("sample", "column").distinct().count() == cells.count()
    sums = written["counts"].groupBy("sample", "column").agg(F.round(F.sum("value"), 6).alias("n")).join(cells, ["sample", "column"])
    direct = units.droplets.select("sample", "barcode", F.round(F.aggregate("data", F.lit(0.0), lambda a, x: a + x), 6).alias("n"))
    off = sums.join(direct.withColumnRenamed("n", "m"), ["sample", "barcode"]).where(F.abs(F.col("n") - F.col("m")) > 1e-4)
    assert off.isEmpty()


def test_merged_samples_are_one_unit_over_all_gene_names(spark):
    genes = [(s, "filtered", i, f"id{i}", n, "Gene Expression") for s, names in (("a", "xyz"), ("b", "zyw")) for i, n in enumerate(names)]
    cells = [("a", "filtered", "c", [0, 2], [1.0, 3.0]), ("b", "filtered", "c", [0], [5.0]), ("b", "filtered", "d", [], [])]
    features, droplets = analysis.merged(
        spark.createDataFrame(genes, "sample string, matrix string, feature_idx int, feature_id string, feature string, modality string"),
        spark.createDataFrame(cells, "sample string, matrix string, barcode string, indices array<int>, data array<double>"),
    )
    names = {r.feature_idx: r.feature for r in features.collect()}
    assert sorted(names.values()) == ["w", "x", "y", "z"]
    found = {r.barcode: {names[i]: v for i, v in zip(r.indices, r.data)} for r in droplets.collect()}
    assert found == {"a_c": {"x": 1.0, "z": 3.0}, "b_c": {"z": 5.0}, "b_d": {}}
