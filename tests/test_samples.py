"""Sample comparison, single-cell variances, tied neighbours and written read-counting tables."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from cellforge.operators import graph
from cellforge.operators.samples import compare_samples
from cellforge.plans import jobs


def test_sample_profiles_are_correlated_over_common_genes(spark):
    lists = {"s": ["A", "B", "B", "C"], "t": ["C", "B", "A", "Z"], "u": ["A", "B"], "empty": ["A"]}
    features = [
        (s, "filtered", i, f"id{i}{g}", g, "Gene Expression") for s, genes in lists.items() for i, g in enumerate(genes)
    ]
    cells = [
        ("s", "b1", [0, 1, 3], [5.0, 1.0, 2.0]),
        ("s", "b1", [0, 1, 3], [5.0, 1.0, 2.0]),
        ("s", "b2", [2], [7.0]),
        ("t", "b1", [0, 2], [3.0, 4.0]),
        ("t", "b3", [3], [9.0]),
        ("u", "b1", [0, 1], [2.0, 2.0]),
        ("empty", "b1", [], []),
    ]
    droplets = [(s, "filtered", b, i, d) for s, b, i, d in cells]
    result = compare_samples(
        spark.createDataFrame([(s,) for s in lists], "sample string"),
        spark.createDataFrame(droplets, "sample string, matrix string, barcode string, indices array<int>, data array<double>"),
        spark.createDataFrame(
            features,
            "sample string, matrix string, feature_idx int, feature_id string, feature string, modality string",
        ),
    )
    got = {(r.sample_a, r.sample_b): tuple(r)[2:] for r in result.collect()}
    def level(n: list[int], total: int) -> np.ndarray:
        return np.log1p(1e6 * np.array(n) / total)

    expected = np.corrcoef(level([5, 1, 2], 15), level([4, 0, 3], 16))[0, 1]
    assert got[("s", "t")] == (3, pytest.approx(expected), 1)
    assert got[("s", "u")] == (2, None, 1) and got[("t", "u")] == (2, None, 1)
    assert len(got) == 3


@pytest.mark.parametrize("block_size", [7, 25, 1000])
def test_identical_cells_list_themselves_and_the_first_others(spark, block_size):
    names = [f"c{i:02d}" for i in range(60)]
    cells = spark.createDataFrame([("u", c, [0.1, 0.7, 0.3]) for c in names], "sample string, barcode string, vec array<double>")
    got: dict[str, list[str]] = {}
    for r in graph.knn(cells, k=5, block_size=block_size).orderBy("barcode", "rank").collect():
        got.setdefault(r.barcode, []).append(r.neighbor)
    assert got == {c: [c, *[x for x in names if x != c][:4]] for c in names}


def test_one_cell_has_no_variance(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = jobs.gene_summary(spark, tables).where("variance is null").select("sample").distinct().collect()
    cells = jobs.cell_metrics(spark, tables).groupBy("sample").count().where("count < 2").collect()
    assert {r.sample for r in cells} <= {r.sample for r in rows}


def test_read_counting_leaves_its_tables(spark, data_root):
    tables = str(data_root / "sf0.001")
    raw = jobs.count_umis(spark, tables)
    assert raw.inputFiles() and all("sample=" in f for f in raw.inputFiles())
    pairs = jobs.read_fastq(spark, tables)
    folder = Path(urlparse(pairs.inputFiles()[0]).path.partition("/pairs/")[0])
    assert pairs.count() > 0 and (folder / "quarantine" / "_SUCCESS").exists()
