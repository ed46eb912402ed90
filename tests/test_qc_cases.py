"""Hand-sized cases for the matrix and QC operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellforge.config import TEMPLATE_THRESHOLDS, Thresholds
from cellforge.operators import qc
from cellforge.sources import matrices

DROPLETS = "sample string, matrix string, barcode string, indices array<int>, data array<double>"
FEATURES = (
    "sample string, matrix string, feature_idx int, feature_id string, feature string, modality string"
)
MANIFEST = (
    "sample string, file_path string, chemistry string, antibody_capture boolean, antigen_capture boolean"
)
GE = "Gene Expression"


def _features(spark, rows):
    return spark.createDataFrame(rows, FEATURES)


def test_metrics_mito_share_is_case_sensitive(spark):
    feats = _features(
        spark,
        [
            ("s", "filtered", 0, "g0", "MT-A", GE),
            ("s", "filtered", 1, "g1", "B", GE),
            ("s", "filtered", 2, "g2", "mt-c", GE),
            ("s", "filtered", 3, "g3", "MTRX", GE),
        ],
    )
    drops = spark.createDataFrame(
        [("s", "filtered", "c1", [0, 1, 2], [5.0, 10.0, 5.0])], DROPLETS
    )
    r = qc.cell_qc_metrics(drops, feats).collect()[0]
    assert (r.n_count, r.n_feature, r.pct_mt) == (20.0, 3, 25.0)


def test_empty_cell_has_null_share_and_fails_qc(spark):
    feats = _features(spark, [("s", "filtered", 0, "g0", "A", GE)])
    drops = spark.createDataFrame([("s", "filtered", "c1", [], [])], DROPLETS)
    m = qc.cell_qc_metrics(drops, feats)
    r = m.collect()[0]
    assert (r.n_count, r.n_feature, r.pct_mt) == (0.0, 0, None)
    assert qc.qc_filter(m).count() == 0


@pytest.mark.parametrize(
    "n_count,n_feature,pct_mt,kept",
    [
        (1000.0, 300, 1.0, False),
        (30000.0, 300, 1.0, False),
        (5000.0, 250, 1.0, False),
        (5000.0, 50000, 1.0, False),
        (5000.0, 300, 25.0, False),
        (1001.0, 251, 24.999, True),
    ],
)
def test_every_bound_is_strict(spark, n_count, n_feature, pct_mt, kept):
    m = spark.createDataFrame(
        [("s", "c", n_count, n_feature, pct_mt)],
        "sample string, barcode string, n_count double, n_feature bigint, pct_mt double",
    )
    assert (qc.qc_filter(m, TEMPLATE_THRESHOLDS).count() == 1) is kept


def test_repeated_rows_count_once(spark):
    feats = _features(spark, [("s", "filtered", 0, "g0", "A", GE)])
    row = ("s", "filtered", "c1", [0], [7.0])
    drops = spark.createDataFrame([row, row], DROPLETS)
    rows = qc.cell_metrics(drops, feats).collect()
    assert len(rows) == 1 and rows[0].n_count == 7.0


def test_repeated_names_get_suffixes(spark):
    feats = _features(
        spark,
        [
            ("s", "filtered", 0, "a0", "A", GE),
            ("s", "filtered", 1, "a1", "A", GE),
            ("s", "filtered", 2, "b", "B", GE),
            ("s", "filtered", 3, "a2", "A", GE),
        ],
    )
    names = {
        r.feature_idx: r.unique_feature for r in matrices.unique_feature_names(feats).collect()
    }
    assert names == {0: "A", 1: "A.1", 2: "B", 3: "A.2"}


def test_frp_alignment_uses_feature_lists_not_counts(spark):
    manifest = spark.createDataFrame(
        [("frp", "p/", "FRP", False, None), ("v3", "q", "SC3Pv3", False, False)], MANIFEST
    )
    rows = []
    for sample in ("frp", "v3"):
        rows += [
            (sample, "raw", 0, "a", "A", GE),
            (sample, "raw", 1, "b", "B", GE),
            (sample, "raw", 2, "c", "C", GE),
            (sample, "filtered", 0, "a", "A", GE),
            (sample, "filtered", 1, "b", "B", GE),
        ]
    got = matrices.aligned_raw_features(manifest, _features(spark, rows))
    kept = {(r.sample, r.feature) for r in got.collect()}
    assert kept == {("frp", "A"), ("frp", "B"), ("v3", "A"), ("v3", "B"), ("v3", "C")}


def test_same_barcode_in_two_samples_is_two_cells(spark):
    manifest = spark.createDataFrame(
        [("s1", "a", "FRP", False, False), ("s2", "b", "FRP", False, False)], MANIFEST
    )
    feats = _features(
        spark, [("s1", "filtered", 0, "g", "G", GE), ("s2", "filtered", 0, "g", "G", GE)]
    )
    drops = spark.createDataFrame(
        [("s1", "filtered", "AAA-1", [0], [1.0]), ("s2", "filtered", "AAA-1", [0], [2.0])],
        DROPLETS,
    )
    merged = qc.merge_samples(manifest, drops, feats)
    assert merged.select("sample", "barcode").distinct().count() == 2
    assert merged.agg(F.sum("value")).first()[0] == 3.0


def test_hashtag_classes_from_cutoff(spark):
    manifest = spark.createDataFrame([("s", "a", "FRP", True, False)], MANIFEST)
    feats = _features(
        spark,
        [
            ("s", "filtered", 0, "g", "G", GE),
            ("s", "filtered", 1, "t1", "T1", "Antibody Capture"),
            ("s", "filtered", 2, "t2", "T2", "Antibody Capture"),
        ],
    )
    drops = spark.createDataFrame(
        [
            ("s", "filtered", "neg", [0, 1], [5.0, 6.0]),
            ("s", "filtered", "one", [0, 1], [5.0, 7.0]),
            ("s", "filtered", "two", [1, 2], [7.0, 9.0]),
            ("s", "filtered", "none", [0], [3.0]),
        ],
        DROPLETS,
    )
    calls = qc.class_counts(manifest, drops, feats, cutoff=6.0)
    got = {(r["class"], r.cells) for r in calls.collect()}
    assert got == {("Negative", 2), ("Singlet", 1), ("Doublet", 1)}
    kept = {r.barcode: r.hto_tag for r in qc.keep_hashtag_singlets(manifest, drops, feats, 6.0).collect()}
    assert kept == {"one": "T1"}


def test_custom_thresholds_from_config(spark):
    t = Thresholds(10.0, 500.0, 1600.0, 20.0, 60.0)
    m = spark.createDataFrame(
        [("s", "c", 800.0, 30, 5.0), ("s", "d", 800.0, 30, 10.0)],
        "sample string, barcode string, n_count double, n_feature bigint, pct_mt double",
    )
    assert [r.barcode for r in qc.qc_filter(m, t).collect()] == ["c"]
