from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cellforge.llm.quality_classifier import class_prior, fit, quality_scores


def test_held_out_texts_are_told_apart(spark):
    rnd = random.Random(4)
    vocabulary = ["".join(rnd.choice("etaoinshrdlu") for _ in range(rnd.randint(2, 9))) for _ in range(900)]
    rows, labels = [], []
    for i in range(900):
        words = [rnd.choice(vocabulary) for _ in range(rnd.randint(30, 200))]
        good = i % 5 != 0
        junk = rnd.choice([" ".join(words).upper(), "$$ ".join(words), " ".join(words[:3] * 40)])
        rows.append((i, " ".join(words) if good else junk, -1.0))
        if rnd.random() < 0.4:
            labels.append((i, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(docs, known, F.col("doc_id") % 3 != 0).collect()}
    held_out = [i for i in scores if i % 3 == 0]
    assert len(scores) == 900 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == (i % 5 != 0) for i in held_out]) > 0.97


def test_risk_bound_stops_overfitting():
    # Good texts seem more frequent than all texts allow: the bare risk would turn negative.
    good, every = np.array([[1, 0.9], [0.9, 0.9]]), np.array([[1, 0.3], [0.3, 0.3]])
    w = fit(good, every, prior=0.8)
    up = w + [1, 0]
    assert up @ every @ up - 0.8 * (up @ good @ up) >= -1e-3


def test_fit_reaches_the_lowest_bounded_risk():
    def risk(w, good, every, prior):
        up, down = w + np.eye(len(w))[0], w - np.eye(len(w))[0]
        others = up @ every @ up - prior * (up @ good @ up)
        return (prior * (down @ good @ down) + max(others, 0)) / 4

    rng = np.random.default_rng(3)
    cases = [(np.array([[1, 0.9], [0.9, 0.9]]), np.array([[1, 0.3], [0.3, 0.3]]), 0.8)]
    for prior in (0.3, 0.6, 0.9):
        x, y = (np.column_stack([np.ones(40), rng.random((40, 2)) * scale]) for scale in (1, 0.6))
        cases.append((x.T @ x / 40, y.T @ y / 40, prior))
    for case in cases:
        w = fit(*case, ridge=1e-9)
        lowest = risk(w, *case)
        # No step of any size or direction leads lower: the risk is convex.
        for size in (1e-3, 0.1, 1, 5):
            for step in rng.normal(size=(500, len(w))) * size:
                assert risk(w + step, *case) >= lowest - 1e-6


def test_prior_is_found_without_bad_labels():
    rng = np.random.default_rng(5)
    good, bad = rng.beta(6, 2, 50_000), rng.beta(2, 6, 50_000)
    bins = np.linspace(0, 1, 1001)
    for share in (0.2, 0.5, 0.85):
        mixed = np.concatenate([good[: int(40_000 * share)], bad[: int(40_000 * (1 - share))]])
        found = class_prior(np.histogram(good[40_000:], bins)[0], np.histogram(mixed, bins)[0])
        assert abs(found - share) < 0.06


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(6, 1), (8, None), (99, 0)], "doc_id long, quality int")
    assert quality_scores(odd_docs, labels, F.lit(True)).where("score between 0 and 1").count() == 8
    assert quality_scores(no_docs, labels, F.lit(True)).count() == 0
