"""A quality classifier from trusted good texts and unlabelled web text.

Positive-unlabelled learning with squared loss: the risk on good texts counts by
the class prior, that on the others is the unlabelled risk less the good texts'
part in it, and never below zero.  A linear model on bounded text features needs
only the first and second moments of both groups, which one pass sums over all
documents; the fit itself is a few small matrix steps on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.llm.frames import stored
from cellforge.llm.word_hashes import U, hashed_words, slices

_B = np.arange(256)
KINDS = {
    "lower": ((_B >= 97) & (_B <= 122)) | (_B >= 128),
    "upper": (_B >= 65) & (_B <= 90),
    "digit": (_B >= 48) & (_B <= 57),
    "symbol": np.isin(_B, list(b"#*$%&|<>{}[]\\^~_=+@")),
    "mark": np.isin(_B, list(b"!?.,;:'\"()-/")),
}
# Shares beyond these values tell no more.
LIMITS = {"lower": 1.0, "upper": 0.3, "digit": 0.3, "symbol": 0.05, "mark": 0.15}
NAMES = ("bias", *KINDS, "short", "long_words", "repeated_words", "repeated_pairs", "few_distinct")


def text_features(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of :data:`NAMES`, each from 0 to 1, for each text of the buffer."""
    n = len(starts) - 1
    words, at = hashed_words(data, starts)
    count, out = np.diff(at), np.zeros((n, len(NAMES)))
    of = np.repeat(np.arange(n), count)
    size = np.maximum(np.diff(starts), 1)
    text = np.repeat(np.arange(n), np.diff(starts))
    out[:, 0] = 1
    seen = 0
    for k, (name, members) in enumerate(KINDS.items(), 1):
        found = np.bincount(text[members[data]], minlength=n)
        seen = seen + found
        out[:, k] = np.minimum(found / size / LIMITS[name], 1)
    some = np.maximum(count, 1)
    out[:, 6] = 1 / np.sqrt(some)
    out[:, 7] = np.clip(seen / some / 12 - 0.5, 0, 1)
    for k, step in ((8, 1), (9, 2)):
        again = (words[step:] == words[:-step]) & (of[step:] == of[:-step])
        out[:, k] = np.minimum(np.bincount(of[step:][again], minlength=n) / some * 5, 1)
    key = words ^ (of.astype(U) * U(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    fresh = np.ones(len(key), bool)
    fresh[1:] = key[order][1:] != key[order][:-1]
    distinct = np.bincount(of[order][fresh], minlength=n)
    # Distinct words grow more slowly than texts do.
    out[:, 10] = np.clip(1 - distinct / np.maximum(some**0.85, 1), 0, 1)
    return out


def with_text_features(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` from whole texts; null counts as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts in slices(batch.column(1)):
                rows = text_features(data, starts)
                edges = pa.array(np.arange(last - first + 1) * len(NAMES), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(edges, pa.array(rows.ravel()))],
                    ["doc_id", "features"],
                )

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, features array<double>")


def moments(rows: DataFrame) -> tuple[np.ndarray, int]:
    """The mean outer product of ``features``, summed by Spark, and the number of rows."""
    size = len(NAMES)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((size, size)), 0
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, size)
            total, n = total + x.T @ x, n + len(x)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(size * size)), pa.array(total.ravel()), pa.array(np.full(size * size, n))], ["at", "value", "n"]
            )

    sums = rows.select("features").mapInArrow(partial, "at bigint, value double, n bigint").groupBy("at")
    found = sums.agg(F.sum("value").alias("value"), F.sum("n").alias("n")).orderBy("at").collect()
    if not found:
        return np.zeros((size, size)), 0
    return np.array([r.value for r in found]).reshape(size, size) / found[0].n, found[0].n


def fit(good: np.ndarray, every: np.ndarray, prior: float, ridge: float = 1e-4, steps: int = 50) -> np.ndarray:
    """Weights that minimise the non-negative risk, from the second moments of both groups.

    The first feature is the constant 1.  The score of a text is near 1 where
    good texts are likely and near -1 elsewhere.

    The bounded risk is the greater of two convex functions: the risk on good
    texts alone, and the unbounded risk.  Its minimum is that of a mean of the
    two, whose share is found by halving: where the bound is active, the others'
    estimated risk is zero.
    """

    def lowest(share: float) -> np.ndarray:
        """The minimum of the mean in which the good texts' risk alone has this share."""
        both = share * prior * good + (1 - share) * every + ridge * np.eye(len(every))
        return np.linalg.solve(both, (2 - share) * prior * good[0] - (1 - share) * every[0])

    def others_risk(w: np.ndarray) -> float:
        """Risk on texts that are not good: never negative in truth, but its estimate may be."""
        up = w + np.eye(len(w))[0]
        return up @ every @ up / 4 - prior * (up @ good @ up) / 4

    low, high = 0.0, 1.0
    if others_risk(lowest(low)) >= 0:
        return lowest(low)
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if others_risk(lowest(middle)) >= 0 else (middle, high)
    return lowest(high)


def class_prior(good: np.ndarray, every: np.ndarray, slack: float = 0.01, doubt: float = 0.1) -> float:
    """The share of good texts among all, from histograms of one score over both groups.

    Above any score, the share of all texts is at least the prior times that of
    the good ones.  The estimate is their ratio where few but good texts remain:
    at the score whose ratio, with a margin for chance, is the smallest.
    """
    n_good, n_every = good.sum(), every.sum()
    of_good, of_every = good[::-1].cumsum() / n_good, every[::-1].cumsum() / n_every
    chance = sum(np.sqrt(np.log(4 / doubt) / (2 * n)) for n in (n_good, n_every))
    some = of_good > 0
    ratio = of_every[some] / of_good[some]
    best = np.argmin(ratio + (1 + slack) * chance / of_good[some])
    return float(np.clip(ratio[best], 0.01, 0.99))


def weighted(weights: np.ndarray) -> Column:
    """The product of ``features`` with the weights."""
    products = F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
    return F.aggregate(products, F.lit(0.0), lambda a, x: a + x)


def histogram(rows: DataFrame, weights: np.ndarray, bins: int = 1000) -> np.ndarray:
    """How many rows have a score in each of equal bins from -1 to 1."""
    place = F.floor((F.least(F.greatest(weighted(weights), F.lit(-1.0)), F.lit(1.0)) + 1) / 2 * (bins - 1))
    counts = np.zeros(bins)
    for r in rows.groupBy(place.alias("place")).count().collect():
        counts[r[0]] = r[1]
    return counts


def quality_scores(docs: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``doc_id, score``: how likely each document is good, from 0 to 1.

    ``labels`` has ``doc_id, quality``; only documents where ``training`` (an
    expression of ``doc_id``) holds are learned from.  Those labelled 1 are the
    trusted texts, all of them together the unlabelled ones; other labels are
    not used.  Repeated rows count as texts of their own.  Without trusted texts
    every score is 0.5.
    """
    rows = stored(with_text_features(docs))
    trusted = stored(rows.join(labels.where("quality = 1").select("doc_id"), "doc_id").where(training))
    unlabelled = rows.where(training)
    good, n_good = moments(trusted)
    every, _ = moments(unlabelled)
    weights = np.zeros(len(NAMES))
    if n_good:
        # A first fit that tells trusted texts from all others orders texts for the prior.
        first = fit(good, (good + every) / 2, 0.5)
        weights = fit(good, every, class_prior(histogram(trusted, first), histogram(unlabelled, first)))
    value = weighted(weights)
    return rows.select("doc_id", F.least(F.greatest((value + 1) / 2, F.lit(0.0)), F.lit(1.0)).alias("score"))
