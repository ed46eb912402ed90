"""Principal components of the variable-gene residuals, per analysis unit.

The residual matrix of a unit is cells x variable genes (at most a few
thousand genes).  A unit of up to ``SMALL_UNIT`` cells is decomposed as it is, in
one task.  Larger ones go through the gene x gene matrix ``R'R``.  It never leaves
the task of a unit whose cells make one chunk; for others it is built distributively:

1. cells are split into chunks and every chunk contributes a partial ``X'X``;
2. partial rows are summed elementwise by Spark per ``(unit, gene row)``;
3. one task per unit eigendecomposes its gene x gene matrix -- a gene-sized
   model, never cells.

Scores are matrix products of chunks of cells with their unit's loadings.  Only
sparse cells travel: each task makes their residuals itself, a few hundred at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.functions.joins import broadcast_bounded, materialize
from cellforge.operators.expression import CHUNK, Vectors, per_chunk

N_COMPONENTS = 50
CELLS_PER_CHUNK = 5_000
SMALL_UNIT = 2_000


def _signed(vectors: np.ndarray) -> np.ndarray:
    """Rows with their largest-magnitude entry made positive."""
    largest = vectors[np.arange(len(vectors)), np.abs(vectors).argmax(1)]
    return vectors * np.where(largest < 0, -1.0, 1.0)[:, None]


def _slices(make: Callable[..., np.ndarray], rows: pd.DataFrame, model: pd.Series) -> Iterator[np.ndarray]:
    return (make(rows.iloc[at : at + CHUNK], model) for at in range(0, len(rows), CHUNK))


def _loadings(sample: str, loadings: np.ndarray, eigenvalues: np.ndarray) -> pd.DataFrame:
    k = np.arange(1, len(loadings) + 1, dtype=np.int32)
    return pd.DataFrame({"sample": sample, "k": k, "loading": list(_signed(loadings)), "eigenvalue": eigenvalues})


def _eigen(sample: str, gram: np.ndarray, n: int, max_components: int) -> pd.DataFrame:
    values, vectors = np.linalg.eigh(gram / (n - 1), UPLO="U")
    order = np.argsort(values)[::-1][: min(max_components, n - 1, len(gram))]
    return _loadings(sample, vectors[:, order].T, np.maximum(values[order], 0.0))


def _eigen_of_rows(pdf: pd.DataFrame, max_components: int) -> pd.DataFrame:
    gram = np.zeros((len(pdf), len(pdf)))
    for i, row in zip(pdf["i"], pdf["row"]):
        gram[i, i:] = row
    return _eigen(pdf["sample"].iloc[0], gram, int(pdf["n_cells"].iloc[0]), max_components)


def principal_components(
    vectors: Vectors, n_components: int = N_COMPONENTS, cells_per_chunk: int = CELLS_PER_CHUNK, small_unit: int = SMALL_UNIT
) -> DataFrame:
    """``sample, k, loading, eigenvalue`` of every unit's centred vectors.

    Eigenvalues are those of ``R'R / (N - 1)``; each component's sign makes its
    largest-magnitude loading positive.
    """
    make = vectors.make

    def direct(rows: pd.DataFrame, model: pd.Series) -> pd.DataFrame:
        x = np.vstack(list(_slices(make, rows, model)))
        k = min(n_components, len(x) - 1, x.shape[1])
        if k <= 0:
            return pd.DataFrame({"sample": [], "k": [], "loading": [], "eigenvalue": []})
        _, values, found = np.linalg.svd(x, full_matrices=False)
        return _loadings(rows["sample"].iloc[0], found[:k], values[:k] ** 2 / (len(x) - 1))

    def through_gram(rows: pd.DataFrame, model: pd.Series) -> pd.DataFrame:
        gram = sum(x.T @ x for x in _slices(make, rows, model))
        return _eigen(rows["sample"].iloc[0], gram, len(rows), n_components)

    def alone(rows: pd.DataFrame, model: pd.Series) -> pd.DataFrame:
        return (direct if len(rows) <= small_unit else through_gram)(rows, model)

    def partial_gram(rows: pd.DataFrame, model: pd.Series) -> pd.DataFrame:
        gram = sum(x.T @ x for x in _slices(make, rows, model))
        # The matrix is symmetric: the part from the diagonal on is enough.
        upper = [row[i:] for i, row in enumerate(gram)]
        return pd.DataFrame({"sample": rows["sample"].iloc[0], "i": np.arange(len(gram), dtype=np.int32), "row": upper})

    schema = "sample string, k int, loading array<double>, eigenvalue double"
    one_task = max(small_unit, cells_per_chunk)
    small = vectors.cells.where(F.col("n_cells") <= one_task).withColumn("chunk", F.lit(0))
    found = per_chunk(small, vectors.models, alone, schema)
    parts = F.ceil(F.col("n_cells") / cells_per_chunk)
    large = vectors.cells.where(F.col("n_cells") > one_task)
    chunked = large.withColumn("chunk", F.pmod(F.xxhash64("barcode"), parts))
    partials = per_chunk(chunked, vectors.models, partial_gram, "sample string, i int, row array<double>")
    zero = F.array_repeat(F.lit(0.0), F.size(F.col("rows")[0]))
    total = F.aggregate("rows", zero, lambda acc, r: F.zip_with(acc, r, lambda a, b: a + b))
    gram = partials.groupBy("sample", "i").agg(F.collect_list("row").alias("rows")).select("sample", "i", total.alias("row"))
    sizes = large.select("sample", "n_cells").distinct()
    eigen = gram.join(broadcast_bounded(sizes), "sample").groupBy("sample")
    return materialize(found.union(eigen.applyInPandas(lambda pdf: _eigen_of_rows(pdf, n_components), schema)))


def score_rows(vectors: Vectors, components: DataFrame) -> DataFrame:
    """``sample, barcode, vec``: every cell's scores on all components of its unit."""
    order = F.sort_array(F.collect_list(F.struct("k", "loading")))
    loadings = components.groupBy("sample").agg(order.alias("c")).select("sample", F.col("c.loading").alias("loadings"))

    make = vectors.make

    def scores(rows: pd.DataFrame, model: pd.Series) -> pd.DataFrame:
        values = make(rows, model) @ np.vstack(model["loadings"]).T
        return pd.DataFrame({"sample": rows["sample"], "barcode": rows["barcode"], "vec": list(values)})

    return per_chunk(vectors.cells, vectors.models.join(loadings, "sample"), scores, "sample string, barcode string, vec array<double>")


def project(vectors: Vectors, components: DataFrame) -> DataFrame:
    """Scores ``vec . loading`` of every cell on every component of its unit, one row each."""
    scored = materialize(score_rows(vectors, components))
    long = scored.select("sample", "barcode", F.posexplode("vec").alias("at", "score"))
    spread = components.select("sample", (F.col("k") - 1).alias("at"), "k", F.sqrt("eigenvalue").alias("sdev"))
    return long.join(broadcast_bounded(spread), ["sample", "at"]).select("sample", "barcode", "k", "score", "sdev")
