"""Gene expression by chunks of cells: model fits and residuals without a cell-by-gene table.

Called cells stay sparse rows.  They are dealt into chunks of a few hundred, and
every chunk meets its sample's gene model, one row of arrays.  There the dense
residuals exist for a moment: only sums by gene, or a cell's scores on a few
components, leave the task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.functions.columns import GENE_EXPRESSION
from cellforge.functions.joins import broadcast_bounded, materialize
from cellforge.operators.normalize import MIN_CELLS, N_VARIABLE, THETA, top_variable
from cellforge.operators.qc import MT_PREFIX
from cellforge.sources.matrices import FILTERED, distinct_droplets, matrix_feature_list

CHUNK = 500


def with_chunks(cells: DataFrame, size: int = CHUNK) -> DataFrame:
    """Add ``n_cells`` of the sample and ``chunk``, which deals its cells into groups of about ``size``."""
    sizes = cells.groupBy("sample").agg(F.count("*").alias("n_cells"))
    parts = F.greatest(F.lit(1), F.ceil(F.col("n_cells") / size))
    return cells.join(broadcast_bounded(sizes), "sample").withColumn("chunk", F.pmod(F.xxhash64("barcode"), parts))


def per_chunk(
    cells: DataFrame, models: DataFrame, run: Callable[[pd.DataFrame, pd.Series], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``run`` to every chunk of cells with its sample's row of ``models``; samples without one are left out."""
    chunks = cells.select("sample", "chunk").distinct()
    right = models.withColumnRenamed("sample", "_sample").join(
        chunks.select(F.col("sample").alias("_sample"), F.col("chunk").alias("_chunk")), "_sample"
    )

    def both(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or model.empty:
            return pd.DataFrame()
        return run(rows.sort_values("barcode"), model.iloc[0])

    return cells.groupBy("sample", "chunk").cogroup(right.groupBy("_sample", "_chunk")).applyInPandas(both, schema)


@dataclass
class Expression:
    """Called cells in chunks, and each sample's genes as arrays in the order of ``feature_idx``."""

    cells: DataFrame  # sample, barcode, indices, data, n_cells, chunk
    genes: DataFrame  # sample, feature_idx, feature, expressing, p_g
    models: DataFrame  # sample, idx, p_g (0: not modelled), theta, mito


@dataclass
class Vectors:
    """Centred dense vectors of sparse cells, made anew in every task that needs them.

    Stored or shuffled they would take many times the space of the cells.
    """

    cells: DataFrame  # sample, barcode, indices, data, n_cells, chunk
    models: DataFrame  # one row for each sample, as ``make`` needs it
    make: Callable[[pd.DataFrame, pd.Series], np.ndarray]  # [cell, dimension] of some cells of a sample


def dense(rows: pd.DataFrame, idx: np.ndarray) -> np.ndarray:
    """``[cell, gene]`` counts of the genes at the matrix rows ``idx`` (ascending); repeated rows add up."""
    shape = len(rows), len(idx)
    size = rows["indices"].map(len).to_numpy()
    if not size.sum():
        return np.zeros(shape)
    at, value = np.concatenate(rows["indices"].to_list()), np.concatenate(rows["data"].to_list())
    cell, place = np.repeat(np.arange(len(rows)), size), np.minimum(np.searchsorted(idx, at), len(idx) - 1)
    hit = idx[place] == at
    return np.bincount(cell[hit] * len(idx) + place[hit], value[hit], shape[0] * shape[1]).reshape(shape)


def residuals(rows: pd.DataFrame, model: pd.Series, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Unclipped Pearson residuals of the ``chosen`` genes (else all) and each cell's mitochondrial percentage."""
    x = dense(rows, model["idx"])
    depth = x.sum(1)
    mito = np.divide(100 * x @ model["mito"], depth, out=np.full(len(x), np.nan), where=depth > 0)
    chosen = slice(None) if chosen is None else chosen
    mu = np.outer(depth, model["p_g"][chosen])
    # A gene without overdispersion has an infinite theta: its counts are Poisson.
    sd = np.sqrt(mu + mu * mu / model["theta"][chosen])
    return np.divide(x[:, chosen] - mu, sd, out=np.zeros_like(mu), where=mu > 0), mito


def expression(
    droplets: DataFrame, features: DataFrame, min_cells: int = MIN_CELLS, mt_prefix: str = MT_PREFIX
) -> Expression:
    """The called cells' gene counts with the usual model: genes seen in ``min_cells`` cells, theta 100."""
    cells = distinct_droplets(droplets, FILTERED).select("sample", "barcode", "indices", "data")
    cells = with_chunks(materialize(cells))  # the sizes are few, so the cells are stored once and meet them when read
    listed = matrix_feature_list(features, FILTERED, GENE_EXPRESSION).select("sample", "feature_idx", "feature")
    values = cells.select("sample", F.explode(F.arrays_zip("indices", "data")).alias("e"))
    sums = values.groupBy("sample", F.col("e.indices").alias("feature_idx")).agg(
        F.sum("e.data").alias("total"), F.count_if(F.col("e.data") > 0).alias("expressing")
    )
    genes = materialize(listed.join(sums, ["sample", "feature_idx"], "left"))
    totals = genes.groupBy("sample").agg(F.sum("total").alias("all"))
    modelled = F.coalesce(F.col("expressing") >= min_cells, F.lit(False))
    genes = materialize(
        genes.join(broadcast_bounded(totals), "sample").select(
            "sample",
            "feature_idx",
            "feature",
            F.coalesce("expressing", F.lit(0)).alias("expressing"),
            F.when(modelled, F.col("total") / F.col("all")).otherwise(0.0).alias("p_g"),
            F.col("feature").startswith(mt_prefix.lstrip("^")).cast("double").alias("mito"),
        )
    )
    return Expression(cells, genes, packed_models(genes.withColumn("theta", F.lit(THETA))))


def packed_models(genes: DataFrame) -> DataFrame:
    """One row of arrays for each sample; the number of genes does not grow with the cells."""
    entries = F.sort_array(F.collect_list(F.struct("feature_idx", "p_g", "theta", "mito")))
    packed = genes.groupBy("sample").agg(entries.alias("e"))
    return materialize(
        packed.select(
            "sample", F.col("e.feature_idx").alias("idx"), F.col("e.p_g").alias("p_g"), F.col("e.theta").alias("theta"), F.col("e.mito").alias("mito")
        )
    )


def residual_statistics(data: Expression) -> DataFrame:
    """By modelled gene: the variance of its residuals, and what centring and regression need.

    Returns ``sample, feature_idx, feature, residual_variance, mean, slope``.  The
    variance is that of residuals clipped at ``sqrt(N)``; the mean and the slope
    on the mitochondrial percentage are those of residuals clipped at ``sqrt(N / 30)``;
    ``mean_counted`` leaves out cells without gene counts.
    """

    def sums(rows: pd.DataFrame, model: pd.Series) -> pd.DataFrame:
        chosen = np.flatnonzero(model["p_g"] > 0)
        z, mito = residuals(rows, model, chosen)
        n = rows["n_cells"].iloc[0]
        wide, narrow = np.clip(z, -np.sqrt(n), np.sqrt(n)), np.clip(z, -np.sqrt(n / 30), np.sqrt(n / 30))
        some = ~np.isnan(mito)
        m = mito[some]
        return pd.DataFrame(
            {
                "sample": rows["sample"].iloc[0],
                "feature_idx": model["idx"][chosen],
                "s": wide.sum(0),
                "ss": (wide**2).sum(0),
                "c": narrow.sum(0),
                "cs": narrow[some].sum(0),
                "cm": m @ narrow[some],
                "m": m.sum(),
                "mm": (m**2).sum(),
                "n": len(rows),
                "k": some.sum(),
            }
        )

    columns = ["s", "ss", "c", "cs", "cm", "m", "mm"]
    schema = "sample string, feature_idx int, " + ", ".join(f"{c} double" for c in columns) + ", n bigint, k bigint"
    total = per_chunk(data.cells, data.models, sums, schema).groupBy("sample", "feature_idx")
    total = total.agg(*(F.sum(c).alias(c) for c in [*columns, "n", "k"]))
    spread = F.col("mm") - F.col("m") ** 2 / F.col("k")
    slope = F.when(spread > 1e-12, (F.col("cm") - F.col("m") * F.col("cs") / F.col("k")) / spread)
    return materialize(
        total.join(data.genes.select("sample", "feature_idx", "feature"), ["sample", "feature_idx"]).select(
            "sample",
            "feature_idx",
            "feature",
            F.when(F.col("n") > 1, (F.col("ss") - F.col("s") ** 2 / F.col("n")) / (F.col("n") - 1)).alias("residual_variance"),
            (F.col("c") / F.col("n")).alias("mean"),
            F.coalesce(slope, F.lit(0.0)).alias("slope"),
            F.coalesce(F.col("m") / F.col("k"), F.lit(0.0)).alias("mean_mito"),
            F.try_divide("cs", "k").alias("mean_counted"),
        )
    )


def residual_vectors(data: Expression, n_top: int = N_VARIABLE, regress_mito: bool = False) -> Vectors:
    """Centred residuals of each sample's ``n_top`` most variable genes, best first.

    With ``regress_mito`` the linear effect of the mitochondrial percentage is
    taken out.  Samples without modelled genes have no model.
    """
    stats = residual_statistics(data)
    top = top_variable(stats, n_top).select("sample", "rank", "feature_idx")
    fitted = top.join(stats.select("sample", "feature_idx", "mean", "slope", "mean_mito"), ["sample", "feature_idx"])
    entries = F.sort_array(F.collect_list(F.struct("rank", "feature_idx", "mean", "slope", "mean_mito")))
    chosen = fitted.groupBy("sample").agg(entries.alias("top"))
    models = data.models.join(chosen, "sample").select(
        "*", *(F.col(f"top.{c}").alias(f"top_{c}") for c in ("feature_idx", "mean", "slope", "mean_mito"))
    )

    def vectors(rows: pd.DataFrame, model: pd.Series) -> np.ndarray:
        z, mito = residuals(rows, model, np.searchsorted(model["idx"], model["top_feature_idx"]))
        bound = np.sqrt(rows["n_cells"].iloc[0] / 30)
        z = np.clip(z, -bound, bound) - model["top_mean"]
        if regress_mito:
            z -= np.outer(np.nan_to_num(mito - model["top_mean_mito"][0]), model["top_slope"])
        return z

    return Vectors(data.cells, materialize(models.drop("top")), vectors)


def pearson_residuals(data: Expression) -> DataFrame:
    """``sample, barcode, feature_idx, residual`` of every modelled gene in every cell, zeros included.

    Residuals are clipped at ``sqrt(N / 30)``; then the gene's mean is taken off.
    """

    def centred(z: np.ndarray, mito: np.ndarray, model: pd.Series) -> np.ndarray:
        return z - model["own_mean"]

    return residual_rows(data, residual_statistics(data), centred, "residual")


def regress_out(data: Expression, n_top: int = N_VARIABLE) -> DataFrame:
    """``sample, barcode, feature_idx, regressed``: residuals of the ``n_top`` most variable genes of each sample.

    Each gene's least-squares fit on the mitochondrial percentage is taken off.
    Cells without gene counts have no percentage and are left out.
    """
    stats = residual_statistics(data)
    top = top_variable(stats, n_top).select("sample", "feature_idx")

    def unexplained(z: np.ndarray, mito: np.ndarray, model: pd.Series) -> np.ndarray:
        return z - model["own_mean_counted"] - np.outer(mito - model["own_mean_mito"][0], model["own_slope"])

    return residual_rows(data, stats.join(top, ["sample", "feature_idx"], "left_semi"), unexplained, "regressed", only_counted=True)


def residual_rows(
    data: Expression,
    genes: DataFrame,
    change: Callable[[np.ndarray, np.ndarray, pd.Series], np.ndarray],
    name: str,
    only_counted: bool = False,
) -> DataFrame:
    """One row for each cell and each of its sample's ``genes``, with the clipped residual after ``change``.

    Only the sparse cells are shuffled: a chunk's dense rows go straight to the reader.
    """
    fields = ["feature_idx", "mean", "slope", "mean_mito", "mean_counted"]
    chosen = genes.groupBy("sample").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("e"))
    models = data.models.join(chosen, "sample").select("*", *(F.col(f"e.{c}").alias(f"own_{c}") for c in fields))

    def values(rows: pd.DataFrame, model: pd.Series) -> pd.DataFrame:
        own = model["own_feature_idx"]
        z, mito = residuals(rows, model, np.searchsorted(model["idx"], own))
        bound = np.sqrt(rows["n_cells"].iloc[0] / 30)
        kept = ~np.isnan(mito) if only_counted else np.full(len(rows), True)
        z = change(np.clip(z[kept], -bound, bound), mito[kept], model)
        rows = rows[kept]
        return pd.DataFrame({"sample": rows["sample"], "barcode": rows["barcode"], "feature_idx": [own] * len(rows), name: list(z)})

    schema = f"sample string, barcode string, feature_idx array<int>, {name} array<double>"
    wide = per_chunk(data.cells, models.drop("e"), values, schema)
    return wide.select("sample", "barcode", F.inline(F.arrays_zip("feature_idx", name)))


def corrected_counts(data: Expression) -> DataFrame:
    """Counts as if every cell had the sample's median depth, rounded half to even, zeros absent.

    The unclipped residual is inverted at the median depth of all cells.  A cell
    without gene counts has no corrected counts either.
    Returns ``sample, barcode, feature_idx, corrected, log_corrected``.
    """

    def depth(rows: pd.DataFrame, model: pd.Series) -> pd.DataFrame:
        return rows[["sample", "barcode"]].assign(depth=dense(rows, model["idx"]).sum(1))

    depths = per_chunk(data.cells, data.models, depth, "sample string, barcode string, depth double")
    models = materialize(data.models.join(depths.groupBy("sample").agg(F.percentile("depth", 0.5).alias("median")), "sample"))

    def correct(rows: pd.DataFrame, model: pd.Series) -> pd.DataFrame:
        rows = rows[dense(rows, model["idx"]).sum(1) > 0]
        chosen = np.flatnonzero(model["p_g"] > 0)
        mu = model["median"] * model["p_g"][chosen]
        value = np.round(mu + residuals(rows, model, chosen)[0] * np.sqrt(mu + mu * mu / model["theta"][chosen]))
        cell, gene = np.nonzero(value > 0)
        kept = rows[["sample", "barcode"]].iloc[cell]
        return kept.assign(feature_idx=model["idx"][chosen][gene], corrected=value[cell, gene], log_corrected=np.log1p(value[cell, gene]))

    schema = "sample string, barcode string, feature_idx int, corrected double, log_corrected double"
    return per_chunk(data.cells, models, correct, schema)


def gene_residuals(data: Expression, genes: DataFrame, bound: float = 2.5) -> DataFrame:
    """``sample, barcode, feature_idx, feature, residual`` of a few ``genes`` (names) in every cell.

    Residuals are centred and then clipped to ``bound``.
    """
    stats = residual_statistics(data).join(broadcast_bounded(genes.select("feature").distinct()), "feature", "left_semi")
    entries = F.sort_array(F.collect_list(F.struct("feature_idx", "feature", "mean")))
    chosen = stats.groupBy("sample").agg(entries.alias("e"))
    models = data.models.join(chosen, "sample").select("*", *(F.col(f"e.{c}").alias(f"own_{c}") for c in ("feature_idx", "feature", "mean")))

    def values(rows: pd.DataFrame, model: pd.Series) -> pd.DataFrame:
        z, _ = residuals(rows, model, np.searchsorted(model["idx"], model["own_feature_idx"]))
        limit = np.sqrt(rows["n_cells"].iloc[0] / 30)
        z = np.clip(np.clip(z, -limit, limit) - model["own_mean"], -bound, bound)
        kept = rows[["sample", "barcode"]].iloc[np.repeat(np.arange(len(rows)), z.shape[1])]
        return kept.assign(feature_idx=np.tile(model["own_feature_idx"], len(rows)), feature=np.tile(model["own_feature"], len(rows)), residual=z.ravel())

    schema = "sample string, barcode string, feature_idx int, feature string, residual double"
    return per_chunk(data.cells, models.drop("e"), values, schema)
