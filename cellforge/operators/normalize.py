"""Variance-stabilising normalisation with negative-binomial Pearson residuals.

Per analysis unit (a sample, or all samples merged) every modelled gene ``g``
in every cell ``c`` gets a residual

    z = (x - mu) / sqrt(mu + mu^2 / theta),   mu = n_c * p_g

where ``n_c`` is the cell's gene total and ``p_g`` the gene's share of the
unit's counts.  Absent counts are zeros and get residuals too, so residual
tables are dense over (cell, modelled gene); :mod:`cellforge.operators.expression`
computes them by chunks of cells.

A cell with no gene counts has ``mu = 0``; its residuals are defined as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.columns import GENE_EXPRESSION
from cellforge.functions.joins import broadcast_bounded
from cellforge.sources.matrices import (
    FILTERED,
    distinct_droplets,
    explode_counts,
    matrix_feature_list,
)

THETA = 100.0
MIN_CELLS = 5
N_VARIABLE = 3000


def gene_counts(droplets: DataFrame, features: DataFrame) -> DataFrame:
    """Stored gene-expression values of called cells: ``sample, barcode, feature_idx, value``."""
    genes = broadcast_bounded(
        matrix_feature_list(features, FILTERED, GENE_EXPRESSION).select("sample", "feature_idx")
    )
    return explode_counts(distinct_droplets(droplets, FILTERED)).join(
        genes, ["sample", "feature_idx"]
    ).select("sample", "barcode", "feature_idx", "value")


def pearson_z(x: Column, mu: Column, theta: float = THETA) -> Column:
    """Unclipped Pearson residual; 0 where ``mu`` is 0 (an empty cell)."""
    sd = F.sqrt(mu + mu * mu / F.lit(theta))
    return F.when(mu > 0, (x - mu) / sd).otherwise(F.lit(0.0))


def top_variable(variances: DataFrame, n_top: int = N_VARIABLE) -> DataFrame:
    # Rounded so that genes with identical count patterns tie exactly whatever the
    # order of floating-point summation; ties then go by name.
    w = Window.partitionBy("sample").orderBy(
        F.round("residual_variance", 9).desc(), F.col("feature").asc(), F.col("feature_idx").asc()
    )
    return (
        variances.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n_top)
        .select(
            "sample", F.col("rank").cast("int"), "feature_idx", "feature", "residual_variance"
        )
    )
