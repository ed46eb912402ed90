"""Genes that tell cell clusters apart: effect sizes and rank-sum tests.

Most values of the gene x cell table are zero.  Only stored values are ranked;
the zeros of a gene are one big tie whose size follows from the number of cells.
The stored values are shuffled once, by gene, and ranked and summed where they
arrive.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cellforge.functions.joins import broadcast_bounded, materialize
from cellforge.operators.normalize import gene_counts
from cellforge.sources.matrices import FILTERED, matrix_feature_list

SCALE = 10_000.0


@F.pandas_udf(DoubleType())
def two_sided(z: pd.Series) -> pd.Series:
    """The chance of a standard normal value at least as far from 0 as ``z``."""
    from math import erfc, sqrt

    return z.map(lambda v: erfc(abs(v) / sqrt(2)), na_action="ignore")


def cluster_markers(droplets: DataFrame, features: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each sample, cluster and gene with any count in the labelled cells.

    ``labels``: ``sample, barcode, cluster``.  Expression is ``ln(1 + 10,000 *
    share of the cell's molecules)``.  ``auc`` is the chance that a cell of the
    cluster has more of the gene than another cell, ties counting half;
    ``p_value`` is its rank-sum test.  Samples with one cluster have no rows; a
    gene with one value in all cells has ``p_value`` 1.
    """
    gene = ["sample", "feature_idx"]
    cells = labels.groupBy("sample", "cluster").agg(F.count("*").alias("cells_in"))
    sizes = cells.groupBy("sample").agg(F.sum("cells_in").alias("n"), F.count("*").alias("clusters"))
    cells = materialize(cells.join(sizes.where("clusters > 1").drop("clusters"), "sample"))

    total = F.sum("value").over(Window.partitionBy("sample", "barcode"))
    counts = gene_counts(droplets, features).where("value > 0").withColumn("share", F.col("value") / total)
    # Rounding makes shares tie whatever way they were computed.
    share = F.round(F.col("share") * SCALE, 9).alias("x")
    values = counts.join(labels, ["sample", "barcode"]).select(*gene, "cluster", share).repartition(*gene)
    ascending = Window.partitionBy(*gene).orderBy("x")  # up to and with all equal values
    ranked = values.withColumn("tied", F.count("*").over(Window.partitionBy(*gene, "x"))).withColumn("upto", F.count("*").over(ascending))
    # The mean rank among stored values; the zeros below them are added per sample.
    rank = F.col("upto") - (F.col("tied") - 1) / 2
    inside = ranked.groupBy(*gene, "cluster").agg(
        F.count("*").alias("k_in"),
        F.sum(rank).alias("ranks"),
        F.sum("x").alias("sum_in"),
        F.sum(F.pow("tied", 2) - 1).alias("tie_part"),
    )
    inside = materialize(inside)
    genes = inside.groupBy(*gene).agg(
        F.sum("k_in").alias("expressing"),
        F.sum("tie_part").alias("tie_term"),
        F.sum("sum_in").alias("sum_all"),
    )
    names = matrix_feature_list(features, FILTERED).select(*gene, "feature")
    rows = (
        genes.join(broadcast_bounded(cells), "sample")
        .join(inside.drop("tie_part"), [*gene, "cluster"], "left")
        .fillna(0, ["k_in", "ranks", "sum_in"])
        .join(broadcast_bounded(names), gene)
    )
    n, n_in = F.col("n").cast("double"), F.col("cells_in").cast("double")
    n_out, zeros = n - n_in, n - F.col("expressing")
    rank_sum = F.col("ranks") + F.col("k_in") * zeros + (n_in - F.col("k_in")) * (zeros + 1) / 2
    u = rank_sum - n_in * (n_in + 1) / 2
    tied = F.col("tie_term") + F.pow(zeros, 3) - zeros
    variance = n_in * n_out / 12 * (n + 1 - tied / (n * (n - 1)))
    z = F.when(variance > 1e-9, (u - n_in * n_out / 2) / F.sqrt(variance)).otherwise(0.0)
    mean_out = F.greatest(F.col("sum_all") - F.col("sum_in"), F.lit(0.0)) / n_out
    return rows.select(
        "sample",
        "cluster",
        "feature_idx",
        "feature",
        "cells_in",
        (F.col("k_in") / n_in).alias("pct_in"),
        ((F.col("expressing") - F.col("k_in")) / n_out).alias("pct_out"),
        F.log2((1 + F.col("sum_in") / n_in) / (1 + mean_out)).alias("log2_fc"),
        (u / (n_in * n_out)).alias("auc"),
        two_sided(z).alias("p_value"),
    )
