"""Comparison of whole samples, to find swapped, repeated or outlying ones before merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.functions.columns import GENE_EXPRESSION
from cellforge.functions.joins import broadcast_bounded, materialize
from cellforge.sources.matrices import distinct_droplets, explode_counts, unique_feature_names

FILTERED = "filtered"


def gene_profiles(cells: DataFrame, features: DataFrame) -> DataFrame:
    """``sample, feature, level``: log of each gene's share in a million counts of the sample.

    Every gene of the sample's list has a row; samples without any count have none.
    """
    genes = unique_feature_names(
        features.where((F.col("matrix") == FILTERED) & (F.col("modality") == GENE_EXPRESSION))
    ).select("sample", "feature_idx", F.col("unique_feature").alias("feature"))
    sums = (
        explode_counts(cells)
        .join(broadcast_bounded(genes.select("sample", "feature_idx")), ["sample", "feature_idx"])
        .groupBy("sample", "feature_idx")
        .agg(F.sum("value").alias("n"))
    )
    sums = materialize(sums)
    totals = sums.groupBy("sample").agg(F.sum("n").alias("total")).where("total > 0")
    level = F.log1p(F.lit(1_000_000) * F.coalesce("n", F.lit(0.0)) / F.col("total"))
    return (
        genes.join(broadcast_bounded(totals), "sample")
        .join(sums, ["sample", "feature_idx"], "left")
        .select("sample", "feature", level.alias("level"))
    )


def compare_samples(manifest: DataFrame, droplets: DataFrame, features: DataFrame) -> DataFrame:
    """Correlate the gene profiles of every two listed samples and count barcodes they share.

    Returns ``sample_a, sample_b, genes, correlation, shared_barcodes``, the first
    sample before the second by name.  Only genes that both lists hold count; the
    correlation is null for fewer than two of them or a constant profile.
    """
    listed = broadcast_bounded(manifest.select("sample").distinct())
    cells = distinct_droplets(droplets, FILTERED).join(listed, "sample", "left_semi")
    profiles = materialize(gene_profiles(cells, features))

    names = profiles.select("sample").distinct()
    first, second = (broadcast_bounded(names.select(F.col("sample").alias(f"sample_{x}"))) for x in "ab")
    pairs = first.join(second, F.col("sample_a") < F.col("sample_b"))

    def both(rows: DataFrame, key: str, *columns: str) -> DataFrame:
        a, b = (
            rows.select(key, F.col("sample").alias(f"sample_{x}"), *(F.col(c).alias(f"{c}_{x}") for c in columns))
            for x in "ab"
        )
        return a.join(b, key).where("sample_a < sample_b").groupBy("sample_a", "sample_b")

    varied = (F.min("level_a") < F.max("level_a")) & (F.min("level_b") < F.max("level_b"))
    correlation = F.covar_pop("level_a", "level_b") / (F.stddev_pop("level_a") * F.stddev_pop("level_b"))
    alike = both(profiles, "feature", "level").agg(
        F.count("*").alias("genes"), F.when(varied, correlation).alias("correlation")
    )
    shared = both(cells.select("sample", "barcode"), "barcode").agg(F.count("*").alias("shared_barcodes"))
    key = ["sample_a", "sample_b"]
    return (
        pairs.join(alike, key, "left")
        .join(shared, key, "left")
        .select(
            *key,
            F.coalesce("genes", F.lit(0)).alias("genes"),
            "correlation",
            F.coalesce("shared_barcodes", F.lit(0)).alias("shared_barcodes"),
        )
    )
