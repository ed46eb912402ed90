"""Decoded sparse matrices: deduplication, long form, feature lists and manifests.

A delivered matrix column is one ``droplet_matrix`` row
``(sample, matrix, barcode, indices, data)``; ``indices`` point at rows of the
sample's feature list (``matrix_features``) and ``data`` holds the molecule
counts there.  Everything downstream works on the *long* form
``(sample, matrix, barcode, feature_idx, value)`` with zeros absent.

Re-delivered columns are exact copies of one another (same key, same arrays),
so a column is identified by ``(sample, matrix, barcode)`` and deduplicated on
that key.  When a single matrix is selected the key shrinks to
``(sample, barcode)``; the shuffle that deduplicates then already partitions
the data by cell, so per-cell aggregations that follow reuse it with no
further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.columns import (
    ANTIBODY_CAPTURE,
    ANTIGEN_CAPTURE,
    GENE_EXPRESSION,
    flag,
)
from cellforge.functions.joins import broadcast_bounded

FILTERED = "filtered"
RAW = "raw"


# --------------------------------------------------------------------------
# manifests


def manifest_samples(manifest: DataFrame) -> DataFrame:
    """Distinct listed samples with their flags; a null capture flag reads as false."""
    return (
        manifest.select(
            "sample",
            "file_path",
            "chemistry",
            flag("antibody_capture").alias("antibody_capture"),
            flag("antigen_capture").alias("antigen_capture"),
        )
        .dropDuplicates(["sample"])
    )


def validate_manifest(manifest: DataFrame, droplets: DataFrame) -> DataFrame:
    """Check the sample list against the delivered matrices.

    One row per listed sample name with its flags, the number of distinct
    filtered and raw barcodes delivered for it, and a status: ``conflict`` when
    the sample is listed twice with different fields, else ``no_filtered``,
    ``no_raw`` or ``ok``.
    """
    listed = manifest.select(
        "sample",
        "file_path",
        "chemistry",
        flag("antibody_capture").alias("antibody_capture"),
        flag("antigen_capture").alias("antigen_capture"),
    )
    per_sample = listed.groupBy("sample").agg(
        F.count_distinct(
            F.struct("file_path", "chemistry", "antibody_capture", "antigen_capture")
        ).alias("versions"),
        F.min("chemistry").alias("chemistry"),
        F.bool_or("antibody_capture").alias("antibody_capture"),
        F.bool_or("antigen_capture").alias("antigen_capture"),
    )
    delivered = (
        droplets.select("sample", "matrix", "barcode")
        .join(broadcast_bounded(per_sample.select("sample")), "sample", "left_semi")
        .groupBy("sample")
        .agg(
            F.count_distinct(F.when(F.col("matrix") == FILTERED, F.col("barcode"))).alias(
                "filtered_cells"
            ),
            F.count_distinct(F.when(F.col("matrix") == RAW, F.col("barcode"))).alias(
                "raw_barcodes"
            ),
        )
    )
    out = per_sample.join(delivered, "sample", "left").select(
        "sample",
        "chemistry",
        "antibody_capture",
        "antigen_capture",
        F.coalesce("filtered_cells", F.lit(0)).cast("bigint").alias("filtered_cells"),
        F.coalesce("raw_barcodes", F.lit(0)).cast("bigint").alias("raw_barcodes"),
        "versions",
    )
    status = (
        F.when(F.col("versions") > 1, "conflict")
        .when(F.col("filtered_cells") == 0, "no_filtered")
        .when(F.col("raw_barcodes") == 0, "no_raw")
        .otherwise("ok")
    )
    return out.withColumn("status", status).drop("versions")


# --------------------------------------------------------------------------
# droplet columns


def distinct_droplets(droplets: DataFrame, matrix: str | None = None) -> DataFrame:
    """Delivered columns with re-deliveries removed.

    With ``matrix`` given, only that matrix is kept (the filter reaches the
    Parquet scan) and the result is hash-partitioned by ``(sample, barcode)``.
    """
    if matrix is None:
        return droplets.dropDuplicates(["sample", "matrix", "barcode"])
    return droplets.filter(F.col("matrix") == matrix).dropDuplicates(["sample", "barcode"])


def explode_counts(droplets: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Long form ``(sample, matrix, barcode, feature_idx, value)`` of droplet columns.

    With ``keep_empty`` a column with empty arrays yields one row with null
    ``feature_idx`` and ``value`` so that its cell is not lost.
    """
    zipped = F.arrays_zip("indices", "data")
    gen = F.inline_outer(zipped) if keep_empty else F.inline(zipped)
    return droplets.select("sample", "matrix", "barcode", gen).withColumnsRenamed(
        {"indices": "feature_idx", "data": "value"}
    )


def called_cells(droplets: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Distinct called cells ``(sample, barcode)``, optionally only of listed samples."""
    cells = distinct_droplets(droplets, FILTERED)
    if manifest is not None:
        cells = cells.join(
            broadcast_bounded(manifest.select("sample").distinct()), "sample", "left_semi"
        )
    return cells.select("sample", "barcode")


# --------------------------------------------------------------------------
# feature lists


def matrix_feature_list(
    features: DataFrame, matrix: str, modality: str | None = GENE_EXPRESSION
) -> DataFrame:
    """Feature rows ``(sample, feature_idx, feature_id, feature, modality)`` of one matrix."""
    f = features.filter(F.col("matrix") == matrix)
    if modality is not None:
        f = f.filter(F.col("modality") == modality)
    return f.select("sample", "feature_idx", "feature_id", "feature", "modality")


def unique_feature_names(features: DataFrame) -> DataFrame:
    """Make feature names unique per ``(sample, matrix)`` in ``feature_idx`` order.

    The first occurrence of a name keeps it; later ones get ``.1``, ``.2`` ...
    The window is keyed by the name itself, so no sample funnels into one task.
    """
    w = Window.partitionBy("sample", "matrix", "feature").orderBy("feature_idx")
    occurrence = F.row_number().over(w) - 1
    return features.withColumn(
        "unique_feature",
        F.when(occurrence == 0, F.col("feature")).otherwise(
            F.concat(F.col("feature"), F.lit("."), occurrence.cast("string"))
        ),
    )


def aligned_raw_features(manifest: DataFrame, features: DataFrame) -> DataFrame:
    """Raw gene features after alignment to the filtered feature list.

    For chemistry ``FRP`` the raw matrix carries probe features the filtered
    one lacks; a raw feature is kept only when its name occurs among the same
    sample's filtered feature names -- decided from the feature lists, never
    from stored counts, so genes nobody expressed survive.  Other chemistries
    keep every raw gene feature.  Samples not listed are dropped.
    """
    chem = broadcast_bounded(manifest_samples(manifest).select("sample", "chemistry"))
    raw = matrix_feature_list(features, RAW).join(chem, "sample")
    filtered_names = (
        features.filter(F.col("matrix") == FILTERED)
        .select("sample", "feature")
        .distinct()
        .withColumn("in_filtered", F.lit(True))
    )
    return (
        raw.join(filtered_names, ["sample", "feature"], "left")
        .filter((F.col("chemistry") != "FRP") | F.col("in_filtered").isNotNull())
        .select("sample", "feature_idx", "feature_id", "feature")
    )


# --------------------------------------------------------------------------
# long counts


def sparse_to_long(droplets: DataFrame, features: DataFrame) -> DataFrame:
    """Named triplets ``(sample, matrix, barcode, feature, value)`` of every column.

    Names are made unique per matrix (see :func:`unique_feature_names`); zeros
    are not emitted.
    """
    names = unique_feature_names(features).select(
        "sample", "matrix", "feature_idx", F.col("unique_feature").alias("feature")
    )
    long = explode_counts(distinct_droplets(droplets)).filter(F.col("value") != 0)
    return long.join(
        broadcast_bounded(names), ["sample", "matrix", "feature_idx"]
    ).select("sample", "matrix", "barcode", "feature", "value")


def split_modalities(
    manifest: DataFrame, droplets: DataFrame, features: DataFrame
) -> DataFrame:
    """Route stored counts to assays by the sample's capture flags.

    ``RNA`` takes gene expression; ``HTO`` takes antibody capture when the
    sample's ``antibody_capture`` is set; ``Antigen`` takes antigen capture when
    ``antigen_capture`` is set.  Raw matrices keep genes only.
    """
    samples = broadcast_bounded(
        manifest_samples(manifest).select("sample", "antibody_capture", "antigen_capture")
    )
    feats = broadcast_bounded(features.select("sample", "matrix", "feature_idx", "modality"))
    long = explode_counts(distinct_droplets(droplets)).join(samples, "sample").join(
        feats, ["sample", "matrix", "feature_idx"]
    )
    assay = (
        F.when(F.col("modality") == GENE_EXPRESSION, "RNA")
        .when(
            (F.col("matrix") == FILTERED)
            & (F.col("modality") == ANTIBODY_CAPTURE)
            & F.col("antibody_capture"),
            "HTO",
        )
        .when(
            (F.col("matrix") == FILTERED)
            & (F.col("modality") == ANTIGEN_CAPTURE)
            & F.col("antigen_capture"),
            "Antigen",
        )
    )
    return (
        long.withColumn("assay", assay)
        .filter(F.col("assay").isNotNull())
        .select("sample", "matrix", "assay", "barcode", "feature_idx", "value")
    )


def import_counts(
    manifest: DataFrame, droplets: DataFrame, features: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Long counts by modality of every listed sample, and each sample's import status.

    Filtered matrices keep every modality; raw matrices keep gene expression
    only, aligned to the filtered feature list for ``FRP`` chemistry.  A sample
    whose raw matrix is missing is kept (status ``no_raw``) rather than dropped.

    Returns ``(counts, status)`` where ``counts`` has columns
    ``sample, matrix, barcode, feature_idx, feature_id, modality, value`` and
    ``status`` has ``sample, status``.
    """
    samples = manifest_samples(manifest)
    listed = broadcast_bounded(samples.select("sample"))
    filtered_feats = features.filter(F.col("matrix") == FILTERED).select(
        "sample", F.lit(FILTERED).alias("matrix"), "feature_idx", "feature_id", "modality"
    )
    raw_feats = aligned_raw_features(manifest, features).select(
        "sample",
        F.lit(RAW).alias("matrix"),
        "feature_idx",
        "feature_id",
        F.lit(GENE_EXPRESSION).alias("modality"),
    )
    kept_feats = broadcast_bounded(filtered_feats.unionByName(raw_feats))
    long = explode_counts(
        distinct_droplets(droplets.join(listed, "sample", "left_semi"))
    )
    counts = long.join(kept_feats, ["sample", "matrix", "feature_idx"]).select(
        "sample", "matrix", "barcode", "feature_idx", "feature_id", "modality", "value"
    )
    has_raw = (
        droplets.filter(F.col("matrix") == RAW)
        .select("sample")
        .distinct()
        .withColumn("has_raw", F.lit(True))
    )
    status = samples.select("sample").join(has_raw, "sample", "left").select(
        "sample", F.when(F.col("has_raw"), "ok").otherwise("no_raw").alias("status")
    )
    return counts, status
