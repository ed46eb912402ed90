"""Per-cell quality metrics, the QC filter and the cell/assay tables built on them.

All per-cell work is one pass: called columns are deduplicated on
``(sample, barcode)`` (one shuffle), exploded, joined map-side to the gene
feature list and aggregated per cell -- the aggregation reuses the
deduplicating partitioning, so computing every metric costs a single shuffle of
the filtered matrix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.config import TEMPLATE_THRESHOLDS, Thresholds
from cellforge.functions.columns import (
    ANTIBODY_CAPTURE,
    ANTIGEN_CAPTURE,
    GENE_EXPRESSION,
    safe_ratio,
    strictly_between,
)
from cellforge.functions.joins import broadcast_bounded
from cellforge.sources.matrices import (
    FILTERED,
    called_cells,
    distinct_droplets,
    explode_counts,
    manifest_samples,
    matrix_feature_list,
)

MT_PREFIX = "MT-"


def qc_pass(thresholds: Thresholds = TEMPLATE_THRESHOLDS) -> Column:
    """True when a cell lies strictly within every bound; a null share fails."""
    t = thresholds
    return F.coalesce(
        strictly_between("n_count", t.n_count_lower, t.n_count_upper)
        & strictly_between("n_feature", t.n_feature_lower, t.n_feature_upper)
        & (F.col("pct_mt") < F.lit(t.pct_mt_max)),
        F.lit(False),
    )


def _gene_flags(features: DataFrame, mt_prefix: str) -> DataFrame:
    return matrix_feature_list(features, FILTERED, GENE_EXPRESSION).select(
        "sample", "feature_idx", F.col("feature").startswith(mt_prefix).alias("is_mt")
    )


def cell_qc_metrics(
    droplets: DataFrame,
    features: DataFrame,
    manifest: DataFrame | None = None,
    mt_prefix: str = MT_PREFIX,
) -> DataFrame:
    """``n_count``, ``n_feature`` and ``pct_mt`` of every called cell.

    ``n_count`` sums the cell's gene-expression counts, ``n_feature`` counts
    genes above zero, and ``pct_mt`` is 100 x the share of counts in genes whose
    name starts with ``mt_prefix`` (case-sensitive), null for an empty cell.
    Tag features never count.  Cells with empty columns are kept with zeros.
    """
    called = distinct_droplets(droplets, FILTERED)
    if manifest is not None:
        called = called.join(
            broadcast_bounded(manifest.select("sample").distinct()), "sample", "left_semi"
        )
    genes = broadcast_bounded(_gene_flags(features, mt_prefix))
    long = explode_counts(called, keep_empty=True).join(genes, ["sample", "feature_idx"], "left")
    is_gene = F.col("is_mt").isNotNull()
    metrics = long.groupBy("sample", "barcode").agg(
        F.coalesce(F.sum(F.when(is_gene, F.col("value"))), F.lit(0.0)).alias("n_count"),
        F.count_if(is_gene & (F.col("value") > 0)).alias("n_feature"),
        F.coalesce(F.sum(F.when(F.col("is_mt"), F.col("value"))), F.lit(0.0)).alias("mt_count"),
    )
    return metrics.withColumn(
        "pct_mt", safe_ratio(F.lit(100.0) * F.col("mt_count"), F.col("n_count"))
    )


def cell_metrics(droplets: DataFrame, features: DataFrame) -> DataFrame:
    """Total gene count and number of detected genes per called cell."""
    return cell_qc_metrics(droplets, features).select("sample", "barcode", "n_count", "n_feature")


def percent_features(
    droplets: DataFrame, features: DataFrame, mt_prefix: str = MT_PREFIX
) -> DataFrame:
    """Percentage of each called cell's gene counts in genes named ``mt_prefix*``."""
    return cell_qc_metrics(droplets, features, mt_prefix=mt_prefix).select(
        "sample", "barcode", "pct_mt"
    )


def qc_filter(
    metrics: DataFrame, thresholds: Thresholds = TEMPLATE_THRESHOLDS
) -> DataFrame:
    """Keep cells strictly within every bound (``between`` would be inclusive)."""
    return metrics.filter(qc_pass(thresholds))


def annotate_qc(metrics: DataFrame, thresholds: Thresholds = TEMPLATE_THRESHOLDS) -> DataFrame:
    """Add the boolean ``qc_pass`` column."""
    return metrics.withColumn("qc_pass", qc_pass(thresholds))


def sample_qc_pass_counts(
    manifest: DataFrame,
    droplets: DataFrame,
    features: DataFrame,
    thresholds: Thresholds = TEMPLATE_THRESHOLDS,
) -> DataFrame:
    """Called cells and cells passing QC per listed sample (zeros for empty samples)."""
    metrics = annotate_qc(cell_qc_metrics(droplets, features, manifest), thresholds)
    per_sample = metrics.groupBy("sample").agg(
        F.count("*").alias("cells"), F.count_if("qc_pass").alias("passing")
    )
    samples = manifest.select("sample").distinct()
    return samples.join(per_sample, "sample", "left").select(
        "sample",
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce("passing", F.lit(0)).cast("bigint").alias("passing"),
    )


def stage_summary(
    droplets: DataFrame, features: DataFrame, thresholds: Thresholds = TEMPLATE_THRESHOLDS
) -> DataFrame:
    """Cells and gene features per sample before and after the QC filter.

    Genes are not filtered, so ``features`` is the same at both stages.
    """
    metrics = annotate_qc(cell_qc_metrics(droplets, features), thresholds)
    per_sample = metrics.groupBy("sample").agg(
        F.count("*").alias("before_qc"), F.count_if("qc_pass").alias("after_qc")
    )
    n_genes = (
        matrix_feature_list(features, FILTERED, GENE_EXPRESSION)
        .groupBy("sample")
        .agg(F.count("*").alias("features"))
    )
    stages = per_sample.join(n_genes, "sample", "left").select(
        "sample",
        F.coalesce("features", F.lit(0)).cast("bigint").alias("features"),
        F.inline(
            F.array(
                F.struct(F.lit("before_qc").alias("stage"), F.col("before_qc").alias("cells")),
                F.struct(F.lit("after_qc").alias("stage"), F.col("after_qc").alias("cells")),
            )
        ),
    )
    return stages.select("sample", "stage", F.col("cells").cast("bigint"), "features")


def subset_cells(
    droplets: DataFrame, features: DataFrame, thresholds: Thresholds = TEMPLATE_THRESHOLDS
) -> DataFrame:
    """Every stored filtered value (all modalities) of cells passing QC."""
    kept = qc_filter(cell_qc_metrics(droplets, features), thresholds).select("sample", "barcode")
    modality = broadcast_bounded(
        matrix_feature_list(features, FILTERED, modality=None).select(
            "sample", "feature_idx", "modality"
        )
    )
    long = explode_counts(distinct_droplets(droplets, FILTERED))
    return (
        long.join(kept, ["sample", "barcode"], "left_semi")
        .join(modality, ["sample", "feature_idx"])
        .select("sample", "barcode", "feature_idx", "modality", "value")
    )


# --------------------------------------------------------------------------
# assays side by side and hashtag calls with a supplied cutoff


def modality_totals(
    droplets: DataFrame, features: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Per called cell of listed samples: totals and detected features per modality."""
    called = distinct_droplets(droplets, FILTERED).join(
        broadcast_bounded(manifest.select("sample").distinct()), "sample", "left_semi"
    )
    mods = broadcast_bounded(
        matrix_feature_list(features, FILTERED, modality=None).select(
            "sample", "feature_idx", "modality"
        )
    )
    long = explode_counts(called, keep_empty=True).join(mods, ["sample", "feature_idx"], "left")

    def total(modality: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("modality") == modality, F.col("value"))), F.lit(0.0)
        )

    def detected(modality: str) -> Column:
        return F.count_if((F.col("modality") == modality) & (F.col("value") > 0))

    return long.groupBy("sample", "barcode").agg(
        total(GENE_EXPRESSION).alias("rna_count"),
        detected(GENE_EXPRESSION).alias("rna_features"),
        total(ANTIBODY_CAPTURE).alias("hto_count"),
        detected(ANTIBODY_CAPTURE).alias("hto_features"),
        total(ANTIGEN_CAPTURE).alias("antigen_count"),
    )


def attach_assay(manifest: DataFrame, droplets: DataFrame, features: DataFrame) -> DataFrame:
    """Gene, hashtag and antigen totals of every called cell side by side.

    Hashtag columns are null for samples without antibody capture, the antigen
    total null for samples without antigen capture.
    """
    flags = broadcast_bounded(
        manifest_samples(manifest).select("sample", "antibody_capture", "antigen_capture")
    )
    totals = modality_totals(droplets, features, manifest).join(flags, "sample")
    return totals.select(
        "sample",
        "barcode",
        "rna_count",
        F.when(F.col("antibody_capture"), F.col("hto_count")).alias("hto_count"),
        F.when(F.col("antibody_capture"), F.col("hto_features")).alias("hto_features"),
        F.when(F.col("antigen_capture"), F.col("antigen_count")).alias("antigen_count"),
    )


def positive_tag_counts(
    manifest: DataFrame, droplets: DataFrame, features: DataFrame, cutoff: float
) -> DataFrame:
    """Per called cell of antibody-capture samples: tags above ``cutoff`` and the single one.

    Columns: ``sample, barcode, n_positive, positive_tag`` (the tag when exactly
    one is positive).
    """
    hto_samples = broadcast_bounded(
        manifest_samples(manifest).filter("antibody_capture").select("sample")
    )
    cells = called_cells(droplets).join(hto_samples, "sample", "left_semi")
    tags = broadcast_bounded(
        matrix_feature_list(features, FILTERED, ANTIBODY_CAPTURE).select(
            "sample", "feature_idx", F.col("feature").alias("tag")
        )
    )
    long = (
        explode_counts(distinct_droplets(droplets, FILTERED))
        .join(hto_samples, "sample", "left_semi")
        .join(tags, ["sample", "feature_idx"])
        .filter(F.col("value") > F.lit(cutoff))
    )
    positives = long.groupBy("sample", "barcode").agg(
        F.count("*").alias("n_positive"), F.min("tag").alias("any_tag")
    )
    return cells.join(positives, ["sample", "barcode"], "left").select(
        "sample",
        "barcode",
        F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"),
        F.when(F.col("n_positive") == 1, F.col("any_tag")).alias("positive_tag"),
    )


def hashtag_class(n_positive: Column) -> Column:
    """``Negative``, ``Singlet`` or ``Doublet`` for 0, 1 or 2+ positive tags."""
    return (
        F.when(n_positive == 0, "Negative").when(n_positive == 1, "Singlet").otherwise("Doublet")
    )


def class_counts(
    manifest: DataFrame, droplets: DataFrame, features: DataFrame, cutoff: float = 30.0
) -> DataFrame:
    """Cells per hashtag class in each antibody-capture sample (with a supplied cutoff)."""
    calls = positive_tag_counts(manifest, droplets, features, cutoff)
    return (
        calls.withColumn("class", hashtag_class(F.col("n_positive")))
        .groupBy("sample", "class")
        .agg(F.count("*").alias("cells"))
    )


def annotate_cells(
    manifest: DataFrame,
    droplets: DataFrame,
    features: DataFrame,
    thresholds: Thresholds = TEMPLATE_THRESHOLDS,
    hto_cutoff: float = 30.0,
) -> DataFrame:
    """The cell table: QC metrics, pass flag and hashtag class by cell key."""
    metrics = annotate_qc(cell_qc_metrics(droplets, features, manifest), thresholds)
    calls = positive_tag_counts(manifest, droplets, features, hto_cutoff).select(
        "sample", "barcode", hashtag_class(F.col("n_positive")).alias("hto_class")
    )
    return metrics.join(calls, ["sample", "barcode"], "left").select(
        "sample", "barcode", "n_count", "n_feature", "pct_mt", "qc_pass", "hto_class"
    )


def keep_hashtag_singlets(
    manifest: DataFrame, droplets: DataFrame, features: DataFrame, cutoff: float = 30.0
) -> DataFrame:
    """Drop hashtag negatives and doublets; other samples' cells pass with null tag."""
    metrics = cell_qc_metrics(droplets, features, manifest).select("sample", "barcode", "n_count")
    calls = positive_tag_counts(manifest, droplets, features, cutoff)
    joined = metrics.join(calls, ["sample", "barcode"], "left")
    return joined.filter(
        F.col("n_positive").isNull() | (F.col("n_positive") == 1)
    ).select("sample", "barcode", F.col("positive_tag").alias("hto_tag"), "n_count")


# --------------------------------------------------------------------------
# gene-level summaries


def gene_summary(droplets: DataFrame, features: DataFrame) -> DataFrame:
    """Per sample and gene: expressing cells, and mean and variance over all called cells.

    Absent values count as zeros, so moments divide by the number of cells,
    never by the number of stored values.  Genes nobody expressed are included.
    """
    cells = distinct_droplets(droplets, FILTERED)
    n_cells = cells.groupBy("sample").agg(F.count("*").alias("n"))
    genes = matrix_feature_list(features, FILTERED, GENE_EXPRESSION).select(
        "sample", "feature_idx", "feature"
    )
    long = explode_counts(cells).join(
        broadcast_bounded(genes.select("sample", "feature_idx")), ["sample", "feature_idx"]
    )
    sums = long.groupBy("sample", "feature_idx").agg(
        F.count_if(F.col("value") > 0).alias("cells_expressing"),
        F.sum("value").alias("s1"),
        F.sum(F.col("value") * F.col("value")).alias("s2"),
    )
    n = F.col("n").cast("double")
    s1 = F.coalesce("s1", F.lit(0.0))
    s2 = F.coalesce("s2", F.lit(0.0))
    variance = F.when(F.col("n") >= 2, F.greatest((s2 - s1 * s1 / n) / (n - 1), F.lit(0.0)))
    return (
        genes.join(sums, ["sample", "feature_idx"], "left")
        .join(broadcast_bounded(n_cells), "sample", "left")
        .select(
            "sample",
            "feature_idx",
            "feature",
            F.coalesce("cells_expressing", F.lit(0)).cast("bigint").alias("cells_expressing"),
            safe_ratio(s1, n).alias("mean"),
            variance.alias("variance"),
        )
    )


def merge_samples(
    manifest: DataFrame, droplets: DataFrame, features: DataFrame, unit: str = "merged"
) -> DataFrame:
    """Concatenate every listed sample's called cells into one analysis unit.

    Genes are keyed by name (made unique per sample); a barcode seen in two
    samples stays two cells because the cell key keeps the sample.  No value is
    changed and there is no batch correction.  ``n_features_union`` is the size
    of the union of gene names over all samples' filtered feature lists.
    """
    from cellforge.sources.matrices import unique_feature_names

    listed = broadcast_bounded(manifest.select("sample").distinct())
    names = (
        unique_feature_names(
            features.filter(
                (F.col("matrix") == FILTERED) & (F.col("modality") == GENE_EXPRESSION)
            )
        )
        .join(listed, "sample", "left_semi")
        .select("sample", "feature_idx", F.col("unique_feature").alias("feature"))
    )
    n_union = names.select(F.count_distinct("feature")).first()[0]
    long = (
        explode_counts(distinct_droplets(droplets, FILTERED))
        .join(listed, "sample", "left_semi")
        .join(broadcast_bounded(names), ["sample", "feature_idx"])
        .filter(F.col("value") != 0)
    )
    return long.select(
        F.lit(unit).alias("unit"),
        "sample",
        "barcode",
        "feature",
        "value",
        F.lit(n_union).cast("bigint").alias("n_features_union"),
    )


def fetch_features(
    droplets: DataFrame, features: DataFrame, gene_sets: DataFrame, set_name: str
) -> DataFrame:
    """Values of one named gene group for every called cell, zeros included.

    Names compare exactly.  A group name matching several features of a sample
    sums them; a name matching none gives no rows.
    """
    group = gene_sets.filter(F.col("set_name") == set_name).select("feature").distinct()
    group_feats = (
        matrix_feature_list(features, FILTERED, GENE_EXPRESSION)
        .join(broadcast_bounded(group), "feature", "left_semi")
        .select("sample", "feature_idx", "feature")
    )
    group_feats = broadcast_bounded(group_feats)
    names = group_feats.select("sample", "feature").distinct()
    cells = distinct_droplets(droplets, FILTERED)
    grid = cells.select("sample", "barcode").join(broadcast_bounded(names), "sample")
    values = (
        explode_counts(cells)
        .join(group_feats, ["sample", "feature_idx"])
        .groupBy("sample", "barcode", "feature")
        .agg(F.sum("value").alias("value"))
    )
    return grid.join(values, ["sample", "barcode", "feature"], "left").select(
        "sample", "barcode", "feature", F.coalesce("value", F.lit(0.0)).alias("value")
    )
