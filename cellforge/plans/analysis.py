"""The configured analysis from delivered matrices to clustered, annotated cells.

The order of the steps matters: contamination is removed first, then hashtag and
simulated doublets, then samples may be merged into one unit, and quality bounds
come last before the models.  Each step's table is stored and read by the later
ones, so it is computed once, and a stopped run goes on where it was.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellforge.config import RunConfig
from cellforge.functions.joins import broadcast_bounded
from cellforge.functions.ranking import rank_by_value
from cellforge.operators import (
    ambient,
    contamination,
    doublets,
    embed,
    expression,
    gene_models,
    graph,
    hashtags,
    layout,
    qc,
    scoring,
)
from cellforge.plans.stages import Stages
from cellforge.sources import matrices
from cellforge.sources.tables import Tables

CELL = ["sample", "barcode"]
EARLY_DIMS = 40
MERGED = "merged"


def clusters_of(vectors: DataFrame) -> DataFrame:
    return graph.louvain(graph.snn_graph(graph.knn(vectors)), cells=vectors.select(*CELL))


def embedding_of(data: expression.Expression, dims: int, regress_mito: bool = False) -> DataFrame:
    vectors = expression.residual_vectors(data, regress_mito=regress_mito)
    return embed.score_rows(vectors, embed.principal_components(vectors, dims))


def as_columns(values: DataFrame, cells: DataFrame) -> DataFrame:
    """Matrix columns of all ``cells`` from ``sample, barcode, feature_idx, value``; cells without values are empty."""
    entries = F.sort_array(F.collect_list(F.struct("feature_idx", "value")))
    filled = values.groupBy(*CELL).agg(entries.alias("_e"))
    return cells.join(filled, CELL, "left").select(
        "sample",
        F.lit(matrices.FILTERED).alias("matrix"),
        "barcode",
        F.coalesce("_e.feature_idx", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("_e.value", F.array().cast("array<double>")).alias("data"),
    )


class UnitAnalysis:
    """Models, clusters, map and phases of each unit's cells, as tables that are stored when first asked for.

    ``droplets`` and ``features`` have the columns of the tables of those names; a
    unit is what their ``sample`` column holds.  Cells of units too small for an
    embedding have a null cluster and place.
    """

    def __init__(self, stage: Stages, droplets: DataFrame, features: DataFrame, gene_sets: DataFrame, config: RunConfig):
        self.stage, self.droplets, self.features, self.gene_sets, self.config = stage, droplets, features, gene_sets, config

    @cached_property
    def counted(self) -> expression.Expression:
        return expression.expression(self.droplets, self.features, mt_prefix=self.config.mt_prefix)

    @cached_property
    def gene_models(self) -> DataFrame:
        return self.stage("gene_models", lambda: gene_models.fit_gene_models(self.counted, self.config.seed))

    @cached_property
    def fitted(self) -> expression.Expression:
        return gene_models.with_fitted_models(self.counted, self.gene_models)

    @cached_property
    def embedding(self) -> DataFrame:
        def build() -> DataFrame:
            return embedding_of(self.fitted, self.config.final_dims, self.config.regress_mitochondrial)

        return self.stage("embedding", build)

    @cached_property
    def clusters(self) -> DataFrame:
        return self.stage("clusters", lambda: clusters_of(self.embedding))

    @cached_property
    def places(self) -> DataFrame:
        def build() -> DataFrame:
            near = graph.knn(layout.unit_length(self.embedding), layout.NEIGHBOURS + 1)
            return layout.umap(near, self.embedding, seed=self.config.seed)

        return self.stage("layout", build)

    @cached_property
    def phases(self) -> DataFrame:
        return self.stage("phases", lambda: scoring.cell_cycle_phase(scoring.expression_scores(self.fitted, self.gene_sets)))

    @cached_property
    def cells(self) -> DataFrame:
        """One row for each cell with its cluster, place and phase."""

        def build() -> DataFrame:
            found = matrices.called_cells(self.droplets)
            for part in (self.clusters, self.places, self.phases):
                found = found.join(part, CELL, "left")
            return found

        return self.stage("cells", build)

    @cached_property
    def cluster_map(self) -> DataFrame:
        return self.stage("cluster_map", lambda: layout.cluster_map(self.places, self.clusters))

    @cached_property
    def feature_overlay(self) -> DataFrame:
        """The genes of every set on the map, by their depth-corrected counts."""

        def build() -> DataFrame:
            shown = broadcast_bounded(self.gene_sets.select("feature").distinct())
            genes = self.fitted.genes.where("p_g > 0").join(shown, "feature", "left_semi").select("sample", "feature_idx", "feature")
            values = expression.corrected_counts(self.fitted).join(broadcast_bounded(genes), ["sample", "feature_idx"])
            return layout.feature_overlay(self.places, values.withColumnRenamed("log_corrected", "value"))

        return self.stage("feature_overlay", build)

    @cached_property
    def heatmap(self) -> DataFrame:
        """Residuals of the sets' genes, with the cells of a cluster side by side."""

        def build() -> DataFrame:
            order = rank_by_value(self.clusters, ["sample"], "cluster", "barcode", descending=False, rank_col="column")
            values = expression.gene_residuals(self.fitted, self.gene_sets)
            return values.join(order, CELL).select("sample", "cluster", "column", "barcode", "feature_idx", "feature", "residual")

        return self.stage("heatmap", build)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "gene_models": self.gene_models,
            "embedding": self.embedding,
            "clusters": self.clusters,
            "layout": self.places,
            "phases": self.phases,
            "cells": self.cells,
            "cluster_map": self.cluster_map,
            "feature_overlay": self.feature_overlay,
            "heatmap": self.heatmap,
        }


class Run:
    """The whole analysis of a delivery with one configuration; see the module's text for its order."""

    def __init__(self, spark: SparkSession, tables: Tables, config: RunConfig, folder: str):
        self.t, self.config = tables, config
        inputs = [tables.manifest, tables.features, tables.droplets, tables.gene_sets]
        self.stage = Stages(spark, folder, repr(config), inputs)

    @cached_property
    def listed(self) -> DataFrame:
        samples = broadcast_bounded(matrices.manifest_samples(self.t.manifest).select("sample"))
        return self.t.droplets.join(samples, "sample", "left_semi")

    @cached_property
    def contamination(self) -> DataFrame:
        """The estimated background in each sample; samples without one keep their counts."""
        early = self.stage("early_clusters", lambda: clusters_of(embedding_of(expression.expression(self.listed, self.t.features), EARLY_DIMS)))

        def build() -> DataFrame:
            counts = ambient.called_gene_counts(self.listed, self.t.features)
            found = contamination.soup_markers(counts, early)
            return contamination.estimate_rho(counts, early, self.soup, found)

        return self.stage("contamination", build)

    @cached_property
    def soup(self) -> DataFrame:
        def build() -> DataFrame:
            return ambient.soup_shares_by_name(ambient.soup_profile(self.t.manifest, self.listed, self.t.features))

        return self.stage("soup", build)

    @cached_property
    def clean(self) -> DataFrame:
        """Matrix columns of all called cells without the background."""

        def build() -> DataFrame:
            counts = ambient.called_gene_counts(self.listed, self.t.features)
            left = ambient.adjust_counts(counts, self.soup, self.contamination.select("sample", "rho"))
            values = left.where("adjusted > 0").select(*CELL, "feature_idx", F.col("adjusted").alias("value"))
            return as_columns(values, matrices.called_cells(self.listed))

        return self.stage("clean_matrix", build)

    @cached_property
    def hashtags(self) -> DataFrame:
        def build() -> DataFrame:
            clr = hashtags.clr_normalize(hashtags.tag_grid(self.t.manifest, self.listed, self.t.features))
            return hashtags.demultiplex(clr, hashtags.fitted_cutoffs(clr))

        return self.stage("hashtag_classes", build)

    @cached_property
    def doublets(self) -> DataFrame:
        """The class of every cell that its hashtags, if any, leave."""

        def build() -> DataFrame:
            left = self.clean.join(self.hashtags.where("class <> 'Singlet'"), CELL, "left_anti")
            features = doublets.doublet_features(expression.expression(left, self.t.features), self.config.seed)
            called = doublets.call_doublets(doublets.score_doublets(features))
            return left.select(*CELL).join(called, CELL, "left").fillna("singlet", ["class"])

        return self.stage("doublet_classes", build)

    @cached_property
    def quality(self) -> DataFrame:
        def build() -> DataFrame:
            single = self.clean.join(self.doublets.where("class = 'singlet'"), CELL, "left_semi")
            metrics = qc.cell_qc_metrics(single, self.t.features, mt_prefix=self.config.mt_prefix)
            return qc.annotate_qc(metrics, self.config.thresholds)

        return self.stage("cell_qc", build)

    @cached_property
    def units(self) -> UnitAnalysis:
        kept = self.clean.join(self.quality.where("qc_pass"), CELL, "left_semi")
        features = self.t.features.where(F.col("matrix") == matrices.FILTERED)
        if self.config.merge_samples:
            features, kept = merged(features.where("modality = 'Gene Expression'"), kept)
            features, kept = self.stage("merged_features", lambda: features), self.stage("merged_matrix", lambda: kept)
        return UnitAnalysis(self.stage, kept, features, self.t.gene_sets, self.config)

    def tables(self) -> dict[str, DataFrame]:
        """Every result table of the run, computed as far as it isn't stored."""
        return {
            "contamination": self.contamination,
            "hashtag_classes": self.hashtags,
            "doublet_classes": self.doublets,
            "cell_qc": self.quality,
            **self.units.tables(),
        }


def merged(features: DataFrame, droplets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All samples as one unit over the union of their gene names; barcodes get their sample in front."""
    named = matrices.unique_feature_names(features).select("sample", "feature_idx", "feature")
    order = Window.orderBy("feature")  # gene names, whose number does not grow with the cells
    names = named.select("feature").distinct().withColumn("new", F.row_number().over(order) - 1)
    places = named.join(names, "feature").select("sample", "feature_idx", "new")
    values = matrices.explode_counts(droplets).join(broadcast_bounded(places), ["sample", "feature_idx"])
    barcode = F.concat_ws("_", "sample", "barcode").alias("barcode")
    one = values.select(F.lit(MERGED).alias("sample"), barcode, F.col("new").alias("feature_idx"), "value")
    columns = as_columns(one, droplets.select(F.lit(MERGED).alias("sample"), barcode))
    listed = names.select(
        F.lit(MERGED).alias("sample"),
        F.lit(matrices.FILTERED).alias("matrix"),
        F.col("new").alias("feature_idx"),
        F.col("feature").alias("feature_id"),
        "feature",
        F.lit("Gene Expression").alias("modality"),
    )
    return listed, columns


def export_bundle(analysis: UnitAnalysis, folder: str) -> dict[str, DataFrame]:
    """Write each unit's cells, counts and genes as CSV files for a viewer, and read them back.

    ``cells`` (cluster and coordinates) and ``counts`` name a cell by the same
    ``column`` number, and ``counts`` and ``genes`` a gene by ``feature_idx``.
    Cells stand in the order of their clusters.
    """
    placed = rank_by_value(analysis.clusters.join(analysis.places, CELL), ["sample"], "cluster", "barcode", descending=False, rank_col="column")
    cells = placed.select("sample", "column", "barcode", "cluster", "x", "y")
    genes = matrices.matrix_feature_list(analysis.features, matrices.FILTERED).select("sample", "feature_idx", "feature_id", "feature")
    counts = matrices.explode_counts(matrices.distinct_droplets(analysis.droplets, matrices.FILTERED))
    counts = counts.join(broadcast_bounded(genes.select("sample", "feature_idx")), ["sample", "feature_idx"])
    counts = counts.join(cells.select(*CELL, "column"), CELL).select("sample", "column", "feature_idx", "value")
    found = {}
    for name, table in (("cells", cells), ("counts", counts), ("genes", genes)):
        path = f"{folder.rstrip('/')}/{name}"
        table.withColumn("unit", F.col("sample")).sortWithinPartitions("unit", table.columns[1]).write.partitionBy("unit").option("header", True).csv(path)
        found[name] = table.sparkSession.read.schema(table.schema).option("header", True).csv(path).select(*table.columns)
    return found
