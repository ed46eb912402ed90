"""Whole jobs over a delivery folder: each takes ``(spark, tables_dir)``.

A job reads the validated input tables of ``tables_dir`` (one Parquet file per
table), composes operators and returns the result DataFrame lazily.  Jobs that
depend on a stored run configuration read it from ``analysis_params`` by title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge import config as cfg
from cellforge.functions.joins import broadcast_bounded, materialize
from cellforge.operators import (
    ambient,
    contamination,
    doublets,
    droplets,
    embed,
    expression,
    gene_models,
    graph,
    hashtags,
    layout,
    markers,
    normalize,
    qc,
    reads,
    reports,
    samples,
    scoring,
)
from cellforge.plans import analysis, results
from cellforge.plans.stages import Stages
from cellforge.sources import fastq, matrices, store
from cellforge.sources.store import new_store_path
from cellforge.sources.tables import Tables
from cellforge.streaming import umi_counts

# Title of the stored configuration that the QC jobs follow by default.
STUDY_RUN = "Study run"
# Supplied hashtag cutoff used when per-tag thresholds are not fitted.
HTO_CUTOFF = 30.0
# Gene group displayed by the feature jobs.
DISPLAY_GROUP = "ArterialEC"


def _thresholds(t: Tables, title: str) -> cfg.Thresholds:
    return cfg.load_run_config(t.params, title).thresholds


# ---------------------------------------------------------------- configuration


def validate_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every stored run configuration and report whether it is usable."""
    return cfg.validate_params(Tables(spark, tables_dir).params)


def validate_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the sample list against the delivered matrices."""
    t = Tables(spark, tables_dir)
    return matrices.validate_manifest(t.manifest, t.droplets)


# ---------------------------------------------------------------- matrices


def sparse_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named triplets of every delivered matrix column."""
    t = Tables(spark, tables_dir)
    return matrices.sparse_to_long(t.droplets, t.features)


def split_modalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counts routed to RNA, HTO and antigen assays by capture flags."""
    t = Tables(spark, tables_dir)
    return matrices.split_modalities(t.manifest, t.droplets, t.features)


def align_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw gene features kept after aligning FRP raw matrices to filtered ones."""
    t = Tables(spark, tables_dir)
    return matrices.aligned_raw_features(t.manifest, t.features)


COUNTS_SCHEMA = (
    "matrix string, barcode string, feature_idx int, feature_id string, modality string, "
    "value double, sample string"
)


def run_import(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Import every listed sample's matrices into ``output_dir`` and read the counts back.

    Input schemas are validated on read.  Writes ``counts`` (partitioned by
    sample) and ``status`` (one row per listed sample: ``ok`` or ``no_raw``).
    """
    t = Tables(spark, tables_dir)
    counts, status = matrices.import_counts(t.manifest, t.droplets, t.features)
    out = output_dir.rstrip("/")
    counts.write.mode("overwrite").partitionBy("sample").parquet(f"{out}/counts")
    status.write.mode("overwrite").parquet(f"{out}/status")
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{out}/counts").select(
        "sample", "matrix", "barcode", "feature_idx", "feature_id", "modality", "value"
    )


def import_count_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long counts by modality of every listed sample (raw matrix optional), written and read back."""
    return run_import(spark, tables_dir, store.new_store_path(spark, "imported-counts"))


# ---------------------------------------------------------------- QC


def cell_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total gene count and detected genes per called cell."""
    t = Tables(spark, tables_dir)
    return qc.cell_metrics(t.droplets, t.features)


def percent_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mitochondrial percentage per called cell."""
    t = Tables(spark, tables_dir)
    return qc.percent_features(t.droplets, t.features)


def qc_filter(spark: SparkSession, tables_dir: str, config_title: str = STUDY_RUN) -> DataFrame:
    """Called cells within the configured strict QC bounds."""
    t = Tables(spark, tables_dir)
    metrics = qc.cell_qc_metrics(t.droplets, t.features)
    return qc.qc_filter(metrics, _thresholds(t, config_title)).select(
        "sample", "barcode", "n_count", "n_feature", "pct_mt"
    )


def sample_qc_pass_counts(
    spark: SparkSession, tables_dir: str, config_title: str = STUDY_RUN
) -> DataFrame:
    """How many called cells of each listed sample pass the configured QC."""
    t = Tables(spark, tables_dir)
    return qc.sample_qc_pass_counts(
        t.manifest, t.droplets, t.features, _thresholds(t, config_title)
    )


def stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells and genes per sample before and after QC (template thresholds)."""
    t = Tables(spark, tables_dir)
    return qc.stage_summary(t.droplets, t.features)


def subset_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored filtered value of cells passing the template QC."""
    t = Tables(spark, tables_dir)
    return qc.subset_cells(t.droplets, t.features)


def attach_assay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gene, hashtag and antigen totals per called cell."""
    t = Tables(spark, tables_dir)
    return qc.attach_assay(t.manifest, t.droplets, t.features)


def annotate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell table with QC metrics, pass flag and hashtag class."""
    t = Tables(spark, tables_dir)
    return qc.annotate_cells(t.manifest, t.droplets, t.features, hto_cutoff=HTO_CUTOFF)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells per hashtag class in antibody-capture samples."""
    t = Tables(spark, tables_dir)
    return qc.class_counts(t.manifest, t.droplets, t.features, HTO_CUTOFF)


def keep_hashtag_singlets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Called cells without hashtag negatives and doublets."""
    t = Tables(spark, tables_dir)
    return qc.keep_hashtag_singlets(t.manifest, t.droplets, t.features, HTO_CUTOFF)


def gene_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expressing cells, mean and variance per sample and gene."""
    t = Tables(spark, tables_dir)
    return qc.gene_summary(t.droplets, t.features)


def merge_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listed samples' called cells as one unit over the union of gene names."""
    t = Tables(spark, tables_dir)
    return qc.merge_samples(t.manifest, t.droplets, t.features)


def compare_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike the gene profiles of every two samples are."""
    t = Tables(spark, tables_dir)
    return samples.compare_samples(t.manifest, t.droplets, t.features)


def fetch_features(spark: SparkSession, tables_dir: str, set_name: str = DISPLAY_GROUP) -> DataFrame:
    """Values of the display gene group for every called cell."""
    t = Tables(spark, tables_dir)
    return qc.fetch_features(t.droplets, t.features, t.gene_sets, set_name)


# ---------------------------------------------------------------- reports


def qc_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles of the QC metrics before and after filtering."""
    t = Tables(spark, tables_dir)
    return reports.qc_distribution(t.droplets, t.features)


def approx_qc_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quantiles of the QC metrics for very large samples."""
    t = Tables(spark, tables_dir)
    return reports.approx_qc_quantiles(t.droplets, t.features)


def qc_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned counts against detected genes with their correlation."""
    t = Tables(spark, tables_dir)
    return reports.qc_scatter(t.droplets, t.features)


def droplet_rank_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcode-rank curve of the raw droplets."""
    t = Tables(spark, tables_dir)
    return reports.droplet_rank_table(t.droplets, t.features)


# ---------------------------------------------------------------- reads to counts


def _written(rows: DataFrame, path: str, by: str = "sample") -> DataFrame:
    """Write ``rows`` in one folder for each sample (or other key) and go on from the written table."""
    rows.write.partitionBy(by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _split_fastq(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid pairs and quarantined records, written side by side in a new shared folder."""
    records, out = Tables(spark, tables_dir).fastq, new_store_path(spark, "fastq")
    pairs = _written(fastq.read_fastq(records), f"{out}/pairs")
    return pairs, _written(fastq.quarantine_records(records), f"{out}/quarantine", by="run")


def read_fastq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid read pairs of every run; records that can't be paired are written beside them."""
    return _split_fastq(spark, tables_dir)[0]


def quarantine_fastq_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FASTQ records that cannot enter pairing, with the reason, written beside the valid pairs."""
    return _split_fastq(spark, tables_dir)[1]


def read_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and base position: mean quality and share of uncalled bases."""
    return fastq.read_quality_summary(Tables(spark, tables_dir).fastq)


def extract_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcode, UMI and corrected barcode of every valid read pair."""
    t = Tables(spark, tables_dir)
    return reads.extract_barcodes(t.fastq, t.allow_list).select(
        "read_id", "sample", "barcode_raw", "umi", "barcode"
    )


def assign_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniquely aligned reads assigned to the one gene whose exons they overlap."""
    t = Tables(spark, tables_dir)
    return reads.assign_genes(t.alignments, t.annotation)


def _counted(t: Tables) -> DataFrame:
    return reads.counted_reads(t.fastq, t.alignments, t.annotation, t.allow_list)


def count_umis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Molecules and reads per sample, barcode and gene: the raw count matrix, written by sample."""
    raw = reads.count_umis(*_read_inputs(Tables(spark, tables_dir)))
    return _written(raw, new_store_path(spark, "raw-counts"))


def _read_inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return t.fastq, t.alignments, t.annotation, t.allow_list


def stream_umi_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw count matrix from FASTQ records and alignments read as streams.

    The stream is stopped and started again from its checkpoint, which must not
    count anything twice.
    """
    t, out = Tables(spark, tables_dir), new_store_path(spark, "streamed-counts")
    for _ in range(2):
        umi_counts.follow(t.stream("fastq_records"), t.stream("read_alignments"), t.annotation, t.allow_list, out)
    return umi_counts.current_counts(spark, out)


def call_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell barcodes called from molecule totals; their counts are written by sample."""
    raw = count_umis(spark, tables_dir)
    called = materialize(reads.call_cells(raw))
    _written(reads.called_counts(raw, called), new_store_path(spark, "filtered-counts"))
    return called


def barcode_rank_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Molecule total and rank of every barcode: the knee-plot table."""
    return reads.barcode_rank_table(count_umis(spark, tables_dir))


def sequencing_saturation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of counted reads that repeat an already seen molecule."""
    return reads.sequencing_saturation(_counted(Tables(spark, tables_dir)))


def approx_barcode_umis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct molecules per barcode for very large runs."""
    return reads.approx_barcode_umis(_counted(Tables(spark, tables_dir)))


def reads_to_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and filtered sparse matrices from sequencing reads, written with their feature list.

    The written folder has the layout that the analysis opens: ``matrices``
    by sample and matrix, and ``features``.
    """
    out = new_store_path(spark, "read-matrices")
    positions = reads.feature_positions(Tables(spark, tables_dir).annotation)
    positions.write.parquet(f"{out}/features")
    positions = spark.read.schema(positions.schema).parquet(f"{out}/features")

    counts = count_umis(spark, tables_dir)
    filtered = reads.called_counts(counts, reads.call_cells(counts))
    columns = ["sample", "matrix", "barcode", "indices", "data"]
    matrix = [
        reads.sparse_columns(rows, positions).withColumn("matrix", F.lit(name)).select(columns)
        for name, rows in ((matrices.RAW, counts), (matrices.FILTERED, filtered))
    ]
    both = matrix[0].union(matrix[1])
    both.write.partitionBy("sample", "matrix").parquet(f"{out}/matrices")
    return spark.read.schema(both.schema).parquet(f"{out}/matrices").select(columns)


def sequencing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run summary of every sequenced sample: pairs, barcodes, counted reads and cells."""
    t = Tables(spark, tables_dir)
    barcodes = materialize(reads.extract_barcodes(t.fastq, t.allow_list))
    counted = reads.countable_reads(barcodes, reads.assign_genes(t.alignments, t.annotation))
    molecules = materialize(reads.count_molecules(counted))
    return reads.sequencing_report(t.fastq, barcodes, t.alignments, molecules)


# ---------------------------------------------------------------- normalisation


def fit_gene_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The negative binomial model of every gene seen in five cells or more, by sample."""
    t = Tables(spark, tables_dir)
    return gene_models.fit_gene_models(expression.expression(t.droplets, t.features))


def pearson_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clipped, centred Pearson residuals of every modelled gene in every called cell."""
    t = Tables(spark, tables_dir)
    return expression.pearson_residuals(expression.expression(t.droplets, t.features))


def variable_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3,000 most variable genes per sample by residual variance."""
    t = Tables(spark, tables_dir)
    stats = expression.residual_statistics(expression.expression(t.droplets, t.features))
    return normalize.top_variable(stats)


def regress_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variable-gene residuals with the linear effect of mitochondrial share removed."""
    t = Tables(spark, tables_dir)
    return expression.regress_out(expression.expression(t.droplets, t.features))


def corrected_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts corrected to the sample's median depth."""
    t = Tables(spark, tables_dir)
    return expression.corrected_counts(expression.expression(t.droplets, t.features))


def _embedding(t: Tables, dims: int) -> DataFrame:
    """``sample, barcode, vec``: every cell's scores on the first ``dims`` components."""
    vectors = expression.residual_vectors(expression.expression(t.droplets, t.features))
    scores = embed.score_rows(vectors, embed.principal_components(vectors, dims))
    return materialize(scores)


def pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell scores and component standard deviations of the first 50 components per sample."""
    t = Tables(spark, tables_dir)
    vectors = expression.residual_vectors(expression.expression(t.droplets, t.features))
    return embed.project(vectors, embed.principal_components(vectors))


# ---------------------------------------------------------------- ambient RNA and hashtags

# Supplied contamination fraction used when it is not estimated.
FIXED_RHO = 0.1


def soup_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gene's share of the ambient background per sample."""
    t = Tables(spark, tables_dir)
    return ambient.soup_profile(t.manifest, t.droplets, t.features)


def soup_top_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty genes contributing most to each sample's ambient background."""
    t = Tables(spark, tables_dir)
    return ambient.soup_top_genes(ambient.soup_profile(t.manifest, t.droplets, t.features))


def adjust_counts(spark: SparkSession, tables_dir: str, rho: float = FIXED_RHO) -> DataFrame:
    """Called cells' gene counts with a supplied ambient fraction removed."""
    t = Tables(spark, tables_dir)
    profile = ambient.soup_profile(t.manifest, t.droplets, t.features)
    return ambient.adjust_counts(
        ambient.called_gene_counts(t.droplets, t.features),
        ambient.soup_shares_by_name(profile),
        ambient.fixed_rho(profile, rho),
    )


def droplet_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely the background alone explains each raw droplet above 100 molecules."""
    t = Tables(spark, tables_dir)
    return droplets.background_test(t.manifest, t.droplets, t.features)


def clr_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred log-ratio hashtag values of every cell and tag."""
    t = Tables(spark, tables_dir)
    return hashtags.clr_normalize(hashtags.tag_grid(t.manifest, t.droplets, t.features))


def demultiplex(spark: SparkSession, tables_dir: str, cutoff: float = HTO_CUTOFF) -> DataFrame:
    """Hashtag class, best and second tags and margin of every hashtagged cell."""
    t = Tables(spark, tables_dir)
    grid = hashtags.tag_grid(t.manifest, t.droplets, t.features)
    return hashtags.demultiplex(hashtags.clr_normalize(grid), hashtags.constant_cutoffs(grid, cutoff))


def hashtag_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The count above which a cell carries a tag, fitted for each sample and tag."""
    t = Tables(spark, tables_dir)
    grid = hashtags.tag_grid(t.manifest, t.droplets, t.features)
    return hashtags.fitted_cutoffs(hashtags.clr_normalize(grid))


def demultiplex_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hashtagged cells that carry one tag by the fitted cutoffs; all classes are written."""
    t = Tables(spark, tables_dir)
    clr = materialize(hashtags.clr_normalize(hashtags.tag_grid(t.manifest, t.droplets, t.features)))
    classes = hashtags.demultiplex(clr, hashtags.fitted_cutoffs(clr))
    return _written(classes, new_store_path(spark, "hashtag-classes")).where("class = 'Singlet'")


# ---------------------------------------------------------------- neighbours and clusters

# Principal components used by the neighbour graph of the final clustering.
GRAPH_DIMS = 30


def _with_lone_cells(t: Tables, near: DataFrame) -> DataFrame:
    """Add the cells of samples too small for an embedding, each as its own only neighbour."""
    alone = matrices.called_cells(t.droplets).join(near.select("sample").distinct(), "sample", "left_anti")
    return near.union(alone.select("sample", "barcode", "barcode", F.lit(1), F.lit(0.0)))


def knn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest cells of every cell on the first 30 principal components."""
    t = Tables(spark, tables_dir)
    return _with_lone_cells(t, materialize(graph.knn(_embedding(t, GRAPH_DIMS))))


def knn_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearly the 20 nearest cells of every cell, by a search that skips most of the others."""
    t = Tables(spark, tables_dir)
    return _with_lone_cells(t, materialize(graph.knn_approx(_embedding(t, GRAPH_DIMS))))


def snn_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-nearest-neighbour graph of every sample, between different cells."""
    return graph.snn_graph(graph.knn(_embedding(Tables(spark, tables_dir), GRAPH_DIMS)))


def find_clusters(spark: SparkSession, tables_dir: str, dims: int = GRAPH_DIMS) -> DataFrame:
    """The Louvain cluster (resolution 0.8) of every called cell, written by sample.

    ``cluster`` is null for the cells of samples too small to have variable genes.
    """
    t = Tables(spark, tables_dir)
    vectors = _embedding(t, dims)
    labels = graph.louvain(graph.snn_graph(graph.knn(vectors)), cells=vectors.select("sample", "barcode"))
    cells = matrices.called_cells(t.droplets).join(labels, ["sample", "barcode"], "left")
    return _written(cells, new_store_path(spark, "clusters"))


def _layout(vectors: DataFrame) -> DataFrame:
    return layout.umap(graph.knn(layout.unit_length(vectors), layout.NEIGHBOURS + 1), vectors)


def umap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell's place on a two-dimensional map that keeps similar cells together."""
    return _layout(_embedding(Tables(spark, tables_dir), GRAPH_DIMS))


def cluster_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each gene sets each cluster apart from the sample's other cells."""
    t = Tables(spark, tables_dir)
    labels = find_clusters(spark, tables_dir).where("cluster is not null")
    return markers.cluster_markers(t.droplets, t.features, labels)


# ---------------------------------------------------------------- contamination

# Principal components used by the clustering before decontamination.
EARLY_DIMS = 40


def _early_clusters(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Called cells' gene counts and the clusters of the first, coarse look at them."""
    t = Tables(spark, tables_dir)
    # Not stored: as they come, the values of a cell already lie together, so no later step has to move them.
    counts = ambient.called_gene_counts(t.droplets, t.features)
    return counts, find_clusters(spark, tables_dir, EARLY_DIMS).where("cluster is not null")


def _rho(t: Tables, counts: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    profile = ambient.soup_profile(t.manifest, t.droplets, t.features)
    shares = materialize(ambient.soup_shares_by_name(profile))
    found = contamination.soup_markers(counts, labels)
    return shares, contamination.estimate_rho(counts, labels, shares, found)


def soup_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes typical of one cluster, from which contamination can be told."""
    return contamination.soup_markers(*_early_clusters(spark, tables_dir))


def estimate_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contaminated fraction of each sample whose raw droplets and markers allow an estimate."""
    return _rho(Tables(spark, tables_dir), *_early_clusters(spark, tables_dir))[1]


def decontaminate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Called cells' gene counts less the estimated background, written by sample.

    Samples without raw droplets or without an estimate keep their counts.
    """
    counts, labels = _early_clusters(spark, tables_dir)
    shares, rho = _rho(Tables(spark, tables_dir), counts, labels)
    adjusted = ambient.adjust_counts(counts, shares, rho.select("sample", "rho"))
    return _written(adjusted, new_store_path(spark, "decontaminated"))


# ---------------------------------------------------------------- doublets and gene-set scores


def pair_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed gene counts of seeded random pairs of real cells, one pair per cell."""
    t = Tables(spark, tables_dir)
    return doublets.pair_profiles(
        normalize.gene_counts(t.droplets, t.features), matrices.called_cells(t.droplets)
    )


def doublet_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How near every cell lies to simulated doublets of its sample, and how large it is."""
    t = Tables(spark, tables_dir)
    return doublets.doublet_features(expression.expression(t.droplets, t.features))


def _doublet_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return doublets.score_doublets(doublet_features(spark, tables_dir))


def score_doublets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every called cell looks like two cells in one droplet, from 0 to 1."""
    return _doublet_scores(spark, tables_dir).where("not simulated").drop("simulated")


def _doublet_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of every called cell; those of samples too small to judge are singlets."""
    called = doublets.call_doublets(_doublet_scores(spark, tables_dir))
    cells = matrices.called_cells(Tables(spark, tables_dir).droplets).join(called, ["sample", "barcode"], "left")
    return cells.fillna("singlet", ["class"])


def call_doublets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every called cell as singlet or doublet, by the cutoff that suits its sample best."""
    return _doublet_calls(spark, tables_dir)


def remove_doublets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored values of all assays (genes, hashtags, antigens) of the cells called singlet."""
    t = Tables(spark, tables_dir)
    singlets = _doublet_calls(spark, tables_dir).where("class = 'singlet'").select("sample", "barcode")
    kept = matrices.distinct_droplets(t.droplets, matrices.FILTERED).join(singlets, ["sample", "barcode"], "left_semi")
    listed = matrices.matrix_feature_list(t.features, matrices.FILTERED, None)
    return matrices.explode_counts(kept).join(broadcast_bounded(listed), ["sample", "feature_idx"]).select(
        "sample", "barcode", "modality", "feature_idx", "feature", "value"
    )


def doublet_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells called singlet, with their scores; the classes of all cells are written by sample."""
    classes = _written(_doublet_calls(spark, tables_dir), new_store_path(spark, "doublet-classes"))
    return classes.where("class = 'singlet'").drop("class")


def module_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell, each gene set's mean expression minus that of binned control genes."""
    t = Tables(spark, tables_dir)
    return scoring.expression_scores(expression.expression(t.droplets, t.features), t.gene_sets)


def cell_cycle_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """S and G2M scores and cell-cycle phase of every called cell; null for cells without gene counts."""
    scores = scoring.cell_cycle_phase(module_score(spark, tables_dir))
    return matrices.called_cells(Tables(spark, tables_dir).droplets).join(scores, ["sample", "barcode"], "left")


# ---------------------------------------------------------------- stored matrices

# Number of batches the delivery is loaded in by the store job.
STORE_BATCHES = 2


def upsert_sample_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivered column into a fresh keyed store, in batches, and read it back.

    Batches split the delivery by a hash of the key; copies of a column may
    land in the same or in different batches and still leave one stored row.
    """
    delivered = Tables(spark, tables_dir).droplets
    path = store.new_store_path(spark, "matrix-store")
    batch_of = F.pmod(F.xxhash64("barcode", "indices"), F.lit(STORE_BATCHES))
    for i in range(STORE_BATCHES):
        store.upsert_matrices(spark, delivered.filter(batch_of == i), path)
    return store.read_store(spark, path)


# ---------------------------------------------------------------- whole read-counting run


def run_reads_to_counts(
    spark: SparkSession, tables_dir: str, output_dir: str
) -> DataFrame:
    """Paired FASTQ and alignments to molecule counts and called cells, written to ``output_dir``.

    Writes ``valid_pairs`` and ``quarantine`` (records kept aside with their
    reason), ``raw_counts`` (molecules per barcode and gene, partitioned by
    sample) and ``filtered_counts`` (the called barcodes only).  Later steps
    read the written tables, which also cuts the lineage between them.
    Returns a per-sample summary computed from the written tables.
    """
    t = Tables(spark, tables_dir)
    out = output_dir.rstrip("/")
    fastq.read_fastq(t.fastq).write.mode("overwrite").partitionBy("sample").parquet(
        f"{out}/valid_pairs"
    )
    fastq.quarantine_records(t.fastq).write.mode("overwrite").parquet(f"{out}/quarantine")
    reads.count_umis(*_read_inputs(t)).write.mode("overwrite").partitionBy("sample").parquet(
        f"{out}/raw_counts"
    )
    raw = spark.read.schema(
        "barcode string, feature_id string, umis bigint, reads bigint, sample string"
    ).parquet(f"{out}/raw_counts")
    reads.called_counts(raw, reads.call_cells(raw)).write.mode("overwrite").partitionBy("sample").parquet(
        f"{out}/filtered_counts"
    )

    pairs = spark.read.parquet(f"{out}/valid_pairs").groupBy("sample").agg(
        F.count("*").alias("valid_pairs")
    )
    molecules = raw.groupBy("sample").agg(
        F.count_distinct("barcode").alias("barcodes"),
        F.sum("umis").alias("molecules"),
        F.sum("reads").alias("counted_reads"),
    )
    cells = (
        spark.read.schema("barcode string, feature_id string, umis bigint, reads bigint, sample string")
        .parquet(f"{out}/filtered_counts")
        .groupBy("sample")
        .agg(F.count_distinct("barcode").alias("called_cells"), F.sum("umis").alias("cell_molecules"))
    )
    return (
        pairs.join(molecules, "sample", "full")
        .join(cells, "sample", "left")
        .select(
            "sample",
            F.coalesce("valid_pairs", F.lit(0)).alias("valid_pairs"),
            F.coalesce("counted_reads", F.lit(0)).alias("counted_reads"),
            F.coalesce("barcodes", F.lit(0)).alias("barcodes"),
            F.coalesce("molecules", F.lit(0)).alias("molecules"),
            F.coalesce("called_cells", F.lit(0)).alias("called_cells"),
            F.coalesce("cell_molecules", F.lit(0)).alias("cell_molecules"),
        )
    )


def reads_to_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole read-counting job into a fresh folder under the shared checkpoint folder."""
    return run_reads_to_counts(spark, tables_dir, store.new_store_path(spark, "reads-to-counts"))


# ---------------------------------------------------------------- whole analysis


def _run(spark: SparkSession, tables_dir: str, config_title: str, folder: str | None = None) -> analysis.Run:
    t = Tables(spark, tables_dir)
    return analysis.Run(spark, t, cfg.load_run_config(t.params, config_title), folder or new_store_path(spark, "analysis"))


def run_analysis(
    spark: SparkSession, tables_dir: str, config_title: str = STUDY_RUN, folder: str | None = None
) -> DataFrame:
    """The configured analysis from matrices to clustered cells, with all its tables stored in ``folder``.

    Returns the cells that pass every filter with cluster, place on the map and
    phase.  Called again with the same folder, it goes on after the last stage
    that was finished with the same settings and input files.
    """
    return _run(spark, tables_dir, config_title, folder).tables()["cells"]


def resume_analysis(spark: SparkSession, tables_dir: str, config_title: str = STUDY_RUN) -> DataFrame:
    """A run that stops after the doublets and is taken up again from its stored stages."""
    folder = new_store_path(spark, "analysis")
    _run(spark, tables_dir, config_title, folder).doublets.count()
    return run_analysis(spark, tables_dir, config_title, folder)


def write_analysis_results(
    spark: SparkSession, tables_dir: str, config_title: str = STUDY_RUN
) -> DataFrame:
    """Save every result table of a run with its configuration and versions; verify the round trip.

    Returns one row per saved table with the rows written and read back and
    whether the reloaded table holds exactly the same rows.
    """
    params = Tables(spark, tables_dir).params
    chosen = cfg.parse_params(params).filter((F.col("analysis_title") == config_title) & F.col("valid"))
    params = params.join(chosen.select("config_id"), "config_id", "left_semi").select("params_json")
    saved, out = _run(spark, tables_dir, config_title).tables(), new_store_path(spark, "analysis-results")
    results.write_results(spark, saved, out, params)
    return results.round_trip_report(saved, results.read_results(spark, out, {name: df.schema for name, df in saved.items()}))


def _units(spark: SparkSession, tables_dir: str) -> analysis.UnitAnalysis:
    """The analysis of all called cells as delivered, each sample a unit."""
    t, config = Tables(spark, tables_dir), cfg.RunConfig()
    stage = Stages(spark, new_store_path(spark, "units"), repr(config), [t.droplets, t.features, t.gene_sets])
    return analysis.UnitAnalysis(stage, t.droplets, t.features, t.gene_sets, config)


def cluster_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, place on the map and cell-cycle phase of every called cell, from fitted gene models."""
    return _units(spark, tables_dir).cells


def cluster_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cells each cluster has and where it lies on the map."""
    return _units(spark, tables_dir).cluster_map


def feature_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the genes of the listed sets are expressed on the map, the highest values on top."""
    return _units(spark, tables_dir).feature_overlay


def heatmap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residuals of the listed sets' genes in all cells, ordered by cluster."""
    return _units(spark, tables_dir).heatmap


def export_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export counts, clusters and coordinates of each sample as CSV for a viewer; what was written, by sample."""
    written = analysis.export_bundle(_units(spark, tables_dir), new_store_path(spark, "export"))
    sizes = [table.groupBy("sample").count().select("sample", F.lit(name).alias("table"), F.col("count").alias("rows")) for name, table in written.items()]
    return sizes[0].union(sizes[1]).union(sizes[2])
