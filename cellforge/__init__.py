"""cellforge: single-cell RNA-seq count analysis as Spark DataFrame jobs.

Sparse cell-by-gene count matrices are kept as ordinary long DataFrames
(``sample, barcode, feature_idx, value``; zeros absent) so that every step of
the analysis -- reading delivered matrices, ambient-RNA removal, hashtag
demultiplexing, doublet detection, quality filtering, normalisation, PCA,
neighbour graphs, clustering, layout, gene-set scoring and plot tables -- runs
as a distributed Spark job over many samples at once.

Layout:

* ``sources``   -- table loading, schema checks, matrix and FASTQ decoding
* ``functions`` -- reusable column expressions and join helpers
* ``operators`` -- DataFrame-in, DataFrame-out analysis steps
* ``plans``     -- whole jobs that read the input tables and compose operators
* ``streaming`` -- incremental molecule counting with Structured Streaming
"""

__version__ = "0.1.0"
