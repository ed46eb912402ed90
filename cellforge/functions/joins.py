"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.sources.store import new_store_path

# Dimension tables (feature lists, manifests, fitted gene models, thresholds) are
# broadcast only when they hold at most this many rows.  Larger ones are joined
# by shuffle on the join keys instead, which scales with any size.
DEFAULT_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With ``spark.checkpoint.dir`` set (the shared folder of the cluster) the
    frame is written there and read back, which also keeps later query plans
    small; otherwise it is persisted in memory, spilling to disk.  It is written
    as Parquet: a checkpoint would repeat the sample and barcode of every count
    uncompressed, many times the size of the input.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        path = new_store_path(spark, "table")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def broadcast_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The frame is materialised (see :func:`materialize`) before it is counted,
    so the size check and the join that follows share one computation -- the
    frames passed here are often fitted models derived from large inputs.
    Above the bound the materialised frame is returned without a hint and
    Spark plans a shuffle join.
    """
    kept = materialize(df)
    n = kept.count()
    return F.broadcast(kept) if n <= max_rows else kept
