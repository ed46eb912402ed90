"""A stored matrix table keyed by ``(sample, matrix, barcode)``, loaded by upsert.

Deliveries may repeat columns.  Loading a batch replaces stored columns with
the same key instead of adding copies, so loading the same rows again changes
nothing.  The table is Parquet partitioned by ``sample``; a batch rewrites only
the sample partitions it touches (dynamic partition overwrite).  The merged
partitions are checkpointed before the overwrite so that the write never reads
the files it replaces.
"""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["sample", "matrix", "barcode"]

STORE_SCHEMA = T.StructType(
    [
        T.StructField("matrix", T.StringType()),
        T.StructField("barcode", T.StringType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
        T.StructField("data", T.ArrayType(T.DoubleType())),
        T.StructField("n_stored", T.IntegerType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("sample", T.StringType()),
    ]
)


def _prepare(batch: DataFrame) -> DataFrame:
    return batch.dropDuplicates(KEY).select(
        "matrix",
        "barcode",
        "indices",
        "data",
        F.size("indices").cast("int").alias("n_stored"),
        F.aggregate("data", F.lit(0.0), lambda acc, v: acc + v).alias("total"),
        "sample",
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path.suffix("/_SUCCESS")) or fs.exists(hadoop_path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored table: ``sample, matrix, barcode, indices, data, n_stored, total``."""
    return spark.read.schema(STORE_SCHEMA).parquet(path).select(
        "sample", "matrix", "barcode", "indices", "data", "n_stored", "total"
    )


def upsert_matrices(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge a batch of delivered columns into the store at ``path``."""
    incoming = _prepare(batch)
    if path_exists(spark, path):
        touched = incoming.select("sample").distinct()
        stored = read_store(spark, path).join(F.broadcast(touched), "sample", "left_semi")
        kept = stored.join(incoming.select(*KEY), KEY, "left_anti").select(*incoming.columns)
        merged = kept.unionByName(incoming).checkpoint()
    else:
        merged = incoming
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sample")
        .parquet(path)
    )


def new_store_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a store under the session's shared checkpoint folder."""
    import uuid

    from cellforge.session import checkpoint_dir

    return str(PurePosixPath(checkpoint_dir(spark)) / f"{name}-{uuid.uuid4().hex}")
