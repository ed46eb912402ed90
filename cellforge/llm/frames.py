"""Frame helpers shared by the corpus operators: lineage cuts, skew-free prefix sums, table access."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellforge.session import checkpoint_dir

# White space that separates words: space and the control characters 9 to 13.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from the stored rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bucket_count(rows: int) -> int:
    """About the square root of the rows, so that neither buckets nor bucket totals pile up in a task."""
    return max(1, math.isqrt(max(rows, 1)))


def running_total(
    df: DataFrame,
    group: list[str],
    bucket: Column,
    order: list[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by ``bucket``, then ``order``; the bucket must not decrease
    along the order wanted.  A group of any size is split over its buckets: the
    rows of one bucket are summed in one task, and the totals of the buckets in
    another.  ``df`` is read twice, so pass a stored frame.
    """
    keyed = df.withColumn("_bucket", bucket).withColumn("_value", value)
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(*group, "_bucket")
        .agg(F.sum("_value").alias("_total"))
        .withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
        .drop("_total")
    )
    before = (
        Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = keyed.withColumn("_inside", F.coalesce(F.sum("_value").over(before), F.lit(0)))
    left, right = inside.alias("l"), starts.alias("r")
    same = F.col("l._bucket") == F.col("r._bucket")
    for column in group:
        same = same & F.col(f"l.{column}").eqNullSafe(F.col(f"r.{column}"))
    kept = [F.col(f"l.{c}") for c in df.columns]
    return left.join(right, same).select(*kept, (F.col("l._inside") + F.col("r._start")).alias(name))
