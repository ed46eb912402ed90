"""Exact ranks within large groups without sorting a whole group in one task.

``row_number().over(Window.partitionBy(sample).orderBy(...))`` sends every row
of a sample to one task; one sample may hold a third of all barcodes.  Here the
rank is assembled from three pieces, each computed on small or well-spread
groups:

1. how many rows of the group have a strictly better value (a running sum over
   the per-value histogram -- one row per distinct value);
2. how many rows share the value but have a tie-breaker prefix that sorts
   earlier (a running sum over at most ``4 ** prefix_len``-ish prefix buckets);
3. the row's position among rows sharing value and prefix.

The sum is exactly ``row_number()`` over ``(value desc, tie asc)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.joins import broadcast_bounded


def rank_by_value(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    tie_col: str,
    descending: bool = True,
    prefix_len: int = 4,
    rank_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``rank_col`` ordering rows by ``value_col`` then ``tie_col``.

    ``value_col`` is ordered descending when ``descending``; ``tie_col`` (a
    string) ascending, so ranks are distinct when ``tie_col`` is unique within
    the group.
    """
    value_order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    prefix = F.substring(F.col(tie_col), 1, prefix_len)
    keyed = df.withColumn("_prefix", prefix)

    per_value = keyed.groupBy(*group_cols, value_col).agg(F.count("*").alias("_n_value"))
    w_value = Window.partitionBy(*group_cols).orderBy(value_order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_value = per_value.withColumn(
        "_above", F.coalesce(F.sum("_n_value").over(w_value), F.lit(0))
    ).drop("_n_value")

    per_prefix = keyed.groupBy(*group_cols, value_col, "_prefix").agg(
        F.count("*").alias("_n_prefix")
    )
    w_prefix = Window.partitionBy(*group_cols, value_col).orderBy("_prefix").rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_prefix = per_prefix.withColumn(
        "_before", F.coalesce(F.sum("_n_prefix").over(w_prefix), F.lit(0))
    ).drop("_n_prefix")

    w_row = Window.partitionBy(*group_cols, value_col, "_prefix").orderBy(F.col(tie_col).asc())
    ranked = (
        keyed.withColumn("_pos", F.row_number().over(w_row))
        .join(broadcast_bounded(per_value), [*group_cols, value_col])
        .join(broadcast_bounded(per_prefix), [*group_cols, value_col, "_prefix"])
    )
    return ranked.withColumn(
        rank_col, (F.col("_above") + F.col("_before") + F.col("_pos")).cast("bigint")
    ).drop("_prefix", "_above", "_before", "_pos")
