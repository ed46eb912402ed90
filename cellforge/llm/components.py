"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.llm.frames import stored


def connected(links: DataFrame) -> DataFrame:
    """``id, root`` for every id in ``links`` (``a, b``): the smallest id that links lead to.

    Each pass gives an id the smallest root among its neighbours and then that
    root's own root, until a pass changes nothing; the passes grow with the
    logarithm of the longest chain for most shapes.  Every pass joins stored
    tables, so Spark can split the rows of an id with very many links.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("root")))
    while True:
        near = both.join(roots, F.col("b") == F.col("id")).groupBy("a").agg(F.min("root").alias("_near"))
        lower = stored(
            roots.join(near, F.col("id") == F.col("a")).select("id", F.least("root", "_near").alias("root"))
        )
        upper = lower.select(F.col("id").alias("_id"), F.col("root").alias("_root"))
        jumped = stored(lower.join(upper, F.col("root") == F.col("_id")).select("id", F.col("_root").alias("root")))
        changed = jumped.select("id", F.col("root").alias("_new")).join(roots, "id").where("_new <> root")
        if changed.isEmpty():
            return jumped
        roots = jumped
