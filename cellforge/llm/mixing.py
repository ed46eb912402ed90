"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight, so
better documents tend to come first (Efraimidis-Spirakis sampling).  A source
whose target exceeds its size is first taken whole as often as it fits; what is
left of the target is filled from the front of the key order.  That front is
described by one cut-off key for each source, so the documents themselves are
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.joins import broadcast_bounded
from cellforge.llm.frames import WORD, bucket_count, running_total, stored


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def letter_share(text: Column) -> Column:
    """A simple quality weight from 0.05 to 1: the squared share of letters in the text."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(letters * letters, F.lit(0.0)), F.lit(0.05))


def drawn_key(weight: Column, seed: int, *identity: str) -> Column:
    """An exponential draw with rate ``weight``, the same in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform) / weight


def fill_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row for each source (``source, source_size``).

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``share`` times the total size.  No target exceeds ``most`` times its
    source's size; what lies above is shared again by weight among the others.
    That ends where each open source has one common level times its weight, and
    sources reach their limit in order of limit over weight.
    """
    everyone, by_name = Window.partitionBy(), Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    filled = Window.partitionBy().orderBy("_full", F.col("source").asc_nulls_last())
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    level = (F.col("_total") - F.col("_spent")) / F.col("_open")
    return (
        sizes.withColumn("_weight", weight)
        .withColumn("_limit", most * F.col("source_size"))
        .withColumn("_full", F.col("_limit") / F.col("_weight"))
        .withColumn("_total", share * F.sum("source_size").over(everyone))
        .withColumn("_spent", F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
        .withColumn(
            "_open", F.sum("_weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        )
        # Spending limits beyond the first source that stays open lowers the level
        # again, so the highest level below its own limit is the common one.
        .withColumn("_level", F.max(F.when(level < F.col("_full"), level)).over(everyone))
        .withColumn("target", F.least(F.col("_limit"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .select("source", "source_size", "target")
    )


def mixture_plan(
    docs: DataFrame,
    weight: Column,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 1,
) -> DataFrame:
    """One row for each source: ``source, source_size, target, epochs, cut_key, cut_id``.

    ``docs`` has ``doc_id, source, text``.  The mix takes each document
    ``epochs`` times, and once more if its key and id are not beyond the cut.
    The last document taken is the one that brings the source nearest its target.
    """
    keyed = stored(
        docs.select(
            "doc_id",
            "source",
            word_count(F.col("text")).alias("_size"),
            drawn_key(weight, seed, "doc_id").alias("_key"),
        )
    )
    sizes = keyed.groupBy("source").agg(F.sum("_size").alias("source_size"), F.count("*").alias("_rows"))
    largest = sizes.agg(F.max("_rows")).first()[0] or 0
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        fill_targets(sizes.select("source", "source_size"), weights, share, most)
        .withColumn("epochs", epochs.cast("int"))
        .withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    # Keys are nearly exponential: this turns them into buckets of similar size.
    buckets = bucket_count(largest)
    bucket = F.floor((1 - F.exp(-F.col("_key") / F.lit(2.0))) * buckets)
    before = running_total(keyed, ["source"], bucket, ["_key", "doc_id"], F.col("_size"), "_before")
    t = broadcast_bounded(targets.select(F.col("source").alias("_source"), "_rest"))
    cuts = (
        before.join(t, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("_size") > 0) & (F.col("_before") + F.col("_size") / 2 <= F.col("_rest")))
        .groupBy("source")
        .agg(F.max(F.struct("_key", "doc_id")).alias("_cut"))
        .select(F.col("source").alias("_source"), "_cut")
    )
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source",
        "source_size",
        "target",
        "epochs",
        F.col("_cut._key").alias("cut_key"),
        F.col("_cut.doc_id").alias("cut_id"),
    )


def mix(docs: DataFrame, plan: DataFrame, weight: Column, seed: int = 1) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (how often the mix takes it) to ``docs``.

    ``weight`` and ``seed`` must be those of the plan.  A null source is a source
    of its own; documents without words get the copies of their key, which add
    nothing to the mix's size.  Columns of ``docs`` with the new names are replaced.
    """
    carried = [c for c in docs.columns if c.lower() not in ("source_size", "target", "copies")]
    parts = [F.col(c).alias(f"_{c}") for c in plan.columns]
    planned = docs.withColumn("_key", drawn_key(weight, seed, "doc_id")).join(
        broadcast_bounded(plan.select(*parts)), F.col("source").eqNullSafe(F.col("_source"))
    )
    front = (F.col("_key") < F.col("_cut_key")) | (
        (F.col("_key") == F.col("_cut_key")) & (F.col("doc_id") <= F.col("_cut_id"))
    )
    return planned.select(
        *carried,
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_epochs") + F.coalesce(front, F.lit(False)).cast("int")).alias("copies"),
    )
