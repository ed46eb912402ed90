"""From crawled documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept.  :func:`run` writes
every stage's result to the shared checkpoint folder and reads it back, so a
lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm import mixing, near_duplicates, packing, quality_rules, secrets
from cellforge.llm.frames import stored, table
from cellforge.llm.jobs import default_ranks
from cellforge.session import checkpoint_dir


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each secret in its place."""
    masked = secrets.mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: never, once or more."""
    weight = mixing.letter_share(F.col("text"))
    mixed = mixing.mix(docs, mixing.mixture_plan(docs, weight), weight)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.select(*docs.columns, copies.alias("_copy")).drop("_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of at most 1024; ``ids`` holds those of each piece."""
    pieces = packing.token_pieces(docs, default_ranks()).withColumn("_row", F.monotonically_increasing_id())
    pieces = stored(pieces)
    return packing.pack(pieces.drop("ids")).join(pieces.select("_row", "ids"), "_row").drop("_row")


STAGES = [
    ("quality rules", reject_junk),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mixing", mix_by_source),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
