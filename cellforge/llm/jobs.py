"""Corpus jobs: each reads its tables from a folder and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm import (
    attention_lm,
    collocations,
    hard_negatives,
    mixing,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    toxicity,
    url_templates,
    vector_links,
)
from cellforge.llm.frames import stored, table


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the basic kinds' spans."""
    listed = F.transform("_spans", lambda s: F.concat_ws(":", s.kind, s.start, s.end))
    basic = ("assign", "access", "hex")

    def count(kind: str):
        return F.size(F.filter("_spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    digest = F.array_join(
        F.transform(
            F.filter("_spans", lambda s: s.kind.isin(*basic)),
            lambda s: F.concat_ws(":", s.kind, s.start, s.end),
        ),
        ",",
    )
    found = table(spark, tables_dir, "documents").select(
        "doc_id", secrets.secret_spans(F.col("text")).alias("_spans")
    )
    return found.select(
        "doc_id",
        *map(count, basic),
        F.sha2(digest, 256).alias("base_sha256"),
        F.array_join(listed, ",").alias("spans"),
    )


def pack_documents(
    spark: SparkSession, tables_dir: str, ranks_file: str | None = None, size: int = 1024
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens; one row for each piece."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), ranks_file or default_ranks(), size)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), size)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, repeats counted."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    weight = mixing.letter_share(F.col("text"))
    mixed = mixing.mix(docs, mixing.mixture_plan(docs, weight), weight)
    size = mixing.word_count(F.col("text"))
    return mixed.withColumn("size", size).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document with the figures behind it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    features = quality_rules.with_features(docs)
    features = stored(features.withColumn("row", F.struct("row.doc_id")))
    return quality_rules.judged(features, quality_rules.language_references(features)).select(
        "row.doc_id", *quality_rules.FEATURES, "base_failed", "kept", "char_distance", "word_distance"
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate class of every document, and whether it is the one to keep."""
    return near_duplicates.duplicate_classes(table(spark, tables_dir, "documents"))


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding, how many others are nearly parallel to it and the group they form."""
    return vector_links.vector_links(table(spark, tables_dir, "embeddings"))


# Hosts and paths that the crawl takes or leaves whatever their pages hold.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address: by a rule, else by what pages of its template hold."""
    url = F.col("url")
    pages = table(spark, tables_dir, "pages").select(
        "page_id",
        url_templates.host_of(url).alias("host"),
        url_templates.path_of(url).alias("path"),
        url_templates.looks_bad(F.col("html")).alias("bad"),
    )
    pages = pages.withColumn("rule", url_templates.longest_rule(F.col("host"), F.col("path"), URL_RULES))
    ruled = F.element_at(F.create_map(*(F.lit(x) for pair in URL_RULES.items() for x in pair)), F.col("rule"))
    pages = stored(pages.withColumn("_ruled", ruled))
    learned = stored(url_templates.url_verdicts(pages.select("host", "path", "bad")))
    return pages.join(learned, ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("_ruled", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"),
        "template",
        "bad_share",
    )


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = quality_classifier.quality_scores(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def score_language(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """The log10 probability of every document by two models; a seventh of them is held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = attention_lm.language_scores(docs, ~held_out, ranks_file or default_ranks())
    return scores.select("doc_id", held_out.alias("held_out"), *(c for c in scores.columns if c != "doc_id"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firmest phrases of every language, with the counts behind their scores."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five hard negatives for each of the five positives of every hundredth embedding.

    A seventh of the rows gets the next label first, so that labels and
    neighbourhoods disagree as they do in practice.
    """
    vectors = table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.select("vec_id", label.alias("label"), hard_negatives.whole_parts(F.col("embedding")).alias("parts"))
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)
    return found.withColumn("rank", F.col("rank").cast("int"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is; a fifth of them is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity.toxicity_scores(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), ~held_out
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *toxicity.FEATURES,
    )
