"""Rule-based quality filter: length and repetition rules, then divergence from the language.

A document is compared with the other documents of its language through two
histograms, of character classes and of common words.  The distance is the
square root of the Jensen-Shannon divergence in bits, from 0 to 1.  Everything
is built from column functions; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.functions.joins import broadcast_bounded
from cellforge.llm.frames import SPACE, WORD

# Character classes: lower-case letters, capitals, digits, symbols; white space is
# left out, and what remains is punctuation and letters without case.
CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{Nd}", r"#*$%&|<>")
SYMBOLS = CLASSES[3]

# Frequent short words by language; other languages use character classes only.
COMMON_WORDS = {
    "en": "the of and to in is a that it for with was",
    "de": "der die und das in den von zu ist ein nicht mit",
    "fr": "de la le et les des en un une que est pour",
    "es": "de la que el en y los se del las un por",
}


COMMON = max(len(v.split()) for v in COMMON_WORDS.values())

FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def settled(df: DataFrame, *columns: Column) -> DataFrame:
    """``df`` with new columns that are computed once for each row.

    Spark copies the expression of an ordinary column into the filters and
    lambdas that use it, where it may run again for every word.  The output of
    a generator stays as it is.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the array of words.

    Windows are compared by a 64-bit hash, and sorted only in texts that repeat one.
    """
    windows = F.transform(
        F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda third, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), third),
    )

    def covered(placed: Column) -> Column:
        again = F.filter(
            F.transform(
                placed,
                lambda x, i: F.when(
                    (x.h == F.get(placed, i - 1).h) | (x.h == F.get(placed, i + 1).h), x.i
                ),
            ),
            lambda i: i.isNotNull(),
        )
        return F.aggregate(
            F.sort_array(again),
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(
                i.alias("last"), (acc.n + F.least(i - acc.last, F.lit(3))).alias("n")
            ),
            lambda acc: acc.n,
        )

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(placed, covered)
        )

    return let(windows, count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def matching_chars(text: Column, members: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{members}]+", ""))


def with_features(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), ``lang``, the counts of :data:`FEATURES`, ``chars`` and ``common``.

    ``chars`` and ``common`` are histograms that end with all other characters
    or words.  Null texts count as empty.
    """
    columns = {c.lower() for c in docs.columns}
    lang = F.col("lang") if "lang" in columns else F.lit(None).cast("string")
    known = F.create_map(
        *(x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v.split()))))
    )
    words, text = F.col("_words"), F.col("_text")
    def times(i: int) -> Column:
        """How often a listed word occurs: the bytes that vanish with it, over its own."""
        word = F.concat(F.lit(" "), F.get("_listed", F.lit(i)), F.lit(" "))
        gone = F.octet_length("_spaced") - F.octet_length(F.replace("_spaced", word, F.lit("")))
        return F.coalesce((gone / F.octet_length(word)).cast("int"), F.lit(0))

    def with_rest(counts: Column, total: Column) -> Column:
        return F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0), lambda a, x: a + x)))

    source = docs.select(
        F.struct("*").alias("row"), lang.alias("lang"), F.coalesce("text", F.lit("")).alias("_text")
    )
    split = settled(
        source,
        F.try_element_at(known, F.col("lang")).alias("_listed"),
        word_list(text).alias("_words"),
        matching_chars(text, SYMBOLS).alias("_symbols"),
    )
    # Two spaces between words: each keeps one on either side.
    counted = settled(
        split.withColumn("_spaced", F.concat(F.lit(" "), F.array_join("_words", "  "), F.lit(" "))),
        F.length(F.array_join("_words", "")).alias("_n_chars"),
        F.array(*(matching_chars(text, c) for c in CLASSES[:3]), F.col("_symbols")).alias("_chars"),
        F.array(*map(times, range(COMMON))).alias("_common"),
        repeated_words(words).alias("_repeated"),
    )
    return settled(
        counted,
        F.size(words).cast("bigint").alias("n_words"),
        F.col("_n_chars").cast("bigint").alias("word_chars"),
        F.col("_symbols").cast("bigint").alias("n_symbols"),
        repeated_lines(text).cast("bigint").alias("n_dup_lines"),
        F.col("_repeated").cast("bigint").alias("n_repeat_words"),
        with_rest(F.col("_chars"), F.col("_n_chars")).alias("chars"),
        with_rest(F.col("_common"), F.size(words)).alias("common"),
    ).select("row", "lang", *FEATURES, "chars", "common")


def language_references(features: DataFrame, least_words: int = 50) -> DataFrame:
    """The mean share of each class and common word by language: ``lang, chars, common``.

    Every document of at least ``least_words`` words has the same say, so a few
    long ones can't shape a language.
    """
    rows = features.where(F.col("n_words") >= least_words)

    def mean(name: str, length: int) -> Column:
        total = F.aggregate(name, F.lit(0), lambda a, x: a + x)
        return F.array(*(F.coalesce(F.avg(F.get(F.col(name), F.lit(i)) / total), F.lit(0.0)) for i in range(length)))

    return rows.groupBy("lang").agg(
        mean("chars", len(CLASSES) + 1).alias("ref_chars"), mean("common", COMMON + 1).alias("ref_common")
    )


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance between an array of counts and an array of shares."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def distance(total: Column) -> Column:
        terms = F.transform(
            counts, lambda n, i: part(n / total, F.get(reference, i)) + part(F.get(reference, i), n / total)
        )
        return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))

    total = F.aggregate(counts, F.lit(0), lambda a, x: a + x)
    return F.when(total > 0, let(total, distance)).otherwise(0.0)


def judged(
    features: DataFrame,
    references: DataFrame,
    least_words: int = 50,
    most_distance: float = 0.25,
    slack: float = 2.2,
) -> DataFrame:
    """Add ``base_failed``, ``char_distance``, ``word_distance`` and ``kept``.

    Documents under ``least_words`` words, or with over half of their words in
    repeated three-word windows, fail.  Others are kept unless their two distances
    add up to more than ``most_distance + slack / sqrt(n_words)``: histograms of
    short texts stray from their language by chance.  A language without a
    reference rejects nothing.
    """
    r = broadcast_bounded(references.withColumnRenamed("lang", "_lang"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        features.join(r, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("base_failed", failed)
        .withColumn("char_distance", divergence(F.col("chars"), F.col("ref_chars")))
        .withColumn("word_distance", divergence(F.col("common"), F.col("ref_common")))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (
                F.coalesce(F.col("char_distance") + F.col("word_distance"), F.lit(0.0))
                <= most_distance + slack / F.sqrt(F.greatest("n_words", F.lit(1)))
            ),
        )
        .drop("_lang", "ref_chars", "ref_common")
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns as they were."""
    features = with_features(docs)
    return judged(features, language_references(features)).where("kept").select("row.*")
