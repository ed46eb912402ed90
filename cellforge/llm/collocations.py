"""Frequent phrases and how firmly their words belong together, by Toivonen's sampling.

A sample of the documents proposes the frequent phrases; the words alone are counted
in all texts at once.  A pass over all texts then counts these and their negative border: every phrase that the sample did not
propose, although both of its parts one word shorter are proposed.  A frequent
phrase of the border means that longer ones may have been missed.  It joins the
proposed ones, and another pass counts what that opens, until a pass finds no
more.  So the sample decides the number of passes, never the result.

These passes work on 64-bit hashes; a proposed set reaches the tasks as a bitmap
of bounded size, which may let through too much but never too little.  A last
pass counts the phrases left by their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.llm.frames import bucket_count, stored
from cellforge.llm.word_hashes import LOWER, U, mixed, slices, span_hashes, word_spans

LONGEST = 4
LENGTH_AT = 62  # the bits of a phrase's key from here on hold its number of words, less one
NO_LANGUAGE = "und"
_BYTES = np.arange(256)
ENDS_PIECE = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
SEPARATES = ENDS_PIECE | np.isin(_BYTES, list(b" \t"))
SEGMENT_BITS = 1 << 20
MOST_BITS = 1 << 30  # the bitmap of proposed phrases takes at most 128 MB


class Bitmap:
    """A set of hashes of which some others may seem to be members."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, U(8 * len(bits) - 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = (hashes & self.mask).astype(np.int64)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def bitmap_of(hashes: DataFrame) -> Bitmap:
    """The ``hash`` column as a bitmap of about 16 bits a member, put together in segments by Spark."""
    size = min(max(SEGMENT_BITS, 1 << (16 * hashes.count()).bit_length()), MOST_BITS)

    def pack(rows: pa.Table) -> pa.Table:
        at = rows["at"].to_numpy()
        flags = np.zeros(SEGMENT_BITS, bool)
        flags[at % SEGMENT_BITS] = True
        packed = np.packbits(flags, bitorder="little").tobytes()
        return pa.table([pa.array([at[0] // SEGMENT_BITS]), pa.array([packed], pa.binary())], ["segment", "packed"])

    at = F.col("hash").bitwiseAND(F.lit(size - 1))
    segment = F.floor(F.col("at") / SEGMENT_BITS).alias("segment")
    bits = np.zeros(size // 8, np.uint8)
    for row in hashes.select(at.alias("at")).groupBy(segment).applyInArrow(pack, "segment bigint, packed binary").collect():
        start = row.segment * SEGMENT_BITS // 8
        bits[start : start + SEGMENT_BITS // 8] = np.frombuffer(row.packed, np.uint8)
    return Bitmap(bits)


class Phrases:
    """The words of a run of texts and the hashes of all phrases in them."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, langs: list[str], sampled: np.ndarray | None = None):
        self.data = data
        self.begin, self.end = word_spans(data, starts, SEPARATES)
        text = np.searchsorted(starts[1:], self.begin, "right")
        # Never falls, and rises from one piece or text to the next.
        self.piece = np.concatenate([[0], np.cumsum(ENDS_PIECE[data])])[self.begin] + text
        salts = {x: U(int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest())) for x in set(langs)}
        salt = np.array([salts[x] for x in langs], U)
        self.lang, self.sampled = np.array(langs, object)[text], None if sampled is None else sampled[text]
        word = mixed(span_hashes(data, self.begin, self.end) ^ salt[text])
        self.hashes = [word]
        for n in range(2, LONGEST + 1):
            shorter = self.hashes[-1][: max(len(word) - n + 1, 0)]
            self.hashes.append(mixed(shorter * U(0x9FB21C651E98DF25) + word[n - 1 :][: len(shorter)]))

    def whole(self, n: int) -> np.ndarray:
        """Which runs of ``n`` words lie in one piece."""
        last = len(self.hashes[n - 1])
        return self.piece[:last] == self.piece[n - 1 : n - 1 + last]

    def open(self, n: int, proposed: Bitmap) -> np.ndarray:
        """Which runs of ``n`` words, two at least, are proposed or on the border: those with proposed parts."""
        if n == 1:
            return np.zeros(len(self.hashes[0]), bool)
        parts = proposed.has(self.hashes[n - 2])
        return self.whole(n) & parts[:-1] & parts[1:]

    def spelled(self, at: np.ndarray, n: int) -> pa.Array:
        """The phrases of ``n`` words from the words ``at``, lower-cased and joined by single spaces."""
        words = at[:, None] + np.arange(n)
        size = (self.end - self.begin)[words] + 1
        edges = np.concatenate([[0], np.cumsum(size.ravel())])
        place = np.arange(edges[-1]) + np.repeat(self.begin[words].ravel() - edges[:-1], size.ravel())
        text = LOWER[self.data[np.minimum(place, len(self.data) - 1)]]
        text[edges[1:] - 1] = 32
        keep = np.ones(len(text), bool)
        keep[edges[n::n] - 1] = False  # no space after the last word
        offsets = edges[::n] - np.arange(len(at) + 1)
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text[keep]))


def read_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Phrases]:
    for batch in batches:
        langs = batch.column(0).to_pylist()
        sampled = batch.column(2).to_numpy(zero_copy_only=False) if batch.num_columns > 2 else None
        for first, last, data, starts in slices(batch.column(1)):
            if len(data):
                yield Phrases(data, starts, langs[first:last], None if sampled is None else sampled[first:last])


def keyed(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes whose two highest bits, which no bitmap reads, tell the number of words."""
    return hashes & U((1 << LENGTH_AT) - 1) | U(n - 1 << LENGTH_AT)


def summed_hashes(
    batches: Iterator[pa.RecordBatch], choose: Callable[[Phrases, int], np.ndarray], most: int = 3_000_000
) -> Iterator[pa.RecordBatch]:
    """``hash, n`` of the chosen phrases, once for each run of texts with about ``most`` of them."""
    lengths = range(1, LONGEST + 1)
    waiting: list[list[np.ndarray]] = [[] for _ in lengths]

    def summed() -> Iterator[pa.RecordBatch]:
        for some in waiting:
            if some:
                found, counts = np.unique(np.concatenate(some), return_counts=True)
                some.clear()
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["hash", "n"])

    size = 0
    for phrases in read_phrases(batches):
        for n, some in zip(lengths, waiting):
            some.append(keyed(phrases.hashes[n - 1][choose(phrases, n)], n))
            size += len(some[-1])
        if size >= most:
            yield from summed()
            size = 0
    yield from summed()


def hash_counts(texts: DataFrame, choose: Callable[[Phrases, int], np.ndarray]) -> DataFrame:
    """``hash, length, n`` of the phrases at the places that ``choose`` gives for each length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed_hashes(batches, choose)

    # Most phrases are rare, so they are dealt out as they come; a partial sum would shrink little.
    parts = texts.select("lang", "text", "sampled").mapInArrow(count, "hash bigint, n bigint")
    length = (F.shiftrightunsigned("hash", LENGTH_AT) + 1).cast("tinyint").alias("length")
    return parts.repartition("hash").groupBy("hash").agg(F.sum("n").alias("n")).select("hash", length, "n")


def frequent_hashes(texts: DataFrame, least: int, share: float) -> DataFrame:
    """``hash`` of every phrase that occurs ``least`` times or more, and of hardly any other."""
    send = texts.sparkSession.sparkContext.broadcast
    sampled = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    texts = texts.withColumn("sampled", F.coalesce(sampled, F.lit(False)))
    hopeful = max(1, int(least * share * 0.6))
    # Single words are counted over all texts at once, longer phrases in the sample.
    first = hash_counts(texts, lambda phrases, n: phrases.whole(n) & ((n == 1) | phrases.sampled[: len(phrases.hashes[n - 1])]))
    proposed = stored(first.where(F.col("n") >= F.when(F.col("length") == 1, least).otherwise(hopeful)).drop("n"))
    words = proposed.where("length = 1")

    known = send(bitmap_of(proposed))
    counted = hash_counts(texts, lambda phrases, n: phrases.open(n, known.value))
    found = stored(words.union(counted.where(F.col("n") >= least).drop("n")))
    fresh = found
    while True:
        # The longest phrases open no others.
        missed = stored(fresh.where(F.col("length") < LONGEST).join(proposed, "hash", "left_anti"))
        if missed.isEmpty():
            return found
        proposed = stored(proposed.union(missed))
        wider = send(bitmap_of(proposed))
        counted = hash_counts(texts, opened_by(wider, known))
        fresh = stored(counted.where(F.col("n") >= least).drop("n").join(found, "hash", "left_anti"))
        found, known = stored(found.union(fresh)), wider


def opened_by(wider: Broadcast, known: Broadcast) -> Callable[[Phrases, int], np.ndarray]:
    """Choose what is open now but was not before, and so has not been counted."""
    return lambda phrases, n: phrases.open(n, wider.value) & ~phrases.open(n, known.value)


def phrase_counts(texts: DataFrame, least: int, share: float) -> DataFrame:
    """``lang, phrase, n`` of the phrases that occur ``least`` times; null phrase: all words of the language."""
    send = texts.sparkSession.sparkContext.broadcast(bitmap_of(frequent_hashes(texts, least, share)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "n"]
        for phrases in read_phrases(batches):
            langs, counts = np.unique(phrases.lang.astype(str), return_counts=True)
            nulls = pa.nulls(len(langs), pa.large_string())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), nulls, pa.array(counts)], names)
            for n in range(1, LONGEST + 1):
                at = np.flatnonzero(phrases.whole(n) & send.value.has(phrases.hashes[n - 1]))
                _, first, counts = np.unique(phrases.hashes[n - 1][at], return_index=True, return_counts=True)
                for some in np.array_split(np.arange(len(first)), len(first) // 50_000 + 1):
                    chosen = at[first[some]]
                    columns = [pa.array(phrases.lang[chosen], pa.string()), phrases.spelled(chosen, n), pa.array(counts[some])]
                    yield pa.RecordBatch.from_arrays(columns, names)

    rows = texts.select("lang", "text").mapInArrow(count, "lang string, phrase string, n bigint")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= least))


def part(words: str, first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def exact(count: str) -> Column:
    return F.col(count).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, share: float = 0.125) -> DataFrame:
    """The firmest phrases of two to four words of each language of ``docs`` (``doc_id, text, lang``).

    Returns ``lang, rank, phrase, a, l, r, n, score``.  A phrase that occurs ``a``
    times is cut in two where its parts, which occur ``l`` and ``r`` times, hold
    together least; the score is ``2 a / (l + r)`` in millionths.  Phrases that
    mostly occur within a longer one give way to it.

    Letters A to Z are compared in lower case.  Null texts are empty, a null
    language is ``und``, repeated rows count as often as they come, and without
    frequent phrases the result is empty.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counts = stored(phrase_counts(texts, least, share))
    known = counts.where("phrase is not null").withColumn("words", F.split("phrase", " "))
    long = known.where(F.size("words") > 1).withColumnRenamed("n", "a")

    cuts = long.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("_first", part("words", F.lit(1), F.col("k")))
    cuts = cuts.withColumn("_rest", part("words", F.col("k") + 1, F.size("words")))
    first = known.select("lang", F.col("phrase").alias("_first"), F.col("n").alias("l"))
    rest = known.select("lang", F.col("phrase").alias("_rest"), F.col("n").alias("r"))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    scored = cuts.join(first, ["lang", "_first"]).join(rest, ["lang", "_rest"]).groupBy("lang", "phrase", "a").agg(weakest.alias("_cut"))

    inner = F.sequence(F.lit(2), F.size("words") - 1)
    inside = (
        long.where(F.size("words") > 2)
        .select("lang", "a", "words", F.explode(inner).alias("_size"))
        .select("lang", "a", "words", "_size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("_size") + 1)).alias("_from"))
        .groupBy("lang", part("words", F.col("_from"), F.col("_size")).alias("phrase"))
        .agg(F.max("a").alias("_within"))
    )
    swallowed = F.coalesce(exact("_within") * 100 >= exact("a") * 80, F.lit(False))
    left = stored(
        scored.join(inside, ["lang", "phrase"], "left")
        .where(~swallowed)
        .select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    )

    # The best of each bucket first, so that no task ranks a whole language.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(bucket_count(left.count()) // 64 + 1))
    best = left.withColumn("_place", F.row_number().over(Window.partitionBy("lang", bucket).orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = best.where(F.col("_place") <= top).withColumn("rank", rank).where(F.col("rank") <= top)
    totals = counts.where("phrase is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
