"""Near-duplicate texts by order MinHash, verified by banded alignment.

A sketch takes, under one random order of all five-word shingles, the two
smallest of a text and keeps them in their order in the text; equal shingles are
told apart by their occurrence number.  Texts that share such a pair are likely
to be close in edit distance, not only in vocabulary.  Each text is first compared
with the leaders of its sketch buckets, which joins most copies at little cost.
Members of a bucket that are still in different classes are then compared with
each other, block by block, so every pair that shares a bucket is either
compared or joined through others.  A link stands when at least 80% of the words
align.

Which pairs share a bucket depends on their shingles: those with a similarity of
0.5 or more nearly always do.  Edits scattered over a text leave fewer shingles
whole, so 16 sketches find 95% of the pairs with a tenth of the words replaced,
74% at 15% and 47% at 20%.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.functions.joins import broadcast_bounded
from cellforge.llm.components import connected
from cellforge.llm.frames import stored
from cellforge.llm.word_hashes import U, hashed_words, mixed, slices

SHINGLE = 5
BLOCK = 200  # texts of a bucket that are compared at once with as many others
BINS = 512
PLACES = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(SHINGLE)], U)


def shingles(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles of all texts, labelled by occurrence; their plain hashes; starts.

    A text of fewer than five words has one shingle of all its words.
    """
    count = np.diff(starts)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(words))
    stop = starts[1:][text]
    plain = np.zeros(len(words), U)
    for k in range(SHINGLE):
        inside = at + k < stop
        plain[inside] += words[np.minimum(at + k, len(words) - 1)][inside] * PLACES[k]
    full = (at + SHINGLE <= stop) | (at == starts[:-1][text])
    plain, text = mixed(plain[full]), text[full]

    # Number the repetitions of a shingle within its text.
    key = plain ^ mixed(text.astype(U) + U(1))
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    run = np.flatnonzero(new)
    occurrence = np.empty(len(ranked), U)
    occurrence[order] = (np.arange(len(ranked)) - np.repeat(run, np.diff(np.append(run, len(ranked))))).astype(U)
    return mixed(plain + occurrence * U(0xA0761D6478BD642F)), plain, np.searchsorted(text, np.arange(len(count) + 1))


def sketched(words: np.ndarray, starts: np.ndarray, sketches: int) -> np.ndarray:
    """One row of ``sketches`` keys for each text; texts must have a word."""
    labelled, _, first = shingles(words, starts)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    keys = np.empty((len(count), sketches), U)
    top = U(2**64 - 1)
    for s in range(sketches):
        order = mixed(labelled + U((s + 1) * 0xE7037ED1A0B428DB % 2**64))
        places = []
        for _ in range(2):
            least = np.minimum.reduceat(order, first[:-1])
            hit = np.flatnonzero(order == least[text])
            place = np.full(len(count), -1)
            place[text[hit][::-1]] = hit[::-1]
            places.append(place)
            order[hit] = top
        low, high = np.minimum(*places), np.maximum(*places)
        keys[:, s] = mixed(labelled[low] * U(3) + mixed(labelled[high] + U(s)))
    return keys


def fingerprints(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two 64-bit sums for each text that only the same words in the same order share."""
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    return np.stack(
        [np.add.reduceat(mixed(words * U(odd) + place.astype(U)), starts[:-1]) for odd in (1, 0x8EBC6AF09C88C6E3)]
    )


def with_sketches(docs: DataFrame, sketches: int) -> DataFrame:
    """``doc_id, same1, same2, keys``: fingerprint and sketches, null for texts without a word."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts in slices(batch.column(1)):
                words, at = hashed_words(data, starts)
                some = np.flatnonzero(np.diff(at))
                same, keys = np.zeros((2, 0), U), np.zeros((0, sketches), U)
                if len(some):
                    filled = np.append(at[some], len(words))
                    same, keys = fingerprints(words, filled), sketched(words, filled, sketches)
                row = np.full(last - first, -1)
                row[some] = np.arange(len(some))
                row = pa.array(row, mask=row < 0)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(some) + 1) * sketches, pa.int32()), pa.array(keys.ravel().view(np.int64))
                )
                columns = [*(pa.array(x.view(np.int64)) for x in same), lists]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *(c.take(row) for c in columns)],
                    ["doc_id", "same1", "same2", "keys"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {kind}, same1 bigint, same2 bigint, keys array<bigint>"
    )


def with_words(docs: DataFrame) -> DataFrame:
    """``id, words``: the hashes of a text's words, four bytes each."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, starts in slices(batch.column(1)):
                words, at = hashed_words(data, starts)
                short = words.astype(np.uint32)
                rows = [short[a:b].tobytes() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(rows, pa.binary())], ["id", "words"]
                )

    return docs.select("doc_id", "text").mapInArrow(hash_all, f"id {kind}, words binary")


def within_band(left: list[np.ndarray], right: list[np.ndarray], band: int) -> np.ndarray:
    """Edit distances in words of many pairs at once, over alignments at most ``band`` off the diagonal.

    Never below the true distance, and equal to it where that is at most ``band``.
    """
    n, m = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    width, far = 2 * band + 1, 1 << 29
    a = np.zeros((int(n.max()), len(left)), np.uint32)
    b = np.zeros((len(left), int(n.max()) + width + 1), np.uint32)
    for i, (x, y) in enumerate(zip(left, right)):
        a[: len(x), i] = x
        y = y[: b.shape[1] - band]
        b[i, band : band + len(y)] = y
    step = np.arange(width, dtype=np.int32)
    row = np.broadcast_to(np.where(step >= band, step - band, far).astype(np.int32), (len(left), width)).copy()
    out = np.full(len(left), far)
    last = m - n + band
    reach = (last >= 0) & (last < width)
    for i in range(a.shape[0] + 1):
        if len(done := np.flatnonzero((n == i) & reach)):
            out[done] = row[done, last[done]]
        if i == a.shape[0]:
            break
        new = row + (b[:, i : i + width] != a[i][:, None])
        new[:, : band - i if i < band else 0] = far  # before the right text begins
        np.minimum(new[:, :-1], row[:, 1:] + 1, out=new[:, :-1])
        new -= step
        np.minimum.accumulate(new, axis=1, out=new)
        row = new + step
    return out


def close_pairs(left: list[np.ndarray], right: list[np.ndarray], least: float) -> np.ndarray:
    """Which pairs align in at least the share ``least`` of the longer text's words."""
    n = np.array([max(len(x), len(y)) for x, y in zip(left, right)])
    most = np.floor((1 - least) * n + 1e-9).astype(int)
    gap = np.array([abs(len(x) - len(y)) for x, y in zip(left, right)])
    close = np.zeros(len(n), bool)
    open_, band = np.flatnonzero(gap <= most), 8
    while len(open_):
        open_ = open_[np.argsort(n[open_], kind="stable")]
        cells = np.cumsum(n[open_]) * (2 * band + 1) // 4_000_000
        for part in np.split(open_, np.flatnonzero(np.diff(cells)) + 1):
            close[part] = within_band([left[i] for i in part], [right[i] for i in part], band) <= most[part]
        open_ = open_[~close[open_] & (most[open_] > band)]
        if band == 8:  # words without a partner in the other text bound the distance from below
            open_ = np.array([i for i in open_ if unmatched(left[i], right[i]) <= most[i]], int)
        band *= 4
    return close


def unmatched(x: np.ndarray, y: np.ndarray) -> int:
    """The longer text's length less the words that both have, repeats counted."""
    values, counts = np.unique(x, return_counts=True)
    others, more = np.unique(y, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    return max(len(x), len(y)) - int(np.minimum(counts[i], more[j]).sum())


def verified(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose ``left`` and ``right`` words align."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                left, right = ([np.frombuffer(x.as_buffer(), np.uint32) for x in part.column(c)] for c in (2, 3))
                yield part.select([0, 1]).filter(pa.array(close_pairs(left, right, least)))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "left", "right").mapInArrow(align, f"a {kind}, b {kind}")


def bucket_leaders(keys: DataFrame) -> DataFrame:
    """``_key, x, y, n``: two leaders and the size of every bucket with more than one text.

    Leaders are the first and last by a hash of their id, the same order in all
    buckets, so the members of a large group mostly meet the same few leaders.
    """
    ranked = F.struct(F.xxhash64("id"), "id")
    return stored(
        keys.groupBy(F.col("key").alias("_key"))
        .agg(F.min(ranked).alias("x"), F.max(ranked).alias("y"), F.count("*").alias("n"))
        .select("_key", F.col("x.id").alias("x"), F.col("y.id").alias("y"), "n")
        .where("x <> y")
    )


def bucket_pairs(keys: DataFrame, leaders: DataFrame) -> DataFrame:
    """``a, b``: the two leaders ``a`` of every bucket with each text ``b`` in it."""
    each = leaders.select("_key", F.explode(F.array("x", "y")).alias("a"))
    met = keys.join(each, F.col("key") == F.col("_key")).where("a <> id")
    return met.select("a", F.col("id").alias("b")).distinct()


def fewest_links(links: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the same texts: one for each ``b``, and those between the leaders ``a``.

    A text may link to the leaders of all its buckets.  It keeps its smallest
    leader, which takes over the links to the others; most texts of a group have
    the same ones, so the table grows with the texts alone.
    """
    met = stored(links.groupBy("b").agg(F.sort_array(F.collect_set("a")).alias("_all")))
    first = F.col("_all")[0]
    between = met.where(F.size("_all") > 1).select("_all").distinct().select(first.alias("a"), F.explode("_all").alias("b"))
    return met.select(first.alias("a"), "b").union(between.where("a <> b").distinct())


def open_members(keys: DataFrame, leaders: DataFrame, roots: DataFrame) -> DataFrame:
    """``id, key, place, class, low, high, left``: what is to be compared in buckets that span several classes.

    The members of a bucket, without its leaders, are dealt into blocks of about
    :data:`BLOCK`; a class that fills a block has blocks of its own, which never
    meet each other.  Rows with the same ``key, low, high`` are two blocks to
    compare, or one with itself; ``left`` marks the first block.
    """
    classes = roots.select(F.col("id").alias("_id"), "root")
    rest = stored(
        keys.join(leaders.where("n > 3"), F.col("key") == F.col("_key"))
        .where("id <> x and id <> y")
        .join(classes, F.col("id") == F.col("_id"), "left")
        .select("id", "key", "place", F.coalesce("root", "id").alias("class"))
    )
    sizes = rest.groupBy(F.col("key").alias("_key"), F.col("class").alias("_class")).agg(F.count("*").alias("_n"))
    sizes = stored(sizes)
    spread = (
        sizes.groupBy(F.col("_key").alias("_open"))
        .agg(F.count("*").alias("_classes"), F.sum(F.when(F.col("_n") < BLOCK, F.col("_n"))).alias("_small"))
        .where("_classes > 1")
    )
    sizes = sizes.join(spread, F.col("_key") == F.col("_open")).withColumn("_own", F.col("_n") >= BLOCK)
    parts = F.ceil(F.when(F.col("_own"), F.col("_n")).otherwise(F.col("_small")) / BLOCK)
    own = F.when(F.col("_own"), F.col("class"))
    members = stored(
        rest.join(sizes, (F.col("key") == F.col("_key")) & (F.col("class") == F.col("_class")))
        .withColumn("own", own)
        .withColumn("block", F.xxhash64(F.col("own").isNull(), "own", F.pmod(F.xxhash64("id"), parts)))
        .select("id", "key", "place", "class", "own", "block")
    )
    blocks = stored(members.select("key", "own", "block").distinct())
    others = blocks.select(F.col("key").alias("_key"), F.col("own").alias("_own"), F.col("block").alias("high"))
    meet = (F.col("key") == F.col("_key")) & (F.col("block") <= F.col("high"))
    meet = meet & (F.col("own").isNull() | F.col("_own").isNull() | (F.col("own") != F.col("_own")))
    met = blocks.join(others, meet).select("_key", F.col("block").alias("low"), "high")
    met = met.withColumn("_block", F.explode(F.array_distinct(F.array("low", "high"))))
    return members.join(met, (F.col("key") == F.col("_key")) & (F.col("block") == F.col("_block"))).select(
        "id", "key", "place", "class", "low", "high", (F.col("block") == F.col("low")).alias("left")
    )


def block_links(members: DataFrame, least: float) -> DataFrame:
    """``a, b``: links between the classes of :func:`open_members` rows with ``words`` and ``keys``."""

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        words = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows["words"]]
        left = rows["left"].to_numpy()
        label = rows["class"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
        keys = np.array(rows["keys"].to_pylist())
        place = rows["place"][0].as_py()
        i, j = np.triu_indices(len(words), 1) if left.all() else map(np.ravel, np.meshgrid(np.flatnonzero(left), np.flatnonzero(~left)))
        apart = label[i] != label[j]
        i, j = i[apart], j[apart]
        for k in range(place):  # such pairs meet in an earlier bucket
            new = keys[i, k] != keys[j, k]
            i, j = i[new], j[new]
        size = np.array([len(x) for x in words])
        bins = np.stack([np.bincount(x % BINS, minlength=BINS) for x in words]).astype(np.uint32)
        found = []
        for at in range(0, len(i), 4096):
            a, b = i[at : at + 4096], j[at : at + 4096]
            # No alignment matches more words than the texts have in common bins.
            needed = np.maximum(size[a], size[b]) * least - 1e-9
            able = np.minimum(size[a], size[b]) >= needed
            a, b, needed = a[able], b[able], needed[able]
            able = np.minimum(bins[a], bins[b]).sum(1) >= needed
            a, b = a[able], b[able]
            while len(a):
                apart = label[a] != label[b]
                a, b = a[apart], b[apart]
                if not len(a):
                    break
                close = close_pairs([words[x] for x in a[:256]], [words[x] for x in b[:256]], least)
                for x, y in zip(a[:256][close], b[:256][close]):
                    if label[x] != label[y]:
                        label[label == label[y]] = label[x]
                        found += [int(x), int(y)]
                a, b = a[256:], b[256:]
        # Each class links to the smallest it was joined with, so that other blocks give the same links.
        joined: dict[int, set] = {}
        for x in found:
            joined.setdefault(label[x], set()).add(rows["class"][x].as_py())
        links = [(min(group), one) for group in joined.values() for one in group if one != min(group)]
        return pa.table([pa.array([x[k] for x in links], rows.schema.field("class").type) for k in (0, 1)], ["a", "b"])

    kind = members.schema["class"].dataType.simpleString()
    return members.groupBy("key", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}").distinct()


def duplicate_classes(docs: DataFrame, least: float = 0.8, sketches: int = 16) -> DataFrame:
    """``doc_id, class_id, kept`` for every row of ``docs`` (``doc_id, text``).

    ``class_id`` is the smallest id among the documents that links and equal
    texts lead to; the document with that id is kept.  Words are compared in
    lower case.  Null texts and those without a word equal no other and stay.  A pair whose shingles overlap by half shares a bucket with
    a probability of about 0.99, closer pairs nearly always.  All pairs that
    share a bucket count, however large it is.
    """
    sketched_docs = stored(with_sketches(docs, sketches))
    texts = stored(
        sketched_docs.where("keys is not null")
        .groupBy("same1", "same2")
        .agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))
    )
    keys = texts.select("id", F.posexplode("keys").alias("place", "key"))
    leaders = bucket_leaders(keys)
    pairs = stored(bucket_pairs(keys, leaders))
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    words = stored(with_words(docs.join(broadcast_bounded(wanted), "doc_id", "left_semi")))
    left = words.select(F.col("id").alias("a"), F.col("words").alias("left"))
    right = words.select(F.col("id").alias("b"), F.col("words").alias("right"))
    roots = connected(fewest_links(verified(pairs.join(left, "a").join(right, "b"), least)))
    members = open_members(keys, leaders, roots).join(words, "id").join(texts.select("id", "keys"), "id")
    more = stored(block_links(members, least))
    if not more.isEmpty():
        roots = connected(roots.select("id", "root").union(more).toDF("a", "b"))

    classes = stored(
        texts.join(roots, "id", "left").select(
            F.col("same1").alias("_1"), F.col("same2").alias("_2"), F.coalesce("root", "id").alias("_class")
        )
    )
    same = (F.col("same1") == F.col("_1")) & (F.col("same2") == F.col("_2"))
    class_id = F.coalesce("_class", "doc_id")
    return sketched_docs.join(classes, same, "left").select(
        "doc_id", class_id.alias("class_id"), (F.col("doc_id") == class_id).alias("kept")
    )


def keep_one(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One document of each duplicate class, with its columns as they were.

    Rows that share an id count as one document.
    """
    others = duplicate_classes(docs, least).where("not kept").select("doc_id")
    return docs.join(broadcast_bounded(others), "doc_id", "left_anti").select(*docs.columns)
