"""Hard negatives for contrastive training, scored exactly by lookups (the Four-Russians method).

Vectors are whole numbers here.  For every group of eight dimensions an anchor
has a table with the sum of each of the 256 subsets of its components.  A
candidate is stored as bit planes: one byte says which of eight components have
a given bit set.  That byte picks the sum in the table; shifted by the bit's
place and added up over planes and groups, the sums are the inner product.

Anchors and candidates meet in blocks, dealt evenly over the tasks.  A block pair
hands on only the best few candidates of each anchor, and a ranked window joins
those of all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.llm.frames import stored

GROUP = 8
ANCHORS = 1024  # anchors of a block
CANDIDATES = 4096  # candidates of a block
_SUBSETS = (np.arange(256)[:, None] >> np.arange(GROUP)) & 1


def whole_parts(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null if one is null or not finite."""
    values = vector.cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale)))


def subset_tables(anchors: np.ndarray) -> np.ndarray:
    """``[group, subset, anchor]``: sums of the anchors' components in each subset of eight dimensions."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % GROUP)))
    return np.stack([_SUBSETS @ part.T for part in np.split(padded, padded.shape[1] // GROUP, axis=1)])


def bit_planes(rows: np.ndarray) -> tuple[np.ndarray, int]:
    """``[plane, group, row]`` bytes of the components less the smallest, and that smallest component."""
    low = int(rows.min())
    rest = np.pad(rows - low, ((0, 0), (0, -rows.shape[1] % GROUP)))
    planes = max(int(rest.max()).bit_length(), 1)
    bits = ((rest[None] >> np.arange(planes)[:, None, None]) & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").transpose(0, 2, 1), low


def inner_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """``[row, anchor]`` inner products of whole vectors, exact within 64 bits."""
    # No partial sum passes this; scores are compared in percent, which takes seven bits more.
    reach = (float(np.abs(rows.astype(float)).max()) * 2 + 1) * np.abs(anchors.astype(float)).sum(1).max()
    if reach >= 2.0**55:
        raise OverflowError("the components are too large for exact inner products in 64 bits")
    tables, (planes, low) = subset_tables(anchors), bit_planes(rows)
    kind = np.int32 if reach < 2.0**30 else np.int64
    tables = tables.astype(kind)
    scores = np.empty((len(rows), len(anchors)), kind)
    scores[:] = (low * anchors.sum(1)).astype(kind)
    for place, groups in enumerate(planes):
        plane = np.zeros_like(scores)
        for table, subset in zip(tables, groups):
            plane += table[subset]
        scores += plane << kind(place)
    return scores


def ranked(scores: np.ndarray) -> np.ndarray:
    """``[anchor, place]``: rows by descending score, then in their order."""
    return np.argsort(-scores.T.astype(np.int64), axis=1, kind="stable")


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """``width, block, ids, labels, parts``: vectors of equal length in blocks of about ``size``, by id.

    Of rows that share an id the first by label and components counts.  A column
    ``limits`` with as many numbers in every row is packed along.
    """
    extra = ["limits"] if "limits" in rows.columns else []

    def pack(table: pa.Table) -> pa.Table:
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        width = table["width"][0].as_py()
        parts = table["parts"].combine_chunks().flatten().to_numpy().reshape(len(ids), width)
        order = np.lexsort((*parts.T[::-1], labels, ids))
        order = order[np.append(True, ids[order][1:] != ids[order][:-1])]
        columns = [ids[order], labels[order], parts[order]]
        columns += [table[name].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order] for name in extra]
        return pa.table(
            [table["width"][:1], table["block"][:1], *(pa.array([c.astype("<i8").tobytes()], pa.binary()) for c in columns)],
            ["width", "block", "ids", "labels", "parts", *extra],
        )

    count = max(1, -(-rows.count() // size))
    dealt = rows.withColumn("width", F.size("parts")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)))
    packed = ", ".join(f"{name} binary" for name in ("ids", "labels", "parts", *extra))
    return stored(dealt.groupBy("width", "block").applyInArrow(pack, f"width int, block bigint, {packed}"))


def met(anchors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every block of anchors beside every block of candidates of the same width, spread evenly."""
    left = anchors.select("width", *(F.col(c).alias(f"a_{c}") for c in anchors.columns if c != "width"))
    last = anchors.agg(F.max("block")).first()[0]
    if last is None:
        last = 0
    pairs = candidates.select("width", "block", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("a_block"))
    pairs = pairs.repartition("width", "a_block", "block")
    return pairs.join(left, ["width", "a_block"]).join(candidates, ["width", "block"])


def best_of(
    pairs: DataFrame, choose: Callable[[np.ndarray, dict], tuple[np.ndarray, ...]], names: list[str]
) -> DataFrame:
    """Rows of whole numbers ``names`` that ``choose`` picks from the scores of each pair of blocks."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {
                    name: np.frombuffer(batch.column(name)[row].as_buffer(), "<i8")
                    for name in batch.schema.names
                    if pa.types.is_binary(batch.schema.field(name).type)
                }
                width = batch.column("width")[row].as_py()
                block["parts"], block["a_parts"] = (block[c].reshape(-1, width) for c in ("parts", "a_parts"))
                found = choose(inner_products(block["parts"], block["a_parts"]), block)
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in found], names)

    return pairs.mapInArrow(score, ", ".join(f"{name} bigint" for name in names))


def first_rows(found: DataFrame, keys: list[str], score: str, tie: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(tie))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """The best-scored rows of other labels for every anchor and positive, close below the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``parts`` (whole components, see
    :func:`whole_parts`); ``is_anchor`` is an expression of ``vec_id``.  An
    anchor's positives are its ``positives`` best other rows of its label.  Their
    negatives are the ``negatives`` best rows of other labels that score from
    ``low`` to ``high`` percent of the positive.  Equal scores go by id.

    Rows with a null label or null ``parts`` take no part, vectors of different
    lengths never meet, and rows that share an id count once.
    """
    rows = vectors.select("vec_id", F.col("label").cast("bigint").alias("label"), "parts")
    rows = rows.where("label is not null and parts is not null and size(parts) > 0")
    candidates, chosen = blocks(rows, CANDIDATES), rows.where(is_anchor)

    def nearest(scores: np.ndarray, block: dict) -> tuple[np.ndarray, ...]:
        at, other = [], []
        for label in np.unique(block["a_labels"]):  # only rows of the anchor's label
            mine, alike = np.flatnonzero(block["a_labels"] == label), np.flatnonzero(block["labels"] == label)
            # One more than needed, as an anchor may find itself.
            order = ranked(scores[np.ix_(alike, mine)])[:, : positives + 1]
            at.append(np.repeat(mine, order.shape[1]))
            other.append(alike[order.ravel()])
        at, other = np.concatenate(at), np.concatenate(other)
        apart = block["a_ids"][at] != block["ids"][other]
        at, other = at[apart], other[apart]
        return block["a_ids"][at], block["ids"][other], scores[other, at]

    near = best_of(met(blocks(chosen, ANCHORS), candidates), nearest, ["anchor_id", "positive_id", "positive_score"])
    near = stored(first_rows(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))

    # Every anchor takes the scores of its positives along, filled up with -1.
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("positive_score").alias("limits"))
    filled = F.slice(F.concat("limits", F.array_repeat(F.lit(-1).cast("bigint"), positives)), 1, positives)
    limited = blocks(chosen.join(limits.withColumn("limits", filled), "vec_id"), ANCHORS)

    def below(scores: np.ndarray, block: dict) -> tuple[np.ndarray, ...]:
        order = ranked(scores)
        limits = block["a_limits"].reshape(-1, positives)
        found = []
        for a, line in enumerate(order):
            line = line[block["labels"][line] != block["a_labels"][a]]
            falling = -scores[line, a].astype(np.int64)
            for limit in np.unique(limits[a][limits[a] >= 0]):
                first = np.searchsorted(falling * 100, -limit * high)
                some = line[first : first + negatives]
                some = some[scores[some, a].astype(np.int64) * 100 >= limit * low]
                found.append((np.full(len(some), block["a_ids"][a]), np.full(len(some), limit), block["ids"][some], scores[some, a]))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0),) * 4

    columns = ["anchor_id", "positive_score", "negative_id", "negative_score"]
    under = best_of(met(limited, candidates), below, columns)
    under = first_rows(under, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(under, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
