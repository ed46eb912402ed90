"""All pairs of vectors above a cosine similarity, by a dual traversal of a cover tree.

Unit vectors are compared by distance.  The tree's centres come from a bounded
sample, level by level with halving radii; every vector is then assigned to a
leaf, and the leaves' covering radii are measured over all vectors, so the
sample decides only the speed.  Two leaves are compared only if their balls
come within the distance sought.  Vectors without structure leave the tree
little to prune: the work is then that of comparing all blocks with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.joins import broadcast_bounded
from cellforge.llm.components import connected
from cellforge.llm.frames import stored


@dataclass
class Node:
    centre: np.ndarray
    children: list[Node] = field(default_factory=list)
    leaf: int = -1
    radius: float = 0.0


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * rows @ centres.T, 0))


def grow(sample: np.ndarray, most: int = 64, radius: float = 1.0) -> tuple[Node, int]:
    """A cover tree over the sample and the number of its leaves.

    A node with over ``most`` vectors is split by centres at least ``radius``
    apart, its own centre first, unless that would leave them nearly alone.
    """
    count = 0

    def split(node: Node, rows: np.ndarray, radius: float) -> None:
        nonlocal count
        while len(rows) > most and radius > 1e-3:
            centres, near = [node.centre], distances(rows, node.centre[None])[:, 0]
            while near.max() > radius and len(centres) <= len(rows) // 8:
                centres.append(rows[int(near.argmax())])
                near = np.minimum(near, distances(rows, centres[-1][None])[:, 0])
            if len(centres) > len(rows) // 8:
                break
            if len(centres) > 1:
                node.children = [Node(c) for c in centres]
                home = distances(rows, np.array(centres)).argmin(1)
                for k, child in enumerate(node.children):
                    split(child, rows[home == k], radius / 2)
                return
            radius /= 2
        node.leaf, count = count, count + 1

    root = Node(sample[0])
    split(root, sample, radius)
    return root, count


def assign(root: Node, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leaf of each row, nearest child by nearest child, and the distance to its centre."""
    leaf, gap = np.empty(len(rows), np.int64), np.empty(len(rows))
    todo = [(root, np.arange(len(rows)))]
    while todo:
        node, at = todo.pop()
        if not node.children:
            leaf[at], gap[at] = node.leaf, distances(rows[at], node.centre[None])[:, 0]
            continue
        home = distances(rows[at], np.array([c.centre for c in node.children])).argmin(1)
        todo += [(child, at[home == k]) for k, child in enumerate(node.children)]
    return leaf, gap


def near_leaves(root: Node, radii: dict[int, float], most: float) -> list[tuple[int, int]]:
    """Pairs of filled leaves that may hold vectors at most ``most`` apart."""

    def cover(node: Node) -> float:
        reach = [np.linalg.norm(node.centre - c.centre) + cover(c) for c in node.children]
        node.radius = max(reach) if reach else radii.get(node.leaf, -np.inf)
        return node.radius

    cover(root)
    found, todo = [], [(root, root)]
    while todo:
        x, y = todo.pop()
        if np.linalg.norm(x.centre - y.centre) > x.radius + y.radius + most + 1e-6:
            continue
        if x is y and x.children:
            todo += [(a, b) for i, a in enumerate(x.children) for b in x.children[i:]]
        elif not x.children and not y.children:
            found.append((min(x.leaf, y.leaf), max(x.leaf, y.leaf)))
        elif y.children and (not x.children or y.radius > x.radius):
            todo += [(x, c) for c in y.children]
        else:
            todo += [(c, y) for c in x.children]
    return found


def compared(cells: DataFrame, least: float) -> DataFrame:
    """``id, n, root`` from the blocks of each cell (``low, high, block, others, rows``).

    ``rows`` holds a block's ids, copies and vectors, ``others`` the blocks of the
    same cell that it is compared with.  ``n`` counts the vectors of one other block
    that a vector links with, copies included; ``root`` is the smallest id its
    links lead to within the two.
    """

    def compare(cell: pa.Table) -> pa.Table:
        blocks, pairs = {}, []
        for batch in cell.select(["block", "others", "rows"]).to_batches():
            for block, others, rows in zip(*batch.columns):
                own = rows.values
                blocks[block.as_py()] = own.field("id").to_numpy(), own.field("copies").to_numpy(), matrix(own)
                pairs += [(block.as_py(), other) for other in others.as_py()]
        found = [pa.table({"id": pa.array([], "int64"), "n": pa.array([], "int64"), "root": pa.array([], "int64")})]
        for x, y in pairs:
            found += linked(blocks[x], blocks[y], x == y, least)
        return pa.concat_tables(found)

    return cells.groupBy("low", "high").applyInArrow(compare, "id bigint, n bigint, root bigint")


def linked(x: tuple[np.ndarray, ...], y: tuple[np.ndarray, ...], same: bool, least: float) -> Iterator[pa.Table]:
    """The linked vectors of two blocks (ids, copies, vectors), or of one compared with itself."""
    ids, copies, rows = zip(x, y)
    i, j = np.nonzero(rows[0] @ rows[1].T >= least)
    if same:
        i, j = i[i != j], j[i != j]
    n = [np.bincount(i, copies[1][j], len(ids[0])), np.bincount(j, copies[0][i], len(ids[1]))]
    root = [ids[0].copy()]
    root.append(root[0] if same else ids[1].copy())
    while True:
        low = np.minimum(root[0][i], root[1][j])
        if (low == root[0][i]).all() and (low == root[1][j]).all():
            break
        np.minimum.at(root[0], i, low)
        np.minimum.at(root[1], j, low)
    for k in (0,) if same else (0, 1):
        some = n[k] > 0
        yield pa.table({"id": ids[k][some], "n": n[k][some].astype(np.int64), "root": root[k][some]})


def block_cells(spark: SparkSession, sizes: list[tuple[int, int]], near: list[tuple[int, int]], block: int, group: int) -> tuple[DataFrame, DataFrame]:
    """How leaves are cut into blocks, and which blocks meet in which cell of a grid.

    ``sizes`` has each leaf's number of vectors, ``near`` the pairs of leaves to
    compare.  Blocks of neighbouring leaves form groups of about ``group`` vectors.
    Two groups meet in one cell, so a block is copied once for each group that it
    meets, not for each block.
    Returns ``leaf, first, parts`` and ``low, high, block, others``.
    """
    rows, first, start = [], 0, 0
    for leaf, n in sorted(sizes):
        parts = -(-n // block)
        rows.append((leaf, first, parts, start, n))
        first, start = first + parts, start + n
    leaves = spark.createDataFrame(rows, "leaf bigint, first bigint, parts bigint, start bigint, n bigint")
    pairs = spark.createDataFrame(near, "a bigint, b bigint").repartition("a", "b")
    for leaf, number, place in (("a", "p", "low"), ("b", "q", "high")):
        part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        own = broadcast_bounded(leaves.withColumnRenamed("leaf", leaf))
        pairs = pairs.join(own, leaf).withColumn("part", part).select(
            *(c for c in pairs.columns if c != leaf),
            (F.col("first") + F.col("part")).alias(number),
            F.floor((F.col("start") + F.col("part") * F.col("n") / F.col("parts")) / group).alias(place),
        )
    # Leaves come in order, so the first block of a pair never lies in the later group.
    pairs = pairs.where("p <= q")
    met = pairs.select("low", "high", F.col("p").alias("block"), F.col("q").alias("other")).union(
        pairs.select("low", "high", "q", F.lit(None).cast("bigint"))
    )
    cells = met.distinct().groupBy("low", "high", "block").agg(F.collect_list("other").alias("others"))
    return leaves.select("leaf", "first", "parts"), cells


def matrix(block: pa.StructArray) -> np.ndarray:
    vectors = block.field("unit")
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def unit(vector: Column) -> Column:
    """The vector at length 1 in double precision; null if null, zero, or with a null or infinite part."""
    values = vector.cast("array<double>")
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda a, x: a + x * x))
    return F.when((norm > 0) & (norm < float("inf")), F.transform(values, lambda x: x / norm))


def vector_links(
    vectors: DataFrame,
    least: float = 0.95,
    sample: int = 20_000,
    sample_bytes: int = 64_000_000,
    block: int = 2048,
    group_bytes: int = 64_000_000,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id, embedding``).

    Every pair with a cosine of at least ``least`` is a link, whatever the data.
    Vectors that can't be compared have no links.  Equal vectors are compared
    once; vectors of different lengths never.  Different vectors must have different
    ids; a repeated row counts as one more copy of its vector.  ``sample`` and
    ``sample_bytes`` bound what reaches the driver, to plan the tree; ``group_bytes``
    bounds the vectors of each of the two groups that a task compares.
    """
    rows = stored(
        vectors.select("vec_id", unit(F.col("embedding")).alias("unit"))
        .withColumn("same1", F.when(F.col("unit").isNotNull(), F.xxhash64("unit")))
        .withColumn("same2", F.when(F.col("unit").isNotNull(), F.xxhash64(F.lit(1), "unit")))
    )
    one = stored(
        rows.where("unit is not null")
        .groupBy("same1", "same2")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
    )
    sizes = {r.n: r["count"] for r in one.groupBy(F.size("unit").alias("n")).count().collect()}
    width = max(sizes, key=lambda n: sizes[n], default=1)
    most = max(1, min(sample, sample_bytes // (8 * max(width, 1))))
    picked = one.where(F.size("unit") == width).orderBy("same1", "same2").limit(most).select("unit").toArrow()
    units = picked.column(0).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    root, leaves = grow(units) if len(units) else (Node(np.zeros(width), leaf=0), 1)

    @F.arrow_udf("struct<leaf:bigint,gap:double>")
    def place(units: pa.Array) -> pa.Array:
        leaf, gap = np.empty(len(units), np.int64), np.full(len(units), 2.0)
        fits = units.value_lengths().to_numpy(zero_copy_only=False) == width
        leaf[~fits] = leaves + units.value_lengths().to_numpy(zero_copy_only=False)[~fits]
        if fits.any():
            own = units.filter(pa.array(fits)).flatten().to_numpy().reshape(-1, width)
            leaf[fits], gap[fits] = assign(root, own)
        return pa.StructArray.from_arrays([pa.array(leaf), pa.array(gap)], ["leaf", "gap"])

    placed = stored(one.withColumn("_p", place("unit")).select("id", "copies", "unit", "_p.leaf", "_p.gap"))
    balls = placed.groupBy("leaf").agg(F.max("gap").alias("radius"), F.count("*").alias("n")).collect()
    apart = float(np.sqrt(2 - 2 * least))
    near = near_leaves(root, {b.leaf: b.radius for b in balls}, apart)
    near += [(b.leaf, b.leaf) for b in balls if b.leaf >= leaves]

    # Two groups have to fit into one task, and there should be several cells for every core.
    spark = vectors.sparkSession
    total, widest = sum(b.n for b in balls), max(sizes, default=1)
    groups = math.ceil(math.sqrt(6 * spark.sparkContext.defaultParallelism))
    group = max(block, min(group_bytes // (8 * max(widest, 1)), -(-total // groups)))
    leaf_blocks, cells = block_cells(spark, [(b.leaf, b.n) for b in balls], near, block, group)
    blocks = stored(
        placed.join(broadcast_bounded(leaf_blocks), "leaf")
        .groupBy((F.col("first") + F.pmod(F.xxhash64("id"), "parts")).alias("block"))
        .agg(F.collect_list(F.struct("id", "copies", "unit")).alias("rows"))
    )
    found = stored(compared(cells.join(blocks, "block"), least))

    roots = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    classes = stored(
        one.select("id", "copies", F.col("same1").alias("_1"), F.col("same2").alias("_2"))
        .join(counts, "id", "left")
        .join(roots, "id", "left")
        .select("_1", "_2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("_n"), F.coalesce("root", "id").alias("_root"))
    )
    same = (F.col("same1") == F.col("_1")) & (F.col("same2") == F.col("_2"))
    component = F.coalesce("_root", "vec_id")
    return rows.join(classes, same, "left").select(
        "vec_id",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
