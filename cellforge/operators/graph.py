"""Neighbour graphs and graph clustering on principal-component scores.

* :func:`knn` -- exact k nearest cells per unit.  Cells are hashed into blocks
  of at most ``block_size``; every (query block, reference block) pair of a unit
  is one co-grouped task that keeps only each query's best ``k`` candidates, and
  a final ranked window merges the per-block candidates.  Work is quadratic in
  a unit's cells (exact search is), but no task holds more than two blocks.
* :func:`knn_approx` -- the same from an inverted index: cells lie in lists around
  centres, and a query meets the members of the few lists nearest to it.
* :func:`snn_graph` -- shared-neighbour weights ``s / (2k - s)`` from the cells
  that list the same neighbour (a sparse product ``A A'``).
* :func:`louvain` -- modularity clustering, for each unit on its own.  A unit whose
  graph is small enough is clustered in one task.  Larger ones move nodes in
  rounds of Spark jobs until that gains nothing, then communities become the nodes
  of a smaller graph, until one task can take it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.joins import broadcast_bounded, materialize
from cellforge.operators.expression import per_chunk, with_chunks

K_NEIGHBOURS = 20
BLOCK_SIZE = 2000
RESOLUTION = 0.8
SNN_PRUNE = 1.0 / 15.0
LIST_SIZE = 500
PROBES = 8
# Links of a graph that one task clusters on its own.
LOCAL_LINKS = 2_000_000


def _block_topk(k: int):
    def run(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or refs.empty:
            return pd.DataFrame(
                {"sample": [], "barcode": [], "neighbor": [], "distance": []}
            )
        q = np.vstack(queries["vec"].to_numpy())
        r = np.vstack(refs["ref_vec"].to_numpy())
        d2 = (q * q).sum(1)[:, None] + (r * r).sum(1)[None, :] - 2.0 * q @ r.T
        d2 = np.maximum(d2, 0.0)
        take = min(k, r.shape[0])
        # All cells up to the k-th distance, with room for rounding, so that every tie is seen.
        furthest = np.partition(d2, take - 1, axis=1)[:, take - 1]
        slack = 1e-9 * (1.0 + (q * q).sum(1) + furthest)
        rows_q, cols_r = np.nonzero(d2 <= (furthest + slack)[:, None])
        found = pd.DataFrame(
            {
                "sample": queries["sample"].iloc[0],
                "barcode": queries["barcode"].to_numpy()[rows_q],
                "neighbor": refs["ref_barcode"].to_numpy()[cols_r],
                "distance": np.sqrt(((q[rows_q] - r[cols_r]) ** 2).sum(1)),
            }
        )
        found["other"] = found["barcode"] != found["neighbor"]
        found = found.sort_values(["barcode", "other", "distance", "neighbor"])
        return found.groupby("barcode").head(k).drop(columns="other")

    return run


def knn(vectors: DataFrame, k: int = K_NEIGHBOURS, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Exact ``k`` nearest cells (self included) by Euclidean distance on ``vec``.

    ``vectors``: ``sample, barcode, vec``.  Returns ``sample, barcode,
    neighbor, rank, distance``.  The cell itself comes first, then the others by
    distance; ties go to the smaller barcode, within a block and between blocks,
    so the result does not depend on the blocking.
    """
    sizes = vectors.groupBy("sample").agg(
        F.greatest(F.lit(1), F.ceil(F.count("*") / F.lit(block_size))).cast("int").alias("n_blocks")
    )
    # Both sides of the block co-group read the same vectors: keep them once.
    cells = materialize(
        vectors.join(broadcast_bounded(sizes), "sample").withColumn(
            "block", F.pmod(F.xxhash64("barcode"), F.col("n_blocks")).cast("int")
        )
    )
    others = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    queries = cells.select(
        "sample", "barcode", "vec", F.col("block").alias("qb"), F.explode(others).alias("rb")
    )
    # Fresh column names on the reference side keep the self-co-group unambiguous.
    refs = cells.select(
        F.col("sample").alias("ref_sample"),
        F.col("barcode").alias("ref_barcode"),
        F.col("vec").alias("ref_vec"),
        F.col("block").alias("rb"),
        F.explode(others).alias("qb"),
    )
    return _nearest(queries, refs, k)


def _nearest(queries: DataFrame, refs: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of all blocks ``rb`` of references that a block ``qb`` of queries meets."""
    candidates = (
        queries.groupBy("sample", "qb", "rb")
        .cogroup(refs.groupBy("ref_sample", "qb", "rb"))
        .applyInPandas(
            _block_topk(k),
            "sample string, barcode string, neighbor string, distance double",
        )
    )
    w = Window.partitionBy("sample", "barcode").orderBy(
        F.col("neighbor") != F.col("barcode"), "distance", "neighbor"
    )
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("sample", "barcode", "neighbor", F.col("rank").cast("int"), "distance")
    )


def _centres(pdf: pd.DataFrame) -> pd.DataFrame:
    """A few rounds of k-means on a unit's sampled cells; ``lists`` centres at most."""
    rows = np.unique(np.vstack(pdf.sort_values("barcode")["vec"].to_numpy()), axis=0)
    count = min(int(pdf["lists"].iloc[0]), len(rows))
    centres = np.random.default_rng(0).permutation(rows)[:count]
    for _ in range(5):
        home = _distances(rows, centres).argmin(1)
        size = np.bincount(home, minlength=count)
        sums = np.stack([np.bincount(home, column, count) for column in rows.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return pd.DataFrame({"sample": [pdf["sample"].iloc[0]], "centres": [list(centres)]})


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared, less the part that is the same for all centres."""
    return (centres * centres).sum(1) - 2 * rows @ centres.T


def knn_approx(
    vectors: DataFrame, k: int = K_NEIGHBOURS, list_size: int = LIST_SIZE, probes: int = PROBES
) -> DataFrame:
    """Nearly the same as :func:`knn`, at a cost that grows with the cells times ``probes * list_size``.

    Centres are fitted to a hashed sample of twenty cells for each list.  Every
    cell lies in the list of its nearest centre and looks for neighbours in the
    ``probes`` nearest lists.  Lists and queries of any size are dealt into blocks,
    so cells that are all alike cost time but never fill a task.
    """
    cells = with_chunks(vectors, 2000).withColumn("lists", F.ceil(F.col("n_cells") / list_size))
    cells = materialize(cells)
    picked = cells.where(F.pmod(F.xxhash64(F.lit(5), "barcode"), "n_cells") < 20 * F.col("lists"))
    models = materialize(picked.groupBy("sample").applyInPandas(_centres, "sample string, centres array<array<double>>"))

    def place(rows: pd.DataFrame, model: pd.Series) -> pd.DataFrame:
        order = _distances(np.vstack(rows["vec"].to_numpy()), np.vstack(model["centres"])).argsort(1)[:, :probes]
        return pd.DataFrame({"sample": rows["sample"], "barcode": rows["barcode"], "vec": rows["vec"], "near": list(order)})

    placed = materialize(per_chunk(cells, models, place, "sample string, barcode string, vec array<double>, near array<int>"))
    home = placed.withColumn("list", F.col("near")[0])
    sizes = home.groupBy("sample", "list").agg(F.ceil(F.count("*") / BLOCK_SIZE).alias("parts"))

    def block(parts: str) -> Column:
        return F.pmod(F.xxhash64("barcode"), F.col(parts))

    name = F.concat_ws("-", "list", "part").alias("rb")
    refs = home.join(broadcast_bounded(sizes), ["sample", "list"]).withColumn("part", block("parts"))
    refs = refs.select(F.col("sample").alias("ref_sample"), F.col("barcode").alias("ref_barcode"), F.col("vec").alias("ref_vec"), name)
    asked = placed.select("sample", "barcode", "vec", F.explode("near").alias("list"))
    crowds = asked.groupBy("sample", "list").agg(F.ceil(F.count("*") / (4 * BLOCK_SIZE)).alias("crowds"))
    met = sizes.join(crowds, ["sample", "list"])
    queries = asked.join(broadcast_bounded(met), ["sample", "list"]).withColumn("qb", block("crowds").cast("string"))

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))

    queries = queries.withColumn("part", each("parts"))
    spread = met.withColumn("part", each("parts")).withColumn("qb", each("crowds"))
    spread = spread.select(F.col("sample").alias("ref_sample"), name, F.col("qb").cast("string"))
    return _nearest(queries.select("sample", "barcode", "vec", "qb", name), refs.join(spread, ["ref_sample", "rb"]), k)


def snn_graph(neighbours: DataFrame, k: int = K_NEIGHBOURS, prune: float = SNN_PRUNE) -> DataFrame:
    """Shared-nearest-neighbour edges ``src, dst, weight = s / (2k - s)`` with weight >= prune.

    Both directions of every edge are emitted; ``s`` counts the neighbours two
    different cells share (a cell is its own neighbour).

    There are hundreds of pairs for each cell, so they travel as arrays of numbers,
    each pair once; only the edges that are left get their names back.
    """
    lists = materialize(neighbours.select("sample", "barcode", "neighbor"))
    cells = materialize(lists.select("sample", "barcode").distinct().withColumn("id", F.monotonically_increasing_id()))
    # The stored tables are small on disk but not in memory, so they are never broadcast.
    numbered = lists.join(cells.hint("merge"), ["sample", "barcode"])
    near = numbered.groupBy("sample", "neighbor").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    later = near.select("ids", F.posexplode("ids").alias("at", "a")).select("a", F.slice("ids", F.col("at") + 2, F.size("ids")).alias("others"))
    # Dealt out by the first cell, the pairs are counted where they are spread out.
    pairs = later.where(F.size("others") > 0).repartition("a").select("a", F.explode("others").alias("b")).where("a <> b")
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("s"))
    weight = F.col("s") / (F.lit(2 * k) - F.col("s"))
    edges = shared.withColumn("weight", weight).filter(F.col("weight") >= F.lit(prune))
    first = cells.select(F.col("id").alias("a"), "sample", F.col("barcode").alias("src"))
    second = cells.select(F.col("id").alias("b"), F.col("barcode").alias("dst"))
    named = edges.join(first.hint("merge"), "a").join(second.hint("merge"), "b")
    both = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return named.select("sample", "weight", F.inline(both)).select("sample", "src", "dst", "weight")


def modularity(edges: DataFrame, labels: DataFrame, resolution: float = RESOLUTION) -> DataFrame:
    """Modularity per unit of a labelling: ``sum_c [in_c / 2m - gamma (tot_c / 2m)^2]``.

    ``edges`` holds both directions (``sample, src, dst, weight``); ``labels``
    is ``sample, node, community``.
    """
    lab = labels.select("sample", "node", "community")
    e = edges.join(lab.withColumnRenamed("node", "src").withColumnRenamed("community", "c1"),
                   ["sample", "src"]).join(
        lab.withColumnRenamed("node", "dst").withColumnRenamed("community", "c2"), ["sample", "dst"]
    )
    two_m = edges.groupBy("sample").agg(F.sum("weight").alias("two_m"))
    inside = e.filter(F.col("c1") == F.col("c2")).groupBy("sample", "c1").agg(
        F.sum("weight").alias("inside")
    )
    tot = e.groupBy("sample", "c1").agg(F.sum("weight").alias("tot"))
    per = tot.join(inside, ["sample", "c1"], "left").join(two_m, "sample")
    term = F.coalesce("inside", F.lit(0.0)) / F.col("two_m") - F.lit(resolution) * F.pow(
        F.col("tot") / F.col("two_m"), 2
    )
    return per.groupBy("sample").agg(F.sum(term).alias("modularity"))


def _with_totals(nodes: DataFrame) -> DataFrame:
    """Add ``tot``, the summed degree of each node's community."""
    tot = nodes.groupBy("sample", "community").agg(F.sum("degree").alias("tot"))
    return nodes.join(tot, ["sample", "community"])


def _best_moves(edges: DataFrame, nodes: DataFrame, resolution: float, turn: int) -> DataFrame:
    """Where each node goes next (``next``) and what it adds to the present modularity (``q``).

    By a hash that changes with ``turn``, half of the communities only send
    nodes and half only receive them, so that neighbours never swap places.
    """
    near = nodes.select("sample", F.col("node").alias("dst"), F.col("community").alias("to"), F.col("tot").alias("to_tot"))
    links = (
        edges.where("src <> dst")
        .join(near, ["sample", "dst"])
        .groupBy("sample", F.col("src").alias("node"), "to")
        .agg(F.sum("weight").alias("link"), F.first("to_tot").alias("to_tot"))
    )

    def receives(community: str) -> Column:
        return F.pmod(F.xxhash64(F.col(community), F.lit(turn)), F.lit(2)) == 0

    scale = F.lit(resolution) * F.col("degree") / F.col("two_m")
    gain = F.col("link") - scale * F.col("to_tot")
    allowed = (F.col("to") != F.col("community")) & receives("to") & ~receives("community")
    state = ["degree", "self", "two_m", "community", "tot"]
    best = (
        nodes.join(links, ["sample", "node"], "left")
        .groupBy("sample", "node", *state)
        .agg(
            F.max(F.when(allowed, F.struct(gain.alias("gain"), "to"))).alias("best"),
            F.coalesce(F.sum(F.when(F.col("to") == F.col("community"), F.col("link"))), F.lit(0.0)).alias("own"),
        )
    )
    stay = F.col("own") - scale * (F.col("tot") - F.col("degree"))
    inside = (F.col("own") + F.col("self")) / F.col("two_m")
    return best.select(
        "sample",
        "node",
        *state,
        F.when(F.col("best.gain") > stay + 1e-12, F.col("best.to")).otherwise(F.col("community")).alias("next"),
        (inside - scale * F.col("tot") / F.col("two_m")).alias("q"),
    )


def _settle(edges: DataFrame, resolution: float, first_turn: int) -> tuple[DataFrame, float]:
    """Move nodes until modularity stops rising: ``sample, node, community`` and the modularity.

    Moves of one round are made at once and can undo each other, so the best
    round is kept; four rounds in a row without a rise end the level.
    """
    degrees = edges.groupBy("sample", F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("weight")).otherwise(0.0)).alias("self"),
    )
    weights = edges.groupBy("sample").agg(F.sum("weight").alias("two_m"))
    nodes = degrees.join(weights, "sample").withColumn("community", F.col("node"))
    best, most, turn, idle = None, float("-inf"), first_turn, 0
    while idle < 4:
        step = materialize(_best_moves(edges, _with_totals(nodes), resolution, turn))
        reached = step.agg(F.sum("q")).first()[0] or 0.0
        idle = 0 if reached > most + 1e-6 else idle + 1
        if best is None or reached > most:
            best, most = step.select("sample", "node", "community"), reached
        nodes = step.select("sample", "node", "degree", "self", "two_m", F.col("next").alias("community"))
        turn += 1
    return best, most


def _absorb_singletons(edges: DataFrame, membership: DataFrame) -> DataFrame:
    """Move every cell left alone in its community to its best-connected larger community."""
    sizes = membership.groupBy("sample", "group").agg(F.count("*").alias("n"))
    tagged = membership.join(sizes, ["sample", "group"])
    alone = tagged.filter(F.col("n") == 1).select("sample", F.col("barcode").alias("src"))
    others = tagged.filter(F.col("n") > 1).select(
        "sample", F.col("barcode").alias("dst"), F.col("group").alias("target")
    )
    links = (
        edges.filter(F.col("src") != F.col("dst"))
        .join(alone, ["sample", "src"], "left_semi")
        .join(others, ["sample", "dst"])
        .groupBy("sample", "src", "target")
        .agg(F.sum("weight").alias("w"))
    )
    w = Window.partitionBy("sample", "src").orderBy(F.col("w").desc(), F.col("target").asc())
    best = (
        links.withColumn("r", F.row_number().over(w))
        .filter("r = 1")
        .select("sample", F.col("src").alias("barcode"), "target")
    )
    return membership.join(best, ["sample", "barcode"], "left").select(
        "sample", "barcode", F.coalesce("target", "group").alias("group")
    )


def local_communities(src: np.ndarray, dst: np.ndarray, weight: np.ndarray, resolution: float) -> np.ndarray:
    """Louvain communities of a graph in memory: the community of nodes 0, 1, ...

    Links come in both directions, at most one between two nodes each way.
    """
    found = np.arange(src.max() + 1 if len(src) else 0)
    total = weight.sum()
    while len(src):
        order = np.argsort(src, kind="stable")
        src, dst, weight = src[order], dst[order], weight[order]
        n = int(max(src.max(), dst.max())) + 1
        edges = np.searchsorted(src, np.arange(n + 1))
        degree = np.bincount(src, weight, n)
        group, tot, moved = np.arange(n), degree.copy(), True
        while moved:
            moved = False
            for node in range(n):
                a, b = edges[node], edges[node + 1]
                other = dst[a:b] != node
                near, at = np.unique(np.append(group[dst[a:b][other]], group[node]), return_inverse=True)
                links = np.bincount(at, np.append(weight[a:b][other], 0.0))
                own = group[node]
                tot[own] -= degree[node]
                gain = links - resolution * degree[node] * tot[near] / total
                best = int(gain.argmax())
                if gain[best] > gain[at[-1]] + 1e-12 * total:
                    group[node], moved = near[best], True
                tot[group[node]] += degree[node]
        names, group = np.unique(group, return_inverse=True)
        found = group[found]
        if len(names) == n:
            return found
        pairs, at = np.unique(group[src] * len(names) + group[dst], return_inverse=True)
        src, dst, weight = pairs // len(names), pairs % len(names), np.bincount(at, weight)
    return found


def _local(pdf: pd.DataFrame, resolution: float) -> pd.DataFrame:
    names, at = np.unique(np.concatenate([pdf["src"], pdf["dst"]]).astype(str), return_inverse=True)
    src, dst = np.split(at, 2)
    order = np.lexsort((dst, src))  # the same links in any order give the same communities
    group = local_communities(src[order], dst[order], pdf["weight"].to_numpy()[order], resolution)
    first = names[np.unique(group, return_index=True)[1]][group]
    return pd.DataFrame({"sample": pdf["sample"].iloc[0], "node": names, "community": first})


def communities(edges: DataFrame, resolution: float) -> DataFrame:
    """``sample, node, community`` of every unit's graph; a unit never depends on the others."""

    def local(graph: DataFrame) -> DataFrame:
        schema = "sample string, node string, community string"
        return graph.groupBy("sample").applyInPandas(lambda pdf: _local(pdf, resolution), schema)

    sizes = edges.groupBy("sample").count()
    large = [r["sample"] for r in sizes.where(F.col("count") > LOCAL_LINKS).collect()]
    found = local(edges.where(~F.col("sample").isin(large)) if large else edges)
    for sample in large:
        graph = edges.where(F.col("sample") == sample)
        members = graph.select("sample", F.col("src").alias("node"), F.col("src").alias("community")).distinct()
        links, turn = graph.count(), 0
        while links > LOCAL_LINKS:
            moved, _ = _settle(graph, resolution, turn)
            graph, members = materialize(_contracted(graph, moved)), materialize(_renamed(members, moved))
            before, links, turn = links, graph.count(), turn + 1000
            if links == before:
                break
        if links <= LOCAL_LINKS:
            members = _renamed(members, local(graph))
        found = found.union(members)
    return found


def _renamed(members: DataFrame, moved: DataFrame) -> DataFrame:
    steps = moved.select("sample", F.col("node").alias("community"), F.col("community").alias("_next"))
    return members.join(steps, ["sample", "community"]).select("sample", "node", F.col("_next").alias("community"))


def _contracted(graph: DataFrame, moved: DataFrame) -> DataFrame:
    """The graph between communities, links within one kept as links to itself."""
    a = moved.select("sample", F.col("node").alias("src"), F.col("community").alias("from"))
    b = moved.select("sample", F.col("node").alias("dst"), F.col("community").alias("to"))
    between = graph.join(a, ["sample", "src"]).join(b, ["sample", "dst"])
    return between.groupBy("sample", F.col("from").alias("src"), F.col("to").alias("dst")).agg(F.sum("weight").alias("weight"))


def louvain(
    edges: DataFrame, resolution: float = RESOLUTION, cells: DataFrame | None = None
) -> DataFrame:
    """Louvain communities of every unit's graph, labelled 0.. by descending size.

    ``edges``: ``sample, src, dst, weight`` with both directions present.
    Cells of ``cells`` (``sample, barcode``) without an edge form clusters of their own.
    Returns ``sample, barcode, cluster``.
    """
    base = materialize(edges.select("sample", "src", "dst", "weight"))
    found = communities(base, resolution).select("sample", F.col("node").alias("barcode"), F.col("community").alias("group"))
    membership = _absorb_singletons(base, materialize(found))
    if cells is not None:
        alone = cells.join(membership, ["sample", "barcode"], "left_anti")
        membership = membership.union(alone.select("sample", "barcode", F.col("barcode").alias("group")))
    sizes = membership.groupBy("sample", "group").agg(
        F.count("*").alias("n"), F.min("barcode").alias("first")
    )
    order = Window.partitionBy("sample").orderBy(F.col("n").desc(), F.col("first").asc())
    labels = sizes.withColumn("cluster", (F.row_number().over(order) - 1).cast("int"))
    return membership.join(labels, ["sample", "group"]).select("sample", "barcode", "cluster")
