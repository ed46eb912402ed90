from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from cellforge.llm.vector_links import block_cells, grow, near_leaves, vector_links


def expected(rows: dict[int, list | None], least: float) -> dict[int, tuple[int, int]]:
    good = {i: np.array(v, float) for i, v in rows.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {
        i: [j for j, w in good.items() if j != i and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least]
        for i, v in good.items()
    }
    out = {}
    for i in rows:
        seen, todo = {i}, [i]
        while todo:
            new = set(links.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        out[i] = (len(links.get(i, [])), min(seen))
    return out


@pytest.mark.parametrize("spread", [0.02, 0.15, 1.0])
def test_links_equal_those_of_all_pairs(spark, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 8))
    rows = {i: (centres[i % 40] + spread * rng.normal(size=8)).astype("f4").tolist() for i in range(1500)}
    rows |= {2000 + i: rows[7] for i in range(30)}
    rows |= {3000: None, 3001: [0.0] * 8, 3002: [1.0, None], 3003: [float("nan")] * 8, 3004: [1.0, 2.0], 3005: [1.0, 2.1]}
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows.items()], "vec_id long, embedding array<float>, kept int")
    got = vector_links(frame, sample=700, block=100).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected(rows, 0.95)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert vector_links(frame.limit(0)).count() == 0


def test_tree_prunes_distant_leaves():
    rng = np.random.default_rng(5)
    rows = np.repeat(np.eye(16), 100, axis=0) + 0.01 * rng.normal(size=(1600, 16))
    root, leaves = grow(rows / np.linalg.norm(rows, axis=1, keepdims=True))
    assert leaves >= 16
    assert len(near_leaves(root, dict.fromkeys(range(leaves), 0.1), 0.3)) < leaves * leaves / 8


def test_blocks_are_copied_to_groups_not_to_every_block(spark):
    sizes, near = [(0, 4000), (1, 30), (2, 50)], [(0, 0), (0, 1), (1, 1), (2, 2)]
    leaves, cells = block_cells(spark, sizes, near, block=100, group=1000)
    assert {tuple(r) for r in leaves.collect()} == {(0, 0, 40), (1, 40, 1), (2, 41, 1)}
    rows = cells.collect()
    pairs = sorted((r.block, other) for r in rows for other in r.others)
    assert pairs == sorted([(p, q) for p in range(41) for q in range(p, 41)] + [(41, 41)])
    assert {(r.low, r.high, other) for r in rows for other in r.others} <= {(r.low, r.high, r.block) for r in rows}
    assert max(Counter(r.block for r in rows).values()) <= 5
