from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellforge.llm.mixing import fill_targets, letter_share, mix, mixture_plan, word_count


def expected_targets(sizes: dict, share: float = 1.5, most: float = 2.0) -> dict:
    """Share by weight, stop at the limit, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize(
    "sizes",
    [{"a": 100, "b": 10, "c": 5, None: 900}, {"a": 0, "b": 0}, {"z": 7}, {"a": 5, "é": 500, "b": 50, "c": 50, "d": 1}],
)
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in fill_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == pytest.approx(expected_targets(sizes))


def test_sources_come_near_their_targets(spark, odd_docs, no_docs):
    rows = [(i, " ".join(["word"] * (i % 40)), "big" if i % 3 else f"s{i % 4}", 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, target int").repartition(7)
    weight = letter_share(F.col("text"))

    def taken(frame):
        mixed = mix(frame, mixture_plan(frame, weight), weight)
        return mixed.withColumn("taken", word_count(F.col("text")) * F.col("copies"))

    result = taken(docs)
    for r in result.groupBy("source").agg(F.sum("taken").alias("n"), F.first("target").alias("t")).collect():
        assert abs(r.n - r.t) <= 40
    assert result.agg(F.max("copies")).first()[0] <= 2
    assert sorted(result.collect()) == sorted(taken(docs.repartition(3)).collect())
    assert taken(odd_docs).count() == 8
    assert taken(no_docs).count() == 0
