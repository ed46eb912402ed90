from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellforge.llm.quality_rules import FEATURES, divergence, judged, keep_good, language_references, with_features


def counted(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    at: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        at.setdefault(tuple(words[i : i + 3]), []).append(i)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({i + k for places in at.values() if len(places) > 1 for i in places for k in range(3)}),
    )


def test_counts_equal_a_plain_count(spark, odd_docs):
    rnd = random.Random(5)
    texts = ["".join(rnd.choice(["a", "b", "a b c", " ", "\n", "\t", "#", "É|"]) for _ in range(rnd.randint(0, 60))) for _ in range(300)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id bigint, text string"))
    for r in with_features(docs).select("row.text", *FEATURES).collect():
        assert tuple(r[1:]) == counted(r.text), r.text


def test_divergence(spark):
    row = spark.range(1).select(
        divergence(F.array(F.lit(2), F.lit(2), F.lit(0)), F.array(F.lit(0.5), F.lit(0.5), F.lit(0.0))).alias("same"),
        divergence(F.array(F.lit(4), F.lit(0)), F.array(F.lit(0.0), F.lit(1.0))).alias("apart"),
        divergence(F.array(F.lit(3), F.lit(1)), F.array(F.lit(0.5), F.lit(0.5))).alias("between"),
    ).first()
    p, q = (0.75, 0.25), (0.5, 0.5)
    kl = sum(a * math.log2(2 * a / (a + b)) + b * math.log2(2 * b / (a + b)) for a, b in zip(p, q))
    assert (row.same, row.apart, row.between) == pytest.approx((0, 1, math.sqrt(kl / 2)))


def test_prose_stays_and_junk_goes(spark, odd_docs, no_docs):
    rnd = random.Random(2)
    common = "the of and to in is that it for with was".split()
    rare = ["".join(rnd.choice("etaoinshrdlu") for _ in range(rnd.randint(3, 9))) for _ in range(3000)]
    prose = [" ".join(rnd.choice(common if rnd.random() < 0.35 else rare) for _ in range(200)) for _ in range(60)]
    junk = [prose[0].upper(), prose[1].replace(" ", "*** "), "buy it now " * 80, "too short"]
    docs = spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(prose + junk)], "doc_id int, text string, lang string, kept string")
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(range(60))
    f = with_features(odd_docs)
    assert judged(f, language_references(f)).where("kept is null").count() == 0
    assert keep_good(no_docs).count() == 0
