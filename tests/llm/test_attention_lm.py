from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellforge.llm.attention_lm import (
    CONTEXT,
    END,
    IDS,
    STEP,
    Model,
    corpus_counts,
    language_scores,
    model_counts,
    most_frequent,
    neighbours,
)


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(2)
    texts = [np.append(rng.integers(0, 9, rng.integers(1, 200)), END).astype(np.int32) for _ in range(80)]
    before, after = neighbours(texts)
    group = np.repeat(np.arange(80) % 2, [len(x) for x in texts])
    pairs, counts = np.unique((group * IDS + before) * IDS + after, return_counts=True)
    model = Model(pairs, counts, own=12)
    rng = np.random.default_rng(3)
    model.weights = {k: rng.normal(size=v.shape).astype(np.float32) for k, v in model.weights.items()}
    return model, texts


def test_probabilities_sum_to_one_and_see_only_the_past(model):
    model, _ = model
    text = np.array([1, 2, 3, 1, 2, 5] * 13, np.int32)
    for n in (0, 5, 40):
        before = model.log10([text[:n]])[0] if n else 0
        every = [np.append(text[:n], x).astype(np.int32) for x in range(END + 1)]
        assert (10 ** (model.log10(every) - before)).sum() == pytest.approx(1, abs=2e-3)


def test_windows_score_every_id_once(model):
    model, texts = model
    w, known = model.windows(texts)
    scored = w[:, STEP + 1 :][known > 0]
    assert w.shape[1] == CONTEXT + 1 and np.array_equal(scored, np.concatenate(texts))


def test_gradients_equal_differences(model):
    model, texts = model
    w, known = model.windows(texts[:6])

    def loss() -> float:
        p = model.forward(w, known)["p"]
        return -np.log(p[known > 0].astype(float)).mean()

    grad = model.gradients(w, known)
    for name, at in (("ask", (1, 2)), ("tell", (3, 0)), ("gate", (2, 1)), ("near", (4,))):
        table, keep = model.weights[name], model.weights[name][at]
        table[at] = keep + 0.02
        high = loss()
        table[at] = keep - 0.02
        low = loss()
        table[at] = keep
        assert grad[name][at] == pytest.approx((high - low) / 0.04, rel=0.05, abs=2e-5)


def test_ids_count_in_full_beside_millions_of_pairs(spark):
    many = spark.range(2_200_000).select(((F.col("id") % 1500) * IDS + F.floor(F.col("id") / 1500)).alias("key"), F.lit(2).alias("n"))
    rare = spark.range(5000).select((F.col("id") * IDS + 40_000).alias("key"), F.lit(1).alias("n"))
    pairs, counts, single = model_counts(many.union(rare), own=20)
    assert single[40_000] == 5000 and single.sum() == 4_405_000
    top = most_frequent(single, 20)
    assert top[0] == 40_000
    assert len(pairs) == len(counts) and set(pairs % IDS) | set(pairs // IDS % IDS) == set(top)
    assert Model(pairs, counts, single, own=20).alone[40_000] == pytest.approx(5000 / 4_405_000, rel=1e-3)


def test_training_sees_whole_texts(spark, odd_docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = corpus_counts(odd_docs, ranks).where("ids is not null or kind = 'pair'").collect()
    assert sum(len(r.ids) // 2 for r in rows if r.ids is not None) == sum(r.n for r in rows if r.kind == "pair")


def test_scores(spark, odd_docs, no_docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rnd = random.Random(8)
    words = ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    rows = [(i, " ".join(rnd.choice(words) for _ in range(60)).title()) for i in range(300)]
    rows += [(900, " ".join("".join(rnd.choice("qvwxyz0189~") for _ in range(5)) for _ in range(60)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in language_scores(docs, F.col("doc_id") % 7 != 2, ranks, frequent=100).collect()}

    tokens = {i: [*t.lower().split(), ""] for i, t in rows}
    count = Counter(w for i, t in tokens.items() if i % 7 != 2 for w in t)
    total = sum(count.values())
    for i, t in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(count[w] > 0 for w in t), total)
        assert got[i].base_score == pytest.approx(base)
    assert got[2].score > 0.9 * got[900].score  # held-out text of the same kind is likelier
    odd = language_scores(odd_docs.union(odd_docs), F.lit(True), ranks).collect()
    assert len(odd) == 16 and all(math.isfinite(r.score) and r.score < 0 for r in odd)
    assert language_scores(no_docs, F.lit(True), ranks).count() == 0
