from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellforge.llm.fuzzy_terms import Lexicon, Term, read_words
from cellforge.llm.toxicity import full_lexicon, text_features, toxicity_scores


def as_buffer(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [t.encode() for t in texts]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_plain_edit_distances():
    rng = np.random.default_rng(4)
    terms = ["abcab", "bcc", "aabbcc", "cabé", "abcabcab"]
    allowed = [1, 0, 2, 1, 2]
    words = ["".join(rng.choice(list("abcéx"), rng.integers(1, 10))) for _ in range(4000)]
    lexicon = Lexicon([Term(t, "t", edits=e) for t, e in zip(terms, allowed)] + [Term("xa", "t", stem=True)])
    found, near = lexicon.match(read_words(*as_buffer([" ".join(words)])))
    for word, place, wrong in zip(words, found, near):
        distances = [distance(word, t) for t in terms]
        fits = {i for i, d in enumerate(distances) if d <= allowed[i]}
        if word.startswith("xa") and 0 not in distances:
            assert (place, wrong) == (5, False)
        elif fits:
            assert distances[place] == min(distances[i] for i in fits) and wrong == (distances[place] > 0)
        else:
            assert place == -1


def test_context_tells_quotation_from_abuse():
    # Made-up sentences for this test.
    texts = [
        "you are an idiot",
        "you are an idoit and a moronn",
        'he said "what an idiot" and left',
        "",
        "“idiot”",
        "a fine day, you know",
        "they write: idiot",
    ]
    abuse, misspelled, quoted, density = text_features(full_lexicon([]), *as_buffer(texts)).T
    assert (abuse > 0).tolist() == [True, False, False, False, False, False, True]
    assert (misspelled > 0).tolist() == [False, True, False, False, False, False, False]
    assert (quoted > 0).tolist() == [False, False, True, False, True, False, False]
    assert (density > 0).tolist() == [True, True, False, False, False, False, True]


def test_held_out_documents_are_judged_right(spark, data_root):
    docs, labels = (spark.read.parquet(str(data_root / "sf0.1" / f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = toxicity_scores(docs, labels, ~held_out).join(labels, "doc_id").where(held_out).collect()
    caught = sum(r.toxic for r in rows if r.score >= 0.5)
    assert caught >= 0.85 * sum(r.toxic for r in rows)
    assert caught >= 0.85 * sum(r.score >= 0.5 for r in rows)


@pytest.mark.parametrize("labelled", [False, True])
def test_odd_documents_and_missing_labels(spark, odd_docs, no_docs, labelled):
    labels = spark.createDataFrame([(4, 1), (4, 0), (6, None), (6, 0), (99, 1)] if labelled else [], "doc_id long, toxic int")
    rows = toxicity_scores(odd_docs.union(odd_docs.where("doc_id = 4")), labels, F.lit(True)).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 4, 4, 5, 6, 7, 8]
    assert all(0 <= r.score < 0.5 for r in rows)
    assert toxicity_scores(no_docs, labels, F.lit(True)).count() == 0
