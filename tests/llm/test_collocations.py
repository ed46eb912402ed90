from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from cellforge.llm.collocations import collocations, frequent_hashes, phrase_counts, summed_hashes


def counted(rows) -> dict[str, Counter]:
    found = defaultdict(Counter)
    for _, text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                found[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return found


def expected(rows, least: int, top: int) -> list[tuple]:
    out = []
    for lang, f in counted(rows).items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        long = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        kept = []
        for p, a in long.items():
            inside = (q for q in long if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * long[q] >= 80 * a for q in inside):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    words = np.array("a b C d e Fé 東京 h i j the of x1 don't".split())
    gaps = np.array([" ", " ", " ", "  ", "\t", ". ", ",", "\n"])
    made = []
    for i in range(150):
        picked = words[np.minimum(rng.geometric(0.25, 60) - 1, len(words) - 1)]
        text = "".join(w + g for w, g in zip(picked, rng.choice(gaps, 60)))
        made.append((i, text + " New York City" * int(rng.integers(0, 3)), [None, "en", "und", "de"][i % 4]))
    return made + [(1000, None, "en"), (1001, "", None), (1002, " ,\n. ", "fr"), (3, made[3][1], "en"), (3, made[3][1], "en")]


@pytest.mark.parametrize("share", [0.02, 0.4])
def test_phrases_equal_those_of_a_full_count(spark, rows, share):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, phrase string")
    got = collocations(docs, least=12, top=40, share=share).collect()
    assert sorted(map(tuple, got)) == expected(rows, 12, 40)


def test_every_frequent_phrase_is_found_from_a_poor_sample(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").fillna("und", "lang")
    many = sum(c >= 12 for f in counted(rows).values() for c in f.values())
    assert frequent_hashes(docs, 12, 0.0).count() == many
    assert phrase_counts(docs, 12, 0.02).where("phrase is not null").count() == many


def test_tables_without_phrases(no_docs, odd_docs):
    assert collocations(no_docs).count() == 0
    assert {r.lang for r in collocations(odd_docs).collect()} <= {"en", "de", "xx"}


def test_phrases_of_several_batches_leave_a_task_once():
    batch = pa.record_batch({"lang": ["en", "en"], "text": ["red fox runs", "red fox"]})
    rows = pa.Table.from_batches(summed_hashes(iter([batch, batch, batch]), lambda phrases, n: phrases.whole(n)))
    lengths = (rows["hash"].to_numpy().view(np.uint64) >> np.uint64(62)) + np.uint64(1)
    assert sorted(zip(lengths.tolist(), rows["n"].to_pylist())) == [(1, 3), (1, 6), (1, 6), (2, 3), (2, 6), (3, 3)]
