from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from cellforge.llm.components import connected
from cellforge.llm.near_duplicates import close_pairs, duplicate_classes, keep_one
from cellforge.llm.word_hashes import hashed_words, slices

RND = random.Random(11)
VOCABULARY = ["".join(RND.choice("abcdefgh") for _ in range(6)) for _ in range(4000)]


def text(n: int) -> list[str]:
    return [RND.choice(VOCABULARY) for _ in range(n)]


def edited(words: list[str], share: float) -> list[str]:
    out = []
    for w in words:
        kind = RND.random() / share
        out += [w] if kind > 1 else [] if kind < 0.3 else [w, "new"] if kind < 0.6 else [RND.choice(VOCABULARY)]
    return out


def distance(x: list, y: list) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            before, row[j] = row[j], min(before + (a != b), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_word_hashes_depend_on_words_only():
    texts = ["A b  a", None, "", " x\n", "é b a é", "b"]
    seen: dict[str, set] = {}
    for first, last, data, starts in slices(pa.array(texts), most_bytes=5):
        words, at = hashed_words(data, starts)
        for i, t in enumerate(texts[first:last]):
            split = (t or "").lower().split()
            assert at[i + 1] - at[i] == len(split)
            for w, h in zip(split, words[at[i] : at[i + 1]]):
                seen.setdefault(w, set()).add(int(h))
    assert all(len(h) == 1 for h in seen.values()) and len(set.union(*seen.values())) == 4


def test_alignment_equals_the_full_table():
    pairs = []
    for _ in range(150):
        x = text(RND.randint(1, 90))
        pairs.append((x, edited(x, RND.choice([0.02, 0.1, 0.2, 0.4])) or ["z"]))
    number = {w: i + 1 for i, w in enumerate({w for p in pairs for t in p for w in t})}
    sides = [[np.array([number[w] for w in p[k]], np.uint32) for p in pairs] for k in (0, 1)]
    for least in (0.8, 0.9):
        expected = [distance(x, y) <= (1 - least) * max(len(x), len(y)) + 1e-9 for x, y in pairs]
        assert close_pairs(*sides, least).tolist() == expected


def test_components(spark):
    chain = [(i, i + 1) for i in range(10, 40)] + [(5, 50), (50, 6), (7, 7)]
    roots = {r.id: r.root for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == dict.fromkeys(range(10, 41), 10) | {5: 5, 6: 5, 50: 5}


@pytest.fixture(scope="module")
def planted(spark):
    rows, group, i = [], {}, 0
    passage = text(60)
    for g in range(60):
        base = text(RND.choice([3, 40, 200, 900]))
        copies = [base, base] + ([edited(base, 0.02) for _ in range(40 if g == 0 else 3)] if len(base) > 30 else [])
        for words in copies:
            rows.append((i, " ".join(words), "x"))
            group[i] = g
            i += 1
    for g in range(100, 180):  # different texts around one passage
        rows.append((i, " ".join(text(150) + passage + text(150)), "x"))
        group[i] = g
        i += 1
    return spark.createDataFrame(rows, "doc_id long, text string, class_id string").repartition(5), group


def test_planted_copies_meet_and_others_do_not(planted):
    docs, group = planted
    least = {}
    for i, g in group.items():
        least.setdefault(g, i)
    result = duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in result} == {i: least[g] for i, g in group.items()}
    assert keep_one(docs).count() == len(least)


def test_copies_that_resemble_only_their_base_are_one_class(spark):
    base, rows = text(500), []
    for i in range(100):
        at = RND.randrange(500)
        rows.append((i, " ".join(base[:at] + text(110) + base[at:])))
    rows.append((100, " ".join(base)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.class_id for r in duplicate_classes(docs).collect()} == {0}


def test_odd_rows(odd_docs, no_docs):
    classes = {r.doc_id: r.class_id for r in duplicate_classes(odd_docs).collect()}
    assert classes == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8}
    assert keep_one(no_docs).columns == no_docs.columns and keep_one(no_docs).count() == 0
