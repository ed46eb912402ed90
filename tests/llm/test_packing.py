from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellforge.llm.packing import pack, plan_slots, token_pieces


def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/byte_bpe_50k.json"


def test_pieces_hold_all_tokens_of_each_text(odd_docs):
    ranks, whole = files()
    tokenizer = Tokenizer.from_file(whole)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    got: dict[int, list] = {}
    for r in token_pieces(odd_docs, ranks, size=100).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(got.setdefault(r.doc_id, [])) and len(ids) == r.length
        assert r.piece == 0 or r.length == 100
        got[r.doc_id] += ids
    assert got == {k: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for k, t in texts.items()}


def one_by_one(lengths: list[int], size: int) -> int:
    """Sequences that best fit opens when it places each piece on its own."""
    free: list[int] = []
    for n in sorted(lengths, reverse=True):
        fitting = [f for f in free if f >= n]
        free.remove(min(fitting)) if fitting else None
        free.append((min(fitting) if fitting else size) - n)
    return len(free)


def test_plan_places_every_rank_once_as_best_fit_does():
    rnd = random.Random(1)
    counts = {n: rnd.randint(0, 60) for n in range(1, 65)}
    room: dict[int, list[tuple[int, int]]] = {}
    for length, low, high, first, each, offset in plan_slots(counts, 64):
        for i in range(high - low):
            room.setdefault(first + i // each, []).append((offset + i % each * length, length))
    assert sorted(n for s in room.values() for _, n in s) == sorted(n for n, c in counts.items() for _ in range(c))
    for pieces in room.values():
        end = 0
        for at, length in sorted(pieces):
            assert at == end
            end += length
        assert end <= 64
    assert len(room) == one_by_one([n for n, c in counts.items() for _ in range(c)], 64)


def test_sequences_have_no_gaps(spark, odd_docs, no_docs):
    ranks, _ = files()
    twice = odd_docs.unionByName(odd_docs)
    packed = pack(token_pieces(twice, ranks, size=128).drop("ids"), size=128)
    assert packed.count() == 2 * token_pieces(odd_docs, ranks, size=128).count()
    ends: dict[int, int] = {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 128
    assert pack(token_pieces(no_docs, ranks).withColumn("n", F.lit(1))).count() == 0
