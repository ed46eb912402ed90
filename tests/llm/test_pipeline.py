from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline
from cellforge.llm.jobs import default_ranks
from cellforge.llm.packing import encoder
from corpus_pipeline import STAGES


def test_every_stage_keeps_the_columns_and_takes_odd_rows(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for name, stage in STAGES[:-1]:
            result = stage(spark, docs, "")
            assert result.columns == docs.columns, name
            assert result.count() <= 2 * docs.count(), name
        assert "sequence_id" in STAGES[-1][1](spark, docs, "").columns


def test_packed_sequences_hold_the_tokens_of_the_texts(spark, odd_docs):
    texts = odd_docs.where("text is not null").unionByName(odd_docs.where("doc_id = 7"))
    rows = STAGES[-1][1](spark, texts, "").orderBy("doc_id", "piece").collect()
    got: dict[int, bytes] = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length
        if r.doc_id != 7:
            got[r.doc_id] = got.get(r.doc_id, b"") + r.ids
    encode = encoder(default_ranks()).encode
    for r in texts.where("doc_id <> 7").collect():
        assert np.frombuffer(got[r.doc_id], "<u4").tolist() == [*encode(r.text, allowed_special="all"), 2]
    copies = [(r.piece, r.ids) for r in rows if r.doc_id == 7]
    assert copies[::2] == copies[1::2]


def test_run_packs_what_the_stages_keep(spark, data_root):
    tables = str(data_root / "sf0.001")
    packed = corpus_pipeline.run(spark, tables)
    docs = {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").collect()}
    rows = packed.collect()
    assert rows and {r.doc_id for r in rows} < docs
    assert max(Counter((r.doc_id, r.piece) for r in rows).values()) <= 2
    ends = Counter()
    for r in rows:
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024
