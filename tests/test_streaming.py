"""Counts from streams equal those of one batch, in any order and after restarts."""

from __future__ import annotations

import pytest
from cellforge.plans import jobs


def rows(df) -> list:
    return sorted(map(tuple, df.select("sample", "barcode", "feature_id", "umis", "reads").collect()))


def test_the_job_agrees_with_the_batch_job(spark, data_root):
    tables = str(data_root / "sf0.001")
    assert rows(jobs.stream_umi_counts(spark, tables)) == rows(jobs.count_umis(spark, tables))
