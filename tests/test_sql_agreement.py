"""Every job with reference SQL must agree with DuckDB on the same tables.

The SQL files live beside the code of their job; the test runs both over the
smallest scale and over the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from cellforge.plans import jobs
from compare import assert_same_rows

PACKAGE = Path(__file__).resolve().parent.parent / "cellforge"
SQL_FILES = sorted(PACKAGE.rglob("*.sql"))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_job_matches_sql(spark, data_root, dataset, sql_file):
    tables_dir = str(data_root / dataset)
    job = getattr(jobs, sql_file.stem)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql_file.read_text())
