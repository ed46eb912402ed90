"""Helpers that compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = [
    "sample_manifest",
    "matrix_features",
    "droplet_matrix",
    "fastq_records",
    "read_alignments",
    "barcode_allow_list",
    "gene_annotation",
    "gene_sets",
    "analysis_params",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, tables_dir: str, sql: str, digits: int = 6, rel: float = 1e-9):
    """Assert the Spark frame and the SQL give the same multiset of rows.

    Floats are compared after rounding to ``digits`` places, and also pass when
    within a relative tolerance ``rel`` (for large magnitudes).
    """
    cols, expected = duckdb_rows(tables_dir, sql)
    got_df = spark_df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    def order(rows):
        return sorted(rows, key=lambda r: _key(tuple(_norm(v, digits) for v in r)))

    for a, b in zip(order(got), order(expected)):
        for x, y, c in zip(a, b, cols):
            if x == y or _norm(x, digits) == _norm(y, digits):
                continue
            if isinstance(x, float) and isinstance(y, float) and math.isclose(
                x, y, rel_tol=rel, abs_tol=10 ** (-digits)
            ):
                continue
            raise AssertionError(f"column {c}: {x!r} != {y!r}\n  got {a}\n  expected {b}")
