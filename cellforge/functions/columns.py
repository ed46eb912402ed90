"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modality names used by the matrix feature lists.
GENE_EXPRESSION = "Gene Expression"
ANTIBODY_CAPTURE = "Antibody Capture"
ANTIGEN_CAPTURE = "Antigen Capture"


def strictly_between(col: Column | str, lower: float, upper: float) -> Column:
    """``lower < col < upper``; both bounds exclusive (``between`` is inclusive)."""
    c = F.col(col) if isinstance(col, str) else col
    return (c > F.lit(lower)) & (c < F.lit(upper))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the denominator is zero or null (ANSI-safe)."""
    return F.when(den != 0, num / den)


def flag(col: Column | str) -> Column:
    """A nullable boolean flag read as false when null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))
