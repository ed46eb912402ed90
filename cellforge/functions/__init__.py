"""Reusable column expressions and join helpers."""

from cellforge.functions.columns import (
    GENE_EXPRESSION,
    ANTIBODY_CAPTURE,
    ANTIGEN_CAPTURE,
    safe_ratio,
    strictly_between,
    flag,
)
from cellforge.functions.joins import broadcast_bounded

__all__ = [
    "GENE_EXPRESSION",
    "ANTIBODY_CAPTURE",
    "ANTIGEN_CAPTURE",
    "safe_ratio",
    "strictly_between",
    "flag",
    "broadcast_bounded",
]
