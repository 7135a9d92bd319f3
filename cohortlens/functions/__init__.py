"""Column-level helpers shared by the operators."""

from cohortlens.functions.numeric import (
    ci95,
    clip_probability,
    is_missing,
    nan_to_null,
    pct,
    safe_divide,
)
from cohortlens.functions.hashing import seeded_hash

__all__ = [
    "ci95",
    "clip_probability",
    "is_missing",
    "nan_to_null",
    "pct",
    "safe_divide",
    "seeded_hash",
]
