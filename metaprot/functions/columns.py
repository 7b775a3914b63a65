"""Column expressions used across the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def validate_percent(value: float, name: str = "min_percent") -> float:
    """Reject thresholds outside 0..100 (and booleans, NaN or non-numbers)."""
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise ValueError(f"{name} must be a number between 0 and 100, got {value!r}")
    if math.isnan(value) or value < 0 or value > 100:
        raise ValueError(f"{name} must be between 0 and 100, got {value!r}")
    return float(value)


def is_mapped(length: str | Column = "length") -> Column:
    """True unless the hit is the aligner's unaligned marker ``length = -1``; NULL counts as mapped."""
    col = F.col(length) if isinstance(length, str) else length
    return ~col.eqNullSafe(F.lit(-1))


def relative_score(score: Column, top: Column, single_precision: bool) -> Column:
    """``score / top * 100``, NULL when either side is NULL or ``top`` is 0.

    In single precision the quotient is rounded to a 32-bit float and multiplied by a
    32-bit 100, so a hit at exactly 90% of a float best score gives exactly 90.
    """
    quotient = F.try_divide(score, top)
    if single_precision:
        return quotient.cast("float") * F.lit(100.0).cast("float")
    return quotient * F.lit(100.0)


def go_term_list(go: str | Column = "go") -> Column:
    """Split a UniProt GO list (``GO:1; GO:2``) into trimmed, non-empty terms.

    Order and repeats are kept; a NULL list stays NULL.
    """
    col = F.col(go) if isinstance(go, str) else go
    return F.filter(F.transform(F.split(col, ";"), lambda t: F.trim(t)), lambda t: t != F.lit(""))


def isolate_from_file_name(file_name: str | Column, separator: str = ".") -> Column:
    """The isolate name: the file name up to its first ``separator`` (whole name if absent)."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(col, separator, 1)


def sample_id_from_path(path: str | Column) -> Column:
    """The sample id of a hit file: the last path segment up to its first dot, as a string."""
    col = F.col(path) if isinstance(path, str) else path
    return F.substring_index(F.substring_index(col, "/", -1), ".", 1)


def uniform_fraction(*cols: str | Column, seed: int = 0) -> Column:
    """A repeatable pseudo-random number in [0, 1) derived from the given columns' hash."""
    hashed = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return hashed.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2**63))
