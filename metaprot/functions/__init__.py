"""Column expressions shared by the operators; all are built-in Spark functions."""

from metaprot.functions.columns import (
    go_term_list,
    is_mapped,
    isolate_from_file_name,
    relative_score,
    sample_id_from_path,
    uniform_fraction,
    validate_percent,
)

__all__ = [
    "go_term_list",
    "is_mapped",
    "isolate_from_file_name",
    "relative_score",
    "sample_id_from_path",
    "uniform_fraction",
    "validate_percent",
]
