"""Isolate-by-term matrices in long form, and the steps that prepare them for heatmaps.

Matrices stay long (``type, isolate, go, value``) through every step; a wide table is
produced only on export, with an explicit, sorted column list. NULL (no weight), 0
(filled for alignment) and -1 (missing side of a pair) are kept distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaprot.operators.annotation import uniref50_multiplicity

# Heatmap thresholds: a cell is kept only when strictly above its evidence type's value.
MASK_THRESHOLDS = {"assembled": 1.0, "reads": 500.0}


def _threshold_column():
    expr = None
    for evidence, limit in MASK_THRESHOLDS.items():
        cond = F.col("type") == F.lit(evidence)
        expr = F.when(cond, F.lit(limit)) if expr is None else expr.when(cond, F.lit(limit))
    return expr


def go_matrix(go_abundance: DataFrame, dominant: DataFrame) -> DataFrame:
    """Isolate x dominant-term cells per type; absent cells are NULL.

    Rows are the isolates with weight on at least one dominant term of their type. The
    dominant terms are a subset of the GO vocabulary (tens of thousands of terms at
    most), so they are broadcast to build each isolate's row in parallel.
    """
    terms = dominant.select("type", "go")
    present = go_abundance.join(terms, ["type", "go"], "left_semi")
    isolates = present.select("type", "isolate").distinct()
    cells = isolates.join(F.broadcast(terms), "type")
    return cells.join(present.select("type", "isolate", "go", F.col("sum_proportion").alias("value")),
                      ["type", "isolate", "go"], "left").select("type", "isolate", "go", "value")


def mask_cells(cells: DataFrame, fill=None) -> DataFrame:
    """Keep values strictly above the type's threshold; others (and NULL) become ``fill``."""
    keep = F.col("value") > _threshold_column()
    fill_col = F.lit(fill).cast("double")
    return cells.withColumn("value", F.when(keep, F.col("value")).otherwise(fill_col))


def align_to_template(source: DataFrame, template: DataFrame) -> DataFrame:
    """Put ``source`` cells on the template's isolates and terms.

    A template cell takes the source cell when the source has both its isolate and its
    term (NULL stays NULL); otherwise it is 0. Source rows outside the template drop out.
    Both matrices are complete grids, so a matched cell exists exactly when the source
    has the isolate and the term.
    """
    src = source.select("isolate", "go", F.col("value").alias("_v"), F.lit(True).alias("_present"))
    grid = template.select("isolate", "go")
    return grid.join(src, ["isolate", "go"], "left").select(
        "isolate",
        "go",
        F.when(F.col("_present"), F.col("_v")).otherwise(F.lit(0.0)).alias("value"),
    )


def missing_terms(template_terms: DataFrame, other_terms: DataFrame) -> DataFrame:
    """Template terms the other matrix lacks."""
    return template_terms.select("go").distinct().join(other_terms.select("go"), "go", "left_anti")


def paired_values(long_values: DataFrame, key: str, fill: float | None = None) -> DataFrame:
    """Assembled beside reads per (isolate, key) in one aggregation.

    Without ``fill``, only pairs seen in both types; with ``fill``, every pair, the
    missing side set to ``fill``.
    """
    grouped = long_values.groupBy("isolate", key).agg(
        F.sum(F.when(F.col("type") == "assembled", F.col("sum_proportion"))).alias("assembled"),
        F.sum(F.when(F.col("type") == "reads", F.col("sum_proportion"))).alias("reads"),
        F.max((F.col("type") == "assembled").cast("int")).alias("_has_a"),
        F.max((F.col("type") == "reads").cast("int")).alias("_has_r"),
    )
    if fill is None:
        out = grouped.where((F.col("_has_a") == 1) & (F.col("_has_r") == 1))
    else:
        out = grouped.select(
            "isolate",
            key,
            F.when(F.col("_has_a") == 1, F.col("assembled")).otherwise(F.lit(float(fill))).alias("assembled"),
            F.when(F.col("_has_r") == 1, F.col("reads")).otherwise(F.lit(float(fill))).alias("reads"),
        )
    return out.select("isolate", key, "assembled", "reads")


def uniref50_matrix(abundance: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Per (type, isolate, uniref50): summed weight, a cluster counted once per accession."""
    joined = abundance.join(uniref50_multiplicity(id_mapping), "sseqid")
    return joined.groupBy("type", "isolate", "uniref50").agg(
        F.sum(F.col("sum_proportion") * F.col("multiplicity")).alias("value")
    )


def matrix_cells(wide: DataFrame, row_col: str = "isolate", key: str = "go") -> DataFrame:
    """Flatten a wide matrix (one column per key) to one row per cell."""
    value_cols = [c for c in wide.columns if c != row_col]
    return wide.unpivot([row_col], value_cols, key, "value")


def pivot_wide(cells: DataFrame, row_col: str = "isolate", key: str = "go") -> DataFrame:
    """One row per ``row_col`` sorted, one column per key (sorted), for export only.

    The key list is taken from the cells and passed to ``pivot`` explicitly, so Spark
    does not need its own distinct pass and columns come out in a stable order. The keys
    are the matrix columns (dominant GO terms, a subset of the GO vocabulary), so the list
    brought to the driver is bounded.
    """
    keys = sorted(r[0] for r in cells.select(key).distinct().collect())
    return cells.groupBy(row_col).pivot(key, keys).agg(F.first("value")).orderBy(row_col)
