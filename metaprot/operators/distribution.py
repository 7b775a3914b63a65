"""Cumulative distributions of weight per evidence type, and what they are used for.

Keys are ranked by weight descending, then key ascending, and get a 0-based ``rank``, the
inclusive ``cumulative_sum`` and ``cumulative_sum_perc`` (a fraction of the type's total).
The ranking runs through ``ordered_positions``, so a type's millions of clusters are
never gathered in one task.

Weights are sums of ``1/n`` fractions, whose last bits depend on summation order; the
ranking sorts on the weight rounded to ``ORDER_DIGITS`` decimals so that mathematically
equal weights tie and fall back to the key order, whatever engine computed them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaprot.operators.ranking import ordered_positions

ORDER_DIGITS = 10


def type_columns_long(totals: DataFrame, key: str) -> DataFrame:
    """``(type, key, sum_proportion)`` from side-by-side totals, NULL sides dropped."""
    return totals.select(
        key,
        F.stack(
            F.lit(2),
            F.lit("assembled"),
            F.col("sum_proportion_assembled"),
            F.lit("reads"),
            F.col("sum_proportion_reads"),
        ).alias("type", "sum_proportion"),
    ).where(F.col("sum_proportion").isNotNull())


def distribution(
    values: DataFrame, key: str, out_key: str | None = None, total: DataFrame | None = None
) -> DataFrame:
    """Rank ``(type, key, sum_proportion)`` rows and add the running share of the type total.

    ``total`` (``type, total``) is the denominator; by default the sum of the type's values.
    """
    out_key = out_key or key
    ranked = ordered_positions(
        values.select("type", key, "sum_proportion"),
        ["type"],
        [F.round("sum_proportion", ORDER_DIGITS).desc(), F.col(key).asc()],
        position_col="rank",
        sum_col="sum_proportion",
        running_col="cumulative_sum",
    )
    if total is None:
        total = values.groupBy("type").agg(F.sum("sum_proportion").alias("total"))
    return ranked.join(F.broadcast(total.select("type", "total")), "type").select(
        "type",
        F.col(key).alias(out_key),
        "sum_proportion",
        "rank",
        "cumulative_sum",
        (F.col("cumulative_sum") / F.col("total")).alias("cumulative_sum_perc"),
    )


def dominant_terms(go_distribution: DataFrame, mass: float = 0.95) -> DataFrame:
    """Terms whose running share is still below ``mass`` (strict): the first ``mass`` of weight."""
    return go_distribution.where(F.col("cumulative_sum_perc") < F.lit(mass)).select(
        "type", "go", "rank", "cumulative_sum_perc"
    )


def coverage_ranks(
    distributions: dict[str, DataFrame], levels: Sequence[float] = (0.95, 0.99)
) -> DataFrame:
    """Per distribution, type and level: the first rank reaching the level, and the key count."""
    parts = []
    for name, dist in distributions.items():
        reached = [
            F.min(F.when(F.col("cumulative_sum_perc") >= F.lit(level), F.col("rank"))).alias(f"r{i}")
            for i, level in enumerate(levels)
        ]
        per_type = dist.groupBy("type").agg(F.count(F.lit(1)).alias("n_keys"), *reached)
        stacked = F.stack(
            F.lit(len(levels)),
            *[x for i, level in enumerate(levels) for x in (F.lit(float(level)), F.col(f"r{i}"))],
        ).alias("level", "rank")
        parts.append(
            per_type.select(F.lit(name).alias("distribution"), "type", stacked, "n_keys")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "distribution", "type", "level", F.col("rank").cast("bigint").alias("rank"), "n_keys"
    )
