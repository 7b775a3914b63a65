"""Positions and running totals over a global order, from the totals of range partitions.

No task ever sees more than one range partition, however large a group is: rows with
equal keys are told apart by their place in the input, so even a single key that holds a
third of all rows is cut into several ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaprot.session import shared_dir


def running_totals(
    rows: DataFrame,
    order: Sequence[str | Column],
    amount: str,
    groups: Sequence[str] = (),
    position: str = "position",
    before: str = "before",
) -> DataFrame:
    """Add each row's 0-based ``position`` and the sum of ``amount`` ``before`` it.

    Both count within ``groups`` (the whole table when empty) in the given order. Rows that
    tie take the order of the input. Keep ``rows`` narrow: they are shuffled twice and
    checkpointed once, so that the ranges stay fixed when an executor is lost.
    """
    shared_dir(rows.sparkSession)
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order, "_arrival"]
    placed = (
        rows.withColumn("_arrival", F.monotonically_increasing_id())
        .repartitionByRange(ranges, *keys)
        .sortWithinPartitions(*keys)
        .drop("_arrival")
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
    )
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range and group in it: as many as there are ranges and groups together.
    starts = placed.groupBy(*groups, "_range").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n"), F.sum(amount).alias("_total")
    )
    starts = starts.select(
        *[F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)],
        F.col("_range").alias("_start_range"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_total_before"),
    )
    within = Window.partitionBy("_range", *groups).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_range") == F.col("_start_range")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_group{i}"))
    return (
        placed.withColumn(before, F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(starts, same)
        .withColumn(position, F.col("_n_before") + F.col("_row") - F.col("_first"))
        .withColumn(before, F.col("_total_before") + F.col(before))
        .select(*rows.columns, position, before)
    )
