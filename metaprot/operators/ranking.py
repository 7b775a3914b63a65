"""Ordered positions and running sums that stay distributed.

A window partitioned only by a coarse group (an evidence type, one large sample) would
send the whole group to one task. Instead the rows are range-partitioned on the full
order, every task numbers its slice locally, and a small table of per-slice counts and
sums gives each slice its offset:

1. ``repartitionByRange`` on (group, order) and sort within partitions;
2. tag rows with the partition id and a monotonically increasing id, then
   ``checkpoint()`` so the tags are fixed even if a task is re-run;
3. aggregate per (group, partition): first id, row count, value sum — at most
   ``partitions + groups`` rows, which is the size that Spark can broadcast when it is small;
4. prefix-sum that table per group and join it back.

Positions need no further shuffle; a running sum adds one hash shuffle on
(group, partition) whose partitions are the balanced range slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaprot.session import shared_dir

_PART = "_slice"
_ID = "_row_id"


def _num_slices(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    position_col: str = "position",
    sum_col: str | None = None,
    running_col: str = "running_sum",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group under ``order``.

    With ``sum_col``, also add the inclusive running sum of that column in the same
    order. ``order`` must be a total order within each group (end it with a key), or
    ties are numbered arbitrarily.
    """
    shared_dir(df.sparkSession)
    groups = [F.col(c) for c in group_cols]
    n = _num_slices(df, num_partitions)
    ordered = df.repartitionByRange(n, *groups, *order).sortWithinPartitions(*groups, *order)
    tagged = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(
        _ID, F.monotonically_increasing_id()
    )
    tagged = tagged.checkpoint(eager=True)

    aggs = [F.min(_ID).alias("_first"), F.count(F.lit(1)).alias("_n")]
    if sum_col:
        aggs.append(F.sum(sum_col).alias("_s"))
    stats = tagged.groupBy(*group_cols, _PART).agg(*aggs)
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = [
        *group_cols,
        _PART,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
    ]
    if sum_col:
        offset_cols.append(F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_before"))
    offsets = stats.select(*offset_cols)

    joined = tagged.join(offsets, [*group_cols, _PART])
    out = joined.withColumn(
        position_col, F.col("_n_before") + F.col(_ID) - F.col("_first")
    )
    if sum_col:
        within = Window.partitionBy(*group_cols, _PART).orderBy(_ID).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        out = out.withColumn(running_col, F.col("_s_before") + F.sum(sum_col).over(within))
    return out.drop(_PART, _ID, "_first", "_n_before", "_s_before")


def dense_keys(
    values: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    key_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """0-based dense rank of ``value_col`` within each group in binary string order."""
    distinct = values.select(*group_cols, value_col).distinct()
    return ordered_positions(
        distinct, group_cols, [F.col(value_col).asc()], key_col, num_partitions=num_partitions
    )
