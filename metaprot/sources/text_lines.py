"""Numbered text lines from files, the common front end of every text-format reader.

``spark.read.text`` loses line numbers. Each input split is read by one task in file
order, so within a (file, split) the monotonically increasing id is consecutive; a
small table of per-split counts, prefix-summed per file in split order, turns it into
a 1-based line number. That table has one row per split, so it is broadcast and the text
itself is never shuffled. Compressed files are one split each; plain files may be split,
and Hadoop's line reader gives a line that crosses a split boundary to the split it
starts in, which keeps the numbering exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(
    spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None
) -> DataFrame:
    """Read text files as ``(file_path, line_no, line)``; ``line_no`` is 1-based per file."""
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = reader.load(list(paths) if not isinstance(paths, str) else paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_path", "_block").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(F.broadcast(offsets), ["file_path", "_block"])
    return numbered.select(
        "file_path",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
