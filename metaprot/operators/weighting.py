"""Hit weighting: keep each read's near-best hits and split the read's unit weight among them.

A *read* is identified by the owner keys (``sample_id`` for samples, ``type, isolate`` for
isolates) plus ``qseqid``. All per-read steps run as window functions over one
partitioning ``(keys..., qseqid)``, so the whole weighting costs a single shuffle, and a
read has at most a few dozen hits, so no window partition is ever large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaprot.functions.columns import is_mapped, relative_score, validate_percent


def read_window(keys: Sequence[str]):
    return Window.partitionBy(*keys, "qseqid")


def flag_mapped(hits: DataFrame) -> DataFrame:
    """Add ``mapped``: false exactly when ``length = -1`` (the aligner's unaligned marker)."""
    return hits.withColumn("mapped", is_mapped("length"))


def filter_mapped(hits: DataFrame) -> DataFrame:
    """Drop unaligned reads before scoring."""
    return hits.where(is_mapped("length"))


def skip_excluded(hits: DataFrame, sample_files: DataFrame) -> DataFrame:
    """Drop every row of samples marked excluded in the delivery table.

    The delivery table has one row per sample file, so Spark broadcasts its excluded
    ids when they fit its broadcast threshold and shuffles otherwise.
    """
    excluded = sample_files.where(F.col("excluded")).select("sample_id")
    return hits.join(excluded, "sample_id", "left_anti")


def best_score_per_read(hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per read: ``top_score`` (largest non-null bitscore) and ``n_hits`` (its rows)."""
    return hits.groupBy(*keys, "qseqid").agg(
        F.max("bitscore").alias("top_score"), F.count(F.lit(1)).alias("n_hits")
    )


def relative_scores(
    hits: DataFrame, keys: Sequence[str], single_precision: bool = True
) -> DataFrame:
    """Add ``perc = bitscore / top * 100`` with ``top`` the read's best score.

    ``single_precision`` follows the input's score type: 32-bit scores give a 32-bit
    ``perc`` so that exact 90% hits compare equal to 90.
    """
    top = F.max("bitscore").over(read_window(keys))
    return hits.withColumn("perc", relative_score(F.col("bitscore"), top, single_precision))


def top_percent_filter(scored: DataFrame, min_percent: float = 90) -> DataFrame:
    """Keep hits whose ``perc`` reaches ``min_percent`` (inclusive); NULL ``perc`` is never kept."""
    threshold = validate_percent(min_percent)
    return scored.where(F.col("perc") >= F.lit(threshold).cast(scored.schema["perc"].dataType))


def hit_proportions(kept: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``proportion = 1 / n`` with ``n`` the read's kept hits: an equal split, not by score."""
    n = F.count(F.lit(1)).over(read_window(keys))
    return kept.withColumn("proportion", F.lit(1.0) / n)


def weight_hits(
    hits: DataFrame,
    keys: Sequence[str],
    min_percent: float = 90,
    single_precision: bool = True,
) -> DataFrame:
    """Score, filter and weight mapped hits in one pass: adds ``perc`` and ``proportion``.

    Each row is judged once, so repeated rows are separate hits.
    """
    validate_percent(min_percent)
    scored = relative_scores(hits, keys, single_precision)
    return hit_proportions(top_percent_filter(scored, min_percent), keys)


def weight_hits_pair_fanout(
    hits: DataFrame,
    keys: Sequence[str],
    min_percent: float = 90,
    single_precision: bool = True,
) -> DataFrame:
    """The rows produced by joining a read's hits on each cluster back to its passing hits there.

    For a (read, cluster) pair with ``k`` rows of which ``m`` pass, the pair contributes
    ``k * m`` rows; each contributed row carries ``1 / n`` with ``n`` the read's total
    contributions. Returns one row per passing hit with the ``k`` rows it ``contributed`` and
    ``proportion_sum``, their share of the read's unit weight. Rows are sorted once, by read
    and cluster, and every window follows that order, so a task holds its rows only once.
    """
    of_pair = Window.partitionBy(*keys, "qseqid", "sseqid")
    laid_out = hits.repartition(*keys, "qseqid").sortWithinPartitions(*keys, "qseqid", "sseqid")
    counted = laid_out.withColumn("contributed", F.count(F.lit(1)).over(of_pair))
    passing = top_percent_filter(relative_scores(counted, keys, single_precision), min_percent)
    n = F.sum("contributed").over(read_window(keys))
    return passing.withColumn("proportion_sum", F.col("contributed") / n)
