"""Abundance: sum the weighted hits per owner and protein cluster.

The aggregations are plain ``groupBy``; Spark combines partially on the map side, so
even a cluster holding a large share of all hits shuffles one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaprot.operators.weighting import (
    filter_mapped,
    skip_excluded,
    weight_hits,
    weight_hits_pair_fanout,
)

SAMPLE_KEYS = ("sample_id",)
ISOLATE_KEYS = ("type", "isolate")


def sample_abundance(weighted: DataFrame) -> DataFrame:
    """Per sample and cluster: ``count_proteins`` (kept hits) and ``sum_proportion``."""
    return weighted.groupBy("sample_id", "sseqid").agg(
        F.count(F.lit(1)).alias("count_proteins"),
        F.sum("proportion").alias("sum_proportion"),
    )


def isolate_abundance(weighted: DataFrame) -> DataFrame:
    """Per evidence type, isolate and cluster: ``sum_proportion``."""
    return weighted.groupBy("type", "isolate", "sseqid").agg(
        F.sum("proportion").alias("sum_proportion")
    )


def usable_sample_hits(sample_hits: DataFrame, sample_files: DataFrame) -> DataFrame:
    """Mapped hits of samples that are not marked excluded."""
    return filter_mapped(skip_excluded(sample_hits, sample_files))


def weighted_sample_hits(
    sample_hits: DataFrame, sample_files: DataFrame, min_percent: float = 90
) -> DataFrame:
    """Mapped, non-excluded sample hits with ``perc`` and ``proportion`` (32-bit scores)."""
    return weight_hits(
        usable_sample_hits(sample_hits, sample_files), SAMPLE_KEYS, min_percent, True
    )


def build_sample_abundance(
    sample_hits: DataFrame, sample_files: DataFrame, min_percent: float = 90
) -> DataFrame:
    """Scan -> skip excluded -> drop unmapped -> weight -> sum per (sample_id, sseqid)."""
    weighted = weighted_sample_hits(sample_hits, sample_files, min_percent).select(
        "sample_id", "sseqid", "proportion"
    )
    return sample_abundance(weighted)


def build_sample_abundance_pair_fanout(
    sample_hits: DataFrame, sample_files: DataFrame, min_percent: float = 90
) -> DataFrame:
    """Sample abundance where a read's repeated hits on one cluster multiply (k * m rows)."""
    hits = usable_sample_hits(sample_hits, sample_files).select(
        "sample_id", "qseqid", "sseqid", "bitscore"
    )
    pairs = weight_hits_pair_fanout(hits, SAMPLE_KEYS, min_percent, True)
    return pairs.groupBy("sample_id", "sseqid").agg(
        F.sum("contributed").alias("count_proteins"),
        F.sum("proportion_sum").alias("sum_proportion"),
    )


def weighted_isolate_hits(isolate_hits: DataFrame, min_percent: float = 90) -> DataFrame:
    """Isolate hits kept within ``min_percent`` of the read's best, double precision."""
    return weight_hits(isolate_hits, ISOLATE_KEYS, min_percent, False)


def build_isolate_abundance(isolate_hits: DataFrame, min_percent: float = 90) -> DataFrame:
    hits = isolate_hits.select("type", "isolate", "qseqid", "sseqid", "bitscore")
    return isolate_abundance(weighted_isolate_hits(hits, min_percent))
