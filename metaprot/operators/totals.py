"""Isolate totals: assembled evidence beside read evidence per cluster, GO term or UniRef50.

Each total is one conditional aggregate over a single ``groupBy`` (no pair of aggregates
joined back together); a side without rows is NULL, never 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaprot.operators.annotation import (
    cluster_term_occurrences,
    distinct_cluster_terms,
    go_multiplicity,
    uniref50_multiplicity,
)


def _side(value: Column, evidence: str) -> Column:
    return F.sum(F.when(F.col("type") == F.lit(evidence), value)).alias(f"sum_proportion_{evidence}")


def side_by_side(df: DataFrame, key: str, value: Column | None = None) -> DataFrame:
    """Per ``key``: ``sum_proportion_assembled`` and ``sum_proportion_reads`` (NULL if absent)."""
    v = value if value is not None else F.col("sum_proportion")
    return df.groupBy(key).agg(_side(v, "assembled"), _side(v, "reads"))


def cluster_totals(abundance: DataFrame) -> DataFrame:
    """Weight per cluster over all isolates, assembled beside reads."""
    return side_by_side(abundance, "sseqid")


def go_totals(abundance: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Weight per GO term; a cluster counts once per accession and listed term occurrence."""
    joined = abundance.join(go_multiplicity(id_mapping), "sseqid")
    return side_by_side(joined, "go", F.col("sum_proportion") * F.col("multiplicity"))


def go_totals_distinct(abundance: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Weight per GO term; a cluster counts once per term however many accessions list it."""
    return side_by_side(abundance.join(distinct_cluster_terms(id_mapping), "sseqid"), "go")


def uniref50_totals(cluster_totals_df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Cluster totals rolled up to UniRef50, once per matching accession."""
    joined = cluster_totals_df.join(uniref50_multiplicity(id_mapping), "sseqid")
    return joined.groupBy("uniref50").agg(
        F.sum(F.col("sum_proportion_assembled") * F.col("multiplicity")).alias("sum_proportion_assembled"),
        F.sum(F.col("sum_proportion_reads") * F.col("multiplicity")).alias("sum_proportion_reads"),
    )


def uniref50_totals_distinct(cluster_totals_df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Cluster totals rolled up to UniRef50, each cluster once per group it belongs to."""
    pairs = id_mapping.select(F.col("uniref90").alias("sseqid"), "uniref50").distinct()
    joined = cluster_totals_df.join(pairs, "sseqid")
    return joined.groupBy("uniref50").agg(
        F.sum("sum_proportion_assembled").alias("sum_proportion_assembled"),
        F.sum("sum_proportion_reads").alias("sum_proportion_reads"),
    )


def type_totals(abundance: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Total weight per evidence type at cluster, GO and UniRef50 level."""
    cluster = abundance.groupBy("type").agg(F.sum("sum_proportion").alias("total")).withColumn(
        "level", F.lit("cluster")
    )
    go = (
        abundance.join(cluster_term_occurrences(id_mapping), "sseqid")
        .groupBy("type")
        .agg(F.sum(F.col("sum_proportion") * F.col("n_terms")).alias("total"))
        .withColumn("level", F.lit("go"))
    )
    u50 = uniref50_totals(cluster_totals(abundance), id_mapping)
    uniref50 = u50.select(
        F.stack(
            F.lit(2),
            F.lit("assembled"),
            F.col("sum_proportion_assembled"),
            F.lit("reads"),
            F.col("sum_proportion_reads"),
        ).alias("type", "value")
    ).where(F.col("value").isNotNull()).groupBy("type").agg(F.sum("value").alias("total")).withColumn(
        "level", F.lit("uniref50")
    )
    return cluster.unionByName(go).unionByName(uniref50).select("type", "level", "total")


def evidence_agreement(abundance: DataFrame, go_abundance: DataFrame) -> DataFrame:
    """One row per isolate: weight, clusters and terms of each evidence type, and what both share.

    A type's ``shared_fraction`` is the part of its weight on clusters that the isolate has in
    both types; it is null for a type without rows, whose weight and counts are 0.
    """
    by_type = {t: F.when(F.col("type") == t, F.col("sum_proportion")) for t in ("assembled", "reads")}

    def beside(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy("isolate", key).agg(*[F.sum(v).alias(t) for t, v in by_type.items()])

    both = F.col("assembled").isNotNull() & F.col("reads").isNotNull()
    counts = lambda name: [
        *[F.count(t).alias(f"{t}_{name}") for t in by_type], F.count_if(both).alias(f"shared_{name}")
    ]
    shared = lambda t: F.coalesce(F.sum(F.when(both, F.col(t))), F.lit(0.0)) / F.sum(t)
    clusters = beside(abundance, "sseqid").groupBy("isolate").agg(
        *[F.coalesce(F.sum(t), F.lit(0.0)).alias(f"{t}_weight") for t in by_type],
        *counts("clusters"),
        *[shared(t).alias(f"{t}_shared_fraction") for t in by_type],
    )
    terms = beside(go_abundance, "go").groupBy("isolate").agg(*counts("terms"))
    return clusters.join(terms, "isolate", "left").fillna(0, ["assembled_terms", "reads_terms", "shared_terms"])
