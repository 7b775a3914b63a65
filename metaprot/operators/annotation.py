"""Annotation dimensions: GO terms, UniRef50 groups and taxon lineages per accession.

The ID mapping has one row per protein accession, and several accessions share a
UniRef90 cluster. Where only sums are wanted, the mapping is first reduced to
``(cluster, term, multiplicity)`` so a popular cluster joins once instead of once per
accession; results are the same as joining every accession.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaprot.functions.columns import go_term_list
from metaprot.operators.joins import spread_join


def taxon_lineages(lineage_rows: DataFrame) -> DataFrame:
    """One row per taxon: ``lineage``, its ancestors ordered by depth, root first.

    A lineage is a few dozen ancestors, so collecting it per taxon is bounded.
    """
    return lineage_rows.groupBy(F.col("taxid").alias("ncbi_taxon")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("i", "lineage_taxid"))),
            lambda s: s["lineage_taxid"],
        ).alias("lineage")
    )


def prepare_mapping(id_mapping: DataFrame, lineage_rows: DataFrame) -> DataFrame:
    """Per accession: clusters, taxon, the GO term list and the taxon's lineage."""
    mapping = id_mapping.select(
        "uniprotkb_ac",
        "uniref90",
        "uniref50",
        "ncbi_taxon",
        go_term_list("go").alias("go_terms"),
    )
    return mapping.join(taxon_lineages(lineage_rows), "ncbi_taxon", "left").select(
        "uniprotkb_ac", "uniref90", "uniref50", "ncbi_taxon", "go_terms", "lineage"
    )


def accession_terms(id_mapping: DataFrame) -> DataFrame:
    """One row per accession and listed term occurrence: ``uniprotkb_ac, uniref90, ncbi_taxon, go``."""
    return id_mapping.where(F.col("go").isNotNull()).select(
        "uniprotkb_ac", "uniref90", "ncbi_taxon", F.explode(go_term_list("go")).alias("go")
    )


def explode_go_terms(id_mapping: DataFrame) -> DataFrame:
    """The GO map: one ``(sseqid, go)`` row per accession and term occurrence (a bag)."""
    return accession_terms(id_mapping).select(F.col("uniref90").alias("sseqid"), "go")


def go_multiplicity(id_mapping: DataFrame) -> DataFrame:
    """``(sseqid, go, multiplicity)``: how many term occurrences the cluster's accessions list."""
    return explode_go_terms(id_mapping).groupBy("sseqid", "go").agg(
        F.count(F.lit(1)).alias("multiplicity")
    )


def distinct_cluster_terms(id_mapping: DataFrame) -> DataFrame:
    """``(sseqid, go)`` pairs: the terms some accession of the cluster lists."""
    return explode_go_terms(id_mapping).distinct()


def cluster_term_occurrences(id_mapping: DataFrame) -> DataFrame:
    """``(sseqid, n_terms)``: total term occurrences over the cluster's accessions."""
    return explode_go_terms(id_mapping).groupBy("sseqid").agg(F.count(F.lit(1)).alias("n_terms"))


def uniref50_multiplicity(id_mapping: DataFrame) -> DataFrame:
    """``(sseqid, uniref50, multiplicity)``: accessions of the cluster in each UniRef50."""
    return id_mapping.groupBy(F.col("uniref90").alias("sseqid"), "uniref50").agg(
        F.count(F.lit(1)).alias("multiplicity")
    )


def annotate_go(isolate_abundance: DataFrame, go_map: DataFrame) -> DataFrame:
    """Attach each listed term occurrence to abundance; every term gets the cluster's whole weight."""
    return spread_join(go_map, isolate_abundance, "sseqid", "isolate")


def go_abundance_per_isolate(isolate_abundance: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Weight per (type, isolate, go), summing the annotated bag through multiplicities."""
    joined = isolate_abundance.join(go_multiplicity(id_mapping), "sseqid")
    return joined.groupBy("type", "isolate", "go").agg(
        F.sum(F.col("sum_proportion") * F.col("multiplicity")).alias("sum_proportion")
    )
