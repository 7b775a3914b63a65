"""The stored tables as SQL views, for ad-hoc and parameterised Spark SQL searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaprot.functions.columns import go_term_list
from metaprot.plans.sample_jobs import sample_abundance_build
from metaprot.sources.tables import read_table

INPUT_TABLES = (
    "sample_hits",
    "sample_files",
    "id_mapping",
    "taxon_lineage",
    "search_requests",
    "assembled_hits",
    "read_hits",
)


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Expose the input tables, the abundance and the prepared mapping as temporary views."""
    for name in INPUT_TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    sample_abundance_build(spark, tables_dir).createOrReplaceTempView("protein_abundance")
    mapping = read_table(spark, tables_dir, "id_mapping")
    mapping.select("uniprotkb_ac", "uniref90", "uniref50", "ncbi_taxon", go_term_list("go").alias("go_terms")).createOrReplaceTempView(
        "mapping_terms"
    )
    return [*INPUT_TABLES, "protein_abundance", "mapping_terms"]


# Abundance of clusters with one accession carrying :go and lying in :taxon or below.
GO_TAXON_SEARCH = """
SELECT a.sample_id, a.sseqid, a.count_proteins, a.sum_proportion, a.sseqid AS uniref90
FROM protein_abundance a
LEFT SEMI JOIN (
  SELECT m.uniref90 FROM mapping_terms m
  LEFT SEMI JOIN taxon_lineage l ON l.taxid = m.ncbi_taxon AND l.lineage_taxid = :taxon
  WHERE array_contains(m.go_terms, :go)
) c ON c.uniref90 = a.sseqid
"""


def go_taxon_search_sql(spark: SparkSession, go: str, taxon: int) -> DataFrame:
    """``GO_TAXON_SEARCH`` with bound parameters, over views from ``register_views``."""
    return spark.sql(GO_TAXON_SEARCH, args={"go": go, "taxon": int(taxon)})
