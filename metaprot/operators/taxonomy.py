"""Classify reads by the lowest taxon that all their near-best hits have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaprot.operators.annotation import taxon_lineages
from metaprot.operators.ranking import ordered_positions


def shared_start(low: str, high: str) -> Column:
    """The longest leading part that two arrays have in common.

    For the smallest and largest of many arrays, this is what all of them have in common,
    since arrays sort by their first difference.
    """
    same = F.zip_with(low, high, lambda x, y: F.coalesce(x == y, F.lit(False)))
    difference = F.array_position(same, False)
    length = F.when(difference == 0, F.size(same)).otherwise(difference - 1)
    return F.slice(low, F.lit(1), length.cast("int"))


def common_lineage(rows: DataFrame, *keys: str) -> DataFrame:
    """Per group, the lineage that all its rows share; empty or null without one."""
    ends = rows.groupBy(*keys).agg(F.min("lineage").alias("low"), F.max("lineage").alias("high"))
    return ends.select(*keys, shared_start("low", "high").alias("lineage"))


def cluster_lineages(id_mapping: DataFrame, lineage_rows: DataFrame) -> DataFrame:
    """Per cluster, the lineage that all its accessions' known taxa share (may be empty)."""
    taxa = id_mapping.select(F.col("uniref90").alias("sseqid"), "ncbi_taxon").distinct()
    return common_lineage(taxa.join(taxon_lineages(lineage_rows), "ncbi_taxon"), "sseqid")


def lowest_taxon() -> Column:
    """The last taxon of ``lineage``, or 0 for none."""
    return F.coalesce(F.try_element_at("lineage", F.lit(-1)), F.lit(0))


def reads_per_taxon(kept_hits: DataFrame, id_mapping: DataFrame, lineage_rows: DataFrame) -> DataFrame:
    """Per sample and assigned taxon: ``n_reads`` and their ``fraction`` of the sample's reads.

    Each cluster's lineages are reduced to one before they meet the hits, so a read costs as
    many rows as it has hits, whatever the number of accessions. Taxon 0 takes the reads
    without a known taxon or a common root.
    """
    hits = kept_hits.select("sample_id", "qseqid", "sseqid")
    found = hits.join(cluster_lineages(id_mapping, lineage_rows), "sseqid", "left")
    counts = (
        common_lineage(found, "sample_id", "qseqid")
        .groupBy("sample_id", lowest_taxon().alias("taxon"))
        .agg(F.count("*").alias("n_reads"))
    )
    whole = F.sum("n_reads").over(Window.partitionBy("sample_id"))
    return counts.withColumn("fraction", F.col("n_reads") / whole)


def taxon_places(lineage_rows: DataFrame) -> DataFrame:
    """``ncbi_taxon, lineage, place``: taxa numbered so that those below a common ancestor are neighbours."""
    return ordered_positions(taxon_lineages(lineage_rows), [], [F.col("lineage"), F.col("ncbi_taxon")], "place")


def taxon_ranges(places: DataFrame) -> DataFrame:
    """``taxon, first, last``: the places of all taxa that have ``taxon`` in their lineage.

    That is one range for each taxon of a proper tree, and several for one that is found
    under different parents. A range begins where a lineage has a taxon that the lineage
    before it lacks, and ends likewise, so no task has to see all taxa below the root.
    """
    def edges(step: int, name: str) -> DataFrame:
        beside = places.select((F.col("place") + step).alias("place"), F.col("lineage").alias("beside"))
        only_here = F.array_except("lineage", F.coalesce("beside", F.array().cast("array<bigint>")))
        edge = places.join(beside, "place", "left").select(F.explode(only_here).alias("taxon"), F.col("place").alias(name))
        return edge.withColumn("nth", F.row_number().over(Window.partitionBy("taxon").orderBy(name)))

    return edges(1, "first").join(edges(-1, "last"), ["taxon", "nth"]).drop("nth")
