"""Searching sample abundance by function, taxon and coarse cluster.

Every search first narrows the dimension tables (accessions carrying a term, in a
taxon) and then semi-joins the abundance fact table on the cluster, so the fact table is
scanned once and never multiplied. The dimension filters are written so that a cheap
substring test on the raw GO text reaches the Parquet scan before the exact term check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaprot.functions.columns import go_term_list
from metaprot.operators.annotation import accession_terms, distinct_cluster_terms
from metaprot.operators.joins import spread_join
from metaprot.operators.ranking import ordered_positions


def accessions_with_term(id_mapping: DataFrame, go: str) -> DataFrame:
    """Accessions whose trimmed GO terms contain ``go`` exactly (case-sensitive)."""
    return id_mapping.where(F.col("go").contains(go)).where(
        F.array_contains(go_term_list("go"), go)
    )


def accessions_in_taxon(accessions: DataFrame, lineage_rows: DataFrame, taxon: int) -> DataFrame:
    """Accessions whose taxon has ``taxon`` in its lineage (itself included)."""
    in_taxon = lineage_rows.where(F.col("lineage_taxid") == F.lit(taxon)).select(
        F.col("taxid").alias("ncbi_taxon")
    )
    return accessions.join(in_taxon, "ncbi_taxon", "left_semi")


def _abundance_of_clusters(abundance: DataFrame, accessions: DataFrame) -> DataFrame:
    clusters = accessions.select(F.col("uniref90").alias("sseqid"))
    return abundance.join(clusters, "sseqid", "left_semi").select(
        "sample_id", "sseqid", "count_proteins", "sum_proportion", F.col("sseqid").alias("uniref90")
    )


def search_by_go(abundance: DataFrame, id_mapping: DataFrame, go: str) -> DataFrame:
    """Abundance rows of clusters with a member carrying ``go``; each row once."""
    return _abundance_of_clusters(abundance, accessions_with_term(id_mapping, go))


def search_by_go_and_taxon(
    abundance: DataFrame, id_mapping: DataFrame, lineage_rows: DataFrame, go: str, taxon: int
) -> DataFrame:
    """As ``search_by_go``, but one accession must carry the term and lie in the taxon."""
    matching = accessions_in_taxon(accessions_with_term(id_mapping, go), lineage_rows, taxon)
    return _abundance_of_clusters(abundance, matching)


def search_by_uniref50(abundance: DataFrame, id_mapping: DataFrame, uniref50: str) -> DataFrame:
    """Abundance of every member accession of one UniRef50 cluster, one row per accession."""
    members = id_mapping.where(F.col("uniref50") == F.lit(uniref50)).select(
        "uniprotkb_ac", F.col("uniref90").alias("sseqid")
    )
    return spread_join(members, abundance, "sseqid", "sample_id").select(
        "sample_id", "uniprotkb_ac", "sseqid", "count_proteins", "sum_proportion"
    )


def encode_mapping_keys(id_mapping: DataFrame, abundance: DataFrame):
    """Integer-keyed forms of the mapping and the abundance for compact joins.

    Returns ``(keys, keyed_mapping, keyed_abundance, cluster_keys)``; ``keys`` has
    ``kind, value, key_id`` with dense 0-based ranks per kind in binary string order.
    """
    accessions = id_mapping.select(F.lit("accession").alias("kind"), F.col("uniprotkb_ac").alias("value"))
    clusters = id_mapping.select(F.lit("cluster").alias("kind"), F.col("uniref90").alias("value")).unionByName(
        abundance.select(F.lit("cluster").alias("kind"), F.col("sseqid").alias("value"))
    )
    values = accessions.unionByName(clusters).distinct()
    keys = ordered_positions(values, ["kind"], [F.col("value").asc()], "key_id")
    acc_keys = keys.where(F.col("kind") == "accession").select(
        F.col("value").alias("uniprotkb_ac"), F.col("key_id").alias("accession_key")
    )
    cluster_keys = keys.where(F.col("kind") == "cluster").select(
        F.col("value").alias("sseqid"), F.col("key_id").alias("cluster_key")
    )
    keyed_mapping = (
        id_mapping.select("uniprotkb_ac", F.col("uniref90").alias("sseqid"), go_term_list("go").alias("go_terms"))
        .join(acc_keys, "uniprotkb_ac")
        .join(cluster_keys, "sseqid")
        .select("accession_key", "cluster_key", "go_terms")
    )
    keyed_abundance = abundance.join(cluster_keys, "sseqid").select(
        "sample_id", "cluster_key", "count_proteins", "sum_proportion"
    )
    return keys, keyed_mapping, keyed_abundance, cluster_keys


def search_by_go_keyed(keyed_abundance: DataFrame, keyed_mapping: DataFrame, go: str) -> DataFrame:
    """GO search on ``cluster_key``: an abundance row repeats once per matching accession.

    The keyed mapping has one row per accession, so filtering it on the term selects each
    matching accession once, however often the term is listed. Accessions are counted before
    the join, so each abundance row is joined once and repeated where it lies.
    """
    found = keyed_mapping.where(F.array_contains("go_terms", go)).groupBy("cluster_key").agg(F.count("*").alias("n"))
    copies = F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy")
    return keyed_abundance.join(found, "cluster_key").select(
        "sample_id", "sseqid", "count_proteins", "sum_proportion", copies
    ).drop("copy")


def search_batch(
    abundance: DataFrame, id_mapping: DataFrame, lineage_rows: DataFrame, requests: DataFrame
) -> DataFrame:
    """Answer every ``(request_id, go, taxon)`` request in one job; NULL taxon means any.

    Each distinct question is matched to clusters once; then its requests are attached.
    """
    clusters = matching_clusters(id_mapping, lineage_rows, requests)
    asked = requests.select("request_id", F.col("go").alias("_go"), F.col("taxon").alias("_taxon"))
    same = (F.col("go") == F.col("_go")) & F.col("taxon").eqNullSafe(F.col("_taxon"))
    return clusters.join(asked, same).select("request_id", "sseqid").join(abundance, "sseqid").select(
        "request_id", "sample_id", "sseqid", "count_proteins", "sum_proportion"
    )


def matching_clusters(id_mapping: DataFrame, lineage_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """``go, taxon, sseqid``: the clusters that answer each distinct question.

    Term occurrences are joined to the requested terms and the taxon condition is an
    equi-join on the raw lineage rows, made only for questions that name a taxon.
    """
    questions = requests.select("go", "taxon").distinct()
    terms = accession_terms(id_mapping).select("go", "uniref90", "ncbi_taxon").distinct()
    candidates = terms.join(questions, "go")
    lineage = lineage_rows.select(F.col("taxid").alias("ncbi_taxon"), F.col("lineage_taxid").alias("taxon"))
    within = candidates.where("taxon is not null").join(lineage, ["ncbi_taxon", "taxon"], "left_semi")
    matched = candidates.where("taxon is null").unionByName(within)
    return matched.select("go", "taxon", F.col("uniref90").alias("sseqid")).distinct()


def answer_overview(abundance: DataFrame, matched: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request: clusters and samples found, total weight and the largest sample's.

    ``matched`` has ``go, taxon, sseqid`` as from ``matching_clusters``. Questions are answered
    once, whoever asks them; one without a match gets zeros.
    """
    question = ["go", "taxon"]
    found = matched.join(abundance, "sseqid")
    clusters = matched.join(abundance.select("sseqid"), "sseqid", "left_semi").groupBy(*question).agg(
        F.count("*").alias("n_clusters")
    )
    samples = found.groupBy(*question, "sample_id").agg(F.sum("sum_proportion").alias("total")).groupBy(*question).agg(
        F.count("*").alias("n_samples"),
        F.sum("total").alias("sum_proportion"),
        F.max("total").alias("max_sample_proportion"),
    )

    def attach(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.withColumnsRenamed({"go": "_go", "taxon": "_taxon"})
        same = (F.col("go") == F.col("_go")) & F.col("taxon").eqNullSafe(F.col("_taxon"))
        return left.join(right, same, "left").drop("_go", "_taxon")

    counts = ["n_clusters", "n_samples", "sum_proportion", "max_sample_proportion"]
    answered = attach(attach(requests.select("request_id", *question), clusters), samples)
    return answered.fillna(0, counts).select("request_id", *question, *counts)


def sample_go_profile(abundance: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Per sample and term: carrying clusters present and their summed weight, each cluster once."""
    # The terms grow with the mapping, far beyond what the size of its compressed files suggests.
    joined = abundance.join(distinct_cluster_terms(id_mapping).hint("merge"), "sseqid")
    return joined.groupBy("sample_id", "go").agg(
        F.count(F.lit(1)).alias("n_clusters"), F.sum("sum_proportion").alias("sum_proportion")
    )


def sample_taxon_profile(abundance: DataFrame, id_mapping: DataFrame, lineage_rows: DataFrame) -> DataFrame:
    """Per sample and lineage taxon: clusters with an accession in the taxon or below, and their weight.

    Each cluster counts once per taxon, however many of its accessions lie below it. The
    join of accessions to lineage rows grows with lineage depth (a few dozen levels), and
    the distinct (cluster, taxon) pairs are formed before meeting the abundance table.
    """
    lineage = lineage_rows.select(F.col("taxid").alias("ncbi_taxon"), F.col("lineage_taxid").alias("taxon"))
    cluster_taxa = (
        id_mapping.select(F.col("uniref90").alias("sseqid"), "ncbi_taxon")
        .join(lineage, "ncbi_taxon")
        .select("sseqid", "taxon")
        .distinct()
    )
    return abundance.join(cluster_taxa, "sseqid").groupBy("sample_id", "taxon").agg(
        F.count(F.lit(1)).alias("n_clusters"), F.sum("sum_proportion").alias("sum_proportion")
    )
