"""What the reads of a sample say about its community: diversity, ambiguous reads, taxa and their functions.

Most reads of a sample hit the same few sets of clusters. Reads whose kept hits are alike are
counted as one class, so all that follows works on classes instead of reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaprot.functions.columns import relative_score
from metaprot.operators.annotation import distinct_cluster_terms
from metaprot.operators.taxonomy import cluster_lineages, common_lineage, lowest_taxon
from metaprot.session import run_folder
from metaprot.sources.sinks import read_bucketed, stored, write_bucketed

#: Factors that are multiplied one by one before Stirling's series takes over.
EXACT_FACTORS = 256


def read_classes(kept_hits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, class, reads, sseqid, n, share``: a row for each class of reads and cluster they hit.

    ``n`` is the number of kept hits that each of the ``reads`` has on the cluster, ``share`` their
    part of the read's kept hits. Store the result: classes are numbered anew each time.
    """
    per_cluster = kept_hits.groupBy(*keys, "qseqid", "sseqid").agg(F.count("*").alias("n"))
    per_read = per_cluster.groupBy(*keys, "qseqid").agg(
        F.sort_array(F.collect_list(F.struct("sseqid", "n"))).alias("hits"), F.sum("n").alias("total")
    )
    classes = per_read.groupBy(*keys, "hits", "total").agg(F.count("*").alias("reads"))
    return classes.withColumn("class", F.monotonically_increasing_id()).select(
        *keys, "class", "reads", "total", F.inline("hits")
    ).select(*keys, "class", "reads", "sseqid", "n", (F.col("n") / F.col("total")).alias("share"))


def reassign_reads(classes: DataFrame, rounds: int) -> DataFrame:
    """Abundance after giving ambiguous reads to clusters by their weight in the sample, ``rounds`` times.

    Returns ``sample_id, sseqid, equal_proportion, sum_proportion``; the former splits reads equally.
    A cluster's ``own`` reads hit nothing else and stay with it. Only the others are dealt anew: their
    links to clusters are stored by cluster, so a round moves numbers for each link and no table again.
    """
    spark = classes.sparkSession
    cluster = ["sample_id", "sseqid"]
    own = F.col("share") == 1
    known = classes.dropna(subset=cluster)
    clusters = stored(known.groupBy(*cluster).agg(
        F.sum(F.when(own, F.col("reads")).otherwise(0)).alias("own"),
        F.sum(F.when(own, 0.0).otherwise(F.col("reads") * F.col("share"))).alias("shared"),
    ).withColumn("cluster", F.monotonically_increasing_id()), "sample-clusters")

    path, buckets = run_folder(spark, "read-links"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_bucketed(
        known.where(~own).join(clusters, cluster).select("cluster", "class", "reads", "n", "own"), path, "cluster", buckets
    )
    links = read_bucketed(spark, path, "cluster long, class long, reads long, n long, own long", "cluster", buckets)
    given = clusters.select("cluster", F.col("shared").alias("given"))
    for _ in range(rounds):
        pulls = links.join(given, "cluster").select(
            "class", "cluster", "reads", (F.col("n") * (F.col("own") + F.col("given"))).alias("pull")
        )
        part = F.col("pull") / F.sum("pull").over(Window.partitionBy("class"))
        given = pulls.select("cluster", (F.col("reads") * part).alias("part")).groupBy("cluster").agg(F.sum("part").alias("given"))
    return clusters.join(given, "cluster", "left").select(
        *cluster, (F.col("own") + F.col("shared")).alias("equal_proportion"),
        (F.col("own") + F.coalesce("given", F.lit(0.0))).alias("sum_proportion"),
    )


def taxon_functions(classes: DataFrame, id_mapping: DataFrame, lineage_rows: DataFrame) -> DataFrame:
    """Per sample, taxon and GO term: ``n_reads``, ``sum_proportion`` and its ``fraction`` of the term's total."""
    read = ["sample_id", "class"]
    taxa = common_lineage(classes.join(cluster_lineages(id_mapping, lineage_rows), "sseqid", "left"), *read)
    carried = classes.join(distinct_cluster_terms(id_mapping), "sseqid").groupBy(*read, "go").agg(
        F.first("reads").alias("reads"), F.sum("share").alias("share")
    )
    found = carried.join(taxa.select(*read, lowest_taxon().alias("taxon")), read).groupBy("sample_id", "taxon", "go").agg(
        F.sum("reads").alias("n_reads"), F.sum(F.col("reads") * F.col("share")).alias("sum_proportion")
    )
    # One row for each taxon that performs the function in the sample.
    whole = F.sum("sum_proportion").over(Window.partitionBy("sample_id", "go"))
    return found.withColumn("fraction", F.col("sum_proportion") / whole)


def lineage_consensus(classes: DataFrame, id_mapping: DataFrame, lineage_rows: DataFrame) -> DataFrame:
    """Per type, isolate and lineage depth: the taxon that most classified reads support."""
    owner = ["type", "isolate"]
    lineages = common_lineage(classes.join(cluster_lineages(id_mapping, lineage_rows), "sseqid", "left"), *owner, "class")
    reads = classes.select(*owner, "class", "reads").distinct()
    paths = lineages.where(F.size("lineage") > 0).join(reads, [*owner, "class"])
    support = paths.select(*owner, "reads", F.posexplode("lineage").alias("depth", "taxon")).groupBy(
        *owner, "depth", "taxon"
    ).agg(F.sum("reads").alias("n"))
    leading = support.groupBy(*owner, "depth").agg(
        F.min(F.struct(F.negative("n").alias("n"), "taxon")).alias("first"), F.count("*").alias("n_taxa")
    )
    classified = paths.groupBy(*owner).agg(F.sum("reads").alias("classified"))
    n_reads = F.negative("first.n")
    return leading.join(classified, owner).select(
        *owner, "depth", "first.taxon", n_reads.alias("n_reads"), "n_taxa", (n_reads / F.col("classified")).alias("fraction")
    )


def annotate_proteins(records: DataFrame, assembled_hits: DataFrame, id_mapping: DataFrame, lineage_rows: DataFrame) -> DataFrame:
    """Each assembled protein with its best cluster, and the terms and taxon of all near-best ones.

    ``records`` are FASTA records; hits belong to a protein by isolate and by what follows the first
    ``|`` of their name. Proteins without a hit stay.
    """
    protein = ["isolate", "seq_id"]
    name = F.when(F.col("qseqid").contains("|"), F.expr("substring(qseqid, instr(qseqid, '|') + 1)")).otherwise(F.col("qseqid"))
    hits = assembled_hits.select(F.substring_index("file_name", ".", 1).alias("isolate"), name.alias("seq_id"), "sseqid", "bitscore")
    best = F.max("bitscore").over(Window.partitionBy(*protein))  # a protein's hits: a few dozen
    kept = hits.withColumn("perc", relative_score(F.col("bitscore"), best, False)).where("perc >= 90").groupBy(*protein, "sseqid").agg(
        F.max("bitscore").alias("bitscore")
    )
    first = kept.groupBy(*protein).agg(
        F.min(F.struct(F.negative("bitscore").alias("score"), "sseqid")).alias("first"), F.count("*").alias("n_clusters")
    )
    terms = kept.join(distinct_cluster_terms(id_mapping), "sseqid").groupBy(*protein).agg(F.sort_array(F.collect_set("go")).alias("go_terms"))
    taxa = common_lineage(kept.join(cluster_lineages(id_mapping, lineage_rows), "sseqid"), *protein).select(
        *protein, lowest_taxon().alias("taxon")
    )
    found = first.join(terms, protein, "left").join(taxa, protein, "left")
    return records.join(found, protein, "left").select(
        "isolate", "record_no", "seq_id",
        F.length(F.regexp_replace("sequence", r"\*\z", "")).cast("long").alias("n_residues"),
        F.col("first.sseqid").alias("best_cluster"), F.negative("first.score").alias("best_bitscore"),
        F.coalesce("n_clusters", F.lit(0)).alias("n_clusters"),
        F.coalesce("go_terms", F.array().cast("array<string>")).alias("go_terms"),
        F.coalesce("taxon", F.lit(0)).alias("taxon"),
    )


def absence_probability(total: Column, hits: Column, drawn: int) -> Column:
    """The chance that none of a cluster's ``hits`` is among ``drawn`` of a sample's ``total`` hits.

    The product of ``1 - larger / (total - i)`` over ``i`` below the smaller of ``hits`` and
    ``drawn``. Long products are written with factorials and Stirling's series, in a form whose
    terms don't cancel.
    """
    drawn = F.lit(drawn).cast("long")
    small, large, rest = F.least(hits, drawn), F.greatest(hits, drawn), total - hits - drawn
    factors = F.sequence(F.lit(0).cast("long"), F.least(small, F.lit(EXACT_FACTORS)) - 1)
    exact = F.aggregate(factors, F.lit(0.0), lambda s, i: s + F.log1p(-large / (total - i)))
    left = lambda part: (total - part) * F.log1p(-part / total)
    root = lambda x: 0.5 * F.log(x) + 1 / (12 * x)
    series = left(hits) + left(drawn) - left(hits + drawn) + root(total - hits) + root(total - drawn) - root(rest) - root(total)
    return F.when(rest < 0, 0.0).when((small <= EXACT_FACTORS) | (rest == 0), F.exp(exact)).otherwise(F.exp(series))


def diversity(abundance: DataFrame) -> DataFrame:
    """Per sample: hits, clusters, Shannon and Simpson indices, and clusters expected in the smallest sample's hits."""
    totals = abundance.groupBy("sample_id").agg(
        F.sum("count_proteins").alias("n_hits"), F.count("*").alias("n_clusters"), F.sum("sum_proportion").alias("weight")
    )
    smallest = totals.agg(F.min("n_hits")).first()[0] or 1
    p = F.col("sum_proportion") / F.col("weight")
    seen = 1 - absence_probability(F.col("n_hits"), F.col("count_proteins"), smallest)
    return abundance.join(totals, "sample_id").groupBy("sample_id", "n_hits", "n_clusters").agg(
        F.negative(F.sum(p * F.log(p))).alias("shannon"), (1 - F.sum(p * p)).alias("simpson"), F.sum(seen).alias("rarefied_clusters")
    )
