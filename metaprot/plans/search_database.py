"""The search database: tables that are built once, extended with new samples, and searched many times.

Clusters and accessions have integer keys from a dictionary that only grows: a value keeps its
key for good. Abundance lies in buckets by cluster, so a search doesn't shuffle it, and taxa are
numbered so that "in this taxon or below" is a comparison with a range.

A new state of the database is written beside the one in use and published by a single row at
the end, so searches never meet half of it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from metaprot.functions.columns import go_term_list
from metaprot.operators.ranking import ordered_positions
from metaprot.operators.search import answer_overview, search_by_go_keyed
from metaprot.operators.taxonomy import taxon_places, taxon_ranges
from metaprot.sources.sinks import read_bucketed, write_bucketed

STATE_SCHEMA = "version long, run string, buckets int, accessions long, clusters long"
KEY_SCHEMA = "value string, key_id long, run string, kind string"
ACCESSION_SCHEMA = "accession_key long, cluster_key long, go_terms array<string>, place long"
ABUNDANCE_SCHEMA = "cluster_key long, sample_id string, sseqid string, count_proteins long, sum_proportion double"


class SearchDatabase:
    """The database at ``path``, which is created when there is none. One update may run at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        for part, schema in (("states", STATE_SCHEMA), ("keys", KEY_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.path}/{part}")

    def _states(self) -> DataFrame:
        return self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.path}/states")

    def state(self) -> Row | None:
        """The published state: its version, run, number of buckets and number of keys of each kind."""
        return self._states().orderBy(F.desc("version")).first()

    def keys(self) -> DataFrame:
        """``kind, value, key_id`` of every accession and cluster that the database has ever held."""
        keys = self.spark.read.schema(KEY_SCHEMA).option("basePath", f"{self.path}/keys").parquet(f"{self.path}/keys")
        return keys.join(self._states().select("run"), "run", "left_semi").select("kind", "value", "key_id")

    def _by_cluster(self, name: str, schema: str) -> DataFrame:
        state = self.state()
        return read_bucketed(self.spark, f"{self.path}/tables/{state['run']}/{name}", schema, "cluster_key", state["buckets"])

    def abundance(self) -> DataFrame:
        """Sample abundance with ``cluster_key``, bucketed by it."""
        return self._by_cluster("abundance", ABUNDANCE_SCHEMA)

    def accessions(self) -> DataFrame:
        """``accession_key, cluster_key, go_terms, place``, in the same buckets as abundance."""
        return self._by_cluster("accessions", ACCESSION_SCHEMA)

    def update(self, abundance: DataFrame, id_mapping: DataFrame, lineage_rows: DataFrame, buckets: int | None = None) -> None:
        """Replace the tables; only accessions and clusters that are new get keys.

        ``buckets`` is the number of shuffle partitions by default.
        """
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        before, run = self.state() or Row(version=0, accessions=0, clusters=0), uuid4().hex
        accessions = self._add_keys(run, "accession", id_mapping.select("uniprotkb_ac"), before["accessions"])
        clusters = id_mapping.select("uniref90").union(abundance.select("sseqid"))
        clusters = self._add_keys(run, "cluster", clusters, before["clusters"])
        accession_keys, cluster_keys = (
            keys.select(F.col("value").alias(name), F.col("key_id").alias(f"{kind}_key"))
            for keys, name, kind in ((accessions, "uniprotkb_ac", "accession"), (clusters, "sseqid", "cluster"))
        )
        tables = f"{self.path}/tables/{run}"
        taxon_places(lineage_rows).write.parquet(f"{tables}/lineages")
        places = self.spark.read.parquet(f"{tables}/lineages")
        taxon_ranges(places).write.parquet(f"{tables}/taxa")
        mapping = id_mapping.select("uniprotkb_ac", F.col("uniref90").alias("sseqid"), "ncbi_taxon", go_term_list("go").alias("go_terms"))
        mapping = mapping.join(places.select("ncbi_taxon", "place"), "ncbi_taxon", "left")
        mapping = mapping.join(accession_keys, "uniprotkb_ac").join(cluster_keys, "sseqid")
        write_bucketed(
            mapping.select("accession_key", "cluster_key", "go_terms", "place"), f"{tables}/accessions", "cluster_key", buckets
        )
        write_bucketed(
            abundance.join(cluster_keys, "sseqid").select("cluster_key", "sample_id", "sseqid", "count_proteins", "sum_proportion"),
            f"{tables}/abundance", "cluster_key", buckets,
        )
        state = (before["version"] + 1, run, buckets, accessions.count(), clusters.count())
        self.spark.createDataFrame([state], STATE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/states")

    def _add_keys(self, run: str, kind: str, values: DataFrame, first: int) -> DataFrame:
        """Number the values that have no key yet, from ``first`` on, and return all keys of the kind."""
        known = self.keys().where(F.col("kind") == kind).drop("kind")
        new = values.toDF("value").where("value is not null").distinct().join(known, "value", "left_anti")
        path = f"{self.path}/keys/run={run}/kind={kind}"
        ordered_positions(new, [], [F.col("value")], "place").select(
            "value", (F.col("place") + first).alias("key_id")
        ).write.parquet(path)
        return known.unionByName(self.spark.read.schema("value string, key_id long").parquet(path))

    def search_by_go(self, go: str) -> DataFrame:
        """Abundance of clusters whose members carry ``go``, a row for each of these accessions."""
        return search_by_go_keyed(self.abundance(), self.accessions(), go)

    def matching_clusters(self, requests: DataFrame) -> DataFrame:
        """``go, taxon, cluster_key``: the clusters that answer each distinct question."""
        terms = self.accessions().select(F.explode("go_terms").alias("go"), "cluster_key", "place")
        found = terms.join(requests.select("go", "taxon").distinct(), "go")
        taxa = self.spark.read.parquet(f"{self.path}/tables/{self.state()['run']}/taxa")
        below = found.join(taxa, "taxon").where(F.col("place").between(F.col("first"), F.col("last")))
        return found.where("taxon is null").select("go", "taxon", "cluster_key").unionByName(
            below.select("go", "taxon", "cluster_key")
        ).distinct()

    def answer(self, requests: DataFrame) -> DataFrame:
        """An overview row for each request, as from ``answer_overview``, in single precision like the serving table."""
        abundance = self.abundance().select(
            F.col("cluster_key").alias("sseqid"), "sample_id", F.col("sum_proportion").cast("float").cast("double").alias("sum_proportion")
        )
        matched = self.matching_clusters(requests).repartition(self.state()["buckets"], "cluster_key")
        return answer_overview(abundance, matched.withColumnRenamed("cluster_key", "sseqid"), requests)
