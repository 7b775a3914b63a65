"""Annotation and search jobs over sample abundance.

Searches take their parameters as arguments; the ``(spark, tables_dir)`` forms used as
registered queries take the parameters from the stored tables themselves (the first
search request, or the most abundant cluster's UniRef50), so that their work grows with
the data rather than depending on a constant that may not exist in it.

Every search takes the stored ``abundance`` (for a serving table, through ``searchable``).
Without it, the job builds and stores one first, so a search itself never reads raw hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaprot.operators.annotation import explode_go_terms, prepare_mapping, taxon_lineages
from metaprot.operators.search import (
    encode_mapping_keys,
    sample_go_profile as go_profile,
    sample_taxon_profile as taxon_profile,
    search_batch,
    search_by_go as go_search,
    search_by_go_and_taxon,
    search_by_uniref50 as uniref50_search,
)
from metaprot.operators.taxonomy import reads_per_taxon
from metaprot.plans.sample_jobs import (
    KEPT_HITS_SQL,
    SAMPLE_ABUNDANCE_SQL,
    kept_hits,
    sample_abundance_build,
)
from metaprot.plans.search_database import SearchDatabase
from metaprot.session import lasting_folder, run_folder
from metaprot.sources.sinks import export_result, stored
from metaprot.sources.tables import read_table, tables_version


def taxon_lineages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each taxon's ancestors as one list ordered from the root."""
    return taxon_lineages(read_table(spark, tables_dir, "taxon_lineage"))


TAXON_LINEAGES_SQL = """
SELECT taxid AS ncbi_taxon, list(lineage_taxid ORDER BY i) AS lineage
FROM taxon_lineage GROUP BY taxid
"""


def go_term_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (cluster, term) row per accession and listed term occurrence."""
    return explode_go_terms(read_table(spark, tables_dir, "id_mapping"))


# Trimmed, non-empty GO terms of an accession, in listed order.
GO_TERMS_SQL_EXPR = "list_filter(list_transform(string_split(go, ';'), lambda x: trim(x)), lambda x: x <> '')"

GO_TERM_MAP_SQL = f"""
SELECT uniref90 AS sseqid, t.go FROM (
  SELECT uniref90, unnest({GO_TERMS_SQL_EXPR}) AS go FROM id_mapping WHERE go IS NOT NULL
) t
"""


def mapping_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annotation dimension, stored: per accession, clusters, taxon, GO terms and lineage."""
    lineage_rows = read_table(spark, tables_dir, "taxon_lineage")
    stored(taxon_lineages(lineage_rows), "lineages")
    return stored(prepare_mapping(read_table(spark, tables_dir, "id_mapping"), lineage_rows), "mapping")


MAPPING_PREPARE_SQL = f"""
SELECT m.uniprotkb_ac, m.uniref90, m.uniref50, m.ncbi_taxon,
       CASE WHEN m.go IS NULL THEN NULL ELSE {GO_TERMS_SQL_EXPR.replace('go,', 'm.go,')} END AS go_terms,
       l.lineage
FROM id_mapping m LEFT JOIN ({TAXON_LINEAGES_SQL}) l ON l.ncbi_taxon = m.ncbi_taxon
"""


def _request_params(spark: SparkSession, tables_dir: str, with_taxon: bool) -> tuple[str, int | None]:
    requests = read_table(spark, tables_dir, "search_requests")
    if with_taxon:
        requests = requests.where(F.col("taxon").isNotNull())
    row = requests.orderBy("request_id").select("go", "taxon").first()
    if row is None:
        return "", None
    return row["go"], row["taxon"]


def search_by_go(
    spark: SparkSession, tables_dir: str, go: str | None = None, abundance: DataFrame | None = None
) -> DataFrame:
    """Abundance of clusters with a member carrying ``go`` (default: the first request's term)."""
    if go is None:
        go, _ = _request_params(spark, tables_dir, False)
    abundance = abundance or sample_abundance_build(spark, tables_dir)
    return go_search(abundance, read_table(spark, tables_dir, "id_mapping"), go)


FIRST_REQUEST_GO_SQL = "(SELECT go FROM search_requests ORDER BY request_id LIMIT 1)"
FIRST_TAXON_REQUEST_SQL = "(SELECT {col} FROM search_requests WHERE taxon IS NOT NULL ORDER BY request_id LIMIT 1)"


def search_by_go_sql(go: str) -> str:
    """``search_by_go`` for one term; pass a quoted literal or a scalar subquery."""
    return f"""
SELECT a.sample_id, a.sseqid, a.count_proteins, a.sum_proportion, a.sseqid AS uniref90
FROM ({SAMPLE_ABUNDANCE_SQL}) a
WHERE a.sseqid IN (SELECT uniref90 FROM id_mapping WHERE list_contains({GO_TERMS_SQL_EXPR}, {go}))
"""


SEARCH_BY_GO_SQL = search_by_go_sql(FIRST_REQUEST_GO_SQL)


def search_by_go_taxon(
    spark: SparkSession,
    tables_dir: str,
    go: str | None = None,
    taxon: int | None = None,
    abundance: DataFrame | None = None,
) -> DataFrame:
    """Abundance of clusters with one member carrying ``go`` and lying in ``taxon``."""
    if go is None or taxon is None:
        go, taxon = _request_params(spark, tables_dir, True)
    return search_by_go_and_taxon(
        abundance or sample_abundance_build(spark, tables_dir),
        read_table(spark, tables_dir, "id_mapping"),
        read_table(spark, tables_dir, "taxon_lineage"),
        go,
        taxon,
    )


def search_by_go_taxon_sql(go: str, taxon: str) -> str:
    """``search_by_go_taxon`` for one term and taxon, given as SQL literals or subqueries."""
    return f"""
SELECT a.sample_id, a.sseqid, a.count_proteins, a.sum_proportion, a.sseqid AS uniref90
FROM ({SAMPLE_ABUNDANCE_SQL}) a
WHERE a.sseqid IN (
  SELECT m.uniref90 FROM id_mapping m
  WHERE list_contains({GO_TERMS_SQL_EXPR.replace('go,', 'm.go,')}, {go})
    AND m.ncbi_taxon IN (SELECT taxid FROM taxon_lineage WHERE lineage_taxid = {taxon}))
"""


SEARCH_BY_GO_TAXON_SQL = search_by_go_taxon_sql(
    FIRST_TAXON_REQUEST_SQL.format(col="go"), FIRST_TAXON_REQUEST_SQL.format(col="taxon")
)


def mapping_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense integer keys for accessions and clusters; the tables that use them are stored."""
    keys, keyed_mapping, keyed_abundance, _ = encode_mapping_keys(
        read_table(spark, tables_dir, "id_mapping"), sample_abundance_build(spark, tables_dir)
    )
    stored(keyed_mapping, "keyed-mapping")
    stored(keyed_abundance, "keyed-abundance", ["sample_id"], ["cluster_key"])
    return keys.select("kind", "value", "key_id")


MAPPING_KEYS_SQL = f"""
SELECT kind, value, CAST(dense_rank() OVER (PARTITION BY kind ORDER BY value) - 1 AS BIGINT) AS key_id
FROM (
  SELECT DISTINCT 'accession' AS kind, uniprotkb_ac AS value FROM id_mapping
  UNION
  SELECT DISTINCT 'cluster', uniref90 FROM id_mapping
  UNION
  SELECT DISTINCT 'cluster', sseqid FROM ({SAMPLE_ABUNDANCE_SQL}) a
) v
"""


def search_database(spark: SparkSession, tables_dir: str) -> SearchDatabase:
    """The lasting search database of these tables; it is built the first time."""
    tables = ("sample_hits", "sample_files", "id_mapping", "taxon_lineage")
    database = SearchDatabase(spark, lasting_folder(spark, "search-database", tables_version(spark, tables_dir, *tables)))
    if database.state() is None:
        database.update(
            sample_abundance_build(spark, tables_dir),
            read_table(spark, tables_dir, "id_mapping"),
            read_table(spark, tables_dir, "taxon_lineage"),
        )
    return database


def search_by_go_keyed(
    spark: SparkSession, tables_dir: str, go: str | None = None, database: SearchDatabase | None = None
) -> DataFrame:
    """Keyed GO search: an abundance row repeats once per matching accession."""
    if go is None:
        go, _ = _request_params(spark, tables_dir, False)
    return (database or search_database(spark, tables_dir)).search_by_go(go)


def search_by_go_keyed_sql(go: str) -> str:
    """``search_by_go_keyed`` for one term, given as a SQL literal or subquery."""
    return f"""
SELECT a.sample_id, a.sseqid, a.count_proteins, a.sum_proportion
FROM ({SAMPLE_ABUNDANCE_SQL}) a
JOIN (SELECT uniref90 FROM id_mapping WHERE list_contains({GO_TERMS_SQL_EXPR}, {go})) m
  ON m.uniref90 = a.sseqid
"""


SEARCH_BY_GO_KEYED_SQL = search_by_go_keyed_sql(FIRST_REQUEST_GO_SQL)


def _top_uniref50(spark: SparkSession, tables_dir: str, abundance: DataFrame) -> str:
    """The UniRef50 group of the most abundant annotated cluster (ties by id)."""
    mapping = read_table(spark, tables_dir, "id_mapping")
    joined = abundance.join(mapping.select(F.col("uniref90").alias("sseqid"), "uniref50"), "sseqid")
    row = (
        joined.groupBy("uniref50")
        .agg(F.sum("sum_proportion").alias("w"))
        .orderBy(F.desc("w"), "uniref50")
        .select("uniref50")
        .first()
    )
    return row["uniref50"] if row else ""


def search_by_uniref50(
    spark: SparkSession, tables_dir: str, uniref50: str | None = None, abundance: DataFrame | None = None
) -> DataFrame:
    """Abundance of every member of one UniRef50 group (default: the heaviest group)."""
    abundance = abundance or sample_abundance_build(spark, tables_dir)
    if uniref50 is None:
        uniref50 = _top_uniref50(spark, tables_dir, abundance)
    return uniref50_search(abundance, read_table(spark, tables_dir, "id_mapping"), uniref50)


def search_by_uniref50_sql(uniref50: str) -> str:
    """``search_by_uniref50`` for one group, given as a SQL literal or subquery."""
    return f"""
SELECT a.sample_id, m.uniprotkb_ac, a.sseqid, a.count_proteins, a.sum_proportion
FROM ({SAMPLE_ABUNDANCE_SQL}) a JOIN id_mapping m ON m.uniref90 = a.sseqid
WHERE m.uniref50 = {uniref50}
"""


TOP_UNIREF50_SQL = f"""(
  SELECT m.uniref50 FROM ({SAMPLE_ABUNDANCE_SQL}) a JOIN id_mapping m ON m.uniref90 = a.sseqid
  GROUP BY m.uniref50 ORDER BY sum(a.sum_proportion) DESC, m.uniref50 LIMIT 1)"""

SEARCH_BY_UNIREF50_SQL = search_by_uniref50_sql(TOP_UNIREF50_SQL)


def search_service_batch(spark: SparkSession, tables_dir: str, abundance: DataFrame | None = None) -> DataFrame:
    """Answer all stored search requests against all samples' abundance and export the answers.

    They are written as tab-separated text with a header, and returned from their Parquet copy.
    """
    answers = search_batch(
        abundance or sample_abundance_build(spark, tables_dir),
        read_table(spark, tables_dir, "id_mapping"),
        read_table(spark, tables_dir, "taxon_lineage"),
        read_table(spark, tables_dir, "search_requests"),
    )
    answers = stored(answers, "search-answers")
    export_result(answers, run_folder(spark, "search-answers-text"), "tsv")
    return answers


SEARCH_SERVICE_BATCH_SQL = f"""
WITH terms AS (
  SELECT uniref90, ncbi_taxon, unnest({GO_TERMS_SQL_EXPR}) AS go FROM id_mapping WHERE go IS NOT NULL
), matches AS (
  SELECT DISTINCT r.request_id, t.uniref90
  FROM search_requests r JOIN terms t ON t.go = r.go
  WHERE r.taxon IS NULL
     OR EXISTS (SELECT 1 FROM taxon_lineage l WHERE l.taxid = t.ncbi_taxon AND l.lineage_taxid = r.taxon)
)
SELECT m.request_id, a.sample_id, a.sseqid, a.count_proteins, a.sum_proportion
FROM matches m JOIN ({SAMPLE_ABUNDANCE_SQL}) a ON a.sseqid = m.uniref90
"""


def sample_go_profile(spark: SparkSession, tables_dir: str, abundance: DataFrame | None = None) -> DataFrame:
    """Per sample and GO term: carrying clusters and their summed weight."""
    return go_profile(abundance or sample_abundance_build(spark, tables_dir), read_table(spark, tables_dir, "id_mapping"))


SAMPLE_GO_PROFILE_SQL = f"""
WITH ct AS (
  SELECT DISTINCT sseqid, go FROM (
    SELECT uniref90 AS sseqid, unnest({GO_TERMS_SQL_EXPR}) AS go FROM id_mapping WHERE go IS NOT NULL) t
)
SELECT a.sample_id, ct.go, CAST(count(*) AS BIGINT) AS n_clusters, sum(a.sum_proportion) AS sum_proportion
FROM ({SAMPLE_ABUNDANCE_SQL}) a JOIN ct ON ct.sseqid = a.sseqid
GROUP BY a.sample_id, ct.go
"""


def sample_taxon_profile(spark: SparkSession, tables_dir: str, abundance: DataFrame | None = None) -> DataFrame:
    """Per sample and taxon: clusters with an accession in the taxon or below, and their weight."""
    return taxon_profile(
        abundance or sample_abundance_build(spark, tables_dir),
        read_table(spark, tables_dir, "id_mapping"),
        read_table(spark, tables_dir, "taxon_lineage"),
    )


SAMPLE_TAXON_PROFILE_SQL = f"""
WITH ct AS (
  SELECT DISTINCT m.uniref90 AS sseqid, l.lineage_taxid AS taxon
  FROM id_mapping m JOIN taxon_lineage l ON l.taxid = m.ncbi_taxon
)
SELECT a.sample_id, ct.taxon, CAST(count(*) AS BIGINT) AS n_clusters, sum(a.sum_proportion) AS sum_proportion
FROM ({SAMPLE_ABUNDANCE_SQL}) a JOIN ct ON ct.sseqid = a.sseqid
GROUP BY a.sample_id, ct.taxon
"""


def stored_abundance_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the search database once and answer every request from it, one overview row each."""
    return search_database(spark, tables_dir).answer(read_table(spark, tables_dir, "search_requests"))


STORED_ABUNDANCE_SEARCH_SQL = f"""
WITH per_sample AS (
  SELECT request_id, sample_id, sum(CAST(CAST(sum_proportion AS REAL) AS DOUBLE)) AS total
  FROM ({SEARCH_SERVICE_BATCH_SQL}) s GROUP BY request_id, sample_id
), samples AS (
  SELECT request_id, count(*) AS n_samples, sum(total) AS sum_proportion, max(total) AS max_sample_proportion
  FROM per_sample GROUP BY request_id
), clusters AS (
  SELECT request_id, count(DISTINCT sseqid) AS n_clusters FROM ({SEARCH_SERVICE_BATCH_SQL}) s GROUP BY request_id
)
SELECT request_id, go, taxon, CAST(coalesce(n_clusters, 0) AS BIGINT) AS n_clusters,
       CAST(coalesce(n_samples, 0) AS BIGINT) AS n_samples, coalesce(sum_proportion, 0) AS sum_proportion,
       coalesce(max_sample_proportion, 0) AS max_sample_proportion
FROM search_requests LEFT JOIN samples USING (request_id) LEFT JOIN clusters USING (request_id)
"""


def sample_lca_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads per sample and lowest taxon that their near-best hits agree on."""
    return reads_per_taxon(
        kept_hits(spark, tables_dir), read_table(spark, tables_dir, "id_mapping"), read_table(spark, tables_dir, "taxon_lineage")
    )


SAMPLE_LCA_TAXONOMY_SQL = f"""
WITH lineage AS (
  SELECT taxid, lineage_taxid, row_number() OVER (PARTITION BY taxid ORDER BY i) AS depth FROM taxon_lineage
), hits AS (SELECT DISTINCT sample_id, qseqid, sseqid FROM ({KEPT_HITS_SQL}) k),
taxa AS (
  SELECT DISTINCT h.sample_id, h.qseqid, m.ncbi_taxon AS taxid FROM hits h JOIN id_mapping m ON m.uniref90 = h.sseqid
  WHERE m.ncbi_taxon IN (SELECT taxid FROM taxon_lineage)
), sizes AS (SELECT sample_id, qseqid, count(*) AS n FROM taxa GROUP BY sample_id, qseqid),
steps AS (
  SELECT sample_id, qseqid, depth, min(lineage_taxid) AS taxon,
         min(lineage_taxid) = max(lineage_taxid) AND count(*) = any_value(n) AS agreed
  FROM taxa JOIN lineage USING (taxid) JOIN sizes USING (sample_id, qseqid) GROUP BY sample_id, qseqid, depth
), stops AS (SELECT sample_id, qseqid, min(depth) FILTER (WHERE NOT agreed) AS stop FROM steps GROUP BY sample_id, qseqid),
assigned AS (
  SELECT sample_id, qseqid, arg_max(taxon, depth) AS taxon FROM steps JOIN stops USING (sample_id, qseqid)
  WHERE stop IS NULL OR depth < stop GROUP BY sample_id, qseqid
), counts AS (
  SELECT sample_id, coalesce(taxon, 0) AS taxon, count(*) AS n_reads
  FROM (SELECT DISTINCT sample_id, qseqid FROM hits) r LEFT JOIN assigned USING (sample_id, qseqid) GROUP BY ALL
)
SELECT sample_id, CAST(taxon AS BIGINT) AS taxon, CAST(n_reads AS BIGINT) AS n_reads,
       n_reads / sum(n_reads) OVER (PARTITION BY sample_id) AS fraction
FROM counts
"""
