"""Community jobs: diversity, reassigned abundance, taxa with their functions, and what isolates are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaprot.operators import communities as co
from metaprot.plans.isolate_jobs import ISOLATE_WEIGHTED_HITS_SQL, isolate_weighted_hits
from metaprot.plans.sample_jobs import KEPT_HITS_SQL, SAMPLE_ABUNDANCE_SQL, kept_hits, sample_abundance_build
from metaprot.plans.search_jobs import GO_TERMS_SQL_EXPR
from metaprot.plans.sequence_jobs import FASTA_RECORDS_SQL, fasta_records
from metaprot.sources.sinks import stored
from metaprot.sources.tables import read_table

ROUNDS = 10


def _dimensions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "id_mapping"), read_table(spark, tables_dir, "taxon_lineage")


def sample_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How diverse each sample's proteins are, with a richness that doesn't depend on its size."""
    return co.diversity(sample_abundance_build(spark, tables_dir))


SAMPLE_DIVERSITY_SQL = f"""
WITH a AS ({SAMPLE_ABUNDANCE_SQL}),
t AS (SELECT sample_id, CAST(sum(count_proteins) AS BIGINT) AS big, sum(sum_proportion) AS weight FROM a GROUP BY sample_id),
x AS (
  SELECT *, sum_proportion / weight AS p, count_proteins AS n, (SELECT min(big) FROM t) AS m FROM a JOIN t USING (sample_id)
)
SELECT sample_id, big AS n_hits, count(*) AS n_clusters, -sum(p * ln(p)) AS shannon, 1 - sum(p * p) AS simpson,
       sum(1 - CASE WHEN big - n < m THEN 0 ELSE
         exp(lgamma(big - n + 1) + lgamma(big - m + 1) - lgamma(big - n - m + 1) - lgamma(big + 1)) END) AS rarefied_clusters
FROM x GROUP BY sample_id, big
"""


def sample_abundance_reassigned(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Sample abundance with ambiguous reads given mostly to clusters that are abundant in the sample."""
    classes = stored(co.read_classes(kept_hits(spark, tables_dir), ["sample_id"]), "read-classes")
    return co.reassign_reads(classes, rounds)


SAMPLE_ABUNDANCE_REASSIGNED_SQL = f"""
WITH k AS (SELECT sample_id, qseqid, sseqid, count(*) AS k FROM ({KEPT_HITS_SQL}) h GROUP BY ALL),
w0 AS MATERIALIZED (
  SELECT sample_id, sseqid, sum(part) AS w
  FROM (SELECT *, k / sum(k) OVER (PARTITION BY sample_id, qseqid) AS part FROM k) s GROUP BY ALL
){''.join(f''',
w{i + 1} AS MATERIALIZED (
  SELECT sample_id, sseqid, sum(part) AS w
  FROM (SELECT sample_id, sseqid, k * w / sum(k * w) OVER (PARTITION BY sample_id, qseqid) AS part
        FROM k JOIN w{i} USING (sample_id, sseqid)) s GROUP BY ALL
)''' for i in range(ROUNDS))}
SELECT sample_id, sseqid, w0.w AS equal_proportion, w{ROUNDS}.w AS sum_proportion
FROM w0 JOIN w{ROUNDS} USING (sample_id, sseqid)
"""


def sample_taxon_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which organisms perform which function in each sample."""
    classes = stored(co.read_classes(kept_hits(spark, tables_dir), ["sample_id"]), "read-classes")
    return co.taxon_functions(classes, *_dimensions(spark, tables_dir))


def _paths_sql(hits: str, owner: str) -> str:
    """Each read's lineage by depth (from 1), as far as all taxa of its kept clusters agree."""
    return f"""
  SELECT {owner}, qseqid, depth, taxon FROM (
    SELECT *, bool_and(agreed) OVER (PARTITION BY {owner}, qseqid ORDER BY depth) AS on_path FROM (
      SELECT {owner}, qseqid, depth, min(lineage_taxid) AS taxon,
             min(lineage_taxid) = max(lineage_taxid) AND count(*) = any_value(n) AS agreed
      FROM (
        SELECT *, count(*) OVER (PARTITION BY {owner}, qseqid) AS n FROM (
          SELECT DISTINCT {owner}, qseqid, ncbi_taxon AS taxid FROM ({hits}) h JOIN id_mapping m ON m.uniref90 = h.sseqid
          WHERE ncbi_taxon IN (SELECT taxid FROM taxon_lineage)) d) t
      JOIN (SELECT taxid, lineage_taxid, row_number() OVER (PARTITION BY taxid ORDER BY i) AS depth FROM taxon_lineage) l
        USING (taxid)
      GROUP BY {owner}, qseqid, depth) s) p
  WHERE on_path"""


_CLUSTER_TERMS_SQL = f"SELECT DISTINCT uniref90 AS sseqid, unnest({GO_TERMS_SQL_EXPR}) AS go FROM id_mapping WHERE go IS NOT NULL"

SAMPLE_TAXON_FUNCTIONS_SQL = f"""
WITH k AS (SELECT *, 1 / count(*) OVER (PARTITION BY sample_id, qseqid) AS proportion FROM ({KEPT_HITS_SQL}) h),
t AS (SELECT sample_id, qseqid, arg_max(taxon, depth) AS taxon FROM ({_paths_sql(KEPT_HITS_SQL, "sample_id")}) p GROUP BY ALL),
f AS (
  SELECT sample_id, CAST(coalesce(taxon, 0) AS BIGINT) AS taxon, go, count(DISTINCT qseqid) AS n_reads, sum(proportion) AS sum_proportion
  FROM k JOIN ({_CLUSTER_TERMS_SQL}) c USING (sseqid) LEFT JOIN t USING (sample_id, qseqid) GROUP BY ALL
)
SELECT *, sum_proportion / sum(sum_proportion) OVER (PARTITION BY sample_id, go) AS fraction FROM f
"""


def isolate_lineage_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading taxon of each isolate at every lineage depth, by assembled proteins and by reads."""
    classes = stored(co.read_classes(isolate_weighted_hits(spark, tables_dir), ["type", "isolate"]), "isolate-read-classes")
    return co.lineage_consensus(classes, *_dimensions(spark, tables_dir))


ISOLATE_LINEAGE_CONSENSUS_SQL = f"""
WITH p AS ({_paths_sql(ISOLATE_WEIGHTED_HITS_SQL, "type, isolate")}),
s AS (SELECT type, isolate, depth, taxon, count(*) AS n FROM p GROUP BY ALL),
c AS (SELECT type, isolate, count(DISTINCT qseqid) AS classified FROM p GROUP BY ALL)
SELECT type, isolate, CAST(depth - 1 AS INTEGER) AS depth, (min((-n, taxon)))[2] AS taxon, max(n) AS n_reads, count(*) AS n_taxa,
       max(n) / any_value(classified) AS fraction
FROM s JOIN c USING (type, isolate) GROUP BY type, isolate, depth
"""


def isolate_protein_annotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every assembled protein with its best cluster, functions and taxon."""
    hits = read_table(spark, tables_dir, "assembled_hits")
    return co.annotate_proteins(fasta_records(spark, tables_dir), hits, *_dimensions(spark, tables_dir))


_PROTEIN_HITS_SQL = """
  SELECT * FROM (
    SELECT *, bitscore / nullif(max(bitscore) OVER (PARTITION BY isolate, qseqid), 0) * 100 AS perc FROM (
      SELECT split_part(file_name, '.', 1) AS isolate, substr(qseqid, strpos(qseqid, '|') + 1) AS qseqid, sseqid, bitscore
      FROM assembled_hits) a) b
  WHERE perc >= 90"""

ISOLATE_PROTEIN_ANNOTATION_SQL = f"""
WITH k AS ({_PROTEIN_HITS_SQL}),
b AS (
  SELECT isolate, qseqid, (min((-bitscore, sseqid)))[2] AS best_cluster, max(bitscore) AS best_bitscore, count(DISTINCT sseqid) AS n_clusters
  FROM k GROUP BY ALL
),
g AS (SELECT isolate, qseqid, list_sort(list(DISTINCT go)) AS go_terms FROM k JOIN ({_CLUSTER_TERMS_SQL}) c USING (sseqid) GROUP BY ALL),
t AS (SELECT isolate, qseqid, arg_max(taxon, depth) AS taxon FROM ({_paths_sql(_PROTEIN_HITS_SQL, "isolate")}) p GROUP BY ALL)
SELECT r.isolate, record_no, seq_id, length(CASE WHEN suffix(sequence, '*') THEN sequence[:-2] ELSE sequence END) AS n_residues,
       best_cluster, best_bitscore, coalesce(n_clusters, 0) AS n_clusters, coalesce(go_terms, []) AS go_terms,
       CAST(coalesce(taxon, 0) AS BIGINT) AS taxon
FROM ({FASTA_RECORDS_SQL}) r
LEFT JOIN b ON b.isolate = r.isolate AND b.qseqid = r.seq_id
LEFT JOIN g ON g.isolate = r.isolate AND g.qseqid = r.seq_id
LEFT JOIN t ON t.isolate = r.isolate AND t.qseqid = r.seq_id
"""
