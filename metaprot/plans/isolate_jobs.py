"""Isolate pipeline jobs: assembled and raw-read evidence, weighted, summed, annotated, compared.

Both kinds of evidence are one DataFrame with a ``type`` column and share the weighting
of the sample pipeline (keys ``type, isolate``, double precision). Every summary
branches from the isolate abundance table, which each job writes once and reads back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaprot.operators import distribution as dist
from metaprot.operators import matrix as mx
from metaprot.operators import stats as st
from metaprot.operators import totals as tot
from metaprot.operators.abundance import build_isolate_abundance, weighted_isolate_hits
from metaprot.operators.annotation import annotate_go, explode_go_terms, go_abundance_per_isolate
from metaprot.schemas import EVIDENCE_TYPES
from metaprot.session import run_folder
from metaprot.sources.isolate_hits import combine_isolate_hits
from metaprot.sources.sinks import export_result, stored
from metaprot.sources.tables import read_table

ISOLATE_MIN_PERCENT = 90


class IsolateInputs:
    """The stored isolate tables of one run folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def hits(self) -> DataFrame:
        return combine_isolate_hits(
            read_table(self.spark, self.tables_dir, "assembled_hits"),
            read_table(self.spark, self.tables_dir, "read_hits"),
        )

    def mapping(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "id_mapping")

    @cached_property
    def _stored_abundance(self) -> DataFrame:
        built = build_isolate_abundance(self.hits(), ISOLATE_MIN_PERCENT)
        return stored(built, "isolate-abundance", ["type", "isolate"], ["sseqid"])

    def abundance(self) -> DataFrame:
        """The isolate abundance, weighted and written at the first call."""
        return self._stored_abundance

    def go_abundance(self) -> DataFrame:
        return go_abundance_per_isolate(self.abundance(), self.mapping())

    def cluster_totals(self) -> DataFrame:
        return tot.cluster_totals(self.abundance())

    def go_totals(self) -> DataFrame:
        return tot.go_totals(self.abundance(), self.mapping())

    def uniref50_totals(self) -> DataFrame:
        return tot.uniref50_totals(self.cluster_totals(), self.mapping())

    def cluster_distribution(self) -> DataFrame:
        return dist.distribution(dist.type_columns_long(self.cluster_totals(), "sseqid"), "sseqid")

    def go_distribution(self) -> DataFrame:
        return dist.distribution(dist.type_columns_long(self.go_totals(), "go"), "go")

    def uniref50_distribution(self) -> DataFrame:
        return dist.distribution(dist.type_columns_long(self.uniref50_totals(), "uniref50"), "uniref50", "sseqid")

    def dominant(self) -> DataFrame:
        return dist.dominant_terms(self.go_distribution())

    def go_matrix(self) -> DataFrame:
        """The matrix and its dominant terms, both from one stored table of weights per isolate and term."""
        weights = stored(self.go_abundance(), "isolate-go-abundance")
        totals = dist.type_columns_long(tot.side_by_side(weights, "go"), "go")
        return mx.go_matrix(weights, dist.dominant_terms(dist.distribution(totals, "go")))


def isolate_hits_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled and raw-read hits as one typed table with type, isolate and read key."""
    return IsolateInputs(spark, tables_dir).hits()


ISOLATE_HITS_SQL = """
SELECT 'assembled' AS type, split_part(file_name, '.', 1) AS isolate,
       split_part(qseqid, '|', 1) AS isolate_label, qseqid, sseqid,
       CAST(evalue AS DOUBLE) AS evalue, CAST(bitscore AS DOUBLE) AS bitscore
FROM assembled_hits
UNION ALL
SELECT 'reads', split_part(file_name, '.', 1), NULL, qseqid || qstrand, sseqid,
       CAST(evalue AS DOUBLE), CAST(bitscore AS DOUBLE)
FROM read_hits
"""


def isolate_weighted_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolate hits within 90% of their read's best, with ``perc`` and ``proportion``."""
    hits = IsolateInputs(spark, tables_dir).hits().drop("isolate_label")
    return weighted_isolate_hits(hits, ISOLATE_MIN_PERCENT).select(
        "type", "isolate", "qseqid", "sseqid", "evalue", "bitscore", "perc", "proportion"
    )


ISOLATE_WEIGHTED_HITS_SQL = f"""
WITH s AS (
  SELECT type, isolate, qseqid, sseqid, evalue, bitscore,
         bitscore / NULLIF(max(bitscore) OVER (PARTITION BY type, isolate, qseqid), 0) * 100 AS perc
  FROM ({ISOLATE_HITS_SQL}) h
)
SELECT *, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY type, isolate, qseqid) AS proportion
FROM s WHERE perc >= 90
"""


def isolate_abundance_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type, isolate and cluster: summed read weight."""
    return IsolateInputs(spark, tables_dir).abundance()


ISOLATE_ABUNDANCE_SQL = f"""
SELECT type, isolate, sseqid, sum(proportion) AS sum_proportion
FROM ({ISOLATE_WEIGHTED_HITS_SQL}) w GROUP BY type, isolate, sseqid
"""

GO_TERMS_SQL_EXPR = "list_filter(list_transform(string_split(go, ';'), lambda x: trim(x)), lambda x: x <> '')"

GO_MAP_SQL = f"""
SELECT uniref90 AS sseqid, unnest({GO_TERMS_SQL_EXPR}) AS go FROM id_mapping WHERE go IS NOT NULL
"""


def isolate_go_abundance_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolate abundance with every listed term of every member accession (a bag)."""
    inputs = IsolateInputs(spark, tables_dir)
    annotated = annotate_go(inputs.abundance(), explode_go_terms(inputs.mapping())).select(
        "type", "isolate", "sseqid", "go", "sum_proportion"
    )
    return stored(annotated, "isolate-go-abundance", ["type", "isolate"], ["go"])


ISOLATE_GO_ABUNDANCE_BUILD_SQL = f"""
SELECT a.type, a.isolate, a.sseqid, g.go, a.sum_proportion
FROM ({ISOLATE_ABUNDANCE_SQL}) a JOIN ({GO_MAP_SQL}) g ON g.sseqid = a.sseqid
"""


def isolate_go_abundance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight per type, isolate and GO term."""
    return IsolateInputs(spark, tables_dir).go_abundance()


ISOLATE_GO_ABUNDANCE_SQL = f"""
SELECT type, isolate, go, sum(sum_proportion) AS sum_proportion
FROM ({ISOLATE_GO_ABUNDANCE_BUILD_SQL}) b GROUP BY type, isolate, go
"""


def type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total weight per evidence type at cluster, GO and UniRef50 level."""
    inputs = IsolateInputs(spark, tables_dir)
    return tot.type_totals(inputs.abundance(), inputs.mapping())


def cluster_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight per cluster over isolates, assembled beside reads."""
    return IsolateInputs(spark, tables_dir).cluster_totals()


CLUSTER_TOTALS_SQL = f"""
SELECT sseqid,
       sum(CASE WHEN type = 'assembled' THEN sum_proportion END) AS sum_proportion_assembled,
       sum(CASE WHEN type = 'reads' THEN sum_proportion END) AS sum_proportion_reads
FROM ({ISOLATE_ABUNDANCE_SQL}) a GROUP BY sseqid
"""


def go_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight per GO term, once per accession and listed occurrence."""
    return IsolateInputs(spark, tables_dir).go_totals()


GO_TOTALS_SQL = f"""
SELECT go,
       sum(CASE WHEN type = 'assembled' THEN sum_proportion END) AS sum_proportion_assembled,
       sum(CASE WHEN type = 'reads' THEN sum_proportion END) AS sum_proportion_reads
FROM ({ISOLATE_GO_ABUNDANCE_BUILD_SQL}) b GROUP BY go
"""


def go_totals_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight per GO term, each cluster once per term."""
    inputs = IsolateInputs(spark, tables_dir)
    return tot.go_totals_distinct(inputs.abundance(), inputs.mapping())


GO_TOTALS_DISTINCT_SQL = f"""
SELECT g.go,
       sum(CASE WHEN a.type = 'assembled' THEN a.sum_proportion END) AS sum_proportion_assembled,
       sum(CASE WHEN a.type = 'reads' THEN a.sum_proportion END) AS sum_proportion_reads
FROM ({ISOLATE_ABUNDANCE_SQL}) a JOIN (SELECT DISTINCT sseqid, go FROM ({GO_MAP_SQL}) m) g ON g.sseqid = a.sseqid
GROUP BY g.go
"""


def uniref50_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster totals rolled up to UniRef50, once per accession."""
    return IsolateInputs(spark, tables_dir).uniref50_totals()


UNIREF50_TOTALS_SQL = f"""
SELECT m.uniref50, sum(c.sum_proportion_assembled) AS sum_proportion_assembled,
       sum(c.sum_proportion_reads) AS sum_proportion_reads
FROM ({CLUSTER_TOTALS_SQL}) c JOIN id_mapping m ON m.uniref90 = c.sseqid
GROUP BY m.uniref50
"""


def uniref50_totals_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster totals rolled up to UniRef50, each cluster once per group."""
    inputs = IsolateInputs(spark, tables_dir)
    return tot.uniref50_totals_distinct(inputs.cluster_totals(), inputs.mapping())


UNIREF50_TOTALS_DISTINCT_SQL = f"""
SELECT m.uniref50, sum(c.sum_proportion_assembled) AS sum_proportion_assembled,
       sum(c.sum_proportion_reads) AS sum_proportion_reads
FROM ({CLUSTER_TOTALS_SQL}) c
JOIN (SELECT DISTINCT uniref90, uniref50 FROM id_mapping) m ON m.uniref90 = c.sseqid
GROUP BY m.uniref50
"""

TYPE_TOTALS_SQL = f"""
SELECT type, 'cluster' AS level, sum(sum_proportion) AS total FROM ({ISOLATE_ABUNDANCE_SQL}) a GROUP BY type
UNION ALL
SELECT type, 'go', sum(sum_proportion) FROM ({ISOLATE_GO_ABUNDANCE_BUILD_SQL}) b GROUP BY type
UNION ALL
SELECT 'assembled', 'uniref50', sum(sum_proportion_assembled) FROM ({UNIREF50_TOTALS_SQL}) u
HAVING sum(sum_proportion_assembled) IS NOT NULL
UNION ALL
SELECT 'reads', 'uniref50', sum(sum_proportion_reads) FROM ({UNIREF50_TOTALS_SQL}) u
HAVING sum(sum_proportion_reads) IS NOT NULL
"""


def _distribution_sql(totals_sql: str, key: str, out_key: str) -> str:
    return f"""
WITH long AS (
  SELECT 'assembled' AS type, {key} AS k, sum_proportion_assembled AS w FROM ({totals_sql}) t
  WHERE sum_proportion_assembled IS NOT NULL
  UNION ALL
  SELECT 'reads', {key}, sum_proportion_reads FROM ({totals_sql}) t WHERE sum_proportion_reads IS NOT NULL
)
SELECT type, k AS {out_key}, w AS sum_proportion,
       CAST(row_number() OVER o - 1 AS BIGINT) AS rank,
       sum(w) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sum,
       sum(w) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(w) OVER (PARTITION BY type) AS cumulative_sum_perc
FROM long
WINDOW o AS (PARTITION BY type ORDER BY round(w, {dist.ORDER_DIGITS}) DESC, k ASC)
"""


def cluster_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type, clusters by weight with the running share of the total."""
    return IsolateInputs(spark, tables_dir).cluster_distribution()


CLUSTER_DISTRIBUTION_SQL = _distribution_sql(CLUSTER_TOTALS_SQL, "sseqid", "sseqid")


def go_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type, GO terms by weight with the running share of the total."""
    return IsolateInputs(spark, tables_dir).go_distribution()


GO_DISTRIBUTION_SQL = _distribution_sql(GO_TOTALS_SQL, "go", "go")


def uniref50_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type, UniRef50 groups by rolled-up weight with the running share."""
    return IsolateInputs(spark, tables_dir).uniref50_distribution()


UNIREF50_DISTRIBUTION_SQL = _distribution_sql(UNIREF50_TOTALS_SQL, "uniref50", "sseqid")


def dominant_go_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type, the GO terms making up the first 95% of weight."""
    return IsolateInputs(spark, tables_dir).dominant()


DOMINANT_GO_TERMS_SQL = f"""
SELECT type, go, rank, cumulative_sum_perc FROM ({GO_DISTRIBUTION_SQL}) d WHERE cumulative_sum_perc < 0.95
"""


def coverage_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distribution and type, the rank reaching 95% and 99% of the weight."""
    inputs = IsolateInputs(spark, tables_dir)
    return dist.coverage_ranks(
        {
            "cluster": inputs.cluster_distribution(),
            "go": inputs.go_distribution(),
            "uniref50": inputs.uniref50_distribution(),
        }
    )


def _coverage_sql(name: str, dist_sql: str) -> str:
    return f"""
SELECT '{name}' AS distribution, d.type, l.level,
       CAST(min(CASE WHEN d.cumulative_sum_perc >= l.level THEN d.rank END) AS BIGINT) AS rank,
       CAST(count(*) AS BIGINT) AS n_keys
FROM ({dist_sql}) d CROSS JOIN (SELECT 0.95::DOUBLE AS level UNION ALL SELECT 0.99::DOUBLE) l
GROUP BY d.type, l.level
"""


COVERAGE_RANKS_SQL = " UNION ALL ".join(
    [
        _coverage_sql("cluster", CLUSTER_DISTRIBUTION_SQL),
        _coverage_sql("go", GO_DISTRIBUTION_SQL),
        _coverage_sql("uniref50", UNIREF50_DISTRIBUTION_SQL),
    ]
)


def export_matrices(cells: DataFrame, folder: str, fmt: str = "tsv") -> list[tuple[str, str]]:
    """Write each type's matrix wide, one row per isolate and one column per term; returns names and paths."""
    written = []
    for evidence in EVIDENCE_TYPES:
        name = f"go_matrix_{evidence}"
        wide = mx.pivot_wide(cells.where(F.col("type") == evidence).select("isolate", "go", "value"))
        export_result(wide, f"{folder}/{name}", fmt)
        written.append((name, f"{folder}/{name}"))
    return written


def go_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolate x dominant-term weight per type, absent cells NULL: exported wide, returned long."""
    cells = stored(IsolateInputs(spark, tables_dir).go_matrix(), "go-matrix")
    export_matrices(cells, run_folder(spark, "wide-go-matrix"), "parquet")
    return cells


GO_MATRIX_SQL = f"""
WITH d AS ({DOMINANT_GO_TERMS_SQL}),
ga AS ({ISOLATE_GO_ABUNDANCE_SQL}),
iso AS (SELECT DISTINCT ga.type, ga.isolate FROM ga JOIN d ON d.type = ga.type AND d.go = ga.go)
SELECT iso.type, iso.isolate, d.go, ga.sum_proportion AS value
FROM iso JOIN d ON d.type = iso.type
LEFT JOIN ga ON ga.type = iso.type AND ga.isolate = iso.isolate AND ga.go = d.go
"""


def masked_go_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrices with cells at or below the type's threshold blanked to NULL."""
    return mx.mask_cells(IsolateInputs(spark, tables_dir).go_matrix())


MASKED_GO_MATRIX_SQL = f"""
SELECT type, isolate, go,
       CASE WHEN value > (CASE type WHEN 'assembled' THEN 1.0 WHEN 'reads' THEN 500.0 END) THEN value END AS value
FROM ({GO_MATRIX_SQL}) m
"""


def aligned_reads_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The masked reads matrix on the assembled matrix's isolates and terms."""
    matrix = IsolateInputs(spark, tables_dir).go_matrix()
    template = matrix.where(F.col("type") == "assembled")
    source = mx.mask_cells(matrix.where(F.col("type") == "reads"))
    return mx.align_to_template(source, template)


ALIGNED_READS_MATRIX_SQL = f"""
WITH m AS ({MASKED_GO_MATRIX_SQL})
SELECT t.isolate, t.go, CASE WHEN r.isolate IS NOT NULL THEN r.value ELSE 0.0 END AS value
FROM (SELECT isolate, go FROM m WHERE type = 'assembled') t
LEFT JOIN (SELECT isolate, go, value FROM m WHERE type = 'reads') r
  ON r.isolate = t.isolate AND r.go = t.go
"""


def missing_go_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant assembled GO terms absent from the dominant reads terms."""
    dominant = IsolateInputs(spark, tables_dir).dominant()
    return mx.missing_terms(
        dominant.where(F.col("type") == "assembled"), dominant.where(F.col("type") == "reads")
    )


MISSING_GO_TERMS_SQL = f"""
WITH d AS ({DOMINANT_GO_TERMS_SQL})
SELECT go FROM d WHERE type = 'assembled'
EXCEPT
SELECT go FROM d WHERE type = 'reads'
"""


def paired_cluster_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled beside reads per isolate and cluster seen in both."""
    return mx.paired_values(IsolateInputs(spark, tables_dir).abundance(), "sseqid")


def paired_cluster_values_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled beside reads per isolate and cluster, -1 for a missing side."""
    return mx.paired_values(IsolateInputs(spark, tables_dir).abundance(), "sseqid", fill=-1.0)


def paired_go_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled beside reads per isolate and GO term seen in both."""
    return mx.paired_values(IsolateInputs(spark, tables_dir).go_abundance(), "go")


def paired_go_values_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled beside reads per isolate and GO term, -1 for a missing side."""
    return mx.paired_values(IsolateInputs(spark, tables_dir).go_abundance(), "go", fill=-1.0)


def _paired_sql(source_sql: str, key: str, filled: bool) -> str:
    a = "coalesce(a.sum_proportion, -1.0)" if filled else "a.sum_proportion"
    r = "coalesce(r.sum_proportion, -1.0)" if filled else "r.sum_proportion"
    join = "FULL OUTER JOIN" if filled else "JOIN"
    return f"""
WITH s AS ({source_sql})
SELECT coalesce(a.isolate, r.isolate) AS isolate, coalesce(a.{key}, r.{key}) AS {key},
       {a} AS assembled, {r} AS reads
FROM (SELECT * FROM s WHERE type = 'assembled') a
{join} (SELECT * FROM s WHERE type = 'reads') r ON a.isolate = r.isolate AND a.{key} = r.{key}
"""


PAIRED_CLUSTER_VALUES_SQL = _paired_sql(ISOLATE_ABUNDANCE_SQL, "sseqid", False)
PAIRED_CLUSTER_VALUES_FILLED_SQL = _paired_sql(ISOLATE_ABUNDANCE_SQL, "sseqid", True)
PAIRED_GO_VALUES_SQL = _paired_sql(ISOLATE_GO_ABUNDANCE_SQL, "go", False)
PAIRED_GO_VALUES_FILLED_SQL = _paired_sql(ISOLATE_GO_ABUNDANCE_SQL, "go", True)


def uniref50_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type, isolate and UniRef50: summed weight, long form, no mass cut."""
    inputs = IsolateInputs(spark, tables_dir)
    return mx.uniref50_matrix(inputs.abundance(), inputs.mapping())


UNIREF50_MATRIX_SQL = f"""
SELECT a.type, a.isolate, m.uniref50, sum(a.sum_proportion) AS value
FROM ({ISOLATE_ABUNDANCE_SQL}) a JOIN id_mapping m ON m.uniref90 = a.sseqid
GROUP BY a.type, a.isolate, m.uniref50
"""


def sampled_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About 30% of each type's cluster weights, chosen by key hash."""
    abundance = IsolateInputs(spark, tables_dir).abundance()
    return st.sample_values(abundance, ["type", "isolate", "sseqid"], 0.3)


def log_weight_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of cluster weights per log10 bin (200 bins) per type."""
    return st.log_histogram(IsolateInputs(spark, tables_dir).abundance())


LOG_WEIGHT_HISTOGRAM_SQL = f"""
WITH x AS (SELECT type, log10(sum_proportion) AS x FROM ({ISOLATE_ABUNDANCE_SQL}) a WHERE sum_proportion > 0),
s AS (SELECT type, min(x) AS lo, max(x) AS hi, count(*) AS n_values, (max(x) - min(x)) / 200.0 AS w
      FROM x GROUP BY type),
b AS (SELECT x.type, CAST(CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((x.x - s.lo) / s.w), 199) END AS INTEGER) AS bin
      FROM x JOIN s ON s.type = x.type),
c AS (SELECT type, bin, count(*) AS n FROM b GROUP BY type, bin),
g AS (SELECT s.*, CAST(unnest(range(0, 200)) AS INTEGER) AS bin FROM s)
SELECT g.type, g.bin, g.lo + g.bin * g.w AS bin_low, g.lo + (g.bin + 1) * g.w AS bin_high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n, 100.0 * coalesce(c.n, 0) / g.n_values AS percent
FROM g LEFT JOIN c ON c.type = g.type AND c.bin = g.bin
"""


def log_weight_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of log10 cluster weights on 200 points per type."""
    return st.log_density(IsolateInputs(spark, tables_dir).abundance())


LOG_WEIGHT_DENSITY_SQL = f"""
WITH x AS (SELECT type, log10(sum_proportion) AS x FROM ({ISOLATE_ABUNDANCE_SQL}) a WHERE sum_proportion > 0),
s AS (SELECT type, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM x GROUP BY type
      HAVING count(DISTINCT x) >= 2),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s),
g AS (SELECT h.*, unnest(range(0, 200)) AS g FROM h),
p AS (SELECT type, n, h, g, (lo - 3 * h) + g * (((hi + 3 * h) - (lo - 3 * h)) / 199.0) AS gx FROM g)
SELECT p.type, CAST(p.g AS INTEGER) AS g, p.gx AS x,
       sum(exp(-((p.gx - x.x) / p.h) * ((p.gx - x.x) / p.h) / 2.0)) / (p.n * p.h * sqrt(2 * pi())) AS density
FROM p JOIN x ON x.type = p.type
GROUP BY p.type, p.g, p.gx, p.n, p.h
"""


def go_cell_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the GO matrices' cell values spread on a log scale, to choose heatmap thresholds."""
    matrix = stored(IsolateInputs(spark, tables_dir).go_matrix(), "go-matrix")
    return st.log_cell_distribution(matrix, "value")


GO_CELL_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT type, log10(value) AS x FROM ({GO_MATRIX_SQL}) c WHERE value > 0),
s AS (
  SELECT type, min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 200 AS w,
         stddev_samp(x) * pow(count(*), -0.2) AS h
  FROM v GROUP BY type
),
b AS (SELECT s.*, CAST(unnest(range(200)) AS INTEGER) AS bin FROM s),
c AS (
  SELECT v.type, CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / w), 199) END AS bin, count(*) AS n_cells
  FROM v JOIN s USING (type) GROUP BY ALL
),
d AS (
  SELECT b.type, b.bin, sum(exp(-pow((lo + (b.bin + 0.5::DOUBLE) * w - x) / h, 2) / 2)) / any_value(n * h * sqrt(2 * pi())) AS density
  FROM b JOIN v USING (type) WHERE hi > lo GROUP BY ALL
)
SELECT b.type, b.bin, pow(10, lo + b.bin * w) AS value_low, pow(10, lo + (b.bin + 1) * w) AS value_high,
       CAST(coalesce(n_cells, 0) AS BIGINT) AS n_cells, 100.0::DOUBLE * coalesce(n_cells, 0) / n AS percent, density
FROM b LEFT JOIN c ON c.type = b.type AND c.bin = b.bin LEFT JOIN d ON d.type = b.type AND d.bin = b.bin
"""
