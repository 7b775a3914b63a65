"""Sample pipeline jobs: raw hit lines to per-sample protein-cluster abundance.

Each job is a function of ``(spark, tables_dir)`` over the stored input tables and
returns a DataFrame. The plan for abundance is: scan -> skip excluded samples (broadcast
anti-join) -> drop unmapped -> one shuffle on (sample_id, qseqid) for scoring, filtering
and weighting -> partial aggregate -> one shuffle on (sample_id, sseqid).

The ``*_SQL`` constants state the same results in plain SQL over views named after the
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaprot.functions.columns import is_mapped, sample_id_from_path
from metaprot.operators.abundance import (
    SAMPLE_KEYS,
    build_sample_abundance,
    build_sample_abundance_pair_fanout,
    sample_abundance,
    usable_sample_hits,
    weighted_sample_hits,
)
from metaprot.operators.ranking import dense_keys
from metaprot.operators.weighting import (
    best_score_per_read,
    filter_mapped,
    relative_scores,
    skip_excluded,
    top_percent_filter,
    weight_hits,
)
from metaprot.plans.incremental import load_by_month, pending_sample_files, run_incremental
from metaprot.schemas import HIT_COLUMNS
from metaprot.session import lasting_folder, run_folder
from metaprot.sources.abundance_store import AbundanceStore
from metaprot.sources.hit_files import ingest_hit_lines
from metaprot.sources.sinks import save_table, stored
from metaprot.sources.tables import read_table, tables_version

DEFAULT_MIN_PERCENT = 90
SERVING_TABLE = "Protein_abundance"


def _hits(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "sample_hits"), read_table(spark, tables_dir, "sample_files")


def sample_abundance_table(
    spark: SparkSession, tables_dir: str, min_percent: float = DEFAULT_MIN_PERCENT
) -> DataFrame:
    """Per (sample_id, sseqid): kept hits and summed read weight."""
    hits, files = _hits(spark, tables_dir)
    return build_sample_abundance(hits, files, min_percent)


def sample_abundance_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abundance of every non-excluded sample, stored by sample and sorted by cluster."""
    return stored(sample_abundance_table(spark, tables_dir), "sample-abundance", ["sample_id"], ["sseqid"])


SAMPLE_USABLE_HITS_SQL = """
SELECT h.* FROM sample_hits h
WHERE h.sample_id NOT IN (SELECT sample_id FROM sample_files WHERE excluded)
  AND (h.length IS NULL OR h.length <> -1)
"""

SAMPLE_SCORED_HITS_SQL = f"""
SELECT u.*,
       CAST(CAST(bitscore AS DOUBLE)
            / NULLIF(max(bitscore) OVER (PARTITION BY sample_id, qseqid), 0) AS REAL)
       * CAST(100 AS REAL) AS perc
FROM ({SAMPLE_USABLE_HITS_SQL}) u
"""

SAMPLE_WEIGHTED_HITS_SQL = f"""
SELECT k.*, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY sample_id, qseqid) AS proportion
FROM ({SAMPLE_SCORED_HITS_SQL}) k
WHERE perc >= 90
"""

SAMPLE_ABUNDANCE_SQL = f"""
SELECT sample_id, sseqid, CAST(count(*) AS BIGINT) AS count_proteins,
       sum(proportion) AS sum_proportion
FROM ({SAMPLE_WEIGHTED_HITS_SQL}) w
GROUP BY sample_id, sseqid
"""


def sample_hits_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hit rows from raw hit-file lines of non-excluded samples, stored by sample.

    Invalid lines are stored beside them, with what is wrong with each.
    """
    return ingest_tables(spark, tables_dir)[0]


def ingest_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored hit rows and the stored invalid lines of a delivery."""
    lines = read_table(spark, tables_dir, "hit_lines")
    staged, invalid = ingest_hit_lines(lines, read_table(spark, tables_dir, "sample_files"))
    return stored(staged, "staged-hits", ["sample_id"], ["file_path", "line_no"]), stored(invalid, "quarantined-lines")


def hit_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw hit-file lines that fail the hit schema, with the reason, stored as their own table."""
    lines = read_table(spark, tables_dir, "hit_lines")
    files = read_table(spark, tables_dir, "sample_files")
    _, quarantine = ingest_hit_lines(lines, files)
    return stored(quarantine, "quarantined-lines")


_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT = r"^[+-]?[0-9]+$"


def _sql_field_ok(i: int, kind: str) -> str:
    f = f"f[{i + 1}]"
    if kind == "str":
        return f"({f} <> '')"
    if kind in ("short", "int"):
        t = "SMALLINT" if kind == "short" else "INTEGER"
        return f"(regexp_full_match({f}, '{_INT}') AND TRY_CAST({f} AS {t}) IS NOT NULL)"
    t = "REAL" if kind == "float" else "DOUBLE"
    return (
        f"(regexp_full_match({f}, '{_DEC}') AND TRY_CAST({f} AS {t}) IS NOT NULL"
        f" AND isfinite(TRY_CAST({f} AS {t})))"
    )


_KINDS = ["str", "str", "float", "short", "short", "short", "short", "short", "int", "int", "double", "float"]
_TYPES = ["VARCHAR", "VARCHAR", "REAL", "SMALLINT", "SMALLINT", "SMALLINT", "SMALLINT", "SMALLINT",
          "INTEGER", "INTEGER", "DOUBLE", "REAL"]

HIT_LINES_CLASSIFIED_SQL = f"""
WITH c AS (
  SELECT file_path, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS clean
  FROM hit_lines
  WHERE regexp_extract(regexp_extract(file_path, '[^/]*$'), '^[^.]*')
        NOT IN (SELECT sample_id FROM sample_files WHERE excluded)
), s AS (SELECT *, string_split(clean, chr(9)) AS f FROM c)
SELECT *,
       clean <> '' AND f[1] <> 'qseqid' AND len(f) = 12
       AND {' AND '.join(_sql_field_ok(i, k) for i, k in enumerate(_KINDS))} AS valid
FROM s
"""

SAMPLE_HITS_INGEST_SQL = f"""
SELECT file_path, line_no,
       regexp_extract(regexp_extract(file_path, '[^/]*$'), '^[^.]*') AS sample_id,
       {', '.join(f"CAST(f[{i + 1}] AS {t}) AS {n}" for i, (t, n) in enumerate(zip(_TYPES, HIT_COLUMNS)))},
       NOT (CAST(f[4] AS SMALLINT) IS NOT DISTINCT FROM -1) AS mapped
FROM ({HIT_LINES_CLASSIFIED_SQL}) x
WHERE valid
"""


def _sql_fault(i: int, kind: str) -> str:
    name = HIT_COLUMNS[i]
    f = f"f[{i + 1}]"
    if kind == "str":
        return f"CASE WHEN {f} = '' THEN 'empty {name}' END"
    pattern = _INT if kind in ("short", "int") else _DEC
    t = {"short": "SMALLINT", "int": "INTEGER", "float": "REAL", "double": "DOUBLE"}[kind]
    finite = f" AND isfinite(TRY_CAST({f} AS {t}))" if kind in ("float", "double") else ""
    return (
        f"CASE WHEN {f} = '' THEN 'empty {name}'"
        f" WHEN lower({f}) IN ('nan', 'na') THEN '{name} is ' || {f}"
        f" WHEN NOT regexp_full_match({f}, '{pattern}') THEN 'bad {name}: ' || {f}"
        f" WHEN NOT (TRY_CAST({f} AS {t}) IS NOT NULL{finite}) THEN '{name} out of range: ' || {f} END"
    )


HIT_LINE_QUARANTINE_SQL = f"""
SELECT file_path, line_no, line,
       CASE WHEN clean = '' THEN 'empty line'
            WHEN f[1] = 'qseqid' THEN 'header line'
            WHEN len(f) <> 12 THEN 'expected 12 fields, found ' || CAST(len(f) AS VARCHAR)
            ELSE coalesce({', '.join(_sql_fault(i, k) for i, k in enumerate(_KINDS))}, 'bad field') END AS reason
FROM ({HIT_LINES_CLASSIFIED_SQL}) x
WHERE NOT valid
"""

HIT_LINE_QUARANTINE_KEYS_SQL = f"""
SELECT file_path, line_no, line FROM ({HIT_LINES_CLASSIFIED_SQL}) x WHERE NOT valid
"""


def mapping_rate_per_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: hit rows, reads, reads with an aligned hit, reads with an unaligned row."""
    hits, files = _hits(spark, tables_dir)
    rows = skip_excluded(hits, files).select(
        "sample_id", "qseqid", (~F.col("length").eqNullSafe(-1)).alias("mapped")
    )
    per_read = rows.groupBy("sample_id", "qseqid").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("mapped").cast("int")).alias("any_mapped"),
        F.max((~F.col("mapped")).cast("int")).alias("any_unmapped"),
    )
    per_sample = per_read.groupBy("sample_id").agg(
        F.sum("n").alias("n_hit_rows"),
        F.count(F.lit(1)).alias("n_reads"),
        F.sum("any_mapped").cast("bigint").alias("n_mapped_reads"),
        F.sum("any_unmapped").cast("bigint").alias("n_unmapped_reads"),
    )
    return per_sample.withColumn(
        "mapped_fraction", F.col("n_mapped_reads") / F.col("n_reads")
    )


MAPPING_RATE_PER_SAMPLE_SQL = """
SELECT sample_id,
       CAST(count(*) AS BIGINT) AS n_hit_rows,
       CAST(count(DISTINCT qseqid) AS BIGINT) AS n_reads,
       CAST(count(DISTINCT CASE WHEN length IS NULL OR length <> -1 THEN qseqid END) AS BIGINT) AS n_mapped_reads,
       CAST(count(DISTINCT CASE WHEN length = -1 THEN qseqid END) AS BIGINT) AS n_unmapped_reads,
       count(DISTINCT CASE WHEN length IS NULL OR length <> -1 THEN qseqid END)
         / count(DISTINCT qseqid) AS mapped_fraction
FROM sample_hits
WHERE sample_id NOT IN (SELECT sample_id FROM sample_files WHERE excluded)
GROUP BY sample_id
"""


def best_hit_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per read with an aligned hit: best bitscore and number of aligned hits."""
    hits, files = _hits(spark, tables_dir)
    return best_score_per_read(usable_sample_hits(hits, files), SAMPLE_KEYS)


BEST_HIT_SCORES_SQL = f"""
SELECT sample_id, qseqid, max(bitscore) AS top_score, CAST(count(*) AS BIGINT) AS n_hits
FROM ({SAMPLE_USABLE_HITS_SQL}) u GROUP BY sample_id, qseqid
"""


def hit_relative_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every aligned hit with ``perc``, its score as a 32-bit percentage of the read's best."""
    hits, files = _hits(spark, tables_dir)
    usable = usable_sample_hits(hits, files).select("sample_id", "qseqid", "sseqid", "bitscore")
    return relative_scores(usable, SAMPLE_KEYS, True)


HIT_RELATIVE_SCORES_SQL = f"""
SELECT sample_id, qseqid, sseqid, bitscore, perc FROM ({SAMPLE_SCORED_HITS_SQL}) s
"""


def kept_hits_at(spark: SparkSession, tables_dir: str, min_percent: float = DEFAULT_MIN_PERCENT) -> DataFrame:
    """Aligned hits reaching ``min_percent`` of their read's best score."""
    hits, files = _hits(spark, tables_dir)
    usable = usable_sample_hits(hits, files).select(
        "sample_id", "qseqid", "sseqid", "evalue", "bitscore"
    )
    return top_percent_filter(relative_scores(usable, SAMPLE_KEYS, True), min_percent)


def kept_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned hits within 90% of their read's best score."""
    return kept_hits_at(spark, tables_dir, DEFAULT_MIN_PERCENT)


KEPT_HITS_SQL = f"""
SELECT sample_id, qseqid, sseqid, evalue, bitscore, perc FROM ({SAMPLE_SCORED_HITS_SQL}) s
WHERE perc >= 90
"""


def weighted_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted hits, stored by sample and sorted by cluster."""
    return stored(weighted_hits_table(spark, tables_dir), "weighted-hits", ["sample_id"], ["sseqid"])


def weighted_hits_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept hits with all hit columns, ``perc`` and the equal weight share ``proportion``."""
    hits, files = _hits(spark, tables_dir)
    return weighted_sample_hits(hits, files, DEFAULT_MIN_PERCENT).select(
        "sample_id", *HIT_COLUMNS, "perc", "proportion"
    )


WEIGHTED_HITS_SQL = f"""
SELECT sample_id, {', '.join(HIT_COLUMNS)}, perc, proportion FROM ({SAMPLE_WEIGHTED_HITS_SQL}) w
"""


def sample_abundance_pair_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Abundance where a read's repeated hits on one cluster multiply, as a join back would."""
    hits, files = _hits(spark, tables_dir)
    return build_sample_abundance_pair_fanout(hits, files, DEFAULT_MIN_PERCENT)


SAMPLE_ABUNDANCE_PAIR_FANOUT_SQL = f"""
WITH s AS ({SAMPLE_SCORED_HITS_SQL}),
joined AS (
  SELECT a.sample_id, a.qseqid, a.sseqid
  FROM s a JOIN s b
    ON a.sample_id = b.sample_id AND a.qseqid = b.qseqid AND a.sseqid = b.sseqid
  WHERE b.perc >= 90
),
w AS (
  SELECT *, CAST(1 AS DOUBLE) / count(*) OVER (PARTITION BY sample_id, qseqid) AS proportion FROM joined
)
SELECT sample_id, sseqid, CAST(count(*) AS BIGINT) AS count_proteins, sum(proportion) AS sum_proportion
FROM w GROUP BY sample_id, sseqid
"""


def read_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based key per distinct read name within each sample, in binary order."""
    hits, files = _hits(spark, tables_dir)
    reads = skip_excluded(hits, files).select("sample_id", "qseqid")
    return dense_keys(reads, ["sample_id"], "qseqid", "qseqid_key")


READ_KEYS_SQL = """
SELECT sample_id, qseqid,
       CAST(dense_rank() OVER (PARTITION BY sample_id ORDER BY qseqid) - 1 AS BIGINT) AS qseqid_key
FROM (SELECT DISTINCT sample_id, qseqid FROM sample_hits
      WHERE sample_id NOT IN (SELECT sample_id FROM sample_files WHERE excluded)) d
"""


def abundance_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the renamed, narrowed abundance of all samples as the shared ``Protein_abundance``."""
    path = run_folder(spark, "protein-abundance")
    save_table(serving_table(sample_abundance_table(spark, tables_dir)), SERVING_TABLE, path)
    return spark.read.parquet(path)


def serving_table(abundance: DataFrame) -> DataFrame:
    """Rename and narrow abundance to the columns and types the searches read."""
    return abundance.select(
        F.col("sample_id").cast("string").alias("Sample_id"),
        "sseqid",
        F.col("count_proteins").cast("int").alias("sseqid_count"),
        F.col("sum_proportion").cast("float").alias("sseqid_proportion_sum"),
    )


def searchable(table: DataFrame) -> DataFrame:
    """A stored serving table under the column names and types that the searches take."""
    return table.select(
        F.col("Sample_id").alias("sample_id"),
        "sseqid",
        F.col("sseqid_count").cast("long").alias("count_proteins"),
        F.col("sseqid_proportion_sum").cast("double").alias("sum_proportion"),
    )


ABUNDANCE_TABLE_LOAD_SQL = f"""
SELECT sample_id AS Sample_id, sseqid, CAST(count_proteins AS INTEGER) AS sseqid_count,
       CAST(sum_proportion AS REAL) AS sseqid_proportion_sum
FROM ({SAMPLE_ABUNDANCE_SQL}) a
"""


def pending_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered sample files that are not excluded and not yet processed."""
    return pending_sample_files(read_table(spark, tables_dir, "sample_files"))


PENDING_SAMPLES_SQL = """
SELECT sample_id, file_path, delivered_at FROM sample_files
WHERE NOT excluded AND processed_at IS NULL
"""


def sample_abundance_incremental(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Add the pending samples to ``store``, unless it holds them already, and return their rows.

    By default, the store belongs to these tables and lasts: a second run finds its samples done.
    """
    hits, files = _hits(spark, tables_dir)
    store = store or lasting_folder(spark, "sample-abundance", tables_version(spark, tables_dir, "sample_hits", "sample_files"))
    return run_incremental(spark, hits, files, store, DEFAULT_MIN_PERCENT)


SAMPLE_ABUNDANCE_INCREMENTAL_SQL = f"""
SELECT a.* FROM ({SAMPLE_ABUNDANCE_SQL}) a
WHERE a.sample_id IN (SELECT sample_id FROM sample_files WHERE NOT excluded AND processed_at IS NULL)
"""


def abundance_store_growth(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load all delivered samples into ``store`` month by month; what each month added to it.

    By default, the store belongs to these tables and lasts.
    """
    hits, files = _hits(spark, tables_dir)
    store = store or lasting_folder(spark, "monthly-abundance", tables_version(spark, tables_dir, "sample_hits", "sample_files"))
    return load_by_month(spark, hits, files, store, DEFAULT_MIN_PERCENT)


ABUNDANCE_STORE_GROWTH_SQL = f"""
WITH a AS (
  SELECT a.*, CAST(date_trunc('month', f.delivered_at) AS DATE) AS month
  FROM ({SAMPLE_ABUNDANCE_SQL}) a JOIN sample_files f USING (sample_id)
), c AS (SELECT *, month = min(month) OVER (PARTITION BY sseqid) AS is_new FROM a),
m AS (
  SELECT month, count(DISTINCT sample_id) AS samples_added, count(DISTINCT sseqid) FILTER (WHERE is_new) AS clusters_added,
         coalesce(sum(sum_proportion) FILTER (WHERE is_new), 0) / sum(sum_proportion) AS new_weight_fraction,
         sum(sum_proportion) AS weight
  FROM c GROUP BY month
)
SELECT month, samples_added, clusters_added, new_weight_fraction,
       CAST(sum(samples_added) OVER (ORDER BY month) AS BIGINT) AS n_samples,
       CAST(sum(clusters_added) OVER (ORDER BY month) AS BIGINT) AS n_clusters,
       sum(weight) OVER (ORDER BY month) AS sum_proportion
FROM m
"""


def staged_sample_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit of the non-excluded samples with its read's key and ``mapped``, stored by sample."""
    hits, files = _hits(spark, tables_dir)
    first, *others = HIT_COLUMNS
    keyed = skip_excluded(hits, files).join(read_keys(spark, tables_dir), ["sample_id", "qseqid"]).select(
        "sample_id", first, "qseqid_key", *others, is_mapped("length").alias("mapped")
    )
    return stored(keyed, "staged-sample-hits", ["sample_id"], ["qseqid_key"])


STAGED_SAMPLE_HITS_SQL = f"""
SELECT h.sample_id, h.qseqid, k.qseqid_key, {', '.join(f'h.{c}' for c in HIT_COLUMNS[1:])},
       h.length IS DISTINCT FROM -1 AS mapped
FROM sample_hits h JOIN ({READ_KEYS_SQL}) k ON k.sample_id = h.sample_id AND k.qseqid = h.qseqid
"""


def incoming_delivery_run(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Take raw hit lines to stored abundance and report, per sample, what came in and was kept.

    Abundance goes to the ``AbundanceStore`` at ``store`` (default: a fresh one), where it replaces
    what the delivered samples had, even if nothing of them is kept.
    """
    staged, invalid = ingest_tables(spark, tables_dir)
    hits = filter_mapped(staged).select("sample_id", "qseqid", "sseqid", "bitscore")
    kept = stored(weight_hits(hits, SAMPLE_KEYS, DEFAULT_MIN_PERCENT, True), "weighted-hits", ["sample_id"], ["sseqid"])
    delivered = staged.select("sample_id").union(invalid.select(sample_id_from_path("file_path"))).distinct()
    AbundanceStore(spark, store or run_folder(spark, "abundance")).add(delivered, sample_abundance(kept))

    reads = staged.groupBy("sample_id", "qseqid").agg(
        F.count("*").alias("n"), F.max(F.col("mapped").cast("long")).alias("mapped")
    )
    counts = [
        reads.groupBy("sample_id").agg(
            F.sum("n").alias("n_valid"), F.count("*").alias("n_reads"), F.sum("mapped").alias("n_mapped_reads")
        ),
        invalid.groupBy(sample_id_from_path("file_path").alias("sample_id")).agg(
            F.count("*").alias("n_invalid_lines")
        ),
        kept.groupBy("sample_id", "qseqid").agg(F.count("*").alias("n")).groupBy("sample_id").agg(
            F.count("*").alias("n_kept_reads"), F.sum("n").alias("n_kept_hits")
        ),
        kept.select("sample_id", "sseqid").distinct().groupBy("sample_id").agg(
            F.count("*").alias("n_clusters")
        ),
    ]
    report = reduce(lambda left, right: left.join(right, "sample_id", "full"), counts).fillna(0)
    return report.select(
        "sample_id", (F.col("n_valid") + F.col("n_invalid_lines")).alias("n_lines"), "n_invalid_lines", "n_reads",
        "n_mapped_reads", "n_kept_reads", "n_kept_hits", "n_clusters",
    )


INCOMING_DELIVERY_RUN_SQL = f"""
WITH l AS (
  SELECT *, regexp_extract(regexp_extract(file_path, '[^/]*$'), '^[^.]*') AS sample_id
  FROM ({HIT_LINES_CLASSIFIED_SQL}) x
), h AS (SELECT * FROM ({SAMPLE_HITS_INGEST_SQL}) y),
k AS (
  SELECT * FROM (
    SELECT *, CAST(CAST(bitscore AS DOUBLE) / NULLIF(max(bitscore) OVER (PARTITION BY sample_id, qseqid), 0) AS REAL)
              * CAST(100 AS REAL) AS perc
    FROM h WHERE mapped) p
  WHERE perc >= 90
)
SELECT sample_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS n_invalid_lines,
       (SELECT count(DISTINCT qseqid) FROM h WHERE h.sample_id = l.sample_id) AS n_reads,
       (SELECT count(DISTINCT qseqid) FROM h WHERE h.sample_id = l.sample_id AND mapped) AS n_mapped_reads,
       (SELECT count(DISTINCT qseqid) FROM k WHERE k.sample_id = l.sample_id) AS n_kept_reads,
       (SELECT count(*) FROM k WHERE k.sample_id = l.sample_id) AS n_kept_hits,
       (SELECT count(DISTINCT sseqid) FROM k WHERE k.sample_id = l.sample_id) AS n_clusters
FROM l GROUP BY sample_id
"""
