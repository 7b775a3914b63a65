"""End-to-end runs that store every intermediate table, for scheduled production use.

``run_sample_pipeline``: hit lines -> staged hits and quarantine -> weighted hits ->
abundance -> serving table, keyed search tables, annotation dimension.

``run_isolate_pipeline``: isolate hits -> abundance -> GO abundance -> summary files.

Every table is written as zstd Parquet, partitioned by its owner columns and sorted by
cluster where lookups filter on it; partitions are replaced one owner at a time, so
re-running for some owners leaves the others untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaprot.operators.abundance import SAMPLE_KEYS, build_isolate_abundance, sample_abundance
from metaprot.operators.annotation import annotate_go, explode_go_terms, prepare_mapping, taxon_lineages
from metaprot.operators.search import encode_mapping_keys
from metaprot.operators.totals import evidence_agreement
from metaprot.operators.weighting import filter_mapped, skip_excluded, weight_hits
from metaprot.plans.export_jobs import write_isolate_summary
from metaprot.plans.isolate_jobs import ISOLATE_MIN_PERCENT, IsolateInputs
from metaprot.plans.sample_jobs import serving_table
from metaprot.schemas import (
    HIT_COLUMNS,
    ISOLATE_ABUNDANCE_SCHEMA,
    SAMPLE_ABUNDANCE_SCHEMA,
    STAGED_HIT_SCHEMA,
    WEIGHTED_HIT_SCHEMA,
)
from metaprot.sources.hit_files import ingest_hit_lines
from metaprot.sources.isolate_hits import combine_isolate_hits
from metaprot.sources.sinks import read_partitioned, save_table, write_partitioned


def run_sample_pipeline(
    spark: SparkSession,
    hit_lines: DataFrame,
    sample_files: DataFrame,
    id_mapping: DataFrame,
    lineage_rows: DataFrame,
    out_dir: str,
    min_percent: float = 90,
    serving_table_name: str | None = "Protein_abundance",
) -> dict[str, str]:
    """Run the sample pipeline from raw hit lines and store every table under ``out_dir``.

    Returns the paths written, by table name. ``hit_lines`` is ``(file_path, line_no, line)``,
    e.g. from ``read_hit_files`` or a stored line table.
    """
    root = out_dir.rstrip("/")
    paths = {
        "staged_hits": f"{root}/staged_hits",
        "quarantine": f"{root}/quarantine",
        "weighted_hits": f"{root}/weighted_hits",
        "abundance": f"{root}/abundance",
        "mapping": f"{root}/mapping",
        "lineages": f"{root}/lineages",
        "keys": f"{root}/keys",
        "keyed_mapping": f"{root}/keyed_mapping",
        "keyed_abundance": f"{root}/keyed_abundance",
    }
    staged, quarantine = ingest_hit_lines(hit_lines, sample_files)
    write_partitioned(staged, paths["staged_hits"], ["sample_id"], ["file_path", "line_no"])
    quarantine.write.mode("overwrite").option("compression", "zstd").parquet(paths["quarantine"])

    # An earlier run may have stored samples that are excluded by now.
    stored = skip_excluded(read_partitioned(spark, paths["staged_hits"], STAGED_HIT_SCHEMA), sample_files)
    weighted = weight_hits(filter_mapped(stored.drop("file_path", "line_no", "mapped")), SAMPLE_KEYS, min_percent, True)
    write_partitioned(
        weighted.select("sample_id", *HIT_COLUMNS, "perc", "proportion"),
        paths["weighted_hits"],
        ["sample_id"],
        ["sseqid"],
    )
    weighted_stored = skip_excluded(read_partitioned(spark, paths["weighted_hits"], WEIGHTED_HIT_SCHEMA), sample_files)
    write_partitioned(sample_abundance(weighted_stored), paths["abundance"], ["sample_id"], ["sseqid"])
    abundance = skip_excluded(read_partitioned(spark, paths["abundance"], SAMPLE_ABUNDANCE_SCHEMA), sample_files)
    if serving_table_name:
        save_table(serving_table(abundance), serving_table_name)

    prepare_mapping(id_mapping, lineage_rows).write.mode("overwrite").option("compression", "zstd").parquet(
        paths["mapping"]
    )
    taxon_lineages(lineage_rows).write.mode("overwrite").option("compression", "zstd").parquet(paths["lineages"])
    keys, keyed_mapping, keyed_abundance, _ = encode_mapping_keys(id_mapping, abundance)
    keys.write.mode("overwrite").partitionBy("kind").parquet(paths["keys"])
    keyed_mapping.write.mode("overwrite").parquet(paths["keyed_mapping"])
    write_partitioned(keyed_abundance, paths["keyed_abundance"], ["sample_id"], ["cluster_key"])
    return paths


class _WrittenRun(IsolateInputs):
    """Summaries over the abundance that a run has written."""

    def __init__(self, abundance: DataFrame, id_mapping: DataFrame):
        self._written, self._id_mapping = abundance, id_mapping

    def abundance(self) -> DataFrame:
        return self._written

    def mapping(self) -> DataFrame:
        return self._id_mapping


def run_isolate_pipeline(
    spark: SparkSession, assembled: DataFrame, reads: DataFrame, id_mapping: DataFrame, out_dir: str
) -> dict[str, str]:
    """Run the isolate pipeline and store its outputs under ``out_dir``; returns their paths by name.

    ``assembled`` and ``reads`` hold hits as ``read_assembled_hits`` and ``read_read_hits`` give
    them, or as stored tables. Abundance is written once (partitioned by type and isolate) and
    every summary reads the stored copy, so the weighting runs once for all of them.
    """
    root = out_dir.rstrip("/")
    paths = {"abundance": f"{root}/abundance", "go_abundance": f"{root}/go_abundance", "summary": f"{root}/summary"}
    built = build_isolate_abundance(combine_isolate_hits(assembled, reads), ISOLATE_MIN_PERCENT)
    write_partitioned(built, paths["abundance"], ["type", "isolate"], ["sseqid"])
    abundance = read_partitioned(spark, paths["abundance"], ISOLATE_ABUNDANCE_SCHEMA)
    go_abundance = annotate_go(abundance, explode_go_terms(id_mapping)).select(
        "type", "isolate", "sseqid", "go", "sum_proportion"
    )
    write_partitioned(go_abundance, paths["go_abundance"], ["type", "isolate"], ["go"])
    written = write_isolate_summary(_WrittenRun(abundance, id_mapping), paths["summary"])
    return paths | dict(written)


def isolate_agreement(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per isolate of a finished run, how far raw reads and assembly agree."""
    schema = "sseqid string, go string, sum_proportion double, type string, isolate string"
    return evidence_agreement(
        read_partitioned(spark, paths["abundance"], ISOLATE_ABUNDANCE_SCHEMA),
        spark.read.schema(schema).parquet(paths["go_abundance"]),
    )
