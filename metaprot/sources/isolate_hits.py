"""Isolate hits: assembled-protein hits and raw-read hits as one typed table.

Assembled ``qseqid`` is ``label|protein``; the label is kept as ``isolate_label`` but the
isolate always comes from the file name. A raw read's ``qseqid`` is the read name
followed directly by its strand, so each strand is its own read while the two mates of
a pair, aligned together, pool when name and strand match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaprot.functions.columns import isolate_from_file_name
from metaprot.schemas import ASSEMBLED_HIT_SCHEMA, READ_HIT_SCHEMA

ISOLATE_HIT_COLUMNS = ["type", "isolate", "isolate_label", "qseqid", "sseqid", "evalue", "bitscore"]


def typed_assembled_hits(assembled: DataFrame) -> DataFrame:
    """``(file_name, qseqid, sseqid, evalue, bitscore)`` rows as typed 'assembled' hits."""
    return assembled.select(
        F.lit("assembled").alias("type"),
        isolate_from_file_name("file_name").alias("isolate"),
        F.substring_index("qseqid", "|", 1).alias("isolate_label"),
        "qseqid",
        "sseqid",
        F.col("evalue").cast("double").alias("evalue"),
        F.col("bitscore").cast("double").alias("bitscore"),
    )


def typed_read_hits(reads: DataFrame) -> DataFrame:
    """``(file_name, qseqid, qstrand, sseqid, evalue, bitscore)`` rows as typed 'reads' hits."""
    return reads.select(
        F.lit("reads").alias("type"),
        isolate_from_file_name("file_name").alias("isolate"),
        F.lit(None).cast("string").alias("isolate_label"),
        F.concat_ws("", "qseqid", "qstrand").alias("qseqid"),
        "sseqid",
        F.col("evalue").cast("double").alias("evalue"),
        F.col("bitscore").cast("double").alias("bitscore"),
    )


def combine_isolate_hits(assembled: DataFrame, reads: DataFrame) -> DataFrame:
    """Both kinds of evidence in one table with ``type``, ``isolate`` and the read key."""
    return typed_assembled_hits(assembled).unionByName(typed_read_hits(reads))


def _read_headed_tsv(spark: SparkSession, paths: str | Sequence[str], schema) -> DataFrame:
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", "\t")
        .option("quote", "")
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    return df if "file_name" in df.columns else df.withColumn("file_name", F.col("_metadata.file_name"))


def read_assembled_hits(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read headed ``{isolate}.tsv`` files of assembled-protein hits.

    A file too large for one piece can come as a folder ``file_name={isolate}.tsv``.
    """
    return _read_headed_tsv(spark, paths, ASSEMBLED_HIT_SCHEMA)


def read_read_hits(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read headed ``{isolate}.tsv`` files or folders of raw-read hits (with ``qstrand``)."""
    return _read_headed_tsv(spark, paths, READ_HIT_SCHEMA)
