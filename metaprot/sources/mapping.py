"""The UniProt ID mapping as files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metaprot.schemas import ID_MAPPING_SCHEMA


def read_id_mapping(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the headerless 22-column tab-separated mapping (plain or gzip) with its schema.

    A gzip file is read by one task; convert it to Parquet once and
    let every job read the columnar copy.
    """
    return (
        spark.read.schema(ID_MAPPING_SCHEMA)
        .option("sep", "\t")
        .option("quote", "")
        .option("header", False)
        .option("mode", "FAILFAST")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
