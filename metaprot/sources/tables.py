"""Reading the stored input tables of a run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a tables folder (``{tables_dir}/{name}.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tables_version(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A name for the present content of some tables: it changes with their files.

    Files are listed, not read.
    """
    paths = [f"{tables_dir}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38)"))
    return files.agg(F.sha2(digest.cast("string"), 256)).first()[0][:16]
