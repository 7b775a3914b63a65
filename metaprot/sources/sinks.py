"""Sinks: Hive-partitioned Parquet, shared tables and exported query results."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaprot.session import run_folder


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    sort_by: Sequence[str] = (),
    num_partitions: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Write zstd Parquet under ``col=value/`` folders, replacing only the partitions written.

    Rows are range-partitioned on (partition columns, sort columns), so one large owner is
    spread over several tasks, each writing one file holding a sorted, non-overlapping key
    range; without ``num_partitions``, Spark's settings decide how many. Parquet min/max statistics then let cluster
    lookups skip files. Dynamic partition overwrite leaves the other owners' folders
    untouched.
    """
    keys = [*partition_cols, *sort_by]
    ranges = [num_partitions] if num_partitions else []
    laid_out = df.repartitionByRange(*ranges, *keys).sortWithinPartitions(*keys) if keys else df
    (
        laid_out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Hive-partitioned Parquet folder with a declared schema.

    The schema keeps partition values such as ``sample_id=0000007`` as strings; without
    it Spark would infer an integer and lose the leading zeros.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def stored(df: DataFrame, name: str, partition_cols: Sequence[str] = (), sort_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a fresh folder called after ``name`` and return the stored copy.

    What reads the result reads the files, so the work behind ``df`` runs once, and
    filters on the partition and sort columns skip files.
    """
    path = run_folder(df.sparkSession, name)
    if partition_cols:
        write_partitioned(df, path, partition_cols, sort_by)
    else:
        df.write.option("compression", "zstd").parquet(path)
    return read_partitioned(df.sparkSession, path, df.schema).select(*df.columns)


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write ``df`` in ``buckets`` files by a hash of ``key``, each sorted by it."""
    table = f"bucketed_{uuid4().hex}"
    laid_out = df.repartition(buckets, key).write.format("parquet").option("compression", "zstd").option("path", path)
    laid_out.bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    df.sparkSession.sql(f"DROP TABLE {table}")  # the catalog's entry; the files stay


def read_bucketed(spark: SparkSession, path: str, schema: str, key: str, buckets: int) -> DataFrame:
    """What ``write_bucketed`` has written: joins and sums by ``key`` don't shuffle it.

    Spark knows about buckets from its catalog only, so the files get an entry of their own.
    """
    table = f"bucketed_{sha256(path.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet"
        f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return spark.table(table)


def export_result(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False) -> None:
    """Write a query result as Parquet or as tab-separated text with a header; text joins lists by commas."""
    out = df.coalesce(1) if single_file else df
    if fmt == "parquet":
        out.write.mode("overwrite").option("compression", "zstd").parquet(path)
    elif fmt in ("tsv", "csv"):
        sep = "\t" if fmt == "tsv" else ","
        list_columns_as_text(out).write.mode("overwrite").option("header", True).option("sep", sep).csv(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}; use 'parquet', 'tsv' or 'csv'")


def save_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Save ``df`` as the shared catalog table ``name`` (Parquet), optionally at ``path``."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def list_columns_as_text(df: DataFrame, sep: str = ",") -> DataFrame:
    """Join array columns into text, for formats such as TSV that hold no lists."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(field.name).cast("array<string>"), sep).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
