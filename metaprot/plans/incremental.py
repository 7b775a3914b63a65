"""Restartable sample abundance: compute only what is delivered and not yet in the store.

A run selects the samples to do, weighs their hits in one Spark job and adds them to an
``AbundanceStore``, which shows them once all of them are written. A run that stopped part way
is repeated from the start, and the store is the same as after one clean run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metaprot.operators.abundance import build_sample_abundance
from metaprot.session import shared_dir
from metaprot.sources.abundance_store import AbundanceStore
from metaprot.sources.sinks import stored


def delivery_number() -> Column:
    """Tells a delivery of a sample from an earlier one."""
    return F.xxhash64("file_path", "delivered_at").alias("delivery")


def pending_sample_files(sample_files: DataFrame) -> DataFrame:
    """Sample files with ``excluded = false`` and ``processed_at`` NULL."""
    pending = sample_files.where(~F.col("excluded") & F.col("processed_at").isNull())
    return pending.select("sample_id", "file_path", "delivered_at")


def unfinished(samples: DataFrame, store: AbundanceStore) -> DataFrame:
    """The ``samples`` whose ``delivery`` the store doesn't hold, fixed before anything is written."""
    shared_dir(store.spark)
    return samples.join(store.finished(), ["sample_id", "delivery"], "left_anti").checkpoint()


def run_incremental(
    spark: SparkSession,
    sample_hits: DataFrame,
    sample_files: DataFrame,
    store: str,
    min_percent: float = 90,
) -> DataFrame:
    """Add the pending samples' abundance to the store at ``store``; returns the rows of all pending ones.

    Samples that are not pending keep their stored rows, which ``AbundanceStore.read`` returns.
    """
    table = AbundanceStore(spark, store)
    pending = pending_sample_files(sample_files)
    new = unfinished(pending.select("sample_id", delivery_number()), table)
    if not new.isEmpty():
        hits = sample_hits.join(new, "sample_id", "left_semi")
        table.add(new, build_sample_abundance(hits, sample_files, min_percent))
    return table.read().join(pending, "sample_id", "left_semi")


def delivery_month() -> Column:
    """First day of the month (UTC) in which a sample was delivered, in any session time zone."""
    day = F.floor(F.unix_seconds("delivered_at") / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def load_by_month(
    spark: SparkSession,
    sample_hits: DataFrame,
    sample_files: DataFrame,
    store: str,
    min_percent: float = 90,
) -> DataFrame:
    """Load delivered samples into the store month by month, and report what each month added.

    Samples that the store already holds are skipped. The report covers all its months: see
    ``store_growth``.
    """
    table = AbundanceStore(spark, store)
    samples = sample_files.where(~F.col("excluded")).select("sample_id", delivery_number(), delivery_month().alias("month"))
    new = unfinished(samples, table)
    months = [row["month"] for row in new.select("month").distinct().orderBy("month").collect()]
    if months:
        hits = sample_hits.join(new, "sample_id", "left_semi")
        weighed = stored(build_sample_abundance(hits, sample_files, min_percent), "new-samples", ["sample_id"], ["sseqid"])
        for month in months:
            delivered = new.where(F.col("month") == F.lit(month))
            table.add(delivered, weighed.join(delivered, "sample_id", "left_semi"))
    return store_growth(table.read(), samples)


def store_growth(abundance: DataFrame, samples: DataFrame) -> DataFrame:
    """Per month of ``samples``: what its samples added, and the size of the store after it.

    A cluster is new in the first month that has it. Rows are summed per cluster and month
    first, so that even a cluster of every sample is a few rows.
    """
    dated = abundance.join(samples.select("sample_id", "month"), "sample_id")
    per_cluster = dated.groupBy("sseqid", "month").agg(F.sum("sum_proportion").alias("weight"))
    is_new = F.col("month") == F.min("month").over(Window.partitionBy("sseqid"))
    clusters = per_cluster.withColumn("new", is_new).groupBy("month").agg(
        F.count_if("new").alias("clusters_added"),
        F.sum("weight").alias("weight"),
        F.sum(F.when(F.col("new"), F.col("weight")).otherwise(0.0)).alias("new_weight"),
    )
    delivered = dated.select("month", "sample_id").distinct().groupBy("month").agg(F.count("*").alias("samples_added"))
    so_far = Window.orderBy("month")  # one row for each month
    return delivered.join(clusters, "month").select(
        "month", "samples_added", "clusters_added",
        (F.col("new_weight") / F.col("weight")).alias("new_weight_fraction"),
        F.sum("samples_added").over(so_far).alias("n_samples"),
        F.sum("clusters_added").over(so_far).alias("n_clusters"),
        F.sum("weight").over(so_far).alias("sum_proportion"),
    )
