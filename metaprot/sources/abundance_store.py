"""A lasting store of sample abundance that only ever shows whole samples.

Each run writes its rows to a folder of its own and touches no other. A short record, one
row for each finished sample, says which run's rows are valid; a run adds its samples to the
record in a single file, after all their rows are written. So a run that stops part way
leaves nothing that a reader sees, and a sample that is delivered again is replaced as a
whole, even if nothing is left of it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaprot.sources.sinks import read_partitioned, write_partitioned

RECORD_SCHEMA = "sample_id string, delivery long, run string, version long, completed_at timestamp"
ROWS_SCHEMA = "sseqid string, count_proteins long, sum_proportion double, run string, sample_id string"


class AbundanceStore:
    """The store at ``path``, created when there is none. One run may write at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows_path, self.record_path = (f"{path.rstrip('/')}/{part}" for part in ("rows", "record"))
        for folder, schema in ((self.rows_path, ROWS_SCHEMA), (self.record_path, RECORD_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(folder)

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self.record_path)

    def finished(self) -> DataFrame:
        """``sample_id, delivery, run`` of each finished sample; its latest run counts."""
        latest = F.max_by(F.struct("delivery", "run"), "version").alias("entry")
        return self._entries().groupBy("sample_id").agg(latest).select("sample_id", "entry.*")

    def read(self) -> DataFrame:
        """``sample_id, sseqid, count_proteins, sum_proportion`` of all finished samples."""
        rows = read_partitioned(self.spark, self.rows_path, self.spark.createDataFrame([], ROWS_SCHEMA).schema)
        return rows.join(self.finished(), ["sample_id", "run"], "left_semi").select(
            "sample_id", "sseqid", "count_proteins", "sum_proportion"
        )

    def add(self, samples: DataFrame, abundance: DataFrame) -> None:
        """Store the rows of ``samples`` in place of any earlier ones, then show them all at once.

        ``samples`` has ``sample_id`` and may have ``delivery``, a number that tells one delivery
        of a sample from the next. A sample without rows is finished as well. Both tables must
        give the same rows each time they are read.
        """
        run = uuid4().hex
        write_partitioned(abundance, f"{self.rows_path}/run={run}", ["sample_id"], ["sseqid"])
        version = (self._entries().agg(F.max("version")).first()[0] or 0) + 1
        delivery = F.col("delivery") if "delivery" in samples.columns else F.lit(None).cast("long")
        samples.select("sample_id", delivery.alias("delivery")).distinct().select(
            "*", F.lit(run).alias("run"), F.lit(version).cast("long").alias("version"), F.current_timestamp().alias("completed_at")
        ).coalesce(1).write.mode("append").parquet(self.record_path)
