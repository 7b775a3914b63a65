"""Sample abundance kept current as hit files arrive, with Structured Streaming.

Each arriving file holds all rows of one or more samples, so a micro-batch (whole files)
holds complete samples and their abundance can be computed without streaming state:
every batch runs the batch abundance plan on its rows and writes the samples it holds
with dynamic partition overwrite. The stream checkpoint records which files were
consumed; if a batch is re-run after a stop, it rewrites the same sample partitions
with the same rows, so no sample is ever counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from metaprot.operators.abundance import build_sample_abundance
from metaprot.schemas import SAMPLE_ABUNDANCE_SCHEMA
from metaprot.sources.sinks import read_partitioned, write_partitioned


def start_abundance_stream(
    spark: SparkSession,
    source: str,
    hit_schema,
    sample_files: DataFrame,
    sink: str,
    checkpoint: str,
    min_percent: float = 90,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet hit files under ``source`` into ``sink`` partitions."""
    reader = spark.readStream.schema(hit_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    hits = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        abundance = build_sample_abundance(batch, sample_files, min_percent)
        write_partitioned(abundance, sink, ["sample_id"], ["sseqid"])

    writer = hits.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def streamed_abundance(spark: SparkSession, sink: str) -> DataFrame:
    """The abundance table the stream has written so far."""
    return read_partitioned(spark, sink, SAMPLE_ABUNDANCE_SCHEMA).select(
        "sample_id", "sseqid", "count_proteins", "sum_proportion"
    )
