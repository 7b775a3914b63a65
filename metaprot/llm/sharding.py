"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaprot.llm.running_totals import running_totals

ROW_BYTES = 16


def assign_shards(docs: DataFrame, shards: int, row_bytes: int = ROW_BYTES) -> DataFrame:
    """Cut the documents, in ascending ``doc_id``, into ``shards`` runs of near-equal bytes.

    A document weighs its text's UTF-8 bytes plus ``row_bytes``. The total is cut at equal
    targets, and a document belongs to the target interval that its middle byte falls into,
    so no shard is off its target by more than one document. Running sums come from the
    totals of range partitions; texts are measured where they are read and never shuffled.

    Returns ``doc_id, size, text_crc32, shard, slot`` with slots counting from 0 in each
    shard. A null text counts as empty; null ids come first; rows with equal ids are
    ordered by checksum and size; an empty table gives an empty result. With fewer
    documents than shards, some shards stay empty. Other input columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select(
        "doc_id",
        (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    placed = running_totals(sizes, ["doc_id", "text_crc32", "size"], "size")
    total = placed.agg(F.max(F.col("before") + F.col("size"))).first()[0] or 1
    sharded = placed.select(
        "doc_id", "size", "text_crc32", "position",
        F.expr(f"cast((2 * before + size) * {shards} div {2 * total} as int)").alias("shard"),
    )
    firsts = sharded.groupBy("shard").agg(F.min("position").alias("first"))  # a row for each shard
    return sharded.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
