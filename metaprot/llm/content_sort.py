"""Exact copies of documents, found by sorting their content."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaprot.llm.rows import join_groups, keep_rows, row_key
from metaprot.session import shared_dir


def number_runs(batches: Iterator) -> Iterator:
    """Number runs of equal neighbouring texts in a sorted range, comparing them in full.

    The first and last row of the range also carry their text in ``edge``, for comparison
    with the neighbouring ranges.
    """
    import numpy as np
    import pyarrow as pa
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    run, last, waiting = -1, None, None

    def table(ids, keys, digests, runs, opens, edges) -> pa.RecordBatch:
        columns = {
            "doc_id": ids, "row_key": keys, "text_sha256": digests,
            "part": pa.array(np.full(len(runs), part, np.int32)), "run": pa.array(runs),
            "opens": pa.array(opens), "edge": pa.array(edges, pa.string()),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("content").to_pylist()
        before = [last, *texts[:-1]]
        opens = np.fromiter((a != b for a, b in zip(before, texts)), bool, len(texts))
        runs = run + np.cumsum(opens)
        edges = [None] * len(texts)
        if waiting is None:
            edges[0] = texts[0]
        else:
            yield table(*waiting)
        run, last = int(runs[-1]), texts[-1]
        waiting = (batch.column("doc_id"), batch.column("row_key"), batch.column("text_sha256"), runs, opens, edges)
    if waiting is not None:
        waiting[-1][-1] = last
        yield table(*waiting)


def copy_groups(docs: DataFrame) -> DataFrame:
    """For each row, the row that stays of all with equal text, and how many there are.

    Texts are equal when they are after every run of ASCII white space became one space.
    Sampled splitters cut the order (start of the text, digest, ``doc_id``) into ranges, so
    that even a text with a third of all rows is spread over several; an external sort puts
    equal texts side by side, and neighbours are compared in full. Runs that cross a
    border between ranges are joined from the two rows at each border.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, row_key``, one row for each
    input row. The smallest id stays, of rows that share it any one; null ids come last and
    leave ``keep_id`` null when a group has no other. A null text counts as empty.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    content = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    order = [F.substring("content", 1, 32), F.col("text_sha256"), F.col("doc_id").asc_nulls_last()]
    runs = (
        docs.select("doc_id", row_key().alias("row_key"), content.alias("content"))
        .withColumn("text_sha256", F.unhex(F.sha2("content", 256)))
        .repartitionByRange(ranges, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            number_runs,
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key long, text_sha256 binary, "
            "part int, run long, opens boolean, edge string",
        )
        .checkpoint()
    )
    # At most two rows for each range: its first and its last run.
    along = Window.orderBy("part", "run")
    joined = (
        runs.where("edge is not null").groupBy("part", "run").agg(F.first("edge").alias("edge"))
        .withColumn("begins", ~F.col("edge").eqNullSafe(F.lag("edge").over(along)))
        .withColumn("head", F.last(F.when(F.col("begins"), F.struct("part", "run")), ignorenulls=True).over(along))
        .where("not begins")
        .select("part", "run", "head")
    )
    placed = runs.drop("edge").join(F.broadcast(joined), ["part", "run"], "left").select(
        "doc_id", "row_key", "text_sha256",
        (F.col("opens") & F.col("head").isNull()).alias("kept"),
        F.coalesce("head.part", "part").alias("part"),
        F.coalesce("head.run", "run").alias("run"),
    )
    groups = placed.groupBy("part", "run").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return join_groups(placed, groups, ["part", "run"], "group_size", runs.count()).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_sha256")).alias("text_sha256"), "row_key"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all columns of ``docs``."""
    return keep_rows(docs, copy_groups(docs).select("doc_id", "row_key", "kept"))
