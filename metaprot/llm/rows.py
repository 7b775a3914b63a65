"""Pick rows of a table of documents by decisions that were made on narrow columns."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaprot.session import shared_dir

#: White space as the operators see it: the ASCII kinds only.
SPACES = r"[\x20\x09-\x0D]"


def row_key() -> Column:
    """A hash of a row's id and text. With the id beside it, it names the row; rows alike in both share it."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def keep_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, with all their columns.

    ``decisions`` has ``doc_id``, ``row_key`` and ``kept`` for every row. Of rows alike in id and
    text, one stays if any of them was kept.
    """
    name = lambda key: F.struct("doc_id", key.alias("row_key")).alias("row")  # null ids are equal in a struct
    keys = decisions.groupBy(name(F.col("row_key"))).agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    rows = docs.select(F.struct("*").alias("doc"), name(row_key()))
    once = rows.join(keys.where("not kept or n > 1").select("row"), "row", "left_anti")
    repeated = keys.where("kept and n > 1").select("row")
    if repeated.limit(1).count():
        once = once.unionByName(rows.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return once.select("doc.*")


def size_checked(table: DataFrame, rows: int = 100_000) -> DataFrame:
    """Have a narrow table of at most ``rows`` rows broadcast; leave a larger one to a shuffled join."""
    return F.broadcast(table) if table.count() <= rows else table


def join_groups(rows: DataFrame, groups: DataFrame, key: list[str], size: str, n_rows: int) -> DataFrame:
    """``rows.join(groups, key)``, where one group may hold a third of all rows.

    ``groups`` has one row for each key, with the number of its rows in ``size``; ``n_rows`` is their
    sum. Groups larger than an even share of a task are broadcast, so their rows stay where they
    are. There are fewer such groups than tasks. All other rows are shuffled.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = groups.where(F.col(size) * tasks > n_rows)
    others = rows.join(F.broadcast(large.select(*key)), key, "left_anti")
    return others.join(groups, key).unionByName(rows.join(F.broadcast(large), key))


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the folder that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid4().hex}"
