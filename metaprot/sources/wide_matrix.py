"""Wide matrices with any number of columns, as tab-separated text in blocks of columns.

Each evidence type has folders ``type=*/block=*/``. A block has a header line and a line for every
row of the matrix, and lists up to ``COLUMNS`` columns, so plotting tools read it as it is. Lines are put
together inside the tasks: neither column names nor rows pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaprot.operators.ranking import ordered_positions

COLUMNS = 1000
#: First field of a header line.
CORNER = "#isolate"
SCHEMA = "line string, type string, block long"


def write_wide(cells: DataFrame, path: str, key: str, columns: int = COLUMNS) -> None:
    """Write ``type, isolate, key, value`` cells, each given once; absent cells become empty fields.

    Isolates and column names are sorted, and every block has all isolates of its type.
    """
    numbered = ordered_positions(cells.select("type", F.col(key).alias("name")).distinct(), ["type"], [F.col("name")], "number")
    numbered = numbered.select(
        "type", "name", F.floor(F.col("number") / columns).alias("block"), (F.col("number") % columns).alias("place")
    )
    blocks = numbered.groupBy("type", "block").agg(F.sort_array(F.collect_list(F.struct("place", "name"))).alias("names"))
    headers = blocks.select(
        "type", "block", F.lit(None).cast("string").alias("isolate"),
        F.concat_ws("\t", F.lit(CORNER), F.col("names.name")).alias("line"),
    )
    filled = cells.withColumnRenamed(key, "name").join(numbered, ["type", "name"]).groupBy("type", "block", "isolate").agg(
        F.sort_array(F.collect_list(F.struct("place", F.col("value").cast("string").alias("text")))).alias("filled")
    )
    grid = cells.select("type", "isolate").distinct().join(blocks.select("type", "block", F.size("names").alias("width")), "type")
    # A field follows as many tabs as there are columns since the one before it.
    before = lambda i: F.when(i > 0, F.get("filled", i - 1)["place"]).otherwise(F.lit(-1))
    fields = F.transform("filled", lambda cell, i: F.concat(F.repeat(F.lit("\t"), (cell["place"] - before(i)).cast("int")), cell["text"]))
    last = F.coalesce(F.element_at("filled", -1)["place"], F.lit(-1))
    rows = grid.join(filled, ["type", "block", "isolate"], "left").select(
        "type", "block", "isolate",
        F.concat("isolate", F.coalesce(F.array_join(fields, ""), F.lit("")), F.repeat(F.lit("\t"), (F.col("width") - 1 - last).cast("int"))).alias("line"),
    )
    headers.unionByName(rows).repartition("type", "block").sortWithinPartitions("type", "block", F.col("isolate").asc_nulls_first()).select(
        "type", "block", "line"
    ).write.partitionBy("type", "block").text(path)


def read_wide(spark: SparkSession, path: str, key: str) -> tuple[DataFrame, DataFrame]:
    """The columns (``type``, ``key``) and the cells (``type, isolate, key, value``) of a written matrix."""
    lines = spark.read.schema(SCHEMA).text(path).select("type", "block", F.split("line", "\t").alias("fields"))
    split = lines.select("type", "block", F.col("fields")[0].alias("isolate"), F.posexplode("fields").alias("place", "field"))
    split = split.where("place > 0")
    columns = split.where(F.col("isolate") == CORNER).select("type", "block", "place", F.col("field").alias(key))
    cells = split.where((F.col("isolate") != CORNER) & (F.col("field") != "")).join(columns, ["type", "block", "place"])
    return columns.select("type", key), cells.select("type", "isolate", key, F.col("field").cast("double").alias("value"))
