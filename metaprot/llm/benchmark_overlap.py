"""Find benchmark passages in a corpus with a prefix-filtered join of word shingles.

Each window of ``WINDOW`` item words is a set of shingles, and a text that contains the
window contains them all. So it is enough to look for the rarest one:

1. Count how often each shingle of the items occurs in the corpus. A window with a shingle
   that never occurs is dropped.
2. Join the shingles of the documents with the rarest one of each window. Its place tells
   where the window would begin and end; candidates that don't fit the document are dropped.
3. Compare the words of the remaining candidates one by one.

Texts are never shuffled. What is broadcast comes from the items alone, in blocks of at most
``BLOCK`` rows; a larger set of items takes one more pass over the corpus for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaprot.llm.rows import row_key
from metaprot.session import shared_dir

WINDOW = 10
SHINGLE = 3
BLOCK = 100_000

#: What stands between words once A-Z are lower-cased: all of ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def passage_words(text: str) -> Column:
    """The words of a text, with A-Z in lower case; none for null."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), BETWEEN_WORDS), "")


def with_shingles(texts: DataFrame, length: int) -> DataFrame:
    """A row for each run of ``length`` neighbours in ``words``: its 0-based ``place`` and ``shingle`` hash."""
    last = F.size("words") - length
    places = F.when(last >= 0, F.sequence(F.lit(0), last))
    run = [F.get("words", F.col("place") + i) for i in range(length)]
    return texts.select("*", F.explode(places).alias("place")).withColumn("shingle", F.xxhash64(*run))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item_id, words``: each run of ``window`` words, or all words of an item with fewer."""
    texts = items.select(F.col("item_id").cast("string"), passage_words("text").alias("all"))
    places = F.when(F.size("all") > 0, F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))))
    return texts.select("item_id", "all", F.explode(places).alias("place")).select(
        "item_id", F.slice("all", F.col("place"), window).alias("words")
    )


def blocks(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """The table in parts of about ``BLOCK`` rows, each marked for a broadcast."""
    n = -(-table.count() // BLOCK)
    for i in range(n):
        yield F.broadcast(table.where(F.pmod(F.xxhash64(key), F.lit(n)) == i))


def union_all(tables: list[DataFrame], empty: DataFrame) -> DataFrame:
    for table in tables:
        empty = empty.unionByName(table)
    return empty


def rarest_shingles(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``words, length, shingle, offset`` of each window whose shingles all occur in the texts."""
    parts = [with_shingles(windows.where(F.size("words") >= SHINGLE), SHINGLE).withColumn("length", F.lit(SHINGLE))]
    for length in range(1, SHINGLE):
        short = windows.where(F.size("words") == length)
        parts.append(with_shingles(short, length).withColumn("length", F.lit(length)))
    shingles = union_all(parts[1:], parts[0]).checkpoint()
    counts = []
    for row in shingles.select("length").distinct().collect():  # SHINGLE rows at most
        wanted = shingles.where(F.col("length") == row["length"]).select("length", "shingle").distinct()
        for block in blocks(wanted, "shingle"):
            counts.append(
                with_shingles(texts, row["length"]).select("shingle").join(block, "shingle")
                .groupBy("length", "shingle").agg(F.count("*").alias("n"))
            )
    n = union_all(counts, shingles.limit(0).select("length", "shingle", F.lit(0).cast("long").alias("n")))
    ranked = shingles.join(n, ["length", "shingle"], "left").groupBy("words", "length").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", F.col("place").alias("offset"))).alias("rarest")
    )
    return ranked.where("rarest.n > 0").select("words", "length", "rarest.shingle", "rarest.offset")


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each row of ``docs``, the stretches that some window of an item covers.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are
    ignored. Returns ``doc_id, row_key, n_words, spans, items``: ``spans`` are the covered
    stretches of words in order, from ``start`` up to but without ``end``; ``items`` are the ids
    of the items with an occurring window, as sorted strings. Both are empty for clean
    documents. A null text has no words. An item without an id counts in ``spans`` alone, and
    items that share an id are one. Rows alike in id and text get the same answer.
    """
    shared_dir(docs.sparkSession)
    key = ["doc_id", "row_key"]
    texts = docs.select("doc_id", row_key().alias("row_key"), passage_words("text").alias("words"))
    owned = item_windows(items, window).distinct().checkpoint()
    prefixes = rarest_shingles(texts.select("words"), owned.select("words").distinct())
    prefixes = prefixes.withColumn("window", F.monotonically_increasing_id()).checkpoint()

    found = []
    for row in prefixes.select("length").distinct().collect():
        same_length = prefixes.where(F.col("length") == row["length"]).withColumnRenamed("words", "passage")
        for block in blocks(same_length, "window"):
            start = F.col("place") - F.col("offset")
            end = start + F.size("passage")
            fits = (start >= 0) & (end <= F.size("words"))
            equal = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("passage")) == F.col("passage")
            found.append(
                with_shingles(texts, row["length"]).join(block, "shingle").where(fits & equal)
                .select(*key, "window", start.alias("start"), end.alias("end"))
            )
    nothing = texts.limit(0).select(
        *key, F.lit(0).cast("long").alias("window"), F.lit(0).alias("start"), F.lit(0).alias("end")
    )
    hits = union_all(found, nothing).checkpoint()

    by_place = Window.partitionBy(*key).orderBy("start", "end")  # one document's hits: no more than it has words
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > F.col("reached"), F.lit(True)).cast("int")
    spans = (
        hits.select(*key, "start", "end").distinct().withColumn("reached", reached)
        .withColumn("span", F.sum(opens).over(by_place))
        .groupBy(*key, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    owners = prefixes.select("window", "words").join(owned, "words").select("window", "item_id")
    named = (
        hits.select(*key, "window").distinct().join(owners, "window").where("item_id is not null")
        .groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    counted = texts.select(*key, F.size("words").cast("long").alias("n_words"))
    answers = spans.join(_renamed(named, key), _same(key), "left").select(*key, "spans", "items")
    return counted.join(_renamed(answers, key), _same(key), "left").select(
        *key, "n_words",
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _renamed(table: DataFrame, key: list[str]) -> DataFrame:
    return table.withColumnsRenamed({c: f"_{c}" for c in key})


def _same(key: list[str]) -> Column:
    """Equality of a row key that may hold nulls."""
    first, *others = (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key)
    for other in others:
        first = first & other
    return first
