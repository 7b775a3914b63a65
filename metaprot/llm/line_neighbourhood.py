"""Lines that repeat an earlier line of the corpus up to one edited word.

Two lines are one edit apart if a word was inserted, deleted or replaced. Then they are equal
after deleting at most one word from each, so hashes of all such variants find them by equal
joins. Variants are many, one for each word. Only lines that share a half with another line
get them: an edit leaves the first or the second half of the shorter line as it was.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import TYPE_CHECKING

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaprot.llm.rows import new_path, row_key

if TYPE_CHECKING:
    import numpy as np

#: From this length of the longer line on, one edited word leaves four fifths of it or more as they were.
#: Shorter lines that differ in a word say different things; they only count as repeated if they are equal.
MIN_WORDS = 5
LAST_ID = 2**63 - 1
MULTIPLIER = 0x9E3779B97F4A7C15
WHOLE = -1


def half_keys(words: list[bytes]) -> list[int]:
    """Hashes of halves that a line shares with every line one edited word away.

    The shorter line of a pair has ``n`` words; both give the keys for that ``n``. Lines of
    ``MIN_WORDS - 1`` words only pair with longer ones.
    """
    from xxhash import xxh3_64_intdigest

    keys = []
    for n in range(max(len(words) - 1, MIN_WORDS - 1), len(words) + 1):
        half = n // 2
        for side, part in enumerate((words[:half], words[len(words) - (n - half):])):
            keys.append(xxh3_64_intdigest(b" ".join(part), 2 * n + side) - 2**63)
    return keys


def list_lines(batches: Iterator) -> Iterator:
    """One row for each line that has words."""
    import pyarrow as pa
    from xxhash import xxh3_128_digest

    names = ["digest", "at", "row_key", "line_no", "halves"]
    for batch in batches:
        rows = []
        for at, key, text in zip(*(c.to_pylist() for c in batch.columns)):
            for number, line in enumerate((text or b"").split(b"\n")):
                if words := line.split():
                    halves = half_keys(words) or None
                    rows.append((xxh3_128_digest(b" ".join(words)), at, key, number, halves))
        if rows:
            types = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def variants(words: list[bytes]) -> np.ndarray:
    """Hashes of a line without its i-th word, for each i, and of the whole line at the end.

    Lines under ``MIN_WORDS`` words give the last one alone.
    """
    import numpy as np
    from xxhash import xxh3_64_intdigest

    n = len(words)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, n)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(n, MULTIPLIER, np.uint64)], dtype=np.uint64)
    kept = np.r_[np.uint64(0), np.cumsum(hashes * powers[1:], dtype=np.uint64)]
    moved = np.r_[np.uint64(0), np.cumsum(hashes * powers[:-1], dtype=np.uint64)]
    return np.r_[kept[:-1] + (moved[-1] - moved[1:]), kept[-1]][0 if n >= MIN_WORDS else n :]


def emit_variants(batches: Iterator) -> Iterator:
    """A row for each variant: its hash, which word it lacks, and the line's place."""
    import numpy as np
    import pyarrow as pa

    names = ["variant", "cut", "at", "row_key", "line_no"]
    for batch in batches:
        places = [batch.column(n).to_numpy() for n in names[2:]]
        hashes = [variants(line.split()) for line in batch.column("line").to_pylist()]
        if not hashes:
            continue
        sizes = [len(h) for h in hashes]
        cuts = np.concatenate([np.r_[np.arange(n - 1), WHOLE] for n in sizes]).astype(np.int32)
        columns = [np.concatenate(hashes).view(np.int64), cuts, *(np.repeat(p, sizes) for p in places)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def one_edit_apart(a: list[bytes], b: list[bytes]) -> bool:
    """Whether at most one inserted, deleted or replaced word makes the lines equal."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    rest = len(long) - same - 1
    return rest <= 0 or short[len(short) - rest:] == long[same + 1:]


def verify(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        pairs = zip(batch.column("line").to_pylist(), batch.column("earlier").to_pylist())
        yield batch.select(["digest"]).filter(pa.array([one_edit_apart(a.split(), b.split()) for a, b in pairs], pa.bool_()))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """For each document, which of its lines an earlier line of the corpus makes superfluous.

    Lines come in the order of ``doc_id``, then ``row_key``, then their number. A line is
    dropped if an earlier one has the same words, or is one edited word away and the longer of
    the two has ``MIN_WORDS`` words (whether or not that one is dropped itself). Lines without
    words stay.

    Returns ``doc_id, row_key, n_lines, copies, near_copies`` for each row with lines that have
    words; the last two list line numbers from 0. ``doc_id`` must be an integer; null ids
    come last; rows alike in id and text count as one document and give one row.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("at"),
        row_key().alias("row_key"),
        F.col("text").cast("binary").alias("text"),
    )
    path = new_path(spark, "lines")
    texts.mapInArrow(
        list_lines, "digest binary, at long, row_key long, line_no int, halves array<long>"
    ).write.parquet(path)
    lines = spark.read.parquet(path)
    place = F.struct("at", "row_key", "line_no")

    firsts = lines.groupBy("digest").agg(F.min(place).alias("first"))
    halves = lines.where("halves is not null").select("digest", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(
        F.min("digest").alias("low"), F.max("digest").alias("high")
    ).where("low < high").select("half")
    related = halves.join(shared, "half", "left_semi").select("digest").distinct()

    # The words of each related line, from the first document that has it.
    numbers = firsts.join(related, "digest").groupBy("first.at", "first.row_key").agg(
        F.collect_list(F.struct("first.line_no", "digest")).alias("wanted")
    )
    parts = F.split(F.col("text").cast("string"), "\n")
    path = new_path(spark, "related-lines")
    texts.join(numbers, ["at", "row_key"]).select(
        "at", "row_key", parts.alias("parts"), F.explode("wanted").alias("w")
    ).select(
        "w.digest", "at", "row_key", "w.line_no", F.expr("cast(parts[w.line_no] as binary)").alias("line")
    ).dropDuplicates(["digest"]).write.parquet(path)
    related = spark.read.parquet(path)

    made = related.select("line", "at", "row_key", "line_no").mapInArrow(
        emit_variants, "variant long, cut int, at long, row_key long, line_no int"
    )
    # Under a variant, lines that lack the same word are one replacement apart, and a whole line is
    # one deletion from all others: comparing each with the earliest of those is enough.
    whole = F.col("cut") == WHOLE
    met = made.groupBy("variant").agg(
        F.min(place).alias("low"), F.max(place).alias("high"),
        F.min(F.when(whole, place)).alias("whole"), F.min(F.when(~whole, place)).alias("lacking"),
    ).where("low < high").drop("low", "high")
    met = made.join(met, "variant").select("variant", "cut", place.alias("place"), "whole", "lacking")
    replaced = met.groupBy("variant", "cut").agg(F.min("place").alias("replaced"))
    earlier = F.when(whole, F.col("lacking")).otherwise(F.least("replaced", "whole"))
    pairs = met.join(replaced, ["variant", "cut"]).select("place", earlier.alias("other")).where(
        "other < place"
    ).distinct()
    known = related.select(place.alias("place"), "digest", "line")
    near = (
        pairs.join(known, "place")
        .join(known.select(F.col("place").alias("other"), F.col("line").alias("earlier")), "other")
        .select("digest", "line", "earlier").mapInArrow(verify, "digest binary").distinct()
    )

    judged = lines.join(firsts.join(near.withColumn("near", F.lit(True)), "digest", "left"), "digest")
    copy = place != F.col("first")
    return judged.groupBy("at", "row_key").agg(
        F.size(F.collect_set("line_no")).alias("n_lines"),
        F.sort_array(F.collect_set(F.when(copy, F.col("line_no")))).alias("copies"),
        F.sort_array(F.collect_set(F.when(~copy & F.col("near"), F.col("line_no")))).alias("near_copies"),
    ).select(F.when(F.col("at") != LAST_ID, F.col("at")).alias("doc_id"), "row_key", "n_lines", "copies", "near_copies")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, with all columns.

    Other lines stay as they are, in their order. Null texts stay null, and a text that only
    repeats others becomes empty.
    """

    @F.pandas_udf("string")
    def without(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        def rest(text: str | None, gone: Sequence[int] | None) -> str | None:
            if gone is None:
                return text
            gone = set(gone)
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

        return pd.Series([rest(t, n) for t, n in zip(texts, numbers)], dtype="object")

    name = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.col("row_key").alias("row_key")).alias("row")
    found = repeated_lines(docs).select(name, F.concat("copies", "near_copies").alias("gone")).where(F.size("gone") > 0)
    rows = docs.select(
        F.struct("*").alias("doc"), F.struct(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key")).alias("row")
    )
    return rows.join(found, "row", "left").select(
        F.col("doc").withField("text", without("doc.text", "gone")).alias("doc")
    ).select("doc.*")
