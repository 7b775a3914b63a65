"""Pack documents into fixed-length training sequences by harmonic classes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaprot.llm.rows import new_path
from metaprot.llm.running_totals import running_totals
from metaprot.llm.word_tokens import word_encoder

CAPACITY = 4096
END_ID = 2
#: A piece may leave this part of its own length of its slot unused; else it is cut.
SLACK = 1 / 16


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Cut a document into ``(length, share)`` pieces; ``share`` pieces fill one sequence.

    A piece of class ``share`` is at most ``capacity // share`` long and longer than the next
    class allows. A rest that would waste too much of its slot gives up a piece that fills a
    slot of the next class to the last token.
    """
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        share = capacity // rest
        slot = capacity // share
        if slot - rest <= max(1, rest * SLACK):
            return [*pieces, (rest, share)]
        slot = capacity // (share + 1)
        pieces.append((slot, share + 1))
        rest -= slot
    return pieces


def token_pieces(
    docs: DataFrame, vocabulary: str | None = None, end_id: int = END_ID, capacity: int = CAPACITY
) -> DataFrame:
    """``doc_id, start, length, share, doc_tokens, ids`` for each piece of each document."""
    encode = word_encoder(docs.sparkSession, vocabulary)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            encoded = encode(batch.column("text").to_pylist())
            for i in range(0, batch.num_rows, 500):
                at, starts, lengths, shares, totals, pieces = [], [], [], [], [], []
                for row, ids in enumerate(islice(encoded, 500), i):
                    ids += end
                    start = 0
                    for length, share in cut_lengths(len(ids) // 4, capacity):
                        at.append(row)
                        starts.append(start)
                        lengths.append(length)
                        shares.append(share)
                        totals.append(len(ids) // 4)
                        pieces.append(ids[4 * start : 4 * (start + length)])
                        start += length
                columns = [batch.column("doc_id").take(pa.array(at, pa.int64()))]
                columns += [pa.array(np.array(x, np.int64)) for x in (starts, lengths, shares, totals)]
                columns.append(pa.array(pieces, pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "start", "length", "share", "doc_tokens", "ids"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, start long, length long, share long, doc_tokens long, ids binary"
    )


def last_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, tuple[int, int]]:
    """``share: (first sequence, sequence of the rest)`` for classes with so many pieces.

    The pieces that don't fill a class's last sequence share one with other classes' rests,
    largest first, each where it first fits.
    """
    first, next_id = {}, 0
    for share in sorted(counts):
        first[share], next_id = next_id, next_id + counts[share] // share
    rooms: list[int] = []
    rests = {share: counts[share] % share * (capacity // share) for share in counts}
    places = {}
    for share in sorted(rests, key=lambda s: (-rests[s], s)):
        fit = next((i for i, room in enumerate(rooms) if room >= rests[share]), len(rooms))
        if fit == len(rooms):
            rooms.append(capacity)
        rooms[fit] -= rests[share]
        places[share] = (first[share], next_id + fit)
    return places


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, end_id: int = END_ID, capacity: int = CAPACITY
) -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` ids, the end id after each document.

    Pieces of one class fill their sequences by number: the n-th piece of class ``share``
    goes to the class's sequence ``n // share``, so workers need no word of each other but
    how many pieces came before theirs. Only one sequence of each class can stay partly
    filled, and these are merged.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids_crc32, ids``: which
    ids of the document (``ids``, unsigned 32-bit little-endian) stand where. A null or
    empty text is a piece with the end id alone; rows with equal ids are packed separately;
    an empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, vocabulary, end_id, capacity).select(
        F.monotonically_increasing_id().alias("piece"), "*", F.crc32("ids").alias("ids_crc32")
    )
    path = new_path(spark, "pieces")
    pieces.write.parquet(path)
    stored = spark.read.parquet(path)
    narrow = stored.select("piece", "length", "share")
    counts = {r["share"]: r["count"] for r in narrow.groupBy("share").count().collect()}  # a row for each class
    classes = spark.createDataFrame(
        [(s, counts[s] // s * s, *ids) for s, ids in last_sequences(counts, capacity).items()],
        "share long, regular long, first_sequence long, last_sequence long",
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy("share", "piece")  # at most `capacity` rows
    places = (
        running_totals(narrow, ["piece"], "length", ["share"])
        .join(F.broadcast(classes), "share")
        .withColumn("sequence_id", F.expr(
            "if(position < regular, first_sequence + position div share, last_sequence)"
        ))
        .withColumn("offset", F.sum("length").over(in_sequence) - F.col("length"))
    )
    return stored.drop("length", "share").join(places, "piece").select(
        "doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32", "ids"
    )
