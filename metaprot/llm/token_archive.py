"""Token ids of a corpus as concatenated arrays with Elias-Fano coded document boundaries.

An archive is a Parquet table of segments in ascending ``doc_id``. A segment holds

* ``ids``: the ids of its documents, concatenated, two bytes each (four if any needs it),
* ``bounds``: where each document begins in them and where the last one ends,
* ``doc_ids``: the documents' ids less ``first_id``, for all after the ``null_ids`` first,

the latter two in Elias-Fano form. Spark commits the files, so a lost executor or a second
attempt of a task leaves no partial or double segment, and any store that Spark writes to
can hold an archive.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaprot.llm.elias_fano import EliasFano
from metaprot.llm.rows import size_checked
from metaprot.llm.running_totals import running_totals
from metaprot.llm.word_tokens import word_encoder

END_ID = 2
#: A segment is closed when it has this many ids.
SEGMENT_IDS = 2_000_000


def write_archive(
    docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID, segment_ids: int = SEGMENT_IDS
) -> None:
    """Encode every text of ``docs``, append ``end_id`` to each, and write the archive to ``path``.

    ``doc_id`` must be an integer. Null ids come first; rows that share an id keep the order
    of the input; a null or empty text has only the end id. Other columns are ignored.
    """
    encode = word_encoder(docs.sparkSession, vocabulary)
    end = end_id.to_bytes(4, "little")

    def segments(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        part, number = TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def close() -> pa.RecordBatch:
            named = np.array([d for d in doc_ids if d is not None], np.int64)
            first = int(named[0]) if len(named) else 0
            ids = np.frombuffer(b"".join(texts), "<u4")
            bounds = np.cumsum([0, *(len(t) // 4 for t in texts)])
            row = {
                "part": part, "segment": number, "tokens": len(ids), "null_ids": len(doc_ids) - len(named),
                "first_id": first, "doc_ids": EliasFano.of(named - first).data, "bounds": EliasFano.of(bounds).data,
                "width": (width := 2 if not len(ids) or ids.max() < 1 << 16 else 4),
                "ids": ids.astype(f"<u{width}").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            encoded = encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= segment_ids:
                    yield close()
                    number += 1
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield close()

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
        .withColumn("arrival", F.monotonically_increasing_id())
        .repartitionByRange(ranges, "doc_id", "arrival")
        .sortWithinPartitions("doc_id", "arrival")
        .mapInArrow(
            segments,
            "part long, segment long, tokens long, null_ids long, first_id long, "
            "doc_ids binary, bounds binary, width long, ids binary",
        )
        .write.option("parquet.block.size", 32 << 20).parquet(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it in the archive; ``ids`` has unsigned
    32-bit little-endian integers, the end id included.
    """

    def documents(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                bounds = EliasFano(row["bounds"]).values()
                doc_ids = [None] * row["null_ids"] + (EliasFano(row["doc_ids"]).values() + row["first_id"]).tolist()
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                for i in range(0, len(doc_ids), 1000):
                    cut = bounds[i : i + 1001]
                    made = [ids[a:b].tobytes() for a, b in zip(cut, cut[1:])]
                    columns = [pa.array(doc_ids[i : i + 1000], pa.int64()), pa.array(row["before"] + cut[:-1]),
                               pa.array(np.diff(cut)), pa.array(made, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    segments = spark.read.parquet(path)
    starts = running_totals(segments.select("part", "segment", "tokens"), ["part", "segment"], "tokens")
    placed = segments.join(size_checked(starts.select("part", "segment", "before")), ["part", "segment"])
    return placed.select("null_ids", "first_id", "doc_ids", "bounds", "width", "ids", "before").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """The archived documents with one id, as ``doc_id, n_tokens, ids``; no row if there is none.

    Only segments that can hold the id are read. In them, the document and its ids are found
    by ``select``, without decoding the boundaries of the others.
    """

    def find(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                doc_ids, bounds, width = EliasFano(row["doc_ids"]), EliasFano(row["bounds"]), row["width"]
                wanted = doc_id - row["first_id"]
                i = bisect_left(range(doc_ids.n), wanted, key=doc_ids.select)
                while i < doc_ids.n and doc_ids.select(i) == wanted:
                    start, end = (bounds.select(row["null_ids"] + k) for k in (i, i + 1))
                    ids = np.frombuffer(row["ids"][start * width : end * width], f"<u{width}").astype("<u4")
                    rows.append({"doc_id": doc_id, "n_tokens": end - start, "ids": ids.tobytes()})
                    i += 1
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    segments = spark.read.parquet(path).where(F.length("doc_ids") > len(EliasFano.of([]).data))  # some have null ids alone
    # A document's segment begins with a smaller id, or with its own if the id is repeated or the first.
    before = segments.where(F.col("first_id") < doc_id).agg(F.max("first_id")).first()[0]
    return segments.where(F.col("first_id").between(doc_id if before is None else before, doc_id)).select(
        "null_ids", "first_id", "doc_ids", "bounds", "width", "ids"
    ).mapInArrow(find, "doc_id long, n_tokens long, ids binary")
