"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaprot.llm.components import connected_components
from metaprot.llm.rows import join_groups, keep_rows, row_key
from metaprot.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 2

#: A fingerprint's bits fall into this many segments. Two bits touch two of them at most.
SEGMENTS = 4
SEGMENT_BITS = 64 // SEGMENTS
#: Reference fingerprints for each segment.
PIVOTS = 16
#: Cells with more fingerprints than this are linked through shared one-bit variants.
CELL_PAIRS = 64


def fingerprint(text: bytes, words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The 64-bit SimHash of a text over word shingles, repeats included; 0 without words."""
    import numpy as np
    from xxhash import xxh64_intdigest

    found = text.lower().split()  # for bytes: A-Z and ASCII white space only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.array([xxh64_intdigest(s, seed) for s in shingles], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, row_key, fingerprint`` (a signed long) for each row; a null text counts as empty."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            made = [fingerprint(t or b"", words) for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), batch.column("row_key"), pa.array(made, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", row_key().alias("row_key"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, row_key long, fingerprint long"
    )


def _references() -> list[list[int]]:
    """Seeded reference fingerprints of each segment: random there, zero elsewhere."""
    rng = Random(64)
    found = [[rng.getrandbits(SEGMENT_BITS) << (s * SEGMENT_BITS) for _ in range(PIVOTS)] for s in range(SEGMENTS)]
    return [[v - (1 << 64) if v >> 63 else v for v in segment] for segment in found]


REFERENCES = _references()


def distance_table(fp: Column) -> Column:
    """Hamming distances of a fingerprint to all references, by segment."""
    return F.array(*[
        F.array(*[F.bit_count(fp.bitwiseXOR(F.lit(r))).cast("byte") for r in segment]) for segment in REFERENCES
    ])


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within two bits of each other.

    The distance to a reference that is zero outside a segment, less the distance to the zero
    fingerprint, depends on that segment's bits alone. Two flipped bits leave at least two
    of the four segments as they were, so near fingerprints agree there in these
    differences and meet in the cell of those two segments. Within a cell, pairs whose
    distance tables differ by more than two anywhere are discarded (triangle inequality),
    and the rest are verified.

    A cell of more than ``CELL_PAIRS`` fingerprints would give too many pairs. Its members
    are linked through their one-bit variants: two fingerprints are within two bits exactly
    if they share a variant or one is the other's, and no variant has more than 65 owners.
    """
    fp, table = F.col("fp"), distance_table(F.col("fp"))
    zero = F.bit_count(fp).cast("byte")
    parts = [
        F.xxhash64(F.lit(s), F.transform(table[s], lambda d: d - zero)) for s in range(SEGMENTS)
    ]
    cells = prints.select("fp", *[p.alias(f"s{i}") for i, p in enumerate(parts)]).select(
        "fp", F.explode(F.array(*[
            F.xxhash64(F.lit(i), f"s{a}", f"s{b}") for i, (a, b) in enumerate(combinations(range(SEGMENTS), 2))
        ])).alias("cell"),
    )
    shared = cells.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1")
    members = cells.join(shared, "cell").checkpoint()

    few = members.where(F.col("size") <= CELL_PAIRS).withColumn("table", F.flatten(table))
    left = few.select("cell", fp.alias("a"), F.col("table").alias("ta"))
    right = few.select("cell", fp.alias("b"), F.col("table").alias("tb"))
    gaps = F.zip_with("ta", "tb", lambda x, y: F.abs(x - y))
    pairs = (
        left.join(right, "cell").where("a < b")
        .where(F.forall(gaps, lambda gap: gap <= MAX_BITS))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)
        .select("a", "b")
    )

    flips = [fp, *[fp.bitwiseXOR(F.lit((1 << i) - ((1 << 64) if i == 63 else 0))) for i in range(64)]]
    owners = (
        members.where(F.col("size") > CELL_PAIRS).select("fp").distinct()
        .select("fp", F.explode(F.array(*flips)).alias("variant"))
        .groupBy("variant").agg(F.collect_list("fp").alias("owners"))  # 65 at most
        .where(F.size("owners") > 1)
    )
    chains = owners.select(F.array_min("owners").alias("a"), F.explode("owners").alias("b")).where("a < b")
    return pairs.unionByName(chains).distinct()


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id, row_key, first`` for each row.

    Documents whose fingerprints differ in at most two bits are linked; ``component_id`` is
    the smallest ``doc_id`` that links lead to, the row's own included (null only if all
    are). ``first`` marks the row with that id and the smallest ``row_key``. Texts without
    words have fingerprint 0 and link like others. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, words).checkpoint()
    prints = rows.groupBy(F.col("fingerprint").alias("fp")).agg(
        F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))).alias("least"),
        F.count("*").alias("n"),
    ).checkpoint()
    roots = connected_components(near_links(prints.select("fp")))
    grouped = prints.join(roots, prints.fp == roots.node, "left").select(
        "fp", "least", "n", F.coalesce("root", "fp").alias("root")
    )
    leads = grouped.groupBy("root").agg(F.min("least").alias("lead"), F.count("*").alias("prints"))
    named = join_groups(grouped, leads, ["root"], "prints", prints.count()).select(
        F.col("fp").alias("fingerprint"), "n", "lead"
    ).checkpoint()
    return join_groups(rows, named, ["fingerprint"], "n", rows.count()).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("lead.doc_id").alias("component_id"),
        "row_key",
        (F.col("lead.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("lead.row_key") == F.col("row_key"))).alias("first"),
    )


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of linked documents, with all columns of ``docs``."""
    return keep_rows(docs, near_copies(docs, words).select("doc_id", "row_key", F.col("first").alias("kept")))
