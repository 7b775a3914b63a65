"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it has written, so a failed run can go on from there.
All but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaprot.llm.content_sort import drop_exact_copies
from metaprot.llm.harmonic_packing import pack_documents
from metaprot.llm.queries import documents, learned_toxicity, source_tree
from metaprot.llm.rows import new_path
from metaprot.llm.simhash_pivots import drop_near_copies
from metaprot.llm.source_mix import mix_sources


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.5; the grammar's lexicon is learned from the labelled ones."""
    return docs.where(learned_toxicity(spark, docs, sf_dir)("text") < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lift small sources by repeating their documents; every document stays at least once."""
    return mix_sources(docs, source_tree(), epoch=None, flatten=0.9, cover=True)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens: the ids of each piece and where it stands."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_similar),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
