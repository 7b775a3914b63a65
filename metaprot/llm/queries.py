"""The corpus operators over stored tables: functions of ``(spark, tables_dir)``.

Tables: ``documents`` (``doc_id, text, lang, source``), ``labels`` (``doc_id, toxic``) for toxicity,
``benchmark`` (``item_id, text``) for contamination and ``embeddings`` (``vec_id, embedding, label``).
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaprot.llm.benchmark_overlap import benchmark_passages
from metaprot.llm.content_sort import copy_groups
from metaprot.llm.harmonic_packing import pack_documents
from metaprot.llm.line_neighbourhood import repeated_lines
from metaprot.llm.line_quality import score_lines
from metaprot.llm.repeated_passages import remove_repeated_passages
from metaprot.llm.rows import new_path, size_checked
from metaprot.llm.sharding import assign_shards
from metaprot.llm.simhash_pivots import near_copies
from metaprot.llm.source_mix import mix_sources, token_estimate
from metaprot.llm.token_archive import read_archive, write_archive
from metaprot.llm.toxicity import held_out, learn_insults, toxicity_score
from metaprot.llm.vector_codes import compress_vectors
from metaprot.session import shared_dir

SHARDS = 40


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contiguous shards of near-equal bytes: each document's size, checksum, shard and slot."""
    return assign_shards(documents(spark, tables_dir), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as an archive and list what it holds, with checksums."""
    path = new_path(spark, "token-archive")
    write_archive(documents(spark, tables_dir), path)
    return read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of each document."""
    return near_copies(documents(spark, tables_dir)).select("doc_id", "fingerprint", "component_id")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the first one with the same text."""
    return copy_groups(documents(spark, tables_dir)).drop("row_key")


def learned_toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> Callable[[str], Column]:
    """A toxicity score learned from the labelled ``docs`` that are not held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return toxicity_score(learn_insults(docs, labels))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from four fifths of the labelled ones."""
    docs = documents(spark, tables_dir)
    score = learned_toxicity(spark, docs, tables_dir)
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4096 tokens."""
    return pack_documents(documents(spark, tables_dir)).drop("ids")


def source_tree() -> dict[str, Column]:
    """Domain, language and source. Sources named ``src<n>`` fall into four domains by number."""
    number = F.regexp_extract("source", r"(\d{1,18})$", 1).try_cast("long")
    return {"domain": F.concat(F.lit("domain"), number % 4), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A training mixture as large as the corpus, with small sources lifted: a row for each use."""
    docs = documents(spark, tables_dir)
    return mix_sources(docs, source_tree()).select(
        "doc_id", "lang", "source", "epoch", token_estimate().alias("tokens")
    )


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document with words, the numbers of its lines that repeat earlier ones."""
    return repeated_lines(documents(spark, tables_dir)).drop("row_key")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for each document."""
    return score_lines(documents(spark, tables_dir)).drop("row_key", "clean_text")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return remove_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many of its words lie in benchmark passages, and whose they are."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return benchmark_passages(documents(spark, tables_dir), items).select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (covered > 0).alias("contaminated"),
    )


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code for each vector, with its error and that of its label."""
    coded, books = compress_vectors(embeddings(spark, tables_dir))
    shared_dir(spark)
    coded = coded.checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(size_checked(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
