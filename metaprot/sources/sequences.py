"""FASTA and FASTQ records from numbered text lines.

Records are framed by line position within each file, never by a whole-file group:
``ordered_positions`` gives each line its 0-based position (and, for FASTA, the running
count of header lines), and records are then ordinary small groups of lines.

* FASTA: a record starts at a line beginning with ``>`` and runs to the next one.
* FASTQ: four lines per record (header, bases, ``+``, quality); a quality line that
  starts with ``@`` is still quality, because framing is by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaprot.functions.columns import isolate_from_file_name
from metaprot.operators.ranking import ordered_positions


def _split_header(header: Column):
    has_space = F.instr(header, " ") > 0
    seq_id = F.substring_index(header, " ", 1)
    description = F.when(has_space, F.expr("substring(_header, instr(_header, ' ') + 1)")).otherwise(F.lit(""))
    return seq_id, description


def fasta_records(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of ``{isolate}.faa`` files -> one row per protein record.

    ``sequence`` joins the record's other lines in order, each trimmed of surrounding
    white space, empty lines skipped; a trailing ``*`` is kept.
    """
    flagged = lines.select(
        "file_name", "line_no", "line", F.col("line").startswith(">").cast("int").alias("_is_header")
    )
    numbered = ordered_positions(
        flagged, ["file_name"], [F.col("line_no").asc()], "_pos", sum_col="_is_header", running_col="record_no"
    ).where(F.col("record_no") > 0)
    body = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    records = numbered.groupBy("file_name", "record_no").agg(
        F.max(F.when(F.col("_is_header") == 1, F.expr("substring(line, 2)"))).alias("_header"),
        F.array_sort(
            F.collect_list(F.when((F.col("_is_header") == 0) & (body != ""), F.struct("line_no", body.alias("s"))))
        ).alias("_body"),
    )
    seq_id, description = _split_header(F.col("_header"))
    return records.select(
        isolate_from_file_name("file_name").alias("isolate"),
        F.col("record_no").cast("bigint").alias("record_no"),
        seq_id.alias("seq_id"),
        description.alias("description"),
        F.array_join(F.transform("_body", lambda s: s["s"]), "").alias("sequence"),
    )


def _fastq_framed(lines: DataFrame) -> DataFrame:
    numbered = ordered_positions(lines.select("file_name", "line_no", "line"), ["file_name"], [F.col("line_no").asc()], "_pos")
    framed = numbered.select(
        "file_name",
        (F.floor(F.col("_pos") / 4) + 1).cast("bigint").alias("record_no"),
        (F.col("_pos") % 4).alias("_role"),
        "line",
    )
    return framed.groupBy("file_name", "record_no").agg(
        *[F.max(F.when(F.col("_role") == i, F.col("line"))).alias(name) for i, name in
          enumerate(["_header", "sequence", "_plus", "quality"])]
    )


def _isolate_and_mate(file_name: Column):
    return (
        isolate_from_file_name(file_name, "_").alias("isolate"),
        F.regexp_extract(file_name, r"^[^_]*_([0-9])", 1).cast("int").alias("mate"),
    )


def fastq_records(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line)`` of ``{isolate}_{mate}.fastq`` files -> one row per read."""
    framed = _fastq_framed(lines).withColumn("_header", F.expr("substring(_header, 2)"))
    seq_id, description = _split_header(F.col("_header"))
    return framed.select(
        *_isolate_and_mate(F.col("file_name")),
        "record_no",
        seq_id.alias("seq_id"),
        description.alias("description"),
        "sequence",
        "quality",
    )


def fastq_to_fasta(lines: DataFrame) -> DataFrame:
    """FASTQ lines -> FASTA records: the header with ``@`` replaced by ``>``, and the bases."""
    framed = _fastq_framed(lines)
    header = F.when(F.col("_header").startswith("@"), F.concat(F.lit(">"), F.expr("substring(_header, 2)"))).otherwise(
        F.col("_header")
    )
    return framed.select(
        *_isolate_and_mate(F.col("file_name")), "record_no", header.alias("header"), "sequence"
    )


def write_fasta(records: DataFrame, path: str) -> None:
    """Write FASTA text, one folder per isolate and mate, records in file order.

    Rows are range-partitioned on (isolate, mate, record_no), so a large read file is
    written by several tasks whose part files, in name order, hold consecutive records.
    """
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = records.select(
        "isolate", "mate", "record_no", F.concat_ws("\n", "header", "sequence").alias("value")
    )
    (
        text.repartitionByRange(n, "isolate", "mate", "record_no")
        .sortWithinPartitions("isolate", "mate", "record_no")
        .drop("record_no")
        .write.mode("overwrite")
        .partitionBy("isolate", "mate")
        .text(path)
    )


def fasta_lines_from_files(lines: DataFrame) -> DataFrame:
    """Rename numbered file lines (``file_path``) to the ``file_name`` form the readers take."""
    return lines.select(F.substring_index("file_path", "/", -1).alias("file_name"), "line_no", "line")
