"""Sequence jobs: assembled protein FASTA and paired-read FASTQ as records, and aligner input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metaprot.session import run_folder
from metaprot.sources import sequences as seq
from metaprot.sources.sinks import stored
from metaprot.sources.tables import read_table


def fasta_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per assembled protein record: isolate, record_no, id, description, sequence."""
    return seq.fasta_records(read_table(spark, tables_dir, "fasta_lines"))


FASTA_RECORDS_SQL = """
WITH l AS (
  SELECT file_name, line_no, line, CASE WHEN starts_with(line, '>') THEN 1 ELSE 0 END AS h
  FROM fasta_lines
), n AS (
  SELECT *, sum(h) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_no
  FROM l
), r AS (
  SELECT file_name, record_no,
         max(CASE WHEN h = 1 THEN substr(line, 2) END) AS header,
         coalesce(string_agg(CASE WHEN h = 0 AND regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''
                                  THEN regexp_replace(line, '^\\s+|\\s+$', '', 'g') END, '' ORDER BY line_no), '') AS sequence
  FROM n WHERE record_no > 0 GROUP BY file_name, record_no
)
SELECT split_part(file_name, '.', 1) AS isolate, CAST(record_no AS BIGINT) AS record_no,
       split_part(header, ' ', 1) AS seq_id,
       CASE WHEN position(' ' IN header) > 0 THEN substr(header, position(' ' IN header) + 1) ELSE '' END AS description,
       sequence
FROM r
"""


def fastq_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per read record: isolate, mate, record_no, id, description, bases, qualities."""
    return seq.fastq_records(read_table(spark, tables_dir, "fastq_lines"))


_FASTQ_FRAMED_SQL = """
WITH p AS (
  SELECT file_name, line, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS pos FROM fastq_lines
)
SELECT file_name, CAST(pos // 4 + 1 AS BIGINT) AS record_no,
       max(CASE WHEN pos % 4 = 0 THEN line END) AS header,
       max(CASE WHEN pos % 4 = 1 THEN line END) AS sequence,
       max(CASE WHEN pos % 4 = 3 THEN line END) AS quality
FROM p GROUP BY file_name, pos // 4
"""

FASTQ_RECORDS_SQL = f"""
WITH f AS ({_FASTQ_FRAMED_SQL}), h AS (SELECT *, substr(header, 2) AS hd FROM f)
SELECT split_part(file_name, '_', 1) AS isolate,
       CAST(regexp_extract(file_name, '^[^_]*_([0-9])', 1) AS INTEGER) AS mate,
       record_no, split_part(hd, ' ', 1) AS seq_id,
       CASE WHEN position(' ' IN hd) > 0 THEN substr(hd, position(' ' IN hd) + 1) ELSE '' END AS description,
       sequence, quality
FROM h
"""


def fastq_to_fasta_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write paired reads as FASTA text, one folder per isolate and mate; return the records."""
    records = stored(seq.fastq_to_fasta(read_table(spark, tables_dir, "fastq_lines")), "fasta-records")
    seq.write_fasta(records, run_folder(spark, "fasta"))
    return records


FASTQ_TO_FASTA_EXPORT_SQL = f"""
WITH f AS ({_FASTQ_FRAMED_SQL})
SELECT split_part(file_name, '_', 1) AS isolate,
       CAST(regexp_extract(file_name, '^[^_]*_([0-9])', 1) AS INTEGER) AS mate,
       record_no,
       CASE WHEN starts_with(header, '@') THEN '>' || substr(header, 2) ELSE header END AS header,
       sequence
FROM f
"""
