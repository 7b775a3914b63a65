"""Declared schemas of the inputs and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve columns of a hit file line, in file order (BLAST tabular format 6).
HIT_FIELDS: list[tuple[str, T.DataType]] = [
    ("qseqid", T.StringType()),
    ("sseqid", T.StringType()),
    ("pident", T.FloatType()),
    ("length", T.ShortType()),
    ("mismatch", T.ShortType()),
    ("gapopen", T.ShortType()),
    ("qstart", T.ShortType()),
    ("qend", T.ShortType()),
    ("sstart", T.IntegerType()),
    ("send", T.IntegerType()),
    ("evalue", T.DoubleType()),
    ("bitscore", T.FloatType()),
]
HIT_COLUMNS = [name for name, _ in HIT_FIELDS]
HIT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HIT_FIELDS])

# Headed isolate hit files written by the aligner for assembled proteins and raw reads.
ASSEMBLED_HIT_SCHEMA = T.StructType(
    [
        T.StructField("qseqid", T.StringType()),
        T.StructField("sseqid", T.StringType()),
        T.StructField("evalue", T.DoubleType()),
        T.StructField("bitscore", T.DoubleType()),
    ]
)
READ_HIT_SCHEMA = T.StructType(
    [
        T.StructField("qseqid", T.StringType()),
        T.StructField("qstrand", T.StringType()),
        T.StructField("sseqid", T.StringType()),
        T.StructField("evalue", T.DoubleType()),
        T.StructField("bitscore", T.DoubleType()),
    ]
)

# The headerless 22-column UniProt ID mapping file, in file order.
ID_MAPPING_COLUMNS = [
    "uniprotkb_ac",
    "uniprotkb_id",
    "geneid",
    "refseq",
    "gi",
    "pdb",
    "go",
    "uniref100",
    "uniref90",
    "uniref50",
    "uniparc",
    "pir",
    "ncbi_taxon",
    "mim",
    "unigene",
    "pubmed",
    "embl",
    "embl_cds",
    "ensembl",
    "ensembl_trs",
    "ensembl_pro",
    "additional_pubmed",
]
ID_MAPPING_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "ncbi_taxon" else T.StringType())
        for c in ID_MAPPING_COLUMNS
    ]
)

SAMPLE_ABUNDANCE_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.StringType()),
        T.StructField("sseqid", T.StringType()),
        T.StructField("count_proteins", T.LongType()),
        T.StructField("sum_proportion", T.DoubleType()),
    ]
)

ISOLATE_ABUNDANCE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("isolate", T.StringType()),
        T.StructField("sseqid", T.StringType()),
        T.StructField("sum_proportion", T.DoubleType()),
    ]
)

EVIDENCE_TYPES = ("assembled", "reads")

# Stored tables that are read back: partition columns are declared as strings.
STAGED_HIT_SCHEMA = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(HIT_SCHEMA.fields)
    + [T.StructField("mapped", T.BooleanType()), T.StructField("sample_id", T.StringType())]
)
WEIGHTED_HIT_SCHEMA = T.StructType(
    list(HIT_SCHEMA.fields)
    + [
        T.StructField("perc", T.FloatType()),
        T.StructField("proportion", T.DoubleType()),
        T.StructField("sample_id", T.StringType()),
    ]
)
