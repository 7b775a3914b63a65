"""Sample hit files: headerless 12-column tab-separated aligner output, one file per sample.

Lines are validated against the declared hit schema with built-in expressions: the
field count after removing one trailing carriage return, then every field's syntax
and range. Valid lines become typed hit rows; invalid lines are kept, with a reason,
in a quarantine table, so that the two together cover every input line exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaprot.functions.columns import sample_id_from_path
from metaprot.operators.weighting import flag_mapped, skip_excluded
from metaprot.schemas import HIT_COLUMNS, HIT_FIELDS
from metaprot.sources.text_lines import read_text_lines

# A plain decimal: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent. Integers: optional sign and digits only. Matched against whole fields,
# with \z, since $ also matches before a final line break.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_PATTERN = r"[+-]?[0-9]+"
NOT_A_NUMBER = ("nan", "na")

_FIELDS = "_fields"
_REASON = "reason"


def _raw(i: int) -> str:
    return f"_raw{i}"


def _val(i: int) -> str:
    return f"_val{i}"


def _line_pattern() -> str:
    """One pattern for a whole valid line: every field's syntax, tab separated."""
    body = {"str": r"[^\t]+", "int": INTEGER_PATTERN, "dec": DECIMAL_PATTERN}
    parts = []
    for _, dtype in HIT_FIELDS:
        if isinstance(dtype, T.StringType):
            parts.append(body["str"])
        elif isinstance(dtype, (T.ShortType, T.IntegerType)):
            parts.append(body["int"])
        else:
            parts.append(body["dec"])
    return r"\A" + r"\t".join(f"(?:{p})" for p in parts) + r"\z"


LINE_PATTERN = _line_pattern()


def _typed(i: int, dtype: T.DataType) -> Column:
    raw = F.col(_raw(i))
    return raw if isinstance(dtype, T.StringType) else raw.try_cast(dtype)


def _in_range(i: int, dtype: T.DataType) -> Column:
    value = F.col(_val(i))
    if isinstance(dtype, T.StringType):
        return F.lit(True)
    ok = value.isNotNull()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        ok = ok & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return ok


def classify_hit_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(file_path, line_no, line)`` rows into hit columns plus ``valid``.

    A line is valid when, after removing one trailing carriage return, it matches the
    whole-line pattern (12 tab-separated fields of the right syntax) and every number
    fits its type. One pattern test and one cast per field keep the per-line cost low.
    The raw fields are kept (``_raw0`` ...) for ``quarantined_lines``.
    """
    clean = F.when(F.col("line").endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(
        F.col("line")
    )
    split = lines.select("file_path", "line_no", "line", clean.alias("_clean")).withColumn(
        _FIELDS, F.split(F.col("_clean"), "\t", -1)
    )
    raw = split.select(
        "file_path",
        "line_no",
        "line",
        "_clean",
        F.size(_FIELDS).alias("_n"),
        F.col("_clean").rlike(LINE_PATTERN).alias("_syntax_ok"),
        *[F.try_element_at(F.col(_FIELDS), F.lit(i + 1)).alias(_raw(i)) for i in range(len(HIT_FIELDS))],
    )
    typed = raw.select("*", *[_typed(i, dtype).alias(_val(i)) for i, (_, dtype) in enumerate(HIT_FIELDS)])
    valid = F.col("_syntax_ok")
    for i, (_, dtype) in enumerate(HIT_FIELDS):
        valid = valid & _in_range(i, dtype)
    return typed.select(
        "*",
        sample_id_from_path("file_path").alias("sample_id"),
        *[F.col(_val(i)).alias(name) for i, (name, _) in enumerate(HIT_FIELDS)],
        valid.alias("valid"),
    )


def rejection_reason() -> Column:
    """The first fault of an invalid classified line, as short text."""
    field_faults = []
    for i, (name, dtype) in enumerate(HIT_FIELDS):
        raw = F.col(_raw(i))
        fault = F.when(raw == F.lit(""), F.lit(f"empty {name}"))
        if not isinstance(dtype, T.StringType):
            pattern = INTEGER_PATTERN if isinstance(dtype, (T.ShortType, T.IntegerType)) else DECIMAL_PATTERN
            fault = (
                fault.when(F.lower(raw).isin(*NOT_A_NUMBER), F.concat(F.lit(f"{name} is "), raw))
                .when(~raw.rlike(rf"\A(?:{pattern})\z"), F.concat(F.lit(f"bad {name}: "), raw))
                .when(~_in_range(i, dtype), F.concat(F.lit(f"{name} out of range: "), raw))
            )
        field_faults.append(fault)
    return (
        F.when(F.col("_clean") == F.lit(""), F.lit("empty line"))
        .when(F.col(_raw(0)) == F.lit("qseqid"), F.lit("header line"))
        .when(F.col("_n") != F.lit(len(HIT_FIELDS)), F.concat(F.lit("expected 12 fields, found "), F.col("_n").cast("string")))
        .otherwise(F.coalesce(*field_faults, F.lit("bad field")))
    )


def staged_hits(classified: DataFrame) -> DataFrame:
    """Valid lines as typed hits with ``mapped`` (false exactly when ``length = -1``)."""
    return flag_mapped(classified.where(F.col("valid")).select("file_path", "line_no", "sample_id", *HIT_COLUMNS))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines exactly as stored, with the reason they were rejected."""
    return classified.where(~F.col("valid")).select("file_path", "line_no", "line", rejection_reason().alias(_REASON))


def ingest_hit_lines(lines: DataFrame, sample_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw hit lines of non-excluded samples into (staged hits, quarantine)."""
    classified = skip_excluded(classify_hit_lines(lines), sample_files)
    return staged_hits(classified), quarantined_lines(classified)


def read_hit_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read hit files (plain, gzip or zstd) as numbered lines, ready for ``classify_hit_lines``."""
    return read_text_lines(spark, paths)
