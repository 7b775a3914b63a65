"""Jobs that write files: the isolate summary for plotting, and the streamed sample abundance.

Their registered ``(spark, tables_dir)`` forms write into a fresh folder under the
session's shared checkpoint folder and return a table read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metaprot.plans.isolate_jobs import UNIREF50_MATRIX_SQL, IsolateInputs, export_matrices, uniref50_matrix
from metaprot.session import run_folder
from metaprot.sources.sinks import export_result, stored
from metaprot.sources.tables import read_table
from metaprot.sources.wide_matrix import read_wide, write_wide
from metaprot.streaming.abundance_stream import start_abundance_stream, streamed_abundance

SUMMARY_DISTRIBUTIONS = ("cluster", "go", "uniref50")


def write_isolate_summary(inputs: IsolateInputs, out_dir: str, fmt: str = "tsv") -> list[tuple[str, str]]:
    """Write the six distributions (three levels x two types) and the two wide GO matrices.

    All eight outputs branch from the stored isolate abundance. Returns ``(output name, path)`` pairs. Distributions are written in rank order; matrices
    one row per isolate sorted by isolate, one column per dominant term.
    """
    root = out_dir.rstrip("/")
    written = []
    dists = {
        "cluster": inputs.cluster_distribution(),
        "go": inputs.go_distribution(),
        "uniref50": inputs.uniref50_distribution(),
    }
    for level, dist in dists.items():
        dist = dist.persist()
        for evidence in ("assembled", "reads"):
            name = f"{level}_distribution_{evidence}"
            path = f"{root}/{name}"
            export_result(dist.where(F.col("type") == evidence).orderBy("rank"), path, fmt)
            written.append((name, path))
        dist.unpersist()
    matrix = inputs.go_matrix().persist()
    written += export_matrices(matrix, root, fmt)
    matrix.unpersist()
    return written


def isolate_summary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the isolate summary files and list them: ``output, path, rows``."""
    out = run_folder(spark, "isolate-summary")
    written = write_isolate_summary(IsolateInputs(spark, tables_dir), out)
    parts = [
        spark.read.option("header", True).option("sep", "\t").csv(path).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
        for name, path in written
    ]
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest


def uniref50_matrix_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the isolate-by-UniRef50 matrices as wide tables; what each row holds, as read back."""
    path = run_folder(spark, "uniref50-matrices")
    write_wide(stored(uniref50_matrix(spark, tables_dir), "uniref50-cells"), path, "uniref50")
    columns, cells = read_wide(spark, path, "uniref50")
    rows = cells.groupBy("type", "isolate").agg(
        F.count("*").alias("n_filled"), F.sum("value").alias("total"), F.max("value").alias("max_value")
    )
    return rows.join(columns.groupBy("type").agg(F.count("*").alias("n_columns")), "type").select(
        "type", "isolate", "n_columns", "n_filled", "total", "max_value"
    )


UNIREF50_MATRIX_EXPORT_SQL = f"""
WITH cells AS ({UNIREF50_MATRIX_SQL})
SELECT type, isolate, any_value(n_columns) AS n_columns, count(*) AS n_filled, sum(value) AS total, max(value) AS max_value
FROM cells JOIN (SELECT type, count(DISTINCT uniref50) AS n_columns FROM cells GROUP BY type) USING (type)
GROUP BY type, isolate
"""


def sample_abundance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the sample hit files into per-sample abundance and return the final table."""
    out = run_folder(spark, "abundance-stream")
    hits_path = f"{tables_dir.rstrip('/')}/sample_hits.parquet"
    schema = spark.read.parquet(hits_path).schema
    # A glob, so the stream source accepts a table stored as one file or as a folder of files.
    query = start_abundance_stream(
        spark,
        hits_path + "*",
        schema,
        read_table(spark, tables_dir, "sample_files"),
        f"{out}/abundance",
        f"{out}/_checkpoint",
    )
    query.awaitTermination()
    return streamed_abundance(spark, f"{out}/abundance")
