"""Sources and sinks round-trip real files; stored runs, reruns and the stream stay exact."""

from __future__ import annotations

import gzip
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from metaprot.operators.abundance import build_sample_abundance
from metaprot.plans import sample_jobs as sj
from metaprot.plans import sequence_jobs as fj
from metaprot.plans.pipelines import run_isolate_pipeline, run_sample_pipeline
from metaprot.schemas import HIT_COLUMNS, SAMPLE_ABUNDANCE_SCHEMA
from metaprot.sources import sequences as seq
from metaprot.sources.hit_files import classify_hit_lines, read_hit_files, staged_hits
from metaprot.sources.mapping import read_id_mapping
from metaprot.sources.sinks import read_partitioned, write_partitioned
from metaprot.sources.tables import read_table
from metaprot.sources.text_lines import read_text_lines
from metaprot.streaming.abundance_stream import start_abundance_stream, streamed_abundance
from tests.conftest import assert_same_rows, rows_of


def _write_lines(path: str, lines: list[str], compress: str | None) -> None:
    data = ("\n".join(lines) + "\n").encode()
    if compress == "gzip":
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    elif compress == "zstd":
        import zstandard

        with open(path, "wb") as fh:
            fh.write(zstandard.ZstdCompressor().compress(data))
    else:
        with open(path, "wb") as fh:
            fh.write(data)


def _table_files(spark, tables, name, path_col):
    pdf = read_table(spark, tables, name).toPandas().sort_values([path_col, "line_no"])
    return {k: g["line"].tolist() for k, g in pdf.groupby(path_col)}


@pytest.mark.parametrize("compress,suffix", [(None, ".tsv"), ("gzip", ".tsv.gz"), ("zstd", ".tsv.zst")])
def test_hit_files_round_trip(spark, odd, scratch_dir, compress, suffix):
    files = _table_files(spark, odd, "hit_lines", "file_path")
    for path, lines in files.items():
        sample = os.path.basename(path).split(".")[0]
        _write_lines(os.path.join(scratch_dir, sample + suffix), lines, compress)
    from_files = staged_hits(classify_hit_lines(read_hit_files(spark, scratch_dir)))
    from_table = staged_hits(classify_hit_lines(read_table(spark, odd, "hit_lines")))
    cols = ["sample_id", "line_no", *HIT_COLUMNS]
    assert_same_rows(rows_of(from_files.toPandas(), cols), rows_of(from_table.toPandas(), cols))


def test_text_lines_are_numbered_per_file(spark, scratch_dir):
    _write_lines(os.path.join(scratch_dir, "a.txt"), [f"a{i}" for i in range(1, 501)], None)
    _write_lines(os.path.join(scratch_dir, "b.txt.gz"), [f"b{i}" for i in range(1, 301)], "gzip")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        lines = read_text_lines(spark, scratch_dir).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for _, g in lines.groupby("file_path"):
        assert (g["line"].str[1:].astype(int) == g["line_no"]).all()
    assert len(lines) == 800


def test_numbering_lines_does_not_shuffle_the_text(spark, scratch_dir):
    _write_lines(os.path.join(scratch_dir, "a.txt"), ["x", "y"], None)
    plan = read_text_lines(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    shuffles = plan[: plan.index("Exchange hashpartitioning")]
    assert "BroadcastHashJoin" in shuffles and "SortMergeJoin" not in plan


def test_fasta_files_round_trip(spark, odd, scratch_dir):
    for name, lines in _table_files(spark, odd, "fasta_lines", "file_name").items():
        _write_lines(os.path.join(scratch_dir, name), lines, None)
    from_files = seq.fasta_records(seq.fasta_lines_from_files(read_text_lines(spark, scratch_dir)))
    from_table = fj.fasta_records(spark, odd)
    cols = from_table.columns
    assert_same_rows(rows_of(from_files.toPandas(), cols), rows_of(from_table.toPandas(), cols))


def test_fastq_quality_starting_with_at(spark):
    # Made-up reads: the second record's quality line starts with '@'.
    lines = ["@r1 x", "ACGT", "+", "IIII", "@r2", "GGNN", "+", "@III"]
    df = spark.createDataFrame(
        [("S9_2.fastq.gz", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    )
    got = [tuple(r) for r in seq.fastq_records(df).orderBy("record_no").collect()]
    assert got == [("S9", 2, 1, "r1", "x", "ACGT", "IIII"), ("S9", 2, 2, "r2", "", "GGNN", "@III")]


def test_fasta_export_writes_one_output_per_isolate_and_mate(spark, odd, scratch_dir):
    records = fj.fastq_to_fasta_export(spark, odd)
    out = os.path.join(scratch_dir, "fasta")
    seq.write_fasta(records, out)
    expected = {(r["isolate"], r["mate"]): r["count"] for r in records.groupBy("isolate", "mate").count().collect()}
    for (isolate, mate), n in expected.items():
        folder = os.path.join(out, f"isolate={isolate}", f"mate={mate}")
        text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.startswith("part"))
        assert text.count(">") == n


def test_id_mapping_file_reader(spark, odd, scratch_dir):
    table = read_table(spark, odd, "id_mapping")
    pdf = table.toPandas()
    path = os.path.join(scratch_dir, "idmapping.tsv.gz")
    with gzip.open(path, "wt") as fh:
        for rec in pdf.itertuples(index=False):
            fh.write("\t".join("" if pd.isna(v) else str(v) for v in rec) + "\n")
    got = read_id_mapping(spark, path)
    cols = ["uniprotkb_ac", "uniref90", "uniref50", "ncbi_taxon", "go"]
    assert_same_rows(rows_of(got.toPandas(), cols), rows_of(pdf, cols))


def test_sample_pipeline_stores_tables(spark, odd, scratch_dir):
    paths = run_sample_pipeline(
        spark,
        read_table(spark, odd, "hit_lines"),
        read_table(spark, odd, "sample_files"),
        read_table(spark, odd, "id_mapping"),
        read_table(spark, odd, "taxon_lineage"),
        os.path.join(scratch_dir, "out"),
        serving_table_name="protein_abundance_test",
    )
    staged = sj.sample_hits_ingest(spark, odd).where("length IS NULL OR length <> -1")
    expected = build_sample_abundance(staged.drop("file_path", "line_no", "mapped"), read_table(spark, odd, "sample_files"))
    stored = read_partitioned(spark, paths["abundance"], SAMPLE_ABUNDANCE_SCHEMA)
    cols = ["sample_id", "sseqid", "count_proteins", "sum_proportion"]
    assert_same_rows(rows_of(stored.toPandas(), cols), rows_of(expected.toPandas(), cols))
    assert spark.table("protein_abundance_test").count() == stored.count()
    assert dict(spark.table("protein_abundance_test").dtypes)["sseqid_count"] == "int"


def test_partition_rewrite_leaves_other_samples(spark, sf001, scratch_dir):
    abundance = sj.sample_abundance_build(spark, sf001)
    out = os.path.join(scratch_dir, "abundance")
    write_partitioned(abundance, out, ["sample_id"], ["sseqid"])
    samples = sorted(r[0] for r in abundance.select("sample_id").distinct().collect())
    before = {s: sorted(os.listdir(os.path.join(out, f"sample_id={s}"))) for s in samples}
    write_partitioned(abundance.where(F.col("sample_id") == samples[0]), out, ["sample_id"], ["sseqid"])
    for s in samples[1:]:
        assert sorted(os.listdir(os.path.join(out, f"sample_id={s}"))) == before[s]
    assert spark.read.parquet(out).count() == abundance.count()
    assert dict(spark.read.schema("sseqid string, count_proteins long, sum_proportion double, sample_id string")
                .parquet(out).dtypes)["sample_id"] == "string"


def test_stream_restart_gives_batch_result(spark, odd, scratch_dir):
    hits = read_table(spark, odd, "sample_hits")
    files = read_table(spark, odd, "sample_files")
    source = os.path.join(scratch_dir, "incoming")
    hits.repartition("sample_id").write.partitionBy("sample_id").parquet(os.path.join(scratch_dir, "by_sample"))
    # One file per sample, delivered as plain files without the partition folder.
    os.makedirs(source)
    by_sample = os.path.join(scratch_dir, "by_sample")
    schema = hits.schema
    for k, folder in enumerate(sorted(d for d in os.listdir(by_sample) if d.startswith("sample_id="))):
        sid = folder.split("=", 1)[1]
        spark.read.parquet(os.path.join(by_sample, folder)).withColumn("sample_id", F.lit(sid)).select(
            *schema.names
        ).coalesce(1).write.parquet(os.path.join(source, f"batch{k}"))
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    q = start_abundance_stream(spark, source + "/*", schema, files, sink, ckpt, max_files_per_trigger=1)
    q.processAllAvailable() if q.isActive else None
    q.stop()
    q = start_abundance_stream(spark, source + "/*", schema, files, sink, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    cols = ["sample_id", "sseqid", "count_proteins", "sum_proportion"]
    expected = rows_of(build_sample_abundance(hits, files).toPandas(), cols)
    assert_same_rows(rows_of(streamed_abundance(spark, sink).toPandas(), cols), expected)


def test_isolate_pipeline_stores_tables(spark, sf001, scratch_dir):
    tables = [read_table(spark, sf001, t) for t in ("assembled_hits", "read_hits", "id_mapping")]
    paths = run_isolate_pipeline(spark, *tables, os.path.join(scratch_dir, "iso"))
    stored = spark.read.schema("sseqid string, sum_proportion double, type string, isolate string").parquet(
        paths["abundance"]
    )
    from metaprot.plans.isolate_jobs import isolate_abundance_build

    cols = ["type", "isolate", "sseqid", "sum_proportion"]
    assert_same_rows(rows_of(stored.toPandas(), cols), rows_of(isolate_abundance_build(spark, sf001).toPandas(), cols))
    assert os.path.isdir(paths["go_matrix_assembled"])


@pytest.mark.parametrize("bad", [-1, 100.5, float("nan"), True, "90"])
def test_min_percent_is_validated(spark, odd, bad):
    with pytest.raises(ValueError):
        sj.kept_hits_at(spark, odd, bad)


def test_kept_hits_monotone_in_threshold(spark, sf001):
    counts = [sj.kept_hits_at(spark, sf001, p).count() for p in (0, 50, 90, 100)]
    assert counts == sorted(counts, reverse=True)
    best = sj.best_hit_scores(spark, sf001).where("top_score IS NOT NULL")
    kept100 = sj.kept_hits_at(spark, sf001, 100).select("sample_id", "qseqid").distinct()
    assert best.join(kept100, ["sample_id", "qseqid"], "left_anti").count() == 0


def test_isolate_hit_files_round_trip(spark, odd, scratch_dir):
    from metaprot.sources.isolate_hits import (
        read_assembled_hits,
        read_read_hits,
        typed_assembled_hits,
        typed_read_hits,
    )

    for name, cols, folder in [
        ("assembled_hits", ["qseqid", "sseqid", "evalue", "bitscore"], "blastp"),
        ("read_hits", ["qseqid", "qstrand", "sseqid", "evalue", "bitscore"], "blastx"),
    ]:
        os.makedirs(os.path.join(scratch_dir, folder))
        pdf = read_table(spark, odd, name).toPandas()
        for file_name, g in pdf.groupby("file_name"):
            g[cols].to_csv(os.path.join(scratch_dir, folder, file_name), sep="\t", index=False, float_format="%.17g")
    got_a = typed_assembled_hits(read_assembled_hits(spark, os.path.join(scratch_dir, "blastp")))
    got_r = typed_read_hits(read_read_hits(spark, os.path.join(scratch_dir, "blastx")))
    want_a = typed_assembled_hits(read_table(spark, odd, "assembled_hits"))
    want_r = typed_read_hits(read_table(spark, odd, "read_hits"))
    for got, want in ((got_a, want_a), (got_r, want_r)):
        cols = want.columns
        assert_same_rows(rows_of(got.toPandas(), cols), rows_of(want.toPandas(), cols))


def test_export_tsv_with_header(spark, sf001, scratch_dir):
    from metaprot.plans.search_jobs import search_service_batch
    from metaprot.sources.sinks import export_result

    result = search_service_batch(spark, sf001)
    out = os.path.join(scratch_dir, "answers")
    export_result(result, out, "tsv")
    back = spark.read.option("header", True).option("sep", "\t").schema(result.schema).csv(out)
    cols = result.columns
    assert_same_rows(rows_of(back.toPandas(), cols), rows_of(result.toPandas(), cols))


# The hit lines and samples below are made up for the tests.
HIT = "r1\tUniRef90_A\t99.0\t30\t0\t0\t1\t30\t1\t30\t1e-9\t60.5"


def test_only_one_carriage_return_is_removed(spark):
    from metaprot.sources.hit_files import classify_hit_lines

    lines = spark.createDataFrame(
        [("in/1.tsv", n, HIT + end) for n, end in enumerate(["", "\r", "\r\r", "\n"])], "file_path string, line_no long, line string"
    )
    assert {r["line_no"]: r["valid"] for r in classify_hit_lines(lines).collect()} == {0: True, 1: True, 2: False, 3: False}


def test_one_sample_is_written_by_several_tasks(spark, scratch_dir):
    rows = spark.range(4000).selectExpr("'1' AS sample_id", "'f' AS file_path", "id AS line_no")
    write_partitioned(rows, scratch_dir, ["sample_id"], ["file_path", "line_no"], num_partitions=4)
    assert len([f for f in os.listdir(os.path.join(scratch_dir, "sample_id=1")) if f.endswith(".parquet")]) == 4
