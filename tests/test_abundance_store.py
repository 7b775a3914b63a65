"""The abundance store over several runs: redeliveries, reruns, stops part way."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from metaprot.plans import sample_jobs as sj
from metaprot.plans.incremental import load_by_month, run_incremental
from metaprot.sources import abundance_store
from metaprot.sources.abundance_store import AbundanceStore

DAY = datetime(2024, 1, 31, 12)
ABUNDANCE = "sample_id string, sseqid string, count_proteins long, sum_proportion double"


def _files(spark, rows):
    """Made-up deliveries: sample, excluded, processed, delivered."""
    rows = [(s, f"{s}.tsv", excluded, DAY if processed else None, at) for s, excluded, processed, at in rows]
    return spark.createDataFrame(
        rows, "sample_id string, file_path string, excluded boolean, processed_at timestamp, delivered_at timestamp"
    )


def _hits(spark, rows):
    """Made-up hits: sample, read, cluster."""
    rows = [(*r, 30, 50.0) for r in rows]
    return spark.createDataFrame(rows, "sample_id string, qseqid string, sseqid string, length short, bitscore float")


def _rows(table) -> list[tuple]:
    return sorted((r["sample_id"], r["sseqid"], r["sum_proportion"]) for r in table.collect())


def test_a_second_run_computes_new_samples_only(spark, scratch_dir):
    deliveries = [("001", False, False, DAY), ("2", False, True, DAY), ("3", True, False, DAY), ("4", False, False, DAY)]
    hits = [("001", "r", "A"), ("2", "r", "A"), ("3", "r", "A")]
    old = spark.createDataFrame([("2", "old", 1, 1.0)], ABUNDANCE)
    AbundanceStore(spark, scratch_dir).add(old.select("sample_id"), old)
    first = run_incremental(spark, _hits(spark, hits), _files(spark, deliveries), scratch_dir)
    assert _rows(first) == [("001", "A", 1.0)]

    # Other hits for a finished sample show whether it is computed again.
    hits = [("001", "r", "changed"), ("4", "r", "late"), ("5", "r", "B"), ("5", "r", "C")]
    deliveries += [("5", False, False, DAY)]
    second = run_incremental(spark, _hits(spark, hits), _files(spark, deliveries), scratch_dir)
    assert _rows(second) == [("001", "A", 1.0), ("5", "B", 0.5), ("5", "C", 0.5)]
    assert _rows(AbundanceStore(spark, scratch_dir).read()) == [*_rows(second)[:1], ("2", "old", 1.0), *_rows(second)[1:]]

    deliveries[0] = ("001", False, False, datetime(2024, 3, 1))
    third = run_incremental(spark, _hits(spark, hits), _files(spark, deliveries), scratch_dir)
    assert _rows(third) == [("001", "changed", 1.0), ("5", "B", 0.5), ("5", "C", 0.5)]


@pytest.mark.parametrize("stopped_at", ["rows", "record"])
def test_a_run_that_stops_shows_nothing(spark, scratch_dir, monkeypatch, stopped_at):
    hits, files = _hits(spark, [("1", "r", "A"), ("2", "r", "B")]), _files(spark, [(s, False, False, DAY) for s in "12"])

    def stop(rows, path, *args):
        if stopped_at == "record":
            write(rows, path, *args)
        else:  # a part of the rows only
            write(rows.where("sample_id = '1'"), path, *args)
        raise InterruptedError

    with monkeypatch.context() as patched:
        write = abundance_store.write_partitioned
        patched.setattr(abundance_store, "write_partitioned", stop)
        with pytest.raises(InterruptedError):
            run_incremental(spark, hits, files, scratch_dir)
    store = AbundanceStore(spark, scratch_dir)
    assert store.read().count() == 0 and store.finished().count() == 0
    assert len([f for f in os.listdir(os.path.join(scratch_dir, "rows")) if f.startswith("run=")]) == 1
    assert _rows(run_incremental(spark, hits, files, scratch_dir)) == [("1", "A", 1.0), ("2", "B", 1.0)]


def test_a_redelivery_replaces_the_whole_sample(spark, scratch_dir):
    hit = "r1\tUniRef90_A\t99.0\t{}\t0\t0\t1\t30\t1\t30\t1e-9\t{}"  # made up
    tables, store = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "store")
    other = spark.createDataFrame([("other", "B", 1, 1.0)], ABUNDANCE)
    AbundanceStore(spark, store).add(other.select("sample_id"), other)
    _files(spark, [("7", False, False, DAY)]).write.parquet(f"{tables}/sample_files.parquet")
    for line, kept in ((hit.format(30, 60.5), [("7", "UniRef90_A", 1.0)]), (hit.format(-1, -1), []), ("cut off", [])):
        lines = spark.createDataFrame([("in/7.tsv", 1, line)], "file_path string, line_no long, line string")
        lines.write.mode("overwrite").parquet(f"{tables}/hit_lines.parquet")
        report = sj.incoming_delivery_run(spark, tables, store).collect()
        stored = _rows(AbundanceStore(spark, store).read())
        assert stored == [*kept, ("other", "B", 1.0)]
        assert [(r["sample_id"], r["n_lines"], r["n_kept_reads"]) for r in report] == [("7", 1, len(kept))]


def test_months_are_loaded_once(spark, scratch_dir):
    late = datetime(2024, 3, 1)
    files = [("1", False, True, late), ("2", False, False, DAY), ("3", True, False, DAY), ("4", False, False, datetime(2024, 2, 2))]
    hits = [("1", "r", "A"), ("1", "s", "B"), ("1", "t", "B"), ("2", "r", "A"), ("3", "r", "C")]
    expected = [(date(2024, 1, 1), 1, 1, 1.0, 1, 1, 1.0), (date(2024, 3, 1), 1, 1, pytest.approx(2 / 3), 2, 2, 4.0)]
    for again in range(2):
        grown = load_by_month(spark, _hits(spark, hits), _files(spark, files), scratch_dir)
        assert sorted(map(tuple, grown.collect())) == expected
        assert len([f for f in os.listdir(os.path.join(scratch_dir, "rows")) if f.startswith("run=")]) == 3


def test_the_default_store_lasts_until_the_tables_change(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    _files(spark, [("1", False, False, DAY)]).write.parquet(f"{tables}/sample_files.parquet")
    _hits(spark, [("1", "r", "A")]).write.parquet(f"{tables}/sample_hits.parquet")
    found = [sj.sample_abundance_incremental(spark, tables) for _ in range(2)]
    assert _rows(found[0]) == _rows(found[1]) == [("1", "A", 1.0)]
    assert sorted(found[0].inputFiles()) == sorted(found[1].inputFiles())
    _hits(spark, [("1", "r", "B")]).write.mode("overwrite").parquet(f"{tables}/sample_hits.parquet")
    assert _rows(sj.sample_abundance_incremental(spark, tables)) == [("1", "B", 1.0)]
