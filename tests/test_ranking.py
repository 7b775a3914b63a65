"""Distributed positions and running sums equal a plain window, whatever the slicing."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from metaprot.operators.ranking import dense_keys, ordered_positions


@pytest.mark.parametrize("slices", [1, 3, 7])
def test_positions_and_running_sums_match_a_window(spark, slices):
    rng = np.random.default_rng(slices)
    # One group holds most rows, as a hot sample or type would; weights repeat to force ties.
    groups = rng.choice(["big", "mid", "tiny"], size=600, p=[0.8, 0.19, 0.01])
    rows = [(str(g), f"k{i:04d}", float(rng.integers(1, 6)) / 4) for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "g string, key string, w double")
    order = [F.col("w").desc(), F.col("key").asc()]
    got = ordered_positions(
        df, ["g"], order, "pos", sum_col="w", running_col="run", num_partitions=slices
    )
    window = Window.partitionBy("g").orderBy(*order)
    want = df.select(
        "g",
        "key",
        (F.row_number().over(window) - 1).alias("pos"),
        F.sum("w").over(window.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    a = {(r["g"], r["key"]): (r["pos"], r["run"]) for r in got.collect()}
    b = {(r["g"], r["key"]): (r["pos"], r["run"]) for r in want.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][0] == b[k][0]
        assert math.isclose(a[k][1], b[k][1], rel_tol=1e-12)


def test_dense_keys_restart_per_group_and_ignore_repeats(spark):
    rows = [("s1", "b"), ("s1", "a"), ("s1", "b"), ("s2", "b"), ("s1", "B"), ("s2", " a")]
    df = spark.createDataFrame(rows, "s string, q string")
    got = {(r["s"], r["q"]): r["k"] for r in dense_keys(df, ["s"], "q", "k", num_partitions=3).collect()}
    assert got == {("s1", "B"): 0, ("s1", "a"): 1, ("s1", "b"): 2, ("s2", " a"): 0, ("s2", "b"): 1}


@pytest.mark.parametrize(
    "name",
    ["cluster_distribution", "go_distribution", "uniref50_distribution", "dominant_go_terms", "go_matrix"],
)
def test_sliced_ranking_on_isolate_jobs(spark, sf001, name):
    from metaprot.plans import isolate_jobs as ij
    from tests.conftest import compare_with_sql

    sql = getattr(ij, name.upper() + "_SQL")
    compare_with_sql(getattr(ij, name)(spark, sf001), sql, sf001, rel=1e-7)


@pytest.mark.parametrize("name", ["read_keys", "mapping_keys", "fasta_records", "fastq_records"])
def test_sliced_ranking_on_keys_and_sequences(spark, sf001, name):
    from metaprot.plans import sample_jobs, search_jobs, sequence_jobs
    from tests.conftest import compare_with_sql

    module = {"read_keys": sample_jobs, "mapping_keys": search_jobs}.get(name, sequence_jobs)
    compare_with_sql(getattr(module, name)(spark, sf001), getattr(module, name.upper() + "_SQL"), sf001)
