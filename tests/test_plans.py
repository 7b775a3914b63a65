"""Physical plans: shuffles where expected, no row-at-a-time Python, no single-task windows."""

from __future__ import annotations

import pytest

from metaprot.plans import isolate_jobs as ij
from metaprot.plans import sample_jobs as sj
from metaprot.plans import search_jobs as qj


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_abundance_shuffles_twice(spark, sf001):
    plan = _plan(sj.sample_abundance_table(spark, sf001))
    # One hash shuffle for the per-read windows, one for the final aggregate.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(sample_id" in plan and "qseqid" in plan


def test_weighting_windows_share_one_shuffle(spark, sf001):
    plan = _plan(sj.weighted_hits_table(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Window [") == 2


def test_scan_prunes_columns_and_pushes_the_mapped_filter(spark, sf001):
    df = sj.sample_abundance_table(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Not(EqualNullSafe(length,-1))]" in text or "EqualNullSafe(length,-1)" in text
    assert "pident" not in text and "mismatch" not in text


@pytest.mark.parametrize(
    "job",
    [ij.cluster_distribution, ij.go_distribution, sj.read_keys, qj.mapping_keys, ij.go_matrix, qj.search_service_batch],
    ids=lambda f: f.__name__,
)
def test_no_single_partition_or_python_rows(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("SinglePartition", "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan
