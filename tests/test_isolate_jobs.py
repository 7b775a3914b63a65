"""Isolate pipeline jobs against their SQL statements."""

from __future__ import annotations

import math

import pytest

from metaprot.plans import isolate_jobs as ij
from tests.conftest import compare_with_sql, rows_of

CASES = [
    (ij.isolate_hits_ingest, ij.ISOLATE_HITS_SQL),
    (ij.isolate_weighted_hits, ij.ISOLATE_WEIGHTED_HITS_SQL),
    (ij.isolate_abundance_build, ij.ISOLATE_ABUNDANCE_SQL),
    (ij.isolate_go_abundance_build, ij.ISOLATE_GO_ABUNDANCE_BUILD_SQL),
    (ij.isolate_go_abundance, ij.ISOLATE_GO_ABUNDANCE_SQL),
    (ij.type_totals, ij.TYPE_TOTALS_SQL),
    (ij.cluster_totals, ij.CLUSTER_TOTALS_SQL),
    (ij.go_totals, ij.GO_TOTALS_SQL),
    (ij.go_totals_distinct, ij.GO_TOTALS_DISTINCT_SQL),
    (ij.uniref50_totals, ij.UNIREF50_TOTALS_SQL),
    (ij.uniref50_totals_distinct, ij.UNIREF50_TOTALS_DISTINCT_SQL),
    (ij.cluster_distribution, ij.CLUSTER_DISTRIBUTION_SQL),
    (ij.go_distribution, ij.GO_DISTRIBUTION_SQL),
    (ij.uniref50_distribution, ij.UNIREF50_DISTRIBUTION_SQL),
    (ij.dominant_go_terms, ij.DOMINANT_GO_TERMS_SQL),
    (ij.coverage_ranks, ij.COVERAGE_RANKS_SQL),
    (ij.go_matrix, ij.GO_MATRIX_SQL),
    (ij.masked_go_matrix, ij.MASKED_GO_MATRIX_SQL),
    (ij.aligned_reads_matrix, ij.ALIGNED_READS_MATRIX_SQL),
    (ij.missing_go_terms, ij.MISSING_GO_TERMS_SQL),
    (ij.paired_cluster_values, ij.PAIRED_CLUSTER_VALUES_SQL),
    (ij.paired_cluster_values_filled, ij.PAIRED_CLUSTER_VALUES_FILLED_SQL),
    (ij.paired_go_values, ij.PAIRED_GO_VALUES_SQL),
    (ij.paired_go_values_filled, ij.PAIRED_GO_VALUES_FILLED_SQL),
    (ij.uniref50_matrix, ij.UNIREF50_MATRIX_SQL),
    (ij.log_weight_histogram, ij.LOG_WEIGHT_HISTOGRAM_SQL),
    (ij.log_weight_density, ij.LOG_WEIGHT_DENSITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    compare_with_sql(job(spark, tables), sql, tables, rel=1e-7)


def test_distribution_laws(spark, sf001):
    d = ij.cluster_distribution(spark, sf001).toPandas()
    for _, g in d.groupby("type"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(len(g)))
        assert (g["cumulative_sum_perc"].diff().dropna() >= -1e-12).all()
        assert math.isclose(g["cumulative_sum_perc"].iloc[-1], 1.0, rel_tol=1e-9)


def test_sampled_weights_size_and_repeatability(spark, sf001):
    a = ij.isolate_abundance_build(spark, sf001)
    s1 = ij.sampled_weights(spark, sf001)
    s2 = ij.sampled_weights(spark, sf001)
    assert sorted(rows_of(s1.toPandas(), s1.columns)) == sorted(rows_of(s2.toPandas(), s2.columns))
    counts = {r["type"]: r["count"] for r in a.groupBy("type").count().collect()}
    got = {r["type"]: r["count"] for r in s1.groupBy("type").count().collect()}
    for t, n in counts.items():
        assert abs(got.get(t, 0) - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    assert s1.join(a, ["type", "isolate", "sseqid", "sum_proportion"], "left_anti").count() == 0


def test_wide_export_round_trips_to_cells(spark, sf001):
    from metaprot.operators.matrix import matrix_cells, pivot_wide

    cells = ij.go_matrix(spark, sf001).where("type = 'assembled'").select("isolate", "go", "value")
    wide = pivot_wide(cells)
    assert wide.columns[0] == "isolate" and wide.columns[1:] == sorted(wide.columns[1:])
    isolates = [r["isolate"] for r in wide.collect()]
    assert isolates == sorted(isolates)
    back = matrix_cells(wide)
    assert sorted(rows_of(back.toPandas(), ["isolate", "go", "value"]), key=str) == sorted(
        rows_of(cells.toPandas(), ["isolate", "go", "value"]), key=str
    )
