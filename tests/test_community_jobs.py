"""Community jobs against their SQL statements, and their laws on made-up samples."""

from __future__ import annotations

from math import comb

import pytest
from pyspark.sql import functions as F

from metaprot.operators.communities import absence_probability, read_classes, reassign_reads
from metaprot.plans import community_jobs as cj
from tests.conftest import compare_with_sql

CASES = [
    (cj.sample_diversity, cj.SAMPLE_DIVERSITY_SQL),
    (cj.sample_abundance_reassigned, cj.SAMPLE_ABUNDANCE_REASSIGNED_SQL),
    (cj.sample_taxon_functions, cj.SAMPLE_TAXON_FUNCTIONS_SQL),
    (cj.isolate_lineage_consensus, cj.ISOLATE_LINEAGE_CONSENSUS_SQL),
    (cj.isolate_protein_annotation, cj.ISOLATE_PROTEIN_ANNOTATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    compare_with_sql(job(spark, tables), sql, tables, rel=1e-7)


def test_absence_probability_is_exact_for_all_sizes(spark):
    cases = [(N, n, m) for N in (1, 10, 1000, 40_000) for n in (1, 7, 300, 9000) for m in (1, 9, 700, 20_000) if max(n, m) <= N]
    for drawn in sorted({m for _, _, m in cases}):
        rows = spark.createDataFrame([c[:2] for c in cases if c[2] == drawn], "total long, hits long")
        for r in rows.withColumn("p", absence_probability(F.col("total"), F.col("hits"), drawn)).collect():
            expected = comb(r["total"] - r["hits"], drawn) / comb(r["total"], drawn)
            assert r["p"] == pytest.approx(expected, rel=1e-7, abs=1e-12)


def test_reassigned_reads_keep_their_total(spark):
    hits = [("S", "a", "X"), ("S", "b", "X"), ("S", "c", "X"), ("S", "c", "Y"), ("S", "c", "Y"), ("T", "c", "Y")]
    classes = read_classes(spark.createDataFrame(hits, "sample_id string, qseqid string, sseqid string"), ["sample_id"]).checkpoint()
    once = {(r[0], r[1]): (r[2], r[3]) for r in reassign_reads(classes, 1).collect()}
    x, y = 2 + 1 / 3, 2 / 3
    assert once["S", "X"] == pytest.approx((x, 2 + x / (x + 2 * y)))
    assert once["S", "Y"] == pytest.approx((y, 2 * y / (x + 2 * y)))
    assert once["T", "Y"] == (1.0, 1.0)
    assert all(r["equal_proportion"] == r["sum_proportion"] for r in reassign_reads(classes, 0).collect())
