"""Annotation and search jobs against their SQL statements, plus the hand-worked example."""

from __future__ import annotations

import pytest

from metaprot.operators.search import search_by_go, search_by_go_and_taxon
from metaprot.operators.totals import go_totals, go_totals_distinct, uniref50_totals, uniref50_totals_distinct
from metaprot.plans import search_jobs as sj
from tests.conftest import compare_with_sql

CASES = [
    (sj.taxon_lineages_job, sj.TAXON_LINEAGES_SQL),
    (sj.go_term_map, sj.GO_TERM_MAP_SQL),
    (sj.mapping_prepare, sj.MAPPING_PREPARE_SQL),
    (sj.search_by_go, sj.SEARCH_BY_GO_SQL),
    (sj.search_by_go_taxon, sj.SEARCH_BY_GO_TAXON_SQL),
    (sj.search_by_go_keyed, sj.SEARCH_BY_GO_KEYED_SQL),
    (sj.search_by_uniref50, sj.SEARCH_BY_UNIREF50_SQL),
    (sj.mapping_keys, sj.MAPPING_KEYS_SQL),
    (sj.search_service_batch, sj.SEARCH_SERVICE_BATCH_SQL),
    (sj.sample_go_profile, sj.SAMPLE_GO_PROFILE_SQL),
    (sj.sample_taxon_profile, sj.SAMPLE_TAXON_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    compare_with_sql(job(spark, tables), sql, tables)


@pytest.fixture()
def worked_example(spark):
    """A tiny made-up mapping and abundance: clusters A and B, accessions P1-P3."""
    mapping = spark.createDataFrame(
        [
            ("P1", "GO:1; GO:2", "A", "X", 11),
            ("P2", "GO:1", "A", "X", 21),
            ("P3", None, "B", "X", 11),
        ],
        "uniprotkb_ac string, go string, uniref90 string, uniref50 string, ncbi_taxon long",
    )
    lineage = spark.createDataFrame(
        [(11, 0, 1), (11, 1, 10), (11, 2, 11), (21, 0, 1), (21, 1, 20), (21, 2, 21)],
        "taxid long, i int, lineage_taxid long",
    )
    sample = spark.createDataFrame(
        [("S1", "A", 2, 1.5), ("S1", "B", 1, 0.5)],
        "sample_id string, sseqid string, count_proteins long, sum_proportion double",
    )
    isolate = spark.createDataFrame(
        [("assembled", "I1", "A", 1.5), ("assembled", "I1", "B", 0.5)],
        "type string, isolate string, sseqid string, sum_proportion double",
    )
    return mapping, lineage, sample, isolate


def test_worked_example_totals(worked_example):
    mapping, _, _, isolate = worked_example
    got = {r["go"]: r["sum_proportion_assembled"] for r in go_totals(isolate, mapping).collect()}
    assert got == {"GO:1": 3.0, "GO:2": 1.5}
    got = {r["go"]: r["sum_proportion_assembled"] for r in go_totals_distinct(isolate, mapping).collect()}
    assert got == {"GO:1": 1.5, "GO:2": 1.5}
    ct = isolate.groupBy("sseqid").agg({"sum_proportion": "sum"}).withColumnRenamed(
        "sum(sum_proportion)", "sum_proportion_assembled"
    )
    from pyspark.sql import functions as F

    ct = ct.withColumn("sum_proportion_reads", F.lit(None).cast("double"))
    u = uniref50_totals(ct, mapping).collect()
    assert [(r["uniref50"], r["sum_proportion_assembled"], r["sum_proportion_reads"]) for r in u] == [("X", 3.5, None)]
    u = uniref50_totals_distinct(ct, mapping).collect()
    assert [(r["uniref50"], r["sum_proportion_assembled"]) for r in u] == [("X", 2.0)]


def test_worked_example_search(worked_example):
    mapping, lineage, sample, _ = worked_example
    assert [r["sseqid"] for r in search_by_go(sample, mapping, "GO:1").collect()] == ["A"]
    assert [r["sseqid"] for r in search_by_go_and_taxon(sample, mapping, lineage, "GO:2", 10).collect()] == ["A"]
    assert search_by_go_and_taxon(sample, mapping, lineage, "GO:2", 20).count() == 0
    # A substring of a term never matches.
    assert search_by_go(sample, mapping, "GO:").count() == 0


def test_parameterised_sql_search_matches_dataframe_search(spark, sf001):
    from metaprot.plans.views import go_taxon_search_sql, register_views
    from tests.conftest import assert_same_rows, rows_of

    register_views(spark, sf001)
    row = spark.table("search_requests").where("taxon IS NOT NULL").orderBy("request_id").first()
    via_sql = go_taxon_search_sql(spark, row["go"], row["taxon"])
    via_frames = sj.search_by_go_taxon(spark, sf001, row["go"], row["taxon"])
    cols = via_frames.columns
    assert_same_rows(rows_of(via_sql.toPandas(), cols), rows_of(via_frames.toPandas(), cols))
