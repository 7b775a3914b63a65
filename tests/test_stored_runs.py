"""Jobs that store their tables and answer from them, against SQL and hand-worked rows."""

from __future__ import annotations

import pytest
from metaprot.operators.search import answer_overview, matching_clusters
from metaprot.operators.taxonomy import reads_per_taxon
from metaprot.plans import sample_jobs as sj
from metaprot.plans import search_jobs as qj


def test_searches_read_the_stored_table_only(spark, sf001):
    table = sj.searchable(sj.abundance_table_load(spark, sf001))
    found = qj.search_by_go(spark, sf001, abundance=table)
    assert not any("sample_hits" in path for path in found.inputFiles())
    assert spark.table(sj.SERVING_TABLE).count() == table.count()
    built = qj.search_by_go(spark, sf001)
    assert found.count() == built.count() > 0
    assert not any("sample_hits" in path for path in built.inputFiles())


# Made-up clusters, taxa and reads for the cases below.
LINEAGE = [(10, 0, 1), (10, 1, 10), (11, 0, 1), (11, 1, 10), (11, 2, 11), (12, 0, 1), (12, 1, 12), (30, 0, 3), (30, 1, 30)]
MAPPING = [("P1", "A", 10, "GO:1"), ("P2", "B", 11, "GO:1; GO:2"), ("P3", "C", 12, None), ("P4", "D", 30, "GO:2"), ("P5", "E", 99, None)]


@pytest.fixture()
def dimensions(spark):
    return (
        spark.createDataFrame(MAPPING, "uniprotkb_ac string, uniref90 string, ncbi_taxon long, go string"),
        spark.createDataFrame(LINEAGE, "taxid long, i int, lineage_taxid long"),
    )


def test_reads_go_to_the_lowest_common_taxon(spark, dimensions):
    hits = {"strain": "AB", "genus": "BC", "rootless": "AD", "unknown": "EX", "partly": "BE", "twice": "BB"}
    rows = [("S", read, cluster) for read, clusters in hits.items() for cluster in clusters]
    got = reads_per_taxon(spark.createDataFrame(rows, "sample_id string, qseqid string, sseqid string"), *dimensions)
    assert {r["taxon"]: r["n_reads"] for r in got.collect()} == {10: 1, 1: 1, 0: 2, 11: 2}


def test_every_request_gets_one_answer(spark, dimensions):
    abundance = spark.createDataFrame(
        [("S1", "A", 1, 1.5), ("S1", "B", 1, 0.5), ("S2", "B", 1, 4.0)],
        "sample_id string, sseqid string, count_proteins long, sum_proportion double",
    )
    requests = spark.createDataFrame(
        [(1, "GO:1", None), (2, "GO:1", None), (3, "GO:1", 11), (4, "GO:9", None), (5, "GO:2", 12)],
        "request_id long, go string, taxon long",
    )
    got = {r[0]: tuple(r[3:]) for r in answer_overview(abundance, matching_clusters(*dimensions, requests), requests).collect()}
    assert got == {1: (2, 2, 6.0, 4.0), 2: (2, 2, 6.0, 4.0), 3: (1, 2, 4.5, 4.0), 4: (0, 0, 0.0, 0.0), 5: (0, 0, 0.0, 0.0)}


def test_agreement_of_reads_and_assembly(spark):
    from metaprot.operators.totals import evidence_agreement

    weights = [("assembled", "i", "A", 3.0), ("assembled", "i", "B", 1.0), ("reads", "i", "A", 5.0), ("reads", "j", "C", 2.0)]
    terms = [("assembled", "i", "g1", 4.0), ("reads", "i", "g1", 5.0), ("reads", "i", "g2", 5.0)]
    found = evidence_agreement(
        spark.createDataFrame(weights, "type string, isolate string, sseqid string, sum_proportion double"),
        spark.createDataFrame(terms, "type string, isolate string, go string, sum_proportion double"),
    )
    assert sorted(map(tuple, found.collect())) == [
        ("i", 4.0, 5.0, 2, 1, 1, 0.75, 1.0, 1, 2, 1),
        ("j", 0.0, 2.0, 0, 1, 0, None, 0.0, 0, 0, 0),
    ]
