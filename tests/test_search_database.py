"""The search database: stable keys, searches without shuffling abundance, taxa as ranges, half-finished updates."""

from __future__ import annotations

import pytest
from metaprot.operators.taxonomy import taxon_places, taxon_ranges
from metaprot.plans import search_database as sd
from metaprot.plans import search_jobs as qj
from metaprot.plans.search_database import SearchDatabase

# Made-up proteins and taxa. Taxon 13 is listed below 10 and, wrongly, below 20 as well.
MAPPING = [("P2", "B", 11, "GO:1; GO:2"), ("P1", "A", 12, "GO:1;GO:1"), ("P3", "A", 21, "GO:1"), ("P4", "C", 99, "GO:1"), ("P5", "D", 13, None)]
LINEAGES = {10: [1, 10], 11: [1, 10, 11], 12: [1, 10, 12], 20: [1, 20], 21: [1, 20, 21], 22: [1, 20, 13, 22], 13: [1, 10, 13], 3: [3]}
ABUNDANCE = [("S1", "A", 1, 1.5), ("S1", "B", 2, 2.0), ("S2", "A", 1, 1.0), ("S2", "X", 1, 1.0)]
ABUNDANCE_SCHEMA = "sample_id string, sseqid string, count_proteins long, sum_proportion double"


def _mapping(spark, rows):
    return spark.createDataFrame(rows, "uniprotkb_ac string, uniref90 string, ncbi_taxon long, go string")


@pytest.fixture()
def tables(spark):
    lineage = [(t, i, a) for t, path in LINEAGES.items() for i, a in enumerate(path)]
    return (
        spark.createDataFrame(ABUNDANCE, ABUNDANCE_SCHEMA), _mapping(spark, MAPPING),
        spark.createDataFrame(lineage, "taxid long, i int, lineage_taxid long"),
    )


def _keys(database):
    return {(r["kind"], r["value"]): r["key_id"] for r in database.keys().collect()}


def test_keys_stay_when_the_database_grows(spark, tables, scratch_dir, monkeypatch):
    database = SearchDatabase(spark, scratch_dir)
    database.update(*tables)
    first = _keys(database)
    assert first == {("accession", f"P{i + 1}"): i for i in range(5)} | {("cluster", c): i for i, c in enumerate("ABCDX")}

    abundance, mapping, lineage = tables
    more = abundance.union(spark.createDataFrame([("S3", "0", 1, 1.0)], ABUNDANCE_SCHEMA))
    mapping = mapping.union(_mapping(spark, [("A0", "0", 11, "GO:1")]))
    with monkeypatch.context() as patched:
        patched.setattr(sd, "write_bucketed", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            database.update(more, mapping, lineage)
    assert _keys(database) == first and database.search_by_go("GO:1").count() == 5
    database.update(more, mapping, lineage)
    assert _keys(database) == first | {("accession", "A0"): 5, ("cluster", "0"): 5}
    assert sorted(tuple(r) for r in SearchDatabase(spark, scratch_dir).search_by_go("GO:1").collect()) == sorted(
        [("S1", "A", 1, 1.5)] * 2 + [("S2", "A", 1, 1.0)] * 2 + [("S1", "B", 2, 2.0), ("S3", "0", 1, 1.0)]
    )


def test_searches_do_not_shuffle_abundance(spark, tables, scratch_dir):
    database = SearchDatabase(spark, scratch_dir)
    database.update(*tables, buckets=5)
    requests = spark.createDataFrame([(1, "GO:1", None), (2, "GO:1", 10), (3, "GO:2", 20)], "request_id long, go string, taxon long")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        for found, rows in ((database.search_by_go("GO:1"), 5), (database.answer(requests), 3)):
            assert found.count() == rows
            assert not _shuffled_scans(found._jdf.queryExecution().executedPlan().toString())
    finally:
        spark.conf.set(setting, before)


def _shuffled_scans(plan: str) -> list[str]:
    """Scans of abundance with an exchange between them and the next join."""
    lines, found = plan.splitlines(), []
    depth = lambda line: len(line) - len(line.lstrip(" :+-*()0123456789"))
    for i, line in enumerate(lines):
        if "FileScan" in line and "sum_proportion" in line:
            level = depth(line)
            for above in reversed(lines[:i]):
                if depth(above) < level:
                    level = depth(above)
                    if "Exchange" in above:
                        found.append(line)
                    if "Join" in above or "Exchange" in above:
                        break
    assert any("Bucketed: true" in line for line in lines)
    return found


def test_a_second_search_builds_nothing(spark, sf001, monkeypatch):
    first = qj.search_by_go_keyed(spark, sf001)
    monkeypatch.setattr(SearchDatabase, "update", lambda *_: 1 / 0)
    assert qj.search_by_go_keyed(spark, sf001).count() == first.count() > 0


def test_ranges_hold_exactly_the_taxa_below(spark, tables):
    places = taxon_places(tables[2])
    taxon_at = {r["place"]: r["ncbi_taxon"] for r in places.collect()}
    below: dict[int, list] = {}
    for r in taxon_ranges(places).collect():
        below.setdefault(r["taxon"], []).extend(taxon_at[p] for p in range(r["first"], r["last"] + 1))
    expected = {a: sorted(t for t, path in LINEAGES.items() if a in path) for path in LINEAGES.values() for a in path}
    assert {a: sorted(taxa) for a, taxa in below.items()} == expected
