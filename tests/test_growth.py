"""Plans and steps that keep large tables within the memory and disk of a task."""

from __future__ import annotations

import random

import pytest

from metaprot.operators import search
from metaprot.operators.abundance import build_sample_abundance_pair_fanout
from metaprot.operators.communities import read_classes, reassign_reads
from metaprot.operators.weighting import weight_hits_pair_fanout


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def abundance(spark):
    rows = [("s1", "c1", 1, 0.5), ("s1", "c2", 1, 0.5), ("s2", "c1", 2, 2.0)]
    return spark.createDataFrame(rows, "sample_id string, sseqid string, count_proteins long, sum_proportion double")


def test_terms_are_not_broadcast_to_build_profiles(spark, abundance):
    mapping = spark.createDataFrame([("a", "c1", "GO:1; GO:2", 1)], "uniprotkb_ac string, uniref90 string, go string, ncbi_taxon long")
    profile = search.sample_go_profile(abundance, mapping)
    assert "BroadcastHashJoin" not in plan(profile)
    assert {tuple(r) for r in profile.collect()} == {(s, g, 1, w) for s, w in (("s1", 0.5), ("s2", 2.0)) for g in ("GO:1", "GO:2")}


def test_pair_fanout_sorts_hits_once(spark):
    hits = spark.createDataFrame(
        [("s", "r", "c", 10, 9.0), ("s", "r", "c", 10, 5.0), ("s", "r", "d", 10, 9.0)],
        "sample_id string, qseqid string, sseqid string, length int, bitscore float",
    )
    found = build_sample_abundance_pair_fanout(hits, spark.createDataFrame([], "sample_id string, excluded boolean"))
    assert plan(weight_hits_pair_fanout(hits, ["sample_id"])).count("Sort [") == 1
    got = {r["sseqid"]: (r["count_proteins"], r["sum_proportion"]) for r in found.collect()}
    assert got == {"c": (2, pytest.approx(2 / 3)), "d": (1, pytest.approx(1 / 3))}


def test_clusters_of_a_question_are_counted_without_its_samples(spark, abundance):
    matched = spark.createDataFrame([("g", None, "c1"), ("g", None, "c9")], "go string, taxon long, sseqid string")
    asked = spark.createDataFrame([(1, "g", None)], "request_id long, go string, taxon long")
    overview = search.answer_overview(abundance, matched, asked)
    assert "LeftSemi" in plan(overview)
    assert [tuple(r) for r in overview.collect()] == [(1, "g", None, 1, 2, 2.5, 2.0)]


def test_a_round_of_reassigning_moves_each_link_once_by_class_and_once_by_cluster(spark):
    hits = [("S", "a", "X"), ("S", "b", "X"), ("S", "b", "Y"), ("S", "c", "Y"), ("S", "c", "Z"), ("T", "a", "Z")]
    classes = read_classes(spark.createDataFrame(hits, "sample_id string, qseqid string, sseqid string"), ["sample_id"]).checkpoint()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large to broadcast
    try:
        two, three = (reassign_reads(classes, rounds) for rounds in (2, 3))
        assert plan(three).count("Exchange ") - plan(two).count("Exchange ") == 2
        got = {(r["sample_id"], r["sseqid"]): r["sum_proportion"] for r in two.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    x, y, z = 1.5, 1.0, 0.5
    for _ in range(2):
        x, y, z = 1 + x / (x + y), y / (x + y) + y / (y + z), z / (y + z)
    assert got == {("S", "X"): pytest.approx(x), ("S", "Y"): pytest.approx(y), ("S", "Z"): pytest.approx(z), ("T", "Z"): 1.0}
