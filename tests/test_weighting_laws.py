"""Laws of the hit weighting on generated hit tables with ties, NULL scores and repeats."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metaprot.operators.abundance import SAMPLE_KEYS, sample_abundance
from metaprot.operators.weighting import weight_hits

SCHEMA = "sample_id string, qseqid string, sseqid string, bitscore float"

# Made-up hits: two samples sharing read names, few clusters, scores with exact ties.
hit = st.tuples(
    st.sampled_from(["007", "0007"]),
    st.sampled_from(["r1", "r2", "r3"]),
    st.sampled_from(["A", "B", "C"]),
    st.one_of(st.none(), st.sampled_from([100.0, 90.0, 89.9, 50.0, 100.0])),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(hit, min_size=1, max_size=30))
def test_weights_sum_to_one_per_read_and_ignore_partitioning(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    weighted = weight_hits(df, SAMPLE_KEYS, 90, True)
    per_read = weighted.groupBy("sample_id", "qseqid").agg(F.sum("proportion").alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0, rel_tol=1e-12) for r in per_read)
    scored = [r for r in rows if r[3] is not None]
    reads_with_score = {(s, q) for s, q, _, _ in scored}
    assert {(r["sample_id"], r["qseqid"]) for r in per_read} == reads_with_score

    abundance = sample_abundance(weighted)
    totals = {r["sample_id"]: r["t"] for r in abundance.groupBy("sample_id").agg(F.sum("sum_proportion").alias("t")).collect()}
    for sample in {s for s, _ in reads_with_score}:
        assert math.isclose(totals[sample], sum(1 for s, _ in reads_with_score if s == sample), rel_tol=1e-12)

    shuffled = sample_abundance(weight_hits(df.repartition(5, "sseqid"), SAMPLE_KEYS, 90, True))
    a = sorted((r["sample_id"], r["sseqid"], r["count_proteins"], round(r["sum_proportion"], 12)) for r in abundance.collect())
    b = sorted((r["sample_id"], r["sseqid"], r["count_proteins"], round(r["sum_proportion"], 12)) for r in shuffled.collect())
    assert a == b


def test_exact_ninety_percent_is_kept_in_single_precision(spark):
    # Made-up read whose second hit scores exactly 90% of the best in 32-bit floats.
    df = spark.createDataFrame([("S", "r", "A", 123.4), ("S", "r", "B", 111.06), ("S", "r", "C", 111.0)], SCHEMA)
    kept = {r["sseqid"]: r["perc"] for r in weight_hits(df, SAMPLE_KEYS, 90, True).collect()}
    assert set(kept) == {"A", "B"}
    assert kept["B"] == 90.0
