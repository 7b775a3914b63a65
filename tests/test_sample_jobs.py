"""Sample pipeline jobs against their SQL statements, on the scaled and the odd tables."""

from __future__ import annotations

import pytest

from metaprot.plans import sample_jobs as sj
from tests.conftest import compare_with_sql

CASES = [
    (sj.sample_abundance_build, sj.SAMPLE_ABUNDANCE_SQL),
    (sj.sample_hits_ingest, sj.SAMPLE_HITS_INGEST_SQL),
    (sj.hit_line_quarantine, sj.HIT_LINE_QUARANTINE_SQL),
    (sj.mapping_rate_per_sample, sj.MAPPING_RATE_PER_SAMPLE_SQL),
    (sj.best_hit_scores, sj.BEST_HIT_SCORES_SQL),
    (sj.hit_relative_scores, sj.HIT_RELATIVE_SCORES_SQL),
    (sj.kept_hits, sj.KEPT_HITS_SQL),
    (sj.weighted_hits, sj.WEIGHTED_HITS_SQL),
    (sj.sample_abundance_pair_fanout, sj.SAMPLE_ABUNDANCE_PAIR_FANOUT_SQL),
    (sj.read_keys, sj.READ_KEYS_SQL),
    (sj.abundance_table_load, sj.ABUNDANCE_TABLE_LOAD_SQL),
    (sj.pending_samples, sj.PENDING_SAMPLES_SQL),
    (sj.sample_abundance_incremental, sj.SAMPLE_ABUNDANCE_INCREMENTAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    rel = 1e-6 if job is sj.abundance_table_load else 1e-9
    compare_with_sql(job(spark, tables), sql, tables, rel=rel)


def test_quarantine_covers_invalid_lines(spark, odd):
    from tests.conftest import duck, rows_of

    q = sj.hit_line_quarantine(spark, odd)
    got = rows_of(q.select("file_path", "line_no", "line").toPandas(), ["file_path", "line_no", "line"])
    expected = duck(odd).execute(sj.HIT_LINE_QUARANTINE_KEYS_SQL).fetchall()
    assert sorted(got) == sorted(tuple(r) for r in expected)
    assert q.where("reason IS NULL OR reason = ''").count() == 0
