"""The corpus pipeline from stored tables to packed sequences, over small invented documents."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row_key string, epoch int"
STAGES = dict(corpus_pipeline.STAGES)
TOXIC = "You are a stupid idiot and your worthless friends are pathetic losers."  # made up for this test


def _texts() -> dict[int | None, str | None]:
    rng = Random(8)
    words = ["river", "stone", "cloud", "bridge", "winter", "harbour", "lantern", "meadow", "copper", "violin"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(n))
    long = prose(9000)
    texts = {i: prose(rng.randint(60, 400)) for i in range(30)}
    texts |= {30: texts[3], 31: texts[3].replace(" ", "\n "), 32: long, 33: long + " end", 34: TOXIC, 35: "", 36: None}
    return texts


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i == 2 else "en", None if i == 5 else f"src{i % 3}", None, "x", "k", 1) for i, t in _texts().items()]
    rows += [rows[4], (None, "a row without an id", None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(34, 1, 1), (1, 1, 0), (None, 1, 1), (2, 1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _kept(spark, tables, stage) -> list:
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = STAGES[stage](spark, docs, tables)
    assert kept.schema.names == docs.schema.names
    return sorted((r["doc_id"] for r in kept.collect()), key=lambda i: (i is None, i))


def test_toxicity_drops_the_toxic_document_alone(spark, tables):
    ids = _kept(spark, tables, "toxicity")
    assert ids == sorted([*(i for i in _texts() if i != 34), 4]) + [None]


def test_exact_dedup_keeps_the_first_of_each_text(spark, tables):
    assert _kept(spark, tables, "exact_dedup") == [i for i in _texts() if i not in (30, 31, 36)] + [None]


def test_near_dedup_keeps_one_document_of_each_group(spark, tables):
    assert _kept(spark, tables, "near_dedup") == [i for i in _texts() if i not in (30, 31, 33, 36)] + [None]


def test_mixing_leaves_no_document_out(spark, tables):
    assert set(_kept(spark, tables, "mixing")) == {*_texts(), None}


def test_the_whole_run_packs_what_every_stage_kept(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r["doc_id"] for r in packed} == {i for i in _texts() if i not in (30, 31, 33, 34, 36)} | {None}
    used: dict[int, int] = {}
    for r in packed:
        used[r["sequence_id"]] = used.get(r["sequence_id"], 0) + r["length"]
        assert len(np.frombuffer(r["ids"], "<u4")) == r["length"]
    assert max(used.values()) <= 4096


def test_empty_tables_give_an_empty_result(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
