"""Shared fixtures: one local Spark session and helpers to compare jobs with SQL statements of their results."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from metaprot.session import local_session

TABLES = [
    "sample_hits",
    "hit_lines",
    "sample_files",
    "assembled_hits",
    "read_hits",
    "fasta_lines",
    "fastq_lines",
    "id_mapping",
    "taxon_lineage",
    "search_requests",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="metaprot-tests-")
    session = local_session(
        "metaprot-tests",
        cores="*",
        shuffle_partitions=8,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")},
    )
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="metaprot-run-")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9):
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} expected"
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, e)
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, e)
            else:
                assert x == y, (a, e)


def compare_with_sql(df, sql: str, tables_dir: str, rel: float = 1e-9):
    cols = df.columns
    actual = rows_of(df.toPandas(), cols)
    expected_pdf = duck(tables_dir).execute(sql).df()
    assert list(expected_pdf.columns) == cols, (list(expected_pdf.columns), cols)
    expected = rows_of(expected_pdf, cols)
    assert_same_rows(actual, expected, rel=rel)
    return actual
