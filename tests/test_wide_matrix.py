"""Wide matrices read back exactly, whatever the number of columns."""

from __future__ import annotations

import os

import pytest

from metaprot.plans import export_jobs as ej
from metaprot.sources.wide_matrix import read_wide, write_wide
from tests.conftest import compare_with_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_export_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    compare_with_sql(ej.uniref50_matrix_export(spark, tables), ej.UNIREF50_MATRIX_EXPORT_SQL, tables)


@pytest.mark.parametrize("columns", [1, 3, 1000])
def test_cells_read_back_unchanged(spark, scratch_dir, columns):
    cells = [("reads", f"I{i}", f"U{u}", (i + 1) / (u + 7)) for i in range(5) for u in range(8) if (i * u) % 3 != 1]
    cells += [("reads", "I9", "u1", 0.0), ("assembled", "I1", "U5", 1e-300), ("assembled", "I0", "U7", 1 / 3)]
    table = spark.createDataFrame(cells, "type string, isolate string, id string, value double")
    path = os.path.join(scratch_dir, "matrix")
    write_wide(table, path, "id", columns)
    names, back = read_wide(spark, path, "id")
    assert sorted(map(tuple, back.collect())) == sorted(cells)
    assert sorted(map(tuple, names.collect())) == sorted({(c[0], c[2]) for c in cells})
    folder = os.path.join(path, "type=assembled", "block=0")
    file, = (f for f in os.listdir(folder) if f.endswith(".txt"))
    with open(os.path.join(folder, file)) as text:
        lines = text.read().splitlines()
    expected = ["#isolate\tU5\tU7", f"I0\t\t{1 / 3}", "I1\t1.0E-300\t"]
    assert lines == (expected if columns > 1 else [line.rsplit("\t", 1)[0] for line in expected])
