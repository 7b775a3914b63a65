"""Benchmark overlap, vector codes and hard negatives against plain computations over small invented rows."""

from __future__ import annotations

import math
import re
from random import Random

import numpy as np
import pytest

from metaprot.llm import benchmark_overlap, hard_negatives
from metaprot.llm.benchmark_overlap import benchmark_passages
from metaprot.llm.vector_codes import compress_vectors, nearest

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER))


def _invented_texts() -> tuple[list[tuple], list[tuple]]:
    rng = Random(3)
    vocabulary = ["the", "The", "of", "River", "größe", "Éclair", "ÉCLAIR", "don't", "x1", "İstanbul", "ΣΑΣ", "K", "k", "moon."]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([10, 25, 40, 9, 3, 2, 1, 12, 30])]
    items += [(9, items[1][1]), (1, text(14)), (None, text(15)), (10, None), (11, ""), (12, " ... "), (13, "unseen words only here")]
    docs = [(i, text(rng.randint(0, 80))) for i in range(40)]
    docs += [(40 + i, f"{text(5)} {t} {text(5)}") for i, (_, t) in enumerate(items)]
    docs += [(70, items[2][1].upper()), (71, items[1][1].replace(" ", "\n--")), (72, None), (73, ""), (74, "?!"), (75, items[1][1] * 3)]
    docs += [(None, items[1][1]), (None, None), (3, items[1][1]), docs[3], (76, "filler " * 300_000 + items[8][1])]
    return docs, items


def _covered(text: str | None, items: list[tuple], size: int = 10) -> tuple[int, set[int], list[str]]:
    words, hit, ids = _words(text), set(), set()
    for item, passage in items:
        wanted = _words(passage)
        for i in range(max(1, len(wanted) - size + 1) if wanted else 0):
            window = wanted[i : i + size]
            for j in range(len(words) - len(window) + 1):
                if words[j] == window[0] and words[j : j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    ids.add(item)
    return len(words), hit, sorted(str(i) for i in ids - {None})


@pytest.mark.parametrize("block", [100_000, 20])
def test_benchmark_passages_match_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(benchmark_overlap, "BLOCK", block)
    docs, items = _invented_texts()
    table = spark.createDataFrame([(*d, "x", 1, 2) for d in docs], "doc_id long, text string, words string, place int, start int")
    found = benchmark_passages(table.repartition(4), spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, length int"))
    got = [
        (r["doc_id"], r["n_words"], sorted(p for s in r["spans"] for p in range(s["start"], s["end"])), r["items"])
        for r in found.collect()
    ]
    expected = []
    for doc_id, text in docs:
        n, hit, ids = _covered(text, items)
        expected.append((doc_id, n, sorted(hit), ids))
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(expected, key=order)
    assert all(a["end"] < b["start"] for r in found.collect() for a, b in zip(r["spans"], r["spans"][1:]))


def test_benchmark_passages_of_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    assert benchmark_passages(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert [(r["n_words"], r["spans"], r["items"]) for r in benchmark_passages(some, items).collect()] == [(3, [], [])]


def _invented_vectors(n: int, size: int) -> list[tuple]:
    """Smooth vectors, a third of them alike, with broken ones among them."""
    rng = np.random.default_rng(2)
    smooth = np.cumsum(rng.normal(0, 0.1, (n, size)), 1)
    smooth[::3] = smooth[0]
    rows = [(i, [float(x) for x in v], int(rng.integers(3)) if i % 11 else None) for i, v in enumerate(smooth)]
    return rows + [
        (n, None, 1), (n + 1, [math.nan] * size, 1), (n + 2, [math.inf] + [0.0] * (size - 1), 1),
        (n + 3, [None] + [0.0] * (size - 1), 1), (n + 4, [1.0], 1), (n + 5, [1e30, -1e30] + [0.0] * (size - 2), 2),
    ]


def _usable(rows: list[tuple], size: int) -> list[tuple]:
    return [r for r in rows if r[1] and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])]


@pytest.mark.parametrize("scale", [50, 100_000])
@pytest.mark.parametrize("width", [1, 5, 16])
def test_nearest_entries_match_all_distances(scale, width):
    rng = np.random.default_rng(width)
    walk = np.cumsum(rng.integers(-scale, scale, (700, width)), 1)
    parts, entries = walk[:500], np.r_[walk[500:], walk[500:510]]
    distances = ((parts[:, None] - entries[None]) ** 2).sum(2)
    entry, distance = nearest(parts, entries)
    assert entry.tolist() == distances.argmin(1).tolist()
    assert distance.tolist() == distances.min(1).tolist()


@pytest.mark.parametrize("n, size", [(600, 16), (40, 10)])
def test_vector_codes_match_plain_rounds(spark, n, size):
    rows = _invented_vectors(n, size)
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, label int, part int, error int")
    coded, books = compress_vectors(table.repartition(5), rounds=2)

    kept = _usable(rows, size)
    width = -(-size // 4)
    whole = np.clip(np.floor(np.array([r[1] for r in kept]) * 1024), -(2**20), 2**20).astype(np.int64)
    parts = np.pad(whole, ((0, 0), (0, 4 * width - size))).reshape(-1, 4, width)
    expected = parts[:256].copy()
    distances = lambda p: ((parts[:, None, p] - expected[None, :, p]) ** 2).sum(2)
    for _ in range(2):
        chosen = [distances(p).argmin(1) for p in range(4)]
        for p in range(4):
            for e in set(chosen[p].tolist()):
                mine = parts[chosen[p] == e, p]
                expected[e, p] = mine.sum(0) // len(mine)
    assert books.tolist() == expected.transpose(1, 0, 2).tolist()
    codes = np.stack([distances(p).argmin(1) for p in range(4)], 1).tolist()
    errors = sum(distances(p).min(1) for p in range(4)).tolist()
    got = {r["vec_id"]: (r["label"], r["codes"], r["error"]) for r in coded.collect()}
    assert got == {r[0]: (r[2], c, e) for r, c, e in zip(kept, codes, errors)}


def test_vector_codes_without_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows in ([], [(1, None, 1), (2, [math.nan], 1)]):
        coded, books = compress_vectors(spark.createDataFrame(rows, schema))
        assert coded.count() == 0 and books.size == 0


def _plain_negatives(rows: list[tuple], size: int, every: int) -> list[tuple]:
    rows = list({(r[0], tuple(r[1]), r[2]): r for r in _usable(rows, size) if r[0] is not None and r[2] is not None}.values())
    whole = np.clip(np.floor(np.array([r[1] for r in rows]) * 256), -(2**20), 2**20).astype(np.int64)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    found = []
    for a in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            found += [tuple(map(int, (ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]))) for k, i in enumerate(inside[:5])]
    return sorted(found)


@pytest.mark.parametrize("block", [1024, 9])
def test_hard_negatives_match_a_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = _invented_vectors(400, 8)
    rows += [rows[3], rows[20], (None, rows[5][1], 1)]
    schema = "vec_id long, embedding array<float>, label int, score int, rank int"
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], schema).repartition(6)
    single = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    found = hard_negatives.hard_negatives(table, table.where("vec_id % 10 = 0"))
    expected = _plain_negatives(single, 8, 10)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_without_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    one = spark.createDataFrame([(1, [1.0], 1)], empty.schema)
    for rows, anchors in ((empty, empty), (one, empty), (empty, one), (one, one)):
        assert hard_negatives.hard_negatives(rows, anchors).count() == 0
