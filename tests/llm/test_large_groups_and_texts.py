"""Corpus operators where one group holds a third of all rows, and on texts of several megabytes."""

from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from metaprot.llm.benchmark_overlap import benchmark_passages
from metaprot.llm.content_sort import copy_groups
from metaprot.llm.harmonic_packing import pack_documents
from metaprot.llm.line_neighbourhood import repeated_lines
from metaprot.llm.line_quality import score_lines
from metaprot.llm.repeated_passages import remove_repeated_passages
from metaprot.llm.rows import join_groups
from metaprot.llm.sharding import assign_shards
from metaprot.llm.simhash_pivots import near_copies
from metaprot.llm.source_mix import mix_sources
from metaprot.llm.token_archive import read_archive, write_archive
from metaprot.llm.toxicity import toxicity_score

SCHEMA = "doc_id long, text string"


def test_groups_join_like_any_others(spark):
    keys = ["all"] * 200 + ["some"] * 90 + [f"k{i % 150}" for i in range(310)]
    rows = spark.createDataFrame([*zip(keys, range(600))], "key string, place int").repartition(6)
    groups = spark.createDataFrame([*Counter(keys).items()], "key string, n long")
    joined = join_groups(rows, groups, ["key"], "n", len(keys))
    assert sorted(map(tuple, joined.select("place", "key", "n").collect())) == [
        (i, k, keys.count(k)) for i, k in enumerate(keys)
    ]


def test_a_text_with_a_third_of_all_rows(spark):
    rng = Random(8)
    line = lambda n: " ".join(rng.choice("river stone moon cloud tree lake road hill".split()) for _ in range(n))
    common = line(30) + "\n" + line(12)
    texts = [common if i % 3 == 1 else f"{line(25)} {i}" for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], SCHEMA).repartition(7)
    first = {i: texts.index(t) for i, t in enumerate(texts)}
    copies = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in copy_groups(docs).collect()}
    assert copies == {i: (f, texts.count(texts[i]), f == i) for i, f in first.items()}
    near = {r["doc_id"]: r["component_id"] for r in near_copies(docs).collect()}
    assert {near[i] for i in range(1, 300, 3)} == {near[1]} and near[1] <= 1
    lines = {r["doc_id"]: r["copies"] for r in repeated_lines(docs).collect()}
    assert lines == {i: [0, 1] if i % 3 == 1 and i > 1 else [] for i in range(300)}


def _edits(a: list[str], b: list[str]) -> int:
    """The edit distance of two lists of words, by the whole table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_near_lines_have_an_edit_distance_of_one(spark):
    rng = Random(3)
    lines = [[rng.choice("abcd") for _ in range(rng.randint(3, 9))] for _ in range(250)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], SCHEMA)
    found = {r["doc_id"]: (len(r["copies"]), len(r["near_copies"])) for r in repeated_lines(docs).collect()}
    for i, words in enumerate(lines):
        copy = words in lines[:i]
        near = any(max(len(words), len(o)) >= 5 and _edits(words, o) == 1 for o in lines[:i])
        # A later copy is listed as one; whether its first occurrence is near another counts there.
        assert found[i] == (int(copy), int(near and not copy)), i


def test_quality_counts_match_plain_ones(spark):
    rng = Random(4)
    word = lambda: rng.choice(["größe", "a|b", "ñ", "x", "<p>", "#1", "Σ&", "don't"])
    texts = ["\n".join(" ".join(word() for _ in range(rng.choice([0, 1, 2, 9, 9]))) for _ in range(rng.randint(1, 12))) for _ in range(40)]
    texts += [t + "\n" + t for t in texts[:10]] + ["a b\x1cc \x0b d", "\n\n", ""]
    for r in score_lines(spark.createDataFrame([*enumerate(texts)], SCHEMA)).collect():
        text = texts[r["doc_id"]]
        words = text.translate({c: " " for c in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(twice)
        )
        assert r["base_failed"] == (len(words) < 20 or 100 * len(twice) > 30 * len(words))


def test_each_source_gives_whole_passes_and_a_part_of_the_next(spark):
    sizes = {"a": 100, "b": 100, "c": 6}  # documents of 7 words each
    rows = [(i, " ".join(["word"] * 7), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, SCHEMA + ", source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 1.0)], "source string, weight double")
    mix = lambda seed: mix_sources(docs, {"source": F.col("source")}, total_tokens=400, weights=weights, seed=seed).collect()
    mixed = mix(1)
    uses = {s: Counter(r["doc_id"] for r in mixed if r["source"] == s) for s in sizes}
    # Budgets are 100, 200 and 100 words: the last document may pass them.
    assert {s: sum(n.values()) for s, n in uses.items()} == {"a": 15, "b": 29, "c": 15}
    assert set(uses["a"].values()) == set(uses["b"].values()) == {1}
    assert sorted(uses["c"].values()) == [2, 2, 2, 3, 3, 3]
    assert sorted(mix(1)) == sorted(mixed) and sorted(mix(2)) != sorted(mixed)


@pytest.fixture(scope="module")
def long_texts(spark):
    rng = Random(6)
    vocabulary = [f"{a}{b}" for a in "river stone moon größe cloud tree".split() for b in range(500)]
    words = [rng.choice(vocabulary) for _ in range(450_000)]
    text = "\n".join(" ".join(words[i : i + 90]) for i in range(0, len(words), 90))
    assert len(text.encode()) > 3_000_000
    return text, words, spark.createDataFrame([(0, text), (1, "short"), (2, text)], SCHEMA).repartition(3).cache()


def test_long_texts_are_compared_whole(long_texts):
    text, words, docs = long_texts
    assert {r["doc_id"]: r["keep_id"] for r in copy_groups(docs).collect()} == {0: 0, 1: 1, 2: 0}
    assert {r["doc_id"]: r["component_id"] for r in near_copies(docs).collect()} == {0: 0, 1: 1, 2: 0}
    assert {r["doc_id"]: len(r["copies"]) for r in repeated_lines(docs).collect()} == {0: 0, 1: 0, 2: text.count("\n") + 1}
    left = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in remove_repeated_passages(docs).collect()}
    assert left == {0: (len(words), 0), 1: (1, 0), 2: (len(words), len(words))}
    assert {r["doc_id"]: r["n_words"] for r in score_lines(docs).collect()} == {0: len(words), 1: 1, 2: len(words)}


def test_long_texts_are_written_whole(spark, long_texts, scratch_dir):
    text, words, docs = long_texts
    shards = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in assign_shards(docs, 2).collect()}
    assert shards[2] == (len(text.encode()) + 16, zlib.crc32(text.encode()))
    write_archive(docs, scratch_dir + "/archive")
    stored = {r["doc_id"]: r for r in read_archive(spark, scratch_dir + "/archive").collect()}
    assert stored[0]["ids"] == stored[2]["ids"] and stored[2]["start"] == stored[0]["n_tokens"] + stored[1]["n_tokens"]
    packed = pack_documents(docs).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in packed} == {i: r["n_tokens"] for i, r in stored.items()}


def test_long_texts_are_searched_whole(spark, long_texts):
    _, words, docs = long_texts
    items = spark.createDataFrame([("last", " ".join(words[-12:])), ("none", "river " * 12)], "item_id string, text string")
    found = {r["doc_id"]: r for r in benchmark_passages(docs, items).collect()}
    assert [(s["start"], s["end"]) for s in found[2]["spans"]] == [(len(words) - 12, len(words))]
    assert found[2]["items"] == ["last"] and not found[1]["items"]
    # An insult made up for the test.
    insulted = docs.withColumn("text", F.concat("text", F.lit("\nYou are a worthless idiot, you stupid idiot.")))
    score = toxicity_score({})("text")
    assert all(r["s"] < 0.5 for r in docs.select(score.alias("s")).collect())
    assert all(r["s"] >= 0.5 for r in insulted.select(score.alias("s")).collect())
