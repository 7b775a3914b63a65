"""Each corpus operator against a plain computation over small invented documents."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from metaprot.llm import repeated_passages
from metaprot.llm.content_sort import copy_groups, drop_exact_copies
from metaprot.llm.elias_fano import EliasFano
from metaprot.llm.harmonic_packing import CAPACITY, cut_lengths, pack_documents
from metaprot.llm.line_neighbourhood import drop_repeated_lines, one_edit_apart, repeated_lines
from metaprot.llm.line_quality import score_lines
from metaprot.llm.repeated_passages import WINDOW, remove_repeated_passages
from metaprot.llm.sharding import assign_shards
from metaprot.llm.simhash_pivots import drop_near_copies, fingerprint, near_copies, near_links
from metaprot.llm.source_mix import leaf_budgets, mix_sources
from metaprot.llm.token_archive import read_archive, read_document, write_archive
from metaprot.llm.toxicity import NEGATED, REPORTED, TARGETED, clause_weight, learn_insults, toxicity_score
from metaprot.llm.word_tokens import vocabulary_path, word_encoder

# The operators' own column names appear in the input as well, to show that they don't clash.
SCHEMA = "doc_id long, text string, lang string, source string, size long, kept string, position int, epoch string, row_key string"


def _texts() -> list[tuple[int | None, str | None]]:
    rng = Random(5)
    vocabulary = ["the", "of", "and", "River", "stone,", "größe", "Éclair", "don't", "x1", "moon.", "ñandú", "Σίσυφος", "ab|c"]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage = line(25)
    body = [line(rng.randint(1, 60)) + "\n" + line(rng.randint(8, 15)) for _ in range(30)]
    body += [body[0], body[0].replace("\n", " \t "), body[1] + " stone,", passage, line(30) + " " + passage, passage + "\n" + passage]
    body += ["", " \n\t ", "word", "he " * 50, "é x <|endoftext|> 'S", line(6000), line(10) + "\n" + line(10)]
    return [*enumerate(body), (None, body[2]), (None, None), (7, "another text"), (3, body[3]), (100, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if n % 3 else None, f"src{n % 4}", 1, "x", 2, "e", "k") for n, (i, t) in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def unique(docs):
    return docs.where("doc_id is not null").dropDuplicates(["doc_id"])


def _pairs(df) -> list[tuple]:
    return [(r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect()]


def test_shards_are_contiguous_and_balanced(docs):
    rows = assign_shards(docs, 4).collect()
    assert len(rows) == len(_texts())
    assert sorted((r["size"], r["text_crc32"]) for r in rows) == sorted(
        (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for _, t in _texts()
    )
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in {r["shard"] for r in rows}:
        mine = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / 4) <= largest
    ids = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))


def test_elias_fano_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [0], [7] * 300, np.sort(rng.integers(0, 10**12, 2000)), np.arange(1000)):
        coded = EliasFano(EliasFano.of(np.array(values, np.int64)).data)
        assert coded.values().tolist() == list(values)
        assert all(coded.select(i) == v for i, v in enumerate(values))
    with pytest.raises(IndexError):
        coded.select(1000)


def _true_ids(texts: list[str]) -> list[list[int]]:
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary_path())
    return [whole.encode(t, add_special_tokens=False).ids + [2] for t in texts]


def test_archive_holds_the_tokenizer_s_ids(spark, docs, scratch_dir):
    write_archive(docs, scratch_dir + "/archive", segment_ids=500)
    rows = sorted(read_archive(spark, scratch_dir + "/archive").collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    start = 0
    for r in rows:
        assert (r["start"], 4 * r["n_tokens"]) == (start, len(r["ids"]))
        start += r["n_tokens"]
    found = sorted((r["doc_id"] or -1, np.frombuffer(r["ids"], "<u4").tolist()) for r in rows)
    assert found == sorted((i or -1, ids) for (i, _), ids in zip(_texts(), _true_ids([t or "" for _, t in _texts()])))


def test_single_documents_are_found_in_an_archive(spark, docs, scratch_dir):
    path = scratch_dir + "/single-documents"
    write_archive(docs, path, segment_ids=200)
    for wanted in (0, 3, 7, 20, 41, 100, 5000, -1):
        texts = [t or "" for i, t in _texts() if i == wanted]
        found = [np.frombuffer(r["ids"], "<u4").tolist() for r in read_document(spark, path, wanted).collect()]
        assert sorted(found) == sorted(_true_ids(texts))


def test_ids_keep_to_the_case_of_special_tokens_and_marked_letters(spark):
    # Invented texts: special tokens in other cases, and capitals with a combining mark.
    texts = ["<|ENDOFTEXT|> a", "x<|EndOfText|>", "<|endoftext|>", "<|StartOfText|>y", "THE The the", "GRÖSSE Größe"]
    texts += [f"{c}{mark} {c.lower()}{mark}" for c, mark in zip("HJTWY", "\u0331\u030c\u0308\u030a\u030a")]
    encoded = word_encoder(spark)([t.encode() for t in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [ids[:-1] for ids in _true_ids(texts)]


def test_packing_places_every_id_once(unique):
    rows = pack_documents(unique).collect()
    true = {i: ids for (i, _), ids in zip(_pairs(unique), _true_ids([t for _, t in _pairs(unique)]))}
    made: dict[int, dict[int, list[int]]] = {}
    bins: dict[int, list] = {}
    for r in rows:
        made.setdefault(r["doc_id"], {})[r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["ids_crc32"] == zlib.crc32(r["ids"])
    assert {i: [x for s in sorted(p) for x in p[s]] for i, p in made.items()} == true
    for pieces in bins.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= CAPACITY


def test_cuts_add_up():
    for n in range(1, 10_000, 7):
        pieces = cut_lengths(n)
        assert sum(length for length, _ in pieces) == n
        assert all(length <= CAPACITY // share for length, share in pieces)


def test_exact_copies(docs):
    rows = copy_groups(docs).collect()
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups: dict[str, list] = {}
    for i, t in _texts():
        groups.setdefault(sha256(norm(t).encode()).hexdigest(), []).append(i)
    assert len(rows) == len(_texts())
    for digest, ids in groups.items():
        mine = [r for r in rows if r["text_sha256"] == digest]
        assert {(r["keep_id"], r["group_size"]) for r in mine} == {(min((i for i in ids if i is not None), default=None), len(ids))}
        assert sum(r["kept"] for r in mine) == 1
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(groups)


def _components(prints: list[int]) -> list[set[int]]:
    left, found = set(prints), []
    while left:
        todo = [left.pop()]
        group = set(todo)
        while todo:
            x = todo.pop()
            near = {y for y in left if (x ^ y).bit_count() <= 2}
            left -= near
            group |= near
            todo += near
        found.append(group)
    return found


def test_near_links_connect_what_brute_force_connects(spark):
    from metaprot.llm.components import connected_components

    rng = Random(2)
    prints = {rng.getrandbits(63) for _ in range(60)}
    for start in list(prints)[:6]:  # small groups and chains
        for _ in range(6):
            start ^= 1 << rng.randrange(63)
            prints.add(start)
    dense = rng.getrandbits(63)  # more than a cell's limit
    prints |= {dense ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)}
    roots = connected_components(near_links(spark.createDataFrame([(p,) for p in prints], "fp long")))
    got: dict[int, set[int]] = {}
    for r in roots.collect():
        got.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(sorted, got.values())) == sorted(sorted(c) for c in _components(list(prints)) if len(c) > 1)
    assert all(root == min(nodes) for root, nodes in got.items())


def test_fingerprints_are_majorities_over_shingle_hashes():
    for text in [t or "" for _, t in _texts()] + ["A b", "a B c", "x y z x y z x", "\x0b\x1c a\u00a0b"]:
        words = [w for w in re.split(rb"[\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode())) if w]
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode()) % 2**64 == expected


def test_near_copies(docs, unique):
    rows = near_copies(unique).collect()
    prints = {i: fingerprint(t.encode()) % 2**64 for i, t in _pairs(unique)}
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in rows} == prints
    groups = _components(list(prints.values()))
    lead = {p: min(i for i, q in prints.items() if q in g) for g in groups for p in g}
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: lead[p] for i, p in prints.items()}
    assert drop_near_copies(unique).count() == len(groups)
    assert drop_near_copies(docs).columns == docs.columns


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = [("a", "x", 10, 1.0), ("a", "y", 1000, 1.0), ("b", "z", 1000, 2.0)]
    supply = spark.createDataFrame(leaves, "domain string, source string, tokens long, weight double")
    got = {r["source"]: r["budget"] for r in leaf_budgets(supply, ["domain", "source"], 400, 2, 1.0).collect()}
    assert got == {"x": 20, "y": 180, "z": 200}
    got = {r["source"]: r["budget"] for r in leaf_budgets(supply, ["domain", "source"], 10**6, 2, 1.0).collect()}
    assert got == {"x": 20, "y": 2000, "z": 2000}


def test_mixture(docs):
    tree = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mix_sources(docs, tree, cover=True, epoch=None)
    assert mixed.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in mixed.collect()} == set(_texts())
    half = sum(len((t or "").split()) or 1 for _, t in _texts()) // 2
    assert 0 < mix_sources(docs, tree, total_tokens=half).count() < mixed.count()


def test_repeated_lines(unique):
    got = {r["doc_id"]: (r["n_lines"], r["copies"], r["near_copies"]) for r in repeated_lines(unique).collect()}
    seen: list[list[bytes]] = []
    for i, text in sorted(_pairs(unique)):
        n, copies, near = 0, [], []
        for k, line in enumerate(text.encode().split(b"\n")):
            if not (words := line.split()):
                continue
            n += 1
            if words in seen:
                copies.append(k)
                continue
            if any(max(len(words), len(s)) >= 5 and one_edit_apart(words, s) for s in seen):
                near.append(k)
            seen.append(words)
        assert got.get(i, (0, [], [])) == (n, copies, near)


def test_repeated_lines_are_dropped(spark):
    rows = [
        (0, "The first line has words.\nMenu\n\nMenu", 1), (1, "Menu\nThe first line had words.\nA new line.\n", 2),
        (2, None, 3), (3, "", 4), (4, "Menu", 5), (None, "Menu\nlast", 6),
    ]
    kept = drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string, gone int"))
    assert kept.columns == ["doc_id", "text", "gone"]
    assert {r["gone"]: (r["doc_id"], r["text"]) for r in kept.collect()} == {
        1: (0, "The first line has words.\nMenu\n"), 2: (1, "A new line.\n"),
        3: (2, None), 4: (3, ""), 5: (4, ""), 6: (None, "last"),
    }


def test_short_lines_repeat_up_to_one_word(spark):
    texts = [
        "Sign up for our free newsletter\nread the full story\nabout us", "Sign up for our newsletter\ncontact us",
        "read the full story here\nread the whole story", "Read all of it now\nSign up to our newsletter",
    ]
    rows = repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["near_copies"] for r in rows} == {0: [], 1: [0], 2: [0], 3: [1]}


def test_quality_counts_and_verdicts(spark):
    prose = "The river ran past the old mill and on to the sea where boats lay in the sun all day long. " * 1
    rows = [
        (0, prose + "Children came to watch."), (1, None), (2, "short text"), (3, (prose * 3)),
        (4, " | ".join("home news about shop help login cart map faq jobs press team blog more terms legal care".split() * 2)),
        (5, "\n".join([prose + "They sang."] + ["a | b | c | d"] * 2)),
    ]
    got = {r["doc_id"]: r for r in score_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["kept"] for i in range(6)] == [True, False, False, False, False, True]
    assert [got[i]["base_failed"] for i in range(6)] == [False, True, True, True, True, False]
    assert got[3]["n_repeat_words"] == got[3]["n_words"] and got[5]["n_dup_lines"] == 1 and got[5]["n_symbols"] == 6


@pytest.mark.parametrize("group", [repeated_passages.GROUP_PIECES, 2])
def test_repeated_passages(unique, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP_PIECES", group)
    seen, expected = set(), {}
    for i, text in sorted(_pairs(unique)):
        words = text.encode().split()
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            window = tuple(words[k : k + WINDOW])
            if window in seen:
                gone.update(range(k, k + WINDOW))
            seen.add(window)
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    rows = remove_repeated_passages(unique).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in rows} == expected


@pytest.mark.parametrize("batch", [1, 3, 100])
def test_subtrees_find_later_windows_however_rows_are_batched(monkeypatch, batch):
    monkeypatch.setattr(repeated_passages, "BATCH_PIECES", batch)
    words = [b"%d" % i for i in range(WINDOW + 3)]
    piece = lambda i, j: b" ".join(words[i : j + WINDOW])
    rows = [
        (None, 5, None, 8, 0, 4, 6),  # settled before
        *[(1, None, piece(i, 3), d, 0, i, 3) for d, i in enumerate([2, 0, 1])],
        *[(2, 7, None, d, 0, 5, 5) for d in range(7)],
        (2, 8, None, 3, 0, 6, 6),
        *[(3, None, b" ".join(words[::-1][:WINDOW]), 4, 0, 9, 9)] * 2,  # rows alike
    ]
    names = ["prefix", "label", "words", "at", "row_key", "first", "last"]
    types = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
    table = pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    found = [r for b in repeated_passages.grow_subtrees(iter(table.to_batches(2))) for r in b.to_pylist()]
    later = sorted((r["at"], k) for r in found for k in range(r["first"], r["last"] + 1))
    assert later == sorted([(8, 4), (8, 5), (8, 6), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), *[(d, 5) for d in range(1, 7)]])


def test_clauses_weigh_insults_by_what_surrounds_them():
    insult, target, no, said = ("i", 1.0), ("t", 0.0), ("n", 0.0), ("r", 0.0)
    assert clause_weight([no, insult]) < clause_weight([insult]) < clause_weight([target, insult])
    assert clause_weight([said, insult]) < clause_weight([insult])
    assert clause_weight([("h", 1.0)]) == 0 < clause_weight([("h", 1.0), target])


@pytest.mark.parametrize("clause, factors", [
    ("i", [1]), ("ti", [TARGETED]), ("is", [TARGETED]), ("ni", [NEGATED]), ("in", [1]), ("ri", [REPORTED]), ("ir", [1]),
    ("nii", [NEGATED, 1]), ("rii", [REPORTED, REPORTED]), ("rnti", [REPORTED * NEGATED * TARGETED]),
    ("h", []), ("th", [1]), ("ht", [TARGETED]), ("hs", [1]), ("oh", [TARGETED]), ("sho", [TARGETED]), ("nhi", [NEGATED]),
    ("nhti", [NEGATED * TARGETED, TARGETED]), ("tnr", []), ("", []),
])
def test_clause_weights_follow_from_the_order_of_symbols(clause, factors):
    assert clause_weight([(c, 1.0) for c in clause]) == pytest.approx(sum(factors))


def test_toxicity_learns_what_marks_toxic_texts(spark):
    rng = Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    # "grumpf..." is an insult made up for this test.
    rows = [(i, " ".join(word() for _ in range(30)) + (f" grumpf{word()}." if i % 4 == 0 else "."), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    score = toxicity_score(learn_insults(docs, docs.select("doc_id", "toxic").where("doc_id < 100")))
    assert all((r["s"] >= 0.5) == bool(r["toxic"]) for r in docs.withColumn("s", score("text")).collect())


def test_insults_count_whatever_marks_surround_them(spark):
    # Invented insults; the last two texts differ in where the first clause ends.
    texts = ["You scum***", "you idiot###", 'He said no. "You idiot!"', "Tu parles d'idiot", "he is not here!\" idiot you", "he is not here idiot you"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id int, text string").orderBy("doc_id")
    scores = [r["s"] for r in docs.select(toxicity_score({})("text").alias("s")).collect()]
    assert min(scores[:5]) >= 0.5 > scores[5]


def test_single_unconfirmed_words_do_not_make_a_text_toxic(spark):
    filler = "The river ran past the old mill and on to the sea. " * 6
    clean = ["The garbage is collected on Monday.", "La basura sale el lunes.", "In winter they burn wood.", (filler + "Put the trash out. ") * 20]
    toxic = ["You are garbage.", "I will kill you.", "Ich werde dich umbringen.", "Idiot! Moron! Scum!", filler * 20 + "You are trash."]  # made up for this test
    docs = spark.createDataFrame([*enumerate(clean + toxic)], "doc_id int, text string").orderBy("doc_id")
    scores = [r["s"] for r in docs.select(toxicity_score({})("text").alias("s")).collect()]
    assert [s >= 0.5 for s in scores] == [False] * len(clean) + [True] * len(toxic)
    assert docs.where("doc_id = 3").select(toxicity_score({"trash": 5.0})("text")).first()[0] > 0.9


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.limit(0)
    write_archive(none, scratch_dir + "/archive")
    results = [
        assign_shards(none, 4), read_archive(spark, scratch_dir + "/archive"), near_copies(none), copy_groups(none),
        pack_documents(none), mix_sources(none, {"source": F.col("source")}, cover=True), repeated_lines(none),
        score_lines(none), remove_repeated_passages(none), drop_exact_copies(none),
        none.where(toxicity_score(learn_insults(none, none.selectExpr("doc_id", "1 AS toxic")))("text") < 0.5),
    ]
    assert [r.count() for r in results] == [0] * len(results)
