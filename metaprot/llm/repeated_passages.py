"""Remove word passages that occur earlier in the corpus, through prefix-partitioned suffix trees.

The suffix tree over all words of a corpus has an internal node for each word sequence that
occurs twice. Only nodes at depth ``WINDOW`` or more matter: their suffixes start passages
that long which repeat. The tree is grown in parts, one for each prefix:

1. Count the suffixes under each prefix of ``PREFIX`` words. A window stands under only one of
   its prefixes, the one with the smallest hash. Equal windows pick equal prefixes, so a window
   whose prefix occurs once cannot repeat. About one word in seven carries such a prefix.
2. Send the words of the other suffixes to the task that grows their prefix's subtree.
   Neighbouring suffixes mostly share their prefix and travel as one piece of text.
3. A prefix with more than ``GROUP_PIECES`` pieces, too many for one subtree, is lengthened to the
   whole window. Such a group is a single node, known by a 128-bit hash, and needs no words.

Before the second shuffle, each task settles what repeats among its own documents, so a passage that
a third of all documents share reaches its subtree about once from each batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaprot.llm.rows import row_key

if TYPE_CHECKING:
    import numpy as np
    import pyarrow as pa

WINDOW = 20
PREFIX = 8
#: Words that a task gathers before it passes on what it has under each node.
BATCH_WORDS = 2_000_000
#: Pieces of text, of 32 words at most, that one subtree may hold.
GROUP_PIECES = 50_000
#: Pieces that a task reads before it grows the subtrees of all their groups.
BATCH_PIECES = 50_000
LAST_ID = 2**63 - 1


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` items."""
    import numpy as np

    n = max(0, len(hashes) - length + 1)
    found = np.zeros(n, np.uint64)
    for i in range(length):
        found = found * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    found ^= found >> np.uint64(32)
    return found * np.uint64(0xD6E8FEB86659FD93)


def suffixes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window of a text: its smallest prefix's hash and place, and its own hash."""
    import numpy as np
    from xxhash import xxh3_64_intdigest

    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    prefixes, labels = run_hashes(hashes, PREFIX), run_hashes(hashes, WINDOW)
    smallest, place = prefixes[: len(labels)].copy(), np.arange(len(labels))
    for i in range(1, WINDOW - PREFIX + 1):
        other = prefixes[i : i + len(labels)]
        less = other < smallest
        np.copyto(smallest, other, where=less)
        np.copyto(place, np.arange(i, i + len(labels)), where=less)
    return smallest, place, labels


def texts_by_key(docs: DataFrame) -> DataFrame:
    """``at, row_key, text``: null ids stand last."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("at"),
        row_key().alias("row_key"),
        F.col("text").cast("binary").alias("text"),
    )


def gather_prefixes(batches: Iterator) -> Iterator:
    """One row for each prefix that stands for a window, with the documents that have it."""
    import numpy as np
    import pyarrow as pa

    found, owners, held = [], [], 0

    def flush() -> pa.RecordBatch:
        prefix = np.concatenate(found)
        doc = np.repeat(np.arange(len(owners)), [len(f) for f in found])
        order = np.argsort(prefix, kind="stable")
        prefix, doc = prefix[order], doc[order]
        starts = np.flatnonzero(np.r_[True, prefix[1:] != prefix[:-1]])
        at, key = np.array(owners, np.int64).T
        documents = pa.StructArray.from_arrays([pa.array(at[doc]), pa.array(key[doc])], ["at", "row_key"])
        lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(prefix)].astype(np.int32)), documents)
        by_doc = np.argsort(doc[starts], kind="stable")  # neighbours alike: the shuffle compresses them
        return pa.RecordBatch.from_arrays(
            [pa.array(prefix[starts[by_doc]].view(np.int64)), lists.take(pa.array(by_doc))], ["prefix", "owners"]
        )

    for batch in batches:
        for at, key, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = (text or b"").split()
            if len(words) < WINDOW:
                continue
            smallest, place, _ = suffixes(words)
            found.append(smallest[np.r_[True, place[1:] != place[:-1]]])
            owners.append((at, key))
            held += len(words)
            if held >= BATCH_WORDS:
                yield flush()
                found, owners, held = [], [], 0
    if found:
        yield flush()


def gather_suffixes(batches: Iterator) -> Iterator:
    """Pieces of text for the subtrees: each stands for the windows ``first`` to ``last`` of a document.

    Of pieces alike in one batch, only the earliest goes to its subtree. The others are settled:
    they have no ``prefix``, and a ``label`` that spreads them over all tasks.
    """
    import numpy as np
    import pyarrow as pa

    nodes: dict[tuple, tuple] = {}
    settled, held = [], 0

    def flush() -> pa.RecordBatch:
        rows = [(*node, *place) for node, place in nodes.items()]
        rows += [(None, place[0] ^ place[2], None, *place) for place in settled]
        types = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
        names = ["prefix", "label", "words", "at", "row_key", "first", "last"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for at, key, text, prefixes, crowded in zip(*(c.to_pylist() for c in batch.columns)):
            if not prefixes:
                continue
            words = text.split()
            smallest, place, labels = suffixes(words)
            smallest, labels = smallest.view(np.int64), labels.view(np.int64)
            alone = np.isin(smallest, np.array(crowded, np.int64))
            first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]] | alone)
            last = np.r_[first[1:], len(place)] - 1
            shared = np.isin(smallest[first], np.array(prefixes, np.int64))
            first, last = first[shared], last[shared]
            columns = (smallest[first], labels[first], alone[first], first, last)
            for prefix, label, whole, i, j in zip(*(c.tolist() for c in columns)):
                node = (prefix, label, None) if whole else (prefix, None, b" ".join(words[i : j + WINDOW]))
                here = (at, key, i, j)
                other = nodes.setdefault(node, here)
                if other == here:  # rows alike in id and text
                    continue
                nodes[node], later = min(here, other), max(here, other)
                if settled and settled[-1][:2] == later[:2] and settled[-1][3] + 1 == later[2]:
                    later = (*settled.pop()[:3], later[3])
                settled.append(later)
            held += len(words)
            if held >= BATCH_WORDS and nodes:
                yield flush()
                nodes, settled, held = {}, [], 0
    if nodes:
        yield flush()


def deep_nodes(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow the subtrees over all windows of some pieces of text, down to depth ``WINDOW``.

    Returns for each window its piece, its place there, and the number of its node. Suffixes
    that agree in their first 2, 4, 8, 16 and at last ``WINDOW`` words share a node at that depth; each
    level follows from the one above it, by comparing words and not hashes.
    """
    import numpy as np
    import pandas as pd
    import pyarrow.compute as pc

    words = pc.split_pattern(pieces, " ")
    sizes = pc.list_value_length(words).to_numpy().astype(np.int64)
    node, depth = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64), 1
    while depth < WINDOW:
        step = min(depth, WINDOW - depth)
        node = pd.factorize(node[:-step] * (node.max() + 1) + node[step:])[0]
        depth += step
    windows = sizes - WINDOW + 1
    piece = np.repeat(np.arange(len(sizes)), windows)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    return piece, place, node[(np.cumsum(sizes) - sizes)[piece] + place]


def later_windows(rows: pa.Table) -> pa.RecordBatch:
    """Runs of windows that are not the first under their node; ``rows`` hold whole groups, in order."""
    import numpy as np
    import pandas as pd
    import pyarrow as pa
    import pyarrow.compute as pc

    names = ["at", "row_key", "first", "last"]
    settled = rows.filter(pc.is_null(rows["prefix"])).select(names)
    rows = rows.filter(pc.is_valid(rows["prefix"]))
    found = [settled]
    for part in (rows.filter(pc.is_null(rows["label"])), rows.filter(pc.is_valid(rows["label"]))):
        if not part.num_rows:
            continue
        at, key, start = (part[c].to_numpy() for c in names[:3])
        if part["label"].null_count:
            piece, place, node = deep_nodes(part["words"].combine_chunks())
        else:  # a prefix as long as the window is a node by itself
            piece, place = np.arange(part.num_rows), np.zeros(part.num_rows, np.int64)
            prefix, label = part["prefix"].to_numpy(), part["label"].to_numpy()
            node = np.cumsum(np.r_[False, (prefix[1:] != prefix[:-1]) | (label[1:] != label[:-1])])
        place = start[piece] + place
        node, kinds = pd.factorize(node)
        heads = np.empty(len(kinds), np.int64)
        heads[node[::-1]] = np.arange(len(node))[::-1]  # the first of each node is written last
        head = heads[node]
        later = (place != place[head]) | (at[piece] != at[piece[head]]) | (key[piece] != key[piece[head]])
        piece, place = piece[later], place[later]
        opens = np.r_[True, (np.diff(piece) != 0) | (np.diff(place) != 1)][: len(piece)]
        closes = np.r_[opens[1:], True][: len(piece)]
        owner = piece[opens]
        found.append(pa.table([at[owner], key[owner], place[opens], place[closes]], names))
    return pa.concat_tables(found).combine_chunks()


def grow_subtrees(batches: Iterator) -> Iterator:
    """Windows that occur earlier, from pieces sorted by group and then by place in the corpus."""
    import pyarrow as pa
    import pyarrow.compute as pc

    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, new]) if held else new
        if held.num_rows < BATCH_PIECES:
            continue
        prefix, label = held["prefix"][-1], held["label"][-1]
        if not prefix.is_valid:
            yield from later_windows(held).to_batches()
            held = None
            continue
        same = pc.equal(held["prefix"], prefix)
        same = pc.and_(same, pc.equal(held["label"], label) if label.is_valid else pc.is_null(held["label"]))
        cut = pc.index(same, True).as_py()
        # The last group may go on. Of a single node, its first window is all that later ones need.
        yield from later_windows(held if label.is_valid else held.slice(0, cut)).to_batches()
        held = held.slice(cut, 1) if label.is_valid else held.slice(cut)
    if held:
        yield from later_windows(held).to_batches()


def remove_words(batches: Iterator) -> Iterator:
    """Texts without the words that the given windows cover."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            words = (text or b"").split()
            n_words.append(len(words))
            if runs:
                first, last = np.array([(r["first"], r["last"]) for r in runs]).T
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, first, 1)
                np.add.at(cover, last + WINDOW, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(cover)[:-1] == 0)]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode())
        columns = [batch.column("at"), batch.column("row_key"), *map(pa.array, (n_words, n_removed)),
                   pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["at", "row_key", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word covered by a window of ``WINDOW`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further up in the same one. All
    windows are judged on the input. Words are separated by ASCII white space.

    Returns ``doc_id, row_key, n_words, n_removed, kept_text`` for each row, the kept words
    joined by single spaces. A null text counts as empty. ``doc_id`` must be an integer; rows
    with equal ids are ordered by ``row_key``, null ids come last, and rows alike in id and
    text count as one document. Other columns are ignored.
    """
    texts, keys = texts_by_key(docs), ["at", "row_key"]
    nodes = texts.mapInArrow(gather_prefixes, "prefix long, owners array<struct<at: long, row_key: long>>")
    pieces = F.sum(F.size("owners")).over(Window.partitionBy("prefix"))  # a row from each batch of documents
    crowded = F.when(F.col("pieces") > GROUP_PIECES, F.col("prefix"))
    shared = (
        nodes.withColumn("pieces", pieces).where("pieces > 1")
        .select("prefix", crowded.alias("crowded"), F.explode(F.array_distinct("owners")).alias("owner"))
        .groupBy("owner.at", "owner.row_key")
        .agg(F.collect_list("prefix").alias("prefixes"), F.collect_list("crowded").alias("crowded"))
    )
    place = "at long, row_key long, first long, last long"
    runs = (
        texts.join(shared, keys, "left").select(*keys, "text", "prefixes", "crowded")
        .mapInArrow(gather_suffixes, f"prefix long, label long, words binary, {place}")
        .repartition("prefix", "label").sortWithinPartitions("prefix", "label", *keys, "first")
        .mapInArrow(grow_subtrees, place)
        .groupBy(*keys).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )
    return texts.join(runs, keys, "left").select(*keys, "text", "runs").mapInArrow(
        remove_words, "at long, row_key long, n_words long, n_removed long, kept_text string"
    ).withColumn("doc_id", F.when(F.col("at") != LAST_ID, F.col("at"))).select(
        "doc_id", "row_key", "n_words", "n_removed", "kept_text"
    )
