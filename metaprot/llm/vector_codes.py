"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Nearest entries are found in whole numbers only. Parts and entries go through an integer
Walsh-Hadamard transform, which multiplies every squared distance by the same factor and
moves most of a smooth part's weight to its slowly changing coefficients. Squared differences
are added up in that order (by sequency, the number of sign changes), and entries that
are already farther away than a known one are dropped as soon as few enough remain.

The codebooks are the only thing that leaves the tasks: sums and counts per entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

if TYPE_CHECKING:
    import numpy as np

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Larger components count as this, so that sums of squares fit 64 bits.
LARGEST = 2**20
#: Coefficients added between two looks at which entries remain.
STEP = 4
#: Vectors compared with all entries at a time: their distances fit a processor's cache.
GROUP = 128


def usable(vector: str = "embedding") -> Column:
    """Whether a vector is there and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def to_parts(vectors: np.ndarray) -> np.ndarray:
    """Scaled whole numbers, cut into ``PARTS`` equal stretches: vector, part, position."""
    import numpy as np

    whole = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    width = -(-whole.shape[1] // PARTS)
    return np.pad(whole, ((0, 0), (0, width * PARTS - whole.shape[1]))).reshape(-1, PARTS, width)


def by_sequency(parts: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform along the last axis, fewest sign changes first."""
    import numpy as np

    def transform(x: np.ndarray) -> np.ndarray:
        half = 1
        while half < x.shape[-1]:
            pairs = x.reshape(*x.shape[:-1], -1, 2, half)
            first, second = pairs[..., 0, :], pairs[..., 1, :]
            x = np.stack([first + second, first - second], -2).reshape(x.shape)
            half *= 2
        return x

    size = 1 << max(0, parts.shape[-1] - 1).bit_length()
    waves = transform(np.eye(size, dtype=np.int64))
    order = np.argsort((np.diff(waves, axis=0) != 0).sum(0), kind="stable")
    return transform(np.pad(parts, [(0, 0)] * (parts.ndim - 1) + [(0, size - parts.shape[-1])]))[..., order]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the nearest row of ``entries`` (the first of equals) and its squared distance."""
    import numpy as np

    x, c = by_sequency(parts), by_sequency(entries)
    size = x.shape[1]
    reach = int(np.abs(x).max(initial=0) + np.abs(c).max(initial=0))
    small = np.int32 if size * reach * reach < 2**31 else np.int64
    x, c = x.astype(small), np.ascontiguousarray(c.T.astype(small))
    found = [_nearest_of_group(x[i : i + GROUP], c) for i in range(0, len(x), GROUP)]
    best, distance = (np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(2))
    return best, distance.astype(np.int64) // size


def _nearest_of_group(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    import numpy as np

    rows, size = np.arange(len(x)), x.shape[1]
    so_far = np.zeros((len(x), c.shape[1]), x.dtype)
    for start in range(0, size, STEP):
        for j in range(start, min(start + STEP, size)):
            difference = x[:, j, None] - c[j]
            difference *= difference
            so_far += difference
        seen = start + STEP
        if seen >= size:
            break
        guess = so_far.argmin(1)
        rest = x[:, seen:] - c[seen:, guess].T
        known = so_far[rows, guess] + (rest * rest).sum(1, dtype=x.dtype)
        remains = so_far <= known[:, None]
        if np.count_nonzero(remains) * 8 <= remains.size:
            row, entry = np.nonzero(remains)
            total = so_far[row, entry]
            for j in range(seen, size):
                total += (x[row, j] - c[j, entry]) ** 2
                if j % STEP == 0:
                    near = total <= known[row]
                    row, entry, total = row[near], entry[near], total[near]
            least = np.minimum.reduceat(total, np.searchsorted(row, rows))
            hits = np.flatnonzero(total == least[row])
            first = hits[np.searchsorted(row[hits], rows)]
            return entry[first], total[first]
    best = so_far.argmin(1)
    return best, so_far[rows, best]


def vectors_of(batch) -> np.ndarray:
    import numpy as np

    return batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(np.float64)


def compress_vectors(rows: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks: part, entry, position.

    ``rows`` has ``vec_id, embedding, label``. Vectors that are null or hold null or
    non-finite components are dropped, and so are those whose length differs from that of
    the first one by ``vec_id``. Each codebook starts as the parts of the first ``ENTRIES``
    vectors (null ids last, rows with equal ids by their vectors). A round assigns all parts and
    moves each entry to the rounded-down mean of its parts; an entry without parts stays.

    The codes have ``vec_id, label, codes`` (0-based entries in part order) and ``error``, the
    summed squared distance of the parts to their entries. With a length that ``PARTS`` does
    not divide, the last part is filled with zeros.
    """
    import numpy as np

    kept = rows.select("vec_id", "embedding", "label").where(usable())
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    first = kept.orderBy(*order).first()
    if first is None or not first["embedding"]:
        empty = kept.limit(0).select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return empty, np.empty((PARTS, 0, 0), np.int64)
    kept = kept.where(F.size("embedding") == len(first["embedding"]))
    seeds = kept.orderBy(*order).limit(ENTRIES).select("embedding").collect()
    books = to_parts(np.array([s["embedding"] for s in seeds])).transpose(1, 0, 2)
    for _ in range(rounds):
        books = moved(kept, books)
    return encoded(kept, books), books


def moved(kept: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round over all vectors."""
    shared = kept.sparkSession.sparkContext.broadcast(books)
    width = books.shape[2]

    def gather(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        books = shared.value
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = to_parts(vectors_of(batch))
            for i, book in enumerate(books):
                entry, _ = nearest(parts[:, i], book)
                by_entry = np.argsort(entry, kind="stable")
                used, starts, n = np.unique(entry[by_entry], return_index=True, return_counts=True)
                counts[i, used] += n
                totals[i, used] += np.add.reduceat(parts[by_entry, i], starts)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *totals[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    places = [f"total{j}" for j in range(width)]
    names = ["part", "entry", "n", *places]
    sums = kept.select("embedding").mapInArrow(gather, ", ".join(f"{c} long" for c in names))
    found = sums.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names[2:]])
    books = books.copy()
    for row in found.collect():  # PARTS * ENTRIES rows at most
        books[row["part"], row["entry"]] = [row[c] // row["n"] for c in places]
    return books


def encoded(kept: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, codes, error`` of each vector."""
    shared = kept.sparkSession.sparkContext.broadcast(books)

    def assign(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            parts = to_parts(vectors_of(batch))
            found = [nearest(parts[:, i], book) for i, book in enumerate(shared.value)]
            codes = np.stack([entry for entry, _ in found], 1).astype(np.int32)
            offsets = np.arange(0, codes.size + 1, PARTS, dtype=np.int32)
            columns = [batch.column("vec_id"), batch.column("label"),
                       pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.ravel())),
                       pa.array(sum(distance for _, distance in found))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "codes", "error"])

    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    return kept.mapInArrow(
        assign, f"vec_id {types['vec_id']}, label {types['label']}, codes array<int>, error long"
    )
