"""Hard negatives for training embeddings: rows of another label that score almost like a positive.

Every anchor has to be held against all rows. To score fewer of them, anchors are linked to a
spanning tree of short edges. If an anchor's score for a row is known or bounded, its
child's score differs by at most the edge's length times the row's norm. Only rows whose bounds
reach into a window that the child still looks for are scored; the others pass their
bounds on.

Anchors are taken in blocks of about ``BLOCK``: a block is broadcast and meets all rows in one
pass, in which a task keeps only the winners so far. Rows are never shuffled or paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaprot.llm.rows import new_path
from metaprot.llm.vector_codes import LARGEST, usable, vectors_of

if TYPE_CHECKING:
    import numpy as np

SCALE = 256
#: Positives of an anchor, and negatives for each of them.
BEST = 5
#: A hard negative has at least this percentage of the positive's score, and at most all of it.
LEAST_PERCENT = 80
BLOCK = 1024
#: Rows held against a level of the tree at a time.
GROUP = 1024


def to_whole(vectors: np.ndarray) -> np.ndarray:
    """Scaled whole numbers, as doubles: their products and sums are exact."""
    import numpy as np

    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST)


def spanning_tree(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The minimum spanning tree by levels: members, their parents' places in the level above, edge lengths."""
    import numpy as np

    outside, parent, edge = np.ones(len(points), bool), np.zeros(len(points), int), np.full(len(points), np.inf)
    depth, latest = np.zeros(len(points), int), 0
    for _ in range(len(points) - 1):
        outside[latest] = False
        distance = np.sqrt(((points - points[latest]) ** 2).sum(1))
        closer = outside & (distance < edge)
        parent[closer], edge[closer] = latest, distance[closer]
        latest = int(np.where(outside, edge, np.inf).argmin())
        depth[latest] = depth[parent[latest]] + 1
    levels, place = [], np.zeros(len(points), int)
    for d in range(depth.max() + 1):
        members = np.flatnonzero(depth == d)
        levels.append((members, place[parent[members]], edge[members]))
        place[members] = np.arange(len(members))
    return levels


class Winners:
    """An anchor's best rows so far in each of its score windows (``lowest``, ``highest``)."""

    def __init__(self, windows: list[tuple[float, float]]):
        import numpy as np

        self.windows = windows
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)
        self.ceiling = max(w[1] for w in windows)
        self.floor = min(w[0] for w in windows)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep what is among the first ``BEST`` of a window; ``floor`` is the least score that can still win."""
        import numpy as np

        scores, ids = np.r_[self.scores, scores], np.r_[self.ids, ids]
        order = np.lexsort((ids, -scores))
        scores, ids = scores[order], ids[order]
        new = np.r_[True, (scores[1:] != scores[:-1]) | (ids[1:] != ids[:-1])]
        scores, ids = scores[new], ids[new]
        wins, floors = np.zeros(len(scores), bool), []
        for lowest, highest in self.windows:
            first, end = np.searchsorted(-scores, -highest), np.searchsorted(-scores, -lowest, "right")
            wins[first : min(first + BEST, end)] = True
            floors.append(scores[first + BEST - 1] if end - first >= BEST else lowest)
        self.scores, self.ids, self.floor = scores[wins], ids[wins], min(floors)


def search(rows: DataFrame, anchors: list[tuple], same_label: bool) -> DataFrame:
    """``anchor_id, vec_id, score``: rows that may be among the best in an anchor's windows.

    ``anchors`` are ``vec_id, label, vector, windows``. Rows that win in no task are left out.
    """
    import numpy as np

    points = to_whole(np.array([a[2] for a in anchors], np.float64))
    shared = rows.sparkSession.sparkContext.broadcast(
        (points, spanning_tree(points), [a[0] for a in anchors], np.array([a[1] for a in anchors]), [a[3] for a in anchors])
    )

    def scan(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        points, levels, anchor_ids, anchor_labels, windows = shared.value
        own = np.array(anchor_ids)
        winners = [Winners(w) for w in windows]

        def meet(x: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
            norms = np.sqrt((x * x).sum(1))
            for members, parents, edges in levels:
                if members[0] == 0:
                    near = np.ones((1, len(x)), bool)
                    low = high = points[members] @ x.T
                else:
                    reach = np.ceil(edges[:, None] * norms) + 1  # 1: for rounding
                    low, high = low[parents] - reach, high[parents] + reach
                    floors = np.array([winners[m].floor for m in members])
                    near = (high >= floors[:, None]) & (low <= np.array([[winners[m].ceiling] for m in members]))
                    anchor, row = np.nonzero(near)
                    if len(row) * 4 > near.size:  # cheaper at once than one by one
                        exact = (points[members] @ x.T)[anchor, row]
                    else:
                        exact = np.einsum("ij,ij->i", points[members[anchor]], x[row])
                    low[anchor, row] = high[anchor, row] = exact
                wanted = near & ((labels == anchor_labels[members, None]) == same_label) & (ids != own[members, None])
                wanted &= high >= np.array([[winners[m].floor] for m in members])
                for i in np.flatnonzero(wanted.any(1)):
                    found = np.flatnonzero(wanted[i])
                    winners[members[i]].add(high[i, found], ids[found])

        for batch in batches:
            if batch.num_rows:
                x = to_whole(vectors_of(batch))
                ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                for i in range(0, len(x), GROUP):
                    meet(x[i : i + GROUP], ids[i : i + GROUP], labels[i : i + GROUP])
        owners = np.repeat(own, [len(w.ids) for w in winners])
        yield pa.RecordBatch.from_arrays(
            [pa.array(owners, pa.int64()), pa.array(np.concatenate([w.ids for w in winners]), pa.int64()),
             pa.array(np.concatenate([w.scores for w in winners]).astype(np.int64))],
            ["anchor_id", "vec_id", "score"],
        )

    # A task for each core: what tasks report is then in proportion to the anchors.
    few = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    return few.mapInArrow(scan, "anchor_id long, vec_id long, score long")


def hard_negatives(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """For each anchor and each of its positives, the highest scoring negatives below it.

    ``rows`` and ``anchors`` have ``vec_id, embedding, label``. A score is the inner product of
    two vectors in whole numbers; higher scores come first, then smaller ids. An anchor's
    positives are its ``BEST`` first other rows of the same label; the negatives of a positive
    are the ``BEST`` first rows of other labels with ``LEAST_PERCENT`` to 100 percent of its score.

    Rows without id or label, and those whose vector is null or holds null or non-finite
    components, take no part, nor do vectors whose length differs from that of the first anchor.
    Rows alike in id and vector count once. Of anchors that share an id, the smallest by label
    and vector counts.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    spark = rows.sparkSession
    complete = usable() & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    columns = [F.col("vec_id").cast("long"), "embedding", F.col("label").cast("long")]
    rows, anchors = rows.where(complete).select(*columns), anchors.where(complete).select(*columns)
    path = new_path(spark, "anchors")
    n_blocks = max(1, -(-anchors.count() // BLOCK))
    anchors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block")
    ).write.partitionBy("block").parquet(path)
    anchors = spark.read.schema("vec_id long, label long, embedding array<double>, block long").parquet(path)

    first = anchors.orderBy("vec_id").first()
    length = len(first["embedding"]) if first else 0
    rows, anchors = (t.where(F.size("embedding") == length) for t in (rows, anchors))
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    mined = new_path(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(mined)
    for i in range(n_blocks if length else 0):
        block = anchors.where(F.col("block") == i).select("vec_id", "label", "embedding").collect()
        if not block:
            continue
        anywhere = [(float("-inf"), float("inf"))]
        positives = search(rows, [(*a, anywhere) for a in block], True).distinct().withColumn("place", best).where(
            F.col("place") <= BEST
        ).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).collect()
        windows: dict[int, list] = {}
        for p in positives:  # BEST for each anchor at most
            if p["positive_score"] >= 0:  # no score lies between a negative one and a part of it
                lowest = -(-LEAST_PERCENT * p["positive_score"] // 100)
                windows.setdefault(p["anchor_id"], []).append((lowest, p["positive_score"]))
        block = [(*a, windows[a["vec_id"]]) for a in block if a["vec_id"] in windows]
        if block:
            pairs = spark.createDataFrame(positives, "anchor_id long, positive_id long, positive_score long")
            near = search(rows, block, False).distinct().withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            inside = (F.col("negative_score") * 100).between(F.col("positive_score") * LEAST_PERCENT, F.col("positive_score") * 100)
            found = near.join(F.broadcast(pairs), "anchor_id").where(inside).withColumn("rank", F.row_number().over(by_score))
            found.where(F.col("rank") <= BEST).select(
                "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
            ).write.mode("append").parquet(mined)
    return spark.read.schema(schema).parquet(mined)
