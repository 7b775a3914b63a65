"""Mix sources to target weights through a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metaprot.llm.rows import size_checked
from metaprot.llm.running_totals import running_totals
from metaprot.session import shared_dir


def token_estimate(text: str | Column = "text") -> Column:
    """Words of a text, the native stand-in for its token count; a text without words counts 1."""
    words = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.greatest(words, F.lit(1)).cast("long")


def leaf_budgets(
    supply: DataFrame, levels: Sequence[str], total_tokens: int | None, max_epochs: int, flatten: float
) -> DataFrame:
    """Hand ``total_tokens`` (default: all there are) down the tree; return each leaf's ``budget``.

    ``supply`` has one row for each leaf: the ``levels`` from the root down, ``tokens`` and
    optionally ``weight``. Without weights, a node weighs its tokens to the power
    ``flatten``, which lifts small sources. A subtree can take at most ``max_epochs`` times
    its tokens. What a full node leaves over goes to its siblings in proportion to their
    weights; only when all siblings are full does it return to their parent's siblings.

    With siblings sorted by capacity over weight, a node is full exactly when the parent's
    budget covers filling it and all before it while later ones get the same share of their
    weight. That makes each level one window over its nodes.
    """
    weight = F.sum("weight") if "weight" in supply.columns else F.pow(F.sum("tokens"), F.lit(flatten))
    total = F.sum("tokens") if total_tokens is None else F.lit(total_tokens)
    supply = supply.withColumn("_root", F.lit(0))
    nodes = supply.groupBy("_root").agg(total.cast("double").alias("budget"))
    for depth, level in enumerate(levels):
        parents = ["_root", *levels[:depth]]
        siblings = Window.partitionBy(*parents)
        by_fill = siblings.orderBy(F.col("room") / F.col("w"), level)
        full_room = F.when(F.col("full"), F.col("room")).otherwise(0)
        open_weight = F.when(F.col("full"), 0).otherwise(F.col("w"))
        nodes = (
            supply.groupBy(*parents, level)
            .agg((F.sum("tokens") * max_epochs).cast("double").alias("room"), weight.cast("double").alias("w"))
            .where("w > 0")
            .join(nodes, parents)
            .withColumn("filled", F.sum("room").over(by_fill) - F.col("room"))
            .withColumn("w_left", F.sum("w").over(siblings) - F.sum("w").over(by_fill) + F.col("w"))
            .withColumn("full", F.expr("filled + room / w * w_left <= budget"))
            .withColumn("rest", F.col("budget") - F.sum(full_room).over(siblings))
            .withColumn("w_open", F.sum(open_weight).over(siblings))
            .select(*parents, level, F.expr("if(full, room, rest * w / w_open)").alias("budget"))
        )
    return nodes.select(*levels, F.round("budget").cast("long").alias("budget"))


def mixing_plan(
    rows: DataFrame,
    levels: Sequence[str],
    total_tokens: int | None = None,
    weights: DataFrame | None = None,
    max_epochs: int = 4,
    flatten: float = 0.7,
    cover: bool = False,
    seed: int = 17,
) -> DataFrame:
    """One row for each leaf: its ``levels``, ``tokens``, ``budget``, whole ``epochs`` and ``cut``.

    ``rows`` has the ``levels``, ``tokens`` and a ``row_hash`` for each document. Every epoch
    orders a leaf's documents anew by a seeded hash. A leaf takes ``epochs`` whole passes,
    then the prefix of one more pass that starts within its budget, up to and including the
    hash value ``cut`` (null: nothing more). ``weights`` has the levels and ``weight``;
    leaves that it does not name get nothing. With ``cover``, the mixture grows until its
    weights leave no document out.
    """
    shared_dir(rows.sparkSession)
    rows = rows.select(*levels, "tokens", "row_hash").checkpoint()
    supply = rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    if weights is not None:
        supply = supply.join(weights.select(*levels, "weight"), list(levels))
    budgets = leaf_budgets(supply, levels, total_tokens, max_epochs, flatten)
    if cover:
        compared = budgets.join(supply, list(levels))
        least = compared.agg(F.sum("budget") * F.max(F.col("tokens") / F.greatest("budget", F.lit(1)))).first()[0]
        budgets = leaf_budgets(supply, levels, int(least or 0), max_epochs, flatten).join(supply, list(levels)).select(
            *levels, F.greatest("budget", "tokens").alias("budget")
        )
    leaves = (
        budgets
        .join(supply.select(*levels, "tokens"), list(levels))
        .withColumn("epochs", F.expr("budget div tokens"))
        .checkpoint()
    )
    ends = size_checked(leaves.select(*levels, "epochs", F.expr("budget % tokens").alias("rest")))
    last_pass = rows.join(ends, list(levels)).where("rest > 0").select(
        *levels, "tokens", "rest", epoch_order(seed, "epochs", "row_hash").alias("order")
    )
    taken = running_totals(last_pass, ["order"], "tokens", levels).where("before < rest")
    cuts = taken.groupBy(*levels).agg(F.max("order").alias("cut"))
    return leaves.join(cuts, list(levels), "left")


def epoch_order(seed: int, epoch: str, row_hash: str) -> Column:
    """Where a document stands in an epoch."""
    return F.xxhash64(F.lit(seed), F.col(epoch).cast("long"), F.col(row_hash))


def mix_sources(
    docs: DataFrame, levels: Mapping[str, Column], epoch: str | None = "epoch", seed: int = 17, **plan: object
) -> DataFrame:
    """The mixture: the rows of ``docs``, each once for every ``epoch`` that takes it.

    ``levels`` names the tree's levels from the root down and says how a row gets its node; a
    null node counts as ``unknown``. Further arguments go to ``mixing_plan``. Documents are
    compared with their leaf's cut where they are read, so texts are not shuffled.

    Rows alike in id and text share a hash and are taken or left together. A null or empty
    text counts as one token. An empty table gives an empty result. The column ``epoch``
    (counted from 0) replaces an input column of that name; with None it is left out.
    """
    nodes = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(f"_{name}") for name, c in levels.items()]
    rows = docs.select(
        F.struct("*").alias("_doc"),
        *nodes,
        token_estimate("text").alias("tokens"),
        F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row_hash"),
    )
    names = [f"_{name}" for name in levels]
    weights = plan.pop("weights", None)
    if weights is not None:
        weights = weights.select(*[F.col(n).alias(f"_{n}") for n in levels], "weight")
    leaves = mixing_plan(rows, names, seed=seed, weights=weights, **plan).drop("tokens", "budget").checkpoint()
    extra = F.coalesce(epoch_order(seed, "epochs", "row_hash") <= F.col("cut"), F.lit(False)).cast("long")
    kept = [F.col("_doc")[c].alias(c) for c in docs.columns if epoch is None or c.lower() != epoch.lower()]
    return (
        rows.join(size_checked(leaves), names)
        .withColumn("_copies", F.col("epochs") + extra)
        .where("_copies > 0")
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0), (F.col("_copies") - 1).cast("int"))))
        .select(*kept, *([F.col("_epoch").alias(epoch)] if epoch else []))
    )
