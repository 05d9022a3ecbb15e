"""Mix sources to target weights by hierarchical budgets.

Sources form a tree, such as domain, language, source. A token budget flows
down it in proportion to the weights. A branch that cannot fill its share
takes all it has, and its siblings share what is left over; only what all of
them together cannot take returns to the level above. Each leaf then fills
its budget from seeded epochs: whole passes over its documents and, in the
last pass, the documents that fit at the front of a seeded order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.functions.joins import join_null_safe
from parcelworks.llm.common import running_total, store


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` over its children by ``weight``, none above its ``capacity``.

    Children are taken in order of capacity per weight. Up to some child all
    are filled; from there on the rest of the budget is split by weight. A
    child of weight 0 gets nothing.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("fills_at").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ahead = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (nodes.withColumn("fills_at", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")))
              .withColumn("level", F.try_divide(F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)),
                                                F.sum("weight").over(ahead))))
    # Tokens per weight for the children that aren't filled: the level at the first of them, the highest.
    stands = F.max(F.when(F.col("level") < F.col("fills_at"), F.col("level"))).over(Window.partitionBy(*parent))
    return (levels.withColumn("budget", F.when(F.col("weight") > 0, F.least(
        F.col("capacity"), F.greatest(F.lit(0.0), F.coalesce(stands, F.col("fills_at")) * F.col("weight")))).otherwise(0.0))
        .drop("fills_at", "level"))


def leaf_budgets(supply: DataFrame, levels: list[str], weights: dict[tuple, float], budget: float,
                 max_epochs: int) -> DataFrame:
    """Tokens that each leaf should give: ``supply`` plus ``budget``.

    ``supply`` has the ``levels`` and ``tokens`` of each leaf. ``weights`` maps
    a path from the root, as a tuple, to its weight among its siblings; paths
    that it does not name weigh 1.
    """
    heaviness = [level_weight(levels[:depth], weights) for depth in range(1, len(levels) + 1)]
    # A branch can only take what leaves without a weight of 0 on their path can.
    usable = F.when(F.least(*heaviness, F.lit(1.0)) > 0, F.col("tokens")).otherwise(0)
    parents = None
    for depth, weight in enumerate(heaviness, 1):
        path = levels[:depth]
        nodes = supply.groupBy(*path).agg((F.sum(usable) * max_epochs).cast("double").alias("capacity")).withColumn("weight", weight)
        if parents is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = join_null_safe(nodes, parents.select(*path[:-1], "budget"), path[:-1])
        parents = share_budget(nodes, path[:-1])
    return join_null_safe(supply, parents.select(*levels, "budget"), levels)


def level_weight(path: list[str], weights: dict[tuple, float]) -> Column:
    """The weight of a row's branch at the last level of ``path``."""
    weight = F.lit(1.0)
    for key, value in weights.items():
        if len(key) == len(path):
            here = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(name)) for c, name in zip(path, key)])
            weight = F.when(here, float(value)).otherwise(weight)
    return weight


def reachable_budget(supply: DataFrame, levels: list[str], weights: dict[tuple, float], max_epochs: int) -> float:
    """The largest budget at which all branches of the first level still reach their weights."""
    branches = supply.groupBy(levels[0]).agg(F.sum("tokens").alias("tokens")).withColumn(
        "weight", level_weight(levels[:1], weights)).where("weight > 0 AND tokens > 0")
    per_weight, total = branches.agg(F.min(F.col("tokens") / F.col("weight")), F.sum("weight")).first()
    return (per_weight or 0.0) * (total or 0.0) * max_epochs


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[tuple, float], budget_share: float | None = 1.0,
                max_epochs: int = 4, seed: int = 0, id_col: str = "id", tokens_col: str = "tokens") -> DataFrame:
    """Which documents to read, and how often, to reach the target weights.

    ``docs`` has an id, its number of tokens and the tree's ``levels``. The
    budget is ``budget_share`` of all tokens, or without a share the largest at
    which the branches of the first level reach their weights. No document is read more
    than ``max_epochs`` times. Returns one row per document and epoch in which
    it is read: ``id, levels, tokens, epoch``. Rows that share id and leaf are
    one document; null levels are branches of their own; documents without
    tokens are read once, as they cost nothing.
    """
    leaf = [F.col(c) for c in levels]
    rows = store(docs.groupBy(F.col(id_col).alias("id"), *leaf)
                 .agg(F.sum(F.coalesce(F.col(tokens_col), F.lit(0))).cast("long").alias("tokens")), "mix-documents")
    supply = rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = supply.agg(F.sum("tokens")).first()[0] or 0
    budget = reachable_budget(supply, levels, weights, max_epochs) if budget_share is None else total * budget_share
    budgets = store(leaf_budgets(supply, levels, weights, budget, max_epochs)
                    .withColumn("full", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0))
                    .withColumn("rest", F.col("budget") - F.col("full") * F.col("tokens"))
                    .select(*levels, "full", "rest"), "mix-budgets")
    placed = (join_null_safe(rows, budgets, levels)
              .withColumn("order", F.xxhash64(F.lit(seed), F.col("full"), F.col("id"))))
    read = running_total(placed, levels, "order", "tokens", "before")
    fits = F.col("before") + F.col("tokens") <= F.col("rest") + 0.5
    epochs = F.when(F.col("tokens") > 0, F.col("full") + fits.cast("int")).otherwise(1).cast("int")
    return (read.withColumn("epochs", epochs).where("epochs > 0")
            .select("id", *levels, "tokens", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch")))
