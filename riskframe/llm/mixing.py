"""Mix sources to target weights: budgets flow down a tree, and each leaf gives a prefix of seeded epochs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.columns import stored, with_running_total


def _node_weight(levels: list[str], weights: dict[tuple[str, ...], float]) -> Column:
    """A node's listed weight; nodes that the table doesn't list weigh 1."""
    path = F.concat_ws("\x1f", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in levels])
    own = {k: w for k, w in weights.items() if len(k) == len(levels)}
    return reduce(lambda out, k: F.when(path == "\x1f".join(k), F.lit(float(own[k]))).otherwise(out), own, F.lit(1.0))


def budgets(supply: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], total: float) -> DataFrame:
    """Tokens that each leaf may give. ``supply`` has one row per leaf with its ``capacity``.

    From the root down, every node's budget is shared among its children by weight. A child that can't fill its
    share gives the rest back to its siblings; since capacities are summed upwards first, a parent never gets more
    than its children can give, so only what a whole branch lacks reaches the ancestors.
    """
    parents = supply.agg(F.least(F.coalesce(F.sum("capacity"), F.lit(0)), F.lit(total)).cast("double").alias("budget"))
    above: list[str] = []
    for depth in range(1, len(levels) + 1):
        at = levels[:depth]
        nodes = supply.groupBy(*at).agg(F.sum("capacity").cast("double").alias("capacity")).withColumn(
            "weight", _node_weight(at, weights)).where("weight > 0 and capacity > 0")
        if above:
            held = parents.select(*[F.col(c).alias(f"__p{i}") for i, c in enumerate(above)], "budget")
            nodes = nodes.join(held, [F.col(c).eqNullSafe(F.col(f"__p{i}")) for i, c in enumerate(above)])
        else:
            nodes = nodes.withColumn("budget", parents.select("budget").scalar())
        # In order of capacity per weight, children are filled up while an equal share of the rest would overfill them.
        order = Window.partitionBy(*above or [F.lit(0)]).orderBy(F.col("capacity") / F.col("weight"), *at)
        before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
        nodes = nodes.withColumn("__level", left / F.sum("weight").over(after))
        # The level at which the rest is shared is that of the first child that can fill its share.
        first = F.first(F.when(F.col("capacity") >= F.col("__level") * F.col("weight"), F.col("__level")),
                        ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        given = F.least(F.col("capacity"), F.coalesce(first * F.col("weight"), F.col("capacity")))
        parents = nodes.select(*at, given.alias("budget"))
        above = at
    return parents


def full_total(spark: SparkSession, docs: DataFrame, level: str, weights: dict[tuple[str, ...], float], tokens: Column) -> float:
    """The largest mix without repeats in which every listed node of the top ``level`` has its weight.

    The listed node with the least supply for its weight is taken whole and sets the size of the others; a node that the
    table doesn't list only gives up what exceeds its weight of 1. Nodes without any supply don't count.
    """
    nodes = docs.groupBy(level).agg(F.sum(tokens.cast("long")).cast("double").alias("size")).withColumn(
        "weight", _node_weight([level], weights)).where("size > 0 and weight > 0")
    nodes = stored(spark, nodes, "mix-supply")
    listed = [k[0] for k in weights if len(k) == 1]
    share = nodes.where(F.col(level).isin(listed)).agg(F.min(F.col("size") / F.col("weight"))).first()[0]
    given = F.col("size") if share is None else F.least("size", F.col("weight") * share)
    return nodes.agg(F.sum(given)).first()[0] or 0.0


def mix(spark: SparkSession, docs: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], tokens: Column,
        total: float | None = None, epochs: int = 4, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """The documents of the mix, one row per document and epoch in which it is taken.

    ``tokens`` gives a document's size, ``total`` the size of the mix (by default that of the input). Each leaf
    of ``levels`` repeats its documents in up to ``epochs`` differently ordered epochs and gives the prefix that
    its budget allows; ``mix_epoch`` counts from 0 and ``mix_tokens`` says how many tokens of the document lie
    within the budget (fewer than all only for the last one). Null level values form a node of their own, a null
    size counts as 0, documents without tokens or
    without a key are never taken, repeated rows of a key are taken together, and an empty table gives an empty mix.
    """
    # Texts are read once for their sizes; all planning works on these.
    light = stored(spark, docs.select(F.col(key).alias("__key"), *levels, tokens.cast("long").alias("__tokens")).where(
        "__tokens > 0 and __key is not null").distinct(), "mix-sizes")
    leaves = stored(spark, light.groupBy(*levels).agg(F.sum("__tokens").alias("size")), "mix-leaves")
    size = leaves.agg(F.sum("size")).first()[0] or 0
    given = budgets(leaves.withColumn("capacity", F.col("size") * epochs), levels, weights, size if total is None else total)
    plan = given.join(leaves.select(*[F.col(c).alias(f"__s{i}") for i, c in enumerate(levels)], "size"),
                      [F.col(c).eqNullSafe(F.col(f"__s{i}")) for i, c in enumerate(levels)])
    # A leaf's whole epochs are taken entirely; only the last one is cut.
    plan = stored(spark, plan.select(*[F.col(c).alias(f"__l{i}") for i, c in enumerate(levels)],
                                     F.floor(F.col("budget") / F.col("size") + 1e-9).alias("__whole"),
                                     F.col("budget").alias("__budget"), F.col("size").alias("__size")), "mix-plan")
    planned = light.join(plan, [F.col(c).eqNullSafe(F.col(f"__l{i}")) for i, c in enumerate(levels)])
    # Only the cut epoch needs an order, and its seed is its number.
    cut = with_running_total(planned.select("__key", *levels, "__tokens", "__whole", "__budget", "__size"), levels,
                             F.xxhash64(F.lit(seed), "__whole", "__key"), F.col("__tokens"), "__before")
    rest = F.round(F.col("__budget") - F.col("__whole") * F.col("__size") - F.col("__before")).cast("long")
    taken = cut.select("__key", "__whole", "__tokens", F.least(rest, "__tokens").alias("__part"))
    full = F.transform(F.sequence(F.lit(0), F.col("__whole") - 1), lambda e: F.struct(
        e.alias("e"), F.col("__tokens").alias("n")))
    last = F.array(F.struct(F.col("__whole").alias("e"), F.col("__part").alias("n")))
    none = F.array().cast("array<struct<e:bigint,n:bigint>>")
    parts = F.concat(F.when(F.col("__whole") > 0, full).otherwise(none), F.when(F.col("__part") > 0, last).otherwise(none))
    chosen = taken.select("__key", F.explode(parts).alias("__take"))
    return docs.join(chosen, F.col(key) == F.col("__key")).withColumns({
        "mix_epoch": F.col("__take.e").cast("int"), "mix_tokens": F.col("__take.n"),
    }).drop("__key", "__take")
