"""Shards of near equal size by a k-d tree over the documents' metadata."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.columns import stored, with_running_total

#: A node's split value is found to 1 part in BINS per pass.
BINS = 4096
PASSES = 3


@dataclass(frozen=True)
class Node:
    """Shards ``first`` to ``first + count - 1`` are still to be cut from this node."""

    first: int
    count: int


def _coordinates(docs: DataFrame, dimensions: dict[str, Column], text: str) -> DataFrame:
    """One row per different text: its bytes in all copies, and its place in each dimension.

    Copies take the smallest metadata among them. A fraction drawn from the text's hash is added to each
    place, so that even a dimension with few values can be cut at any weight.
    """
    jitter = (F.shiftrightunsigned("__t1", 12) / float(1 << 52)).alias("jitter")
    same = docs.groupBy("__t1", "__t2").agg(F.sum("__size").alias("weight"),
                                            *[F.min(c).alias(f"__m{i}") for i, c in enumerate(dimensions.values())])
    places = [(F.coalesce(F.col(f"__m{i}").cast("double"), F.lit(-1.0)) + jitter).alias(f"x{i}")
              for i in range(len(dimensions))]
    return same.select("__t1", "__t2", "weight", *places)


def _by_node(nodes: dict[int, object], otherwise: object = None) -> Column:
    """A value for each open node (there are fewer of them than shards)."""
    out = F.lit(otherwise)
    for first, value in nodes.items():
        out = F.when(F.col("node") == first, value if isinstance(value, Column) else F.lit(value)).otherwise(out)
    return out


def _medians(points: DataFrame, axis: dict[int, int], span: dict[int, tuple[float, float]],
             share: dict[int, float]) -> dict[int, float]:
    """For each node the place on its axis below which ``share`` of its weight lies, by narrowing histograms."""
    on_axis = points.where(F.col("node").isin(list(axis))).select(
        "node", "weight", _by_node({n: F.col(f"x{a}") for n, a in axis.items()}).alias("x"))
    low, high = {n: s[0] for n, s in span.items()}, {n: math.nextafter(s[1], math.inf) for n, s in span.items()}
    for _ in range(PASSES):
        lo, hi = _by_node(low, 0.0), _by_node(high, 1.0)
        at = F.floor((F.col("x") - lo) / (hi - lo) * BINS)
        bins = on_axis.select("node", "weight", F.greatest(F.lit(-1), F.least(at, F.lit(BINS))).alias("bin")).groupBy(
            "node", "bin").agg(F.sum("weight").alias("w"))
        upto = Window.partitionBy("node").orderBy("bin")
        running = bins.select("node", "bin", F.sum("w").over(upto).alias("upto"), F.sum("w").over(
            Window.partitionBy("node")).alias("all"))
        cut = running.where(F.col("upto") >= F.col("all") * _by_node(share, 0.5)).groupBy("node").agg(F.min("bin"))
        for node, found in cut.collect():  # one row per open node
            step = (high[node] - low[node]) / BINS
            low[node], high[node] = low[node] + step * found, low[node] + step * (found + 1)
    return high


def category(column: str) -> Column:
    """A place for each value of a text column."""
    return F.pmod(F.xxhash64(column), F.lit(1024))


def shard_texts(spark: SparkSession, docs: DataFrame, dimensions: dict[str, Column], target_bytes: int | None = None,
                shards: int | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (0, 1, ... within the shard) to every document.

    Nodes are split at the weighted median of the dimension along which they are widest, relative to the whole
    table, until each leaf is one of ``shards`` or has about ``target_bytes``. Equal texts share a shard, so shards
    differ by no more than the largest group of copies and the rounding of the medians. A null text counts
    as empty and null metadata come first. Repeated rows of a key share a slot, a row without a key gets no shard,
    and an empty table stays empty.
    """
    # Two seeds make 128 bits, so different texts don't meet by chance.
    whole = F.coalesce(text, F.lit(""))
    marked = docs.withColumns({
        "size": F.octet_length(whole).cast("long") + 1, "__t1": F.xxhash64(whole), "__t2": F.xxhash64(F.lit(1), whole)})
    light = marked.select(F.col(key).alias("__key"), "__t1", "__t2", F.col("size").alias("__size"),
                          *[c.alias(f"__d{i}") for i, c in enumerate(dimensions.values())]).where("__key is not null").distinct()
    points = _coordinates(light, {n: F.col(f"__d{i}") for i, n in enumerate(dimensions)}, text)
    points = stored(spark, points, "shard-points")
    if shards is None:
        total = points.agg(F.sum("weight")).first()[0] or 0
        shards = max(1, math.ceil(total / (target_bytes or total or 1)))
    points = points.withColumn("node", F.lit(0))
    open_nodes, whole = {0: Node(0, shards)} if shards > 1 else {}, None
    while open_nodes:
        ends = [f(f"x{i}").alias(f"{f.__name__}{i}") for i in range(len(dimensions)) for f in (F.min, F.max)]
        spans = {r["node"]: r for r in points.where(F.col("node").isin(list(open_nodes))).groupBy("node").agg(*ends).collect()}
        width = lambda r, i: r[f"max{i}"] - r[f"min{i}"]
        whole = whole or spans.get(0)
        axis = {n: max(range(len(dimensions)), key=lambda i: width(r, i) / max(width(whole, i), 1e-12))
                for n, r in spans.items()}
        if not axis:
            break
        parts = {n: open_nodes[n] for n in axis}
        medians = _medians(points, axis, {n: (r[f"min{axis[n]}"], r[f"max{axis[n]}"]) for n, r in spans.items()},
                           {n: (p.count // 2) / p.count for n, p in parts.items()})
        beyond = {n: F.col(f"x{axis[n]}") >= medians[n] for n in axis}
        points = points.withColumn("node", F.when(_by_node(beyond, False), F.col("node") + _by_node(
            {n: p.count // 2 for n, p in parts.items()}, 0)).otherwise(F.col("node")))
        halves = [Node(f, c) for p in parts.values() for f, c in (
            (p.first, p.count // 2), (p.first + p.count // 2, p.count - p.count // 2))]
        open_nodes = {h.first: h for h in halves if h.count > 1}
    placed = light.join(points.select(F.col("__t1").alias("__p1"), F.col("__t2").alias("__p2"), F.col("node").alias("shard")),
                        (F.col("__t1") == F.col("__p1")) & (F.col("__t2") == F.col("__p2")))
    slotted = with_running_total(placed.select("__key", "shard"), ["shard"], F.xxhash64("__key"), F.lit(1), "slot")
    return marked.drop("__t1", "__t2", "shard", "slot").join(slotted, F.col(key) == F.col("__key"), "left").drop("__key")
