"""N-gram Jaccard join by T-occurrence search: texts that share enough of their word runs are linked.

A text can only be linked if enough of its leading runs (in order of their hashes) occur elsewhere; most texts
drop out there. The others are grouped by their rarest shared runs, and each group is searched with inverted lists:
short lists are merged, long ones are probed by binary search for what the merge has found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm import hashing
from riskframe.llm.bloom import possible_hits
from riskframe.llm.columns import stored
from riskframe.llm.graph import components

SHINGLE = 5
PERCENT = 80
#: Runs that a text offers beyond the least number, as a share of all; the more, the fewer texts stay by chance.
SPARE = 0.1
#: A group is searched in blocks of at most about this many texts.
BLOCK = 2_000
SLICE_BYTES = 1 << 21
#: Cost of probing a long list against merging it, as used to choose how many lists are long.
PROBE = 0.01
#: Lists of up to this many rows are always merged: probing one by one would cost more than their rows.
MERGED = 200


def needed(n):
    """Least overlap of a set of n with any set that it is linked with."""
    return -(-n * PERCENT // 100)


def offered(n: int) -> int:
    """How many leading runs a set of n offers."""
    return min(n, n - needed(n) + 1 + int(SPARE * n))


def linked(both, n, m):
    return both * (100 + PERCENT) >= (n + m) * PERCENT


class OverlapIndex:
    """Inverted lists over a block of sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        tokens = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        rows = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")
        self.rows = rows[order]
        self.tokens, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))

    def search(self, query: np.ndarray) -> list[int]:
        """Rows of the sets that are linked with ``query`` (DivideSkip)."""
        if not len(self.tokens):
            return []
        at = np.minimum(np.searchsorted(self.tokens, query), len(self.tokens) - 1)
        at = at[self.tokens[at] == query]
        least = needed(len(query))
        if len(at) < least:
            return []
        lengths = self.ends[at] - self.starts[at]
        order = np.argsort(lengths, kind="stable")
        at, lengths = at[order], lengths[order]
        n_long = min(int(least / (PROBE * math.log2(lengths[-1] + 1) + 1)), least - 1, int((lengths > MERGED).sum()))
        n_short = len(at) - n_long
        long = [self.rows[self.starts[i]:self.ends[i]] for i in at[n_short:]]
        # The short lists are merged by counting their rows all at once, which takes the place of a heap.
        sizes = lengths[:n_short]
        first = np.repeat(self.starts[at[:n_short]] - np.cumsum(sizes) + sizes, sizes)
        both = np.bincount(self.rows[first + np.arange(len(first))])
        rows = np.flatnonzero(both)
        both = both[rows]
        for i, other in enumerate([None, *long]):
            if other is not None:
                both = both + (other[np.minimum(np.searchsorted(other, rows), len(other) - 1)] == rows)
            still = linked(both + len(long) - i, len(query), self.sizes[rows])
            rows, both = rows[still], both[still]
        return rows.tolist()


def spanning_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what is linked within a block, without listing all pairs.

    What a search finds leaves the index and is searched for next, so many near copies cost few comparisons.
    """
    left = np.arange(len(sets))
    gone = np.zeros(len(sets), bool)
    index = OverlapIndex(sets)
    for root in range(len(sets)):
        waiting = [] if gone[root] else [root]
        gone[root] = True
        while waiting:
            query = waiting.pop()
            for row in index.search(sets[query]):
                found = int(left[row])
                if not gone[found]:
                    gone[found] = True
                    waiting.append(found)
                    yield query, found
            if gone[left].sum() * 2 > len(left) > 16:
                left = left[~gone[left]]
                index = OverlapIndex([sets[i] for i in left])


def text_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc``, its ``runs`` (sorted hashes) and two hashes ``h1``, ``h2`` of the whole set, for every text with words."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in hashing.text_slices(batch.column(1), SLICE_BYTES):
                sets = hashing.shingle_sets(data, offsets, SHINGLE)
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                runs = np.concatenate(sets).view(np.int64)
                whole = [[h(s).sum(dtype=np.uint64) for s in sets] for h in (hashing.mixed, lambda s: hashing.mixed(~s))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.ListArray.from_arrays(ends, runs),
                     *[pa.array(np.array(w, np.uint64).view(np.int64)) for w in whole]],
                    names=["doc", "runs", "h1", "h2"]).filter(pa.array(np.diff(ends) > 0))
    return docs.select(F.col(key).cast("long"), text).mapInArrow(made, "doc long, runs array<long>, h1 long, h2 long")


def set_sizes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``doc`` and ``n_shingles`` of every text."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in hashing.text_slices(batch.column(1), SLICE_BYTES):
                sizes = [len(s) for s in hashing.shingle_sets(data, offsets, SHINGLE)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sizes)), pa.array(sizes, pa.int64())],
                                                 names=["doc", "n_shingles"])
    return docs.select(F.col(key).cast("long"), text).mapInArrow(made, "doc long, n_shingles long")


def _offers(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The ``doc`` and number of runs ``n`` of a text for each leading run that other texts seem to offer too."""
    parts = hashing.parts_for(docs, text, 20)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in hashing.text_slices(batch.column(1), SLICE_BYTES):
                sets = hashing.shingle_sets(data, offsets, SHINGLE)
                lead = [s[:offered(len(s))] for s in sets]
                counts = list(map(len, lead))
                doc = np.repeat(batch.column(0).slice(row, len(sets)).to_numpy(), counts)
                n = np.repeat(np.array([len(s) for s in sets], np.int32), counts)
                rows = list(hashing.key_rows(np.concatenate(lead), [doc, n], parts, "u4"))
                yield from pa.Table.from_pylist(rows, hashing.packed_arrow(2)).to_batches()
    packed = docs.select(F.col(key).cast("long"), text).mapInArrow(made, hashing.packed_schema(2))
    return hashing.repeated_keys(packed, {"doc": "i8", "n": "i4"}, "u4")


def _common(n: Column) -> Column:
    """How many of the offered runs two linked texts share at least."""
    least = F.ceil(n * PERCENT / 100)
    return F.least(n, n - least + 1 + F.floor(n * SPARE)) - n + least


def _enough(shared: DataFrame, common: Column) -> DataFrame:
    """The texts (``doc``, ``n``) that still have ``common`` shared runs; ``found`` counts them."""
    return shared.groupBy("doc", "n").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= common)


def _shared_runs(sets: DataFrame) -> DataFrame:
    """All runs (``key``) that several of these sets hold, with ``doc`` and its number of runs ``n``."""
    parts = int((sets.agg(F.sum(F.size("runs"))).first()[0] or 0) / hashing.PART_KEYS) + 1

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, counts = batch.column(1).flatten().to_numpy(), np.diff(batch.column(1).offsets.to_numpy())
            columns = [np.repeat(batch.column(0).to_numpy(), counts), np.repeat(counts.astype("i4"), counts)]
            rows = list(hashing.key_rows(runs.view(np.uint64), columns, parts))
            yield from pa.Table.from_pylist(rows, hashing.packed_arrow(2)).to_batches()
    return hashing.repeated_keys(sets.select("doc", "runs").mapInArrow(made, hashing.packed_schema(2)), {"doc": "i8", "n": "i4"})


def _search(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Links (a, b) between the queries ``right`` and the texts ``left`` of the same block."""
    def found(index: pa.Table, queries: pa.Table) -> pa.Table:
        docs, asked = index["doc"].to_numpy(), queries["doc"].to_numpy()
        searcher = OverlapIndex([np.asarray(x.values) for x in index["runs"]])
        pairs = [(q, docs[row]) for q, x in zip(asked, queries["runs"]) for row in searcher.search(np.asarray(x.values))
                 if docs[row] != q]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(found, "a long, b long")


def _labelled(spark: SparkSession, texts: DataFrame, links: DataFrame) -> DataFrame:
    labels = components(spark, links, "a", "b")
    return texts.join(labels, F.col("doc") == F.col("node"), "left").withColumn(
        "label", F.coalesce("component", "doc")).drop("node", "component")


def _links(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Links that connect all linked texts of each group; ``texts`` has ``cluster``, ``doc`` and ``runs``."""
    blocks = texts.groupBy("cluster").agg((F.floor(F.count(F.lit(1)) / BLOCK) + 1).cast("int").alias("blocks"))
    texts = stored(spark, texts.join(blocks, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")), "overlap-blocks")

    def inside(table: pa.Table) -> pa.Table:
        docs = table["doc"].to_numpy()
        order = np.argsort(docs)
        sets = [np.asarray(x.values) for x in table["runs"]]
        pairs = list(spanning_links([sets[i] for i in order]))
        return pa.table({k: pa.array([int(docs[order[p[i]]]) for p in pairs], pa.int64()) for i, k in enumerate("ab")})

    # Small groups share a task; a group's own texts never meet those of another by mistake, since they aren't linked.
    links = stored(spark, texts.groupBy("cluster", "block").applyInArrow(inside, "a long, b long"), "overlap-links")
    large = texts.where("blocks > 1")
    if large.isEmpty():
        return links
    # Across the blocks of a large group: first one text for each part found so far, then all texts that are
    # still outside the group's largest part. Any link between two parts has one of these at one end.
    for pick in ("first", "rest"):
        now = _labelled(spark, large, links)
        if pick == "first":
            asked = now.where("doc = label")
        else:
            sizes = now.groupBy("cluster", "label").count()
            main = sizes.groupBy("cluster").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
            asked = now.join(main, "cluster").where("label <> main")
        asked = stored(spark, asked.select("cluster", "doc", "runs", F.explode(
            F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")), "overlap-asked")
        links = stored(spark, links.union(_search(large, asked, ["cluster", "block"])), "overlap-links")
    return links


def link_texts(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` for every document: the smallest key that links lead to, itself included.

    Two texts are linked when their sets of five-word runs have a Jaccard similarity of at least 0.8; words are
    compared without regard to the case of A-Z, and a text of fewer words is one run. Null texts and texts without
    words have no runs and no links. Keys are integers; equal texts are compared once, repeated rows
    of a key get the same answer, and a row without a key has no links and a null component.
    """
    keyed = docs.where(F.col(key).isNotNull())
    few = stored(spark, _enough(_offers(keyed, key, text), _common(F.col("n"))).select("doc"), "overlap-few")
    candidates = possible_hits(keyed.select(F.col(key).cast("long").alias("id"), text), "id", few, "doc")
    sets = stored(spark, text_sets(candidates, "id", text), "overlap-sets")
    copies = stored(spark, sets.groupBy("h1", "h2").agg(F.min("doc").alias("first")).join(
        sets.select("h1", "h2", "doc"), ["h1", "h2"]).select("doc", "first").distinct(), "overlap-copies")

    # With whole sets, nearly all runs of a linked text must be shared; its rarest ones lead to all partners.
    sets = sets.select("doc", "runs").join(copies.where("doc = first").select("doc"), "doc", "left_semi").dropDuplicates(["doc"])
    shared = stored(spark, _shared_runs(sets), "overlap-shared")
    least = F.ceil(F.col("n") * PERCENT / 100)
    rows = shared.join(_enough(shared, least).select("doc", "found"), "doc")
    known = rows.groupBy("key").agg(F.count(F.lit(1)).alias("df"), F.min("doc").alias("least"))
    rank = F.row_number().over(Window.partitionBy("doc").orderBy("df", "key"))
    edges = rows.join(known, "key").withColumn("rank", rank).where(F.col("rank") <= F.col("found") - least + 1)
    groups = components(spark, edges.select("doc", "least"), "doc", "least").select(
        F.col("node").alias("doc"), F.col("component").alias("cluster"))
    links = _links(spark, sets.select("doc", "runs").join(groups, "doc"))

    found = components(spark, links.union(copies.where("doc <> first")), "a", "b")
    sizes = set_sizes(docs, key, text).withColumnRenamed("doc", "id")
    return sizes.join(found, F.col("id") == F.col("node"), "left").select(
        F.col("id").cast(docs.schema[key].dataType).alias(key), "n_shingles",
        F.coalesce("component", "id").cast(docs.schema[key].dataType).alias("component_id"))
