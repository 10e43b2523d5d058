"""Near copies of whole texts by b-bit MinHash.

Each set of word runs has 128 minima. Bands of four minima bring similar sets together; of every minimum only two bits
are kept, packed into four 64-bit words. Within a group of candidates, the share of equal bits, corrected for those that
are equal by chance, tells which sets are worth comparing in full, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import hashing
from riskframe.llm.bloom import possible_hits
from riskframe.llm.columns import stored
from riskframe.llm.graph import components

SHINGLE = 4
PERCENT = 80
MINIMA, BAND, BITS = 128, 4, 2
PER_WORD = 64 // BITS
#: Estimates stray by 0.04 around the similarity; a set that is linked falls below this once in some ten million cases.
LEAST_ESTIMATE = 0.56
#: Sets of a group are compared in blocks of about this many texts and word runs.
BLOCK_TEXTS, BLOCK_RUNS = 4_000, 4_000_000
SLICE_BYTES = 1 << 21
_RNG = np.random.default_rng(11)
FACTORS, TURNS = _RNG.integers(1, 1 << 63, (2, MINIMA), dtype=np.uint64)
FACTORS |= np.uint64(1)
ODD_BITS = np.uint64(0x5555555555555555)


def minima(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The least value of each set (given one after the other, none empty) under each hash function."""
    starts = np.cumsum(counts) - counts
    return np.column_stack([np.minimum.reduceat((runs ^ t) * f, starts) for f, t in zip(FACTORS, TURNS)])


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of minima; sets that agree in all minima of a band share it."""
    banded = least.reshape(len(least), -1, BAND)
    key = np.arange(banded.shape[1], dtype=np.uint64)[None, :]
    for i in range(BAND):
        key = hashing.mixed(key + banded[:, :, i])
    return key


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The lowest bits of the minima, packed into a few 64-bit words."""
    low = hashing.mixed(least) & np.uint64((1 << BITS) - 1)
    shifts = np.arange(PER_WORD, dtype=np.uint64) * np.uint64(BITS)
    return np.bitwise_or.reduce(low.reshape(len(low), -1, PER_WORD) << shifts, axis=2)


def estimated_similarity(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity to each of ``others``, without the share of minima whose bits are equal by chance."""
    apart = bits ^ others
    apart = np.bitwise_count((apart | (apart >> np.uint64(1))) & ODD_BITS).sum(1, dtype=np.int64)
    chance = 0.5**BITS
    return (1 - apart / MINIMA - chance) / (1 - chance)


class Block:
    """Sets of word runs with their packed bits."""

    def __init__(self, table: pa.Table):
        self.docs = table["doc"].to_numpy()
        self.sets = [np.asarray(x.values).view(np.uint64) for x in table["runs"]]
        self.sizes = np.array([len(s) for s in self.sets], np.int64)
        bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64)
        self.bits = bits.reshape(len(self.docs), -1)

    def linked(self, runs: np.ndarray, bits: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Those of ``rows`` whose sets are linked with ``runs``."""
        sizes = self.sizes[rows]
        near = (100 * np.minimum(sizes, len(runs)) >= PERCENT * np.maximum(sizes, len(runs))) & (
            estimated_similarity(bits, self.bits[rows]) >= LEAST_ESTIMATE)
        rows = rows[near]
        if not len(rows):
            return rows
        all_runs = np.concatenate([self.sets[i] for i in rows])
        at = np.minimum(np.searchsorted(runs, all_runs), len(runs) - 1)
        starts = np.cumsum(self.sizes[rows]) - self.sizes[rows]
        both = np.add.reduceat(runs[at] == all_runs, starts, dtype=np.int64)
        return rows[both * (100 + PERCENT) >= PERCENT * (self.sizes[rows] + len(runs))]

    def spanning_links(self) -> Iterator[tuple[int, int]]:
        """Links that connect what is linked within the block. What is found once is not looked for again."""
        left = np.argsort(self.docs, kind="stable")
        while len(left):
            waiting, left = [left[0]], left[1:]
            while waiting and len(left):
                row = waiting.pop()
                found = self.linked(self.sets[row], self.bits[row], left)
                left = left[~np.isin(left, found)]
                waiting.extend(found)
                yield from ((self.docs[row], self.docs[i]) for i in found)


def _links(pairs: list[tuple[int, int]]) -> pa.Table:
    return pa.table({name: pa.array([int(p[i]) for p in pairs], pa.int64()) for i, name in enumerate("ab")})


def _signed(docs: DataFrame) -> DataFrame:
    """``doc``, its number of runs ``n``, two hashes of the whole set, its packed bits and its band keys."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in hashing.text_slices(batch.column(1), SLICE_BYTES):
                runs, counts = hashing.shingle_runs(data, offsets, SHINGLE)
                some = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[some]
                whole = np.zeros((2, len(counts)), np.uint64)
                bits, keys = np.zeros((len(counts), MINIMA // PER_WORD), np.uint64), np.zeros((0, MINIMA // BAND), np.uint64)
                if len(some):
                    whole[:, some] = [np.add.reduceat(hashing.mixed(r), starts) for r in (runs, ~runs)]
                    least = minima(runs, counts[some])
                    bits[some], keys = packed_bits(least), band_keys(least)
                width = np.where(counts > 0, MINIMA // BAND, 0)
                ends = [np.append(0, np.cumsum(w)).astype(np.int32) for w in (width, np.full(len(counts), bits.shape[1]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(counts)), pa.array(counts.astype(np.int64)), *[pa.array(w.view(np.int64)) for w in whole],
                     pa.ListArray.from_arrays(ends[1], bits.ravel().view(np.int64)), pa.ListArray.from_arrays(ends[0], keys.ravel().view(np.int64))],
                    ["doc", "n", "h1", "h2", "bits", "keys"])
    return docs.mapInArrow(made, "doc long, n long, h1 long, h2 long, bits array<long>, keys array<long>")


def _full_sets(docs: DataFrame) -> DataFrame:
    """``doc`` and its sorted ``runs``."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in hashing.text_slices(batch.column(1), SLICE_BYTES):
                runs, counts = hashing.shingle_runs(data, offsets, SHINGLE)
                ends = np.append(0, np.cumsum(counts)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(counts)),
                                                  pa.ListArray.from_arrays(ends, runs.view(np.int64))], ["doc", "runs"])
    return docs.mapInArrow(made, "doc long, runs array<long>")


def _links_across(spark: SparkSession, large: DataFrame, links: DataFrame) -> DataFrame:
    """``links`` and those between the blocks of large groups.

    First one text of each part found so far is compared with all blocks, then every text outside the largest part of its
    group: any link between two parts has such a text at one end. Of the texts found, one of each part is enough.
    """
    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        pairs = []
        if len(block) and len(asked):
            own, others, part = Block(block), Block(asked), block["part"].to_numpy()
            for doc, runs, bits, known in zip(others.docs, others.sets, others.bits, asked["part"].to_numpy()):
                found = own.linked(runs, bits, np.flatnonzero(part != known))
                pairs += [(doc, own.docs[found[i]]) for i in np.unique(part[found], return_index=True)[1]]
        return _links(pairs)

    for everything in (False, True):
        parts = components(spark, links, "a", "b")
        now = stored(spark, large.join(parts, F.col("doc") == F.col("node"), "left").withColumn(
            "part", F.coalesce("component", "doc")).drop("node", "component"), "signature-parts")
        sizes = now.groupBy("cluster", "part").count()
        main = sizes.groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
        asked = now.join(main, "cluster").where("part <> main") if everything else now.where("doc = part")
        asked = stored(spark, asked.select("cluster", "doc", "runs", "bits", "part", F.explode(
            F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")), "signature-asked")
        found = now.groupBy("cluster", "block").cogroup(asked.groupBy("cluster", "block")).applyInArrow(search, "a long, b long")
        links = stored(spark, links.union(found), "signature-links")
    return links


def link_by_signatures(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_shingles``, ``component_id`` (the smallest key that links lead to) and ``kept`` for every document; of each
    component, only the document with that key is kept.

    Two texts are linked when their sets of four-word runs have a Jaccard similarity of at least 0.8; words are compared
    without regard to the case of A-Z, and a text of fewer words is one run. Full sets confirm every link. A link of
    exactly that similarity is missed once in some ten million cases, a closer one less often. Null texts and texts without
    words have no runs and no links. Keys are integers. Rows that repeat a key are linked as one and share its answer; a
    row without a key has no links, a null component, and is kept.
    """
    keyed = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = stored(spark, _signed(keyed), "signatures")
    usable = signed.where("n > 0 and doc is not null")
    copies = stored(spark, usable.groupBy("h1", "h2").agg(F.min("doc").alias("first")).join(
        usable.select("h1", "h2", "doc"), ["h1", "h2"]).select("doc", "first").distinct(), "signature-copies")

    firsts = usable.join(copies.where("doc = first").select("doc"), "doc", "left_semi").select("doc", "n", "bits", "keys")
    banded = firsts.select("doc", F.explode("keys").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    edges = banded.join(shared, "band").where("doc > least").select("doc", "least")
    groups = stored(spark, components(spark, edges, "doc", "least").select(
        F.col("node").alias("doc"), F.col("component").alias("cluster")), "signature-groups")

    sets = _full_sets(possible_hits(keyed.where("doc is not null"), "doc", groups, "doc"))
    sets = sets.join(groups, "doc").join(firsts.select("doc", "bits", "n"), "doc").where(F.size("runs") == F.col("n")).dropDuplicates(["doc"])
    sizes = firsts.join(groups, "doc").groupBy("cluster").agg(
        (F.floor(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n") / BLOCK_RUNS)) + 1).cast("int").alias("blocks"))
    sets = stored(spark, sets.join(sizes, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")), "signature-sets")
    links = stored(spark, sets.groupBy("cluster", "block").applyInArrow(
        lambda table: _links(list(Block(table).spanning_links())), "a long, b long"), "signature-links")
    large = sets.where("blocks > 1")
    if not large.isEmpty():
        links = _links_across(spark, large, links)

    found = components(spark, links.union(copies.where("doc <> first")), "a", "b")
    kind = docs.schema[key].dataType
    answer = F.coalesce("component", "doc")
    return signed.join(found, F.col("doc") == F.col("node"), "left").select(
        F.col("doc").cast(kind).alias(key), F.col("n").alias("n_shingles"), answer.cast(kind).alias("component_id"),
        F.coalesce(F.col("doc") == answer, F.lit(True)).alias("kept"))
