"""Removal of long repeated strings: every byte that lies in a string of 200 bytes found more than once.

Two equal strings have equal smallest hashes among their short pieces. So a text is cut into runs of strings with
the same smallest piece, and only runs whose piece occurs again are looked at. Equal runs are counted. A long string
reaches far to one side of its piece at least, so of the different runs with the same piece, only those are left that
agree with another one on such a side. They are indexed together by their Burrows-Wheeler transform, in which intervals are
extended backwards, breadth first, to find where neighbouring suffixes have fewer than 200 bytes in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import hashing
from riskframe.llm.bloom import possible_hits
from riskframe.llm.columns import stored

LENGTH = 200
PIECE = 16
#: A string holds at least this many bytes before its smallest piece or after it.
SIDE = (LENGTH - PIECE) // 2
SLICE_BYTES = 1 << 18
#: Runs with about this many bytes are indexed together.
INDEX_BYTES = 1 << 20
#: A piece with more different runs than this is common; its strings are compared one by one all over the cluster.
COMMON = 10_000
END = 255  # no byte of UTF-8


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each window of ``width`` values."""
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[: len(values) - width + 1], out[width - span:]) if width > span else out


def _eight(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one big-endian number; zeros follow the end."""
    out = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        out = (out[:-step] << np.uint64(8 * step)) | out[step:]
    return out


def _pieces(data: np.ndarray) -> np.ndarray:
    """Hash of the piece at each place."""
    eight, n = _eight(data), max(len(data) - PIECE + 1, 0)
    return hashing.mixed(eight[:n] * hashing.BASE + hashing.mixed(eight[PIECE - 8:][:n]))


def runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of consecutive strings of ``length`` bytes with the same smallest piece at the same place.

    Returns the row, the first and last start within its text, the piece's hash and a hash of the run's bytes.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    piece = _pieces(data)
    least = _smallest(piece, length - PIECE + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    inside = np.arange(len(least)) + length <= offsets[row + 1]
    leaves = piece[: len(least) - 1] == least[:-1]  # the next string no longer holds this one's smallest piece
    new = np.concatenate([[True], leaves | (least[1:] != least[:-1]) | (row[1:] != row[:-1]), [True]])
    first = np.flatnonzero(new[:-1])
    last = np.flatnonzero(new[1:])
    last = np.minimum(last, offsets[row[first] + 1] - length)
    keep = inside[first]
    first, last = first[keep], last[keep]
    row = row[first]
    return row, first - offsets[row], last - offsets[row], least[first], hashing.RangeHash(data)(first, last + length)


def sides(values: list[bytes], key: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run's smallest piece with the ``SIDE`` bytes before it, and with those after it; 0 where it has fewer.

    ``span`` is the distance of the run's last string from its first: the piece is the first equal one from there on.
    """
    data = np.frombuffer(b"".join(values), np.uint8)
    end = np.cumsum([len(v) for v in values])
    start = np.concatenate([[0], end[:-1]])
    row = np.repeat(np.arange(len(values)), end - start)[: max(len(data) - PIECE + 1, 0)]
    same = np.flatnonzero(_pieces(data) == key[row])
    same = same[same >= (start + span)[row[same]]]
    _, first = np.unique(row[same], return_index=True)
    at, of = same[first], hashing.RangeHash(data)
    before = np.where(at - start >= SIDE, of(np.maximum(at - SIDE, 0), at + PIECE), np.uint64(0))
    after = np.where(end - at - PIECE >= SIDE, ~of(at, np.minimum(at + PIECE + SIDE, len(data))), np.uint64(0))
    return before, after


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``length`` bytes.

    Each round sorts by the ranks of as many following stretches as fit into one number.
    """
    key, known = _eight(data), 8
    bits = (len(data) + 1).bit_length()
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(len(data), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if known >= length:
            return order
        key, step = rank + 1, known
        for _ in range(63 // bits - 1):
            key <<= bits
            key[: max(len(data) - known, 0)] += rank[known:] + 1
            known += step


def long_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place between neighbours in ``order``, whether both suffixes share at least ``length`` bytes.

    All suffixes that start with a string form an interval. Starting from the empty string, intervals are extended
    by one byte to the left through the Burrows-Wheeler transform, all of one string length at a time. The first
    time an interval ends at a place, the length so far is the common prefix there; places that no interval has
    reached after ``length`` steps share more. Each interval goes on only if its end was new.
    """
    n = len(data)
    transform = data[order - 1]
    extended = np.empty(n, np.int64)  # where the suffix that is one byte longer stands
    extended[np.argsort(transform, kind="stable")] = np.arange(n)
    reached = np.zeros(n + 1, bool)
    reached[[0, n]] = True
    owner = np.full(n + 2, -1, np.int64)
    start, end, serial = np.array([0]), np.array([n]), 0
    for step in range(length):
        sizes = end - start
        interval = np.repeat(np.arange(len(start)), sizes)
        at = np.arange(len(interval)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[interval]
        to, own = extended[at], (serial + interval) * 256 + transform[at]  # one name for each interval and byte
        serial += len(start)
        owner[to + 1] = own
        start, end = np.sort(to[owner[to] != own]), np.sort(to[owner[to + 2] != own]) + 1
        new = ~reached[end] if step else np.ones(len(end), bool)
        reached[end] = True
        start, end = start[new], end[new]
        if not len(start):
            break
    return ~reached


def repeated_starts(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """Per text, the starts of its strings of ``length`` bytes that occur again in these texts."""
    data = np.frombuffer(b"".join(t + bytes([END]) for t in texts), np.uint8)
    order = suffix_order(data, length)
    shared = long_prefixes(data, order, length)
    again = np.zeros(len(data), bool)
    again[order] = shared[:-1] | shared[1:]
    out, start = [], 0
    for t in texts:
        out.append(np.flatnonzero(again[start:start + max(len(t) - length + 1, 0)]))
        start += len(t) + 1
    return out


def spans(starts: np.ndarray, length: int = LENGTH) -> list[tuple[int, int]]:
    """The stretches that strings with these ascending starts cover."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(a[0]), int(a[-1]) + length) for a in np.split(starts, cut)]


def _shared_runs(docs: DataFrame) -> DataFrame:
    """All runs whose smallest piece occurs again, with the starts of their first and last string."""
    parts = hashing.parts_for(docs, "text", 90)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in hashing.text_slices(batch.column(1), SLICE_BYTES):
                row, first, last, key, content = runs(data, offsets)
                doc = batch.column(0).slice(at, len(offsets) - 1).to_numpy()[row]
                rows = list(hashing.key_rows(key, [doc, first.astype("i4"), last.astype("i4"), content], parts))
                yield from pa.Table.from_pylist(rows, hashing.packed_arrow(4)).to_batches()
    packed = docs.select("id", "text").mapInArrow(made, hashing.packed_schema(4))
    return hashing.repeated_keys(packed, {"doc": "i8", "first": "i4", "last": "i4", "content": "i8"})


def _cut(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (doc, first, last and other columns) with the bytes of each run as ``value``."""
    by_doc = wanted.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "key", "content")).alias("cuts"))
    texts = possible_hits(docs, "id", by_doc, "doc").join(by_doc, F.col("id") == F.col("doc"))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(c["key"], c["content"], c["last"] - c["first"], data[c["first"]:c["last"] + LENGTH])
                     for text, cuts in zip(batch.column(0), batch.column(1)) for data in [text.as_py().encode()] for c in cuts.as_py()]
            if found:
                key, content, span, values = zip(*found)
                both = sides(values, np.array(key, np.int64).view(np.uint64), np.array(span))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(content), pa.array(values, pa.binary()),
                                                  *[pa.array(x.view(np.int64)) for x in both]], ["key", "content", "value", "before", "after"])
    return texts.select("text", "cuts").mapInArrow(made, "key long, content long, value binary, before long, after long")


def _alike(spark: SparkSession, cut: DataFrame) -> DataFrame:
    """The runs that agree with another one on one side of their piece, and a few others."""
    cut = cut.withColumn("id", F.xxhash64("key", "content"))
    side = cut.select("id", F.explode(F.array("before", "after")).alias("side")).where("side <> 0")
    shared = side.groupBy("side").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("side")
    near = stored(spark, side.join(shared, "side", "left_semi").select("id"), "repeats-alike")
    return possible_hits(cut, "id", near, "id").select("key", "content", "value")


def _indexed(table: pa.Table) -> pa.Table:
    """Covered stretches of each run, found with the runs that may share strings with it."""
    found = [spans(x) for x in repeated_starts(table["value"].to_pylist())]
    kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
    return pa.table({"key": table["key"], "content": table["content"],
                     "spans": pa.array([[{"from": a, "to": b} for a, b in x] for x in found], kind)})


def _one_by_one(cut: DataFrame, parts: int) -> DataFrame:
    """The same for runs with a common piece: each string is a key of its own, so that no task holds them all."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content, value in zip(*(c.to_pylist() for c in batch.columns)):
                start = np.arange(len(value) - LENGTH + 1)
                string = hashing.RangeHash(np.frombuffer(value, np.uint8))(start, start + LENGTH)
                same = [np.full(len(start), x, np.int64) for x in (key, content)]
                rows = list(hashing.key_rows(string, [*same, start.astype("i4")], parts))
                yield from pa.Table.from_pylist(rows, hashing.packed_arrow(3)).to_batches()
    packed = cut.mapInArrow(made, hashing.packed_schema(3))
    again = hashing.repeated_keys(packed, {"piece": "i8", "content": "i8", "start": "i4"})
    span = F.struct(F.col("start").alias("from"), (F.col("start") + LENGTH).alias("to"))
    return again.groupBy(F.col("piece").alias("key"), "content").agg(F.collect_list(span).alias("spans"))


def repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc`` and its covered stretches ``spans`` (from, to; they may overlap), for texts that have any."""
    shared = stored(spark, _shared_runs(docs), "repeats-runs")
    run = F.struct("doc", "first", "last")
    kinds = shared.groupBy("key", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(run).alias("run"))
    per_key = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"))
    kinds = stored(spark, kinds.join(per_key, "key").select("key", "content", "copies", "kinds", "run.*"), "repeats-kinds")

    # Copies of a run are covered entirely. All different runs of a piece are indexed, each of them once.
    several = kinds.where("kinds > 1")
    size = several.agg(F.sum(F.col("last") - F.col("first") + LENGTH)).first()[0] or 0
    cut = _alike(spark, stored(spark, _cut(docs, several), "repeats-cut"))
    common = kinds.where(F.col("kinds") > COMMON).select("key").distinct()
    bucket = F.pmod(F.xxhash64("key"), F.lit(size // INDEX_BYTES + 1))
    indexed = cut.join(common, "key", "left_anti").groupBy(bucket.alias("bucket")).applyInArrow(
        _indexed, "key long, content long, spans array<struct<from:int,to:int>>")
    rest = _one_by_one(cut.join(common, "key", "left_semi"), size // hashing.PART_KEYS + 1)
    found = stored(spark, indexed.union(rest).where(F.size("spans") > 0), "repeats-found")

    copied = kinds.where("copies > 1").select("key", "content")
    whole = shared.join(copied, ["key", "content"], "left_semi").select(
        "doc", F.col("first").alias("from"), (F.col("last") + LENGTH).alias("to"))
    part = shared.join(found, ["key", "content"]).select("doc", "first", F.explode("spans").alias("s")).select(
        "doc", (F.col("first") + F.col("s.from")).alias("from"), (F.col("first") + F.col("s.to")).alias("to"))
    return whole.union(part).groupBy("doc").agg(F.collect_set(F.struct("from", "to")).alias("spans"))


def drop_repeats(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                 with_bytes: bool = False) -> DataFrame:
    """Remove each byte that a string of 200 bytes covers which also starts anywhere else, in any text or the same.

    Strings are judged on the input, may overlap and never cross documents. Returns the key, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed stretches), ``kept_sha256`` and, if asked for, the remaining bytes as
    ``kept`` (a cut may fall within a character). Null texts count as empty and lose nothing. Keys are integers; each
    row is a text of its own, and a row without a key loses nothing.
    """
    base = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    found = stored(spark, repeated_spans(spark, base.where("id is not null")), "repeats-spans")
    schema = f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_bytes

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, covered in zip(*batch.columns):
                data, parts, end, n_spans = text.as_py().encode(), [], 0, 0
                for a, b in sorted((s["from"], s["to"]) for s in covered.as_py() or []):
                    if a > end or not n_spans:
                        parts.append(data[end:a])
                        n_spans += 1
                    end = max(end, b)
                kept = b"".join([*parts, data[end:]])
                out.append((doc.as_py(), len(data), len(data) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            names = [key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + with_bytes]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in list(zip(*out))[: len(names)]], names=names)
    return base.join(found, F.col("id") == F.col("doc"), "left").select("id", "text", "spans").mapInArrow(made, schema)
