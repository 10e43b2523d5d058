"""Audit of how far the sources of each language differ in their use of words.

Terms are counted in buckets by length: up to 8 bytes are packed into one 64-bit word and up to 16 bytes into two, which
a radix sort brings together; longer ones are sorted as bytes. Runs of equal terms then give the counts. Each slice of
texts sends its counts on as a few packed rows; those of equal terms meet in one task, which keeps the common terms only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm import hashing
from riskframe.llm.columns import stored

#: Bytes of terms: letters and everything beyond ASCII.
TERM = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
#: Bits of a 64-bit word that its first bytes fill.
FILLED = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)
SLICE_BYTES = 1 << 23
#: Counts of so many slices are merged at once.
MERGED_SLICES = 4096
#: Text bytes for each different term of a slice, roughly.
BYTES_PER_TERM = 20
#: Terms times sources that one task compares at once.
BLOCK_CELLS = 1 << 20

PACKED = "lang string, part int, slice long, sources array<string>, words int, terms binary, source binary, n binary, texts binary"


def radix_order(words: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """``order``, stably sorted by the words: one pass for each two bytes, as numpy sorts 16-bit numbers by radix."""
    for word in words:
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


class Terms:
    """Terms of one bucket: ``words`` is 1 or 2 for packed ones and 0 for long ones, which are a list of bytes."""

    def __init__(self, words: int, values: list):
        self.words, self.values = words, values

    @classmethod
    def unpack(cls, words: int, data: bytes) -> Terms:
        return cls(words, list(np.frombuffer(data, np.uint64).reshape(-1, words).T) if words else data.split(b" "))

    def pack(self) -> bytes:
        return np.column_stack(self.values).tobytes() if self.words else b" ".join(self.values)

    def order(self, first: np.ndarray) -> np.ndarray:
        """The order ``first``, stably sorted by term."""
        return radix_order(self.values, first) if self.words else np.array(sorted(first, key=self.values.__getitem__), np.int64)

    def take(self, at: np.ndarray) -> Terms:
        return Terms(self.words, [w[at] for w in self.values] if self.words else [self.values[i] for i in at])

    def changes(self) -> np.ndarray:
        """Whether each term differs from the one before."""
        if self.words:
            return np.any([np.append(True, w[1:] != w[:-1]) for w in self.values], axis=0)
        return np.array([True, *[a != b for a, b in zip(self.values[:-1], self.values[1:])]])

    def hashes(self) -> np.ndarray:
        if self.words:
            return hashing.mixed(sum(hashing.mixed(w + np.uint64(i)) for i, w in enumerate(self.values)))
        sizes = np.array([len(v) for v in self.values])
        ends = np.cumsum(sizes)
        return hashing.RangeHash(np.frombuffer(b"".join(self.values), np.uint8))(ends - sizes, ends)

    def texts(self) -> list[bytes]:
        return np.column_stack(self.values).view(f"S{8 * self.words}").ravel().tolist() if self.words else self.values


def slice_terms(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple]:
    """For each bucket: its different (term, group) pairs, and how often and in how many texts each occurs.

    ``group`` holds a small number for each text.
    """
    data = np.append(hashing.LOWER[data], np.zeros(16, np.uint8))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.concatenate([[False], TERM[data], [False]])
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    length = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1 - start
    text = np.repeat(np.arange(len(group)), np.diff(np.searchsorted(start, offsets)))
    by_group = np.argsort(group[text], kind="stable")
    start, length, text = start[by_group], length[by_group], text[by_group]
    at_any_byte = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    for words, own in ((1, length <= 8), (2, (length > 8) & (length <= 16)), (0, length > 16)):
        own = np.flatnonzero(own)
        if not len(own):
            continue
        a, size = start[own], length[own]
        if words:
            terms = Terms(words, [at_any_byte[a + 8 * i] & FILLED[np.minimum(size - 8 * i, 8)] for i in range(words)])
        else:
            terms = Terms(0, [data[i:i + n].tobytes() for i, n in zip(a, size)])
        order = terms.order(np.arange(len(own)))
        terms, doc = terms.take(order), text[own[order]]
        new = terms.changes() | np.append(True, group[doc[1:]] != group[doc[:-1]])
        runs = np.flatnonzero(new)
        texts = np.add.reduceat(new | np.append(True, doc[1:] != doc[:-1]), runs, dtype=np.int64)
        yield terms.take(runs), group[doc[runs]], np.diff(np.append(runs, len(own))), texts


def _packed_counts(docs: DataFrame, parts: int) -> DataFrame:
    """The counts of each slice of texts as one row for each language, part of all terms and bucket."""
    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [pc.dictionary_encode(batch.column(i)) for i in range(2)]
            langs, sources = (c.dictionary.to_pylist() for c in codes)
            lang, source = (c.indices.to_numpy().astype(np.int64) for c in codes)
            keys, group = np.unique(lang * len(sources) + source, return_inverse=True)
            group = group.astype(np.min_scalar_type(len(keys)))
            for row, data, offsets in hashing.text_slices(batch.column(2), SLICE_BYTES):
                out = []
                for terms, at, n, texts in slice_terms(data, offsets, group[row:row + len(offsets) - 1]):
                    h = terms.hashes()
                    lang_of, source_of = np.divmod(keys[at], len(sources))
                    part = ((h >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                    place = lang_of * parts + part
                    order = np.argsort(place, kind="stable")
                    cuts = np.flatnonzero(np.append(True, np.diff(place[order]) != 0)).tolist()
                    for a, b in zip(cuts, [*cuts[1:], len(order)]):
                        own = order[a:b]
                        out.append({"lang": langs[lang_of[own[0]]], "part": int(part[own[0]]), "slice": int(h[0] >> np.uint64(1)),
                                    "sources": sources, "words": terms.words, "terms": terms.take(own).pack(),
                                    "source": source_of[own].astype("i4").tobytes(), "n": n[own].tobytes(), "texts": texts[own].tobytes()})
                if out:
                    yield from pa.Table.from_pylist(out, PACKED_ARROW).to_batches()
    return docs.mapInArrow(made, PACKED)


PACKED_ARROW = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("slice", pa.int64()), ("sources", pa.list_(pa.string())),
                          ("words", pa.int32()), *[(c, pa.binary()) for c in ("terms", "source", "n", "texts")]])


def _merged(rows: pa.Table) -> Iterator[tuple]:
    """Counts of equal terms and sources added up: for each bucket its terms, sources, occurrences and texts, by term."""
    names = pa.array(sorted({s for row in rows["sources"].to_pylist() for s in row}), pa.string())
    for words in pc.unique(rows["words"]).to_pylist():
        own = rows.filter(pc.equal(rows["words"], words)).to_pylist()
        codes = [pc.index_in(pa.array(r["sources"], pa.string()), names).to_numpy()[np.frombuffer(r["source"], "i4")] for r in own]
        source = np.concatenate(codes)
        n, texts = (np.concatenate([np.frombuffer(r[c], np.int64) for r in own]) for c in ("n", "texts"))
        terms = Terms.unpack(words, (b"" if words else b" ").join(r["terms"] for r in own))
        order = terms.order(np.argsort(source.astype(np.min_scalar_type(len(names))), kind="stable"))
        terms, source = terms.take(order), source[order]
        runs = np.flatnonzero(terms.changes() | np.append(True, source[1:] != source[:-1]))
        yield names, terms.take(runs), source[runs], np.add.reduceat(n[order], runs), np.add.reduceat(texts[order], runs)


def _repacked(rows: pa.Table) -> pa.Table:
    same = {c: rows[c][0].as_py() for c in ("lang", "part", "slice")}
    return pa.Table.from_pylist([same | {
        "sources": names.to_pylist(), "words": terms.words, "terms": terms.pack(), "source": source.astype("i4").tobytes(),
        "n": n.tobytes(), "texts": texts.tobytes()} for names, terms, source, n, texts in _merged(rows)], PACKED_ARROW)


def common_terms(docs: DataFrame, min_texts: int) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` there and ``all_n`` in the language, for every term found in at
    least ``min_texts`` texts of the language. ``docs`` has ``lang``, ``source`` and ``text``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = _packed_counts(docs, int(size / BYTES_PER_TERM / hashing.PART_KEYS) + 1)
    merges = int(size / SLICE_BYTES / MERGED_SLICES)
    while merges:
        packed = packed.withColumn("slice", F.pmod("slice", F.lit(merges))).groupBy("lang", "part", "slice").applyInArrow(
            _repacked, PACKED)
        merges //= MERGED_SLICES

    def kept(rows: pa.Table) -> pa.Table:
        out = []
        for names, terms, source, n, texts in _merged(rows):
            runs = np.flatnonzero(terms.changes())
            sizes = np.diff(np.append(runs, len(n)))
            common = np.repeat(np.add.reduceat(texts, runs) >= min_texts, sizes)
            total = np.repeat(np.add.reduceat(n, runs), sizes)
            found = terms.take(np.flatnonzero(common)).texts()
            out.append(pa.table({"lang": pa.array([rows["lang"][0].as_py()] * len(found), pa.string()),
                                 "source": names.take(pa.array(source[common])), "term": pa.array(found, pa.binary()).cast(pa.string()),
                                 "n": n[common], "all_n": total[common]}))
        return pa.concat_tables(out)
    return packed.groupBy("lang", "part").applyInArrow(kept, "lang string, source string, term string, n long, all_n long")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in a total, as a whole number of billionths.

    It is divided out three digits at a time, which is exact and stays within 64 bits for totals up to 10^15.
    """
    whole, rest, out = total + 2 * terms, n + 2, F.lit(1).cast("long")
    for unit in (1_000_000, 1_000, 1):
        out = out + F.call_function("div", rest * 1_000, whole) * unit
        rest = rest * 1_000 % whole
    return out


def _distance(p, q):
    return (p - q) * (p - q), p + q


def _pairs(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """``value`` for each two sources ``a`` and ``b`` of a language: their differences added up over all kept terms."""
    counted = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("m"), F.max("terms").alias("v"))
    blocks = counted.select("lang", (F.floor(F.col("m") * F.col("v") / BLOCK_CELLS) + 1).cast("int").alias("blocks"))
    cells = shares.join(blocks, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term", "p")
    columns = sources.join(blocks, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
                             F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0).alias("p"))

    def compared(cells: pa.Table, columns: pa.Table) -> pa.Table:
        columns = columns.sort_by("source")
        names, least = columns["source"].combine_chunks(), columns["p"].to_numpy()
        terms = cells["term"].combine_chunks().dictionary_encode()
        p = np.tile(least, (len(terms.dictionary), 1))
        p[terms.indices.to_numpy(), pc.index_in(cells["source"], names).to_numpy()] = cells["p"].to_numpy()
        a, b, value = [], [], []
        for i in range(len(names) - 1):
            apart, both = _distance(p[:, i:i + 1], p[:, i + 1:])
            value.append((apart // both).sum(0) if len(p) else np.zeros(len(names) - 1 - i, np.int64))
            a.append(np.full(len(value[-1]), i))
            b.append(np.arange(i + 1, len(names)))
        a, b, value = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b, value))
        lang = pa.array([columns["lang"][0].as_py()] * len(a) if len(names) else [], pa.string())
        return pa.table({"lang": lang, "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": pa.array(value)})
    return cells.groupBy("lang", "block").cogroup(columns.groupBy("lang", "block")).applyInArrow(
        compared, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(spark: SparkSession, docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_texts: int = 10, top: int = 10) -> DataFrame:
    """How each source differs from the others of its language, and the terms that it uses more than its language does.

    Terms are runs of letters and non-ASCII characters, without regard to the case of A-Z. A language keeps the terms
    found in at least ``min_texts`` of its texts; each has a smoothed share in the source, in the other sources and in the
    language. Two shares ``p`` and ``q`` differ by ``(p - q)^2 / (p + q)``, rounded down. The part ``pair`` ranks all
    other sources by the sum of differences; the part ``term`` has the ``top`` terms that the source prefers.

    Null texts, languages and sources count as empty ones. A source without terms is compared like the others; in a
    language that keeps no terms, all values are 0. Repeated rows count as often as they occur, and an empty table gives an
    empty result. Other columns are ignored.
    """
    own = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))])
    kept = stored(spark, common_terms(own, min_texts), "common-terms")
    langs = kept.groupBy("lang", "term").agg(F.first("all_n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("all_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = stored(spark, own.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").na.fill(0, ["total", "terms", "all_total"]), "sources")

    shares = stored(spark, kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        _share(F.col("all_n"), F.col("all_total"), F.col("terms")).alias("q")), "term-shares")
    pairs = _pairs(shares, sources)
    pairs = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(
        pairs.select("lang", "b", "a", "value"))
    apart, both = _distance(F.col("p"), F.col("q"))
    preferred = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.call_function("div", apart, both).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    ranked = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank")).union(
        preferred.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "source", F.lit("term"), "item", "value", "rank"))
    return ranked
