"""Hashes over the bytes of many texts at once, and the keys that occur more than once in a corpus.

Texts are handled as Arrow buffers in slices of bounded size, so that numpy sees a few large arrays instead of many
strings. All arithmetic is modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SYMBOLS = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Keys of one part are compared in one task.
PART_KEYS = 1_000_000


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_slices(column: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of consecutive rows that hold up to ``limit`` bytes (or one longer text)."""
    whole = column.fill_null("").cast(pa.large_string())
    _, ends, data = whole.buffers()
    ends = np.frombuffer(ends, np.int64)[whole.offset:whole.offset + len(whole) + 1] if len(whole) else np.zeros(1, int)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(whole):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


class RangeHash:
    """Hash of any byte range in constant time, from running sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, BASE)
        powers[0] = 1
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(SYMBOLS[data] * np.multiply.accumulate(powers)[:-1])])
        powers[1:] = INVERSE
        self.inverse = np.multiply.accumulate(powers)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def shingle_runs(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of each text's different runs of ``size`` words, text after text, and their number per text.

    A shorter text has its whole word sequence as its only run; one without words has none. A-Z count as lower case.
    """
    data = LOWER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    word = np.concatenate([[False], ~SPACE[data], [False]])
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    ends = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    hashes = np.concatenate([RangeHash(data)(starts, ends), np.zeros(size, np.uint64)])
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    runs = mixed(sum(hashes[k:len(starts) + k] * w for k, w in enumerate(weights)))
    first = np.searchsorted(starts, offsets)
    n, first = np.diff(first), first[:-1]
    short = np.flatnonzero((n > 0) & (n < size))
    whole = n[short].astype(np.uint64)
    for k, w in enumerate(weights[:-1]):
        whole += np.where(k < n[short], hashes[first[short] + k] * w, np.uint64(0))
    runs[first[short]] = mixed(whole)
    counts = np.maximum(n - size + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), n)
    inside = np.arange(len(text)) - first[text] < counts[text]
    runs, text = runs[inside], text[inside]
    cuts = np.cumsum(np.concatenate([[0], counts])).tolist()
    for a, b in zip(cuts[:-1], cuts[1:]):
        runs[a:b].sort()
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[new], np.bincount(text[new], minlength=len(n))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The runs of ``shingle_runs`` as one array per text."""
    runs, counts = shingle_runs(data, offsets, size)
    cuts = np.cumsum(np.concatenate([[0], counts])).tolist()
    return [runs[a:b] for a, b in zip(cuts[:-1], cuts[1:])]


def key_rows(key: np.ndarray, columns: list[np.ndarray], parts: int, kind: str = "u8") -> Iterator[dict]:
    """Pack the keys of one slice, each with its columns, into one row per part of the key space.

    Parts are told apart by a hash of the key, since keys that are the smallest of many hashes all lie near 0.
    A key found twice here is known to be repeated. Only one of its rows goes to the key's own part, marked as such;
    the others are spread, so that a very common key doesn't fill its part. With the ``kind`` "u4", only the lower half
    of a key is packed: half the bytes, but one key in some thousands is then taken as repeated by chance.
    """
    if not len(key):
        return
    order = np.argsort(key, kind="stable")
    key, columns = key[order], [c[order] for c in columns]
    same = np.concatenate([[False], key[1:] == key[:-1], [False]])
    again, twice = same[:-1], same[:-1] | same[1:]
    part = ((mixed(key) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    part[again] = np.arange(again.sum()) % parts
    order = np.lexsort((columns[0], part))  # columns that follow the first one compress well
    part, key, twice, columns = part[order], key[order], twice[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield {"part": int(part[a]), "twice": twice[a:b].tobytes(), "key": key[a:b].astype(kind).tobytes(),
               **{f"c{i}": c[a:b].tobytes() for i, c in enumerate(columns)}}


def repeated_keys(packed: DataFrame, columns: dict[str, str], kind: str = "u8") -> DataFrame:
    """All rows of ``key_rows`` whose key occurs more than once. ``columns`` gives their names and numpy types."""
    def repeated(table: pa.Table) -> pa.Table:
        def joined(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)
        key, twice = joined("key", kind), joined("twice", "?")
        order = np.argsort(key, kind="stable")
        same = np.concatenate([[False], key[order][1:] == key[order][:-1], [False]])
        keep = np.zeros(len(key), bool)
        keep[order] = same[:-1] | same[1:]
        keep |= twice
        out = {"key": pa.array(key[keep].astype("u8").view("i8"))}
        return pa.table(out | {n: pa.array(joined(f"c{i}", k)[keep]) for i, (n, k) in enumerate(columns.items())})

    sql = {"i8": "long", "i4": "int"}
    return packed.groupBy("part").applyInArrow(repeated, ", ".join(["key long", *[f"{n} {sql[k]}" for n, k in columns.items()]]))


def packed_schema(columns: int) -> str:
    return ", ".join(["part int", "twice binary", "key binary", *[f"c{i} binary" for i in range(columns)]])


def packed_arrow(columns: int) -> pa.Schema:
    return pa.schema([("part", pa.int32()), *[(c, pa.binary()) for c in ("twice", "key", *[f"c{i}" for i in range(columns)])]])


def parts_for(docs: DataFrame, text: str, bytes_per_key: float) -> int:
    """How many parts the keys of all texts need."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(size / bytes_per_key / PART_KEYS) + 1
