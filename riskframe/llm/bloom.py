"""A blocked Bloom filter as a small table: it spares rows an exact join, which decides."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter never has more blocks, so the table that is broadcast stays below 5 MB for any number of keys.
BLOCKS = 1 << 16
BITS_PER_KEY = 6


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _masks(key: Column) -> list[Column]:
    """The bits of a key within its block of four 64-bit words, as one mask per word."""
    h = F.xxhash64(F.lit(1), key)
    at = [F.shiftrightunsigned(h, 8 * i).bitwiseAND(F.lit(255)) for i in range(BITS_PER_KEY)]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def bit(b: Column, word: int) -> Column:
        shifted = F.call_function("shiftleft", one, b.bitwiseAND(F.lit(63)).cast("int"))
        return F.when(F.shiftright(b, 6) == word, shifted).otherwise(none)
    return [reduce(Column.bitwiseOR, [bit(b, word) for b in at]) for word in range(4)]


def filter_table(keys: DataFrame, key: str) -> DataFrame:
    """One row per block that some key falls into, with its 256 bits."""
    marked = keys.select(_block(F.col(key)).alias("__block"), *[m.alias(f"__w{i}") for i, m in enumerate(_masks(F.col(key)))])
    return marked.groupBy("__block").agg(*[F.bit_or(f"__w{i}").alias(f"__f{i}") for i in range(4)])


def possible_hits(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``column`` may be among ``keys``: all that are, and a few others."""
    held = [F.col(f"__f{i}").bitwiseAND(m) == m for i, m in enumerate(_masks(F.col(column)))]
    blocks = F.broadcast(filter_table(keys, key))
    return rows.withColumn("__block", _block(F.col(column))).join(blocks, "__block").where(
        reduce(Column.__and__, held)).select(*rows.columns)
