"""Time-ordered splits and exact, seeded samples.

A split sorts rows by ``(time, id)`` and cuts at ``floor(n * cumulative fraction)``. Cumulative fractions are
added in double precision before multiplying, so the boundary matches ``int(n * (f_train + f_val))``.
The keys to cut at come from :func:`riskframe.operators.ordering.keys_at_ranks`, which never routes the table
through one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordering import keys_at_ranks

THREE_WAY = (("train", 0.7), ("val", 0.15), ("test", 0.15))
HOLDOUT = (("train", 0.8), ("test", 0.2))
TOP_N_LIMIT = 200_000


def validate_fractions(parts) -> list[tuple[str, float]]:
    """Fractions must be non-negative, name distinct splits, and add up to 1 within 1e-6."""
    parts = [(str(name), float(frac)) for name, frac in parts]
    if not parts:
        raise ValueError("at least one split is required")
    names = [n for n, _ in parts]
    if len(set(names)) != len(names):
        raise ValueError(f"split names repeat: {names}")
    for name, frac in parts:
        if frac < 0 or math.isnan(frac):
            raise ValueError(f"fraction of {name!r} is negative or NaN: {frac}")
    total = sum(f for _, f in parts)
    if abs(total - 1.0) > 1e-6:
        raise ValueError(f"fractions add up to {total}, not 1")
    return parts


def cumulative_fractions(parts) -> list[float]:
    """Cumulative boundaries, added in double precision before any multiplication."""
    out, total = [], 0.0
    for _, frac in parts[:-1]:
        total += frac
        out.append(total)
    return out


def label_by_cuts(time_col: str, id_col: str, parts, cuts: list) -> Column:
    """Split name from the row key compared with the literal cut keys (None: every row is before it)."""
    label = None
    for (name, _), cut in zip(parts[:-1], cuts):
        if cut is None:
            before = F.lit(True)
        else:
            # Plain comparisons, unlike one of structs, reach the Parquet scan as filters.
            t, i = F.col(time_col), F.col(id_col)
            before = (t < F.lit(cut[0])) | ((t == F.lit(cut[0])) & (i < F.lit(cut[1])))
        label = F.when(before, F.lit(name)) if label is None else label.when(before, F.lit(name))
    return label.otherwise(F.lit(parts[-1][0]))


def temporal_split(df: DataFrame, time_col: str, id_col: str, parts=THREE_WAY, out: str = "split") -> DataFrame:
    """Label every row of ``df`` (one row per id) with its time split.

    Rows are ordered by ``(time_col, id_col)``; with ``n`` rows and 0-based position ``i``, a row belongs to
    the first split whose boundary ``floor(n * cumulative fraction)`` exceeds ``i``. The boundary keys are
    selected exactly on the narrow key projection (:func:`keys_at_ranks`); the rows of ``df`` - however
    wide - are then labelled by comparing their key with those literals, so they are never shuffled here.
    """
    parts = validate_fractions(parts)
    if len(parts) == 1:
        return df.withColumn(out, F.lit(parts[0][0]))
    _, cuts = keys_at_ranks(df.select(time_col, id_col), time_col, id_col, cumulative_fractions(parts))
    return df.withColumn(out, label_by_cuts(time_col, id_col, parts, cuts))


def development_split(df: DataFrame, time_col: str, id_col: str, parts=THREE_WAY, held_out: str = "test",
                      out: str = "split") -> DataFrame:
    """The split over all rows, with the held-out split's rows removed (boundaries are not moved)."""
    return temporal_split(df, time_col, id_col, parts, out).where(F.col(out) != F.lit(held_out))


def holdout_split(df: DataFrame, time_col: str, id_col: str, fraction: float = 0.8, out: str = "split") -> DataFrame:
    """Two-way split: the earliest ``floor(n * fraction)`` rows train, the rest test."""
    return temporal_split(df, time_col, id_col, (("train", fraction), ("test", 1.0 - fraction)), out)


def seeded_hash(id_col: str, seed: int) -> Column:
    """A deterministic pseudo-random long per id for the given seed."""
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def sample_fraction(df: DataFrame, id_col: str, fraction: float, seed: int = 42) -> DataFrame:
    """Exactly ``round-half-even(n * fraction)`` rows, without replacement, chosen by a seeded hash.

    Rows are ordered by ``(hash(seed, id), id)`` and those before the cut key are kept; the cut key is found
    by exact selection. ``df.sample`` is not used because its size is only approximately ``n * fraction``.
    """
    if not (0.0 < float(fraction) <= 1.0):
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    frac = float(fraction)
    # Python's round is half-to-even, the rule for the sample size.
    return _before_rank(df, id_col, seed, frac, lambda rows: int(round(rows * frac)))


def _before_rank(df: DataFrame, id_col: str, seed: int, fraction: float, rank: Callable[[int], int]) -> DataFrame:
    """The rows before the key at ``rank(rows)``, which is near ``fraction`` of all rows, in the order of ``(hash, id)``."""
    keyed = df.withColumn("__h", seeded_hash(id_col, seed))
    _, (cut,) = keys_at_ranks(keyed.select("__h", id_col), "__h", id_col, [fraction], rank_fn=lambda rows: [rank(rows)])
    if cut is None:
        return df
    key = F.struct(F.col("__h").alias("h"), F.col(id_col).alias("i"))
    bound = F.struct(F.lit(cut[0]).alias("h"), F.lit(cut[1]).alias("i"))
    return keyed.where(key < bound).drop("__h")


def _lowest_hashes(keyed: DataFrame, id_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the lowest ``(__h, id)`` keys, for a bounded ``n``.

    Seeded hashes are uniform over the 64-bit range, so a cut at about twice the expected share keeps some
    ``2n`` candidates, selected by a filter on every task; the exact ``n`` lowest are then taken from those
    few. Should fewer than ``n`` pass (vanishingly rare), the cut is widened and the step repeated.
    """
    total = keyed.count()
    if n >= total:
        return keyed
    share = min(1.0, (2.0 * n + 64.0) / total)
    while share < 1.0:
        cut = -(1 << 63) + int(share * (1 << 64))
        candidates = keyed.where(F.col("__h") < F.lit(cut))
        if candidates.count() >= n:
            return candidates.orderBy("__h", id_col).limit(n)
        share = min(1.0, 2.0 * share)
    return keyed.orderBy("__h", id_col).limit(n)


def sample_rows(df: DataFrame, id_col: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows without replacement (all rows when ``n <= 0`` or ``n`` reaches the row count)."""
    if n <= 0:
        return df
    if n <= TOP_N_LIMIT:
        return _lowest_hashes(df.withColumn("__h", seeded_hash(id_col, seed)), id_col, int(n)).drop("__h")
    total = df.count()
    return _before_rank(df, id_col, seed, n / total, lambda rows: int(n)) if n < total else df
