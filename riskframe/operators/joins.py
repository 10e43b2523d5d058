"""Joins between event tables, side tables and scored tables.

The join algorithm is left to Catalyst and adaptive execution: a side table that turns out small at run
time is broadcast by Spark's own size check; otherwise both sides shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(events: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Left equi-join: unmatched events keep null side columns; k matching side rows give k rows."""
    return events.join(side, key, "left")


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of ``one_row`` - a frame of exactly one row, such as a global aggregate -
    added to every row.

    The row is packed into one struct and read through a scalar subquery, which Spark evaluates once and
    embeds as a constant: no join and no shuffle of ``df``.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols).alias("__one")).scalar()
    return df.withColumn("__one", packed).select(*df.columns, *[F.col("__one").getField(c).alias(c) for c in cols])


def orphan_count(side: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Number of side rows whose key matches no event."""
    keys = events.select(key).distinct()
    return side.join(keys, key, "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))


def join_coverage(events: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Distinct events, how many have a side row, and the percentage."""
    event_keys = events.select(key).distinct()
    side_keys = side.select(key).distinct()
    covered = event_keys.join(side_keys, key, "left_semi").agg(F.count(F.lit(1)).alias("covered"))
    total = event_keys.agg(F.count(F.lit(1)).alias("events"))
    return attach_one_row(total, covered).withColumn(
        "coverage_pct", F.try_divide(F.col("covered") * F.lit(100.0), F.col("events")))


def align_scores(baseline: DataFrame, candidate: DataFrame, key: str, by: list[str] | None = None) -> DataFrame:
    """Pair two scored sets on ``key`` and count rows each side lacks, per ``by`` group.

    ``baseline`` and ``candidate`` hold ``key`` (and the ``by`` columns). The result has one row per group:
    rows of each side, rows only one side has, and whether the two sets are aligned.
    """
    by = list(by or [])
    a = baseline.select(key, *by).withColumn("__a", F.lit(1))
    b = candidate.select(key, *by).withColumn("__b", F.lit(1))
    paired = a.join(b, [key, *by], "full_outer")
    out = paired.groupBy(*by).agg(
        F.count("__a").alias("baseline_rows"),
        F.count("__b").alias("candidate_rows"),
        F.count_if(F.col("__b").isNull()).alias("only_baseline"),
        F.count_if(F.col("__a").isNull()).alias("only_candidate"),
    )
    return out.withColumn("aligned", (F.col("only_baseline") == 0) & (F.col("only_candidate") == 0)
                          & (F.col("baseline_rows") == F.col("candidate_rows")))


def require_aligned(alignment: DataFrame) -> None:
    """Raise when any group of an :func:`align_scores` result is not aligned (one-row aggregate check)."""
    bad = alignment.agg(F.count_if(~F.col("aligned")).alias("bad")).first()["bad"]
    if bad:
        raise ValueError(f"score sets are not aligned in {bad} group(s); refusing a pairwise comparison")
