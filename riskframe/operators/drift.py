"""How far the values of many columns have moved from a reference, for any number of groups at once.

All columns are compared in one long table of (column, group, value) counts, so each is neither sorted nor joined on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ordering import bucket_count, range_splits, running_sum
from riskframe.session import write_once


def long_values(df: DataFrame, columns: list[str], keep: list[str], kind: str) -> DataFrame:
    """``keep``, ``column`` and its non-null ``value`` for every row, in the type ``kind``."""
    return df.select(*keep, *[F.col(c).cast(kind).alias(c) for c in columns]).unpivot(keep, columns, "column", "value").where("value is not null")


def value_drift(reference: DataFrame, values: DataFrame, group: str, ordered: bool) -> DataFrame:
    """``drift`` and ``unseen_rate`` per ``column`` and ``group`` of ``values``, against ``reference`` (``column``, ``value``).

    With ``ordered`` values, drift is the largest difference, over all x, between both shares of values up to x; otherwise it is
    half the sum of the differences in the share of each value. The unseen rate is the share of values that the reference
    lacks. A column without values on one side has no row.
    """
    # Several steps read the counts, so the values are only counted once.
    known = write_once(reference.groupBy("column", "value").agg(F.count(F.lit(1)).alias("t")), "drift")
    own = write_once(values.groupBy("column", group, "value").agg(F.count(F.lit(1)).alias("n")), "drift")
    if ordered:
        # Each side's share only changes at its own values: the largest gap is at a value of the group or just before it.
        # Both sides are put in order together, so that no value has to be looked up on the other side.
        both = known.unionByName(own, allowMissingColumns=True)
        # One column can fill a whole range of values, so ranges are fine enough for the tasks to get equal shares.
        (splits,) = range_splits(both, ["value"], [bucket_count(both, 16)])
        found = running_sum(both, ["value"], "t", "t_upto", by=["column"], splits=splits, tied="t", whole="t_all")
        found = write_once(found.where("n is not null and t_all is not null"), "drift")
        rows = running_sum(found, ["value"], "n", "n_upto", by=["column", group], splits=splits, whole="n_all")
    else:
        sizes = known.groupBy("column").agg(F.sum("t").alias("t_all"))
        totals = own.groupBy("column", group).agg(F.sum("n").alias("n_all")).join(sizes, "column")
        rows = own.join(known, ["column", "value"], "left").na.fill(0, ["t"]).join(totals, ["column", group])

    def gap(t: Column, n: Column) -> Column:
        return F.abs(t / F.col("t_all") - n / F.col("n_all"))
    if ordered:
        t, n = F.col("t_upto"), F.col("n_upto")
        drift = F.max(F.greatest(gap(t, n), gap(t - F.col("t"), n - F.col("n"))))
    else:
        # Values that the group lacks differ by their whole share; it is what the found ones leave of 1.
        drift = (F.sum(gap(F.col("t"), F.col("n")) - F.col("t") / F.col("t_all")) + 1) / 2
    return rows.groupBy("column", group).agg(
        drift.alias("drift"), (F.sum(F.when(F.col("t") == 0, F.col("n")).otherwise(0)) / F.first("n_all")).alias("unseen_rate"))
