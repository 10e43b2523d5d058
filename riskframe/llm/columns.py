"""Column expressions and small table steps that several corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; no words for null."""
    spaced = F.translate(text, WHITE_SPACE[1:], " " * (len(WHITE_SPACE) - 1))
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_running_total(df: DataFrame, group: list[str], order: Column, value: Column, name: str,
                       ranges: int = 1024) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``order`` is a column of unique-enough longs spread over the whole long range, such as a hash. Each group is
    cut into ``ranges`` equal ranges of it; their sums give every range its start, so that only the rows
    of one range are ever sorted together and a group may hold any share of the table.
    """
    cut, shift = "__range", 64 - (ranges - 1).bit_length()
    ranged = df.withColumns({"__order": order, "__value": value}).withColumn(
        cut, F.shiftright("__order", shift).cast("int"))
    before = Window.partitionBy(*group).orderBy(cut).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*group, cut).agg(F.sum("__value").alias("__sum")).select(
        *group, cut, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    keys = [*group, cut]
    starts = starts.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__start")
    same = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
    inside = Window.partitionBy(*keys).orderBy("__order").rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("__start") + F.coalesce(F.sum("__value").over(inside), F.lit(0))
    return ranged.join(starts, same).withColumn(name, total).select(*df.columns, name)
