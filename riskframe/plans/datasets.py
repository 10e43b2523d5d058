"""Jobs that cut the payment table into time splits and seeded samples.

Every job here reads the payment table, keeps one row per payment, and ranks by ``(transaction_dt,
transaction_id)`` with the distributed exact rank, so the boundaries are exact at any size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.splits import (HOLDOUT, THREE_WAY, development_split as dev_split,
                                        holdout_split as two_way_split, sample_fraction, sample_rows as sample_n,
                                        temporal_split, validate_fractions)
from riskframe.session import scratch_path
from riskframe.sources.payments import merge_payment_tables as merged_rows, payments_with_split
from riskframe.sources.tables import ID_COL, LABEL_COL, TIME_COL, distinct_payments, write_table


def build_split_dataset(spark: SparkSession, data_dir: str, parts=THREE_WAY) -> DataFrame:
    """Distinct payments with ``split`` by time order, over the narrow id/time projection."""
    parts = validate_fractions(parts)
    keys = distinct_payments(spark, data_dir, [TIME_COL]).select(ID_COL, TIME_COL)
    return temporal_split(keys, TIME_COL, ID_COL, parts)


def split_payments_by_time(spark: SparkSession, data_dir: str, parts=THREE_WAY,
                           output_path: str | None = None) -> DataFrame:
    """Assign every payment to train/val/test by time order and write the split dataset.

    The fractions are validated first (non-negative, summing to 1). The dataset is written as Parquet
    partitioned by ``split`` - so later jobs prune to the split they need - and read back, which also cuts
    the lineage of the ranking plan.
    """
    split = build_split_dataset(spark, data_dir, parts)
    path = output_path or scratch_path(spark, f"split_payments/{uuid.uuid4().hex}")
    write_table(split, path, partition_by=["split"])
    return spark.read.parquet(path).select(ID_COL, TIME_COL, "split")


def merge_payment_tables(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every delivered payment row (copies kept) left-joined to its identity rows.

    A payment with k identity rows gives k rows; one with none keeps null identity columns. The join is
    left to adaptive execution: the identity table is broadcast only when its measured size is under
    Spark's broadcast threshold, otherwise both sides shuffle on the id and skewed ids are split. With
    ``output_path`` the merged table is written as Parquet and read back from there.
    """
    merged = merged_rows(spark, data_dir)
    if output_path is None:
        return merged
    write_table(merged, output_path)
    return spark.read.parquet(output_path)


def development_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and val rows of the three-way split; test rows are withheld (boundaries over all rows)."""
    keys = distinct_payments(spark, data_dir, [TIME_COL]).select(ID_COL, TIME_COL)
    return dev_split(keys, TIME_COL, ID_COL, THREE_WAY).select(ID_COL, "split")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way time split: the earliest 80% of payments train, the rest test."""
    keys = distinct_payments(spark, data_dir, [TIME_COL]).select(ID_COL, TIME_COL)
    return two_way_split(keys, TIME_COL, ID_COL, HOLDOUT[0][1]).select(ID_COL, "split")


def sample_train_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Seeded sample of exactly round-half-even(n_train * fraction) train payments, without replacement.

    Taken from the train split before any encoder is fitted, so a tuning run fits on the sample only.
    """
    train = (payments_with_split(spark, data_dir, [LABEL_COL]).where(F.col("split") == "train")
             .select(ID_COL, TIME_COL, LABEL_COL))
    return sample_fraction(train, ID_COL, fraction, seed)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Seeded sample of exactly ``n`` payments, or every payment when there are not more."""
    pay = distinct_payments(spark, data_dir, [TIME_COL, LABEL_COL]).select(ID_COL, TIME_COL, LABEL_COL)
    return sample_n(pay, ID_COL, n, seed)


def positive_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weight of a fraud row, (1 - r) / r for the train positive rate r; non-fraud rows weigh 1."""
    from riskframe.operators.metrics import class_weight_table

    train = payments_with_split(spark, data_dir, [LABEL_COL]).where(F.col("split") == "train")
    return class_weight_table(train, LABEL_COL)
