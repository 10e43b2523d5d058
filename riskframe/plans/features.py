"""Row-level feature jobs over the payment table.

Each job keeps one row per payment (or per merged payment/identity row) and adds expressions from
:mod:`riskframe.functions.columns`; the history features use the skew-safe operators of
:mod:`riskframe.operators.windows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions import columns as fx
from riskframe.operators.windows import time_since_previous, trailing_counts
from riskframe.session import write_once
from riskframe.sources.payments import IDENTITY_COLUMNS, VENDOR_COLUMNS, merged_distinct_payments
from riskframe.sources.tables import ID_COL, TIME_COL, distinct_payments

# Columns that get a missing-value flag by default: the payment columns found above the null-rate
# threshold in a full build.
DEFAULT_FLAG_COLUMNS = ["dist1", "r_emaildomain", "d2", "d5", "d6"]


def missing_value_flags(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """A 0/1 ``is_missing_{c}`` flag per payment for each listed column (an empty string is a value)."""
    cols = cols or DEFAULT_FLAG_COLUMNS
    pay = distinct_payments(spark, data_dir, cols)
    return pay.select(ID_COL, *[e.alias(n) for n, e in fx.missing_flags(cols).items()])


def email_domain_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether both e-mail domains are present, and each domain's suffix after the last dot (as stored)."""
    pay = distinct_payments(spark, data_dir, ["p_emaildomain", "r_emaildomain"])
    return pay.select(
        ID_COL,
        fx.both_present("p_emaildomain", "r_emaildomain").alias("both_emails_present"),
        fx.domain_suffix("p_emaildomain").alias("p_email_suffix"),
        fx.domain_suffix("r_emaildomain").alias("r_email_suffix"),
    )


def transaction_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, hour of day and weekday of each payment on the relative time axis."""
    pay = distinct_payments(spark, data_dir, [TIME_COL])
    return pay.select(ID_COL, *[e.alias(n) for n, e in fx.time_parts(TIME_COL).items()])


def vendor_block_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment over the raw vendor columns v1..v24, skipping nulls: count, mean, sample std, min, max."""
    pay = distinct_payments(spark, data_dir, VENDOR_COLUMNS)
    stats = fx.block_stats(VENDOR_COLUMNS, "v")
    return pay.select(ID_COL, *[stats[k].alias(k) for k in
                                ["v_nonnull_count", "v_mean", "v_std", "v_min", "v_max"]])


def row_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per merged row across the vendor block and across the identity block (numbers and text)."""
    merged = merged_distinct_payments(spark, data_dir, VENDOR_COLUMNS)
    return merged.select(ID_COL, fx.null_count(VENDOR_COLUMNS).alias("v_null_count"),
                         fx.null_count(IDENTITY_COLUMNS).alias("id_null_count"))


def card_seconds_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the same card's previous payment, over the whole table (history spans all splits)."""
    pay = distinct_payments(spark, data_dir, [TIME_COL, "card1"]).select(ID_COL, TIME_COL, "card1")
    return time_since_previous(pay, "card1", TIME_COL, ID_COL).select(ID_COL, "seconds_since_previous")


def trailing_card_counts(spark: SparkSession, data_dir: str, days: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Each card's earlier payments in the trailing 7 and 30 days, with no look-ahead."""
    pay = write_once(distinct_payments(spark, data_dir, [TIME_COL, "card1"]), "card_times")
    out = trailing_counts(pay, "card1", TIME_COL, ID_COL, list(days))
    return out.select(ID_COL, *[f"card_count_{d}d" for d in days])
