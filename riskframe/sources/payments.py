"""Payment-specific views built from the scans: distinct payments, the merged table and the time split.

These are the inputs most jobs start from. Column names follow the payment tables; the operators they call
take column names as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.joins import enrich
from riskframe.operators.splits import THREE_WAY, temporal_split
from riskframe.session import write_once
from riskframe.sources.tables import (ID_COL, TIME_COL, distinct_payments, identity_rows, read_table)

# Raw column blocks of the payment tables.
VENDOR_COLUMNS = [f"v{i}" for i in range(1, 25)]
IDENTITY_COLUMNS = ["id_01", "id_02", "id_05", "id_06", "id_11", "id_12", "id_15", "id_30", "id_31",
                    "id_33", "id_38"]
DAY_OFFSET_COLUMNS = [f"d{i}" for i in range(1, 7)]


def merge_payment_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered payment row (copies kept) left-joined to its identity rows."""
    return enrich(read_table(spark, data_dir, "card_txn"), identity_rows(spark, data_dir), ID_COL)


def merged_distinct_payments(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct payments left-joined to identity rows: k identity rows give k rows, none gives nulls."""
    return enrich(distinct_payments(spark, data_dir, columns), identity_rows(spark, data_dir), ID_COL)


def first_identity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One identity row per payment id: the smallest by its identity values in column order (nulls first).

    The choice does not depend on file or partition order. It is a minimum over a struct, aggregated
    map-side first, so an id with many identity rows collapses before the shuffle.
    """
    ident = identity_rows(spark, data_dir)
    others = [c for c in ident.columns if c != ID_COL]
    return ident.groupBy(ID_COL).agg(F.min(F.struct(*others)).alias("__row")).select(ID_COL, "__row.*")


def payments_with_one_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payments left-joined to one identity row each (:func:`first_identity_rows`): one row per
    payment, with the columns of :func:`merge_payment_tables`."""
    return enrich(distinct_payments(spark, data_dir), first_identity_rows(spark, data_dir), ID_COL)


def split_keys(spark: SparkSession, data_dir: str, parts=THREE_WAY) -> DataFrame:
    """``(transaction_id, split)`` for every distinct payment, by time order."""
    keys = distinct_payments(spark, data_dir, [TIME_COL]).select(ID_COL, TIME_COL)
    return temporal_split(keys, TIME_COL, ID_COL, parts).select(ID_COL, "split")


def payments_with_split(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                        parts=THREE_WAY) -> DataFrame:
    """Distinct payments with their time split, and of the other columns those listed (all by default).

    The rank reads only ids and times; wide rows are labelled against the boundary keys without a join on the id. Whole
    payments are written once, because all of their columns would be compared again each time that the keys are read.
    """
    if columns is None:
        return temporal_split(write_once(distinct_payments(spark, data_dir), "payments"), TIME_COL, ID_COL, parts)
    return temporal_split(distinct_payments(spark, data_dir, [TIME_COL, *columns]), TIME_COL, ID_COL, parts)
