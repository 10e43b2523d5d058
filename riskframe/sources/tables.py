"""Table scans and sinks for the payment tables.

Every loader takes the folder that holds the tables as an argument; nothing here knows where data lives.
Double columns are cleaned on entry: a stored NaN becomes SQL NULL, so "missing" has one meaning in every
later step (``count`` would otherwise count NaN and ``avg`` would return NaN).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Role columns of the payment table: key, time axis, label, and load bookkeeping.
ID_COL = "transaction_id"
TIME_COL = "transaction_dt"
LABEL_COL = "is_fraud"
LOADED_COL = "loaded_at"
ROLE_COLUMNS = (ID_COL, TIME_COL, LABEL_COL, LOADED_COL)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Parquet scan; selecting ``columns`` here lets the scan read only those."""
    df = spark.read.parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Headed CSV. An explicit schema is preferred; without one the types are inferred.

    Empty fields are missing values, and NaN in double columns becomes NULL.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return nan_to_null(reader.csv(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one named table under ``data_dir``, with NaN cleaned to NULL."""
    return nan_to_null(spark.read.parquet(table_path(data_dir, name)))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float/double column, in one projection."""
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def distinct_payments(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """``card_txn`` reduced to one row per payment, with the id and the listed columns (all by default).

    Columns are chosen before rows are compared, so a job scans and shuffles only what it names.

    Repeated deliveries of a payment are exact copies, so the whole-row distinct keeps exactly one row per
    id. It is planned as a hash aggregate with a map-side partial step, so a payment delivered many times
    collapses before the shuffle; deduplicating on the id alone would aggregate ``first`` of every other
    column, which the string columns force onto a sort of the whole wide table.
    """
    payments = read_table(spark, data_dir, "card_txn")
    if columns is not None:
        payments = payments.select(*dict.fromkeys([ID_COL, *columns]))
    return payments.distinct()


def identity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_identity")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write a dataset (Parquet, optionally partitioned) or a result report (JSON)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(path)
    return path
