"""Exploratory profiles of the payment tables: class balance, time span, daily rates, amounts, null
patterns, label correlation, rates per category, class histograms and class separation.

All of them are aggregates over the whole table; only the small aggregated results reach the driver, and
only where a result row decides the next step (exact quantiles, the top correlated columns).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import match_flag
from riskframe.operators.joins import attach_one_row, join_coverage, orphan_count
from riskframe.operators.ordering import numbered
from riskframe.operators.profile import (equal_width_bin, exact_quantiles, label_correlation as correlate,
                                         level_rates, null_counts, unpivot_struct)
from riskframe.session import write_once
from riskframe.sources.payments import merge_payment_tables, merged_distinct_payments
from riskframe.sources.tables import ID_COL, LABEL_COL, TIME_COL, distinct_payments, identity_rows, read_table

SECONDS_PER_DAY = 86400
# Numeric columns of the merged payment and identity tables that are correlated with the label.
NUMERIC_COLUMNS = (["transaction_dt", "transaction_amt", "card1", "card2", "card3", "card5", "addr1", "addr2",
                    "dist1"] + [f"c{i}" for i in range(1, 7)] + [f"d{i}" for i in range(1, 7)]
                   + [f"v{i}" for i in range(1, 25)] + ["id_01", "id_02", "id_05", "id_06", "id_11"])
# Category columns whose fraud rate per level is reported.
RATE_COLUMNS = ["product_cd", "card4", "card6", "p_emaildomain"]
# Every text column of the merged tables.
TEXT_COLUMNS = ["product_cd", "card4", "card6", "p_emaildomain", "r_emaildomain", "m1", "m2", "m3", "m4",
                "id_12", "id_15", "id_30", "id_31", "id_33", "id_38", "device_type", "device_info"]
SUMMARY_PROBS = [0.25, 0.5, 0.75]
UPPER_PROBS = [0.5, 0.75, 0.9, 0.95, 0.99]


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label value among distinct payments."""
    pay = distinct_payments(spark, data_dir, [LABEL_COL])
    counts = pay.groupBy(LABEL_COL).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("__total"))
    return attach_one_row(counts, total).select(
        LABEL_COL, "rows", (F.col("rows") / F.col("__total")).alias("share"))


def time_span_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last payment time and the span between them in days (copies change nothing)."""
    t = read_table(spark, data_dir, "card_txn").select(TIME_COL)
    return t.agg(F.min(TIME_COL).alias("min_dt"), F.max(TIME_COL).alias("max_dt")).withColumn(
        "span_days", (F.col("max_dt") - F.col("min_dt")) / F.lit(float(SECONDS_PER_DAY)))


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    pay = distinct_payments(spark, data_dir, [TIME_COL, LABEL_COL]).select(TIME_COL, LABEL_COL)
    first = pay.agg(F.min(TIME_COL).alias("__t0"))
    day = F.floor((F.col(TIME_COL) - F.col("__t0")) / F.lit(SECONDS_PER_DAY)).cast("long")
    return (attach_one_row(pay, first).groupBy(day.alias("day_index"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(LABEL_COL).cast("long").alias("positives"))
            .withColumn("fraud_rate", F.col("positives") / F.col("rows")))


def daily_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate per day, with day 0 starting at the first payment."""
    return daily_rates(spark, data_dir)


def describe(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, q25, median, q75, max of ``value`` per group (exact quantiles)."""
    by = list(by or [])
    moments = df.groupBy(*by).agg(F.count(value).alias("count"), F.avg(value).alias("mean"),
                                  F.stddev_samp(value).alias("std"), F.min(value).alias("min"),
                                  F.max(value).alias("max"))
    q = exact_quantiles(df, value, SUMMARY_PROBS, by)
    wide = q.groupBy(*by).agg(*[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(n)
                                for p, n in zip(SUMMARY_PROBS, ["q25", "median", "q75"])])
    return moments.join(wide, by, "left") if by else attach_one_row(moments, wide)


def daily_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the daily fraud rates, with the lowest and highest day (earliest wins a tie)."""
    days = write_once(daily_rates(spark, data_dir), "daily_rates")
    stats = describe(days, "fraud_rate")
    extremes = days.agg(
        F.min(F.struct("fraud_rate", "day_index")).getField("day_index").alias("lowest_day"),
        F.min(F.struct((-F.col("fraud_rate")).alias("r"), F.col("day_index"))).getField("day_index").alias(
            "highest_day"))
    return attach_one_row(stats, extremes).select("count", "mean", "std", "min", "q25", "median", "q75", "max",
                                            "lowest_day", "highest_day")


def amount_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount summary overall ('all') and per class ('0', '1')."""
    pay = write_once(distinct_payments(spark, data_dir, [LABEL_COL, "transaction_amt"]).select(LABEL_COL, "transaction_amt"),
                     "amounts")
    both = pay.select(F.lit("all").alias("group"), "transaction_amt").unionByName(
        pay.select(F.col(LABEL_COL).cast("string").alias("group"), "transaction_amt"))
    return describe(both, "transaction_amt", ["group"]).select(
        "group", "count", "mean", "std", "min", "q25", "median", "q75", "max")


def amount_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper quantiles (0.5 to 0.99) of the amount within each class."""
    pay = write_once(distinct_payments(spark, data_dir, [LABEL_COL, "transaction_amt"]).select(LABEL_COL, "transaction_amt"),
                     "amounts")
    return exact_quantiles(pay, "transaction_amt", UPPER_PROBS, [LABEL_COL]).select(LABEL_COL, "p", "quantile")


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives, positives and fraud rate per non-null level of product, card network, card kind and
    purchaser domain, ranked within each column by rate, then rows, then level."""
    pay = distinct_payments(spark, data_dir, [LABEL_COL, *RATE_COLUMNS])
    rates = level_rates(pay, RATE_COLUMNS, LABEL_COL)
    ranked = numbered(rates, ["column"], [F.desc("rate"), F.desc("rows"), F.asc("level")])
    return ranked.select("column", "level", "negatives", "positives", F.col("rate").alias("fraud_rate"),
                         (F.col("position") + 1).alias("rank"))


def fraud_rate_by_email_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate and rows by whether the two e-mail domains match, on all payments and on those with both."""
    pay = distinct_payments(spark, data_dir, [LABEL_COL, "p_emaildomain", "r_emaildomain"]).select(
        LABEL_COL, match_flag("p_emaildomain", "r_emaildomain").alias("email_match"),
        (F.col("p_emaildomain").isNotNull() & F.col("r_emaildomain").isNotNull()).alias("__both"))
    subsets = pay.select(LABEL_COL, "email_match", F.explode(F.when(
        F.col("__both"), F.array(F.lit("all"), F.lit("both_present"))).otherwise(F.array(F.lit("all")))).alias(
        "subset"))
    return subsets.groupBy("subset", "email_match").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(LABEL_COL).cast("double")).alias("fraud_rate")).select(
        "subset", "email_match", "rows", "fraud_rate")


def identity_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many payments have identity rows, and how many identity rows match no payment."""
    events = read_table(spark, data_dir, "card_txn").select(ID_COL)
    side = identity_rows(spark, data_dir).select(ID_COL)
    cov = join_coverage(events, side, ID_COL)
    orphans = orphan_count(side, events, ID_COL)
    side_stats = side.groupBy(ID_COL).agg(F.count(F.lit(1)).alias("__k")).agg(
        F.sum("__k").alias("identity_rows"), F.count_if(F.col("__k") > 1).alias("duplicate_identity_ids"))
    return attach_one_row(attach_one_row(cov, orphans), side_stats).select(
        F.col("events").alias("payments"), F.col("covered").alias("payments_with_identity"), "coverage_pct",
        F.col("identity_rows").cast("long").alias("identity_rows"),
        F.col("orphan_rows").alias("orphan_identity_rows"), "duplicate_identity_ids")


def missing_value_ranking(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` merged columns (payment rows as delivered, with identity) with the most nulls."""
    merged = merge_payment_tables(spark, data_dir)
    counts = null_counts(merged, merged.columns)
    # One row per column: the ordered window is bounded by the schema width.
    w = Window.orderBy(F.col("null_count").desc(), F.col("column").asc())
    ranked = counts.select("column", F.col("null_count").cast("long").alias("null_count"),
                           (F.col("null_count") / F.col("rows")).alias("null_rate"),
                           F.row_number().over(w).cast("long").alias("rank"))
    return ranked.where(F.col("rank") <= k)


def missing_rate_by_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Null rate of each merged column within each class, the top ``k`` by the fraud-class rate."""
    merged = merge_payment_tables(spark, data_dir)
    cols = [c for c in merged.columns if c != LABEL_COL]
    counts = null_counts(merged, cols, by=[LABEL_COL])
    rate = F.col("null_count") / F.col("rows")
    per_col = counts.groupBy("column").agg(
        F.coalesce(F.max(F.when(F.col(LABEL_COL) == 0, rate)), F.lit(0.0)).alias("null_rate_0"),
        F.coalesce(F.max(F.when(F.col(LABEL_COL) == 1, rate)), F.lit(0.0)).alias("null_rate_1"))
    w = Window.orderBy(F.col("null_rate_1").desc(), F.col("column").asc())
    return per_col.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)


def correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All numeric merged columns with r, |r|, rows and rank (|r| descending, nulls last, then name)."""
    merged = merged_distinct_payments(spark, data_dir)
    corr = correlate(merged, NUMERIC_COLUMNS, LABEL_COL).withColumn("abs_r", F.abs(F.col("r")))
    w = Window.orderBy(F.col("abs_r").desc_nulls_last(), F.col("column").asc())
    return corr.select("column", "r", "abs_r", "rows", F.row_number().over(w).cast("long").alias("rank"))


def label_correlation(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Numeric columns ranked by absolute Pearson correlation with the fraud label; top ``k``."""
    return correlation_ranking(spark, data_dir).where(F.col("rank") <= k)


def rate_spread_by_category(spark: SparkSession, data_dir: str, min_rows: int = 100, k: int = 10) -> DataFrame:
    """Per text column, the gap between the highest and lowest fraud rate among levels with at least
    ``min_rows`` rows; columns with fewer than two such levels are left out; top ``k`` by spread."""
    merged = merged_distinct_payments(spark, data_dir)
    rates = level_rates(merged, TEXT_COLUMNS, LABEL_COL).where(F.col("rows") >= min_rows)
    spread = rates.groupBy("column").agg(F.count(F.lit(1)).alias("levels_used"), F.max("rate").alias("max_rate"),
                                         F.min("rate").alias("min_rate")).where(F.col("levels_used") >= 2)
    spread = spread.withColumn("spread", F.col("max_rate") - F.col("min_rate"))
    w = Window.orderBy(F.col("spread").desc(), F.col("column").asc())
    return spread.select("column", F.col("levels_used").cast("long").alias("levels_used"), "max_rate", "min_rate",
                         "spread", F.row_number().over(w).cast("long").alias("rank")).where(F.col("rank") <= k)


def top_correlated(spark: SparkSession, data_dir: str, k: int = 20) -> list[tuple[str, float | None]]:
    """Names and |r| of the ``k`` most label-correlated numeric columns (k rows reach the driver)."""
    rows = correlation_ranking(spark, data_dir).where(F.col("rank") <= k).orderBy("rank").collect()
    return [(r["column"], r["abs_r"]) for r in rows]


def long_values(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """(column, is_fraud, value) for the non-null values of ``cols`` in the merged distinct payments, written once."""
    merged = merged_distinct_payments(spark, data_dir)
    long = unpivot_struct(merged, [LABEL_COL], {c: F.col(c).cast("double") for c in cols})
    return write_once(long.where(F.col("value").isNotNull()), "class_values")


def class_histograms(spark: SparkSession, data_dir: str, bins: int = 50, k: int = 20) -> DataFrame:
    """Density histograms per class for the ``k`` most label-correlated numeric columns; each class uses
    its own [min, max] range (widened by 0.5 each way when constant); empty bins are included."""
    cols = [c for c, _ in top_correlated(spark, data_dir, k)]
    long = long_values(spark, data_dir, cols)
    ranges = long.groupBy("column", LABEL_COL).agg(F.min("value").alias("__mn"), F.max("value").alias("__mx"),
                                                   F.count(F.lit(1)).alias("__n"))
    ranges = ranges.select("column", LABEL_COL, "__n",
                           F.when(F.col("__mn") == F.col("__mx"), F.col("__mn") - 0.5).otherwise(F.col("__mn")).alias("lo"),
                           F.when(F.col("__mn") == F.col("__mx"), F.col("__mx") + 0.5).otherwise(F.col("__mx")).alias("hi"))
    # (columns x classes) range rows: broadcast-sized by construction.
    binned = long.join(F.broadcast(ranges), ["column", LABEL_COL]).withColumn(
        "bin", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins))
    counts = binned.groupBy("column", LABEL_COL, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column", LABEL_COL, "lo", "hi", "__n",
                         F.explode(F.sequence(F.lit(1).cast("long"), F.lit(bins).cast("long"))).alias("bin"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    out = grid.join(counts, ["column", LABEL_COL, "bin"], "left").fillna(0, subset=["count"])
    return out.select(
        "column", F.col(LABEL_COL).cast("long").alias(LABEL_COL), "bin",
        (F.col("lo") + (F.col("bin") - 1) * step).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * step).alias("upper"),
        F.col("count").cast("long").alias("count"),
        (F.col("count") / (F.col("__n") * step)).alias("density"))


def class_separation(spark: SparkSession, data_dir: str, bins: int = 39, k: int = 20) -> DataFrame:
    """How well each top-correlated column separates the classes: medians, histogram overlap on the shared
    1st-99th percentile range, flags and a direction."""
    top = top_correlated(spark, data_dir, k)
    cols = [c for c, _ in top]
    abs_r = spark.createDataFrame(pd.DataFrame({"column": cols, "abs_r": [a for _, a in top]}),
                                  "column string, abs_r double")
    long = long_values(spark, data_dir, cols)
    q = exact_quantiles(long, "value", [0.01, 0.25, 0.5, 0.75, 0.99], ["column", LABEL_COL])
    qs = q.groupBy("column").agg(*[
        F.max(F.when((F.col(LABEL_COL) == cls) & (F.col("p") == p), F.col("quantile"))).alias(f"q{int(p * 100)}_{cls}")
        for cls in (0, 1) for p in (0.01, 0.25, 0.5, 0.75, 0.99)])
    sizes = long.groupBy("column").agg(F.count_if(F.col(LABEL_COL) == 0).alias("n0"),
                                       F.count_if(F.col(LABEL_COL) == 1).alias("n1"))
    info = sizes.join(qs, "column", "left").join(abs_r, "column", "left").withColumns({
        "lo": F.least("q1_0", "q1_1"), "hi": F.greatest("q99_0", "q99_1")})
    # One row per examined column: broadcast-sized by construction.
    within = long.join(F.broadcast(info.select("column", "lo", "hi")), "column").withColumn(
        "bin", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins)).where(F.col("bin").isNotNull())
    counts = within.groupBy("column", "bin").agg(F.count_if(F.col(LABEL_COL) == 0).alias("c0"),
                                                 F.count_if(F.col(LABEL_COL) == 1).alias("c1"))
    totals = counts.groupBy("column").agg(F.sum("c0").alias("t0"), F.sum("c1").alias("t1"))
    overlap = counts.join(totals, "column").groupBy("column").agg(
        F.sum(F.least(F.col("c0") / F.col("t0"), F.col("c1") / F.col("t1"))).alias("__overlap"))
    x = info.join(overlap, "column", "left")
    insufficient = (F.col("n0") < 10) | (F.col("n1") < 10)
    constant = F.col("hi") <= F.col("lo")
    ov = F.when(insufficient | constant, F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("__overlap"), F.lit(0.0)))
    x = x.withColumn("overlap", ov)
    overlap_flag = (F.col("overlap") > 0.85) | (F.col("abs_r") < 0.05)
    narrow = (F.col("q75_1") - F.col("q25_1")) / (F.col("hi") - F.col("lo")) < 0.15
    flags = (F.when(insufficient, F.array().cast("array<string>"))
             .when(constant, F.array(F.lit("OVERLAP")))
             .otherwise(F.filter(F.array(F.when(overlap_flag, F.lit("OVERLAP")), F.when(narrow, F.lit("NARROW_BAND"))),
                                 lambda f: f.isNotNull())))
    direction = (F.when(insufficient, F.lit("insufficient"))
                 .when(constant, F.lit("constant"))
                 .when(F.col("q50_1") > 1.1 * F.col("q50_0"), F.lit("higher"))
                 .when(F.col("q50_1") < 0.9 * F.col("q50_0"), F.lit("lower"))
                 .when(F.col("overlap") > 0.85, F.lit("overlapping"))
                 .otherwise(F.lit("shape differs")))
    return x.select("column", F.col("q50_0").alias("median_0"), F.col("q50_1").alias("median_1"), "overlap",
                    flags.alias("flags"), direction.alias("direction"))
