"""Paired bootstrap comparison of two recorded model versions on one split."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.bootstrap import difference_interval, paired_bootstrap
from riskframe.session import scratch_path
from riskframe.sources.payments import payments_with_split
from riskframe.sources.tables import ID_COL, LABEL_COL, read_table

BASELINE_VERSION = 7
CANDIDATE_VERSION = 8


def paired_scores(spark: SparkSession, data_dir: str, baseline: int, candidate: int, split: str = "val"
                  ) -> tuple[DataFrame, float]:
    """Label and both scores of the payments of ``split`` that the versions have scored, and the train positive rate that
    sets the review budget. The job fails if only one of the versions has scored a payment."""
    pay = payments_with_split(spark, data_dir, [LABEL_COL]).select(ID_COL, LABEL_COL, "split")
    scores = read_table(spark, data_dir, "model_scores").where(F.col("model_version").isin(baseline, candidate))
    both = scores.groupBy(ID_COL).agg(*[F.max(F.when(F.col("model_version") == v, F.col("score"))).alias(n)
                                        for v, n in ((baseline, "baseline"), (candidate, "candidate"))])
    unpaired = F.raise_error(F.concat(F.lit("only one of the compared versions has scored payment "), F.col(ID_COL))).cast("double")
    rows = pay.where(F.col("split") == split).join(both, ID_COL).select(
        LABEL_COL, *[F.coalesce(c, unpaired).alias(c) for c in ("baseline", "candidate")])
    path = scratch_path(spark, f"paired_scores/{uuid.uuid4().hex}")
    rows.write.parquet(path)
    rate = pay.where(F.col("split") == "train").agg(F.avg(F.col(LABEL_COL).cast("double"))).first()[0]
    return spark.read.parquet(path), float(rate or 0.0)


def bootstrap_replicates(spark: SparkSession, data_dir: str, replicates: int = 500, seed: int = 42,
                         split: str = "val") -> DataFrame:
    """Per replicate: average precision and recall at budget of versions 7 and 8 on the same resample."""
    rows, rate = paired_scores(spark, data_dir, BASELINE_VERSION, CANDIDATE_VERSION, split)
    found = paired_bootstrap(rows, LABEL_COL, ["baseline", "candidate"], rate, replicates, seed)
    short = {"ap": "average_precision", "recall": "recall_at_budget"}
    wide = found.groupBy("replicate").agg(*[F.max(F.when(F.col("scorer") == s, F.col(m))).alias(f"{s}_{n}")
                                            for n, m in short.items() for s in ("baseline", "candidate")])
    return wide.select("replicate", *[c for n in short for c in (
        F.col(f"baseline_{n}"), F.col(f"candidate_{n}"), (F.col(f"candidate_{n}") - F.col(f"baseline_{n}")).alias(f"{n}_difference"))])


def compare_significance(spark: SparkSession, data_dir: str, replicates: int = 500, seed: int = 42,
                         split: str = "val") -> DataFrame:
    """Paired bootstrap of version 8 against version 7: means, 95% interval of the difference and verdict
    for average precision and recall at the review budget. Versions that scored different payments are refused."""
    rows, rate = paired_scores(spark, data_dir, BASELINE_VERSION, CANDIDATE_VERSION, split)
    found = paired_bootstrap(rows, LABEL_COL, ["baseline", "candidate"], rate, replicates, seed)
    return difference_interval(found, "baseline").where("scorer = 'candidate'").select(
        "metric", "baseline_mean", "candidate_mean", "mean_difference", "ci_low", "ci_high", "verdict")
