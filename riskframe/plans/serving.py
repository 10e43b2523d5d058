"""Jobs around the serving tree model: score, evaluate, flag for review, explain and validate it.

The serving version is the catalog row with ``is_serving``; its node table is compiled once into NumPy arrays
(:mod:`riskframe.operators.trees`) that score and attribute whole Arrow batches of the payment table on the
executors.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.metrics import positive_rate_table, ranking_metrics
from riskframe.operators.ordering import positions
from riskframe.operators.trees import TreeModel, attribute_rows, probability, score_rows
from riskframe.session import scratch_path
from riskframe.sources.payments import payments_with_split
from riskframe.sources.tables import ID_COL, LABEL_COL, ROLE_COLUMNS, TIME_COL, distinct_payments, read_table

# Features whose attribution rank is watched in every explanation report.
WATCHED_FEATURES = ["card1", "transaction_amt", "p_emaildomain", "r_emaildomain", "c1", "d1", "v3", "dist1"]


def serving_model_version(spark: SparkSession, data_dir: str) -> tuple[int, float]:
    """(version, operating threshold) of the serving model; the catalog holds exactly one."""
    rows = (read_table(spark, data_dir, "model_catalog").where(F.col("is_serving"))
            .select("model_version", "operating_threshold").limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"expected exactly one serving model, found {len(rows)}")
    return int(rows[0]["model_version"]), float(rows[0]["operating_threshold"])


def load_serving_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """The serving model's node table."""
    version, _ = serving_model_version(spark, data_dir)
    return TreeModel.from_node_table(read_table(spark, data_dir, "tree_nodes"), version)


def score_frame(df: DataFrame, model: TreeModel, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """``keep`` plus margin, unrounded ``__p``, ``fraud_probability`` (6 places), ``prediction`` (from the
    unrounded probability) and ``model_version``."""
    scored = score_rows(df, model.compile(), keep).withColumn("__p", probability(F.col("margin")))
    return scored.withColumns({
        "fraud_probability": F.round(F.col("__p"), 6),
        "prediction": (F.col("__p") >= F.lit(float(threshold))).cast("long"),
        "model_version": F.lit(model.version).cast("long"),
    })


def score_payments_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct payment scored by the serving model: margin, probability, decision at 0.5."""
    model = load_serving_model(spark, data_dir)
    pay = distinct_payments(spark, data_dir, model.features())
    return score_frame(pay, model, [ID_COL]).select(ID_COL, "margin", "fraud_probability", "prediction",
                                                    "model_version")


def evaluate_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, positives, average precision, ROC AUC and review-budget metrics of the serving
    model, with the budget set by the train positive rate."""
    model = load_serving_model(spark, data_dir)
    pay = payments_with_split(spark, data_dir, [LABEL_COL, *model.features()])
    scored = score_frame(pay, model, ["split", LABEL_COL]).select("split", LABEL_COL, F.col("__p").alias("score"))
    rate = positive_rate_table(pay.where(F.col("split") == "train"), LABEL_COL)
    m = ranking_metrics(scored, LABEL_COL, "score", by=["split"], rate_table=rate)
    return m.select("split", F.col("rows").cast("long").alias("rows"),
                    F.col("positives").cast("long").alias("positives"),
                    (F.col("positives") / F.col("rows")).alias("positive_rate"), "average_precision", "roc_auc",
                    "threshold", "precision_at_budget", "recall_at_budget", "f1_at_budget")


def flag_payments_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments at or above the serving model's recorded operating threshold, ranked for review
    (probability descending, id ascending) with an exact distributed rank."""
    _, threshold = serving_model_version(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    keep = [ID_COL, TIME_COL, "card1", "transaction_amt"]
    pay = distinct_payments(spark, data_dir, [*keep, *model.features()])
    scored = score_frame(pay, model, keep).where(F.col("__p") >= F.lit(threshold))
    flagged = scored.select(*keep, F.col("__p").alias("fraud_probability"), (-F.col("__p")).alias("__neg"))
    # The rank reads its input several times; the payments are scored once.
    path = scratch_path(spark, f"review/{uuid.uuid4().hex}")
    flagged.write.parquet(path)
    flagged = spark.read.parquet(path)
    ranked = positions(flagged, "__neg", ID_COL, out="__pos")
    return ranked.select(*keep, "fraud_probability", (F.col("__pos") + 1).alias("review_rank"))


def serving_model_ap_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation average precision of the serving model's margin after each boosting round; the best
    round is the highest, the earliest winning a tie."""
    model = load_serving_model(spark, data_dir)
    val = payments_with_split(spark, data_dir, [LABEL_COL, *model.features()]).where(F.col("split") == "val")
    running = score_rows(val, model.compile(), [LABEL_COL], per_round=True)
    rounds = running.select(LABEL_COL, F.posexplode("round_margins").alias("__i", "margin")).withColumn(
        "round", (F.col("__i") + 1).cast("long"))
    ap = ranking_metrics(rounds, LABEL_COL, "margin", by=["round"]).select("round", "average_precision")
    # At most one row per boosting round: a single ordered window is bounded by the model size.
    best = Window.orderBy(F.col("average_precision").desc(), F.col("round").asc())
    return ap.withColumn("is_best", F.row_number().over(best) == 1)


def split_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Total split gain and split count per payment feature of the serving model (0 for unused ones),
    whether it is active, its rank and whether it is in the top 20 by gain."""
    version, _ = serving_model_version(spark, data_dir)
    features = [c for c in read_table(spark, data_dir, "card_txn").columns if c not in ROLE_COLUMNS]
    names = spark.createDataFrame(pd.DataFrame({"feature": features}))
    nodes = read_table(spark, data_dir, "tree_nodes").where(
        (F.col("model_version") == version) & F.col("feature").isNotNull())
    gains = nodes.groupBy("feature").agg(F.sum("gain").alias("total_gain"), F.count(F.lit(1)).alias("split_count"))
    out = names.join(gains, "feature", "left").fillna({"total_gain": 0.0, "split_count": 0})
    # One row per input column: a single ordered window is bounded by the schema width.
    w = Window.orderBy(F.col("total_gain").desc(), F.col("split_count").desc(), F.col("feature").asc())
    return out.select("feature", F.col("total_gain").cast("double").alias("total_gain"),
                      F.col("split_count").cast("long").alias("split_count"),
                      (F.col("total_gain") > 0).alias("active"),
                      F.row_number().over(w).cast("long").alias("rank")).withColumn(
        "top_20", F.col("rank") <= top)


def _check_tree(pdf: pd.DataFrame) -> pd.DataFrame:
    """Structure checks for one tree's nodes (one pandas group per tree)."""
    nodes = {int(r.node_id): r for r in pdf.itertuples(index=False)}
    version, tree = int(pdf["model_version"].iloc[0]), int(pdf["tree_id"].iloc[0])
    leaves = int(pdf["left_child"].isna().sum())
    ok = 0 in nodes and len(nodes) == len(pdf)
    parents: dict[int, int] = {}
    for nid, r in nodes.items():
        inner = not pd.isna(r.left_child)
        if inner:
            fields_ok = (not pd.isna(r.right_child) and r.feature is not None and not pd.isna(r.threshold)
                         and r.missing_left is not None and not pd.isna(r.missing_left) and pd.isna(r.leaf_value))
            ok &= bool(fields_ok)
            for child in (r.left_child, r.right_child):
                if pd.isna(child):
                    continue
                child = int(child)
                parents[child] = parents.get(child, 0) + 1
                if child not in nodes:
                    ok = False
            if ok and not pd.isna(r.right_child):
                kids = nodes[int(r.left_child)].cover + nodes[int(r.right_child)].cover
                ok &= abs(kids - r.cover) <= 1e-6 * max(abs(r.cover), 1e-12)
        else:
            ok &= (not pd.isna(r.leaf_value)) and r.feature is None
    ok &= all(parents.get(nid, 0) == 1 for nid in nodes if nid != 0) and parents.get(0, 0) == 0
    depth = None
    if ok:
        # Longest root-to-leaf path; a revisit means a cycle.
        best, stack, seen = 0, [(0, 0)], set()
        while stack and ok:
            nid, d = stack.pop()
            if nid in seen:
                ok = False
                break
            seen.add(nid)
            r = nodes[nid]
            if pd.isna(r.left_child):
                best = max(best, d)
            else:
                stack += [(int(r.left_child), d + 1), (int(r.right_child), d + 1)]
        # Nodes that the walk never meets form a cycle of their own.
        ok &= len(seen) == len(nodes)
        depth = best if ok else None
    return pd.DataFrame([{"model_version": version, "tree_id": tree, "nodes": len(pdf), "leaves": leaves,
                          "depth": depth, "valid": bool(ok)}])


def validate_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model_version, tree): node and leaf counts, depth and whether the structure is valid, plus
    whether the model's tree count matches the catalog's ``n_trees``. Trees are checked in parallel, one
    pandas group per tree (a tree's size is bounded by the model, not by data)."""
    nodes = read_table(spark, data_dir, "tree_nodes")
    checked = nodes.groupBy("model_version", "tree_id").applyInPandas(
        _check_tree, "model_version long, tree_id long, nodes long, leaves long, depth long, valid boolean")
    counts = nodes.groupBy("model_version").agg(F.countDistinct("tree_id").alias("__trees"))
    catalog = read_table(spark, data_dir, "model_catalog").select("model_version", "n_trees")
    matches = counts.join(catalog, "model_version", "left").select(
        "model_version", F.coalesce(F.col("__trees") == F.col("n_trees"), F.lit(False)).alias("tree_count_matches"))
    return checked.join(matches, "model_version", "left")


def attribution_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str], float]:
    """Distinct payments with one ``attr_{feature}`` column per model feature, the feature list and the
    expected margin (the attribution baseline)."""
    compiled = load_serving_model(spark, data_dir).compile(with_attributions=True)
    wide = attribute_rows(distinct_payments(spark, data_dir, compiled.features), compiled, [ID_COL])
    return wide, compiled.features, compiled.expected


def payment_attributions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Per payment and model feature, its attribution of the serving margin, written as a table.

    Per payment, the attributions plus ``expected_margin`` equal the margin.
    """
    wide, feats, base = attribution_frame(spark, data_dir)
    long = wide.select(ID_COL, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"attr_{f}").alias("attribution")) for f in feats])).alias("a")
    ).select(ID_COL, "a.feature", "a.attribution", F.lit(base).alias("expected_margin"))
    path = output_path or scratch_path(spark, f"attributions/{uuid.uuid4().hex}")
    long.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def explain_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution over all distinct payments (ties by name)."""
    wide, feats, _ = attribution_frame(spark, data_dir)
    means = wide.agg(*[F.avg(F.abs(F.col(f"attr_{f}"))).alias(f) for f in feats])
    long = means.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean_abs_attribution")) for f in feats])).alias("m")
    ).select("m.*")
    # One row per model feature: a single ordered window is bounded by the model.
    w = Window.orderBy(F.col("mean_abs_attribution").desc(), F.col("feature").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("long"))


def attribution_watch_ranks(spark: SparkSession, data_dir: str, watch: list[str] | None = None) -> DataFrame:
    """Rank and mean absolute attribution of each watched feature; null when the model does not use it."""
    watch = watch or WATCHED_FEATURES
    ranking = explain_serving_model(spark, data_dir)
    names = spark.createDataFrame(pd.DataFrame({"feature": watch}))
    return names.join(ranking, "feature", "left").select(
        "feature", "rank", "mean_abs_attribution",
        F.coalesce(F.col("rank") <= 20, F.lit(False)).alias("in_top_20"))
