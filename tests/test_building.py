"""Values of the built datasets, their profiles and the attribution ranking, against pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.functions import columns as fx
from riskframe.operators.ordering import numbered
from riskframe.plans import serving

ID = "transaction_id"


def test_row_features(spark):
    df = spark.createDataFrame([(12.25, "a"), (-0.5, None), (None, "")], "amt double, t string")
    rows = df.select("*", *[c.alias(n) for n, c in (fx.amount_features("amt") | fx.null_indicators(["amt", "t"])).items()]).collect()
    assert [(r.amt_is_null, r.t_is_null) for r in rows] == [(0, 0), (0, 1), (1, 0)]
    assert [r.amt_cents for r in rows] == [0.25, 0.5, None]
    assert [r.amt_log1p for r in rows[:2]] == pytest.approx(np.log1p([12.25, -0.5])) and rows[2].amt_log1p is None


def test_positions_in_any_order(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "ä"], 700, p=[0.8, 0.1, 0.1]), "n": rng.integers(0, 3, 700), "t": [f"{x:x}" for x in rng.permutation(700)]})
    got = numbered(spark.createDataFrame(pdf).repartition(5), ["g"], [F.desc("n"), F.asc("t")]).toPandas()
    want = pdf.sort_values(["n", "t"], ascending=[False, True])
    want["position"] = want.groupby("g").cumcount()
    key = ["g", "position"]
    pd.testing.assert_frame_equal(got.sort_values(key, ignore_index=True), want.sort_values(key, ignore_index=True), check_dtype=False)


@pytest.fixture(scope="module")
def merged(spark, sf_tiny):
    txn, identity = (pd.read_parquet(f"{sf_tiny}/{t}.parquet") for t in ("card_txn", "card_identity"))
    return txn.merge(identity, on=ID, how="left")


def test_attribution_ranking(spark, sf_tiny):
    each = serving.payment_attributions(spark, sf_tiny).toPandas()
    margins = serving.score_payments_batch(spark, sf_tiny).toPandas().set_index(ID).margin
    total = each.groupby(ID).attribution.sum() + each.expected_margin.iloc[0]
    assert np.allclose(total.sort_index(), margins.sort_index())
    ranking = serving.explain_serving_model(spark, sf_tiny).toPandas().sort_values("rank").set_index("feature")
    mean = each.assign(a=each.attribution.abs()).groupby("feature").a.mean()
    assert np.allclose(ranking.mean_abs_attribution, mean[ranking.index]) and ranking.mean_abs_attribution.is_monotonic_decreasing
    watched = serving.attribution_watch_ranks(spark, sf_tiny, ["card1", "no_such"]).toPandas().set_index("feature")
    assert watched["rank"]["card1"] == ranking["rank"]["card1"] and pd.isna(watched["rank"]["no_such"])
