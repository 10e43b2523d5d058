"""Sources, exact quantiles, selection fallbacks and tree validation on small hand-built inputs."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import ordering, profile
from riskframe.operators.profile import exact_quantiles
from riskframe.operators.splits import temporal_split
from riskframe.plans.serving import _check_tree
from riskframe.sources.tables import read_csv


def test_read_csv_nan_and_empty_fields(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write("id,amt,kind\n1,2.5,a\n2,NaN,\n3,,b\n")
    df = read_csv(spark, path, "id long, amt double, kind string").orderBy("id").collect()
    assert [r["amt"] for r in df] == [2.5, None, None]
    assert [r["kind"] for r in df] == ["a", None, "b"]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=300), np.full(200, 1.5), rng.integers(0, 5, 100)])
    groups = np.arange(len(values)) % 3
    pdf = pd.DataFrame({"g": groups.astype("int64"), "v": values})
    pdf.loc[::17, "v"] = np.nan
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(spark.createDataFrame(pdf), "v", probs, ["g"]).toPandas()
    for (g, p), q in got.set_index(["g", "p"])["quantile"].items():
        want = np.quantile(pdf[pdf.g == g].v.dropna().to_numpy(), p)
        assert q == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_quantile_fallback_matches(spark, monkeypatch):
    pdf = pd.DataFrame({"v": np.arange(1000, dtype=float) % 37})
    monkeypatch.setattr(profile, "BAND_LIMIT", 0)
    got = exact_quantiles(spark.createDataFrame(pdf), "v", [0.1, 0.5]).toPandas()
    for p, q in zip(got["p"], got["quantile"]):
        assert q == pytest.approx(np.quantile(pdf.v, p))


def test_quantile_refinement_matches_numpy(spark, monkeypatch):
    # Ties, a hot value, negatives, huge magnitudes and groups of one or two values, with every band
    # forced through the distributed refinement.
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.normal(size=400) * 1e6, np.full(300, -2.5), rng.integers(-3, 3, 200),
                             [1e300, -1e300, 5e-324]])
    groups = np.arange(len(values)) % 4
    pdf = pd.DataFrame({"g": groups.astype("int64"), "v": values})
    pdf = pd.concat([pdf, pd.DataFrame({"g": [7, 8, 8], "v": [3.0, 1.0, 2.0]})], ignore_index=True)
    monkeypatch.setattr(profile, "BAND_LIMIT", 0)
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = exact_quantiles(spark.createDataFrame(pdf), "v", probs, ["g"]).toPandas()
    assert len(got) == 6 * len(probs)
    for (g, p), q in got.set_index(["g", "p"])["quantile"].items():
        want = np.quantile(pdf[pdf.g == g].v.to_numpy(), p)
        assert q == pytest.approx(want, rel=1e-12, abs=1e-300)


def test_split_fallback_to_distributed_rank(spark, monkeypatch):
    rows = [(i, (i * 37) % 50) for i in range(1, 401)]
    df = spark.createDataFrame(rows, "id long, t long")
    monkeypatch.setattr(ordering, "BAND_LIMIT", 0)
    ordering._FOUND_KEYS.clear()
    out = temporal_split(df, "t", "id").toPandas().sort_values(["t", "id"])
    assert list(out.split) == ["train"] * 280 + ["val"] * 60 + ["test"] * 60
    ordering._FOUND_KEYS.clear()


def tree(rows):
    cols = ["model_version", "tree_id", "node_id", "left_child", "right_child", "feature", "threshold",
            "missing_left", "gain", "cover", "leaf_value"]
    return pd.DataFrame(rows, columns=cols)


GOOD = [(9, 0, 0, 1, 2, "a", 1.0, True, 1.0, 10.0, None), (9, 0, 1, None, None, None, None, None, None, 4.0, 0.1),
        (9, 0, 2, None, None, None, None, None, None, 6.0, -0.1)]


def test_tree_validation():
    ok = _check_tree(tree(GOOD)).iloc[0]
    assert ok.valid and ok.depth == 1 and ok.leaves == 2
    bad_cover = [list(r) for r in GOOD]
    bad_cover[2][9] = 7.0
    assert not _check_tree(tree(bad_cover)).iloc[0].valid
    no_leaf_value = [list(r) for r in GOOD]
    no_leaf_value[1][10] = None
    assert not _check_tree(tree(no_leaf_value)).iloc[0].valid
    cycle = GOOD[:1] + [(9, 0, 1, 0, 2, "a", 0.5, True, 1.0, 4.0, None), GOOD[2]]
    r = _check_tree(tree(cycle)).iloc[0]
    assert not r.valid and pd.isna(r.depth)
    no_root = GOOD[1:]
    assert not _check_tree(tree(no_root)).iloc[0].valid


def test_merge_keeps_copies_and_repeated_identity_rows(spark, tmp_path):
    from riskframe.operators.joins import enrich
    from riskframe.plans.datasets import merge_payment_tables

    pay = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, 7.0), (3, 9.0)], "transaction_id long, amt double")
    ident = spark.createDataFrame([(1, "a"), (1, "b"), (4, "z")], "transaction_id long, dev string")
    rows = sorted((r[0], r[1], r[2]) for r in enrich(pay, ident, "transaction_id").collect())
    # Two copies of payment 1 times two identity rows; payments 2 and 3 keep null identity columns.
    assert rows == [(1, 5.0, "a"), (1, 5.0, "a"), (1, 5.0, "b"), (1, 5.0, "b"), (2, 7.0, None), (3, 9.0, None)]

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lazy = merge_payment_tables(spark, odd)
    written = merge_payment_tables(spark, odd, output_path=str(tmp_path / "merged"))
    assert written.columns == lazy.columns
    assert written.count() == lazy.count()


def test_one_identity_row_per_payment_is_deterministic(spark, odd_dir):
    from riskframe.sources.payments import first_identity_rows, merge_payment_tables, payments_with_one_identity

    one = payments_with_one_identity(spark, odd_dir)
    assert one.columns == merge_payment_tables(spark, odd_dir).columns
    assert one.count() == one.select("transaction_id").distinct().count()
    firsts = first_identity_rows(spark, odd_dir).toPandas()
    ident = spark.read.parquet(os.path.join(odd_dir, "card_identity.parquet")).toPandas()
    assert firsts.transaction_id.is_unique
    assert set(firsts.transaction_id) == set(ident.transaction_id)
    again = first_identity_rows(spark, odd_dir).toPandas()
    key = list(firsts.columns)
    left = firsts.sort_values("transaction_id").reset_index(drop=True)
    right = again.sort_values("transaction_id").reset_index(drop=True)
    pd.testing.assert_frame_equal(left[key], right[key])


def test_first_identity_row_is_smallest_by_values(spark, tmp_path):
    from riskframe.sources.payments import first_identity_rows

    ident = spark.createDataFrame([(1, "b", 2.0), (1, "a", 5.0), (1, "a", 3.0), (2, None, 9.0), (2, "a", 1.0)],
                                  "transaction_id long, id_12 string, id_01 double")
    ident.write.parquet(str(tmp_path / "card_identity.parquet"))
    got = sorted(tuple(r) for r in first_identity_rows(spark, str(tmp_path)).collect())
    assert got == [(1, "a", 3.0), (2, None, 9.0)]


def test_checkpoint_folder_required_on_a_cluster():
    from types import SimpleNamespace

    from riskframe.session import checkpoint_dir

    class Conf:
        def __init__(self):
            self.values = {}

        def get(self, key, default=None):
            return self.values.get(key, default)

        def set(self, key, value):
            self.values[key] = value

    # Stand-in sessions: only the checkpoint setting and the master URL matter here.
    cluster = SimpleNamespace(conf=Conf(), sparkContext=SimpleNamespace(master="yarn", setCheckpointDir=lambda p: None))
    with pytest.raises(ValueError):
        checkpoint_dir(cluster)
    cluster.conf.set("spark.checkpoint.dir", "hdfs:///shared/ckpt")
    assert checkpoint_dir(cluster) == "hdfs:///shared/ckpt"
