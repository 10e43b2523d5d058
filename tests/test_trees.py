"""Tree scoring and attributions checked against brute force on small made-up trees."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import trees
from riskframe.operators.trees import TreeModel, attribute_rows, score_rows
from riskframe.plans.serving import _check_tree

# Two small trees over features a and b (a is tested twice on one path); covers add up.
NODES = [
    # version, tree, node, left, right, feature, threshold, missing_left, gain, cover, leaf
    (1, 0, 0, 1, 2, "a", 0.5, True, 3.0, 100.0, None),
    (1, 0, 1, 3, 4, "b", 1.5, False, 2.0, 60.0, None),
    (1, 0, 2, None, None, None, None, None, None, 40.0, 0.7),
    (1, 0, 3, None, None, None, None, None, None, 20.0, -0.4),
    (1, 0, 4, 5, 6, "a", -1.0, False, 1.0, 40.0, None),
    (1, 0, 5, None, None, None, None, None, None, 10.0, 0.1),
    (1, 0, 6, None, None, None, None, None, None, 30.0, -0.2),
    (1, 1, 0, 1, 2, "b", 0.0, True, 1.0, 100.0, None),
    (1, 1, 1, None, None, None, None, None, None, 70.0, -0.05),
    (1, 1, 2, None, None, None, None, None, None, 30.0, 0.25),
]
SCHEMA = ("model_version long, tree_id long, node_id long, left_child long, right_child long, feature string, "
          "threshold double, missing_left boolean, gain double, cover double, leaf_value double")
ROWS = [(1, 0.2, 3.0), (2, 0.9, -1.0), (3, None, 2.0), (4, -2.0, None), (5, None, None), (6, 0.5, 1.5)]


def walk(nodes, x):
    n = 0
    while nodes[n]["left"] is not None:
        v = x[nodes[n]["feature"]]
        left = nodes[n]["missing"] if v is None else v <= nodes[n]["thr"]
        n = nodes[n]["left"] if left else nodes[n]["right"]
    return nodes[n]["value"]


def cond_expectation(nodes, x, known, n=0):
    """Path-dependent expectation of a tree given the known feature set (covers weight unknown splits)."""
    node = nodes[n]
    if node["left"] is None:
        return node["value"]
    if node["feature"] in known:
        v = x[node["feature"]]
        left = node["missing"] if v is None else v <= node["thr"]
        return cond_expectation(nodes, x, known, node["left"] if left else node["right"])
    lc, rc = nodes[node["left"]]["cover"], nodes[node["right"]]["cover"]
    return (lc * cond_expectation(nodes, x, known, node["left"])
            + rc * cond_expectation(nodes, x, known, node["right"])) / node["cover"]


def brute_shapley(trees, x, features):
    m = len(features)
    phi = {}
    for f in features:
        others = [g for g in features if g != f]
        total = 0.0
        for k in range(m):
            for subset in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                s = set(subset)
                total += w * sum(cond_expectation(t, x, s | {f}) - cond_expectation(t, x, s) for t in trees)
        phi[f] = total
    return phi


@pytest.fixture(scope="module")
def model(spark):
    return TreeModel.from_node_table(spark.createDataFrame(NODES, SCHEMA), 1)


def plain_trees():
    trees = {}
    for _, t, n, l, r, f, thr, miss, _, cover, leaf in NODES:
        trees.setdefault(t, {})[n] = {"left": l, "right": r, "feature": f, "thr": thr, "missing": miss,
                                      "cover": cover, "value": leaf}
    return [trees[t] for t in sorted(trees)]


def test_scores_match_walk(spark, model):
    df = spark.createDataFrame(ROWS, "id long, a double, b double")
    got = {r["id"]: r["margin"] for r in score_rows(df, model.compile(), ["id"]).collect()}
    for i, a, b in ROWS:
        assert got[i] == pytest.approx(sum(walk(t, {"a": a, "b": b}) for t in plain_trees()))


def test_attributions_match_brute_force_shapley(spark, model):
    df = spark.createDataFrame(ROWS, "id long, a double, b double")
    compiled = model.compile(with_attributions=True)
    got = {r["id"]: r for r in attribute_rows(df, compiled, ["id"]).collect()}
    trees = plain_trees()
    base = sum(cond_expectation(t, {}, set()) for t in trees)
    assert compiled.expected == pytest.approx(base)
    for i, a, b in ROWS:
        x = {"a": a, "b": b}
        want = brute_shapley(trees, x, ["a", "b"])
        assert got[i]["attr_a"] == pytest.approx(want["a"], abs=1e-12)
        assert got[i]["attr_b"] == pytest.approx(want["b"], abs=1e-12)
        margin = sum(walk(t, x) for t in trees)
        assert got[i]["attr_a"] + got[i]["attr_b"] + compiled.expected == pytest.approx(margin)


def test_a_path_of_thirty_features_is_explained(spark):
    names = [f"f{i:02}" for i in range(30)]
    nodes = [(1, 0, 2 * i, 2 * i + 2, 2 * i + 1, f, 0.0, True, 1.0, 2.0 ** (40 - i), None) for i, f in enumerate(names)]
    nodes += [(1, 0, 2 * i + 1, None, None, None, None, None, None, 2.0 ** (39 - i), 0.0) for i in range(30)]
    nodes.append((1, 0, 60, None, None, None, None, None, None, 2.0 ** 10, 5.0))
    compiled = TreeModel.from_node_table(spark.createDataFrame(nodes, SCHEMA), 1).compile(with_attributions=True)
    x = np.full((2, 30), -1.0)
    x[1, 7] = 1.0
    found = compiled.attributions(x)
    # Every split halves the rows, so all features that a row agrees on share the leaf's value equally.
    assert found[0] == pytest.approx(np.full(30, (5.0 - compiled.expected) / 30))
    assert found.sum(1) + compiled.expected == pytest.approx(compiled.margins(x))
    assert found[1, 7] < 0 < found[1, 8] == pytest.approx(found[1, 0])


def test_rows_that_go_the_same_way_are_explained_once(model, monkeypatch):
    seen, shares = [], trees.leaf_shares
    monkeypatch.setattr(trees, "leaf_shares", lambda value, z, follows: seen.append(follows.shape[1]) or shares(value, z, follows))
    x = np.array([[np.nan if v is None else v for v in r[1:]] for r in ROWS])
    compiled = model.compile(with_attributions=True)
    many = compiled.attributions(np.tile(x, (500, 1)))
    assert max(seen) <= len(ROWS)
    assert (many == np.tile(compiled.attributions(x), (500, 1))).all()


def test_a_detached_cycle_makes_a_tree_invalid():
    nodes = [(1, 0, 0, None, None, None, None, None, None, 1.0, 0.5), (1, 0, 1, 2, 3, "a", 0.0, True, 1.0, 0.0, None),
             (1, 0, 2, 1, 4, "a", 0.0, True, 1.0, 0.0, None)]
    nodes += [(1, 0, i, None, None, None, None, None, None, 0.0, 0.1) for i in (3, 4)]
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    assert _check_tree(pd.DataFrame(nodes[:1], columns=columns).astype(object)).valid.all()
    assert not _check_tree(pd.DataFrame(nodes, columns=columns).astype(object)).valid.any()


def test_text_values_count_as_missing():
    from riskframe.operators.trees import feature_matrix

    pdf = pd.DataFrame({"a": ["1.5", "n/a", None]})
    x = feature_matrix(pdf, ["a", "b"])
    assert x[0, 0] == 1.5 and np.isnan(x[1, 0]) and np.isnan(x[2, 0]) and np.isnan(x[:, 1]).all()


def test_small_batches_are_attributed_together(spark):
    calls = spark.sparkContext.accumulator(0)

    class Doubled:
        features = ["x"]

        def attributions(self, x):
            calls.add(1)
            return 2 * x
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        found = attribute_rows(spark.range(0, 95, 1, 1).selectExpr("id", "cast(id as double) as x"), Doubled(), ["id"]).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [(r.id, r.attr_x) for r in found] == [(i, 2.0 * i) for i in range(95)] and calls.value == 1
