"""Boosted-tree models stored as node tables: scoring, validation, importance and attribution.

A model is a table with one row per node (``tree_id``, ``node_id``, children, ``feature``, ``threshold``,
``missing_left``, ``gain``, ``cover``, ``leaf_value``). At an inner node a value ``<= threshold`` goes left,
a larger one right, and a null goes left when ``missing_left``. The margin is the sum over trees of the
leaf reached; the probability is ``1 / (1 + exp(-margin))``.

The node table is a model, not data: it is read to the driver once, after checking its size against
``MAX_MODEL_NODES``, and compiled into flat NumPy arrays (:class:`CompiledTrees`). Rows are evaluated per
Arrow batch with vectorised array walks (``mapInPandas``): every tree advances all rows of the batch one
level per step. A compiled ``CASE`` expression per tree was the first design, but for a few thousand
nodes the generated code exceeds the JVM's 64 KB method limit and Spark falls back to slow interpretation.

Attributions are path-dependent tree Shapley values (Lundberg, Erion and Lee, 2018): for a leaf whose path
tests ``m`` distinct features, with ``z_j`` the product of cover ratios along the path for feature ``j`` and
``o_j`` whether the row follows the path at every node testing ``j``, the leaf's share of feature ``i`` is

    v * (o_i - z_i) * integral from 0 to 1 of prod_{j != i} (z_j (1 - t) + o_j t) dt

and the attribution of ``i`` is the sum over leaves. The product is a polynomial in ``t``, so Gauss-Legendre quadrature with
half as many points as features is exact. A path may test any number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: Values of features in rows that are attributed together: the more rows, the more of them go the same way through a tree.
CELLS = 2_000_000

MAX_MODEL_NODES = 2_000_000


@dataclass
class Node:
    node_id: int
    left: int | None
    right: int | None
    feature: str | None
    threshold: float | None
    missing_left: bool | None
    gain: float | None
    cover: float
    leaf_value: float | None

    @property
    def is_leaf(self) -> bool:
        return self.left is None


@dataclass
class TreeModel:
    """An ensemble read from a node table; ``trees`` maps tree id to {node id: Node}."""

    version: int
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)

    @classmethod
    def from_node_table(cls, nodes: DataFrame, version: int) -> "TreeModel":
        table = nodes.where(F.col("model_version") == F.lit(int(version)))
        rows = table.limit(MAX_MODEL_NODES + 1).collect()
        if len(rows) > MAX_MODEL_NODES:
            raise ValueError(f"model {version} has more than {MAX_MODEL_NODES} nodes and cannot be compiled")
        model = cls(version=int(version))
        for r in rows:
            model.trees.setdefault(int(r["tree_id"]), {})[int(r["node_id"])] = Node(
                int(r["node_id"]), _opt_int(r["left_child"]), _opt_int(r["right_child"]), r["feature"],
                r["threshold"], r["missing_left"], r["gain"], float(r["cover"]), r["leaf_value"])
        if not model.trees:
            raise ValueError(f"model {version} has no nodes")
        return model

    @property
    def tree_ids(self) -> list[int]:
        return sorted(self.trees)

    def features(self) -> list[str]:
        return sorted({n.feature for t in self.trees.values() for n in t.values() if n.feature is not None})

    def expected_margin(self) -> float:
        """Cover-weighted mean leaf value, summed over trees: the attribution baseline."""
        total = 0.0
        for t in self.tree_ids:
            for leaf, path in self.leaf_paths(t):
                total += _leaf_value(leaf) * math.prod(r for _, _, r in path)
        return total

    def leaf_paths(self, tree_id: int):
        """Yield (leaf, [(node, went_left, child_cover / node_cover), ...]) for every reachable leaf.

        Children that are null or absent end that branch; a node already on the path is not revisited.
        """
        nodes = self.trees[tree_id]
        if 0 not in nodes:
            return
        stack = [(0, [], frozenset([0]))]
        while stack:
            nid, path, seen = stack.pop()
            n = nodes[nid]
            if n.is_leaf:
                yield n, path
                continue
            for child, left in ((n.left, True), (n.right, False)):
                if child is None or child not in nodes or child in seen:
                    continue
                if n.feature is None:
                    # A node testing no feature sees a null value: every row follows the missing-value
                    # rule (right when the rule is unknown), so the branch is certain, not a feature.
                    ratio = 1.0 if left == bool(n.missing_left) else 0.0
                else:
                    ratio = nodes[child].cover / n.cover if n.cover else 0.0
                stack.append((child, path + [(n, left, ratio)], seen | {child}))

    def compile(self, with_attributions: bool = False) -> "CompiledTrees":
        return CompiledTrees(self, with_attributions)


class CompiledTrees:
    """Flat NumPy arrays of an ensemble for vectorised evaluation of whole Arrow batches."""

    def __init__(self, model: TreeModel, with_attributions: bool = False):
        self.version = model.version
        self.features = model.features()
        fidx = {f: i for i, f in enumerate(self.features)}
        self.trees = []
        for t in model.tree_ids:
            nodes = model.trees[t]
            # One extra slot is a dead end: a missing child leads there and adds nothing.
            size = max(max(nodes), 0) + 2
            dead = size - 1
            feat = np.full(size, -1, dtype=np.int64)
            thr = np.full(size, np.nan)
            miss = np.zeros(size, dtype=bool)
            left = np.full(size, dead, dtype=np.int64)
            right = np.full(size, dead, dtype=np.int64)
            value = np.zeros(size)
            for nid, n in nodes.items():
                if n.is_leaf:
                    value[nid] = _leaf_value(n)
                    left[nid] = right[nid] = nid
                    continue
                # An unknown comparison (null threshold, null missing rule, no feature) sends the row right.
                feat[nid] = fidx[n.feature] if n.feature is not None else -2
                thr[nid] = np.nan if n.threshold is None else float(n.threshold)
                miss[nid] = bool(n.missing_left) if n.missing_left is not None else False
                left[nid] = n.left if n.left in nodes else dead
                right[nid] = n.right if n.right in nodes else dead
            start = 0 if 0 in nodes else dead
            self.trees.append((feat, thr, miss, left, right, value, _steps(nodes), start))
        self.expected = model.expected_margin() if with_attributions else None
        self.leaf_terms: dict[int, list] = {}
        if with_attributions:
            for ti, t in enumerate(model.tree_ids):
                for leaf, path in model.leaf_paths(t):
                    fixed = math.prod(r for n, _, r in path if n.feature is None)
                    feats = sorted({n.feature for n, _, _ in path if n.feature is not None})
                    if not feats or fixed == 0.0:
                        continue
                    z = [math.prod(r for n, _, r in path if n.feature == f) for f in feats]
                    bits = [[(n.node_id, left) for n, left, _ in path if n.feature == f] for f in feats]
                    self.leaf_terms.setdefault(ti, []).append(([fidx[f] for f in feats], bits, _leaf_value(leaf) * fixed, np.array(z)))

    def tree_values(self, x: np.ndarray) -> np.ndarray:
        """Leaf value reached per row and tree (rows x trees); ``x`` is rows x features, NaN for null."""
        n = x.shape[0]
        out = np.empty((n, len(self.trees)))
        rows = np.arange(n)
        for ti, (feat, thr, miss, left, right, value, steps, start) in enumerate(self.trees):
            idx = np.full(n, start, dtype=np.int64)
            for _ in range(steps):
                f = feat[idx]
                v = x[rows, np.maximum(f, 0)] if x.shape[1] else np.full(n, np.nan)
                v = np.where(f >= 0, v, np.nan)
                go_left = np.where(np.isnan(v), miss[idx], v <= thr[idx])
                inner = f != -1
                idx = np.where(inner, np.where(go_left, left[idx], right[idx]), idx)
            # A row still at an inner node (a cyclic tree) reached no leaf; inner nodes hold 0.
            out[:, ti] = value[idx]
        return out

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Margin per row: leaf values added one tree at a time, in tree order."""
        return np.cumsum(self.tree_values(x), axis=1)[:, -1]

    def attributions(self, x: np.ndarray) -> np.ndarray:
        """Attribution per row and model feature (rows x features).

        Rows that go the same way at every node of a tree have the same attributions there, which are computed once.
        """
        phi = np.zeros(x.shape[::-1])
        columns = np.ascontiguousarray(x.T)
        missing = np.isnan(columns)
        for ti, terms in self.leaf_terms.items():
            feat, thr, miss, *_ = self.trees[ti]
            place = {nid: i for i, nid in enumerate(np.flatnonzero(feat >= 0))}
            go = np.array([(columns[feat[nid]] <= thr[nid]) | (missing[feat[nid]] & miss[nid]) for nid in place])
            first, row = _distinct(go)
            go = go[:, first]
            own = sorted({f for feats, *_ in terms for f in feats})
            shares = np.zeros((len(own), len(first)))
            for feats, bits, value, z in terms:
                follows = np.array([np.all([go[place[nid]] == left for nid, left in conds], axis=0) for conds in bits])
                shares[np.searchsorted(own, feats)] += leaf_shares(value, z, follows)
            phi[own] += shares[:, row]
        return phi.T


def _distinct(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One column of each kind among the columns of a boolean matrix, and the kind of every column."""
    packed = np.packbits(flags, axis=0)
    width = 2 if len(packed) <= 2 else -(-len(packed) // 8) * 8
    codes = np.zeros((flags.shape[1], width), np.uint8)
    codes[:, :len(packed)] = packed.T
    codes = codes.view(np.uint16 if width == 2 else np.uint64)
    if width == 2:
        # So few codes are looked up in a table instead of being sorted.
        at = np.full(1 << 16, -1)
        at[codes.ravel()] = np.arange(len(codes))
        found = np.flatnonzero(at >= 0)
        one = at[found]
        at[found] = np.arange(len(found))
        return one, at[codes.ravel()]
    _, first, kind = np.unique(codes.ravel() if codes.shape[1] == 1 else codes, axis=None if codes.shape[1] == 1 else 0,
                               return_index=True, return_inverse=True)
    return first, kind.ravel()


def _leaf_value(n: Node) -> float:
    """A leaf's value; a missing value adds nothing."""
    return 0.0 if n.leaf_value is None else float(n.leaf_value)


def _steps(nodes: dict[int, Node]) -> int:
    """Walk steps that reach every leaf: the longest root-to-leaf path, or the node count when a path
    revisits a node (a malformed, cyclic tree)."""
    if 0 not in nodes:
        return 0
    best, stack = 0, [(0, 0, frozenset([0]))]
    while stack:
        nid, d, seen = stack.pop()
        n = nodes[nid]
        if n.is_leaf:
            best = max(best, d)
            continue
        for child in (n.left, n.right):
            if child is None or child not in nodes:
                best = max(best, d + 1)
            elif child in seen:
                return len(nodes)
            else:
                stack.append((child, d + 1, seen | {child}))
    return best


def feature_matrix(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    """Rows x features as float64 with NaN for null; text or unparsable values count as missing."""
    cols = [pd.to_numeric(pdf[f], errors="coerce").to_numpy(dtype="float64", na_value=np.nan)
            if f in pdf.columns else np.full(len(pdf), np.nan) for f in features]
    return np.column_stack(cols) if cols else np.zeros((len(pdf), 0))


def score_rows(df: DataFrame, compiled: CompiledTrees, keep: list[str], per_round: bool = False) -> DataFrame:
    """``keep`` columns plus ``margin`` - and, with ``per_round``, ``round_margins``: the margin after each
    boosting round - computed one Arrow batch at a time."""
    feats = compiled.features
    schema = df.select(*keep).schema.add("margin", "double")
    if per_round:
        schema = schema.add("round_margins", ArrayType(DoubleType()))

    def run(batches):
        for pdf in batches:
            x = feature_matrix(pdf, feats)
            running = np.cumsum(compiled.tree_values(x), axis=1)
            out = pdf[keep].copy()
            out["margin"] = running[:, -1] if running.shape[1] else 0.0
            if per_round:
                out["round_margins"] = list(running)
            yield out

    return df.select(*keep, *[f for f in feats if f not in keep]).mapInPandas(run, schema)


def _together(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[list[pd.DataFrame]]:
    """The batches in lists that hold at least so many rows, except for the last one."""
    some: list[pd.DataFrame] = []
    for pdf in batches:
        some.append(pdf)
        if sum(map(len, some)) >= rows:
            yield some
            some = []
    if some:
        yield some


def attribute_rows(df: DataFrame, compiled: CompiledTrees, keep: list[str]) -> DataFrame:
    """``keep`` columns plus one ``attr_{feature}`` column per model feature."""
    feats = compiled.features
    schema = df.select(*keep).schema
    for f in feats:
        schema = schema.add(f"attr_{f}", "double")

    def run(batches):
        for some in _together(batches, CELLS // max(len(feats), 1)):
            phi = compiled.attributions(np.concatenate([feature_matrix(pdf, feats) for pdf in some]))
            for pdf, own in zip(some, np.split(phi, np.cumsum([len(pdf) for pdf in some])[:-1])):
                out = pdf[keep].copy()
                for i, f in enumerate(feats):
                    out[f"attr_{f}"] = own[:, i]
                yield out

    return df.select(*keep, *[f for f in feats if f not in keep]).mapInPandas(run, schema)


def _opt_int(v):
    return None if v is None else int(v)


@lru_cache
def _quadrature(features: int) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights on [0, 1] that integrate the product over all but one of the features exactly."""
    points, weights = np.polynomial.legendre.leggauss(features // 2 + 1)
    return (points + 1) / 2, weights / 2


def leaf_shares(value: float, z: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Shapley share of each path feature in one leaf's value, per row (features x rows).

    ``z`` holds the cover ratios of the features, ``follows`` whether a row goes the leaf's way at each of them."""
    points, weights = _quadrature(len(z))
    absent = z[:, None] * (1 - points)
    factors = np.where(follows[:, None, :], (absent + points)[:, :, None], absent[:, :, None])
    others = np.ones_like(factors)
    np.cumprod(factors[:-1], axis=0, out=others[1:])
    others[:-1] *= np.cumprod(factors[:0:-1], axis=0)[::-1]
    return value * (follows - z[:, None]) * np.einsum("q,jqn->jn", weights, others)


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
