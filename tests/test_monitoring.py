"""Drift of features against brute-force versions."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.drift import value_drift


def distance(reference: list, values: list, ordered: bool) -> tuple[float, float]:
    points = set(reference) | set(values)
    if ordered:
        gaps = [abs(np.mean([v <= x for v in reference]) - np.mean([v <= x for v in values])) for x in points]
    else:
        gaps = [sum(abs(reference.count(x) / len(reference) - values.count(x) / len(values)) for x in points) / 2]
    return max(gaps), np.mean([v not in set(reference) for v in values])


@pytest.mark.parametrize("ordered", [True, False])
def test_distances(spark, ordered):
    rng = np.random.default_rng(1)
    kind = "double" if ordered else "string"
    cast = float if ordered else str
    draw = lambda low, high, n: [cast(v) for v in rng.integers(low, high, n)]
    reference = {"a": draw(0, 9, 80), "b": draw(-5, 5, 50), "only": draw(0, 3, 5)}
    values = {("a", "x"): draw(3, 12, 40), ("a", "y"): draw(-9, -3, 7), ("b", "x"): draw(-2, 1, 1), ("new", "x"): draw(0, 3, 3)}
    known = spark.createDataFrame([(c, v) for c, vs in reference.items() for v in vs], f"column string, value {kind}")
    own = spark.createDataFrame([(c, g, v) for (c, g), vs in values.items() for v in vs], f"column string, day string, value {kind}")
    got = {(r.column, r.day): (r.drift, r.unseen_rate) for r in value_drift(known, own, "day", ordered).collect()}
    want = {k: distance(reference[k[0]], v, ordered) for k, v in values.items() if k[0] in reference}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("ordered", [True, False])
def test_drift_reads_values_once(spark, ordered):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    rows = spark.range(100).selectExpr("'a' as column", "id % 2 as day", "cast(id as double) as value")
    values = rows.mapInArrow(counted, rows.schema)
    found = value_drift(rows.drop("day"), values, "day", ordered).collect()
    assert len(found) == 2 and read.value == 100


def scans(df) -> int:
    return df._jdf.queryExecution().sparkPlan().toString().count("FileScan")


def test_drift_of_odd_values(spark):
    known = [("a", 0.0), ("a", -0.0), ("a", 9.0), ("a", None), ("none", None)]
    own = [("a", "x", -0.0), ("a", "x", 1.0), ("a", None, 1.0), ("a", "y", None), ("none", "x", 1.0), (None, "x", 1.0)]
    got = value_drift(spark.createDataFrame(known, "column string, value double").where("value is not null"),
                      spark.createDataFrame(own, "column string, day string, value double").where("value is not null"), "day", True).collect()
    assert [(r.column, r.day, r.unseen_rate) for r in got] == [("a", "x", 0.5)] and got[0].drift == pytest.approx(1 / 3)
