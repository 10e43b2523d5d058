"""Time split and seeded samples: exact sizes, disjoint and ordered splits, validation of fractions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskframe.operators import splits
from riskframe.operators.ordering import positions, running_sum
from riskframe.operators.splits import sample_fraction, sample_rows, temporal_split, validate_fractions
from riskframe.sources.payments import payments_with_split
from riskframe.sources.tables import distinct_payments


@pytest.fixture(scope="module")
def events(spark):
    # Times with heavy ties: a third of the rows share one second.
    rows = [(i, 5000 if i % 3 == 0 else (i * 7919) % 1000) for i in range(1, 1001)]
    return spark.createDataFrame(rows, "id long, t long")


def test_split_exact_and_ordered(events):
    out = temporal_split(events, "t", "id").toPandas()
    n = len(out)
    counts = out.split.value_counts().to_dict()
    assert counts == {"train": math.floor(n * 0.7), "val": math.floor(n * 0.85) - math.floor(n * 0.7),
                      "test": n - math.floor(n * 0.85)}
    expected = out.sort_values(["t", "id"]).reset_index(drop=True)
    order = ["train"] * counts["train"] + ["val"] * counts["val"] + ["test"] * counts["test"]
    assert list(expected.split) == order


def test_fraction_validation():
    with pytest.raises(ValueError):
        validate_fractions([("a", 0.5), ("b", 0.4)])
    with pytest.raises(ValueError):
        validate_fractions([("a", 1.2), ("b", -0.2)])
    validate_fractions([("a", 0.7), ("b", 0.15), ("c", 0.15)])


def test_positions_match_sort(events):
    out = positions(events, "t", "id", "pos").toPandas().sort_values(["t", "id"]).reset_index(drop=True)
    assert list(out.pos) == list(range(len(out)))


def test_positions_split_hot_primary_values(spark):
    # One time value holds a third of the rows with adjacent ids, another is hot with scattered ids,
    # and the order is also checked descending; every row must get its exact sorted position.
    rows = [(5, 1000 + i) for i in range(300)] + [(7, i * 37 % 1001 + 5000) for i in range(200)]
    rows += [(i % 11, 20000 + i) for i in range(400)]
    df = spark.createDataFrame(rows, "t long, id long")
    for desc in (False, True):
        got = positions(df, "t", "id", "pos", descending=desc, hot_rows=50).toPandas()
        assert sorted(positions(df.select("id", F.col("id").alias("k")), "k", "id", "p", hot_rows=None)
                      .toPandas().p) == list(range(len(rows)))
        got = got.sort_values(["t", "id"], ascending=not desc).reset_index(drop=True)
        assert list(got.pos) == list(range(len(rows)))
    staged = positions(df, "t", "id", "pos", hot_rows=50)
    assert staged.count() == len(rows)


def test_running_sum_with_hot_group(spark):
    rows = [(1 if i % 2 else i % 7, i, 1) for i in range(500)]
    df = spark.createDataFrame(rows, "g long, t long, w long")
    out = running_sum(df, ["t"], "w", "cum", by=["g"]).toPandas().sort_values(["g", "t"])
    expected = out.groupby("g").w.cumsum()
    assert list(out.cum) == list(expected)


def test_running_sum_counts_ties_together(spark):
    rows = [(i % 3, i // 9 % 5, None if i % 4 == 0 else 1) for i in range(200)]
    df = spark.createDataFrame(rows, "g long, t long, w long")
    out = running_sum(df, ["t"], "w", "cum", by=["g"], tied="here", whole="all").toPandas()
    for r in out.itertuples():
        sums = {t: sum(w or 0 for g, u, w in rows if g == r.g and u == t) for t in range(5)}
        assert (r.cum, r.here, r.all) == (sum(sums[t] for t in range(r.t + 1)), sums[r.t], sum(sums.values()))


def test_samples_exact_and_seeded(events):
    a = sample_fraction(events, "id", 0.5, seed=42).toPandas()
    b = sample_fraction(events, "id", 0.5, seed=42).toPandas()
    assert len(a) == 500 and a.id.is_unique and sorted(a.id) == sorted(b.id)
    assert len(sample_fraction(events, "id", 1.0).toPandas()) == 1000
    assert len(sample_rows(events, "id", 37).toPandas()) == 37
    assert len(sample_rows(events, "id", 5000).toPandas()) == 1000
    assert len(sample_rows(events, "id", 0).toPandas()) == 1000


def test_sample_rows_equal_lowest_hashes(spark, events):
    from riskframe.operators.splits import seeded_hash

    hashed = events.select("id", seeded_hash("id", 42).alias("h")).toPandas()
    want = sorted(hashed.sort_values(["h", "id"]).id.head(37))
    assert sorted(sample_rows(events, "id", 37, seed=42).toPandas().id) == want
    assert sorted(sample_rows(events, "id", 999, seed=42).toPandas().id) == sorted(
        hashed.sort_values(["h", "id"]).id.head(999))


def test_large_samples_are_filtered_not_shuffled(spark, events, monkeypatch):
    want = sorted(sample_rows(events, "id", 700).toPandas().id)
    monkeypatch.setattr(splits, "TOP_N_LIMIT", 0)
    large = sample_rows(events, "id", 700)
    assert sorted(large.toPandas().id) == want and "Exchange" not in large._jdf.queryExecution().executedPlan().toString()
    assert sample_rows(events, "id", 1000).count() == 1000


def test_whole_payments_are_compared_once(spark, sf_tiny):
    split = payments_with_split(spark, sf_tiny)
    assert "Aggregate" not in split._jdf.queryExecution().optimizedPlan().toString()
    assert split.count() == distinct_payments(spark, sf_tiny).count()


def test_changed_rows_move_the_boundaries(spark, tmp_path):
    path = str(tmp_path / "rows")
    split = lambda: temporal_split(spark.read.parquet(path), "t", "id").groupBy("split").agg(F.max("id")).collect()
    for shift in (0, 0, 7):
        spark.range(100).select("id", (F.col("id") + shift * (F.col("id") < 50).cast("int") * 100).alias("t")).write.mode("overwrite").parquet(path)
        assert dict(split()) == ({"train": 69, "val": 84, "test": 99} if not shift else {"train": 99, "val": 34, "test": 49})
