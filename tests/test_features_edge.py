"""Feature and encoder rules on a small hand-built payment table with nulls, ties and unseen keys.

Rows 1 to 6 are the training slice; 7 and 8 are later rows (8 has a card never seen in training).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.functions import columns as fx

ROWS = [
    (1, 86400, 1, 10.0, "a.com", "a.com", 10.0, 0.0),
    (2, 90000, 1, 10.0, "a.com", "b.net", 20.0, 1.0),
    (3, 90000, 1, None, None, None, 30.0, None),
    (4, 172800, 2, None, "c.co.uk", None, 5.25, 0.5),
    (5, 180000, 2, None, "a.com", None, 5.25, 2.0),
    (6, 259200, 3, 20.0, "local", "local", 49.5, 3.0),
    (7, 345600, 2, None, None, "a.com", 7.0, 10.0),
    (8, 432000, 9, 30.0, "z.org", None, 0.0, None),
]
SCHEMA = "id long, t long, card long, addr double, p string, r string, amt double, d double"


@pytest.fixture(scope="module")
def table(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.withColumn("split", F.when(F.col("id") <= 6, "train").otherwise("test"))


def by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def test_row_expressions(table):
    out = table.select("id", fx.match_flag("p", "r").alias("m"), fx.domain_suffix("p").alias("s"),
                       *[v.alias(k) for k, v in fx.anchor_days("t", ["d"]).items()])
    assert by_id(out, "m") == [1, 0, 0, 0, 0, 1, 0, 0]
    assert by_id(out, "s") == ["com", "com", None, "uk", "com", "local", None, "org"]
    assert by_id(out, "dn") == [1, 0, None, 1.5, 0, 0, -6, None]


def test_block_stats(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0, 3.0), (2, 1.0, None, None), (3, None, None, None)],
                               "id long, a double, b double, c double")
    stats = fx.block_stats(["a", "b", "c"], "v")
    out = df.select("id", *[v.alias(k) for k, v in stats.items()]).orderBy("id").collect()
    assert [tuple(r)[1:] for r in out] == [(3, 2.0, 1.0, 1.0, 3.0), (1, 1.0, None, 1.0, 1.0),
                                          (0, None, None, None, None)]
    assert df.select(fx.null_count(["a", "b", "c"]).alias("n")).orderBy("n").collect()[0]["n"] == 0


def test_composite_key(spark):
    df = spark.createDataFrame([(7319, None), (5, 315.0), (6, 12.5)], "card long, addr double")
    keys = [r["k"] for r in df.select(fx.composite_key([("card", "integer"), ("addr", "float")]).alias("k")).collect()]
    assert keys == ["7319_nan", "5_315.0", "6_12.5"]


def test_block_stats_do_not_grow_with_the_square_of_the_columns(spark):
    def size(n: int) -> int:
        cols = [f"c{i}" for i in range(n)]
        df = spark.createDataFrame([tuple(map(float, range(n)))], cols)
        out = df.select(fx.block_stats(cols, "v")["v_std"].alias("s"))
        return out._jdf.queryExecution().analyzed().toString().count("c1#")
    assert size(24) == size(4)
