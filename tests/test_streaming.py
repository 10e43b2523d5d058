"""Request parsing, quarantine reasons, and the streaming scorer: stream equals batch, restarts repeat nothing."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riskframe.operators.trees import TreeModel
from riskframe.sources.requests import conform, invalid_reason
from riskframe.streaming.scoring import REQUEST_SCHEMA, read_request_stream, score_requests, start_scoring_stream

NODES = [(1, 0, 0, 1, 2, "a", 0.5, True, 1.0, 10.0, None), (1, 0, 1, None, None, None, None, None, None, 6.0, -1.0),
         (1, 0, 2, None, None, None, None, None, None, 4.0, 2.0)]
NODE_SCHEMA = ("model_version long, tree_id long, node_id long, left_child long, right_child long, feature string, "
               "threshold double, missing_left boolean, gain double, cover double, leaf_value double")

# Made-up request bodies covering every validity case and value form.
BODIES = [
    (1, '{"features": {"a": 0.2}}', None),
    (2, '{"features": {"a": "0.9", "zz": 5}}', None),
    (3, '{"features": {"a": "n/a"}}', None),
    (4, '{"features": {}}', None),
    (5, '', "empty"),
    (6, '{"features": {"a": 1', "not_json"),
    (7, '[1, 2]', "no_features"),
    (8, '{"other": 1}', "no_features"),
    (9, '{"features": null}', "features_not_object"),
    (10, '{"features": [1]}', "features_not_object"),
]


@pytest.fixture(scope="module")
def requests_df(spark):
    rows = [(i, f"2024-01-01 00:00:{i:02d}", f"2024-01-01 00:01:{i:02d}", b) for i, b, _ in BODIES]
    df = spark.createDataFrame(rows, "request_id long, sent_at string, received_at string, body string")
    return df.select("request_id", F.to_timestamp("sent_at").alias("sent_at"),
                     F.to_timestamp("received_at").alias("received_at"), "body")


def test_reasons(requests_df):
    got = {r["request_id"]: r["reason"] for r in requests_df.select("request_id", invalid_reason().alias("reason")).collect()}
    assert got == {i: reason for i, _, reason in BODIES}


def test_conform_values(requests_df):
    rows = {r["request_id"]: r["a"] for r in conform(requests_df, ["a"], ["request_id"]).collect()}
    assert rows[1] == 0.2 and rows[2] == 0.9 and rows[3] is None and rows[4] is None


def test_stream_equals_batch_and_restart(spark, requests_df):
    model = TreeModel.from_node_table(spark.createDataFrame(NODES, NODE_SCHEMA), 1)
    folder = tempfile.mkdtemp(prefix="requests-")
    # Two files, the second with a retry (exact copy) of request 1.
    requests_df.where("request_id <= 5").write.parquet(os.path.join(folder, "in", "part1"))
    requests_df.where("request_id = 1 or request_id > 5").write.parquet(os.path.join(folder, "in", "part2"))
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    stream = spark.readStream.schema(REQUEST_SCHEMA).option("recursiveFileLookup", "true").parquet(
        os.path.join(folder, "in"))
    start_scoring_stream(stream, model, out, ckpt).awaitTermination()
    scored = spark.read.parquet(os.path.join(out, "scores")).drop("batch").toPandas()
    assert sorted(scored.request_id) == [1, 2, 3, 4]
    batch = score_requests(requests_df, model).toPandas()
    merged = scored.merge(batch, on="request_id", suffixes=("_s", "_b"))
    assert (merged.margin_s == merged.margin_b).all()
    assert set(merged.margin_s) <= {-1.0, 2.0}
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).toPandas()
    assert sorted(quarantined.request_id) == [5, 6, 7, 8, 9, 10]
    # A restart on the same checkpoint finds nothing new and writes nothing twice.
    stream2 = spark.readStream.schema(REQUEST_SCHEMA).option("recursiveFileLookup", "true").parquet(
        os.path.join(folder, "in"))
    start_scoring_stream(stream2, model, out, ckpt).awaitTermination()
    again = spark.read.parquet(os.path.join(out, "scores")).toPandas()
    assert sorted(again.request_id) == [1, 2, 3, 4]


def test_waiting_files_are_scored_together(spark, requests_df, tmp_path):
    model = TreeModel.from_node_table(spark.createDataFrame(NODES, NODE_SCHEMA), 1)
    requests_df.repartition(4).write.parquet(f"{tmp_path}/in")
    query = start_scoring_stream(read_request_stream(spark, f"{tmp_path}/in"), model, f"{tmp_path}/out", f"{tmp_path}/ckpt")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [len(BODIES)]
    assert sorted(r.request_id for r in spark.read.parquet(f"{tmp_path}/out/scores").collect()) == [1, 2, 3, 4]
