"""Jobs read only the columns they use, parse requests strictly and refuse what they can't compare or train on."""

from __future__ import annotations

import re

import pytest
from riskframe.plans import datasets, features, profiling, requests
from riskframe.plans.requests import REPEATED_KEYS
from riskframe.sources.requests import feature_value, features_variant, invalid_reason


def scanned(df) -> set[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {c.split(":")[0] for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan) for c in schema.split(",")}


def test_jobs_scan_only_their_columns(spark, sf_tiny):
    assert scanned(profiling.class_balance(spark, sf_tiny)) == {"transaction_id", "is_fraud"}
    assert scanned(features.transaction_time_parts(spark, sf_tiny)) == {"transaction_id", "transaction_dt"}
    assert scanned(datasets.split_payments_by_time(spark, sf_tiny)) <= {"transaction_id", "transaction_dt", "split"}


# Bodies made up for the test.
BODIES = [
    ('{"features": {"a": 1}}', None, 1.0), ('{"features": {"a": "1.5"}}', None, 1.5), ('{"features": {"a": 1e2}}', None, 100.0),
    ('{"features": {"a": "12d"}}', None, None), ('{"features": {"a": "1.5f"}}', None, None),
    ('{"features": {"a": true}}', None, None), ('{"features": {"a": null}}', None, None), ('{"features": {}}', None, None),
    ('{"features": {"a": 1, "a": 2}}', None, 2.0), (" \t\n", "empty", None), ("", "empty", None), (None, "empty", None),
    ('{"features": {"a": 1}} trailing', "not_json", None), ('{"features": {"a": 1}}}', "not_json", None),
    ('{"features": {"a": 1}} {"features": {}}', "not_json", None), ('{"features": {"a": 1}}, 2', "not_json", None),
    ('{"features": {"a": 1', "not_json", None), ("[1]", "no_features", None), ('{"x": 1}', "no_features", None),
    ('{"features": [1]}', "features_not_object", None),
]


def test_requests_are_parsed_strictly(spark):
    spark.conf.set(REPEATED_KEYS, "true")
    df = spark.createDataFrame([(i, b[0]) for i, b in enumerate(BODIES)], "i int, body string")
    rows = df.select("i", invalid_reason().alias("reason"), feature_value(features_variant(), "a").alias("a")).collect()
    assert {r.i: (r.reason, r.a) for r in rows} == {
        i: (reason, value) for i, (_, reason, value) in enumerate(BODIES)}


def test_stream_reads_part_files_like_one_file(spark, sf_tiny, tmp_path):
    for name in ("tree_nodes", "model_catalog"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.read.parquet(f"{sf_tiny}/scoring_requests.parquet").repartition(3).write.parquet(
        str(tmp_path / "scoring_requests.parquet"))
    one, parts = (requests.score_request_stream(spark, d).select("request_id", "margin") for d in (sf_tiny, str(tmp_path)))
    assert one.count() > 0 and sorted(one.collect()) == sorted(parts.collect())
