"""Jobs over the scoring requests: quarantine unreadable bodies, and score the request stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.serving import load_serving_model
from riskframe.session import scratch_path
from riskframe.sources.tables import read_table, table_path
from riskframe.streaming.scoring import quarantine, read_request_stream, start_scoring_stream


#: JSON allows an object to repeat a key; Spark refuses it unless this is set.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def quarantine_invalid_requests(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every distinct request whose body cannot be read as a feature record, with the first reason that
    applies (empty, not_json, no_features, features_not_object). Written to its own table.

    Retries of a request are exact copies, so the whole-row distinct (a hash aggregate) keeps one per id.
    """
    spark.conf.set(REPEATED_KEYS, "true")
    requests = read_table(spark, data_dir, "scoring_requests").distinct()
    bad = quarantine(requests)
    path = output_path or scratch_path(spark, f"quarantine/{uuid.uuid4().hex}")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_request_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Score the scoring requests as a stream with the serving model and return the scores appended so far.

    The stream reads the request table's file from ``data_dir``; invalid bodies go to the quarantine sink.
    Given the same ``output_dir`` and ``checkpoint``, a rerun continues where the last run stopped.
    """
    spark.conf.set(REPEATED_KEYS, "true")
    run = uuid.uuid4().hex
    output_dir = output_dir or scratch_path(spark, f"request_stream/{run}/out")
    checkpoint = checkpoint or scratch_path(spark, f"request_stream/{run}/checkpoint")
    model = load_serving_model(spark, data_dir)
    path = table_path(data_dir, "scoring_requests")
    one_file = any(f.rstrip("/").endswith("scoring_requests.parquet") for f in spark.read.parquet(path).inputFiles())
    stream = (read_request_stream(spark, data_dir, file_glob="scoring_requests.parquet") if one_file
              else read_request_stream(spark, path))
    query = start_scoring_stream(stream, model, output_dir, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(f"{output_dir}/scores").select(
        "request_id", "received_at", "margin", "fraud_probability", "prediction", "model_version")
