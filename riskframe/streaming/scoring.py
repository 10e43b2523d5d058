"""Structured Streaming scorer for request bodies.

Requests are read as a stream, retries (exact copies) are dropped by request id in checkpointed streaming
state, and each micro-batch is split into valid records - conformed to the model's features and scored - and
invalid ones, which go to a quarantine table with their reason. Both sinks are written per micro-batch
under the batch id, replacing that batch's folder, so a batch re-run after a failure rewrites the same rows:
together with the checkpoint this loses and repeats no request across restarts.

The scorer is stateless apart from the dedup keys: no watermark is used, so a late request is scored like a
prompt one (a watermark would drop it). The dedup state therefore holds one key per distinct request id;
sessions from :func:`riskframe.session.build_session` keep it in the RocksDB state store, so it is bounded by
executor disk rather than heap.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.trees import TreeModel, probability, score_rows
from riskframe.sources.requests import conform, invalid_reason

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


#: Bytes of request files that one micro-batch reads (a larger file is read whole).
MAX_BATCH_BYTES = 128 << 20


def read_request_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_bytes_per_trigger: int = MAX_BATCH_BYTES) -> DataFrame:
    """Parquet request files arriving in ``folder`` as a stream; a micro-batch takes all that wait, up to a size."""
    return (spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
            .option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(folder))


def score_requests(batch: DataFrame, model: TreeModel, threshold: float = 0.5) -> DataFrame:
    """Valid requests of a frame scored by ``model``: margin, probability (6 places), decision, version."""
    return _score_valid(batch.where(invalid_reason().isNull()), model, threshold)


def _score_valid(valid: DataFrame, model: TreeModel, threshold: float) -> DataFrame:
    compiled = model.compile()
    rows = conform(valid, compiled.features, ["request_id", "received_at"])
    scored = score_rows(rows, compiled, ["request_id", "received_at"]).withColumn(
        "__p", probability(F.col("margin")))
    return scored.select("request_id", "received_at", "margin", F.round("__p", 6).alias("fraud_probability"),
                         (F.col("__p") >= F.lit(float(threshold))).cast("long").alias("prediction"),
                         F.lit(model.version).cast("long").alias("model_version"))


def quarantine(batch: DataFrame) -> DataFrame:
    """Requests whose body cannot be read as a feature record, with the reason."""
    return _invalid(batch.withColumn("reason", invalid_reason()))


def _invalid(judged: DataFrame) -> DataFrame:
    return judged.select("request_id", "received_at", "reason").where(F.col("reason").isNotNull())


def start_scoring_stream(requests: DataFrame, model: TreeModel, output_dir: str, checkpoint: str,
                         threshold: float = 0.5, available_now: bool = True):
    """Start the streaming scorer; scores go to ``output_dir/scores``, invalid requests to
    ``output_dir/quarantine``. Returns the ``StreamingQuery``."""
    unique = requests.dropDuplicates(["request_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("reason", invalid_reason()).persist()
        _score_valid(judged.where("reason is null"), model, threshold).write.mode("overwrite").parquet(
            os.path.join(output_dir, "scores", f"batch={batch_id}"))
        _invalid(judged).write.mode("overwrite").parquet(
            os.path.join(output_dir, "quarantine", f"batch={batch_id}"))
        judged.unpersist()

    writer = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
