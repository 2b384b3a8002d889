"""Landing webhook requests in the raw event log.

Every request becomes one stored document: valid JSON as sent (on one
line), anything else wrapped as ``{"raw_body": ...}``.  The log is a folder
of JSON Lines files partitioned by ``ingest_date``; each line holds one
document with its key, so nothing is ever overwritten or merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.functions.jsontext import is_json_beyond_limits, is_valid_json, stored_document
from bookingscope.functions.timefmt import landing_key

RAW_LOG_SCHEMA = "object_key string, wrapped boolean, document string"


def land_requests(requests: DataFrame) -> DataFrame:
    """One stored document per request row; retries and exact copies are all kept.

    Input columns: ``received_at`` (timestamp) and ``body`` (text).  Output:
    ``object_key``, ``ingest_date``, ``wrapped``, ``document``.  A row-wise
    projection with no shuffle, so it runs the same in batch and streaming.
    Each body is checked once in the JVM; only refused ones are read again in
    Python, as they may be valid JSON beyond the JVM parser's limits.
    """
    body = F.col("body")
    checked = requests.select("received_at", "body", F.inline(F.array(F.struct(is_valid_json(body).alias("_valid")))))
    beyond = is_json_beyond_limits(F.when(~F.col("_valid"), body))
    checked = checked.select("received_at", "body", (F.col("_valid") | beyond).alias("_valid"))
    valid = F.col("_valid")
    return checked.select(
        landing_key(F.col("received_at")).alias("object_key"),
        F.to_date(F.col("received_at")).alias("ingest_date"),
        (~valid).alias("wrapped"),
        stored_document(body, valid).alias("document"),
    )


def by_arrival_day(requests: DataFrame) -> DataFrame:
    """Range-partition a batch of requests by the time they arrived.

    Each task then writes one or a few ``ingest_date`` folders instead of
    every folder, and the JSON checks run across the cluster.  A busy day is
    split over several tasks by the time of day.  Streams keep their own batches.
    """
    return requests.repartitionByRange("received_at")


def append_to_raw_log(landed: DataFrame, path: str) -> None:
    """Append landed documents to the log folder, one JSON line each, by ``ingest_date``."""
    landed.write.mode("append").partitionBy("ingest_date").json(path)


def read_raw_log(spark: SparkSession, path: str) -> DataFrame:
    """The landed log with ``last_modified`` from the file it was written to."""
    return (
        spark.read.schema(RAW_LOG_SCHEMA)
        .json(path)
        .select(
            "object_key",
            F.col("_metadata.file_modification_time").alias("last_modified"),
            "ingest_date",
            "wrapped",
            "document",
        )
    )


def read_raw_log_stream(spark: SparkSession, path: str) -> DataFrame:
    """The landed log as a file stream: new JSON Lines files are picked up as they appear.

    Rows have the columns of :func:`read_raw_log`, so the streaming
    enrichment can follow the landing stream directly.
    """
    return (
        spark.readStream.schema(RAW_LOG_SCHEMA + ", ingest_date date")
        .json(path)
        .select(
            "object_key",
            F.col("_metadata.file_modification_time").alias("last_modified"),
            "ingest_date",
            "wrapped",
            "document",
        )
    )
