"""Named Parquet tables under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookingscope.session import fresh_dir

# Session setting: the number of partitions over which documents are spread before parsing.
PARSE_PARTITIONS = "spark.bookingscope.parsePartitions"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def write_and_read(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder under the shared one and read them back.

    For tables that several reports read.  Unlike a persisted table, the
    written one is tied to this run: Spark doesn't reuse it for the same
    query after the log has grown, and it survives lost executors.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def spread_for_parsing(rows: DataFrame) -> DataFrame:
    """Spread rows over ``PARSE_PARTITIONS`` partitions, if the session sets it, before JSON is parsed.

    Checking and parsing JSON is the costly part of loading the log.  A log
    held in a few large row groups is parsed by as few tasks, so there a
    shuffle of the documents pays off.  Without the setting each split is
    parsed where it is read.  Streams follow the same setting.
    """
    width = rows.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return rows.repartition(int(width)) if width else rows
