"""Intermediate tables in the cluster's shared folder, and Arrow batch sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookingscope.session import fresh_dir

# Whole documents pass to Python workers in batches of this many rows, so a
# batch stays small even when many of them are very long.
ROWS_PER_BATCH = 500


def small_batches(spark: SparkSession) -> None:
    """Send documents to Python workers a few hundred rows at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new folder under ``spark.checkpoint.dir`` and read them back.

    This cuts the lineage: later steps, and retries after a lost executor,
    read the written table and don't repeat the work behind it.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
