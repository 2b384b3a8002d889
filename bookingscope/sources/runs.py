"""Tables that grow in recorded runs.

A run writes its parts as ``<folder>/run=<id>`` first and enters itself in the
table's ledger (``_runs``) last.  Readers see only the parts of recorded runs.
A run stopped at any point therefore leaves nothing visible, and running again
picks up what is missing.  A run may also replace earlier ones, which is how
many small parts become one.  One run at a time may write to a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.sources.tables import write_and_read

LEDGER = "_runs"
LEDGER_SCHEMA = "run string, replaces array<string>"

# What Spark reports for a folder that is missing or still empty.
NO_TABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def new_run_id() -> str:
    return "r" + uuid.uuid4().hex  # a letter first keeps partition type inference on string


def completed_runs(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """``run`` of the recorded runs that none has replaced, or None before the first one.

    A ledger that can't be read is an error.
    """
    try:
        spark.read.parquet(f"{table_dir}/{LEDGER}")
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return None
        raise
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{table_dir}/{LEDGER}")
    replaced = ledger.select(F.explode("replaces").alias("run"))
    return ledger.select("run").distinct().join(replaced, "run", "left_anti")


def read_parts(spark: SparkSession, folder: str, runs: DataFrame) -> DataFrame | None:
    """The rows under ``folder`` of the given runs, or None if the folder doesn't exist."""
    try:
        return spark.read.parquet(folder).join(runs, "run", "left_semi").drop("run")
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return None
        raise


def record_run(spark: SparkSession, table_dir: str, run_id: str, replaces: Sequence[str] = ()) -> None:
    """Make the run's parts visible, and those of the runs it replaces invisible, in one step."""
    entry = spark.createDataFrame([(run_id, list(replaces))], LEDGER_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table_dir}/{LEDGER}")


def unseen_objects(landed: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``landed`` whose key is not in ``seen``.

    Only keys are compared by shuffle.  The new ones are written, so Spark
    knows their size and broadcasts them to the log if they are few.
    """
    new = landed.select("object_key").join(seen.select("object_key"), "object_key", "left_anti").distinct()
    return landed.join(write_and_read(new, "new-keys"), "object_key", "left_semi")
