"""Old flattened CSV exports, read back into booking rows.

The export has one column per document path (``payload.uri``), an unnamed
row index, memberships as Python list text, and ``channel``, ``date`` and
``spend`` as joined at export time.  Stored copies name the columns with
``_`` for each ``.``; :func:`read_export_csv` gives a CSV the same shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.functions.jsontext import export_host_names
from bookingscope.functions.timefmt import parse_iso_timestamp, weekday_name

MEMBERSHIPS_COLUMN = "payload_scheduled_event_event_memberships"


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with its header, quoted fields and embedded line breaks.

    Every column stays text; dotted names become ``_``-joined, and the
    unnamed index column becomes ``export_row``.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("inferSchema", "false")
        .csv(path)
    )
    renamed = []
    for i, name in enumerate(raw.columns):
        target = "export_row" if i == 0 and name in ("", "_c0", "Unnamed: 0") else name.replace(".", "_")
        renamed.append(F.col(f"`{name}`").alias(target))
    return raw.select(*renamed)


def import_legacy_export(export: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed booking rows from export rows; invalid text becomes null.

    ``host_names`` reads the membership text faithfully, whether it is
    Python list text or JSON.  ``row_index`` is null for exports without an
    index column.  Columns named in ``keep`` pass through.
    """
    index = F.col("export_row") if "export_row" in export.columns else F.lit(None).cast("string")
    start_ts = parse_iso_timestamp(F.col("payload_scheduled_event_start_time"))
    return export.select(
        index.try_cast("bigint").alias("row_index"),
        F.try_to_date(F.col("created_at"), "yyyy-MM-dd").alias("created_day"),
        F.col("channel"),
        F.col("payload_scheduled_event_uri").alias("booking_id"),
        F.col("payload_uri").alias("meeting_id"),
        start_ts.alias("start_ts"),
        F.to_date(start_ts).alias("booking_date"),
        F.hour(start_ts).alias("hour"),
        weekday_name(start_ts).alias("day_of_week"),
        export_host_names(F.col(MEMBERSHIPS_COLUMN)).alias("host_names"),
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("spend_date"),
        F.col("spend").try_cast("decimal(18,2)").alias("spend"),
        *[F.col(c) for c in keep],
    )
