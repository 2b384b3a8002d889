"""The raw event log: one stored JSON document per object key.

The log is a DataFrame of ``object_key``, ``last_modified`` and
``document``, whether it comes from a table or straight from storage
(:func:`read_event_files`).  Only keys under ``events/`` that end in
``.json`` are event objects; among those, only JSON objects load as rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.functions.jsontext import (
    host_names_of,
    host_users_of,
    is_json_beyond_limits,
    is_json_object,
    is_valid_json,
    starts_as_object,
)
from bookingscope.functions.timefmt import parse_iso_timestamp
from bookingscope.sources.storage import list_files, read_files
from bookingscope.sources.tables import spread_for_parsing

LOGGER = logging.getLogger(__name__)

EVENT_PREFIX = "events/"
EVENT_SUFFIX = ".json"

# The ``event`` of a document by which an invitee cancels.
CANCELLATION = "invitee.canceled"

# The scalar fields of an event document the reports read, declared so that
# no schema inference pass is needed.  Memberships are read from the parsed
# variant instead, which can tell a string user_name from any other value.
EVENT_DOCUMENT_SCHEMA = (
    "created_at string, created_by string, event string, "
    "payload struct<uri: string, scheduled_event: struct<"
    "uri: string, event_type: string, start_time: string>>"
)
MEMBERSHIPS_PATH = "$.payload.scheduled_event.event_memberships"

# What the reports on people and their meetings read.
MEETING_DOCUMENT_SCHEMA = (
    "created_at string, event string, payload struct<uri: string, email: string, scheduled_event: "
    "struct<uri: string, event_type: string, start_time: string, end_time: string>>"
)


def is_event_key(key: Column) -> Column:
    """Keys under ``events/`` at any depth that end in ``.json`` (case-sensitive)."""
    return key.startswith(EVENT_PREFIX) & key.endswith(EVENT_SUFFIX)


def event_objects(landed: DataFrame) -> DataFrame:
    """Stored objects whose key marks them as event documents, whatever their text."""
    return landed.where(is_event_key(F.col("object_key")))


def retained_documents(landed: DataFrame) -> DataFrame:
    """Event objects whose document is a JSON object; these load as event rows.

    Nothing is deduplicated: a text stored under two keys is two rows.  The
    check runs after any spreading, once per document, behind a generator
    that keeps it out of a narrow scan.
    """
    doc = F.col("document")
    checked = spread_for_parsing(event_objects(landed)).select(
        "*", F.inline(F.array(F.struct(is_valid_json(doc).alias("_valid"))))
    )
    return checked.where(F.col("_valid") & starts_as_object(doc)).drop("_valid")


def _parsed(docs: DataFrame, schema: str = EVENT_DOCUMENT_SCHEMA) -> DataFrame:
    """Each document parsed once: as a variant (``_variant``) and as typed fields (``_doc``).

    Both come from ``inline`` over a one-element array.  A generator is not
    inlined into its consumers, so each parse runs once per document; a
    plain projection would let the optimizer copy the parse into every
    field reference and into inferred filters.
    """
    doc = F.col("document")
    return docs.select(
        "object_key",
        "document",
        F.inline(
            F.array(
                F.struct(
                    F.try_parse_json(doc).alias("_variant"),
                    F.from_json(doc, schema).alias("_doc"),
                )
            )
        ),
    )


def _event_fields(parsed: DataFrame, doc: str, keep_document: bool) -> DataFrame:
    event = F.col(f"{doc}.payload.scheduled_event")
    return parsed.select(
        "object_key",
        *(["document"] if keep_document else []),
        F.col(f"{doc}.created_at").alias("created_at"),
        F.col(f"{doc}.created_by").alias("created_by"),
        F.col(f"{doc}.event").alias("event"),
        event["event_type"].alias("event_type"),
        event["uri"].alias("booking_id"),
        F.col(f"{doc}.payload.uri").alias("meeting_id"),
        event["start_time"].alias("start_time"),
        host_names_of(F.col("_variant"), MEMBERSHIPS_PATH).alias("host_names"),
    )


def parse_documents(docs: DataFrame, keep_document: bool = False) -> DataFrame:
    """Typed columns of retained documents, keeping ``object_key`` (and ``document`` if asked).

    ``start_time`` stays raw text; ``host_names`` lists the string
    ``user_name`` of each membership object, in document order.
    """
    return _event_fields(_parsed(docs), "_doc", keep_document)


def load_events(landed: DataFrame, keep_document: bool = False) -> DataFrame:
    """Typed columns of the retained documents of a stored log, as :func:`parse_documents`.

    The key filter reaches the Parquet scan.  The parse runs after any
    spreading, and the JSON-object check reuses its variant, so neither is
    pushed back into a narrow scan stage and each document is parsed once.
    """
    parsed = _parsed(spread_for_parsing(event_objects(landed)))
    retained = parsed.where(is_json_object(F.col("document"), F.col("_variant")))
    return _event_fields(retained, "_doc", keep_document)


def load_meetings(landed: DataFrame) -> DataFrame:
    """Who is invited to what, and when: one row per retained document.

    Timestamps are UTC instants, null where the text can't be read.
    ``cancels`` marks documents that cancel the invitee (``meeting_id``), and
    ``hosts`` lists the accounts of the named hosts.
    """
    parsed = _parsed(spread_for_parsing(event_objects(landed)), MEETING_DOCUMENT_SCHEMA)
    retained = parsed.where(is_json_object(F.col("document"), F.col("_variant")))
    event = F.col("_doc.payload.scheduled_event")
    return retained.select(
        "object_key",
        parse_iso_timestamp(F.col("_doc.created_at")).alias("created_ts"),
        F.coalesce(F.col("_doc.event") == CANCELLATION, F.lit(False)).alias("cancels"),
        F.col("_doc.payload.uri").alias("meeting_id"),
        F.col("_doc.payload.email").alias("email"),
        event["uri"].alias("booking_id"),
        event["event_type"].alias("event_type"),
        parse_iso_timestamp(event["start_time"]).alias("start_ts"),
        parse_iso_timestamp(event["end_time"]).alias("end_ts"),
        host_users_of(F.col("_variant"), MEMBERSHIPS_PATH).alias("hosts"),
    )


def quarantine_bad_documents(landed: DataFrame) -> DataFrame:
    """Event objects that cannot load as rows, with the reason.

    ``not_json`` for text that is not one valid JSON value, ``not_object``
    for valid JSON of another type.  Objects, wrappers included, never appear.
    The strict check runs once per document, after any spreading: it sits
    behind a generator, so it is neither pushed back into a narrow scan nor
    repeated by the filter on its result.  Only refused texts are read a second
    time, as they may be JSON beyond the parser's limits.
    """
    doc = F.col("document")
    checked = spread_for_parsing(event_objects(landed).select("object_key", "document")).select(
        "object_key", "document", F.inline(F.array(F.struct(is_valid_json(doc).alias("_valid"))))
    )
    suspects = checked.where(~F.col("_valid") | ~starts_as_object(doc))
    valid = F.col("_valid") | is_json_beyond_limits(F.when(~F.col("_valid"), doc))
    reason = F.when(~valid, F.lit("not_json")).when(~starts_as_object(doc), F.lit("not_object"))
    return suspects.select("object_key", "document", reason.alias("reason")).where(F.col("reason").isNotNull())


def compact_log(landed: DataFrame) -> DataFrame:
    """Each distinct document text among the retained documents once, with how often and when it landed.

    ``object_key`` is that of the first delivery, ties going to the first key
    in byte order.  The rows can stand in for the log: they have its
    ``object_key`` and ``document``, and ``deliveries`` to weigh them by.
    Texts are compared by their SHA-256, so that only equal ones meet.
    """
    created = F.from_json("document", "created_at string")["created_at"]
    landing = F.struct("last_modified", "object_key")
    one = retained_documents(landed).groupBy(F.sha2("document", 256).alias("_digest")).agg(
        F.min(landing).alias("_first"),
        F.max("last_modified").alias("last_landed"),
        F.count(F.lit(1)).alias("deliveries"),
        F.first("document").alias("document"),
    )
    return one.select(
        F.col("_first.object_key").alias("object_key"),
        F.to_date(parse_iso_timestamp(created)).alias("created_day"),
        "document",
        "deliveries",
        F.col("_first.last_modified").alias("first_landed"),
        "last_landed",
    )


def write_compact_log(log: DataFrame, path: str) -> None:
    """Write the rows of :func:`compact_log` in few large files, laid out by ``created_day``.

    The rebalancing puts small days together and splits large ones, so that
    files come near ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    log.hint("rebalance", "created_day").write.partitionBy("created_day").parquet(path)


def list_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.json`` object at any depth under ``root``, without reading contents.

    Empty files and names that Spark takes for hidden are listed too.
    """
    files = list_files(spark, root, EVENT_SUFFIX)
    return files.select(F.col("key").alias("object_key"), F.col("modified").alias("last_modified"), "length")


def read_event_files(spark: SparkSession, root: str) -> DataFrame:
    """The event log read from storage: one row per ``*.json`` object under ``root``.

    Each object is read whole, so pretty-printed documents need no special
    handling.  The result has the columns of a stored log table; an empty
    file has an empty document.  The number of files found is logged.
    """
    files = list_files(spark, root, EVENT_SUFFIX)
    LOGGER.info("%d event files under %s", files.count(), root)
    return read_files(files, root).select(
        F.col("key").alias("object_key"), F.col("modified").alias("last_modified"), F.col("content").cast("string").alias("document")
    )
