"""Daily ad-spend snapshots.

Each snapshot ``spend_data_<date>.json`` restates spend per channel and day
up to the day before its date.  A run reads exactly one: the one named for
the day before ``as_of`` in US Eastern time.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
from collections.abc import Iterator
from decimal import Decimal
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.functions.timefmt import SNAPSHOT_TIME_ZONE
from bookingscope.sources.storage import list_files, read_files

# Reports read the snapshot of 2024-07-01 unless told otherwise.
DEFAULT_AS_OF = "2024-07-02 12:00:00"

SPEND_RECORD_SCHEMA = "date date, channel string, spend decimal(18,2)"
SPEND_FIELDS = ("date", "channel", "spend")
CENT, LARGEST_SPEND = Decimal("0.01"), Decimal(10) ** 16

FILE_PREFIX, FILE_SUFFIX = "spend_data_", ".json"


def snapshot_date(as_of: str | dt.datetime = DEFAULT_AS_OF) -> dt.date:
    """Date of the snapshot to read: the Eastern calendar day before ``as_of`` (UTC)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(ZoneInfo(SNAPSHOT_TIME_ZONE)).date() - dt.timedelta(days=1)


def spend_snapshot(snapshots: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The records of one snapshot as ``spend_date``, ``spend_channel``, ``spend``.

    Repeated and conflicting records are kept; the filter on the snapshot
    date reaches the Parquet scan.
    """
    day = snapshot_date(as_of)
    return snapshots.where(F.col("snapshot_date") == F.lit(day)).select(
        F.col("date").alias("spend_date"),
        F.col("channel").alias("spend_channel"),
        F.col("spend").cast("decimal(18,2)").alias("spend"),
    )


def _amount(value: object) -> Decimal | None:
    """An amount exact to the cent; anything else is an error."""
    if value is None:
        return None
    if not isinstance(value, Decimal | str):
        raise ValueError(f"{value!r} is no amount")
    amount = Decimal(value)
    if not amount.is_finite() or abs(amount) >= LARGEST_SPEND or amount != amount.quantize(CENT):
        raise ValueError(f"{value} is no amount in whole cents")
    return amount.quantize(CENT)


def spend_records(text: bytes) -> list[tuple[dt.date | None, str | None, Decimal | None]]:
    """(date, channel, spend) of a spend file: a list of records, or an object of equally long arrays."""
    found = json.loads(text.decode("utf-8-sig"), parse_float=Decimal, parse_int=Decimal)
    if isinstance(found, dict) and set(found) == set(SPEND_FIELDS) and all(isinstance(found[name], list) for name in SPEND_FIELDS):
        if len({len(found[name]) for name in SPEND_FIELDS}) > 1:
            raise ValueError("the column arrays differ in length")
        rows = list(zip(*(found[name] for name in SPEND_FIELDS), strict=True))
    elif isinstance(found, list) and all(isinstance(record, dict) and set(record) == set(SPEND_FIELDS) for record in found):
        rows = [tuple(record[name] for name in SPEND_FIELDS) for record in found]
    else:
        raise ValueError(f"a spend file holds records or column arrays of {', '.join(SPEND_FIELDS)} and nothing else")
    for _, channel, _ in rows:
        if not isinstance(channel, str | None):
            raise ValueError(f"{channel!r} is no channel")
    return [(None if day is None else dt.date.fromisoformat(day), channel, _amount(spend)) for day, channel, spend in rows]


def _records_of(files: DataFrame, folder: str) -> DataFrame:
    """The records of the spend files ``files`` (``key``) in ``folder``, with the date in each file's name."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("content").to_pylist(), strict=True):
                try:
                    snapshot = dt.date.fromisoformat(key.rpartition(FILE_PREFIX)[2].removesuffix(FILE_SUFFIX))
                    rows = [(snapshot, *record) for record in spend_records(text)]
                except (ValueError, TypeError, ArithmeticError, RecursionError) as error:
                    raise ValueError(f"spend file {key}: {error}") from error
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                types = [pa.date32(), pa.date32(), pa.string(), pa.decimal128(18, 2)]
                arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["snapshot_date", *SPEND_FIELDS])

    return read_files(files.select("key"), folder).mapInArrow(parse, f"snapshot_date date, {SPEND_RECORD_SCHEMA}")


def read_spend_files(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the files ``spend_data_<date>.json`` in ``folder``, with ``snapshot_date`` from the name.

    A file holds a list of records or one object of equally long arrays, each
    with ``date``, ``channel`` and ``spend``.  Anything else makes the job fail
    with the file's name: other fields, unreadable dates, or amounts that are
    not whole cents.  Nulls and repeated records are kept.
    """
    files = list_files(spark, folder, FILE_SUFFIX)
    return _records_of(files.where(F.col("key").startswith(FILE_PREFIX)), folder)


def read_spend_file(spark: SparkSession, base: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Read the one file of :func:`read_spend_files` that is current at ``as_of``.

    Returns the same columns as :func:`spend_snapshot`.
    """
    name = f"{FILE_PREFIX}{snapshot_date(as_of).isoformat()}{FILE_SUFFIX}"
    return spend_snapshot(_records_of(spark.createDataFrame([(name,)], "key string"), base), as_of)


# Ship this module's code with the jobs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
