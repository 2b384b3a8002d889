"""Packing of tokenised documents into fixed-length training sequences by minimum bin slack.

A sequence holds at most ``capacity`` tokens, so there are at most that many
different piece lengths.  The plan is made on the number of pieces of each
length, which stays small however many documents there are:

1. The longest length left opens a sequence.  A subset-sum search over bit
   sets finds the lengths left that fill the rest of it best.
2. That combination is taken as often as the counts allow, then removed.
3. Each piece is numbered among those of its length, and its number tells
   which planned place it gets.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.llm.staging import small_batches, staged
from bookingscope.llm.token_ids import WordEncoder

CAPACITY = 2048
END_ID = 0

# Pieces of one length are numbered side by side in groups of about NUMBERED_AT_ONCE,
# and in at least LEAST_GROUPS, as one length may hold a large share of all pieces.
NUMBERED_AT_ONCE, LEAST_GROUPS = 100_000, 64


def token_pieces(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's ids and an end id, cut into pieces of ``capacity`` ids where longer.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.  A
    null text is empty, so it gives one piece with just the end id.
    ``definition`` is the JSON of a tokenizer.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])

    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, by subset sums over a bit set.

    Bit ``n`` of the set says that some combination sums to ``n``.  Longer
    lengths are offered first, and the search ends once the room can be
    filled exactly.
    """
    reachable, full = 1, 1 << room
    everything = (full << 1) - 1
    offered: list[tuple[int, int, int]] = []  # bit set before, length, copies
    for length in sorted(counts, reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left > 0 and not reachable & full:
            copies = min(copies, left)
            offered.append((reachable, length, copies))
            reachable |= (reachable << length * copies) & everything
            left -= copies
            copies *= 2
        if reachable & full:
            break
    target = reachable.bit_length() - 1
    taken: dict[int, int] = {}
    for before, length, copies in reversed(offered):
        if not before >> target & 1:
            taken[length] = taken.get(length, 0) + copies
            target -= length * copies
    return taken


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, each with the number of sequences that use it."""
    counts = dict(counts)
    plan = []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        taken = fullest_combination({length: n for length, n in counts.items() if n}, capacity - longest)
        counts[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times = min(counts[length] // n for length, n in taken.items())
        plan.append((taken, times))
        for length, n in taken.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first number, copies per sequence, first sequence, offset), by length and number."""
    given: dict[int, int] = {}
    rows, sequence = [], 0
    for taken, times in plan:
        offset = 0
        for length, copies in taken.items():
            rows.append((length, given.get(length, 0), copies, sequence, offset))
            given[length] = given.get(length, 0) + copies * times
            offset += length * copies
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece (``doc_id``, ``piece``, ``length``, ...).

    Lengths lie between 1 and ``capacity``.  Offsets in a sequence start at 0
    and leave no gaps.  Repeated rows each get a place of their own; an empty
    table gives no rows.
    """
    spark = pieces.sparkSession
    pieces = staged(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))

    groups = spark.createDataFrame([(length, max(LEAST_GROUPS, n // NUMBERED_AT_ONCE)) for length, n in counts.items()], "length long, _groups long")
    grouped = pieces.join(F.broadcast(groups), "length").select(
        *pieces.columns, F.pmod(F.xxhash64("doc_id", "piece"), "_groups").alias("_group")
    )
    sizes = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("_number", F.row_number().over(within) - 1)
    # One row per group; Spark broadcasts them while they are few.
    numbered = numbered.join(starts, ["length", "_group"])
    numbered = numbered.select(*pieces.columns, (F.col("_number") + F.col("_before")).alias("_number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            if not batch.num_rows:
                continue
            number = batch.column("_number").to_numpy()
            length = batch.column("length").to_numpy()
            found = places[np.searchsorted(keys, length << 48 | number, "right") - 1]
            nth = number - found[:, 1]
            batch = batch.drop_columns(["_number"])
            batch = batch.append_column("sequence_id", pa.array(found[:, 3] + nth // found[:, 2]))
            yield batch.append_column("offset", pa.array(found[:, 4] + nth % found[:, 2] * length))

    schema = numbered.drop("_number").schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, definition: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole documents and pack them into sequences: one row per piece."""
    return pack_pieces(token_pieces(docs, definition, capacity, end_id), capacity)
