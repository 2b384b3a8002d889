"""Compressed token files: the ids of whole documents in ascending doc_id order.

A token file is a Parquet file whose rows are segments.  A segment holds whole
documents: their doc_ids, their numbers of ids, and one frame of the range
coder with the ids.  ``shard`` and ``segment`` give the order of the segments.
A reader can start at any segment, and a damaged block is found by its checksum.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookingscope.llm.range_coder import decode_frame, encode_frame
from bookingscope.llm.staging import small_batches
from bookingscope.llm.token_ids import kept_encoder
from bookingscope.session import fresh_dir

END_ID = 0

# A segment is closed once it holds this many ids.
SEGMENT_IDS = 2_000_000

SEGMENT_COLUMNS = "shard int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, frame binary"


def write_tokens(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text, append ``end_id`` to each, and write token files under ``path``.

    ``definition`` is the JSON of a tokenizer.  Only ``doc_id`` and ``text``
    are read.  A null text is empty.  Repeated rows are written as often as they occur.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = kept_encoder(definition), np.array([end_id], "<u4").tobytes()
        shard, segment, held = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        parts: list[bytes] = []

        def closed() -> pa.RecordBatch:
            lengths = [len(part) // 4 for part in parts]
            frame = encode_frame(np.frombuffer(b"".join(parts), "<u4"))
            values = {"shard": shard, "segment": segment, "n_ids": sum(lengths), "doc_ids": doc_ids, "lengths": lengths, "frame": frame}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            arrays = [pa.array([value], kind) for value, kind in zip(values.values(), types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, list(values))

        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                doc_ids.append(doc_id)
                parts.append(encoder.encode(text) + end)
                held += len(parts[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield closed()
                    segment, held, doc_ids, parts = segment + 1, 0, [], []
        if parts:
            yield closed()

    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_COLUMNS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before it.
    """
    stored = spark.read.schema(SEGMENT_COLUMNS).parquet(path)
    sizes = stored.select("shard", "segment", "n_ids")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per written partition
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start")
    )
    within = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(shards, "shard").select(
        "shard", "segment", (F.col("shard_start") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, frame in zip(*batch.columns, strict=True):
                ids = decode_frame(frame.as_py())
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                begins = ends - lengths
                sums = [crc32(ids[a:b].tobytes()) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                columns = [doc_ids.values, pa.array(begins + start.as_py()), pa.array(lengths), pa.array(sums, pa.int64())]
                if with_ids:
                    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                    columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    small_batches(spark)
    placed = stored.join(starts, ["shard", "segment"]).select("start", "doc_ids", "lengths", "frame")
    return placed.mapInArrow(decode, schema)


def store_and_read(docs: DataFrame, definition: str, path: str | None = None) -> DataFrame:
    """Write token files, by default to a new shared folder, and list the documents read back from them."""
    spark = docs.sparkSession
    path = path or fresh_dir(spark, "tokens")
    write_tokens(docs, definition, path)
    return read_tokens(spark, path, with_ids=False)
