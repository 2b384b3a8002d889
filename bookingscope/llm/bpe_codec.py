"""Byte-level BPE encoding of texts of any length, and decoding.

A long text is cut into overlapping chunks that are split into BPE pieces side
by side.  A chunk may start inside a piece, so its first boundaries can be
wrong; after a few pieces they coincide with those of the chunk before.  Two
chunks are stitched at the first boundary in their overlap on which both
agree.  The text between two stitches is then encoded on its own.  Where two
chunks never agree, as inside one endless word, the text around them stays whole.

Decoding concatenates the bytes of each id.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.llm.staging import small_batches, staged
from bookingscope.llm.token_ids import BYTE_LEVEL_PATTERN

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512

# A piece this close to a chunk's end may change with the text that follows.
UNSURE_CHARS = 4


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def boundaries(text: str, pattern: str = BYTE_LEVEL_PATTERN) -> list[int]:
    """Ends of the pieces of ``text`` after which white space follows other text.

    Only there can a text be cut without changing how either side is split.
    """
    import regex

    ends = [match.end() for match in regex.finditer(pattern, text)]
    return [end for end in ends if end < len(text) - UNSURE_CHARS and text[end].isspace() and not text[end - 1].isspace()]


def stitched_spans(long: DataFrame, chunk: int, overlap: int, pattern: str) -> DataFrame:
    """(row_id, n, part): long texts cut where neighbouring chunks agree, to be encoded one by one."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                ends = boundaries(text, pattern)
                found.append(
                    {"head": [start + end for end in ends if end <= overlap], "tail": [start + end for end in ends if end >= chunk]}
                )
            kind = pa.struct([("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *pa.array(found, kind).flatten()], ["row_id", "start", "head", "tail"])

    starts = F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk)))
    chunks = long.select("row_id", "text", starts.alias("start"))
    chunks = chunks.select("row_id", F.col("start").cast("long"), F.expr(f"substring(text, start + 1, {chunk + overlap})").alias("text"))
    ends = chunks.mapInArrow(split, "row_id long, start long, head array<long>, tail array<long>")
    following = F.lead("head").over(Window.partitionBy("row_id").orderBy("start"))
    cuts = ends.select("row_id", F.array_min(F.array_intersect("tail", following)).alias("cut")).where("cut is not null")
    cuts = cuts.groupBy("row_id").agg(F.sort_array(F.collect_list("cut")).alias("cuts"))
    edges = long.join(cuts, "row_id", "left").select(
        "row_id", "text", F.concat(F.array(F.lit(0).cast("long")), F.coalesce("cuts", F.array().cast("array<long>"))).alias("cuts")
    )
    parts = edges.select("row_id", "text", "cuts", F.posexplode("cuts").alias("n", "at"))
    return parts.select(
        "row_id", "n", F.expr("substring(text, int(at) + 1, int(coalesce(get(cuts, n + 1), length(text)) - at))").alias("part")
    )


def encode_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = BYTE_LEVEL_PATTERN,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """(doc_id, ids): the token ids of each whole text, as an array of integers.

    Every row of ``docs`` gives one row, repeated ones included.  Null and
    empty texts have no ids.  Special tokens in a text are ordinary text.
    Only ``doc_id`` and ``text`` are read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        codec = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            ids = [np.array(codec.encode_ordinary(text or ""), np.int32) for text in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate([*ids, np.zeros(0, np.int32)])
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            others = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in others), lists], [*others, "ids"])

    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = texts.where(~is_long).mapInArrow(encode, "doc_id long, ids array<int>")
    # Written once, so that each text keeps its row_id.
    long = staged(texts.where(is_long).withColumn("row_id", F.monotonically_increasing_id()), "long-texts")
    spans = stitched_spans(long, chunk, overlap, pattern).withColumnRenamed("part", "text")
    coded = spans.mapInArrow(encode, "row_id long, n int, ids array<int>")
    whole = coded.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("n", "ids"))).alias("parts"))
    whole = long.select("doc_id", "row_id").join(whole, "row_id").select("doc_id", F.flatten("parts.ids").alias("ids"))
    return short.unionByName(whole)


def decode_ids(coded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that the ids stand for; ``decoded`` is binary.

    An id without a rank raises IndexError.
    """
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, ids.values.to_pylist())) if ids.is_valid else b"" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return coded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def round_trip_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every text: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    return decode_ids(encode_texts(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
