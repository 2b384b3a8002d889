"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``min_percent`` percent.  Linked documents form groups.

1. *Sketch.*  Every set gets ``BANDS * ROWS`` coordinates.  In round ``i`` each
   shingle is hashed to one coordinate, with ``i`` as the leading part of its
   value, and a coordinate keeps its smallest value.  A set is done after the
   first round that leaves no coordinate empty.  From round ``t`` on, each
   round aims all shingles at one fixed coordinate, so ``2 * t`` rounds fill
   every set.  Two sets agree in a coordinate with a probability equal to their
   similarity, and the share of equal coordinates is as concentrated as if all
   were drawn independently.
2. *Banding.*  Sets that agree in all ``ROWS`` coordinates of a band meet in a
   bucket.  With the values below, two sets of similarity 0.8 miss each other
   in all bands with a probability of about one in a million.
3. *Verification.*  Each set is compared in full with the first of its bucket.
   That connects nearly all members of a large group at a cost linear in its
   size.  Buckets that still hold several groups are then settled exactly: the
   members outside a bucket's largest group are compared with all sets of that
   group and with each other, in blocks of bounded size.  No list of all pairs
   is ever made.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingscope.llm.components import connected_components
from bookingscope.llm.staging import small_batches, staged
from bookingscope.llm.words import BYTE_BASE, WORD_BASE, Powers, mixed, sequence_digests, word_digests, word_spans

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BANDS, ROWS = 75, 8

# Shingles sketched at a time, so that very long texts need little memory.
SHINGLES_AT_ONCE = 500_000

# Shingles of the sets compared in one block.
BLOCK_SHINGLES = 1_000_000

EMPTY = np.uint64(2**64 - 1)
ROUND_KEY, BAND_KEY = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_set(text: bytes | None, shingle_words: int, by_byte: Powers, by_word: Powers) -> np.ndarray:
    """Sorted digests of the distinct shingles; the whole sequence is one if there are fewer words."""
    text = (text or b"").lower()
    starts, ends = word_spans(text)
    words = word_digests(text, starts, ends, by_byte)
    return np.unique(sequence_digests(words, max(1, min(shingle_words, len(words))), by_word))


def similarity_sketches(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` values for each non-empty set."""
    t = np.uint64(coordinates)
    low = np.uint64(0xFFFFFFFF)
    found = np.full((len(sets), coordinates), EMPTY)
    open_rows = np.arange(len(sets))
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    keys = mixed(np.arange(1, 2 * coordinates + 1, dtype=np.uint64) * ROUND_KEY)
    for turn, key in enumerate(keys):
        hashes = mixed(shingles ^ key)
        if turn < coordinates:
            at = ((hashes >> np.uint64(32)) * t) >> np.uint64(32)
        else:
            at = np.full(len(hashes), turn - coordinates, np.uint64)
        values = (np.uint64(turn) << np.uint64(32)) | (hashes & low)
        part = found[open_rows]
        owner = np.repeat(np.arange(len(open_rows)) * coordinates, sizes)
        np.minimum.at(part.reshape(-1), owner + at.astype(np.int64), values)
        found[open_rows] = part
        unfilled = (part == EMPTY).any(axis=1)
        if not unfilled.any():
            break
        if not unfilled.all():
            shingles = shingles[np.repeat(unfilled, sizes)]
            open_rows, sizes = open_rows[unfilled], sizes[unfilled]
    return found


def band_digests(sketches: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit bucket number for each band of each sketch."""
    parts = sketches.reshape(len(sketches), bands, -1)
    digest = mixed(np.arange(1, bands + 1, dtype=np.uint64) * BAND_KEY)[None, :]
    for row in range(parts.shape[2]):
        digest = mixed(digest * ROUND_KEY + parts[:, :, row])
    return digest


def _sketched(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, n_shingles, shape, buckets) per document; ``shape`` is a digest of the whole set."""

    def groups(texts: list[bytes | None]) -> Iterator[list[np.ndarray]]:
        by_byte, by_word = Powers(BYTE_BASE), Powers(WORD_BASE)
        held, weight = [], 0
        for text in texts:
            held.append(shingle_set(text, shingle_words, by_byte, by_word))
            weight += len(held[-1])
            if weight > SHINGLES_AT_ONCE:
                yield held
                held, weight = [], 0
        yield held

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in groups(batch.column(1).to_pylist()):
                sizes = np.array([len(shingles) for shingles in sets], np.int64)
                full = [shingles for shingles in sets if len(shingles)]
                buckets = band_digests(similarity_sketches(full, bands * rows), bands) if full else np.zeros((0, bands), np.uint64)
                offsets = np.concatenate([[0], np.cumsum((sizes > 0) * bands)]).astype(np.int32)
                columns = [
                    batch.column(0).slice(at, len(sets)),
                    pa.array(sizes),
                    pa.array([blake2b(shingles.tobytes(), digest_size=16).digest() for shingles in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets.reshape(-1).view(np.int64))),
                ]
                at += len(sets)
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "shape", "buckets"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, shape binary, buckets array<long>")


def _shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles): the full set of each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_byte, by_word = Powers(BYTE_BASE), Powers(WORD_BASE)
        for batch in batches:
            sets = [shingle_set(text, shingle_words, by_byte, by_word).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return docs.mapInArrow(read, "node long, shingles array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = one.values.to_numpy(), other.values.to_numpy()
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= min_percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("one"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("other"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "one", "other")
    return both.mapInArrow(verify, "a long, b long")


def _unsettled(met: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, node, root, largest): members of buckets with several groups that are outside the bucket's largest one."""
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n"))
    marked = met.join(groups.join(sizes, "root"), "node").select("bucket", "node", "root", "n")
    several = marked.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.struct("n", "root"))["root"].alias("largest")
    )
    several = several.where("low < high").select("bucket", "largest")
    return marked.join(several, "bucket").where("root != largest").select("bucket", "node", "root", "largest")


def _meetings(outside: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(place, node, root) of the sets to compare, and of those that they are compared with at the same place.

    A place is the largest group of a bucket, or a bucket where the sets
    outside that group are of several groups themselves.  Should a group and a
    bucket have the same number, a few more sets are compared.
    """
    several = outside.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    among = outside.join(several.select("bucket"), "bucket", "left_semi").select(F.col("bucket").alias("place"), "node", "root")
    asked = outside.select(F.col("largest").alias("place"), "node", "root").distinct()
    members = groups.select(F.col("root").alias("place"), "node", "root").join(asked.select("place").distinct(), "place", "left_semi")
    return asked.unionByName(among), members.unionByName(among)


def _own_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")


def _every_block(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _compared_in_blocks(asked: DataFrame, members: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) that connect the groups of ``asked`` with similar ones of ``members`` (both: place, node, root).

    The sets of a place are dealt over blocks by their size.  Each task holds
    one block of either side, and lists no link between groups that its earlier
    links connect already.
    """

    def compare(key: tuple, asked: pa.Table, members: pa.Table) -> pa.Table:
        lists = members.column("shingles").combine_chunks()
        nodes, sizes = members.column("node").to_numpy(), lists.value_lengths().to_numpy()
        values, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(nodes)), sizes)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        # Copies, as both change below and Arrow's own memory is read-only.
        asked_root, root = asked.column("root").to_numpy().copy(), members.column("root").to_numpy().copy()
        links = []
        for n, (node, shingles) in enumerate(zip(asked.column("node").to_pylist(), asked.column("shingles").combine_chunks(), strict=True)):
            shingles = shingles.values.to_numpy()
            first, last = np.searchsorted(values, shingles), np.searchsorted(values, shingles, "right")
            reach = last - first
            at = np.repeat(first - np.cumsum(reach) + reach, reach) + np.arange(reach.sum())
            common = np.bincount(owner[at], minlength=len(nodes))
            near = np.flatnonzero(100 * common >= min_percent * (sizes + len(shingles) - common))
            found, which = np.unique(root[near], return_index=True)
            for other, b in zip(found, nodes[near[which]].tolist(), strict=True):
                if other != asked_root[n]:
                    links.append((node, b))
                    root[root == other] = asked_root[n]
                    asked_root[asked_root == other] = asked_root[n]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    weighed = sets.withColumn("weight", F.size("shingles"))
    blocks = F.ceil(F.sum("weight") / BLOCK_SHINGLES).cast("int")
    members, asked = members.join(weighed, "node"), asked.join(weighed, "node")
    member_blocks = members.groupBy("place").agg(blocks.alias("blocks"))
    asked_blocks = asked.groupBy("place").agg(blocks.alias("asked_blocks"))
    dealt = member_blocks.join(asked_blocks, "place")
    columns = [F.col(name).alias(name) for name in ("place", "node", "root", "shingles")]  # either side gets columns of its own
    asked = asked.join(dealt, "place").select(*columns, _own_block("asked_blocks").alias("x"), _every_block("blocks").alias("y"))
    members = members.join(dealt, "place").select(*columns, _own_block("blocks").alias("y"), _every_block("asked_blocks").alias("x"))
    return asked.groupBy("place", "x", "y").cogroup(members.groupBy("place", "x", "y")).applyInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``n_shingles`` counts the distinct shingles of the whole text, letters A to
    Z in lower case.  ``component_id`` is the smallest doc_id reachable over
    links, and ``kept`` marks the document that has it.  Only ``doc_id`` and
    ``text`` are read.  Null texts and texts without words are linked with
    nothing.  Repeated rows come back as often as they occur.  Rows without a
    doc_id are kept, have no component and take no part in links.  Where one
    doc_id has several texts, links of any of them may count for all.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    profiles = staged(_sketched(texts, shingle_words, bands, rows), "similarity-sketches")
    with_words = profiles.where("doc_id is not null and n_shingles > 0")
    first = staged(with_words.groupBy("shape").agg(F.min("doc_id").alias("node")), "distinct-sets")

    single = with_words.select("doc_id", "shape", "buckets").join(
        first.select(F.col("node").alias("doc_id"), "shape"), ["doc_id", "shape"], "left_semi"
    )
    entries = single.select(F.col("doc_id").alias("node"), F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last")
    met = staged(entries.join(shared.select("bucket", "pivot"), "bucket").distinct(), "shared-buckets")

    suspects = texts.join(met.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = staged(_shingle_sets(suspects, shingle_words).distinct(), "shingle-sets")
    pairs = met.where("node > pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    links = staged(_similar(pairs, sets, min_percent), "similar-pairs")
    roots = connected_components(links)
    groups = met.select("node").distinct().join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    groups = staged(groups, "first-groups")

    outside = staged(_unsettled(met, groups), "unsettled-sets")
    more = _compared_in_blocks(*_meetings(outside, groups), sets, min_percent)
    merged = staged(connected_components(links.unionByName(more)), "near-duplicate-groups")
    labels = first.join(merged, "node", "left").select("shape", F.coalesce("root", "node").alias("component_id"))
    found = profiles.join(labels, "shape", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    return found.select("doc_id", "n_shingles", component).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, columns unchanged.

    Rows without a doc_id stay, and so do all rows of a kept doc_id.
    """
    groups = near_duplicate_groups(docs, shingle_words, min_percent)
    dropped = groups.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
