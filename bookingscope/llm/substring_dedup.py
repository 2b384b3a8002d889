"""Removal of long passages that already stand in an earlier document.

The method follows a suffix tree over the words of the corpus, split by prefix,
with window digests in place of its deep nodes:

1. Suffixes are cut at ``WINDOW`` words.  A passage of that many words repeats
   only if the rarest-hashed short phrase inside it repeats too.  These
   phrases are counted first, and suffixes without a shared one are leaves
   that no other document touches, so they are dropped.
2. The remaining suffixes are grouped by prefix.  Most groups share the first
   ``PREFIX`` words.  Where such a group would be too large for one task's
   memory, the prefix grows to the full window.
3. Below each prefix, suffixes with equal digests of the whole window meet in
   one deep internal node: a repeated passage.  The smallest doc_id below the
   node keeps it; every other suffix there marks its words for removal.

A node with a full-length prefix is read in shares, and its smallest doc_id is
aggregated before the shuffle, so a passage held by a third of all documents
needs no task of its own.  Documents with the same words throughout are
compared as a whole first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.llm.staging import small_batches, staged
from bookingscope.llm.words import Powers, BYTE_BASE, WORD_BASE, sequence_digests, window_minimum, word_digests, word_spans

WINDOW = 50
PREFIX = 8

# Suffixes that one task reads at once.  Prefixes that may hold more are lengthened, within
# these limits on their share of all suffixes.
ROWS_AT_ONCE = 5_000_000
LARGE_SHARE, SMALLEST_SHARE = 1 / 1000, 1 / 10_000

# A node below a lengthened prefix is read in at least this many shares.
SHARES = 64

# One text: its document and a hash of the text, as a doc_id may occur with several texts.
TEXT_KEY = ["doc_id", "version"]


def _phrases(text: bytes, window: int, prefix: int, by_byte: Powers, by_word: Powers):
    """Digests of all short phrases, and for each window the smallest one inside it."""
    starts, ends = word_spans(text)
    words = word_digests(text, starts, ends, by_byte)
    short = sequence_digests(words, prefix, by_word)
    return starts, ends, words, short, window_minimum(short, window - prefix + 1)


def _profiles(docs: DataFrame, window: int, prefix: int) -> DataFrame:
    """Per document: word count, digest of all words joined by one space, and its marker phrases."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_byte, by_word = Powers(BYTE_BASE), Powers(WORD_BASE)
        for batch in batches:
            counts, digests, markers = [], [], []
            for text in batch.column(2).to_pylist():
                text = text or b""
                starts, _, _, _, least = _phrases(text, window, prefix, by_byte, by_word)
                counts.append(len(starts))
                digests.append(sha256(b" ".join(text.split())).hexdigest())
                markers.append(np.unique(least).view(np.int64))
            offsets = np.cumsum([0, *map(len, markers)], dtype=np.int32)
            values = np.concatenate([*markers, np.zeros(0, np.int64)])
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
            columns = [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(digests, pa.string()), lists]
            yield pa.RecordBatch.from_arrays(columns, [*TEXT_KEY, "n_words", "words_sha256", "markers"])

    return docs.mapInArrow(profile, "doc_id long, version long, n_words long, words_sha256 string, markers array<long>")


def _suffixes(suspects: DataFrame, window: int, prefix: int) -> DataFrame:
    """(prefix, node, doc_id, version, at) for each window whose marker phrase another document shares."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_byte, by_word = Powers(BYTE_BASE), Powers(WORD_BASE)
        for batch in batches:
            shared = batch.column(3)
            for row, (doc_id, version, text) in enumerate(zip(*(column.to_pylist() for column in batch.columns[:3]), strict=True)):
                _, _, words, short, least = _phrases(text, window, prefix, by_byte, by_word)
                known = shared[row].values.to_numpy(zero_copy_only=False).view(np.uint64)
                at = np.flatnonzero(np.isin(least, known))
                columns = [
                    pa.array(short[at].view(np.int64)),
                    pa.array(sequence_digests(words, window, by_word)[at].view(np.int64)),
                    pa.array(np.full(len(at), doc_id, np.int64)),
                    pa.array(np.full(len(at), version, np.int64)),
                    pa.array(at.astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["prefix", "node", *TEXT_KEY, "at"])

    return suspects.mapInArrow(cut, "prefix long, node long, doc_id long, version long, at int")


def _repeated(suffixes: DataFrame) -> DataFrame:
    """(doc_id, version, at) of the suffixes that meet an earlier document's in a deep node."""
    total = suffixes.count()
    share_of_all = min(max(ROWS_AT_ONCE / max(total, 1), SMALLEST_SHARE), LARGE_SHARE)
    named = suffixes.stat.freqItems(["prefix"], share_of_all).first()  # at most 1 / share_of_all values
    large = F.col("prefix").isin(named["prefix_freqItems"])
    shares = max(SHARES, total // ROWS_AT_ONCE)
    rows = suffixes.withColumn("share", F.when(large, F.pmod(F.xxhash64("doc_id"), F.lit(shares))).otherwise(0).cast("int"))
    # A node of a large group is read in shares.  Each share learns the node's smallest doc_id from one added row.
    lowest = rows.where(large).groupBy("prefix", "node", "share").agg(F.min("doc_id").alias("doc_id"))
    first = lowest.groupBy("prefix", "node").agg(F.min("doc_id").alias("first_id"))
    added = lowest.join(first, ["prefix", "node"]).select("prefix", "node", "share", F.col("first_id").alias("doc_id"))
    rows = rows.select("prefix", "node", "share", *TEXT_KEY, "at").unionByName(added, allowMissingColumns=True)
    subtree = Window.partitionBy("prefix", "node", "share")
    found = rows.withColumn("first_id", F.min("doc_id").over(subtree))
    return found.where("at is not null and doc_id > first_id").select(*TEXT_KEY, "at")


def _without_repeats(suspects: DataFrame, window: int) -> DataFrame:
    """Cut the marked windows out of each text, with the white space after each removed word."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, at in zip(*(batch.column(i).to_pylist() for i in (2, 3)), strict=True):
                starts, _ = word_spans(text)
                at = np.array(at)
                depth = np.zeros(len(starts) + 1, np.int32)
                np.add.at(depth, at, 1)
                np.add.at(depth, at + window, -1)
                gone = np.cumsum(depth[:-1]) > 0
                removed.append(int(gone.sum()))
                lengths = np.diff(np.append(starts, len(text)))
                stays = np.concatenate([np.ones(starts[0], bool), np.repeat(~gone, lengths)])
                kept.append(np.frombuffer(text, np.uint8)[stays].tobytes())
            columns = [*batch.columns[:2], pa.array(removed, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*TEXT_KEY, "n_removed", "kept_text"])

    return suspects.mapInArrow(cut, "doc_id long, version long, n_removed long, kept_text binary").withColumn(
        "kept_text", F.col("kept_text").cast("string")
    )


def text_version() -> Column:
    """A hash of ``text``, which tells texts with the same doc_id apart."""
    return F.xxhash64(F.col("text").cast("binary"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX) -> DataFrame:
    """Remove every word covered by a ``window``-word passage found in a document with a smaller doc_id.

    Windows are judged on the input texts, so the order of removal doesn't
    matter.  One row per input row: ``doc_id``, ``version`` (a hash of the
    text), ``n_words``, ``n_removed``, ``words_sha256`` (all words of the
    input, joined by one space) and ``kept_text``, which is null where nothing
    was removed.  Only ``doc_id`` and ``text`` are read.  A null text has no
    words.  Texts shorter than the window keep all their words, and so does
    the smallest doc_id of each repeated passage.  Repeats inside one document
    stay, and so do repeats between rows with the same doc_id.  Rows without a
    doc_id lose nothing.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_version().alias("version"), F.col("text").cast("binary").alias("text"))
    profiles = staged(_profiles(texts, window, prefix), "word-profiles")
    long_enough = profiles.where((F.col("n_words") >= window) & F.col("doc_id").isNotNull())
    first = long_enough.groupBy("words_sha256").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    copies = long_enough.join(first.where("n > 1"), "words_sha256").where("doc_id > first_id")
    copies = staged(copies.select(*TEXT_KEY, "n_words").distinct(), "word-copies")

    single = long_enough.join(copies, TEXT_KEY, "left_anti").select(*TEXT_KEY, F.explode("markers").alias("marker"))
    met = single.groupBy("marker").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    shared = single.join(met.select("marker"), "marker", "left_semi").groupBy(TEXT_KEY).agg(F.collect_set("marker").alias("shared"))
    suspects = staged(texts.join(shared, TEXT_KEY).dropDuplicates(TEXT_KEY), "shared-phrases")
    suffixes = staged(_suffixes(suspects, window, prefix), "suffixes")
    marked = _repeated(suffixes).groupBy(TEXT_KEY).agg(F.collect_list("at").alias("at"))
    cut = _without_repeats(suspects.select(*TEXT_KEY, "text").join(marked, TEXT_KEY), window)
    changed = cut.unionByName(copies.select(*TEXT_KEY, F.col("n_words").alias("n_removed"), F.lit("").alias("kept_text")))
    removed = F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed")
    return profiles.join(changed, TEXT_KEY, "left").select(*TEXT_KEY, "n_words", removed, "words_sha256", "kept_text")


def kept_words_digest() -> Column:
    """SHA-256 of the words left, joined by one space, over :func:`remove_repeated_passages` rows."""
    joined = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return F.coalesce(F.sha2(joined, 256), F.col("words_sha256"))


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut from ``text``, other columns unchanged.

    ``n_chars``, where present, is set to the new length.  Documents of which
    nothing is left go.
    """
    found = remove_repeated_passages(docs, window).where("kept_text is not null").dropDuplicates(TEXT_KEY)
    changed = found.select(F.col("doc_id").alias("_changed_id"), F.col("version").alias("_version"), F.col("kept_text").alias("_kept_text"))
    same = (docs["doc_id"] == F.col("_changed_id")) & (F.xxhash64(docs["text"].cast("binary")) == F.col("_version"))
    joined = docs.join(changed, same, "left")
    joined = joined.where("_kept_text is null or _kept_text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    new = {"text": F.coalesce("_kept_text", docs["text"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("_kept_text").cast(docs.schema["n_chars"].dataType), docs["n_chars"])
    return joined.select(*[new.get(name, docs[name]).alias(name) for name in docs.columns])
