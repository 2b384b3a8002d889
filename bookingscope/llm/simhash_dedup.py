"""Near-duplicate groups by SimHash fingerprints and the generalised pigeonhole principle.

Each text gets a 64-bit fingerprint of its word shingles.  Two texts are
linked when their fingerprints differ in at most ``max_distance`` bits, and
linked texts form groups.

Finding the links: the 64 bits are split into ``m`` parts, with bits that tend
to agree put in the same part.  Part ``i`` gets a threshold ``t[i]``, and the
thresholds add up to ``max_distance - m + 1``.  Two fingerprints within
``max_distance`` then differ in at most ``t[i]`` bits in at least one part (a
threshold of -1 leaves a part out).  Dynamic programming picks the thresholds
that should produce the fewest candidates.  Each fingerprint looks up its own
part values, and those up to ``t[i]`` bits away, and every candidate pair is
verified on all 64 bits.

Fingerprints that share a part value with very many others would make a
quadratic number of pairs.  They take an exact linear route instead: two
fingerprints are within ``a + b`` bits of each other exactly when some value
lies within ``a`` bits of one and ``b`` bits of the other, so linking all
fingerprints around such a value to the smallest one loses no connection.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookingscope.llm.components import connected_components
from bookingscope.llm.staging import small_batches, staged

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Part values shared by more fingerprints than this take the linear route.
CROWDED = 64

# Shingles hashed at a time, so a very long text needs little memory.
SHINGLES_AT_ONCE = 200_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned integer.

    A-Z are lower-cased and words are split at ASCII white space.  A bit is set
    if it is set in more than half of the shingles' XXH64 values.  A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(starts)).tolist())


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of each whole text as a signed long."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            fps = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], ["doc_id", "fp"])

    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(hash_batches, "doc_id long, fp long")


def _agreement(fps: DataFrame) -> np.ndarray:
    """64 x 64 shares of fingerprints in which two bits are equal (4,096 sums reach the driver)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            signs = bits.astype(np.float32) * 2 - 1
            same += (signs.T @ signs + len(signs)) / 2
        cells = pa.array(np.arange(BITS * BITS)), pa.array(same.ravel())
        yield pa.RecordBatch.from_arrays(list(cells), ["cell", "same"])

    total = np.zeros(BITS * BITS)
    for cell, same in fps.mapInArrow(count, "cell long, same double").groupBy("cell").sum("same").collect():
        total[cell] = same
    total = total.reshape(BITS, BITS)
    return total / max(1.0, total.max())


def correlated_parts(agreement: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of nearly equal width, each grown by its most correlated bit."""
    strength = np.abs(agreement - 0.5)
    free = list(range(BITS))
    found = []
    for left in range(parts, 0, -1):
        part = [free.pop(0)]
        for _ in range(-(-(len(free) + 1) // left) - 1):
            best = max(free, key=lambda bit: strength[bit, part].sum())
            free.remove(best)
            part.append(best)
        found.append(sorted(part))
    return found


def allocate_thresholds(costs: list[dict[int, float]], total: int) -> tuple[float, list[int]]:
    """Thresholds adding up to ``total`` with the least summed cost, by dynamic programming.

    ``costs[i]`` maps each threshold open to part ``i`` to its estimated cost.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, extra in options.items():
                key = spent + threshold
                if key not in following or cost + extra < following[key][0]:
                    following[key] = (cost + extra, [*chosen, threshold])
        best = following
    return best[total]


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """Bits as a signed long."""
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of the given bits."""
    return [_mask(chosen) for n in range(most + 1) for chosen in combinations(bits, n)]


def plan_parts(fps: DataFrame, max_distance: int) -> list[tuple[list[int], int]]:
    """The parts and thresholds with the fewest expected candidates over all fingerprints.

    For each number of parts, the fingerprints that share a part's value are
    counted exactly.  A wider threshold is taken to cost that count times the
    number of values looked up for each fingerprint.
    """
    agreement = _agreement(fps)
    layouts = {m: correlated_parts(agreement, m) for m in range(2, max_distance + 2)} or {1: [list(range(BITS))]}
    every = [(m, i, part) for m, layout in layouts.items() for i, part in enumerate(layout)]
    own = [
        F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(_mask(part))).alias("v"))
        for k, (_, _, part) in enumerate(every)
    ]
    sizes = fps.select(F.inline(F.array(*own))).groupBy("k", "v").agg(F.count(F.lit(1)).cast("double").alias("n"))
    shared = dict(sizes.groupBy("k").agg(F.sum(F.col("n") * F.col("n"))).collect())
    rows = fps.count()
    best = None
    for m, layout in layouts.items():
        costs = []
        for k, (_, _, part) in ((k, e) for k, e in enumerate(every) if e[0] == m):
            options = {-1: 0.0}
            for threshold in range(max_distance + 1):
                probes = len(_flips(part, threshold)) if threshold < 2 else len(part) ** threshold
                options[threshold] = probes * (rows + shared.get(k, 0.0))
            costs.append(options)
        cost, thresholds = allocate_thresholds(costs, max_distance - m + 1)
        if best is None or cost < best[0]:
            best = (cost, list(zip(layout, thresholds, strict=True)))
    return [(part, threshold) for part, threshold in best[1] if threshold >= 0]


def _entries(parts: list[tuple[list[int], int]]) -> Column:
    """Part values to look up: a fingerprint's own, and those within each part's threshold."""
    made = []
    for k, (part, threshold) in enumerate(parts):
        for flip in _flips(part, threshold):
            value = F.col("fp").bitwiseXOR(F.lit(flip)).bitwiseAND(F.lit(_mask(part)))
            made.append(F.struct(F.lit(k).alias("part"), value.alias("value"), F.lit(flip == 0).alias("own")))
    return F.array(*made)


def near_pairs(fps: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``max_distance`` bits.

    Outside crowded part values every close pair is listed.  Crowded
    fingerprints are linked to one another through common neighbours.
    """
    entries = fps.select("fp", F.inline(_entries(plan_parts(fps, max_distance))))
    sizes = entries.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    full = staged(sizes.where(F.col("n") > crowded).select("part", "value"), "crowded-parts")
    calm = entries.join(full, ["part", "value"], "left_anti")
    left = calm.where("own").select("part", "value", F.col("fp").alias("a"))
    right = calm.select("part", "value", F.col("fp").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = left.join(right, ["part", "value"]).where((F.col("a") < F.col("b")) & close).select("a", "b")

    dense = entries.join(full, ["part", "value"], "left_semi").select("fp").distinct()
    near, far = max_distance // 2, max_distance - max_distance // 2
    flips = _flips(list(range(BITS)), far)
    inner = len(_flips(list(range(BITS)), near))
    around = dense.select("fp", F.posexplode(F.array(*[F.lit(flip) for flip in flips])).alias("at", "flip"))
    around = around.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"), (F.col("at") < inner).alias("inner"))
    centres = around.groupBy("middle").agg(F.min(F.when(F.col("inner"), F.col("fp"))).alias("b"), F.count(F.lit(1)).alias("n"))
    centres = centres.where("b is not null and n > 1").select("middle", "b")
    stars = around.join(centres, "middle").where("fp != b").select(F.col("fp").alias("a"), "b").distinct()
    return pairs.unionByName(stars)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_distance`` differing bits.  Only ``doc_id`` and ``text`` are read.
    Null texts and texts without words have fingerprint zero and are linked
    like any other.  Repeated rows come back as often as they occur.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    first = staged(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = staged(
        connected_components(near_pairs(first.select("fp"), max_distance)).withColumnRenamed("node", "fp"),
        "fingerprint-groups",
    )
    grouped = first.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(lowest, "root").select("fp", "component_id")
    return prints.join(labels, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, columns unchanged.

    Rows without a doc_id stay.  So do all rows of a doc_id that occurs with
    several texts, if one of them is the first of its group.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    others = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("dropped"))
    dropped = others.where("dropped").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
