"""Hard negatives for contrastive training: similar vectors with another label.

For each anchor, its positives are the rows of its own label with the highest
inner products.  A hard negative of a positive is a row of another label whose
score lies in a window below the positive's: close enough to be hard, far
enough not to be a positive without its label.

Anchors hang in spanning trees of short edges.  For an anchor ``a`` with parent
``p`` and any row ``x``, ``a.x`` differs from ``p.x`` by at most ``|a - p| * |x|``.
So a parent's scores bound the child's, and only rows whose bounds reach the
wanted range are scored again.  The shorter the edges, the more rows are spared;
where few would be, the whole block is scored at once.

Rows and anchors are dealt into blocks, and each task holds one block of either.
Only the best few rows of every block leave it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.llm.staging import staged

POSITIVES, NEGATIVES = 5, 10

# The window, in percent of the positive's score.
LOW_PERCENT, HIGH_PERCENT = 30, 90

ROWS_IN_BLOCK, ANCHORS_IN_BLOCK = 8192, 1024

# Above this share of rows within reach, one product over the whole block is cheaper.
SCORE_ALL_ABOVE = 0.25


def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros, which leaves inner products as they are."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    filled = np.zeros((len(lengths), max([width, *lengths])), np.int64)
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return filled


def exact_type(*matrices: np.ndarray) -> type:
    """A number type in which inner products of these integer vectors are exact."""
    largest = [max(1, abs(int(m.max(initial=0))), abs(int(m.min(initial=0)))) for m in matrices]
    return np.float64 if largest[0] * largest[-1] * matrices[0].shape[1] < 2**53 else object


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """A minimum spanning tree as (vector, parent, edge length), each parent before its children.

    Children follow their parents depth first, so few parents wait for
    children at any time.  The first vector is the root, with parent -1.
    """
    points = vectors.astype(np.float64)
    reach = np.full(len(points), np.inf)
    nearest = np.full(len(points), -1)
    free = np.ones(len(points), bool)
    children: dict[int, list[int]] = {}
    at = 0
    for _ in range(len(points)):
        free[at] = False
        children.setdefault(int(nearest[at]), []).append(at)
        distance = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = free & (distance < reach)
        reach[closer], nearest[closer] = distance[closer], at
        at = int(np.argmin(np.where(free, reach, np.inf)))
    order, waiting = [], [0]
    while waiting:
        node = waiting.pop()
        order.append((node, int(nearest[node]), 0.0 if nearest[node] < 0 else float(reach[node])))
        waiting += children.get(node, [])
    return order


def scores_along_tree(
    rows: np.ndarray, anchors: np.ndarray, parents: list[int], edges: list[float], wanted: Callable
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor, the rows within reach of what is wanted, and their exact scores.

    ``wanted(anchor, low, high)`` picks rows by the bounds of their scores.
    """
    kind = exact_type(rows, anchors)
    rows, anchors = rows.astype(kind), anchors.astype(kind)
    norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
    waiting = Counter(parents)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for anchor, (parent, edge) in enumerate(zip(parents, edges, strict=True)):
        chosen = None
        if parent >= 0:
            # Scores are integers, so half a unit more covers rounding.
            slack = edge * norms * (1 + 1e-9) + 0.5
            low, high = bounds[parent][0] - slack, bounds[parent][1] + slack
            waiting[parent] -= 1
            if not waiting[parent]:
                del bounds[parent]
            chosen = wanted(anchor, low, high)
        if chosen is None or len(chosen) > SCORE_ALL_ABOVE * len(rows):
            scores = rows @ anchors[anchor]
            low = high = scores.astype(np.float64)
            chosen = wanted(anchor, low, high)
            scores = scores[chosen]
        else:
            scores = rows[chosen] @ anchors[anchor]
            low[chosen] = high[chosen] = scores.astype(np.float64)
        if waiting[anchor]:
            bounds[anchor] = low, high
        yield anchor, chosen, scores


def _best(found: DataFrame, keys: list[str], score: str, row: str, most: int) -> DataFrame:
    """The rows with the highest scores for each key, ties by the smaller id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _trees(anchors: DataFrame) -> DataFrame:
    """Each anchor's place in the spanning tree of its block, with its parent's place and distance."""

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        order = spanning_tree(matrix(block["vector"]))
        place = {node: at for at, (node, _, _) in enumerate(order)}
        block = block.take(pa.array([node for node, _, _ in order]))
        parents = [place.get(parent, -1) for _, parent, _ in order]
        block = block.append_column("place", pa.array(range(len(order)), pa.int32()))
        block = block.append_column("parent", pa.array(parents, pa.int32()))
        return block.append_column("edge", pa.array([edge for _, _, edge in order], pa.float64()))

    schema = "tree int, vec_id long, label long, vector array<long>, place int, parent int, edge double"
    return anchors.select("tree", "vec_id", "label", "vector").groupBy("tree").applyInArrow(grow, schema)


def _nearest_of_label(rows: DataFrame, trees: DataFrame, most: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score): per block, the best other rows of each anchor's label."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, rows = anchors.sort_by("place"), rows.sort_by("vec_id")
        vectors = matrix(rows["vector"])
        others = matrix(anchors["anchor"], vectors.shape[1])
        vectors = matrix(rows["vector"], others.shape[1])
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels = anchors["anchor_id"].to_numpy(), anchors["anchor_label"].to_numpy()
        of_label = {label: np.flatnonzero(labels == label) for label in np.unique(anchor_labels)}

        def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = of_label[anchor_labels[anchor]]
            same = same[ids[same] != anchor_ids[anchor]]
            if len(same) <= most:
                return same
            return same[high[same] >= np.partition(low[same], -most)[-most]]

        found = []
        tree = anchors["parent"].to_pylist(), anchors["edge"].to_pylist()
        for anchor, chosen, scores in scores_along_tree(vectors, others, *tree, wanted):
            best = np.argsort(-scores, kind="stable")[:most]
            found += [(anchor_ids[anchor], ids[chosen[at]], int(scores[at])) for at in best]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table([pa.array(column, pa.int64()) for column in columns], ["anchor_id", "positive_id", "positive_score"])

    schema = "anchor_id long, positive_id long, positive_score long"
    return trees.groupBy("tree", "block").cogroup(rows.groupBy("tree", "block")).applyInArrow(search, schema)


def _hardest_in_window(rows: DataFrame, trees: DataFrame, most: int, window: tuple[int, int]) -> DataFrame:
    """Per block, the best rows of other labels in the window of each positive of each anchor."""
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, rows = anchors.sort_by("place"), rows.sort_by("vec_id")
        vectors = matrix(rows["vector"])
        others = matrix(anchors["anchor"], vectors.shape[1])
        vectors = matrix(rows["vector"], others.shape[1])
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels = anchors["anchor_id"].to_numpy(), anchors["anchor_label"].to_numpy()
        positives = [[(p["positive_id"], p["positive_score"]) for p in found or []] for found in anchors["positives"].to_pylist()]

        def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            ranges = [(window[0] * score / 100, window[1] * score / 100) for _, score in positives[anchor]]
            if not ranges:
                return np.zeros(0, np.int64)
            reached = (high >= min(bottom for bottom, _ in ranges)) & (low <= max(top for _, top in ranges))
            return np.flatnonzero(reached & (labels != anchor_labels[anchor]))

        found = []
        tree = anchors["parent"].to_pylist(), anchors["edge"].to_pylist()
        for anchor, chosen, scores in scores_along_tree(vectors, others, *tree, wanted):
            order = np.argsort(-scores, kind="stable")
            chosen, scores = chosen[order], scores[order]
            for positive, score in positives[anchor]:
                inside = (100 * scores >= window[0] * score) & (100 * scores <= window[1] * score)
                for at in np.flatnonzero(inside)[:most]:
                    found.append((anchor_ids[anchor], positive, ids[chosen[at]], score, int(scores[at])))
        columns = list(zip(*found, strict=True)) or [[] for _ in names]
        return pa.table([pa.array(column, pa.int64()) for column in columns], names)

    schema = ", ".join(f"{name} long" for name in names)
    return trees.groupBy("tree", "block").cogroup(rows.groupBy("tree", "block")).applyInArrow(search, schema)


def _dealt(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def mine_hard_negatives(
    vectors: DataFrame,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = (LOW_PERCENT, HIGH_PERCENT),
) -> DataFrame:
    """The best negatives in the window of each positive of each anchor.

    ``vectors`` has ``vec_id``, ``label``, ``vector`` (integers) and
    ``is_anchor``; other columns are not read.  Scores are exact inner products
    and must fit in 64 bits.  Higher scores come first, and ties go to the
    smaller vec_id.  A negative's score lies between ``window[0]`` and
    ``window[1]`` percent of the positive's, ends included; a negative positive
    score leaves that range empty.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id, label, vector or component take no part.  Missing
    components of shorter vectors count as zero.  Of several rows with one
    vec_id, only the smallest by label and vector counts.  Anchors without a
    positive, and positives without a negative, give no rows.
    """
    whole = ~F.exists("vector", lambda x: x.isNull())
    given = vectors.where("vec_id is not null and label is not null and vector is not null").where(whole)
    given = given.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"), "is_anchor").alias("row"),
    )
    rows = staged(given.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "labelled-vectors")
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    blocks, trees = -(-n_rows // ROWS_IN_BLOCK) or 1, -(-n_anchors // ANCHORS_IN_BLOCK) or 1

    grown = staged(_trees(rows.where("is_anchor").withColumn("tree", _dealt(trees))), "anchor-trees")
    in_blocks = rows.select("vec_id", "label", "vector", _dealt(blocks).alias("block"), _every(trees).alias("tree"))
    anchors = grown.select(
        "tree",
        F.col("vec_id").alias("anchor_id"),
        F.col("label").alias("anchor_label"),
        F.col("vector").alias("anchor"),
        "place",
        "parent",
        "edge",
    )
    near = _nearest_of_label(in_blocks, anchors.withColumn("block", _every(blocks)), positives)
    best = _best(near, ["anchor_id"], "positive_score", "positive_id", positives)
    chosen = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = staged(anchors.join(chosen, "anchor_id", "left"), "anchor-positives")
    hard = _hardest_in_window(in_blocks, with_positives.withColumn("block", _every(blocks)), negatives, window)
    return _best(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
