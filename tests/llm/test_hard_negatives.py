"""Hard negatives against a ranking of all rows, on made-up vectors."""

import random

import numpy as np
import pytest

from bookingscope.llm import hard_negatives

RANDOM = random.Random(5)


def made_up_vectors():
    """Clusters of vectors with some wrong labels, repeated vectors, and rows that take no part."""
    rows = []
    centres = [[RANDOM.randint(-60, 60) for _ in range(12)] for _ in range(4)]
    for vec_id in range(300):
        label = RANDOM.randrange(4)
        centre = centres[label if vec_id % 5 else RANDOM.randrange(4)]
        spread = 0 if vec_id % 11 == 0 else 25
        rows.append((vec_id, label, [x + RANDOM.randint(-spread, spread) for x in centre], vec_id % 9 == 0))
    rows += [(300, None, [1] * 12, True), (301, 1, None, True), (302, 1, [1, None], False), (None, 1, [1] * 12, False)]
    rows += [(303, 2, [50, 50], True), (304, 2, [], True), (305, 9, [40] * 12, True)]  # short, empty, alone in its label
    return rows


def expected_negatives(rows, positives, negatives, window):
    whole = {v: (label, vector + [0] * (12 - len(vector)), anchor) for v, label, vector, anchor in rows
             if v is not None and label is not None and vector is not None and None not in vector}
    found = set()
    for anchor, (label, vector, is_anchor) in whole.items():
        if not is_anchor:
            continue
        scores = {v: int(np.dot(vector, other)) for v, (_, other, _) in whole.items() if v != anchor}
        order = sorted(scores, key=lambda v: (-scores[v], v))
        for positive in [v for v in order if whole[v][0] == label][:positives]:
            low, high = (percent * scores[positive] for percent in window)
            hard = [v for v in order if whole[v][0] != label and low <= 100 * scores[v] <= high][:negatives]
            found |= {(anchor, positive, rank, v, scores[positive], scores[v]) for rank, v in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize("rows_in_block, anchors_in_block", [(8192, 1024), (70, 9)])
def test_negatives_equal_those_of_a_full_ranking(spark, monkeypatch, rows_in_block, anchors_in_block):
    monkeypatch.setattr(hard_negatives, "ROWS_IN_BLOCK", rows_in_block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", anchors_in_block)
    rows = made_up_vectors()
    # The first row comes twice, and a column clashes with a name that the operator uses.
    table = spark.createDataFrame(
        [(*row, 1) for row in [*rows, rows[0]]], "vec_id long, label int, vector array<long>, is_anchor boolean, tree int"
    )
    found = hard_negatives.mine_hard_negatives(table.repartition(3)).collect()
    expected = expected_negatives(rows, 5, 10, (30, 90))
    assert len(found) == len(expected) > 100
    assert {tuple(row) for row in found} == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0


def test_large_components_stay_exact(spark):
    big = 2**30
    rows = [(1, 0, [big, 1], True), (2, 0, [big, 1], False), (3, 1, [big // 2, 3], False), (4, 1, [big // 2, 2], False)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>, is_anchor boolean")
    found = hard_negatives.mine_hard_negatives(table).orderBy("rank").collect()
    assert [(row.negative_id, row.negative_score) for row in found] == [(3, big * big // 2 + 3), (4, big * big // 2 + 2)]


def test_rows_out_of_reach_are_not_scored_again():
    anchors = np.array([[100, 0], [101, 0], [0, 100]])
    order = hard_negatives.spanning_tree(anchors)
    assert [node for node, _, _ in order][0] == 0 and {parent for _, parent, _ in order} <= {-1, 0, 1}
    rows = np.array([[n, 100 - n] for n in range(100)])
    scored = {}
    wanted = lambda anchor, low, high: np.flatnonzero(high >= 9500)
    for anchor, chosen, scores in hard_negatives.scores_along_tree(rows, anchors, [-1, 0, 0], [0.0, 1.0, 142.0], wanted):
        assert (scores == rows[chosen] @ anchors[anchor]).all()
        scored[anchor] = len(chosen)
    assert scored[1] < 10
