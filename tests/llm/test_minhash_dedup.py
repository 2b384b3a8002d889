"""Near-duplicate groups by word shingles against a comparison of all pairs, on made-up texts."""

import random

import numpy as np
import pytest

from bookingscope.llm import minhash_dedup
from bookingscope.llm.words import BYTE_BASE, WORD_BASE, Powers

RANDOM = random.Random(11)
VOCABULARY = ["".join(RANDOM.choices("abcdefghij", k=5)) for _ in range(400)]


def prose(n):
    return RANDOM.choices(VOCABULARY, k=n)


def edited(words, edits):
    words = list(words)
    for at in RANDOM.sample(range(len(words)), edits):
        words[at] = RANDOM.choice(VOCABULARY)
    return words


BASE, TEMPLATE = prose(90), prose(60)
TEXTS = [
    None,
    "",
    " \n\t",
    "Word",
    "word",
    "two words",
    "é ß 日本語",
    # A chain of near copies: many pairs lie just above or just below the limit.
    *[" ".join(edited(BASE, n % 9)) for n in range(60)],
    # Texts that share most of a template but are not near enough.
    *[" ".join(TEMPLATE + prose(25)) for _ in range(20)],
    " ".join(BASE).upper(),
    " ".join(BASE) + "\n",
    " ".join(prose(20_000)),
    *[" ".join(prose(80)) for _ in range(10)],
]


def expected_groups(texts, shingle_words, min_percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        n = min(shingle_words, len(words))
        sets.append({tuple(words[at : at + n]) for at in range(len(words) - n + 1)} if words else set())
    root = list(range(len(texts)))

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for one, a in enumerate(sets):
        for other, b in enumerate(sets[:one]):
            if a and b and 100 * len(a & b) >= min_percent * len(a | b):
                root[max(top(one), top(other))] = min(top(one), top(other))
    return [top(n) for n in range(len(texts))], [len(shingles) for shingles in sets]


@pytest.mark.parametrize("shingle_words", [1, 2, 5])
def test_groups_equal_those_of_all_pairs(spark, shingle_words):
    rows = [(n, text, "x", 1) for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shape string, node int").repartition(3)
    roots, sizes = expected_groups(TEXTS, shingle_words, 80)
    found = {row.doc_id: row for row in minhash_dedup.near_duplicate_groups(docs, shingle_words).collect()}
    assert [found[n].component_id for n in range(len(TEXTS))] == roots
    assert [found[n].n_shingles for n in range(len(TEXTS))] == sizes
    assert all(row.kept == (row.doc_id == row.component_id) for row in found.values())


def test_groups_are_settled_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_SHINGLES", 500)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    roots, _ = expected_groups(TEXTS, 2, 80)
    found = dict(minhash_dedup.near_duplicate_groups(docs, 2).select("doc_id", "component_id").collect())
    assert [found[n] for n in range(len(TEXTS))] == roots


def test_comparisons_grow_with_the_members_of_a_bucket(spark):
    sets = 300  # in one bucket, each a group of its own
    groups = spark.range(sets).selectExpr("id as node", "id as root")
    met = groups.selectExpr("7000L as bucket", "0L as pivot", "node")
    outside = minhash_dedup._unsettled(met, groups)
    assert outside.count() == sets - 1
    asked, members = minhash_dedup._meetings(outside, groups)
    assert asked.count() == 2 * (sets - 1) and members.count() == sets


def test_similar_sets_of_one_place_join_their_groups(spark):
    sets = spark.createDataFrame([(node, list(range(node, 100))) for node in range(1, 5)], "node long, shingles array<long>")
    placed = sets.selectExpr("7000L as place", "node", "node as root")
    links = minhash_dedup._compared_in_blocks(placed.where("node > 2"), placed.where("node < 3"), sets, 80).collect()
    assert len(links) == 3  # no link between groups that earlier ones connect
    assert {node for link in links for node in link} == {1, 2, 3, 4}


def test_dropping_keeps_rows_without_an_id_and_other_columns(spark):
    text = " ".join(BASE)
    rows = [(4, text, "a"), (4, text, "a"), (2, text + " end", "b"), (None, text, "c"), (7, None, "d"), (9, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = minhash_dedup.drop_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted((row.doc_id or 0, row.kept) for row in found.collect()) == [(0, "c"), (2, "b"), (7, "d"), (9, "e")]
    assert minhash_dedup.near_duplicate_groups(docs.limit(0)).count() == 0


def test_sketches_agree_as_often_as_sets_are_similar():
    digests = np.random.default_rng(3).integers(0, 2**64, 1400, np.uint64)
    for size in (10, 1000):
        one, other = digests[:size], digests[size // 5 : size + size // 5]  # two thirds in common
        a, b = minhash_dedup.similarity_sketches([one, other], 600)
        assert not (a == minhash_dedup.EMPTY).any()
        assert abs((a == b).mean() - 2 / 3) < 0.12
    single = minhash_dedup.similarity_sketches([digests[:1]], 64)  # one shingle needs the aimed rounds
    assert not (single == minhash_dedup.EMPTY).any()


def test_short_texts_are_one_shingle():
    powers = Powers(BYTE_BASE), Powers(WORD_BASE)
    assert len(minhash_dedup.shingle_set(b"One  two", 5, *powers)) == 1
    assert len(minhash_dedup.shingle_set(None, 5, *powers)) == 0
    assert (minhash_dedup.shingle_set(b"ONE two", 5, *powers) == minhash_dedup.shingle_set(b"one\ttwo", 5, *powers)).all()
