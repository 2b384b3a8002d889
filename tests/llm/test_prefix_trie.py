"""The prefix trie against a listing of all prefixes, on made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from bookingscope.llm import prefix_trie
from bookingscope.llm.prefix_trie import ROOT, ZFastTrie, two_fattest

RANDOM = random.Random(3)
SENTENCES = ["Hello there", "hello  there\n", "", None, "é ß", "a b c d"]


def made_up_turns():
    """Conversations that branch at every depth, with copies, a very long one, and odd turns."""
    rows = []
    for conv_id in range(120):
        for turn in range(RANDOM.choice([1, 2, 3, 5, 9])):
            text = SENTENCES[0] if RANDOM.random() < 0.7 else RANDOM.choice(SENTENCES)
            rows.append((conv_id, turn, "user" if turn % 2 == 0 else "assistant", text))
    rows += [(500, turn, "user", SENTENCES[0]) for turn in range(300)]
    rows += [(501, None, None, "first"), (501, 0, "user", None), (None, 0, "user", "in no conversation"), (502, 1, "a", "b"), (502, 1, "a", "b")]
    return rows


def expected_nodes(rows, extra):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv_id: tuple(turn[2:] for turn in sorted(found)) for conv_id, found in turns.items()}
    paths |= {conv_id: () for conv_id in extra if conv_id not in paths}
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, found in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(found) - 1) * words
    return {
        (
            len(node),
            min(found),
            min(members[node[:-1]]) if node else None,
            len(found),
            len(children[node]),
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(found) if paths[c] == node).encode()).hexdigest(),
        )
        for node, found in members.items()
    }


@pytest.mark.parametrize("turns_in_trie", [prefix_trie.TURNS_IN_TRIE, 20])
def test_nodes_equal_a_listing_of_all_prefixes(spark, monkeypatch, turns_in_trie):
    monkeypatch.setattr(prefix_trie, "TURNS_IN_TRIE", turns_in_trie)
    rows = made_up_turns()
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn int, role string, text string, node string")
    extra = spark.createDataFrame([(7,), (900,), (900,), (None,)], "conv_id long")
    found = prefix_trie.conversation_trie(turns.repartition(3), extra)
    assert found.select("node").distinct().count() == found.count()
    expected = expected_nodes(rows, [900])
    assert {tuple(row) for row in found.drop("node", "parent").collect()} == expected
    assert found.count() == len(expected)


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.conversation_trie(turns).count() == 0


def test_two_fattest_has_the_most_trailing_zeros():
    for low in range(40):
        for high in range(low + 1, 41):
            expected = max(range(low + 1, high + 1), key=lambda n: n & -n)
            assert two_fattest(low, high) == expected


def test_a_conversation_leaves_the_trie_at_the_deepest_shared_node():
    trie, paths = ZFastTrie(), []
    for conv_id in range(400):
        path = [ROOT]
        for _ in range(RANDOM.randrange(12)):
            path.append(hashlib.md5(path[-1] + RANDOM.choice(b"ab").to_bytes()).digest())
        known = {node for other in paths for node in other}
        nodes = set()
        waiting = [trie.root]
        while waiting:
            node = waiting.pop()
            nodes.add(node.path[node.end])
            waiting += node.children.values()
        found = trie.deepest(path)
        assert found.path[found.end] == [node for node in path if node in nodes][-1]
        assert nodes - {ROOT} <= known
        trie.insert(conv_id, path, [1] * len(path))
        paths.append(path)
