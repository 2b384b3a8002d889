"""Prefix trie of conversations: which turns they share from the start.

A node stands for a distinct sequence of first turns.  The trie shows how much
of a corpus repeats from the top, for example to compute shared prefixes once
in training or to reuse cached model states.

Conversations are first sorted by their turns, so that those with a common start
lie in the same task or in neighbouring ones, however many they are.  Each task
inserts them in batches into a z-fast trie:

* Runs of turns without a branch are one compacted node.  A dictionary holds
  each of these under its handle: the digest of its turns up to the depth in
  its run that is divisible by the highest power of two (the two-fattest).
* A conversation finds the node where it leaves the trie by fat binary search:
  it tries the two-fattest depth of the range still open, and so needs about
  log2(turns) lookups.
* The node is split where they part, and the rest becomes a new node.

After each batch the compacted nodes are expanded to one row per depth, already
added up.  Spark then merges the rows of the batches by the digest of the turns.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"

# Turns held by a task's trie before it is expanded and emptied.
TURNS_IN_TRIE = 500_000

ROOT = md5(b"").digest()


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A run of turns from depth ``start`` (exclusive) to ``end`` without a branch.

    ``path`` holds a digest of the first turns for every depth, and may go on
    below ``end``.
    """

    __slots__ = ("path", "words", "start", "end", "children", "first", "count")

    def __init__(self, path: list[bytes], words: list[int], start: int, end: int) -> None:
        self.path, self.words, self.start, self.end = path, words, start, end
        self.children: dict[bytes, Node] = {}
        self.first: int | None = None  # smallest conversation that ends here
        self.count = 0  # conversations that end here


class ZFastTrie:
    """Compacted nodes under their two-fattest handles."""

    def __init__(self) -> None:
        self.root = Node([ROOT], [0], -1, 0)
        self.handles: dict[bytes, Node] = {}

    def _enter(self, node: Node) -> None:
        self.handles[node.path[two_fattest(node.start, node.end)]] = node

    def deepest(self, path: list[bytes]) -> Node:
        """The deepest node whose whole run lies on ``path``, by fat binary search."""
        low, high, found = 0, len(path) - 1, self.root
        while low < high:
            at = two_fattest(low, high)
            node = self.handles.get(path[at])
            if node is None:
                high = at - 1
            elif node.end < len(path) and node.path[node.end] == path[node.end]:
                low, found = node.end, node
            else:
                high = node.start
        return found

    def insert(self, conv_id: int, path: list[bytes], words: list[int]) -> None:
        """Add a conversation, splitting the node where it leaves the trie."""
        node, last = self.deepest(path), len(path) - 1
        if node.end < last:
            branch = node.children.get(path[node.end + 1])
            if branch is not None:
                # Digests cover all turns so far, so equal ones come first.
                reach = min(last, branch.end)
                parted = bisect_left(range(node.end + 1, reach + 1), True, key=lambda at: branch.path[at] != path[at])
                split = Node(branch.path, branch.words, node.end, node.end + parted)
                del self.handles[branch.path[two_fattest(branch.start, branch.end)]]
                branch.start = split.end
                split.children[branch.path[split.end + 1]] = branch
                node.children[path[node.end + 1]] = split
                self._enter(split)
                self._enter(branch)
                node = split
            if node.end < last:
                leaf = Node(path, words, node.end, last)
                node.children[path[node.end + 1]] = leaf
                self._enter(leaf)
                node = leaf
        node.count += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)

    def expanded(self) -> Iterator[tuple[bytes, bytes | None, int, int, int, int]]:
        """(digest, parent's digest, depth, smallest conversation, conversations, words) for each depth."""
        order, waiting = [], [self.root]
        while waiting:
            node = waiting.pop()
            order.append(node)
            waiting += node.children.values()
        totals: dict[int, tuple[int, int]] = {}
        for node in reversed(order):
            below = [totals.pop(id(child)) for child in node.children.values()]
            firsts = [first for first, _ in below] + ([] if node.first is None else [node.first])
            if not firsts:
                return  # an empty trie
            total = min(firsts), node.count + sum(count for _, count in below)
            totals[id(node)] = total
            for depth in range(node.start + 1, node.end + 1):
                yield node.path[depth], node.path[depth - 1] if depth else None, depth, *total, node.words[depth]


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, words): digests of the first 0, 1, 2... turns, and the words of each turn.

    Texts are reduced to digests before turns are gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws("\n", F.length(role).cast("string"), role, text).cast("binary")))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    turn = F.struct("turn", digest.alias("digest"), words.alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        gathered = known.join(gathered, "conv_id", "full")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column(1).to_pylist():
                path = [ROOT]
                for digest in digests or []:
                    path.append(md5(path[-1] + digest).digest())
                paths.append(path)
            words = [[0, *(counts or [])] for counts in batch.column(2).to_pylist()]
            columns = [batch.column(0), pa.array(paths, pa.list_(pa.binary())), pa.array(words, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "path", "words"])

    columns = gathered.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.words").alias("words"))
    return columns.mapInArrow(chain, "conv_id long, path array<binary>, words array<long>")


def _nodes(paths: DataFrame) -> DataFrame:
    """One row per node: digest, parent's digest, depth, smallest member, members and words of the last turn."""
    names = ["node", "parent", "depth", "conv_id", "n_convs", "words"]
    types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def emptied(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
        columns = list(zip(*trie.expanded(), strict=True))
        if columns:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = ZFastTrie(), 0
        for batch in batches:
            for conversation in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                trie.insert(*conversation)
                held += len(conversation[1])
                if held > TURNS_IN_TRIE:
                    yield from emptied(trie)
                    trie, held = ZFastTrie(), 0
        yield from emptied(trie)

    schema = "node binary, parent binary, depth long, conv_id long, n_convs long, words long"
    near = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return near.mapInArrow(grow, schema).groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.first("words").alias("words"),
    )


def _subtree_sums(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """(node, n_leaves, saved_tokens), added up over each node's subtree.

    The nodes whose smallest member is one conversation are the lower end of
    its path.  They are added up from below, and their total is passed on once
    to each node above them.  So the work grows with the number of turns.
    """
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    own = nodes.select(
        "node",
        "conv_id",
        "depth",
        F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).over(upward).alias("n_leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("words")).over(upward).alias("saved_tokens"),
    )
    totals = own.groupBy("conv_id").agg(
        F.min("depth").cast("int").alias("top"), F.max("n_leaves").alias("n_leaves"), F.max("saved_tokens").alias("saved_tokens")
    )
    above = totals.where("top > 0").join(paths, "conv_id")
    above = above.select(F.explode(F.slice("path", F.lit(1), F.col("top"))).alias("node"), "n_leaves", "saved_tokens")
    sums = own.select("node", "n_leaves", "saved_tokens").unionByName(above).groupBy("node")
    return sums.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def id_list_digests(members: DataFrame) -> DataFrame:
    """(node, ends_sha256): lower-case SHA-256 of each node's conv_ids, ascending and joined by commas.

    The ids are read in order and never gathered, as one node may end very many conversations.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, sha256()
        for batch in batches:
            done = []
            for node, conv_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if node == current:
                    digest.update(b",%d" % conv_id)
                    continue
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, sha256(b"%d" % conv_id)
            yield _digest_rows(done)
        if current is not None:
            yield _digest_rows([(current, digest.hexdigest())])

    ordered = members.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    return ordered.mapInArrow(read, "node binary, ends_sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    columns = [pa.array([node for node, _ in rows], pa.binary()), pa.array([digest for _, digest in rows], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["node", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are equal
    if role and text are; a null role or text counts as empty.  A
    conversation's turns are ordered by ``turn``, null first, and equal ones by
    content.  ``conversations`` may name conversations (``conv_id``) that count
    even without turns.  Rows without a conv_id belong to no conversation and
    are left out.  Without any conversation there is no node.

    Returns ``node`` (a digest of the turns), ``parent`` (that of all but the
    last turn, null at the root), ``depth``, ``conv_id`` (the smallest member),
    ``parent_conv_id``, ``n_convs`` (conversations that start with these turns),
    ``n_children``, ``n_leaves`` (nodes of the subtree without children),
    ``saved_tokens`` (words of the subtree that need not be repeated if each
    node is kept once) and ``ends_sha256`` (a digest of the conversations that
    have exactly these turns, see :func:`id_list_digests`).
    """
    paths = staged(_paths(turns, conversations), "conversation-paths")
    nodes = staged(_nodes(paths), "prefix-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "prefix-children")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = id_list_digests(paths.select(F.element_at("path", -1).alias("node"), "conv_id"))
    found = nodes.join(_subtree_sums(nodes, paths), "node").join(parents, "parent", "left").join(ends, "node", "left")
    return found.select(
        "node",
        "parent",
        "depth",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )
