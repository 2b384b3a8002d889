"""Conversations from reply trees, written with a turn template and a loss mask.

Messages reply to one another, so each tree holds as many conversations as it has
leaves.  Self-joins that double their reach each round list the messages on every
path from the root to a leaf.  The paths of a tree are ranked by their summed
score, and each chosen path is written as one text:

    ### <role>: <text></turn>

with a line feed after each turn.  The loss mask covers the texts of the
assistant.  Control strings inside texts are broken up with a backslash, and
backslashes are doubled, so every text can be read back exactly.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookingscope.llm.staging import staged

TURN_START = "### "
TURN_END = "</turn>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up control strings: no ``###`` or ``</turn>`` is left, and :func:`unescape` restores the text."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    text = F.regexp_replace(text, "</turn>", r"<\\/turn>")
    return F.regexp_replace(text, "#(?=##)", r"#\\")


def unescape(text: Column) -> Column:
    """Drop each escaping backslash."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chains(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``), each replying to the one before.

    Rows with equal ``turn`` follow one another by role and text; nulls come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("node_id"))
    return numbered.select(
        F.col("conv_id").alias("tree_id"),
        "node_id",
        F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, node_id, height): every message on the way from each leaf to its root.

    ``height`` counts the steps from the leaf.  Round ``k`` joins each path
    with the ancestors ``2**k`` steps up, so long conversations take few
    rounds.  Replies to a missing message start a tree of their own; replies
    in a circle have no root and give no path.  ``tree_id`` must not be null.
    """
    nodes = messages.select("tree_id", "node_id", "parent_id")
    parents = nodes.select("tree_id", F.col("node_id").alias("parent_id"))
    jumps = staged(nodes.join(parents, ["tree_id", "parent_id"]).withColumnRenamed("parent_id", "up"), "reply-jumps")
    replied = jumps.select("tree_id", F.col("up").alias("node_id")).distinct()
    rootless = jumps.select("tree_id", "node_id")
    leaves = nodes.join(replied, ["tree_id", "node_id"], "left_anti")
    paths = leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).cast("long").alias("height"))
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < largest and not jumps.isEmpty():
        above = paths.join(jumps, ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("node_id"), (F.col("height") + reach).alias("height")
        )
        paths = staged(paths.unionByName(above), "reply-paths")
        further = jumps.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("top"))
        jumps = staged(jumps.join(further, ["tree_id", "up"]).select("tree_id", "node_id", F.col("top").alias("up")), "reply-jumps")
        reach *= 2
    rooted = paths.join(rootless, ["tree_id", "node_id"], "left_anti").select("tree_id", "leaf_id").distinct()
    return paths.join(rooted, ["tree_id", "leaf_id"], "left_semi")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` highest-scoring paths of each tree; of equal ones the longer, then the smaller leaf_id."""
    scored = root_to_leaf_paths(messages).join(messages.select("tree_id", "node_id", "score"), ["tree_id", "node_id"])
    ranked = scored.groupBy("tree_id", "leaf_id").agg(
        F.sum(F.coalesce("score", F.lit(0.0))).alias("total"), F.max("height").alias("steps")
    )
    order = Window.partitionBy("tree_id").orderBy(F.desc("total"), F.desc("steps"), "leaf_id")
    ranked = ranked.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
    return scored.join(ranked.select("tree_id", "leaf_id", "branch"), ["tree_id", "leaf_id"]).select(
        "tree_id", "branch", "node_id", "height"
    )


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: ``tree_id``, ``branch``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``tree_id``, ``node_id``, ``parent_id``, ``role``,
    ``text`` and ``score``; other columns are left out.  ``loss_spans`` lists
    (start, length) in characters of ``formatted``, in order.  Null roles and
    texts are empty, and a null score counts as 0.  Of repeated node ids in a
    tree, one row counts.  Messages without a tree_id form one tree.
    """
    fields = F.struct("parent_id", "role", "text", "score")
    messages = messages.groupBy("tree_id", "node_id").agg(F.min(fields).alias("m"))
    # Joins never match a null, but they do match structs that hold one.
    messages = messages.select(F.struct("tree_id").alias("tree_id"), "node_id", "m.*")
    messages = staged(messages, "messages")
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    start = F.concat(F.lit(TURN_START), F.regexp_replace(escape(role), ":", r"\\:"), F.lit(": "))
    turns = best_paths(messages, branches).join(messages, ["tree_id", "node_id"])
    turns = turns.select("tree_id", "branch", "height", role.alias("role"), start.alias("start"), text.alias("escaped"))
    turns = turns.withColumn("written", F.concat("start", "escaped", F.lit(TURN_END)))
    before = Window.partitionBy("tree_id", "branch").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("written")).over(before), F.lit(0)) + F.length("start")
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct(at.alias("start"), F.length("escaped").cast("long").alias("length")))
    turns = turns.select("tree_id", "branch", F.struct((-F.col("height")).alias("n"), "written", span.alias("span")).alias("turn"))
    parts = turns.groupBy("tree_id", "branch").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return parts.select(
        "tree_id.tree_id",
        "branch",
        F.array_join("turns.written", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a written conversation as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, TURN_END), lambda piece: piece != "")
    head = r"(?s)^### ((?:[^:\\]|\\.)*): "

    def read(piece: Column) -> Column:
        role = F.regexp_extract(piece, head, 1)
        text = F.substring(piece, F.length(role) + len(TURN_START) + 3, F.length(piece))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(pieces, read)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations, read them back and digest what was read.

    One row per ``conv_id``: ``n_turns``, ``turns_sha256`` (role, line feed,
    text, line feed per turn), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.
    """
    written = staged(format_conversations(chains(turns)), "formatted")
    read = written.select(
        F.col("tree_id").alias("conv_id"),
        read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
