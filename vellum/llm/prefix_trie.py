"""The trie of conversation prefixes, with totals of every subtree.

A node stands for all conversations that begin with the same turns. Its key is made of hashes of
those turns and their places, so a conversation's nodes come from one pass over its turns and texts
are never shuffled. Totals go up in bands of :data:`HEIGHT` levels: every node adds its values to its
ancestors within its own band, at most ``HEIGHT`` of them. The tops of the bands form a tree of their
own, ``HEIGHT`` times lower, whose totals are found in the same way; each then goes to the ancestors
in the band above. So a node has at most ``2 * HEIGHT`` copies and the number of rounds grows with the
logarithm of the longest conversation.

Turns are in the order of ``turn``, null first; turns that share one follow by the hash of what was
said. Null roles and texts are empty. Rows that repeat are turns of their own. A conversation without
turns ends at the root. An empty table gives no nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.runs import digest_runs
from vellum.llm.tables import stored

#: Levels in a band.
HEIGHT = 16
#: Ids that are joined before they are shuffled; a block has ids between two multiples of this number.
ID_BLOCK = 4096
WORD = r"[^\x20\x09-\x0D]+"


def conversation_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, words, ends`` of every conversation after each of its turns.

    ``turns`` has ``conv_id, turn, role, text`` and ``conversations`` has every ``conv_id`` once. Depth 0
    is the root, ``words`` counts the last text, and ``ends`` is true after the last turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", F.lit(True).alias("said"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                        F.regexp_count(text, F.lit(WORD)).alias("words"))
    starts = conversations.select("conv_id", F.lit(False).alias("said"), *(F.lit(None).alias(c) for c in ("turn", "a", "b")), F.lit(0).alias("words"))
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "a", "b")
    placed = said.unionByName(starts).withColumn("depth", F.row_number().over(order) - 1)
    # A key is the exclusive or of hashes that depend on the place, so that order counts.
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    half = lambda seed: F.bit_xor(F.when(F.col("said"), F.xxhash64(F.lit(seed), "depth", "a", "b")).otherwise(F.lit(0).cast("long"))).over(so_far)
    return (placed.withColumn("node", F.struct(half(2).alias("x"), half(3).alias("y")))
            .select("conv_id", "depth", "node", F.lag("node").over(order).alias("parent"), "words", F.lead("depth").over(order).isNull().alias("ends")))


def _added_up(tree: DataFrame, receivers: Column, values: list[str]) -> DataFrame:
    """``node`` and its sums of ``values`` over all rows of ``tree`` that have it among their ``receivers``."""
    return tree.select(F.explode(receivers).alias("node"), *values).groupBy("node").agg(*(F.sum(v).alias(v) for v in values))


def subtree_totals(steps: DataFrame, own: DataFrame, height: int = HEIGHT) -> DataFrame:
    """``own`` values of every node summed over its subtree.

    ``steps(conv_id, depth, node)`` has the nodes along every conversation and ``own`` has ``node`` and
    its values.
    """
    values = [c for c in own.columns if c != "node"]
    # All members of a node have the same nodes before it.
    path = F.collect_list("node").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-height, 0))
    lines = steps.select("node", "depth", path.alias("path")).groupBy("node").agg(F.first("depth").alias("depth"), F.first("path").alias("path"))
    tree = stored(lines.join(own, "node"), "trie-lines")
    level = F.col("depth") % height + 1
    inside = _added_up(tree, F.slice("path", -level, level), values)
    if (tree.agg(F.max("depth")).first()[0] or 0) < height:
        return inside
    inside = stored(inside, "trie-bands")
    tops = steps.where(F.col("depth") % height == 0).select("conv_id", (F.col("depth") / height).cast("int").alias("depth"), "node")
    completed = subtree_totals(tops, inside.join(tops, "node", "left_semi"), height)
    below = tree.where((F.col("depth") > 0) & (F.col("depth") % height == 0)).select("node", "path").join(completed, "node")
    across = _added_up(below, F.slice("path", 1, F.size("path") - 1), values)
    return inside.unionByName(across).groupBy("node").agg(*(F.sum(v).alias(v) for v in values))


def end_digests(steps: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the ids, ascending and joined by commas, of the conversations that end there."""
    block = F.expr(f"conv_id div {ID_BLOCK}")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = steps.where("ends").groupBy("node.x", "node.y", block.alias("block")).agg(ids.alias("ids"))
    ordered = blocks.repartition("x", "y").sortWithinPartitions("x", "y", "block").select("x", "y", "ids")
    return digest_runs(ordered, ",").select(F.struct("x", "y").alias("node"), F.col("sha256").alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame, height: int = HEIGHT) -> DataFrame:
    """One row per node of the trie; ``turns`` and ``conversations`` are those of :func:`conversation_steps`.

    ``conv_id`` is its smallest member and ``parent_conv_id`` its parent's, ``n_convs`` counts its members,
    ``n_children`` its children and ``n_leaves`` the childless nodes of its subtree. ``saved_tokens`` is what
    storing the subtree's shared turns once saves, in words. ``ends_sha256`` digests the members that end there.
    """
    steps = stored(conversation_steps(turns, conversations), "trie-steps")
    nodes = stored(steps.groupBy("depth", "node", "parent").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words")), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "trie-children")
    own = counted.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    parents = counted.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (counted.join(parents, "parent", "left").join(subtree_totals(steps.select("conv_id", "depth", "node"), own, height), "node")
            .join(end_digests(steps), "node", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
