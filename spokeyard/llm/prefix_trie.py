"""Merge conversations that begin alike into a trie, and total every subtree of it.

A node stands for a distinct sequence of first turns.  Its key combines one
hash per turn and place, so it comes from running sums (exclusive or) over
blocks of turns, however long a conversation is.

Subtrees are totalled by centroid decomposition.  A part of the trie with more
nodes than a task should hold is cut at its centroid: the deepest node that
still has over half of the part's weight below it.  A node's weight, the turns
of all conversations from there on, is known from grouping alone.  The total
below the centroid goes to every node on the path from it to the top of its
part; the subtrees under it and what is left above become parts of their own,
with half the weight at most.  After a few rounds every part fits a task,
which totals it from its deepest nodes up.

Null roles and texts count as empty.  Repeated rows are turns of their own.
Rows without a ``conv_id`` are left out, and an empty table gives an empty
trie.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeyard.llm.texts import store
from spokeyard.llm.turn_order import number_turns

PART_NODES = 20_000
BLOCK_TURNS = 1_000
ROOT = "0" * 32


def _key(a, b) -> Column:
    """32 hexadecimal digits of two numbers of 64 bits."""
    return F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes each conversation passes: conv_id, depth, node, parent, size (characters of the last text) and n_turns.

    Every path starts at the root, also those of ``conversations`` (conv_id) that have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    numbered = number_turns(turns, F.xxhash64(role, text).alias("p"), F.xxhash64(F.lit("second"), text, role).alias("q"), F.length(text).alias("size"))
    marked = numbered.select(
        "conv_id", "place", "n_turns", "size", F.floor((F.col("place") - 1) / BLOCK_TURNS).alias("block"),
        F.xxhash64("place", "p", "q").alias("a"), F.xxhash64("q", "p", "place").alias("b"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = marked.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).select(
        "conv_id", "block", *(F.coalesce(F.bit_xor(x).over(earlier), F.lit(0)).alias(f"{x}_before") for x in "ab")
    )
    running = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = marked.withColumn("x", F.bit_xor("a").over(running)).withColumn("y", F.bit_xor("b").over(running)).join(blocks, ["conv_id", "block"])
    x, y = (F.col(c).bitwiseXOR(F.col(before)) for c, before in (("x", "a_before"), ("y", "b_before")))
    steps = placed.select(
        "conv_id", F.col("place").alias("depth"), _key(x, y).alias("node"),
        _key(x.bitwiseXOR(F.col("a")), y.bitwiseXOR(F.col("b"))).alias("parent"), F.col("size").cast("long").alias("size"), "n_turns",
    )
    lengths = numbered.where("place = 1").select("conv_id", "n_turns")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n_turns"))
        lengths = lengths.unionByName(named).groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    nothing = F.lit(0).cast("long")
    starts = lengths.select("conv_id", nothing.alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), nothing.alias("size"), "n_turns")
    return store(steps.unionByName(starts), "paths")


def _cut(parts: DataFrame, large: DataFrame, paths: DataFrame) -> DataFrame:
    """Cut each large part at its centroid and add the total below it to the path above it."""
    nodes = parts.join(large, "part")
    heavy = nodes.where(2 * F.col("weight") > F.col("total"))
    centres = heavy.groupBy("part").agg(F.max_by(F.struct("node", "conv_id", "depth", "weight"), "depth").alias("centre"))
    centres = store(centres, "centres")
    below = paths.join(centres, F.col("parent") == F.col("centre.node")).select("part", "conv_id", F.col("node").alias("branch"))
    above = paths.join(centres.withColumnRenamed("part", "at"), (F.col("conv_id") == F.col("centre.conv_id")) & (F.col("depth") < F.col("centre.depth"))).select(
        F.col("at").alias("part"), "node", F.lit(True).alias("above")
    )
    placed = nodes.join(centres, "part").join(below, ["part", "conv_id"], "left").join(above, ["part", "node"], "left")
    is_centre = F.col("node") == F.col("centre.node")
    placed = placed.withColumn("branch", F.when(is_centre, F.col("node")).when(F.col("depth") > F.col("centre.depth"), F.col("branch")))
    placed = store(placed, "cut")
    sums = placed.where("branch is not null").groupBy("part").agg(F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"))
    placed = placed.join(sums, "part")
    is_centre, above = F.col("node") == F.col("centre.node"), F.coalesce("above", F.lit(False))

    def own(name: str) -> Column:
        return F.when(is_centre, F.col(f"{name}_below")).otherwise(F.col(name)).alias(name)

    def added(name: str) -> Column:
        return (F.col(f"{name}_added") + F.when(above, F.col(f"{name}_below")).otherwise(0)).alias(f"{name}_added")

    return placed.select(
        "node", "parent", "conv_id", "depth", F.coalesce("branch", "part").alias("part"),
        (F.col("weight") - F.when(above, F.col("centre.weight")).otherwise(0)).alias("weight"),
        own("leaves"), own("saved"), added("leaves"), added("saved"),
    )


def _total_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes come part by part, deepest first, so a node's children have all been added when it comes."""
    part, waiting = None, {}
    for batch in batches:
        leaves, saved = [], []
        for at, node, parent, *values in zip(*(column.to_pylist() for column in batch.columns)):
            if at != part:
                part, waiting = at, {}
            below = waiting.pop(node, (0, 0))
            total = below[0] + values[0], below[1] + values[1]
            above = waiting.get(parent, (0, 0))
            waiting[parent] = above[0] + total[0], above[1] + total[1]
            leaves.append(total[0] + values[2])
            saved.append(total[1] + values[3])
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())], ["node", "n_leaves", "saved_tokens"])


def subtree_totals(nodes: DataFrame, paths: DataFrame, part_nodes: int = PART_NODES) -> DataFrame:
    """node, n_leaves and saved_tokens, summed over the subtree of every node.

    ``nodes`` has node, parent, conv_id (a conversation through the node), depth, weight, leaves and saved.
    """
    nothing = F.lit(0).cast("long")
    parts = nodes.select("node", "parent", "conv_id", "depth", F.lit(ROOT).alias("part"), "weight", "leaves", "saved", nothing.alias("leaves_added"), nothing.alias("saved_added"))
    settled = []
    while True:
        parts = store(parts, "parts")
        large = parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("total")).where(F.col("n") > part_nodes).drop("n")
        large = store(large, "large")
        if large.isEmpty():
            break
        settled.append(parts.join(large, "part", "left_anti"))
        parts = _cut(parts, large, paths)
    for done in settled:
        parts = parts.unionByName(done)
    ordered = parts.repartition("part").sortWithinPartitions("part", F.col("depth").desc())
    return ordered.select("part", "node", "parent", "leaves", "saved", "leaves_added", "saved_added").mapInArrow(_total_parts, "node string, n_leaves long, saved_tokens long")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part_nodes: int = PART_NODES) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    Nodes: node, conv_id (the smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (childless nodes of the subtree) and
    saved_tokens (characters that storing shared turns once saves in the
    subtree).  Ends: node and conv_id.
    """
    paths = conversation_paths(turns, conversations)
    nodes = paths.groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight")
    )
    nodes = store(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    own = nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("size"))
    totals = subtree_totals(own, paths, part_nodes)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(totals, "node").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    return trie, paths.where("depth = n_turns").select("node", "conv_id")
