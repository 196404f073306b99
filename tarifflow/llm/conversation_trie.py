"""The prefix tree of conversations, built from whole sequences.

Identical conversations collapse into one sequence with a weight and a list of
the conversations that end there, so however often one is repeated, its turns
are looked at once. Sequences that begin another one drop out by an anti-join;
what is left are the leaves. Every node's figures then come from aggregating
the weighted prefixes. A prefix is known by 128 bits of hashes of its turns
and their places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarifflow.operators.ordering import renumber
from tarifflow.sources.snapshot import stage

NODE = ["depth", "a", "b"]
#: Rows of a sequence that one task runs through in order; longer ones are split.
BLOCK = 4096


class Trie(NamedTuple):
    """``nodes``, one row each, and ``ends``: the conversation ``member`` ends at
    the node of ``conv_id`` and ``depth``."""

    nodes: DataFrame
    ends: DataFrame


def _running(rows: DataFrame, group: str, values: list[str], gather: Callable, add: Callable) -> DataFrame:
    """``values`` gathered over the rows of their ``group`` up to each ``depth``."""
    blocks = rows.withColumn("block", F.floor(F.col("depth") / BLOCK))
    inside = Window.partitionBy(group, "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.groupBy(group, "block").agg(*[gather(v).alias(v) for v in values]).select(
        group, "block", *[F.coalesce(gather(v).over(before), F.lit(0)).alias(f"earlier_{v}") for v in values])
    within = blocks.withColumns({v: gather(v).over(inside) for v in values})
    return within.join(earlier, [group, "block"]).select(
        *[add(F.col(v), F.col(f"earlier_{v}")).alias(v) if v in values else v for v in rows.columns])


def _digests(lists: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and joined by commas.

    Ids are joined in spans of 65,536 first. A task then hashes a node's spans
    one after the other and never holds the whole list.
    """
    spans = (lists.groupBy(*NODE, F.shiftright("conv_id", 16).alias("span"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if key != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield as_batch(done)
        yield as_batch([(*node, state.hexdigest())] if node else [])

    def as_batch(rows):
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())], [*NODE, "ends_sha256"])

    return (spans.repartition(*NODE).sortWithinPartitions(*NODE, "span").select(*NODE, "ids")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string"))


def _xor(one: Column, other: Column) -> Column:
    return one.bitwiseXOR(other)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The tree of all conversations' prefixes.

    ``turns`` has ``conv_id``, ``turn`` (the order, null first), ``role`` and
    ``text``; null roles and texts are empty, rows without a ``conv_id`` are left
    out, and turns with the same number stand in a fixed order of their own.
    ``conversations`` (``conv_id``) adds those that have no turns; they end at
    the root. Without any conversation there are no nodes.

    Each node has ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (the words that its subtree needn't hold more
    than once) and ``ends_sha256`` (see :func:`_digests`).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    placed = renumber(stage(narrow, "turns"), ["turn", "a", "b"], "place", partition_by=["conv_id"]).select(
        "conv_id", (F.col("place") + 1).alias("depth"), "words", F.xxhash64("place", "a", "b").alias("a"), F.xxhash64("b", "place", "a").alias("b"))
    whole = placed.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        whole = whole.join(known, "conv_id", "full").select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in NODE])
    whole = stage(whole, "conversation_ends")

    sequences = stage(whole.groupBy(*NODE).agg(F.min("conv_id").alias("sequence"), F.count("*").alias("weight")), "sequences")
    held = sequences.select("sequence", "weight", F.col("depth").alias("length"))
    prefixes = _running(placed.withColumnRenamed("conv_id", "sequence").join(held.select("sequence"), "sequence", "left_semi")
                        .select("*", F.col("a").alias("own_a"), F.col("b").alias("own_b")), "sequence", ["a", "b"], F.bit_xor, _xor)
    root = held.select("sequence", F.lit(0).cast("long").alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("words", "a", "b", "own_a", "own_b")])
    prefixes = stage(prefixes.unionByName(root).join(held, "sequence"), "prefixes")

    above = [F.col("depth") - 1, _xor(F.col("a"), F.col("own_a")), _xor(F.col("b"), F.col("own_b"))]
    nodes = stage(prefixes.groupBy(*NODE).agg(
        F.min("sequence").alias("conv_id"), F.sum("weight").alias("n_convs"), F.bool_or(F.col("length") > F.col("depth")).alias("inner"),
        F.any_value(F.struct(*[c.alias(name) for c, name in zip(above, NODE)])).alias("parent"), F.any_value("words").alias("words")), "nodes")
    leaves = stage(sequences.join(nodes.where("inner"), NODE, "left_anti").select("sequence"), "leaves")

    # Each node belongs to the smallest leaf below it, so a leaf owns the lower
    # part of its path. A subtree holds all that its leaves own, but for what
    # the node's own leaf owns above it.
    paths = prefixes.select(*NODE, "sequence").join(leaves, "sequence")
    owned = stage(nodes.join(paths.groupBy(*NODE).agg(F.min("sequence").alias("leaf"), F.count("*").alias("n_leaves")), NODE)
                  .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "owned_nodes")
    totals = owned.groupBy(F.col("leaf").alias("sequence")).agg(F.sum("saved").alias("total"))
    below = paths.join(totals, "sequence").groupBy(*NODE).agg(F.sum("total").alias("total"))
    upto = _running(owned.select(*NODE, "leaf", "saved", F.col("saved").alias("own")), "leaf", ["saved"], F.sum, lambda one, other: one + other)
    saved = below.join(upto, NODE).select(*NODE, (F.col("total") - F.col("saved") + F.col("own")).alias("saved_tokens"))

    children = nodes.groupBy(*[F.col(f"parent.{c}").alias(c) for c in NODE]).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.struct(*NODE).alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (owned.drop("saved").join(saved, NODE).join(children, NODE, "left").join(_digests(whole), NODE, "left").join(parents, "parent", "left")
             .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                     F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
    return Trie(found, whole.withColumnRenamed("conv_id", "member").join(nodes.select(*NODE, "conv_id"), NODE).select("conv_id", "depth", "member"))
