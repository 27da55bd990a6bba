"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns; its members are the conversations that
start with it.  Totals over subtrees come from parallel tree contraction: rounds of joins
rake the leaves into their parents and compress chains of nodes with one child, so
the number of rounds grows with the logarithm of the trie's size and depth, not
with the longest conversation.  Contracted nodes are then expanded again, last round first,
which gives every node its total.

Only hashes and lengths of texts are shuffled.  Every join has a side with unique keys, so
Spark can split an opening that a third of all conversations share.  Each round is
written to the shared checkpoint folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.session import materialize

#: Keys in one piece of a node's list of conversations: those that agree in all but so many bits.
PIECE_BITS = 14
DIGEST = pa.schema([("depth", pa.int64()), ("conv_id", pa.int64()), ("ends_sha256", pa.string())])


def prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, chars, ends) for each conversation and each number of first turns.

    `node` stands for the turns so far, by two hashes of 64 bits; `chars` is the length of
    the last of them, and `ends` tells whether the conversation has no more.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.length(text).cast("bigint").alias("chars"),
        *[F.xxhash64(F.lit(i), role, text).alias(f"hash_{i}") for i in range(2)])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "hash_0", "hash_1")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = hashed.withColumn("depth", F.row_number().over(order).cast("bigint"))
    node = F.struct(*[F.bit_xor(F.xxhash64("depth", f"hash_{i}")).over(upto).alias(f"hash_{i}") for i in range(2)])
    root = F.struct(*[F.lit(0).cast("bigint").alias(f"hash_{i}") for i in range(2)])
    deeper = numbered.select("*", node.alias("node"), F.lead("depth").over(order).isNull().alias("ends")).select(
        "conv_id", "depth", "node", F.coalesce(F.lag("node").over(order), root).alias("parent"), "chars", "ends")
    talking = hashed.select("conv_id").distinct()
    every = ids.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter("conv_id is not null").distinct().join(
        talking.withColumn("ends", F.lit(False)), "conv_id", "full")
    top = every.select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), root.alias("node"), F.lit(None).cast(deeper.schema["node"].dataType).alias("parent"),
        F.lit(0).cast("bigint").alias("chars"), F.coalesce("ends", F.lit(True)).alias("ends"))
    return top.union(deeper)


def end_digests(members: DataFrame) -> DataFrame:
    """(depth, conv_id, ends_sha256): a digest of the conversations that end at each node, in order.

    `members` has (depth, top, conv_id), top being the node's name.  Keys are packed in pieces of
    neighbouring ones and hashed piece after piece, so a node of any size needs little memory.
    """
    piece = F.shiftright("conv_id", PIECE_BITS)
    pieces = members.groupBy("depth", "top", piece.alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    placed = pieces.repartition("depth", "top").sortWithinPartitions("depth", "top", "piece")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for depth, top, ids in zip(*(batch[c].to_pylist() for c in ("depth", "top", "ids")), strict=True):
                if node == (depth, top):
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (depth, top), hashlib.sha256()
                digest.update(ids.encode())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True) if done else ((), (), ()), DIGEST.types, strict=True)], schema=DIGEST)
        if node:
            yield pa.record_batch([pa.array([c], t) for c, t in zip((*node, digest.hexdigest()), DIGEST.types, strict=True)], schema=DIGEST)

    return placed.mapInArrow(digests, "depth bigint, conv_id bigint, ends_sha256 string")


def bit(number: Column, place: int) -> Column:
    return F.shiftright(number, place).bitwiseAND(F.lit(1).cast("bigint"))


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(id, *values): each of `values` summed over the subtree of every node of a tree.

    `nodes` has id, parent (null for the root), depth (the distance from the root) and `values`.
    Each round takes away all leaves, then from each chain the nodes whose depth has a certain
    bit that the depth of the node above lacks: every second node of an untouched chain, and
    never two neighbours.
    """
    live = nodes.select("id", "parent", "depth", (F.col("depth") - 1).alias("above"), *values)
    raked, spliced, turn = [], [], 0
    bits = 1 + int(nodes.agg(F.max("depth")).first()[0] or 0).bit_length()
    while True:
        inner = live.filter("parent is not null").select(F.col("parent").alias("id")).distinct().withColumn("inner", F.lit(True))
        marked = materialize(live.join(inner, "id", "left"), "trie-round")
        raked.append(marked.filter("inner is null").select("id", *values))
        gains = marked.filter("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            *[F.sum(F.when(F.col("inner").isNull(), F.col(v)).otherwise(0)).alias(f"{v}_gained") for v in values],
            F.count("inner").alias("children"), F.min(F.when(F.col("inner"), F.col("id"))).alias("child"))
        grown = marked.filter("inner").select("id", "parent", "depth", "above", *values).join(gains, "id")
        goes = (F.col("children") == 1) & (bit(F.col("depth"), turn % bits) == 1) & (bit(F.col("above"), turn % bits) == 0)
        grown = materialize(grown.select(
            "id", "parent", "depth", "above", *[(F.col(v) + F.col(f"{v}_gained")).alias(v) for v in values], "child",
            F.coalesce(goes & F.col("parent").isNotNull(), F.lit(False)).alias("goes")), "trie-round")
        if grown.isEmpty():
            break
        gone = grown.filter("goes")
        spliced.append(gone.select("id", "child", *values))
        passed = gone.groupBy(F.col("parent").alias("id")).agg(*[F.sum(v).alias(f"{v}_gained") for v in values])
        lifted = gone.select(F.col("child").alias("id"), F.struct("parent", "above").alias("lifted"))
        live = grown.filter("not goes").join(passed, "id", "left").join(lifted, "id", "left").select(
            "id", F.coalesce("lifted.parent", "parent").alias("parent"), "depth", F.coalesce("lifted.above", "above").alias("above"),
            *[(F.col(v) + F.coalesce(f"{v}_gained", F.lit(0))).alias(v) for v in values])
        turn += 1

    known = raked.pop()
    for leaves, chain in zip(reversed(raked), reversed(spliced), strict=True):
        below = known.select(F.col("id").alias("child"), *[F.col(v).alias(f"{v}_below") for v in values])
        totals = chain.join(below, "child").select("id", *[(F.col(v) + F.col(f"{v}_below")).alias(v) for v in values])
        known = known.union(leaves).union(materialize(totals, "trie-totals"))
    return known


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of `turns` (conv_id, turn, role, text).

    conv_id: its smallest member; depth; parent_conv_id (null for the root); n_convs: members;
    n_children; n_leaves in its subtree; saved_tokens: characters that its subtree need not
    store or compute again, as members share them; ends_sha256: a digest of the
    members that end there.

    Turns are ordered by `turn`, nulls first; equal ones in an order that depends on their content
    only, and repeated rows count as turns of their own.  Null role and text count as empty.
    Rows without conv_id are left out.  Conversations of `ids` (conv_id) without turns are
    members of the root.  Without any conversation there are no nodes.
    """
    members = materialize(prefixes(turns, turns if ids is None else ids), "trie-members")
    distinct = members.groupBy("depth", "node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("parent").alias("parent"), F.first("chars").alias("chars"))
    distinct = materialize(distinct, "trie-nodes")
    named = distinct.select("node", F.col("depth").alias("of_depth"), F.col("conv_id").alias("of_conv"))
    above = named.select(F.col("node").alias("parent"), (F.col("of_depth") + 1).alias("depth"), F.col("of_conv").alias("parent_conv_id"))
    children = distinct.filter("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = distinct.join(above, ["parent", "depth"], "left").join(children, ["node", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "chars")
    nodes = materialize(nodes, "trie-nodes")

    name = F.struct("depth", "conv_id")
    parent = F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")))
    totals = subtree_totals(nodes.select(
        name.alias("id"), parent.alias("parent"), "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ended = members.filter("ends").join(named, (F.col("depth") == F.col("of_depth")) & (members["node"] == named["node"]))
    ends = end_digests(ended.select("depth", F.col("of_conv").alias("top"), "conv_id"))
    return nodes.join(totals.select("id.depth", "id.conv_id", "n_leaves", "saved_tokens"), ["depth", "conv_id"]).join(
        ends, ["depth", "conv_id"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
