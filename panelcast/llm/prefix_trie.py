"""The prefix trie of conversations: which openings they share, and how much text that saves.

Every node stands for a distinct sequence of first turns. The trie is built by van
Emde Boas recursion. Sequences are cut at half their depth: the upper halves form
one trie, the lower halves a forest below each distinct upper half. Both are cut
again in the same way, all of one height at the same time, so the number of steps
grows with the logarithm of the longest conversation.

* Going down, every cut prefix gets a name, and what lies below the cut is named
  after it, so that equal names mean equal sequences from the first turn on.
* Going up, the totals of each lower forest are grafted on the node that it hangs
  from and on that node's ancestors in the upper trie.

A conversation passes through one node at every depth, so a node is identified by
its depth and its smallest conversation. No step gathers a conversation, the
children of a node or its members in one task.

Turns are ordered by number, null first, and turns that share a number by their
content. A null role or text is empty. Turns without a conversation are left out.
Rows that repeat a turn are turns of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ids of conversations that end at a node are joined in runs of this many numbers.
RUN_IDS = 1024


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def turn_items(turns: DataFrame) -> DataFrame:
    """Per turn (conv_id, turn, role, text): conv_id, turn, a digest of role and text, and the text's length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # The role's length keeps ("a", "bc") apart from ("ab", "c").
    item = _digest(F.encode(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), "UTF-8"))
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        item.alias("item"), F.length(text).cast("long").alias("length"),
    )


def number_turns(items: DataFrame) -> DataFrame:
    """The items with their place in the conversation from 1, by a distributed sort: a long conversation spreads over tasks."""
    order = ["conv_id", "turn", "item"]
    placed = (
        items.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
        .checkpoint()
    )
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    return placed.join(shifts, ["conv_id", "part"]).select(*items.columns, (F.col("place") + F.col("shift")).alias("number"))


def _below_cut(half: int) -> Column:
    """Whether a depth lies in the lower half of its piece of height 2 * half."""
    return F.col("depth").bitwiseAND(F.lit(half)) != 0


def _piece(half: int) -> Column:
    return F.shiftright("depth", (2 * half).bit_length() - 1)


def _name_prefixes(paths: DataFrame, halves: list[int]) -> DataFrame:
    """Rows (conv_id, depth, name, length) whose name stands for the whole sequence down to that depth."""
    for half in halves:
        paths = paths.withColumn("piece", _piece(half))
        cuts = paths.where(F.col("depth") % (2 * half) == half - 1).select("conv_id", "piece", F.col("name").alias("cut"))
        lower = paths.where(_below_cut(half)).join(cuts, ["conv_id", "piece"]).withColumn("name", _digest("cut", "name"))
        paths = paths.where(~_below_cut(half)).unionByName(lower.drop("cut")).drop("piece").checkpoint()
    return paths


def _graft_totals(nodes: DataFrame, paths: DataFrame, halves: list[int]) -> DataFrame:
    """The nodes with leaves and saved summed over their subtrees; paths: the node of every conversation at every depth."""
    kept = ["parent", "n_convs", "n_children"]
    for half in halves:
        forests = (
            nodes.where(F.col("depth") % (2 * half) == half).groupBy(F.col("parent").alias("conv_id"), _piece(half).alias("piece"))
            .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        )
        grafts = paths.where(~_below_cut(half)).withColumn("piece", _piece(half)).join(forests, ["conv_id", "piece"]).select(
            "node", "depth", *[F.lit(None).cast("long").alias(c) for c in kept], "leaves", "saved"
        )
        nodes = (
            nodes.union(grafts).groupBy("node", "depth")
            .agg(*[F.max(c).alias(c) for c in kept], F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
            .checkpoint()
        )
    return nodes


def _hash_ends(ends: DataFrame) -> DataFrame:
    """Per node (node, depth) the SHA-256 of its conv_ids, ascending and joined by commas.

    The ids are joined to runs first. A hash has to read its runs one after the
    other; the task that does so holds one batch of them at a time.
    """
    runs = (
        ends.groupBy("node", "depth", F.floor(F.col("conv_id") / F.lit(RUN_IDS)).alias("run"))
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))
        .repartition("node", "depth").sortWithinPartitions("node", "depth", "run")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (node, depth) == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (node, depth), hashlib.sha256(ids.encode())
            yield _digests(done)
        if key:
            yield _digests([(*key, digest.hexdigest())])

    return runs.mapInArrow(hashed, "node long, depth long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["node", "depth", "ends_sha256"])


def build_trie(items: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie over items (conv_id, turn, item, length), see turn_items.

    conversations names every conv_id, also those without items; they end at the
    root, which has depth 0 and no text. No conversations give no rows.

    Columns: conv_id (the node's smallest conversation), depth, parent_conv_id (null
    at the root), n_convs, n_children, n_leaves (childless nodes in the subtree),
    saved_chars (text that the subtree's conversations share with an earlier one),
    ends_sha256 (of the comma-joined ids of conversations that end here).
    """
    roots = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    paths = number_turns(items).select("conv_id", F.col("number").alias("depth"), F.col("item").alias("name"), "length")
    paths = paths.union(roots.select("conv_id", F.lit(0).cast("long"), F.lit(b""), F.lit(0).cast("long"))).checkpoint()
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    halves = [1 << level for level in range(deepest.bit_length())]

    paths = _name_prefixes(paths, halves)
    named = paths.groupBy("depth", "name").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"), F.first("length").alias("length")).checkpoint()
    paths = paths.select("conv_id", "depth", "name").join(named.select("depth", "name", "node"), ["depth", "name"]).drop("name").checkpoint()

    above = paths.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = named.join(above, ["node", "depth"], "left").select("node", "depth", "parent", "n_convs", "length")
    none = F.lit(None).cast("long")
    children = nodes.where("depth > 0").select(F.col("parent").alias("node"), F.col("depth") - 1, none, none, none, F.lit(1))
    nodes = (
        nodes.withColumn("child", F.lit(0)).union(children).groupBy("node", "depth")
        .agg(F.max("parent").alias("parent"), F.max("n_convs").alias("n_convs"), F.sum("child").alias("n_children"), F.max("length").alias("length"))
        .select(
            "node", "depth", "parent", "n_convs", "n_children",
            (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("length")).alias("saved"),
        )
        .checkpoint()
    )
    totals = _graft_totals(nodes, paths, halves)

    last = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = _hash_ends(paths.join(last, ["conv_id", "depth"]))
    return totals.join(ends, ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
