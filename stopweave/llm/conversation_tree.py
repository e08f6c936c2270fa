"""The tree of shared conversation beginnings, by collapsing whole conversations first.

Every conversation is a path from a common root, one node per turn, and
conversations that begin alike share nodes. A node's name is a digest of all turns
up to it, so equal beginnings get equal names without being compared.

Many conversations are copies of each other. These become one sequence with a
weight, and one of the copies stands for all. Sequences whose last node others go
on from are prefixes, and the rest, found by an anti-join, are the leaves. Only then are the nodes
of the remaining paths added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopweave.llm.skew import join_busy
from stopweave.session import checkpoint_root

#: Name of the root.
ROOT = bytes(16)
#: Characters of conversation ids that are hashed at a time.
LIST_CHARS = 1 << 20

PATHS = "conv_id long, depth long, node binary, parent binary, chars long, upto long, last boolean"


def _name(parent: bytes, content: bytes) -> bytes:
    return hashlib.blake2b(parent + content, digest_size=16).digest()


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the nodes along each conversation, from the root. Rows come in order; one without content is no turn."""
    conv, waiting = None, None
    depth, node, upto = 0, ROOT, 0
    for batch in batches:
        rows = []
        for conv_id, content, chars in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != conv:
                if waiting:
                    rows.append((*waiting, True))
                conv, depth, node, upto = conv_id, 0, ROOT, 0
                waiting = conv, 0, ROOT, None, 0, 0
            if content is not None:
                rows.append((*waiting, False))
                parent, depth, upto = node, depth + 1, upto + chars
                node = _name(parent, content)
                waiting = conv, depth, node, parent, chars, upto
        yield _path_batch(rows)
    if waiting:
        yield _path_batch([(*waiting, True)])


def _path_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "depth": pa.int64(), "node": pa.binary(), "parent": pa.binary(), "chars": pa.int64(), "upto": pa.int64(), "last": pa.bool_()}
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row per conversation and node on its path, the root included.

    ``parent`` is the node before, ``chars`` the length of the node's own turn,
    ``upto`` that of all turns up to it, and ``last`` marks the end of the conversation. Texts are
    reduced to digests before the shuffle. A conversation's turns are read as a stream, however many it has.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    content = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn"), content.alias("content"), F.char_length(text).cast("long").alias("chars"), F.lit(1).alias("is_turn")
    )
    roots = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().select(
        "conv_id", F.lit(None).alias("turn"), F.lit(None).cast("binary").alias("content"), F.lit(0).cast("long").alias("chars"), F.lit(0).alias("is_turn")
    )
    ordered = rows.unionByName(roots).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "content")
    return ordered.select("conv_id", "content", "chars").mapInArrow(_follow, PATHS)


def end_lists(ends: DataFrame) -> DataFrame:
    """Per ``node``: SHA-256 (``ends_sha256``) of the ids of the conversations that end there, ascending and comma-joined.

    Ids are joined in order into texts of bounded length by as many tasks as they need, and
    those are hashed one after the other, so no list is ever held whole.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, size = None, [], 0
        pack = lambda: pa.RecordBatch.from_pydict({"node": [node], "first": [ids[0]], "ids": [",".join(map(str, ids))]})
        for batch in batches:
            for own, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (own != node or size >= LIST_CHARS):
                    yield pack()
                    ids, size = [], 0
                node = own
                ids.append(conv_id)
                size += 20
        if ids:
            yield pack()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if own == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield found(done)
        if state:
            yield found([(node, state.hexdigest())])

    found = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])
    texts = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(join, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree's nodes: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has ``conv_id, turn, role, text``, and ``conversations`` the ``conv_id``
    of every conversation, those without turns included. Turns go in order of
    ``turn``, null first, and equal ones in order of a digest of their content. A null role or text is empty.
    Rows without ``conv_id`` are left out.

    A node is named by the smallest conversation that passes it and its depth.
    ``saved_tokens`` sums, over the node and all below it, the characters of its turn times the
    conversations that needn't repeat it. No conversations give no nodes.
    """
    checkpoint_root(turns.sparkSession)
    paths = conversation_paths(turns, conversations).checkpoint()
    ends = paths.where("last")
    sequences = ends.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"), F.first("upto").alias("whole"))
    inner = paths.select(F.col("parent").alias("node")).where("node is not null").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    kept = (
        paths.join(sequences.drop("node"), "conv_id")
        .join(leaves, "conv_id", "left")
        .select("conv_id", "depth", "node", "parent", "chars", "upto", "weight", "whole", F.coalesce("leaf", F.lit(0)).alias("leaf"))
    )
    below = F.col("whole") - F.col("upto") + F.col("chars")
    nodes = kept.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.first(F.col("upto") - F.col("chars")).alias("before"),
        F.sum("weight").alias("n_convs"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * below).alias("repeated"),
    ).checkpoint()
    # A conversation names the nodes from some depth to its end. Each node's turn is needed once, by the one that names it.
    named = nodes.groupBy("conv_id").agg(F.min("before").alias("named_from"))
    needed = (
        kept.join(named, "conv_id")
        .groupBy("node")
        .agg(F.sum(F.col("whole") - F.greatest(F.col("upto") - F.col("chars"), "named_from")).alias("needed"))
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    full = (
        nodes.join(needed, "node")
        .join(children, "node", "left")
        .join(end_lists(ends), "node", "left")
        .select(
            "node", "parent", "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
            (F.col("repeated") - F.col("needed")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
        .checkpoint()
    )
    parents = full.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n_rows"))
    return join_busy(full, parents, "parent", F.col("n_rows")).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
