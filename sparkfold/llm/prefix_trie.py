"""The trie of shared conversation beginnings, with totals of every subtree.

Nodes are named by a digest chained through a conversation's turns.  They are cut
into shards of neighbouring branches.  Inside a shard, nodes are sorted by reverse
level order and each sends its subtree's totals forward to its parent through a
priority queue that spills to disk; so memory stays bounded and no level needs a
join.  The few nodes whose branches lie in several shards follow in the same way,
starting from the totals of the shards' roots.
"""

from __future__ import annotations

import heapq
import math
import os
import struct
import tempfile
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.session import materialize

NODES_PER_SHARD = 500_000
QUEUED_MESSAGES = 500_000  # kept in memory by one queue
# A node's path holds some bytes of each digest from the root on; shards are cut
# between paths, so branches of deeper nodes stay together.
PATH_TURNS, PATH_BYTES = 64, 4
ROWS = 10_000  # of a batch passed on


class SpillingQueue:
    """Messages (level, node, children, leaves, tokens), taken out by level and node."""

    record = ">q16sqqq"

    def __init__(self, most: int = QUEUED_MESSAGES) -> None:
        self.most, self.heap, self.runs = most, [], []

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) > self.most:
            self._spill()

    def _spill(self) -> None:
        # Spark names its executors' scratch folders here; the file goes with its last reader.
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        file = tempfile.TemporaryFile(dir=folder or None)
        for message in sorted(self.heap):
            file.write(struct.pack(self.record, *message))
        file.seek(0)
        size = struct.calcsize(self.record)
        run = (struct.unpack(self.record, message) for message in iter(lambda: file.read(size), b""))
        heapq.heappush(self.runs, (next(run), len(self.runs), run))
        self.heap = []

    def take(self, level: int, node: bytes) -> tuple[int, int, int]:
        """Sums of all messages to the node; messages to nodes before it are dropped."""
        children = leaves = tokens = 0
        while True:
            spilled = self.runs and (not self.heap or self.runs[0][0] < self.heap[0])
            least = self.runs[0][0] if spilled else self.heap[0] if self.heap else None
            if least is None or least[:2] > (level, node):
                return children, leaves, tokens
            if spilled:
                _, number, run = self.runs[0]
                following = next(run, None)
                heapq.heapreplace(self.runs, (following, number, run)) if following else heapq.heappop(self.runs)
            else:
                heapq.heappop(self.heap)
            if least[1] == node:
                children, leaves, tokens = children + least[2], leaves + least[3], tokens + least[4]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == ROWS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def turn_nodes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, n_chars, path, ends) of the root and every turn of each conversation."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("n_chars", pa.int64()), ("path", pa.binary()), ("ends", pa.bool_())])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            last = None
            for conversation, real, role, text in _rows(batches):
                if last is None or last[0] != conversation:
                    if last is not None:
                        yield *last, True
                    last = conversation, 0, bytes(16), None, 0, b""
                if real:
                    yield *last, False
                    _, depth, parent, _, _, path = last
                    said = role.encode()
                    node = blake2b(b"".join([parent, len(said).to_bytes(8), said, text.encode()]), digest_size=16).digest()
                    last = conversation, depth + 1, node, parent, len(text), path + node[:PATH_BYTES] if depth < PATH_TURNS else path
            if last is not None:
                yield *last, True

        return _batches(rows(), schema)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "real", "position", "role", "text") \
        .select("conv_id", "real", "role", "text").mapInArrow(
            chain, "conv_id bigint, depth bigint, node binary, parent binary, n_chars bigint, path binary, ends boolean")


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Adds n_children, n_leaves and saved_tokens to nodes, which are sorted by shard and reverse level order.

    ``children``, ``leaves`` and ``tokens`` are what other shards have sent already.
    """
    names = ["shard", "depth", "node", "parent", "conv_id", "n_convs", "n_chars"]
    schema = pa.schema([("node", pa.binary()), ("parent", pa.binary())] + [(n, pa.int64()) for n in (
        "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")])

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            queue, current = SpillingQueue(), None
            for shard, depth, node, parent, conversation, n_convs, n_chars, *sent in _rows(batches):
                if shard != current:
                    queue, current = SpillingQueue(), shard
                children, leaves, tokens = map(sum, zip(sent, queue.take(-depth, node)))
                leaves, tokens = leaves or 1, tokens + (n_convs - 1) * n_chars
                if parent is not None:
                    queue.push((1 - depth, parent, 1, leaves, tokens))
                yield node, parent, conversation, depth, n_convs, children, leaves, tokens

        return _batches(rows(), schema)

    return nodes.select(*names, "children", "leaves", "tokens").sortWithinPartitions("shard", F.desc("depth"), "node").mapInArrow(
        forward, "node binary, parent binary, conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")


def _members_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the sorted conversation ids of each node, hashed as they pass by."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            current, hashed = None, sha256()
            for node, conversation in _rows(batches):
                if node != current:
                    if current is not None:
                        yield current, hashed.hexdigest()
                    current, hashed = node, sha256(str(conversation).encode())
                else:
                    hashed.update(b",%d" % conversation)
            if current is not None:
                yield current, hashed.hexdigest()

        return _batches(rows(), schema)

    return ends.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id") \
        .mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, nodes_per_shard: int = NODES_PER_SHARD) -> DataFrame:
    """One row for every distinct beginning of the conversations; the root is the empty one.

    ``turns`` has conv_id, position, role and text; turns at the same position are
    ordered by role and text, null positions come first, and null roles and texts
    are empty.  ``conversations`` (conv_id) may name some without turns, which
    belong to the root only.  Without any conversation there are no rows.

    A node has its smallest member (conv_id), depth, its parent's smallest member,
    the members (n_convs), children, leaves and saved_tokens of its subtree: the
    characters that members share with others, each counted once less than it
    occurs.  ``ends_sha256`` covers the ids of the conversations that end here.
    """
    empty = F.lit("")
    said = turns.select(F.col("conv_id").cast("bigint"), F.lit(True).alias("real"), "position",
                        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("bigint"), F.lit(False).alias("real"),
                                                     empty.alias("role"), empty.alias("text")), allowMissingColumns=True)
    rows = materialize(turn_nodes(said), "turn-nodes")
    nodes = materialize(rows.groupBy("node", "parent", "depth", "n_chars", "path")
                        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "trie-nodes")
    shards = max(1, math.ceil(nodes.count() / nodes_per_shard))
    sharded = materialize(nodes.repartitionByRange(shards, "path").withColumn("shard", F.spark_partition_id().cast("bigint")), "trie-shards")

    # A node lies in several shards if a later one begins below it.
    firsts = sharded.groupBy("shard").agg(F.min("path").alias("first"))
    later = firsts.select("shard", F.explode(F.sequence(F.lit(0), F.length("first"), F.lit(PATH_BYTES))).alias("size"), "first") \
        .groupBy(F.expr("substring(first, 1, size)").alias("path")).agg(F.max("shard").alias("last"))
    placed = sharded.join(later, "path", "left").withColumn("several", F.coalesce(F.col("last") > F.col("shard"), F.lit(False)))
    nothing = [F.lit(0).cast("bigint").alias(n) for n in ("children", "leaves", "tokens")]
    inner = materialize(subtree_totals(placed.where(~F.col("several")).select("*", *nothing).repartition(shards, "shard")), "shard-totals")
    top = placed.where("several")
    sent = inner.join(top.select(F.col("node").alias("parent")), "parent").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("tokens"))
    # At most as many nodes as shards times the levels of a path.
    outer = subtree_totals(top.join(sent, "node", "left").withColumn("shard", F.lit(0).cast("bigint"))
                           .fillna(0, ["children", "leaves", "tokens"]).repartition(1))

    result = inner.unionByName(outer)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return result.join(parents, "parent", "left").join(_members_digests(rows.where("ends")), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(empty, 256)).alias("ends_sha256"))
