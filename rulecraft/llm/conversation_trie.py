"""A trie of conversations: which beginnings they share, and how many tokens sharing them saves.

Conversations are cut into shards of consecutive ids.  Within a shard, a vertical index maps
(position, turn) to a bitmap of the conversations that have this turn there.  Walking depth
first, the bitmap of a node's conversations is intersected with the posting of the next turn of
its first conversation; that gives one child, which leaves the rest for the others.  Each
intersection yields a node, so the walk costs no more than the trie has nodes.

Nodes of different shards are the same if the digests of their turns are, and add up.  A very
common beginning thus gives one row for each shard, not one for each conversation.  Sums over
subtrees take as many rounds as the depth can be halved, because every node knows its ancestors
at distances 1, 2, 4 and so on.

Defined cases: null roles and texts count as empty; a null or empty list of turns ends at the
root; rows that share an id count each; rows without an id are left out; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulecraft.session import shuffle_partitions, work_dir

SHARD = 4096
ROOT = bytes(16)
NODES = "node binary, up array<binary>, depth bigint, words bigint, n_convs bigint, conv_id bigint, shard bigint, ends binary"
NODES_ARROW = pa.schema([
    ("node", pa.binary()), ("up", pa.list_(pa.binary())), ("depth", pa.int64()), ("words", pa.int64()), ("n_convs", pa.int64()),
    ("conv_id", pa.int64()), ("shard", pa.int64()), ("ends", pa.binary()),
])


def shard_nodes(ids: np.ndarray, turns: list[bytes]) -> Iterator[tuple]:
    """The trie of some conversations, ``ids`` ascending: all of ``NODES`` but the shard.

    ``turns`` has 24 bytes for each turn of a conversation: a digest and the number of words.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for k, data in enumerate(turns):
        bit = 1 << k
        depth = len(data) // 24
        ended[depth] = ended.get(depth, 0) | bit
        for at in range(depth):
            key = at, data[24 * at : 24 * at + 24]
            postings[key] = postings.get(key, 0) | bit
    stack = [((1 << len(ids)) - 1, ROOT, (), 0)]
    while stack:
        convs, node, path, words = stack.pop()
        depth = len(path)
        ends = convs & ended.get(depth, 0)
        up = [path[-(1 << i)] for i in range(depth.bit_length())]
        members = np.unpackbits(np.frombuffer(ends.to_bytes(len(ids) // 8 + 1, "little"), np.uint8), bitorder="little") if ends else None
        first = int(ids[(convs & -convs).bit_length() - 1])
        yield node, up, depth, words, convs.bit_count(), first, ids[np.flatnonzero(members)].astype("<i8").tobytes() if ends else None
        rest = convs ^ ends
        while rest:
            turn = turns[(rest & -rest).bit_length() - 1][24 * depth : 24 * depth + 24]
            child = rest & postings[depth, turn]
            rest ^= child
            stack.append((child, xxhash.xxh3_128_digest(node + turn), (*path, node), int.from_bytes(turn[16:], "little")))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def _digested(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns``, 24 bytes for each turn."""

    @F.arrow_udf("binary")
    def digest(turns: pa.Array) -> pa.Array:
        out = []
        for row in turns:
            parts = []
            for turn in row.as_py() or []:
                role, text = ((turn[name] or "").encode() for name in ("role", "text"))
                parts += xxhash.xxh3_128_digest(len(role).to_bytes(8, "little") + role + text), len(text.split()).to_bytes(8, "little")
            out.append(b"".join(parts))
        return pa.array(out, pa.binary())

    return conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), digest("turns").alias("turns"))


def _sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    ids: list[int] = []
    turns: list[bytes] = []

    def nodes() -> Iterator[pa.RecordBatch]:
        rows = []
        for node in shard_nodes(np.array(ids, np.int64), turns):
            rows.append((*node[:-1], shard, node[-1]))
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), NODES_ARROW)], schema=NODES_ARROW)
                rows.clear()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), NODES_ARROW)], schema=NODES_ARROW)

    for batch in batches:
        for conv_id, own in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
            ids.append(conv_id)
            turns.append(own)
            if len(ids) == SHARD:
                yield from nodes()
                shard, ids, turns = shard + 1, [], []
    if ids:
        yield from nodes()


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that end at each node; a node's rows follow each other, in order of their ids."""
    names = ["node", "ends_sha256"]
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for node, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            listed = ",".join(map(str, np.frombuffer(ends, "<i8").tolist()))
            if node == current:
                listed = "," + listed
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(listed.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names)


def _subtree_sums(shared: DataFrame, depth: int) -> DataFrame:
    """``node``, ``saved_tokens`` and ``n_leaves`` with those of all nodes below added; ``depth`` is the greatest."""
    sums = shared
    for k in range(depth.bit_length()):
        below = sums.where(F.size("up") > k).groupBy(F.col("up")[k].alias("node")).agg(
            F.sum("saved_tokens").alias("more_saved"), F.sum("n_leaves").alias("more_leaves"))
        sums = _written(sums.join(below, "node", "left").select(
            "node", "up", (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        ), "trie-sums")
    return sums.drop("up")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of ``conversations(conv_id, turns array<struct<role, text>>)``, the empty one included.

    Returns conv_id (the smallest of its conversations) and depth, which together name a node,
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (of its whole subtree: the words
    of each turn, times the conversations that need not read it again) and ends_sha256, a digest of
    the ids of the conversations that end there.
    """
    digested = _written(_digested(conversations), "conversation-turns")
    by_id = F.col("conv_id")
    in_order = digested.repartitionByRange(shuffle_partitions(digested.sparkSession), by_id).sortWithinPartitions(by_id)
    parts = _written(in_order.mapInArrow(_sharded, NODES), "trie-shards")

    ends = parts.where("ends is not null").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    digests = ends.mapInArrow(_end_digests, "node binary, ends_sha256 string")
    nodes = _written(parts.groupBy("node").agg(
        F.first("up").alias("up"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
    ), "trie-nodes")
    total, depth = nodes.agg(F.count(F.lit(1)), F.coalesce(F.max("depth"), F.lit(0))).first()

    children = nodes.where("depth > 0").groupBy(F.col("up")[0].alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single"))
    family = _written(nodes.join(children, "node", "left").fillna(0, ["n_children", "n_single"]), "trie-families")
    # A conversation that is alone from some node on saves nothing there and has one leaf.
    shared = family.where("n_convs > 1").select(
        "node", "up", ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        (F.col("n_single") + (F.col("n_children") == 0).cast("bigint")).alias("n_leaves"),
    )

    # Few nodes can have more than a thousandth of all nodes as children: a thousand at most, which every task may hold.
    parents = family.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") > max(1000, total // 1000)
    below = family.where("depth > 0").select("node", F.col("up")[0].alias("parent"))
    hot, cold = (parents.where(x).drop("n_children") for x in (many, ~many))
    named = below.join(F.broadcast(hot), "parent").unionByName(
        below.join(F.broadcast(hot), "parent", "left_anti").join(cold, "parent")).drop("parent")

    whole = family.join(_subtree_sums(shared, depth), "node", "left").join(digests, "node", "left").join(named, "node", "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
