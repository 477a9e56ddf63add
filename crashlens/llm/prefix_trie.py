"""The trie of all conversations by their common beginnings, found with vertical bitmaps.

Conversations are cut by id into shards of a bounded number. In a shard, every
turn at every position has a bitset of the conversations that hold it there. A
node of the trie is a bitset too; its children are its intersections with the
bitsets of the next position, searched depth first. This yields each node's
members and the conversations that end there.

Nodes of different shards are the same if their turns are, which a checksum of
the turns tells. So the shards' counts are summed per checksum. What needs the
tree (the parent, and sums over all nodes below) is then worked out inside the
shards again: every node is counted in one shard only, that of its smallest
member, which holds the node's whole path. A turn that opens a third of all
conversations thus gives one row per shard, never a group of its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.shipping import ship_package
from crashlens.operators.lineage import scratch_path

#: Conversations in one shard, and so bits in a bitset.
SHARD_CONVERSATIONS = 8192
#: Ids joined to one piece of text before they are hashed.
IDS_PER_PIECE = 512

ROOT = bytes(16)
_SHARD_NODES = (
    "shard long, node int, parent int, key binary, depth int, members long, conv_id long, "
    "text_length long, inner boolean, ended array<long>"
)


def _set_bits(bits: int) -> np.ndarray:
    """The numbers of the set bits, ascending."""
    if bits & (bits - 1) == 0:
        return np.array([bits.bit_length() - 1] if bits else [], np.int64)
    raw = np.frombuffer(bits.to_bytes(-(-bits.bit_length() // 8), "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The trie of some conversations, depth first, parents before their children.

    ``ids`` are ascending, and ``turns`` has a digest and a text length for
    every turn. Yields parent (its place in this order, the root -1), key,
    depth, number of members, smallest member, length of the last text, whether
    any member goes on, and the ids that end here.
    """
    holding: dict[tuple[int, bytes], int] = {}
    longer: list[int] = []  # conversations with more than 0, 1, 2, ... turns
    for number, conversation in enumerate(turns):
        bit = 1 << number
        for position, (digest, _) in enumerate(conversation):
            holding[position, digest] = holding.get((position, digest), 0) | bit
            if position == len(longer):
                longer.append(0)
            longer[position] |= bit
    longer.append(0)

    place = 0
    stack = [((1 << len(ids)) - 1, 0, ROOT, 0, -1)]
    while stack:
        members, depth, key, text_length, parent = stack.pop()
        going_on = members & longer[depth]
        ended = [ids[i] for i in _set_bits(members & ~going_on).tolist()]
        smallest = ids[(members & -members).bit_length() - 1]
        yield parent, key, depth, members.bit_count(), smallest, text_length, going_on > 0, ended
        rest = going_on
        while rest:
            digest, length = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & holding[depth, digest]
            rest ^= child
            stack.append((child, depth + 1, hashlib.blake2b(key + digest, digest_size=16).digest(), length, place))
        place += 1


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[bytes, int]]]]:
    """Ids with their turns, from rows in order; a row without a digest is a conversation's mark, not a turn."""
    current, turns = None, []
    for batch in batches:
        for conv_id, digest, length in zip(*(column.to_pylist() for column in batch.columns)):
            if conv_id != current:
                if current is not None:
                    yield current, turns
                current, turns = conv_id, []
            if digest is not None:
                turns.append((digest, length))
    if current is not None:
        yield current, turns


def _search_shards(batches: Iterator[pa.RecordBatch], conversations: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("shard", pa.int64()), ("node", pa.int32()), ("parent", pa.int32()), ("key", pa.binary()), ("depth", pa.int32()),
        ("members", pa.int64()), ("conv_id", pa.int64()), ("text_length", pa.int64()), ("inner", pa.bool_()),
        ("ended", pa.list_(pa.int64())),
    ])
    shard = TaskContext.get().partitionId() << 32

    def nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[pa.RecordBatch]:
        found = ((shard, place, *node) for place, node in enumerate(shard_nodes(ids, turns)))
        while rows := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    ids, turns = [], []
    for conv_id, conversation in _conversations(batches):
        ids.append(conv_id)
        turns.append(conversation)
        if len(ids) == conversations:
            yield from nodes(ids, turns)
            ids, turns, shard = [], [], shard + 1
    if ids:
        yield from nodes(ids, turns)


def _below(shard: pa.Table) -> pa.Table:
    """Each node's share of what lies below it, counting the nodes whose smallest member is in this shard.

    Such a node's row also names its parent's smallest member.
    """
    shard = shard.sort_by("node")
    parent = shard["parent"].to_numpy()
    smallest = shard["all_conv_id"].to_numpy()
    owned = smallest == shard["conv_id"].to_numpy()
    leaf = owned & ~shard["all_inner"].to_numpy(zero_copy_only=False)
    saved = np.where(owned, (shard["all_members"].to_numpy() - 1) * shard["text_length"].to_numpy(), 0)
    leaves, saved = leaf.astype(np.int64).tolist(), saved.tolist()
    children = [0] * len(parent)
    for node in range(len(parent) - 1, 0, -1):  # children come after their parents
        above = parent[node]
        leaves[above] += leaves[node]
        saved[above] += saved[node]
        children[above] += int(owned[node])
    of_parent = np.where(parent >= 0, smallest[parent], 0)
    return pa.table({
        "key": shard["key"],
        "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()),
        "saved_tokens": pa.array(saved, pa.int64()),
        "parent_conv_id": pa.array(of_parent, pa.int64(), mask=~owned | (parent < 0)),
    })


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's pieces, which come in order, joined by commas."""
    key, digest = None, None
    for batch in batches:
        keys, digests = [], []
        for next_key, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if next_key == key:
                digest.update(b"," + piece.encode())
                continue
            if key is not None:
                keys.append(key)
                digests.append(digest.hexdigest())
            key, digest = next_key, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def _digests_of_ends(nodes: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids that end there, in order. The ids pass through a task one piece at a time."""
    first = F.sequence(F.lit(1), F.size("ended"), F.lit(IDS_PER_PIECE))
    pieces = nodes.where("size(ended) > 0").select("key", "ended", F.explode(first).alias("at"))
    joined = F.array_join(F.slice("ended", F.col("at"), F.lit(IDS_PER_PIECE)).cast("array<string>"), ",")
    ordered = (
        pieces.select("key", joined.alias("piece"), F.element_at("ended", F.col("at")).alias("first_id"))
        .repartition("key").sortWithinPartitions("key", "first_id").select("key", "piece")
    )
    return ordered.mapInArrow(_hash_pieces, "key binary, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    shard_conversations: int = SHARD_CONVERSATIONS,
) -> DataFrame:
    """One row per distinct beginning of a conversation, from the root without turns.

    ``turns`` has one row per turn, in the order of ``turn`` (null first); equal
    numbers are ordered by role and a checksum of the text, and repeated rows
    are turns of their own. A null role or text counts as empty. ``conversations`` may name further
    ids, one or more rows each, so that conversations without turns are members
    of the root. Ids are integers; rows with a null id are left out, and other
    columns are ignored. No conversations give no rows.

    Returns ``conv_id`` (the smallest member) and ``depth``, which together name
    a node, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (over its subtree, the characters that its members but one
    needn't store) and ``ends_sha256`` (of the ids that end here, ascending and
    joined by commas). A task holds about 100 bytes for each turn of a shard.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(
        F.col(id_column).cast("long").alias("id"), F.lit(1).alias("kind"), F.col(turn_column).alias("turn"),
        role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("length"),
    )
    if conversations is not None:
        marks = conversations.select(F.col(id_column).cast("long").alias("id"), F.lit(0).alias("kind")).distinct()
        rows = rows.unionByName(marks, allowMissingColumns=True)
    ordered = (
        rows.where("id IS NOT NULL").repartitionByRange("id")
        .sortWithinPartitions("id", "kind", F.asc_nulls_first("turn"), "role", "digest")
    )
    path = scratch_path(spark, "shard-nodes")
    shards = ordered.select("id", "digest", "length").mapInArrow(
        lambda batches: _search_shards(batches, shard_conversations), _SHARD_NODES
    )
    shards.write.parquet(path)
    nodes = spark.read.schema(shards.schema).parquet(path)

    merged = nodes.groupBy("key").agg(
        F.min("conv_id").alias("all_conv_id"),
        F.sum("members").alias("all_members"),
        F.bool_or("inner").alias("all_inner"),
        F.max("depth").cast("long").alias("depth"),
    )
    placed = nodes.select("shard", "node", "parent", "key", "conv_id", "text_length").join(merged, "key")
    shares = placed.groupBy("shard").applyInArrow(
        _below, "key binary, n_children long, n_leaves long, saved_tokens long, parent_conv_id long"
    )
    below = shares.groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")], F.max("parent_conv_id").alias("parent_conv_id")
    )
    return merged.join(below, "key").join(_digests_of_ends(nodes), "key", "left").select(
        F.col("all_conv_id").alias("conv_id"), "depth", "parent_conv_id", F.col("all_members").alias("n_convs"),
        "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
