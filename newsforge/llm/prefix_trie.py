"""The prefix trie of conversations: what would be saved if shared beginnings were kept once.

A node is a distinct sequence of first turns. Its key is the XOR of a hash of
each of its turns and their places, so a parent's key follows from its child's, and no
text is shuffled. Subtree totals are worked out by time-forward processing: nodes are
sorted from the deepest level up, and every node sends its totals to its parent
through a priority queue that spills to disk, from which the parent takes them when its turn comes.

The trie is cut into shards that many tasks work on at once. A shard is a whole subtree with at
most ``SHARD_TURNS`` turns in it. What lies above the shards, the nodes with more turns below them, is
processed the same way afterwards, with the added-up totals of the shards' roots.

Long conversations are cut by Spark's range partitioning, so none has to be read by one task to
find the keys. The nodes above all shards pass through one task, one after another in bounded memory; they
are few unless single conversations have far more turns than a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from newsforge.llm.shared_folder import stored
from newsforge.llm.spilling_queue import SpillingQueue

SHARD_TURNS = 250_000
PIECE_IDS = 10_000
KEY = ["key_a", "key_b"]
PARENT = ["parent_a", "parent_b"]
KEPT = ["conv_id", "depth", *KEY, *PARENT, "n_convs", "is_top"]
TOTALS = "n_children long, n_leaves long, saved long"
NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _with_running(rows: DataFrame, values: dict[str, Column], fold, combine, nothing: int, total: str | None = None) -> DataFrame:
    """``rows`` with the running ``fold`` of each value over a conversation's turns, put together from its slices."""
    rows = rows.select("*", *[value.alias(f"_{name}") for name, value in values.items()])
    slices = rows.groupBy("conv_id", "slice").agg(*[fold(f"_{name}").alias(f"_before_{name}") for name in values])
    whole = Window.partitionBy("conv_id").orderBy("slice")
    earlier = whole.rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(
        "conv_id", "slice", *[F.coalesce(fold(f"_before_{name}").over(earlier), F.lit(nothing)).alias(f"_before_{name}") for name in values],
        *([fold(f"_before_{next(iter(values))}").over(Window.partitionBy("conv_id")).alias(total)] if total else []),
    )
    so_far = Window.partitionBy("conv_id", "slice").orderBy(F.col("turn").asc_nulls_first(), "hash_a", "hash_b").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.select("*", *[fold(f"_{name}").over(so_far).alias(name) for name in values])
    joined = local.join(before, ["conv_id", "slice"])
    return joined.withColumns({name: combine(F.col(name), F.col(f"_before_{name}")) for name in values}).drop(*[f"_{name}" for name in values], *[f"_before_{name}" for name in values])


def turn_keys(turns: DataFrame) -> DataFrame:
    """One row a turn: ``conv_id``, ``depth`` from 1, its node's and its parent's key, ``n_bytes`` and the conversation's ``n_turns``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit("a"), role, text).alias("hash_a"), F.xxhash64(text, F.lit("b"), role).alias("hash_b"), F.octet_length(text).alias("n_bytes")
    )
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = narrow.repartitionByRange(parts, F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("hash_a"), F.col("hash_b"))
    sliced = stored(cut.withColumn("slice", F.spark_partition_id()), "turn-slices")
    placed = _with_running(sliced, {"depth": F.lit(1)}, F.sum, lambda one, other: one + other, 0, "n_turns")
    own = {"key_a": F.xxhash64("depth", "hash_a", "hash_b"), "key_b": F.xxhash64("hash_b", "depth", "hash_a")}
    keyed = _with_running(placed, own, F.bit_xor, lambda one, other: one.bitwiseXOR(other), 0)
    parents = [F.col(key).bitwiseXOR(own[key]).alias(parent) for key, parent in zip(KEY, PARENT)]
    return keyed.select("conv_id", "depth", "n_turns", "n_bytes", *KEY, *parents)


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of nodes that come from the deepest level up, whole subtrees of them.

    ``in_*`` are totals that came from other shards; ``is_top`` nodes keep theirs to themselves.
    """
    queue = SpillingQueue()
    for batch in batches:
        totals = []
        names = ["depth", *KEY, *PARENT, "n_convs", "n_bytes", "is_top", "in_children", "in_leaves", "in_saved"]
        for depth, a, b, parent_a, parent_b, n_convs, n_bytes, is_top, children, leaves, saved in zip(*(batch.column(name).to_pylist() for name in names)):
            while (message := queue.first()) and message[:3] == (-depth, a, b):
                children, leaves, saved = children + 1, leaves + message[3], saved + message[4]
                queue.pop()
            leaves, saved = leaves or 1, saved + (n_convs - 1) * n_bytes
            totals.append((children, leaves, saved))
            if not is_top:
                queue.push((1 - depth, parent_a, parent_b, leaves, saved))
        sides = [pa.array(side, pa.int64()) for side in (zip(*totals) if totals else ((), (), ()))]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in KEPT), *sides], [*KEPT, "n_children", "n_leaves", "saved"])


def _upwards(nodes: DataFrame) -> DataFrame:
    """``_pass_up`` over nodes that are already dealt to tasks."""
    id_type = nodes.schema["conv_id"].dataType.simpleString()
    ordered = nodes.sortWithinPartitions(F.col("depth").desc(), *KEY)
    return ordered.mapInArrow(_pass_up, f"conv_id {id_type}, depth long, key_a long, key_b long, parent_a long, parent_b long, n_convs long, is_top boolean, {TOTALS}")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids that follow each other under one key, joined by commas in pieces."""
    names = [*KEY, "first", "ids"]
    key, ids, pieces = None, [], []

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_pylist(pieces, pa.schema([(KEY[0], pa.int64()), (KEY[1], pa.int64()), ("first", pa.int64()), ("ids", pa.string())]))
        pieces.clear()
        return out

    for batch in batches:
        for *own, conv_id in zip(*(batch.column(name).to_pylist() for name in [*KEY, "conv_id"])):
            if ids and (own != key or len(ids) >= PIECE_IDS):
                pieces.append(dict(zip(names, [*key, ids[0], ",".join(map(str, ids))])))
                ids = []
                if len(pieces) >= PIECE_IDS:
                    yield flush()
            key = own
            ids.append(conv_id)
    if ids:
        pieces.append(dict(zip(names, [*key, ids[0], ",".join(map(str, ids))])))
    yield flush()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, which come in order, joined by commas."""
    key, digest = None, None
    for batch in batches:
        done = []
        for *own, ids in zip(*(batch.column(name).to_pylist() for name in [*KEY, "ids"])):
            if own == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = own, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if key is not None:
        yield _digest_rows([(*key, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    sides = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(sides[0], pa.int64()), pa.array(sides[1], pa.int64()), pa.array(sides[2], pa.string())], [*KEY, "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """For each key of ``ends`` the SHA-256 of its ``conv_id`` values, ascending and joined by commas.

    Ids are joined in pieces by many tasks first, so a key that holds many of them leaves few rows to the task that hashes it.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = ends.repartitionByRange(parts, *KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id").mapInArrow(_joined_ids, "key_a long, key_b long, first long, ids string")
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(_digests, "key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row a node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), the root included.

    A node's members are the conversations that start with it. Columns: ``conv_id``, the smallest
    member; ``depth``; ``parent_conv_id``; ``n_convs``, the members; ``n_children``;
    ``n_leaves`` and ``saved_tokens`` (bytes of last turns times members but one) over its whole
    subtree; ``ends_sha256`` of the ids of members that end here.

    ``conversations`` (``conv_id``) adds ones without any turn, which end at the root. Turns
    are taken in order, null first; those with equal numbers in an order that depends on their role and text only,
    so a repeated row is a turn of its own. A null role or text is empty. Rows without a
    conversation id are left out. Without conversations there is no row.
    """
    rows = stored(turn_keys(turns.select("conv_id", "turn", "role", "text")), "turn-keys")
    ids = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    below = F.sum(F.col("n_turns") - F.col("depth") + 1)
    nodes = rows.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), below.alias("turns_below"), *[F.first(name).alias(name) for name in ("depth", "n_bytes", *PARENT)]
    )
    nodes = stored(nodes, "trie-nodes")

    # A shard goes by the key of its root, the first node of a conversation that is not above all shards.
    upper = nodes.where(F.col("turns_below") > shard_turns).select(*KEY)
    last_upper = rows.join(upper, KEY).groupBy("conv_id").agg(F.max("depth").alias("above"))
    roots = rows.select("conv_id", "depth", F.xxhash64(*KEY).alias("shard")).join(last_upper, "conv_id", "left").where(F.col("depth") == F.coalesce("above", F.lit(0)) + 1)
    sharded = nodes.where(F.col("turns_below") <= shard_turns).join(roots.select("conv_id", "shard", F.col("depth").alias("root_depth")), "conv_id")
    nothing = [F.lit(0).cast("long").alias(name) for name in ("in_children", "in_leaves", "in_saved")]
    low = sharded.select("*", (F.col("depth") == F.col("root_depth")).alias("is_top"), *nothing).repartition("shard")
    low = stored(_upwards(low), "shard-totals")

    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(name) for name in (*KEY, *PARENT, "depth", "n_bytes")], "conv_id", "n_convs"
    )
    above = nodes.join(upper, KEY, "left_semi").select(*root.columns).union(root)
    arrived = low.where("is_top").groupBy(*[F.col(parent).alias(key) for key, parent in zip(KEY, PARENT)]).agg(
        F.count("*").alias("in_children"), F.sum("n_leaves").alias("in_leaves"), F.sum("saved").alias("in_saved")
    )
    high = _upwards(above.join(arrived, KEY, "left").fillna(0, ["in_children", "in_leaves", "in_saved"]).withColumn("is_top", F.col("depth") == 0).repartition(1))

    everything = low.unionByName(high)
    parents = nodes.select(*KEY, "conv_id").union(root.select(*KEY, "conv_id")).toDF(*PARENT, "parent_conv_id")
    ends = rows.where("depth = n_turns").select(*KEY, "conv_id")
    if conversations is not None:
        turnless = ids.join(rows.where("depth = 1"), "conv_id", "left_anti")
        ends = ends.union(turnless.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id"))
    found = everything.join(parents, PARENT, "left").join(end_digests(ends), KEY, "left")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
