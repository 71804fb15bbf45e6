"""The tree of shared beginnings of conversations, some of which fork off others.

A fork shares the first turns of another conversation and goes on with turns of
its own. Its whole text is never built. Each stored conversation has, after every
turn, a polynomial hash of the turns so far; such hashes form a monoid, so that
those of a fork follow from the hash of the shared head, the hash of the own
turns that the head replaces, and the hashes of the own turns:

    fork[d] = head + base ** (shared - skipped) * (own[k] - own[skipped])

Conversations with equal hashes at equal depth meet in one node. Equality is then
verified: the stored turns that the node's members refer to must have the same
content, and the beginnings before them must meet in one node as well.

Every node belongs to its smallest member, which then also owns the rest of its
own path. Sums over a subtree so become sums over the node's members of what each
of them owns, and no path is ever walked turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.sources.workspace import materialize

# Hashes are polynomials in _BASE modulo a prime of 127 bits.
_PRIME = (1 << 127) - 1
_BASE = 0x5851F42D4C957F2D14057B7EF767814F
_EMPTY = bytes(16)
# Nodes of one path that are added up in one task, and ids that one row of a list of members covers.
_PATH_PART = 4096
_ID_PART = 65536
_STORED = "conv long, block int, position long, before binary, product binary, content1 long, content2 long, bytes long"


@lru_cache(maxsize=1 << 16)
def _power(n: int) -> int:
    return pow(_BASE, n, _PRIME)


def compose(head_turns: int, head: bytes, skipped_turns: int, skipped: bytes, own: bytes) -> bytes:
    """Hash of a head followed by what ``own`` has after its first ``skipped_turns`` turns."""
    rest = int.from_bytes(own, "little") - int.from_bytes(skipped, "little")
    whole = int.from_bytes(head, "little") + _power(head_turns - skipped_turns) * rest
    return (whole % _PRIME).to_bytes(16, "little")


def _hash_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and hash the turns of sorted conversations, as far as this task has them."""
    block, conv, position, product = TaskContext.get().partitionId(), None, 0, 0
    for batch in batches:
        convs, contents = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        positions, before, after = [], [], []
        for c, content in zip(convs, contents, strict=True):
            if c != conv:
                conv, position, product = c, 0, 0
            before.append(product.to_bytes(16, "little"))
            position += 1
            product = (product + int.from_bytes(content[:16], "little") * _power(position)) % _PRIME
            positions.append(position)
            after.append(product.to_bytes(16, "little"))
        words = np.frombuffer(b"".join(contents), "<i8").reshape(-1, 4)
        columns = [convs, pa.array([block] * len(convs), pa.int32()), positions, before, after, words[:, 0].copy(), words[:, 1].copy()]
        columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns]
        names = ["conv", "block", "position", "before", "product", "content1", "content2", "bytes"]
        yield pa.RecordBatch.from_arrays([*columns, batch.column(2)], names=names)


def _compose_all(
    head_turns: pd.Series, head: pd.Series, skipped_turns: pd.Series, skipped: pd.Series, product: pd.Series, before: pd.Series
) -> pd.DataFrame:
    rows = zip(head_turns, head, skipped_turns, skipped, product, before, strict=True)
    pairs = [(compose(n, h, m, s, p), compose(n, h, m, s, b)) for n, h, m, s, p, b in rows]
    return pd.DataFrame(pairs, columns=["node", "parent"])


def _composed(*columns) -> Column:
    """:func:`compose` for the hashes after and before a turn, as ``node`` and ``parent``."""
    return F.pandas_udf(_compose_all, "struct<node binary, parent binary>")(*columns)


def stored_turns(conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn with its number from 1 and the hashes of its conversation before and after it.

    Tasks take equal shares of the sorted turns, so a conversation of any length
    is dealt out over many. Each hashes its share alone; where a conversation
    runs on from one task to the next, the hash so far is composed with the share's.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turns = conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"),
        F.unhex(F.sha2(F.concat(F.sha2(role, 256), text), 256)).alias("content"),
        F.octet_length(text).cast("long").alias("bytes"),
        F.col(turn_col).alias("turn"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = [F.col("conv"), F.col("turn").asc_nulls_first(), F.col("content"), F.col("row")]
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "content", "bytes")
    turns = materialize(turns.mapInArrow(_hash_turns, _STORED), "hashed-turns")

    # One row per task: what its last conversation has come to.
    last = F.max_by(F.struct("conv", "position", "product"), F.struct("conv", "position"))
    carried, so_far = [], None
    for share in turns.groupBy("block").agg(F.min("conv").alias("first"), last.alias("last")).orderBy("block").toLocalIterator():
        conv, position, product = share["last"]
        if so_far and so_far[0] == share["first"]:
            carried.append((share["block"], *so_far))
            if conv == so_far[0]:
                position, product = so_far[1] + position, compose(so_far[1], so_far[2], 0, _EMPTY, bytes(product))
        so_far = (conv, position, bytes(product))
    if not carried:
        return turns.drop("block")
    heads = turns.sparkSession.createDataFrame(carried, "block int, conv long, turns long, head binary")
    # At most one row per task.
    turns = turns.join(F.broadcast(heads), ["block", "conv"], "left").withColumn("turns", F.coalesce("turns", F.lit(0)))
    whole = _composed("turns", F.coalesce("head", F.lit(_EMPTY)), F.lit(0), F.lit(_EMPTY), "product", "before")
    turns = turns.withColumn("whole", whole).select(
        "conv", (F.col("position") + F.col("turns")).alias("position"), F.col("whole.parent").alias("before"),
        F.col("whole.node").alias("product"), "content1", "content2", "bytes",
    )
    return materialize(turns, "whole-hashed-turns")


def beginnings(turns: DataFrame, forks: DataFrame) -> DataFrame:
    """Every beginning of every conversation, forks included, with a reference to its last turn.

    Columns: ``conv``, ``depth``, ``length`` (turns of the whole conversation),
    ``node`` and ``parent`` (hashes with and without the last turn),
    ``source_conv`` and ``source_turn`` (where the last turn is stored),
    ``content1`` and ``content2`` (its digest), ``bytes``.
    """
    sizes = turns.groupBy("conv").agg(F.max("position").alias("turns"))
    shares = forks.select(F.col("conv_id").alias("conv"), F.col("base_id").alias("base"), F.col("shared_turns").cast("long").alias("skipped"))
    shares = shares.where("conv is not null and skipped > 0")
    convs = sizes.join(shares, "conv", "left").join(sizes.toDF("base", "base_turns"), "base", "left")
    convs = convs.select(
        "conv", "base", "turns", F.coalesce("skipped", F.lit(0)).alias("skipped"),
        F.least(F.coalesce("skipped", F.lit(0)), F.coalesce("base_turns", F.lit(0))).alias("head_turns"),
    )
    hashes = turns.select("conv", "position", "product")
    convs = convs.join(hashes.toDF("base", "head_turns", "head"), ["base", "head_turns"], "left")
    convs = convs.join(hashes.toDF("conv", "skipped", "skipped_hash"), ["conv", "skipped"], "left")
    convs = materialize(
        convs.select(
            "conv", "base", "head_turns", "skipped", F.coalesce("head", F.lit(_EMPTY)).alias("head"),
            F.coalesce("skipped_hash", F.lit(_EMPTY)).alias("skipped_hash"),
            (F.col("head_turns") + F.greatest(F.col("turns") - F.col("skipped"), F.lit(0))).alias("length"),
        ),
        "forks",
    )
    stored = turns.withColumnRenamed("conv", "source_conv").withColumnRenamed("position", "source_turn")
    facts = ["length", "source_conv", "source_turn", "content1", "content2", "bytes"]
    own = stored.join(convs, F.col("source_conv") == F.col("conv")).where("source_turn > skipped")
    hashed = _composed("head_turns", "head", "skipped", "skipped_hash", "product", "before")
    own = own.withColumn("hash", hashed).select(
        "conv", (F.col("source_turn") - F.col("skipped") + F.col("head_turns")).alias("depth"), "hash.node", "hash.parent", *facts
    )
    shared = stored.join(convs.where("head_turns > 0"), F.col("source_conv") == F.col("base")).where("source_turn <= head_turns")
    shared = shared.select("conv", F.col("source_turn").alias("depth"), F.col("product").alias("node"), F.col("before").alias("parent"), *facts)
    root = convs.select("conv", F.lit(0).cast("long").alias("depth"), F.lit(_EMPTY).alias("node"), "length", F.lit(0).cast("long").alias("bytes"))
    return own.unionByName(shared).unionByName(root, allowMissingColumns=True)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, of which every row has the next few."""
    names, node, digest = ["depth", "node", "ends_sha256"], None, None
    for batch in batches:
        rows = []
        for depth, key, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (depth, key) != node:
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = (depth, key), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names=names)


def _ends(members: DataFrame) -> DataFrame:
    """Per node the digest of the ids of conversations that end there, ascending and joined by commas."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    part = F.floor(F.col("conv") / F.lit(_ID_PART)).alias("part")
    ends = members.where("depth = length").groupBy("depth", "node", part).agg(ids.alias("ids"))
    ends = ends.repartition("depth", "node").sortWithinPartitions("depth", "node", "part").select("depth", "node", "ids")
    return ends.mapInArrow(_digests, "depth long, node binary, ends_sha256 string")


def _saved_above(nodes: DataFrame) -> DataFrame:
    """For nodes with several members: what their owner's nodes above them save, ``(owner, depth, above)``."""
    shared = nodes.where("n_convs > 1").select("owner", "depth", "saved", F.floor(F.col("depth") / F.lit(_PATH_PART)).alias("part"))
    before = (Window.unboundedPreceding, -1)
    inside = F.sum("saved").over(Window.partitionBy("owner", "part").orderBy("depth").rowsBetween(*before))
    parts = shared.groupBy("owner", "part").agg(F.sum("saved").alias("saved"))
    earlier = F.sum("saved").over(Window.partitionBy("owner").orderBy("part").rowsBetween(*before))
    parts = parts.select("owner", "part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    shared = shared.select("owner", "part", "depth", F.coalesce(inside, F.lit(0)).alias("inside"))
    return shared.join(parts, ["owner", "part"]).select("owner", "depth", (F.col("inside") + F.col("earlier")).alias("above"))


def prefix_trie(
    conversations: DataFrame,
    forks: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per node: a sequence of (role, text) turns with which at least one conversation starts.

    ``forks(conv_id, base_id, shared_turns)`` says that a conversation starts with
    the first ``shared_turns`` turns of ``base_id`` (all, if it has fewer; none, if
    it doesn't exist), followed by its own turns after as many; one row per
    conversation at most. Others are as stored.

    ``conv_id`` is the node's smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` likewise names its parent with ``depth - 1`` and is NULL for
    the root, which has no turns. ``source_conv`` and ``source_turn`` tell where the
    last turn's text is stored (turns count from 1). ``n_convs`` counts members,
    ``n_children`` the nodes one turn longer, ``n_leaves`` the nodes without
    children from here on. ``saved_tokens`` are the UTF-8 bytes that storing each
    node's last turn once saves, from here on. ``ends_sha256`` is the digest of the
    ids of the members that end here, ascending and joined by commas.

    Turns are in the order of ``turn_col``, NULL first; turns with equal numbers
    have a fixed order by content. NULL roles and texts are empty. Rows without a
    conversation id are ignored, as are other columns. No rows give no nodes.
    """
    members = materialize(beginnings(stored_turns(conversations, conv_col, turn_col, role_col, text_col), forks), "beginnings")
    checks = ["content1", "content2", "above"]
    nodes = members.withColumn("above", F.xxhash64("parent")).groupBy("depth", "node").agg(
        F.min("conv").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("longest"), F.max("bytes").alias("bytes"),
        F.first("source_conv").alias("source_conv"), F.first("source_turn").alias("source_turn"), F.first("parent").alias("parent"),
        *(F.min(c).alias(f"least_{c}") for c in checks), *(F.max(c).alias(f"most_{c}") for c in checks),
    )
    same = F.expr(" and ".join(f"least_{c} <=> most_{c}" for c in checks))
    count = F.when(same, F.col("n_convs")).otherwise(F.raise_error(F.lit("different turns have equal hashes")).cast("long"))
    nodes = nodes.withColumn("n_convs", count).withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    nodes = nodes.select("depth", "node", "parent", "owner", "n_convs", "longest", "source_conv", "source_turn", "saved")
    nodes = materialize(nodes, "nodes")

    owned = nodes.groupBy(F.col("owner").alias("conv")).agg(
        F.sum("saved").alias("saved"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaves")
    )
    below = members.select("conv", "depth", "node").join(owned, "conv").groupBy("depth", "node")
    below = below.agg(F.sum("saved").alias("owned"), F.sum("leaves").alias("n_leaves"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("owner").alias("parent_conv_id"))
    return (
        nodes.join(below, ["depth", "node"])
        .join(children, ["depth", "node"], "left")
        .join(_ends(members), ["depth", "node"], "left")
        .join(parents, ["depth", "parent"], "left")
        .join(_saved_above(nodes), ["owner", "depth"], "left")
        .select(
            F.col("owner").alias("conv_id"), "depth", "parent_conv_id", "source_conv", "source_turn", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
            F.when(F.col("n_convs") > 1, F.col("owned") - F.col("above")).otherwise(F.lit(0)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
