"""A trie of conversations: what they share from their first turn on.

Each conversation is read once, in order, and its prefixes get running digests, so equal
prefixes meet under one key. Totals over subtrees come from a centroid decomposition of the
parent edges: a component is split at the node that leaves no part with more than half of
its nodes, the parts are rolled up on their own, and the total below the centroid is added
along the way from it to the component's top. Nodes with very many conversations are few;
the subtrees between them are rolled up by separate tasks first, then these nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.llm.tables import staged

# Conversations that a subtree given to one task may have, at least.
SUBTREE_CONVERSATIONS = 1_000
# Upper nodes that the last task may get; subtrees grow with the corpus to keep to it.
UPPER_NODES = 1 << 20
# Nodes rolled up at once by a task, unless one subtree has more.
FOREST_NODES = 50_000
_PATH = "conv_id bigint, depth int, node binary, parent binary, chars bigint, last boolean"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefixes of conversations whose turns come in order. The root comes with the first row
    of a conversation; a row without a digest only says that the conversation exists."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("chars", pa.int64()), ("last", pa.bool_())])
    held = None
    for batch in batches:
        out = []
        for conv_id, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars"))):
            if held is None or held[0] != conv_id:
                if held:
                    out.append((*held, True))
                held = conv_id, 0, b"", None, 0
            if digest is not None:
                out.append((*held, False))
                held = conv_id, held[1] + 1, hashlib.blake2b(held[2] + digest, digest_size=16).digest(), held[2], chars
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)] if out else
                                         [pa.array([], f.type) for f in schema], schema=schema)
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((*held, True), schema)], schema=schema)


def prefix_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and prefix, the empty one included: ``conv_id``, ``depth``, ``node`` (the
    prefix's key), ``parent``, ``chars`` of its last text, and whether the conversation ends there."""
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
        .alias("digest"), F.length(text).cast("bigint").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("bigint"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
            F.lit(None).cast("binary").alias("digest"), F.lit(0).cast("bigint").alias("chars")))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(_paths, _PATH)


def roll_up(parents: Sequence[int], values: Sequence[list[int]]) -> None:
    """Turns each list of values, one per node, into totals over the nodes' subtrees.

    ``parents`` has the place of every node's parent, which lies before the node, or -1.
    """
    def solve(nodes: list[int]) -> None:
        """``nodes`` are one component in ascending order, its top first."""
        if len(nodes) == 1:
            return
        below = dict.fromkeys(nodes, 1)
        for v in reversed(nodes[1:]):
            below[parents[v]] += below[v]
        centroid = next(v for v in reversed(nodes) if 2 * below[v] >= len(nodes))
        components = {nodes[0]: []} if centroid != nodes[0] else {}
        at = {}
        for v in nodes:
            if v == centroid:
                continue
            at[v] = v if v == nodes[0] or parents[v] == centroid else at[parents[v]]
            components.setdefault(at[v], []).append(v)
        for component in components.values():
            solve(component)
        for totals in values:
            total = totals[centroid] = totals[centroid] + sum(totals[top] for top in components if parents[top] == centroid)
            v = centroid
            while v != nodes[0]:
                v = parents[v]
                totals[v] += total

    trees: dict[int, list[int]] = {}
    top = []
    for v, parent in enumerate(parents):
        top.append(v if parent < 0 else top[parent])
        trees.setdefault(top[v], []).append(v)
    for tree in trees.values():
        solve(tree)


def _rolled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree totals of rows that come subtree by subtree, parents first."""
    def finished(n: int) -> pa.RecordBatch:
        place = {}
        for i in range(n):
            place[keys[i]] = i
        roll_up([place.get(p, -1) for p in parents[:n]], own := [values[0][:n], values[1][:n]])
        out = pa.RecordBatch.from_arrays([pa.array(keys[:n], pa.binary()), *(pa.array(v, pa.int64()) for v in own)],
                                         ["node", "n_leaves", "saved_tokens"])
        for column in (keys, parents, *values):
            del column[:n]
        return out

    keys, parents, values, subtree, start = [], [], ([], []), None, 0
    for batch in batches:
        for of, key, parent, *value in zip(*(batch.column(c).to_pylist() for c in ("subtree", "node", "parent", "n_leaves", "saved_tokens"))):
            if of != subtree:
                subtree, start = of, len(keys)
                if start >= FOREST_NODES:
                    yield finished(start)
            keys.append(key)
            parents.append(parent)
            for column, x in zip(values, value):
                column.append(x)
    if keys:
        yield finished(len(keys))


def subtree_totals(nodes: DataFrame, paths: DataFrame, subtree_conversations: int) -> DataFrame:
    """``node``, ``n_leaves`` and ``saved_tokens`` over its subtree, from the nodes' own values.

    The root and every node with more than ``subtree_conversations`` are upper nodes. Each of those has
    as many rows in ``paths``, which bounds how many there are; so they are sent to all tasks and rolled
    up by one."""
    schema = "node binary, n_leaves bigint, saved_tokens bigint"
    many = (F.col("n_convs") > subtree_conversations) | (F.col("depth") == 0)
    upper = F.broadcast(nodes.where(many).select("node"))
    tops = (paths.join(upper.withColumnRenamed("node", "parent"), "parent", "left_semi").join(upper, "node", "left_anti")
            .select("conv_id", F.col("node").alias("subtree")))
    own = ["node", "parent", "depth", "n_leaves", "saved_tokens"]
    lower = (nodes.where(~many).join(tops, "conv_id").select("subtree", *own)
             .repartition("subtree").sortWithinPartitions("subtree", "depth"))
    lower = staged(lower.mapInArrow(_rolled, schema), "subtree-totals")
    below = (lower.join(nodes.select("node", "parent"), "node").join(upper.withColumnRenamed("node", "parent"), "parent", "left_semi")
             .groupBy("parent").agg(F.sum("n_leaves").alias("_leaves"), F.sum("saved_tokens").alias("_saved")))
    last = (nodes.where(many).join(below.withColumnRenamed("parent", "node"), "node", "left")
            .select(F.lit(b"").alias("subtree"), *own[:3], (F.col("n_leaves") + F.coalesce("_leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("saved_tokens") + F.coalesce("_saved", F.lit(0))).alias("saved_tokens"))
            .repartition(1).sortWithinPartitions("depth"))
    return lower.unionByName(last.mapInArrow(_rolled, schema))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come in ascending chunks."""
    node = state = None
    for batch in batches:
        out = []
        for of, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if state is None or of != node:
                if state:
                    out.append((node, state.hexdigest()))
                node, state = of, hashlib.sha256()
            else:
                state.update(b",")
            state.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in out], pa.binary()), pa.array([d for _, d in out], pa.string())],
                                         ["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def ends_digests(paths: DataFrame) -> DataFrame:
    """``node`` and a digest of the ids of the conversations that end there.

    Ids are first joined in chunks of neighbours, so that a node where very many end is a
    few long rows in the task that digests it."""
    chunk = F.floor(F.col("conv_id") / 4096)
    chunks = (paths.where("last").groupBy("node", chunk.alias("chunk"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
            .mapInArrow(_digested, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                subtree_conversations: int = SUBTREE_CONVERSATIONS) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` is the smallest of the ``n_convs`` conversations that start with the prefix of
    ``depth`` turns, ``parent_conv_id`` that of the prefix without its last turn. ``n_leaves`` and
    ``saved_tokens`` are totals over all prefixes that go on from it, itself included: those
    without a longer one, and the characters that all conversations but one need not repeat.
    ``ends_sha256`` is the digest of the ids that end there.

    Turns are ordered by ``turn``, null first, equal ones by content; null roles and texts are
    empty; repeated rows are turns of their own; rows without a ``conv_id`` are left out; other
    columns are not read. ``conversations`` lists ids that may have no turns. An empty table has
    no nodes.
    """
    paths = staged(prefix_paths(turns, conversations), "prefix-paths")
    nodes = (paths.groupBy("node", "parent", "depth", "chars")
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        F.col("n_children").isNull().cast("bigint").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")),
        "prefix-nodes")
    totals = subtree_totals(nodes, paths, max(subtree_conversations, paths.count() // UPPER_NODES))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends_digests(paths), "node", "left")
            .join(above, "parent", "left")
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
