"""The tree of conversation prefixes, built as a burst trie.

Conversations that begin with the same turns share nodes.  A container holds
the suffixes of all conversations below one prefix.  Where a container would
exceed ``container_turns``, it is burst by next turn: the prefix becomes a trie
head, and each next turn gets a container of its own.  Every remaining
container fits in a task, which sorts its suffixes and sweeps over them once,
opening a node where a suffix leaves the path of the one before.

A prefix is named by its depth and by two numbers: sums of hashes of every turn
with its position.  So one pass over the turns tells how much lies below each
prefix, and a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.sources.scratch import stored
from screenwise.operators.ids import ranks_within, running_within

#: Most turns (one more per conversation) below a prefix that is not burst.
CONTAINER_TURNS = 20_000
#: Conversation ids joined to one text before they are hashed.
IDS_PER_TEXT = 1000

_PART = 31
_MASK = (1 << _PART) - 1

_SWEPT = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string, parent string")


def _node(depth: Column, parts: list[Column]) -> Column:
    """Name of a prefix: its depth and four sums of 31 bits."""
    return F.concat_ws(".", depth, *[F.conv(p.bitwiseAND(_MASK).cast("string"), 10, 36) for p in parts])


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, the root included: the names of node and parent."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.substring(F.sha2(F.concat_ws(":", F.length(role), F.concat(role, text)), 256), 1, 32)
    told = ranks_within(
        turns.select("conv_id", "turn", said.alias("said"), F.length(text).alias("chars")),
        "conv_id", [F.col("turn").asc_nulls_first(), F.col("said")], "depth")
    one, two = F.xxhash64("depth", "said"), F.xxhash64("said", "depth", F.lit("other"))
    parts = {"a": one, "b": F.shiftright(one, _PART), "c": two, "d": F.shiftright(two, _PART)}
    parts = {n: p.bitwiseAND(_MASK) for n, p in parts.items()}
    told = running_within(told.drop("turn"), "conv_id", ["depth"], parts)
    told = told.select(
        "conv_id", F.col("depth").cast("int").alias("depth"), "said", "chars",
        _node(F.col("depth"), [F.col(n) for n in parts]).alias("node"),
        _node(F.col("depth") - 1, [F.col(n) - p for n, p in parts.items()]).alias("parent"))
    root = _node(F.lit(0), [F.lit(0).cast("long")] * 4)
    lengths = told.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    roots = conversations.join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).alias("depth"), F.lit("").alias("said"), F.lit(0).alias("chars"),
        root.alias("node"), F.lit(None).cast("string").alias("parent"),
        F.coalesce("turns", F.lit(0)).alias("turns"))
    return told.join(lengths, "conv_id").unionByName(roots)


class _Node:
    """A node while its container is swept."""

    __slots__ = ("conv", "depth", "chars", "up", "convs", "children", "leaves", "saved", "ends")

    def __init__(self, depth: int, chars: int, up: _Node | None):
        self.depth, self.chars, self.up = depth, chars, up
        self.conv = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.ends: list[int] = []


def sweep(suffixes: list[tuple[list[str], int, list[int]]], depth: int) -> list[_Node]:
    """All nodes of a container whose suffixes (turns, conversation, characters) begin at ``depth``."""
    suffixes.sort(key=lambda s: s[0])
    made: list[_Node] = []
    path: list[_Node] = []
    before: list[str] = []
    for said, conv, chars in suffixes:
        same = 0
        while same < len(before) and same < len(said) and before[same] == said[same]:
            same += 1
        del path[same:]
        for k in range(same, len(said)):
            path.append(_Node(depth + k, chars[k], path[-1] if path else None))
            made.append(path[-1])
        for node in path:
            node.convs += 1
            node.conv = conv if node.conv is None or conv < node.conv else node.conv
        path[-1].ends.append(conv)
        before = said
    for node in reversed(made):  # children come after their parent
        node.leaves = node.leaves or 1
        node.saved += (node.convs - 1) * node.chars
        if node.up:
            node.up.children += 1
            node.up.leaves += node.leaves
            node.up.saved += node.saved
    return made


def _digest(ids: Iterable[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def _sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by container, conversation and depth, to one row per node."""
    container, depth, parent = None, 0, None
    suffixes: list[tuple[list[str], int, list[int]]] = []

    def nodes() -> pa.RecordBatch:
        rows = [(n.conv, n.depth, n.up and n.up.conv, n.convs, n.children, n.leaves, n.saved,
                 _digest(n.ends), None if n.up else parent) for n in sweep(suffixes, depth)]
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.string(), pa.string()]
        names = [c.split()[0] for c in _SWEPT.split(", ")]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    for batch in batches:
        for top, conv, d, said, chars, up in zip(*(batch.column(c).to_pylist() for c in (
                "top", "conv_id", "depth", "said", "chars", "parent"))):
            if top != container:
                if suffixes:
                    yield nodes()
                container, depth, parent, suffixes = top, d, up, []
            if not suffixes or suffixes[-1][1] != conv:
                suffixes.append(([], conv, []))
            suffixes[-1][0].append(said)
            suffixes[-1][2].append(chars)
    if suffixes:
        yield nodes()


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of ids sorted by node and place, to one SHA-256 per node, read as a stream."""
    node, digest = None, None
    for batch in batches:
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                if digest:
                    yield pa.record_batch([[node], [digest.hexdigest()]], names=["node", "ends_sha256"])
                node, digest = name, hashlib.sha256()
            digest.update(ids.encode())
    if digest:
        yield pa.record_batch([[node], [digest.hexdigest()]], names=["node", "ends_sha256"])


def _ends_of_heads(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each head, however many they are."""
    ranked = ranks_within(ends, "node", [F.col("conv_id")], "place")
    texts = ranked.groupBy("node", F.floor((F.col("place") - 1) / IDS_PER_TEXT).alias("text")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (texts.repartition("node").sortWithinPartitions("node", "text")
            .select("node", "ids").mapInArrow(_hash_ends, "node string, ends_sha256 string"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None,
                      container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row per node, that is, per different sequence of first turns.

    ``turns`` has ``conv_id``, ``turn`` (any order column, null first), ``role``
    and ``text``; null role and text count as empty, and turns with the same
    number follow each other in a fixed order.  ``conversations`` (``conv_id``)
    adds conversations that have no turn.  Rows without ``conv_id`` belong to
    no conversation and are left out, other columns are ignored, repeated rows
    are repeated turns.  Without any conversation there is no node.

    A node is named by ``conv_id``, the smallest conversation that passes
    through it, and ``depth``; the root has depth 0.  ``parent_conv_id`` with
    ``depth`` - 1 names its parent.  ``n_convs`` counts the conversations that
    pass through, ``n_children`` the next nodes, ``n_leaves`` the childless nodes
    in the subtree.  ``saved_tokens`` is what storing shared turns once saves in
    the subtree, in characters.  ``ends_sha256`` hashes the ascending ids of the
    conversations that end at the node.
    """
    turns = turns.where("conv_id IS NOT NULL")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    steps = stored(_prefixes(turns, ids.distinct()), "prefixes")
    ends = F.col("turns") == F.col("depth")

    sizes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.first("parent").alias("parent"), F.first("chars").alias("chars"),
        F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("turns") - F.col("depth")).alias("below"))
    heads = stored(sizes.where(F.col("n_convs") + F.col("below") > container_turns), "heads")
    names = heads.select("node")

    # What is left of a conversation below the heads is at most one container long.
    top = F.min(F.struct("depth", "node")).over(Window.partitionBy("conv_id"))["node"]
    rest = steps.join(names, "node", "left_anti").withColumn("top", top)
    swept = stored(
        rest.select("top", "conv_id", "depth", "said", "chars", "parent").repartition("top")
        .sortWithinPartitions("top", "conv_id", "depth").mapInArrow(_sweep_containers, _SWEPT), "swept")
    if heads.isEmpty():
        return swept.drop("parent")

    tops = swept.where("parent IS NOT NULL")
    children = (tops.select("parent").unionAll(heads.select("parent").where("parent IS NOT NULL"))
                .groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")))
    heads = stored(heads.join(children, "node", "left").fillna(0, ["n_children"]), "counted_heads")

    # Every head and container puts its share on the path of its smallest conversation; a head's
    # subtree holds what lies at or below its depth on the paths that pass through it.
    shares = heads.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")).unionAll(
        tops.select("conv_id", F.col("depth") - 1, "n_leaves", "saved_tokens"))
    shares = shares.groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    paths = (steps.select("conv_id", "depth", "node").join(names, "node")
             .join(shares.select("conv_id").distinct(), "conv_id", "left_semi")
             .join(shares, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"]))
    below = running_within(paths, "conv_id", [F.col("depth").desc()],
                           {"n_leaves": F.col("leaves"), "saved_tokens": F.col("saved")})
    below = below.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"),
                                      F.sum("saved_tokens").alias("saved_tokens"))

    ended = _ends_of_heads(steps.where(ends).join(names, "node").select("node", "conv_id"))
    parents = heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (heads.join(below, "node").join(ended, "node", "left").join(parents, "parent", "left")
             .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
    lower = swept.withColumnRenamed("parent_conv_id", "inner").join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("inner", "parent_conv_id"))
    columns = [c for c in swept.columns if c != "parent"]
    return lower.select(*columns).unionByName(found.select(*columns))
