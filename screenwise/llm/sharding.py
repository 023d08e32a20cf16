"""Documents dealt to shards of nearly equal size, with equal texts kept together.

Groups of equal texts are indivisible.  Large groups are packed one by one;
small ones are first gathered, by the hash of their text, into bundles of about a
thousandth of a shard, so the number of things to pack depends on the number of
shards alone.  Packing is best-fit decreasing: the largest first, each into the
shard with the least room that still takes it.  The smallest capacity with which
the given number of shards suffices makes the shards nearly equal.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.sources.scratch import stored
from screenwise.operators.ids import ranks_within

#: Bundles of small groups per shard; groups larger than such a bundle are packed on their own.
PARTS_PER_SHARD = 1000


@dataclass
class _Room:
    """A shard in the tree: its room and number, and the subtrees with less and with more room."""

    key: tuple[int, int]
    less: _Room | None = None
    more: _Room | None = None
    height: int = field(default=1)


def _height(tree: _Room | None) -> int:
    return tree.height if tree else 0


def _balanced(tree: _Room) -> _Room:
    """The tree with its two sides at most one level apart."""
    lean = _height(tree.less) - _height(tree.more)
    if lean > 1:
        if _height(tree.less.less) < _height(tree.less.more):
            tree.less = _raised(tree.less, "more", "less")
        return _raised(tree, "less", "more")
    if lean < -1:
        if _height(tree.more.more) < _height(tree.more.less):
            tree.more = _raised(tree.more, "less", "more")
        return _raised(tree, "more", "less")
    tree.height = 1 + max(_height(tree.less), _height(tree.more))
    return tree


def _raised(tree: _Room, side: str, other: str) -> _Room:
    """The tree turned so that its ``side`` becomes the root."""
    top = getattr(tree, side)
    setattr(tree, side, getattr(top, other))
    tree.height = 1 + max(_height(tree.less), _height(tree.more))
    setattr(top, other, tree)
    top.height = 1 + max(_height(top.less), _height(top.more))
    return top


def _with(tree: _Room | None, key: tuple[int, int]) -> _Room:
    if tree is None:
        return _Room(key)
    if key < tree.key:
        tree.less = _with(tree.less, key)
    else:
        tree.more = _with(tree.more, key)
    return _balanced(tree)


def _without(tree: _Room, key: tuple[int, int]) -> _Room | None:
    if key < tree.key:
        tree.less = _without(tree.less, key)
    elif key > tree.key:
        tree.more = _without(tree.more, key)
    elif tree.less is None or tree.more is None:
        return tree.less or tree.more
    else:
        after = tree.more
        while after.less:
            after = after.less
        tree.key, tree.more = after.key, _without(tree.more, after.key)
    return _balanced(tree)


def _tightest(tree: _Room | None, size: int) -> tuple[int, int] | None:
    """The shard with the least room that takes ``size``."""
    found = None
    while tree:
        if tree.key[0] >= size:
            found, tree = tree.key, tree.less
        else:
            tree = tree.more
    return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Shard of each size (given in descending order), and the number of shards opened."""
    rooms, opened, shards = None, 0, []
    for size in sizes:
        found = _tightest(rooms, size)
        if found:
            rooms = _without(rooms, found)
        else:
            if size > capacity:
                raise ValueError("a group exceeds the capacity of a shard")
            found, opened = (capacity, opened), opened + 1
        rooms = _with(rooms, (found[0] - size, found[1]))
        shards.append(found[1])
    return shards, opened


def into_shards(sizes: list[int], shards: int) -> list[int]:
    """Shard of each size (given in descending order), with the least capacity that suffices.

    What exceeds an equal share gets a shard of its own, and the others share the rest.
    """
    alone, left = 0, sum(sizes)
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) >= left:
        left -= sizes[alone]
        alone += 1
    rest, free = sizes[alone:], shards - alone
    if not rest:
        return list(range(alone))
    low = max(-(-left // free), rest[0])
    high = low + rest[0]
    packed, used = best_fit_decreasing(rest, high)
    while used > free:
        high += rest[0]
        packed, used = best_fit_decreasing(rest, high)
    while low < high:
        middle = (low + high) // 2
        tried, used = best_fit_decreasing(rest, middle)
        if used <= free:
            packed, high = tried, middle
        else:
            low = middle + 1
    return [*range(alone), *(alone + s for s in packed)]


def sharded(docs: DataFrame, shards: int | None = None, capacity: int | None = None,
            overhead: int = 8) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Give either the number of ``shards``, which become nearly equal, or their
    ``capacity`` in bytes, of which as few as possible are opened; a group of
    equal texts beyond the capacity is then an error.  A size is the text in
    UTF-8 plus ``overhead``.  Slots number the rows of a shard from 0.

    Null texts are empty, and all empty texts are one group.  Repeated rows are
    dealt like any others, further columns are ignored, and an empty table gives
    no rows.  Only as many sizes as there are parts of shards reach the driver.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("same")), "sizes")
    total = rows.agg(F.sum("size")).first()[0]
    if total is None:
        return rows.drop("same").selectExpr("*", "0 AS shard", "0L AS slot")
    parts = PARTS_PER_SHARD * (shards or -(-total // capacity))
    large = total / parts
    groups = stored(rows.groupBy("same").agg(F.sum("size").alias("size")), "groups")
    bundle = F.pmod(F.xxhash64("same"), F.lit(parts))

    # Both lists hold at most ``parts`` rows.
    alone = groups.where(F.col("size") >= large).select("same", "size").collect()
    bundles = (groups.where(F.col("size") < large).groupBy(bundle.alias("bundle"))
               .agg(F.sum("size").alias("size")).collect())
    things = sorted([(-r["size"], 0, bytes(r["same"])) for r in alone] + [(-r["size"], 1, r["bundle"]) for r in bundles])
    sizes = [-t[0] for t in things]
    packed = into_shards(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)[0]

    def places(kind: int, column: str, type_: str) -> DataFrame:
        chosen = [(t[2], s) for t, s in zip(things, packed) if t[1] == kind]
        return F.broadcast(rows.sparkSession.createDataFrame(chosen, f"{column} {type_}, {column}_shard int"))

    dealt = (rows.withColumn("bundle", bundle).join(places(0, "same", "binary"), "same", "left")
             .join(places(1, "bundle", "long"), "bundle", "left")
             .withColumn("shard", F.coalesce("same_shard", "bundle_shard")))
    placed = ranks_within(dealt.select("doc_id", "size", "text_crc32", "shard"), "shard",
                          [F.col("doc_id"), F.col("text_crc32")], "slot")
    return placed.withColumn("slot", F.col("slot") - 1)
