"""Exact duplicates by deterministic block naming.

A text is cut into blocks of fixed size.  Equal blocks get the same integer
name and different blocks different names; then adjacent pairs of names are
named the same way, level by level, until one name is left per document.
Two documents of as many blocks have the same final name exactly when their
texts are equal, whatever the hash function does.

Names are given in parallel without one global sort: a block falls into one
of 2^56 buckets by its hash, and its name is the bucket followed by its place
in the sorted order of the bucket's different blocks.  A bucket with several
different blocks is very rare, so only those few are sorted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.sources.scratch import stored

#: Bytes per block, and the low bits of a name kept for the place in its bucket.
BLOCK_BYTES = 2048
PLACE_BITS = 8


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for code in range(0x09, 0x0E):
        text = F.replace(text, F.lit(chr(code)), F.lit(" "))
    return _once(text, lambda t: F.when(F.contains(t, F.lit("  ")), F.regexp_replace(t, " +", " ")).otherwise(t))


def _bucket(*parts: Column, bits: int = 64 - PLACE_BITS) -> Column:
    kept = F.shiftright(F.xxhash64(*parts), 64 - bits)
    return F.shiftleft(kept, PLACE_BITS)


def named(items: DataFrame, keys: list[str], bits: int = 64 - PLACE_BITS) -> DataFrame:
    """Add ``name``: equal for rows that agree in ``keys``, different otherwise.

    ``bits`` sets the number of buckets.  More than 256 different items in one
    bucket stop the job instead of sharing a name.
    """
    items = items.withColumn("_bucket", _bucket(*[F.col(k) for k in keys], bits=bits))
    different = items.select("_bucket", *keys).distinct()
    crowded = different.groupBy("_bucket").count().where("count > 1").select("_bucket")
    crowded = stored(crowded, "crowded_buckets")
    in_order = Window.partitionBy("_bucket").orderBy(*keys)
    places = stored(
        different.join(crowded, "_bucket", "left_semi")
        .withColumn("_place", F.row_number().over(in_order) - 1)
        if not crowded.isEmpty() else different.limit(0).withColumn("_place", F.lit(0)),
        "places")
    place = F.coalesce("_place", F.lit(0))
    full = F.raise_error(F.lit("a bucket holds more than 256 different items; use more bits"))
    name = F.col("_bucket") + F.when(place < 1 << PLACE_BITS, place).otherwise(full.cast("int"))
    same = [F.col(f"i.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]
    joined = items.alias("i").join(
        places.alias("p"), [F.col("i._bucket") == F.col("p._bucket"), *same], "left")
    kept = [F.col(f"i.{c}") for c in items.columns if c != "_bucket"]
    return joined.select(*kept, F.col("i._bucket"), "_place").withColumn("name", name).drop(
        "_bucket", "_place")


def document_names(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   block_bytes: int = BLOCK_BYTES, bits: int = 64 - PLACE_BITS) -> DataFrame:
    """One row per document: its id, ``n_blocks`` and its ``name``."""
    def cut(whole: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length(whole) - 1) / block_bytes).cast("int"))),
            lambda i: F.substring(whole, i * block_bytes + 1, F.lit(block_bytes)))

    whole = normalised(F.col(text_column)).cast("binary")
    blocks = docs.select(F.col(id_column).alias("id"), _once(whole, cut).alias("blocks")).select(
        "id", F.size("blocks").alias("n_blocks"), F.posexplode("blocks").alias("at", "block"))
    level = stored(named(blocks, ["block"], bits).select("id", "n_blocks", "at", "name"),
                   "names")
    finished = level.where("n_blocks = 1")
    width = 1
    longer = level.where("n_blocks > 1")
    longest = longer.agg(F.max("n_blocks")).first()[0] or 1
    while width < longest:
        half = F.shiftright("at", 1)
        pairs = longer.groupBy("id", "n_blocks", half.alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("right"))
        level = stored(named(pairs, ["left", "right"], bits).select(
            "id", "n_blocks", "at", "name"), "names")
        width *= 2
        finished = finished.unionByName(level.where(
            (F.col("n_blocks") <= width) & (F.col("n_blocks") > width // 2)))
        longer = level.where(F.col("n_blocks") > width)
    return finished.select("id", "n_blocks", "name")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     block_bytes: int = BLOCK_BYTES, bits: int = 64 - PLACE_BITS) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id`` (smallest id with that text), ``group_size``, ``kept``.

    Null and white-space-only texts follow the same rule as any other: null is
    empty, and " " is a text of one space.  Rows that repeat an id with the same
    text are one document.  Other columns of ``docs`` are ignored, an empty table
    gives an empty result.
    """
    names = document_names(docs, id_column, text_column, block_bytes, bits)
    members = stored(names.distinct(), "members")
    # Written first, so that the join below deals out both sides and can split a large group.
    groups = stored(members.groupBy("n_blocks", "name").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "groups")
    return members.join(groups, ["n_blocks", "name"]).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay: of equal texts, the one with the smallest ``doc_id``."""
    dropped = duplicate_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
