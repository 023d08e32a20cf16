"""Passages of a benchmark inside documents, found by SimHash.

A benchmark item of n words is held against windows of n words.  Each window
has a 64-bit fingerprint in which every shingle of five words votes on every
bit; fingerprints within a fixed number of differing bits agree in at least
one of as many blocks plus one, so a join on blocks misses none.  The exact
weighted similarity of the shingles then decides.

A window that shares no shingle with any item cannot be similar to one.  So
windows are only laid where a document has a shingle of the benchmark, in the
alignment that this shingle suggests, and only held against its items.  About
one passage in 3000 that is just similar enough is missed, since a better window
begins between two suggested ones, and as many by the limit on differing bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.sources.scratch import stored

SHINGLE_WORDS = 5
#: Fingerprints of similar windows differ in fewer bits (similarity 0.8: 9 on average, deviation 3).
RADIUS = 20
#: Rows of the benchmark's shingle table up to which every executor gets a copy (16 bytes a row).
BROADCAST_ROWS = 2_000_000


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; null has none."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(found, lambda w: w != "")


def shingles_of(text: Column) -> Column:
    """The hash of every run of five words, in order; fewer words have none."""
    def runs(words: Column) -> Column:
        last = F.size(words) - SHINGLE_WORDS
        return F.when(last >= 0, F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]),
        )).otherwise(F.array().cast("array<bigint>"))

    # As the one element of an array the words are worked out once, not for every run.
    return F.get(F.transform(F.array(words_of(text)), runs), F.lit(0))


def _numbered(shingles: Column) -> Column:
    """Make repeats different, so that a set holds each shingle as often as it occurs."""
    return F.transform(shingles, lambda h, i: F.xxhash64(
        h, F.size(F.filter(F.slice(shingles, 1, i), lambda earlier: earlier == h))))


def fingerprint(shingles: Column) -> Column:
    """SimHash: each bit as most shingles have it."""
    def bit(b: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda total, h: total + F.when(
            F.getbit(h, b) == 1, 1).otherwise(-1))
        return F.when(votes > 0, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(
            F.lit(0).cast("long"))
    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"),
                       lambda total, x: total.bitwiseOR(x))


def _blocks(mark: Column) -> Column:
    """The fingerprint in RADIUS + 1 blocks of bits, as (number, value)."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(mark, a).bitwiseAND(
            F.lit((1 << (b - a)) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per document and item found in it: ``doc_id``, ``item_id``, ``start``, ``similarity``.

    ``start`` is the first word of the most similar window.  The similarity is
    that of the shingles with their numbers of occurrences as weights: the sum
    of the smaller over the sum of the larger ones.  Items of fewer than five
    words, null ones included, are found nowhere: so short a phrase is common
    language.  Repeated rows of either table and further columns change
    nothing; an empty table gives an empty result.
    """
    items = stored(benchmark.select("item_id", shingles_of(F.col("text")).alias("of_item")).where(
        F.size("of_item") > 0).distinct().withColumn("n", F.size("of_item") + SHINGLE_WORDS - 1), "items")
    places = stored(items.select("item_id", "n", F.posexplode("of_item").alias("offset", "shingle")).distinct(), "places")
    shared = places.select("shingle").distinct()
    if places.count() <= BROADCAST_ROWS:
        shared, places = F.broadcast(shared), F.broadcast(places)
    texts = docs.select("doc_id", "text")
    met = stored(texts.select("doc_id", F.posexplode(shingles_of(F.col("text"))).alias(
        "at", "shingle")).join(shared, "shingle", "left_semi"), "met")
    # Which items a window is held against: those it shares a shingle with.
    likely = stored(met.join(places, "shingle").select(
        "doc_id", "item_id", "n", (F.col("at") - F.col("offset")).alias("start")).distinct(), "likely")
    windows = likely.select("doc_id", "n", "start").distinct()

    # A window reaching over an end of the document is moved inside.
    cut = F.slice("shingles", F.greatest(F.lit(0), F.least("start", F.size("shingles") - (F.col("n") - 4))) + 1,
                  F.col("n") - 4)
    suspects = stored(texts.join(windows.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", shingles_of(F.col("text")).alias("shingles")).distinct(), "suspects")
    laid = windows.join(suspects, "doc_id").select("doc_id", "n", "start", cut.alias("of_window"))
    marked = stored(laid.withColumn("mark", fingerprint(F.col("of_window"))), "marked")
    known = items.withColumn("item_mark", fingerprint(F.col("of_item")))
    left = likely.join(marked.select("doc_id", "n", "start", "mark"), ["doc_id", "n", "start"]).select(
        "doc_id", "item_id", "n", "start", "mark", F.inline(_blocks(F.col("mark"))))
    right = known.select("item_id", "n", "item_mark", F.inline(_blocks(F.col("item_mark"))))
    near = left.join(right, ["item_id", "n", "block", "value"]).where(
        F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) <= RADIUS,
    ).select("doc_id", "n", "start", "item_id").distinct()
    pairs = near.join(marked, ["doc_id", "n", "start"]).join(items, ["item_id", "n"])
    a, b = _numbered(F.col("of_window")), _numbered(F.col("of_item"))
    alike = F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
    return pairs.select("doc_id", "item_id", F.greatest("start", F.lit(0)).alias("start"), alike.alias(
        "similarity")).where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    found = benchmark_passages(docs, benchmark, similarity).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
