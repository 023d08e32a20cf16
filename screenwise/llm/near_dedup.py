"""Near duplicates by MinHash with tensored banding.

A table key of 2k min-hashes would need 2k new hashes for each of L tables.
Here a text gets only a few collections of k min-hashes, and every pair of
collections makes one table key: 12 collections give 66 tables from 36
hashes.  There are as many collections as the least similarity of a link
needs: two texts with just this similarity miss all tables with a probability
of 0.0002 (12 collections for 0.85, 16 for 0.80), and less the more similar
they are.

Texts that share a table key are not compared pair by pair.  Within a bucket
every text is tied to one member only, if their min-hashes are fairly alike;
the ties form clusters that keep similar texts together.  A cluster's shingle
sets then meet in one task (very large clusters: every two of its parts do),
which confirms links on the full sets and returns a spanning forest of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.llm import textarrays as ta
from screenwise.operators.components import components
from screenwise.sources.scratch import stored

HASHES = 3
#: Probability up to which two texts that are just similar enough may miss all tables.
MISSED = 0.00025
#: Distinct shingles that one comparing task holds of each part of a cluster.
UNIT_SHINGLES = 2_000_000
#: Share of equal min-hashes that ties a text to the bucket's chosen member.
TIED = 7 / 18
#: Different orders by which buckets choose a member.
ORDERS = 8

_U = np.uint64
_STEP = _U(0xD6E8FEB86659FD93)

SIGNATURE = ("doc_id long, n_shingles long, set_a long, set_b long, "
             "parts array<long>, minhashes array<int>")


def collections_for(percent: int) -> int:
    """Collections that find a link of ``percent`` hundredths but for a probability of ``MISSED``."""
    if percent <= 0:
        raise ValueError("percent must be positive")
    equal, n = (percent / 100) ** HASHES, 2
    while (1 - equal) ** n + n * equal * (1 - equal) ** (n - 1) > MISSED:
        n += 1
    return n


def shingle_sets(texts: ta.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text end to end, and the offset of each text.

    A-Z count as a-z.  A text of fewer words than ``width`` has one shingle,
    the whole sequence; a text without words has none.
    """
    texts = texts.lowered()
    starts, ends, owner = texts.words()
    words = ta.span_hashes(texts.running(), starts, ends)
    rolled = words.copy()
    for k in range(1, width):
        rolled[:len(words) - k] = rolled[:len(words) - k] * _STEP + words[k:]
    rolled = ta.mixed(rolled)
    firsts = np.searchsorted(owner, np.arange(len(texts) + 1))
    sets, sizes = [], np.zeros(len(texts) + 1, dtype=np.int64)
    for i in np.flatnonzero(np.diff(firsts)):
        a, b = firsts[i], firsts[i + 1]
        if b - a >= width:
            one = np.sort(rolled[a:b - width + 1])
            one = one[np.concatenate(([True], one[1:] != one[:-1]))]
        else:
            whole = _U(b - a)
            for w in words[a:b]:
                whole = np.add(np.multiply(whole, _STEP, dtype=np.uint64), w, dtype=np.uint64)
            one = ta.mixed(np.array([whole], dtype=np.uint64))
        sets.append(one)
        sizes[i + 1] = len(one)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)


def _signatures(width: int, collections: int):
    keys = ta.mixed(np.arange(1, 2 * collections * HASHES + 1, dtype=np.uint64)) | _U(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in ta.slices(batch.column(1)):
                values, offsets = shingle_sets(texts, width)
                sizes = np.diff(offsets)
                ids = batch.column(0).slice(at, len(texts))
                some = np.flatnonzero(sizes)
                begin = offsets[:-1][some]
                least = np.zeros((len(texts), collections * HASHES), dtype=np.uint64)
                sums = np.zeros((2, len(texts)), dtype=np.uint64)
                if len(some):
                    for k in range(collections * HASHES):
                        least[some, k] = np.minimum.reduceat(
                            (values ^ keys[2 * k]) * keys[2 * k + 1], begin)
                    for k in range(2):
                        sums[k, some] = np.add.reduceat(ta.mixed(values + keys[k]), begin)
                least = ta.mixed(least)
                parts = np.zeros((len(texts), collections), dtype=np.uint64)
                for k in range(HASHES):
                    parts = parts * _STEP + least[:, k::HASHES]
                empty = sizes == 0
                yield pa.record_batch([
                    ids.cast(pa.int64()), pa.array(sizes),
                    pa.array(sums[0].view(np.int64), mask=empty),
                    pa.array(sums[1].view(np.int64), mask=empty),
                    _lists(parts.view(np.int64)),
                    _lists((least >> _U(32)).astype(np.uint32).view(np.int32)),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "parts", "minhashes"])
    return run


def _lists(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def linked_pairs(values: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """A spanning forest of the links between sets: rows of two set numbers.

    Sets are linked when ``100 * common >= percent * union``.  Each set is
    held against all others through the shingles they share, except the
    members of the component that the best-connected set belongs to: every
    pair with a set outside it is checked, and the pairs inside cannot change
    the components.
    """
    sizes = np.diff(offsets)
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, bool)
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(ranked)))
    which = np.empty(len(values), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    holders = owner[order]
    often = count[which]
    weight = np.bincount(owner, weights=often - 1, minlength=n)
    label = np.arange(n)
    main, links = -1, []
    for x in np.argsort(-weight, kind="stable"):
        if weight[x] == 0:
            break
        if label[x] == main:
            continue
        mine = slice(offsets[x], offsets[x + 1])
        shared = which[mine][often[mine] > 1]
        lengths = count[shared]
        at = np.repeat(begin[shared] - np.cumsum(lengths) + lengths, lengths)
        common = np.bincount(holders[at + np.arange(len(at))], minlength=n)
        near = 100 * common >= percent * (sizes[x] + sizes - common)
        near &= label != label[x]
        if near.any():
            others = np.unique(label[near], return_index=True)
            links += [(x, np.flatnonzero(near)[i]) for i in others[1]]
            label[np.isin(label, others[0])] = label[x]
            if main in others[0]:
                main = label[x]
        if main < 0:
            main = label[x]
    return np.array(links, dtype=np.int64).reshape(-1, 2)


def _confirm(width: int, percent: int):
    def run(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        sets, sizes = [], [np.zeros(1, dtype=np.int64)]
        for chunk in group.column("text").chunks:
            for _, texts in ta.slices(chunk):
                values, offsets = shingle_sets(texts, width)
                sets.append(values)
                sizes.append(np.diff(offsets))
        pairs = linked_pairs(np.concatenate(sets), np.cumsum(np.concatenate(sizes)), percent)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return run


def _clusters(texts: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of texts that may have a link, from their signatures."""
    parts = texts.select("doc_id", F.posexplode("parts").alias("c", "part"))
    common = stored(parts.groupBy("c", "part").count().where("count > 1").drop("count"), "parts")
    shared = parts.join(common, ["c", "part"], "left_semi").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("c", "part"))).alias("s")).where(F.size("s") > 1)
    keys = F.flatten(F.transform("s", lambda x, i: F.transform(
        F.slice("s", i + 2, F.size("s")),
        lambda y: F.xxhash64(x["c"], x["part"], y["c"], y["part"]))))
    rows = stored(shared.select("doc_id", F.explode(keys).alias("key")), "table_keys")
    # Buckets choose by a few different orders: a poor choice in one is made up for in another,
    # and the members of a large group still meet the same few texts in all tables.
    turn = F.xxhash64(F.pmod("key", F.lit(ORDERS)))
    mark = F.col("doc_id").bitwiseXOR(turn)
    buckets = stored(rows.groupBy("key").agg(
        F.min(mark).alias("chosen"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "buckets")
    ties = rows.join(buckets, "key").select(
        F.col("doc_id").alias("a"), F.col("chosen").bitwiseXOR(turn).alias("b"))
    ties = stored(ties.where("a <> b").distinct(), "ties")
    left = texts.select(F.col("doc_id").alias("a"), F.col("minhashes").alias("of_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("minhashes").alias("of_b"))
    equal = F.size(F.filter(F.zip_with("of_a", "of_b", lambda x, y: x == y), lambda e: e))
    return components(ties.join(left, "a").join(right, "b").where(
        equal >= min(TIED, percent / 200) * F.size("of_a")))


def _units(clusters: DataFrame, texts: DataFrame) -> DataFrame:
    """Deal clusters out to comparing tasks: ``doc_id`` and the task's ``unit``, ``i``, ``j``.

    Small clusters share a task.  A cluster too large for one task is cut into
    parts, and every two parts meet in one.
    """
    sized = stored(clusters.join(texts.select(F.col("doc_id").alias("node"), "n_shingles"), "node"),
                   "clusters")
    totals = stored(sized.groupBy("component").agg(F.sum("n_shingles").alias("total")), "totals")
    everything = totals.agg(F.sum("total")).first()[0] or 0
    tasks = everything // UNIT_SHINGLES + 1
    parts = F.ceil(F.col("total") / UNIT_SHINGLES)
    mine = F.pmod(F.xxhash64("node"), F.col("parts"))
    return sized.join(totals, "component").withColumn("parts", parts).select(
        F.col("node").alias("doc_id"),
        F.when(F.col("parts") > 1, F.col("component")).otherwise(
            -1 - F.pmod(F.xxhash64("component"), F.lit(tasks))).alias("unit"),
        F.when(F.col("parts") > 1, mine).otherwise(0).alias("mine"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("k"),
    ).select("doc_id", "unit", F.least("mine", "k").alias("i"), F.greatest("mine", "k").alias("j"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles have at
    least ``percent`` hundredths of their union in common; ``component_id`` is
    the smallest id reachable over links.  Texts without words, null texts
    included, are linked with nothing.  Repeated rows give repeated result
    rows; other columns are ignored, an empty table gives an empty result.
    A low ``percent`` is costly: the tables are 66 for 85, 120 for 80 and 351 for 70.
    """
    plain = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    signed = stored(plain.mapInArrow(_signatures(width, collections_for(percent)), SIGNATURE), "signatures")
    # Equal sets are one text from here on, under their smallest id.
    texts = stored(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("parts").alias("parts"), F.first("minhashes").alias("minhashes")), "texts")
    units = stored(_units(_clusters(texts, percent), texts), "units")
    links = units.join(plain, "doc_id").groupBy(
        "unit", "i", "j").applyInArrow(_confirm(width, percent), "a long, b long")
    joined = components(links).select(F.col("node").alias("doc_id"), "component")
    labels = stored(texts.join(joined, "doc_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("component")), "labels")
    component = F.coalesce("component", "doc_id")
    return signed.join(labels, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates stays, the one with the smallest id."""
    dropped = near_duplicates(docs, width, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
