"""Phrases whose words occur together more often than their parts suggest.

Counts come from depth-truncated suffix trees, built in groups of word prefixes:

1. Three passes mark the words, then pairs, then runs of three, that may be
   frequent enough.  A phrase can't be more frequent than the runs inside it.
2. From every word on, the text is read as far as it may be part of a frequent
   phrase, at most one maximal phrase long.  Equal suffixes are added up, first
   within each task; there is at most one per core, since each sends its own count
   of every suffix that it meets.
3. Suffixes are grouped by their first word, or by more words where too many
   suffixes share it.  A task sorts those of its groups and sweeps over them:
   the total of a leaf counts for every node above it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise.llm import textarrays as ta
from screenwise.sources.scratch import stored

#: Length of the runs that are marked before suffixes are read.
MARKED_WORDS = 3
#: Places for the marks of each length, as a power of two.  A shared place only keeps more suffixes
#: than needed, so far larger collections want more places, at an eighth of a byte each.
MARK_BITS = 25
#: Different suffixes below one prefix before it is lengthened by a word.
SUFFIXES_PER_PREFIX = 50_000
#: What a task holds before it passes counts on: places of runs, and different suffixes.
HELD_PLACES = 8_000_000
HELD_SUFFIXES = 500_000

#: Bytes as they are compared: a-z for A-Z, line feed for whatever ends a piece, space for tab.
_NORMAL = ta.LOWER.copy()
_NORMAL[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A
_NORMAL[0x09] = 0x20

_U = np.uint64


class _Words:
    """The words of some texts: places, 64-bit hashes, and which are followed by another in their piece."""

    def __init__(self, texts: ta.Texts, seeds: np.ndarray):
        self.texts = ta.Texts(_NORMAL[texts.data], texts.offsets)
        self.starts, self.ends, self.owner = self.texts.words()
        self.running = self.texts.running()
        self.seed = seeds[self.owner]
        self.hashes = ta.span_hashes(self.running, self.starts, self.ends) + self.seed
        breaks = np.append(0, np.cumsum(self.texts.data == 0x0A))
        self.followed = np.zeros(len(self.starts), dtype=bool)
        if len(self.starts):
            self.followed[:-1] = ((self.owner[1:] == self.owner[:-1])
                                  & (breaks[self.starts[1:]] == breaks[self.ends[:-1]]))

    def places(self, n: int) -> np.ndarray:
        """For each word, the place of the mark of the ``n`` words from it on."""
        key = self.hashes
        for k in range(1, n):
            key = key * _U(3) + ta.mixed(np.roll(self.hashes, -k))
        return ta.mixed(key) >> _U(64 - MARK_BITS)

    def likely(self, marks: list[np.ndarray], longest: int) -> Iterator[np.ndarray]:
        """For runs of 1, 2, ... words: from which words on one may be frequent.

        All shorter runs inside must be marked, as must the run itself where ``marks`` reach so far.
        """
        here = np.ones(len(self.starts), dtype=bool)
        for n in range(1, longest + 1):
            if n > 1:
                here = here & np.roll(here, -1) & self.followed
            if n <= len(marks):
                here = here & _marked(marks[n - 1], self.places(n))
            yield here


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, _Words]]:
    """Groups (languages), the group of each text, and the words, for slices of bounded size."""
    for batch in batches:
        for at, texts in ta.slices(batch.column("text")):
            coded = batch.column("lang").slice(at, len(texts)).dictionary_encode()
            names = coded.dictionary.to_pylist()
            group = coded.indices.to_numpy()
            data = ta.texts_of(names)
            # Mixed once more, so that word "a" of group "b" differs from word "b" of group "a".
            seeds = ta.mixed(ta.span_hashes(data.running(), data.offsets[:-1], data.offsets[1:]))
            yield names, group, _Words(texts, seeds[group])


def _marked(marks: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (marks[places >> _U(3)] >> (places & _U(7)).astype(np.uint8)) & 1 == 1


def _frequent(docs: DataFrame, least: int, marks: list[np.ndarray]) -> np.ndarray:
    """One bit per place, set for runs that may occur ``least`` times, one word longer than those of ``marks``.

    Counts travel in blocks of places, each at most ``least``, so a place costs a few bytes per task.
    """
    count = np.min_scalar_type(least)

    def blocks(places: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(places), return_counts=True)
        first = np.flatnonzero(np.append(True, keys[1:] >> 16 != keys[:-1] >> 16)) if len(keys) else []
        low, n = keys.astype(np.uint16), np.minimum(n, least).astype(count)
        cuts = list(zip(first, [*first[1:], len(keys)]))
        return pa.record_batch(
            [pa.array([int(keys[i] >> 16) for i, _ in cuts], pa.int32()),
             pa.array([low[i:j].tobytes() for i, j in cuts], pa.binary()),
             pa.array([n[i:j].tobytes() for i, j in cuts], pa.binary())], names=["block", "places", "n"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, _, found in _slices(batches):
            *_, likely = found.likely(marks, len(marks) + 1)
            places = found.places(len(marks) + 1)[likely]
            held.append(places.astype(np.uint32))
            size += len(places)
            if size > HELD_PLACES:
                yield blocks(held)
                held, size = [], 0
        if held:
            yield blocks(held)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, places, n in zip(*(c.to_pylist() for c in batch.columns)):
                total = totals.setdefault(block, np.zeros(1 << 16, dtype=np.int64))
                total[np.frombuffer(places, np.uint16)] += np.frombuffer(n, count)
        if totals:
            yield pa.record_batch(
                [pa.array(list(totals), pa.int32()),
                 pa.array([np.packbits(t >= least, bitorder="little").tobytes() for t in totals.values()], pa.binary())],
                names=["block", "marks"])

    counted = docs.mapInArrow(tally, "block int, places binary, n binary").repartition("block")
    bits = np.zeros((1 << MARK_BITS - 16, 1 << 13), dtype=np.uint8)
    for row in counted.mapInArrow(sums, "block int, marks binary").collect():  # 4 MB at most
        bits[row["block"]] = np.frombuffer(row["marks"], np.uint8)
    return bits.ravel()


def _suffixes(docs: DataFrame, marks: list[np.ndarray], depth: int) -> DataFrame:
    """``lang``, ``suffix`` and ``n``: what follows each place of the texts, as far as it may be frequent.

    The empty suffix counts all words of a language.  A suffix has a row for each task that met it.
    """
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        spans: dict[int | str, tuple[str, bytes]] = {}

        def found_so_far() -> pa.RecordBatch:
            langs, suffixes = zip(*spans.values()) if spans else ((), ())
            batch = pa.record_batch(
                [pa.array(langs, pa.string()), pa.array(suffixes, pa.binary()).cast(pa.string()),
                 pa.array([counts[s] for s in spans], pa.int64())], names=["lang", "suffix", "n"])
            counts.clear()
            spans.clear()
            return batch

        for names, group, found in _slices(batches):
            words = sum(here.astype(int) for here in found.likely(sent.value, depth))
            first = np.flatnonzero(words)
            begin, end = found.starts[first], found.ends[first + words[first] - 1]
            same = ta.span_hashes(found.running, begin, end) + found.seed[first]
            same, at, n = np.unique(same, return_index=True, return_counts=True)
            data = found.texts.data.tobytes()
            lang = group[found.owner[first[at]]].tolist()
            for s, k, a, b, g in zip(same.tolist(), n.tolist(), begin[at].tolist(), end[at].tolist(), lang):
                if s not in spans:
                    spans[s] = names[g], b" ".join(data[a:b].split())
                counts[s] += k
            for name, k in zip(names, np.bincount(group[found.owner], minlength=len(names)).tolist()):
                spans[name] = name, b""
                counts[name] += k
            if len(spans) > HELD_SUFFIXES:
                yield found_so_far()
        yield found_so_far()

    return docs.coalesce(context.defaultParallelism).mapInArrow(run, "lang string, suffix string, n long")


def _with_prefix_lengths(suffixes: DataFrame, depth: int, limit: int) -> DataFrame:
    """Add ``long``: the fewest first words that at most ``limit`` different suffixes share."""
    out = suffixes.withColumn("long", F.lit(1))
    for k in range(1, depth):
        prefix = F.substring_index("suffix", " ", k)
        crowded = stored(
            out.where(F.col("long") == k).groupBy("lang", prefix.alias("prefix")).count()
            .where(F.col("count") > limit).select(F.col("lang").alias("_lang"), "prefix"), "crowded")
        if crowded.isEmpty():
            break
        out = out.join(crowded, (F.col("lang") == F.col("_lang")) & (prefix == F.col("prefix")), "left").select(
            "lang", "suffix", "n", F.when(F.col("_lang").isNotNull(), k + 1).otherwise(F.col("long")).alias("long"))
    return out


def _counts(suffixes: DataFrame, least: int, depth: int, limit: int) -> DataFrame:
    """``lang``, ``words`` and ``f`` of every run of at most ``depth`` words found ``least`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, path, totals, whole = None, [], [], 0
        out: list[tuple[str, list[str], int]] = []

        def close(to: int) -> None:
            while len(path) > to:
                total = totals.pop()
                # Nodes above the group's prefix go on in other groups.
                if total >= least or len(path) < whole:
                    out.append((lang, path.copy(), total))
                path.pop()
                if totals:
                    totals[-1] += total

        def found() -> pa.RecordBatch:
            langs, words, f = zip(*out) if out else ((), (), ())
            return pa.record_batch([pa.array(langs, pa.string()), pa.array(words, pa.list_(pa.string())),
                                    pa.array(f, pa.int64())], names=["lang", "words", "f"])

        for batch in batches:
            for here, words, n, long in zip(*(batch.column(c).to_pylist() for c in ("lang", "words", "n", "long"))):
                same = 0
                if here == lang and long == whole and words[:long] == path[:long]:
                    while same < min(len(path), len(words)) and path[same] == words[same]:
                        same += 1
                close(same)
                lang, whole = here, long
                path += words[same:]
                totals += [0] * (len(words) - same)
                totals[-1] += n
            yield found()
            out.clear()
        close(0)
        yield found()

    grouped = _with_prefix_lengths(suffixes, depth, limit).repartition(
        "lang", F.expr("substring_index(suffix, ' ', long)")).select("lang", F.split("suffix", " ").alias("words"), "n", "long")
    counted = grouped.sortWithinPartitions("lang", "long", "words").mapInArrow(
        run, "lang string, words array<string>, f long")
    return counted.groupBy("lang", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000,
                 contained: int = 100, suffixes_per_prefix: int = SUFFIXES_PER_PREFIX) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    ``docs`` has ``text`` and ``lang``; a null text is empty and a null language
    ``und``.  Repeated rows count again, other columns are ignored, and without
    words there is no phrase.  A-Z count as a-z; words are separated by spaces
    and tabs, and no phrase goes across ``.,;:!?`` or a line end.

    Phrases have two to ``longest`` words and occur at least ``least`` times.
    Cutting one in two gives the parts' counts ``l`` and ``r``; its ``score`` is
    1000 * a * n / (l * r), rounded down, for the cut with the lowest one (the
    earliest of equal ones), where ``a`` counts the phrase and ``n`` all words of
    the language.  A phrase inside a longer one that reaches ``contained`` percent
    of its count is left out.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    marks: list[np.ndarray] = []
    for _ in range(min(MARKED_WORDS, longest)):
        marks.append(_frequent(docs, least, marks))
    suffixes = stored(
        _suffixes(docs, marks, longest).groupBy("lang", "suffix").agg(F.sum("n").alias("n")), "suffixes")
    totals = suffixes.where("suffix = ''").select("lang", "n")
    found = stored(_counts(suffixes.where("suffix <> ''"), least, longest, suffixes_per_prefix), "phrase_counts")

    phrases = found.where(F.size("words") > 1).withColumnRenamed("f", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*", F.slice("words", 1, F.col("k")).alias("first"),
        F.slice("words", F.col("k") + 1, F.size("words")).alias("rest"))
    for side, count in (("first", "l"), ("rest", "r")):
        part = found.select("lang", F.col("words").alias(side), F.col("f").alias(count))
        cuts = cuts.join(part, ["lang", side])
    # Decimals keep the products exact beyond 64 bits.
    scored = cuts.join(totals, "lang").withColumn("score", F.expr(
        "(CAST(1000 * CAST(a AS DECIMAL(19, 0)) AS DECIMAL(22, 0)) * CAST(n AS DECIMAL(18, 0)))"
        " DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"))
    scored = scored.groupBy("lang", "words").agg(
        F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "words", "cut.*")

    inner = phrases.where(F.size("words") > 2).select("lang", F.col("a").alias("longer"), "words", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), w -> "
        "transform(sequence(1, size(words) - w + 1), s -> slice(words, s, w))))")).alias("part"))
    inner = inner.groupBy("lang", F.col("part").alias("words")).agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * contained))
    kept = kept.withColumn("phrase", F.array_join("words", " "))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
