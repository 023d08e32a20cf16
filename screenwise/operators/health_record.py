"""Results of all tests per person: the latest of each, and how they move over time.

Every fact row is turned into one row per test with a result, so one pass over
each fact table serves all of its tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.functions.expressions import live
from screenwise.operators.ids import previous_within
from screenwise.operators.scopes import ALL_TESTS, TEST_FACT, label_column
from screenwise.sources.tables import Tables

NOT_DONE = "NOT DONE"
#: Fact rows that one task sorts; each holds up to ten results.
ROWS_PER_TASK = 500_000


def _partitions(db: Tables) -> int:
    """As many tasks as keep what each sorts small, however many fact rows there are."""
    rows = sum(db.table(fact).count() for fact in dict.fromkeys(TEST_FACT.values()))
    return max(int(db.spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def known_results(db: Tables, partitions: int) -> list[DataFrame]:
    """``client_id``, ``share``, ``test``, ``id``, ``posted_on`` and ``result`` of live rows, per fact table.

    Copies of a row count once.  A result is the trimmed title of the row's
    label; empty titles and 'NOT DONE' are none.  Rows lie in ``partitions`` by
    person and ``share``, so a person with very many rows is in many tasks.
    """
    titles = db.result_labels.select("test", F.col("id").alias("label"), F.trim("title").alias("result")).where(
        (F.col("result") != "") & (F.col("result") != NOT_DONE))
    found = []
    for fact in dict.fromkeys(TEST_FACT.values()):
        tests = [t for t in ALL_TESTS if TEST_FACT[t] == fact]
        rows = db.table(fact).where(live()).where("client_id IS NOT NULL")
        kept = ["client_id", "id", "posted_on", *map(label_column, tests)]
        # All other columns in one number, with their nulls, so that copies meet in narrow rows.
        others = [c for c in rows.columns if c not in kept]
        rest = F.xxhash64(*others, F.array(*[F.col(c).isNull() for c in others]))
        share = F.pmod(F.xxhash64("id"), F.lit(partitions))
        rows = rows.select(*kept, rest.alias("_rest"), share.alias("share")).repartition(
            partitions, "client_id", "share").distinct()
        per_test = F.explode(F.array(*[
            F.struct(F.lit(t).alias("test"), F.col(label_column(t)).cast("bigint").alias("label")) for t in tests]))
        found.append(rows.select("client_id", "share", "id", "posted_on", per_test.alias("r")).select(
            "client_id", "share", "id", "posted_on", "r.*").where("label IS NOT NULL").join(
            titles, ["test", "label"]).drop("label"))
    return found


def _of_live_persons(found: DataFrame, db: Tables) -> DataFrame:
    """Only live persons' rows; to be used when each person has few rows left."""
    return found.join(db.persons.where(live()).select(F.col("id").alias("client_id")), "client_id", "left_semi")


def latest_test_results(db: Tables) -> DataFrame:
    """The latest result of each test per live person, and how many results there are.

    Results of unknown time are the newest.
    """
    partitions = _partitions(db)
    newest = F.struct(F.col("posted_on").isNull().alias("untimed"), "posted_on", "id", "result")
    shares = [part.groupBy("client_id", "share", "test").agg(
        F.max(newest).alias("newest"), F.count(F.lit(1)).alias("results")) for part in known_results(db, partitions)]
    latest = reduce(DataFrame.unionByName, shares).repartition(partitions, "client_id").groupBy("client_id", "test").agg(
        F.max("newest").alias("newest"), F.sum("results").alias("results"))
    return _of_live_persons(latest, db).select(
        "client_id", "test", "newest.result", F.col("newest.posted_on").alias("measured_on"), "results")


_RESULTS = " UNION ALL ".join(
    f"SELECT f.client_id, '{t}' AS test, f.id, f.posted_on, trim(l.title, ' ') AS result "
    f"FROM (SELECT DISTINCT * FROM {TEST_FACT[t]} WHERE deleted = false) f "
    f"JOIN result_labels l ON l.test = '{t}' AND l.id = f.{label_column(t)}" for t in ALL_TESTS)
_KNOWN_RESULTS = f"""
known AS (SELECT r.* FROM ({_RESULTS}) r JOIN persons p ON p.id = r.client_id AND p.deleted = false
          WHERE result NOT IN ('', '{NOT_DONE}'))"""

LATEST_TEST_RESULTS_SQL = f"""
WITH {_KNOWN_RESULTS}
SELECT client_id, test, result, posted_on AS measured_on, count(*) OVER (PARTITION BY client_id, test) AS results
FROM known QUALIFY row_number() OVER (
  PARTITION BY client_id, test ORDER BY posted_on DESC NULLS FIRST, id DESC, result DESC) = 1
"""


def result_progression(db: Tables, partitions: int | None = None) -> DataFrame:
    """How often one result of a test is followed by another, and for how many persons.

    Rows without a result for the test are passed over.  No person's history
    is gathered in one task (:func:`~screenwise.operators.ids.previous_within`).
    """
    partitions = partitions or _partitions(db)
    results = reduce(DataFrame.unionByName, known_results(db, partitions)).drop("share").withColumn(
        "history", F.struct("client_id", "test"))
    order = [F.col("posted_on").asc_nulls_last(), F.col("id"), F.col("result")]
    moves = previous_within(results, "history", order, "result", "from_result", partitions).where(
        "from_result IS NOT NULL")
    per_person = moves.groupBy("test", "from_result", F.col("result").alias("to_result"), "client_id").count()
    return _of_live_persons(per_person, db).groupBy("test", "from_result", "to_result").agg(
        F.sum("count").alias("moves"), F.count(F.lit(1)).alias("persons"))


RESULT_PROGRESSION_SQL = f"""
WITH {_KNOWN_RESULTS},
moves AS (SELECT test, client_id, result AS to_result, lag(result) OVER (
    PARTITION BY client_id, test ORDER BY posted_on ASC NULLS LAST, id, result) AS from_result FROM known)
SELECT test, from_result, to_result, count(*) AS moves, count(DISTINCT client_id) AS persons
FROM moves WHERE from_result IS NOT NULL GROUP BY ALL
"""
