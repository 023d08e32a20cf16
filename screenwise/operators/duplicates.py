"""Person records that may belong to one person who was registered several times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.operators.components import components
from screenwise.sources.scratch import stored
from screenwise.sources.tables import Tables

#: Digits at the end of a phone number that identify it, whatever its country prefix.
PHONE_DIGITS = 9


def possible_duplicate_persons(db: Tables) -> DataFrame:
    """Records that share an ID number or phone number, directly or through other records.

    ID numbers are compared without spaces, leading zeros and case, phone
    numbers by their last nine digits; what is then empty or shorter links
    nothing.  One row per record of a group of two or more, deleted records
    included.  Each record is linked only to the smallest id with its number, so
    a number that many share costs one link per record.
    """
    id_number = F.ltrim(F.replace(F.upper("id_number"), F.lit(" "), F.lit("")), F.lit("0"))
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    numbers = db.persons.select("id", F.explode(F.array(
        F.struct(F.lit("id").alias("kind"), F.when(id_number != "", id_number).alias("number")),
        F.struct(F.lit("phone").alias("kind"), F.when(
            F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))).alias("number")))).alias("n"))
    numbers = numbers.select("id", "n.*").where("number IS NOT NULL")
    shared = numbers.groupBy("kind", "number").agg(
        F.min("id").alias("b"), F.max("id").alias("last")).where("b <> last").drop("last")
    links = numbers.join(shared, ["kind", "number"]).select(F.col("id").alias("a"), "b")
    groups = stored(components(links).select(F.col("node").alias("person_id"), F.col("component").alias("group_id")),
                    "groups")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("person_id", "group_id", "group_size")


POSSIBLE_DUPLICATE_PERSONS_SQL = """
WITH RECURSIVE numbers AS (
  SELECT id, 'i' || ltrim(replace(upper(id_number), ' ', ''), '0') AS number FROM persons
  UNION ALL
  SELECT id, 'p' || right(regexp_replace(phone_number, '[^0-9]', '', 'g'), 9) FROM persons
  WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 9),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM numbers a JOIN numbers b USING (number)
          WHERE number <> 'i' AND a.id <> b.id),
reach AS (SELECT DISTINCT a AS person_id, a AS other FROM links
          UNION SELECT r.person_id, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT person_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1
"""
