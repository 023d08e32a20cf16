"""Logged analytics questions and answer ratings: tagging, logs and totals.

Questions are tagged by keyword for usage analysis (which cohorts, vitals and
periods people ask about); nothing here answers them.  Matching is by
lower-case substring and the first listed match wins within a field, so
'report' counts as 'port' and 'abnormal' as 'normal'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.sources import submissions as sb
from screenwise.sources.tables import Tables

# Keyword rules: (value, substrings) in priority order, per tag.
CATEGORY_RULES = (("EMPLOYEE", ("employee", "staff")),
                  ("DEPENDENT", ("dependant", "dependent")),
                  ("PORT USER", ("port",)))
CONDITION_RULES = (("BP", ("blood pressure", "bp", "hypertension", "hypertensive")),
                   ("BMI", ("bmi", "obese", "weight")),
                   ("RBS", ("blood sugar", "rbs", "diabetic", "diabetes")))
ABNORMAL_WORDS = ("abnormal", "elevated", "high")
PERIOD_RULES = (("latest", ("latest", "last", "recent")), ("all", ("all time", "entire")))
RISK_RULES = (("HIGH", ("high risk",)), ("MEDIUM", ("medium risk", "intermediate")),
              ("LOW", ("healthy", "normal")))
LIST_WORDS = ("show", "list", "get", "find")
TOPIC_RULES = (("hypertension", ("high blood pressure", "hypertension")),
               ("weight", ("obese", "overweight")),
               ("headcount", ("total employees", "headcount")))


def _any(text: Column, words) -> Column:
    out = None
    for w in words:
        c = text.contains(w)
        out = c if out is None else out | c
    return out


def _first_match(text: Column, rules, default=None) -> Column:
    expr = None
    for value, words in rules:
        cond = _any(text, words)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def question_rows(db: Tables, subs: DataFrame | None = None) -> DataFrame:
    """Question submissions whose body parses as a JSON object."""
    subs = db.submissions if subs is None else subs
    return sb.parsed(subs, "question").where(F.col("m").isNotNull())


def tag_questions(db: Tables, subs: DataFrame | None = None) -> DataFrame:
    """Tag each logged question with intent, category, condition, period, risk and topic."""
    q = question_rows(db, subs).withColumn("text", F.lower(sb.field("query")))
    text = F.col("text")
    consecutive = F.when(text.contains("consecutive"), F.coalesce(
        F.regexp_extract(text, r"consecutive\s*([0-9]+)", 1).try_cast("int"), F.lit(2)))
    visits = F.regexp_extract(text, r"([0-9]+)\s*visit", 1)
    risk = _first_match(text, RISK_RULES)
    condition = _first_match(text, CONDITION_RULES)
    intent = (F.when(risk.isin("HIGH", "MEDIUM"), "risk_query")
              .when(risk == "LOW", "health_query")
              .when(text.contains("consecutive"), "consecutive_abnormal")
              .when(condition.isNotNull(), "condition_query")
              .when(_any(text, LIST_WORDS), "list_all")
              .otherwise("unknown"))
    return q.select(
        "seq", intent.alias("intent"), _first_match(text, CATEGORY_RULES).alias("category"),
        condition.alias("condition"),
        F.coalesce(_any(text, ABNORMAL_WORDS), F.lit(False)).alias("abnormal_only"),
        consecutive.cast("int").alias("consecutive_count"),
        F.when(visits != "", visits.try_cast("int")).alias("min_visits"),
        _first_match(text, PERIOD_RULES).alias("period"), risk.alias("risk_level"),
        _first_match(text, TOPIC_RULES, "other").alias("topic"))


def _contains_any_sql(words) -> str:
    return " OR ".join(f"contains(t, '{w}')" for w in words)


def _first_match_sql(rules, default="NULL") -> str:
    parts = " ".join(f"WHEN {_contains_any_sql(words)} THEN '{v}'" for v, words in rules)
    return f"CASE {parts} ELSE {default} END"


TAG_QUESTIONS_SQL = f"""
WITH q AS (
  SELECT seq, lower(json_extract_string(body, '$.query')) AS t FROM submissions
  WHERE kind = 'question' AND json_valid(body) AND json_type(body) = 'OBJECT'),
r AS (SELECT *, {_first_match_sql(RISK_RULES)} AS risk, {_first_match_sql(CONDITION_RULES)} AS cond
      FROM q)
SELECT seq,
  CASE WHEN risk IN ('HIGH', 'MEDIUM') THEN 'risk_query' WHEN risk = 'LOW' THEN 'health_query'
       WHEN contains(t, 'consecutive') THEN 'consecutive_abnormal'
       WHEN cond IS NOT NULL THEN 'condition_query'
       WHEN {_contains_any_sql(LIST_WORDS)} THEN 'list_all' ELSE 'unknown' END AS intent,
  {_first_match_sql(CATEGORY_RULES)} AS category, cond AS condition,
  coalesce({_contains_any_sql(ABNORMAL_WORDS)}, false) AS abnormal_only,
  CASE WHEN contains(t, 'consecutive') THEN
    coalesce(TRY_CAST(nullif(regexp_extract(t, 'consecutive\\s*([0-9]+)', 1), '') AS INTEGER), 2)
  END AS consecutive_count,
  TRY_CAST(nullif(regexp_extract(t, '([0-9]+)\\s*visit', 1), '') AS INTEGER) AS min_visits,
  {_first_match_sql(PERIOD_RULES)} AS period, risk AS risk_level,
  {_first_match_sql(TOPIC_RULES, "'other'")} AS topic
FROM r
"""


def log_entries(db: Tables, subs: DataFrame | None = None) -> DataFrame:
    """Question and feedback submissions that parse, as log rows."""
    subs = db.submissions if subs is None else subs
    s = sb.parsed(subs, ("question", "feedback")).where(F.col("m").isNotNull())
    return s.select("seq", F.when(F.col("kind") == "question", "query").otherwise("feedback")
                    .alias("log"), "user_id", sb.field("query").alias("text"),
                    F.when(F.col("kind") == "feedback", sb.field("feedback")).alias("feedback"),
                    F.col("received_at").alias("logged_at"),
                    sb.field("messageId").alias("message_id"),
                    sb.field("response").alias("response"))


LOG_QUESTIONS_SQL = """
SELECT seq, CASE WHEN kind = 'question' THEN 'query' ELSE 'feedback' END AS log, user_id,
  json_extract_string(body, '$.query') AS text,
  CASE WHEN kind = 'feedback' THEN json_extract_string(body, '$.feedback') END AS feedback,
  received_at AS logged_at
FROM submissions
WHERE kind IN ('question', 'feedback') AND json_valid(body) AND json_type(body) = 'OBJECT'
"""


def query_history_rows(entries: DataFrame) -> DataFrame:
    """Rows of the question log: who asked what, and when."""
    return entries.where(F.col("log") == "query").select(
        "user_id", F.col("text").alias("query"), F.lit(None).cast("bigint").alias("result_count"),
        F.col("logged_at").alias("timestamp"))


def feedback_rows(entries: DataFrame) -> DataFrame:
    """Rows of the feedback log."""
    return entries.where(F.col("log") == "feedback").select(
        "message_id", "feedback", F.col("text").alias("query"), "response", "user_id",
        F.col("logged_at").alias("created_at"))


def feedback_stats(db: Tables, subs: DataFrame | None = None) -> DataFrame:
    """Totals of ratings: all, 'positive' and 'negative' (exact, case counts)."""
    subs = db.submissions if subs is None else subs
    s = sb.parsed(subs, "feedback").where(F.col("m").isNotNull())
    fb = sb.field("feedback")
    return s.agg(F.count(F.lit(1)).alias("total"),
                 F.sum(F.when(fb == "positive", 1).otherwise(0)).cast("bigint").alias("positive"),
                 F.sum(F.when(fb == "negative", 1).otherwise(0)).cast("bigint").alias("negative"))


FEEDBACK_STATS_SQL = """
SELECT count(*) AS total,
  sum(CASE WHEN json_extract_string(body, '$.feedback') = 'positive' THEN 1 ELSE 0 END)::BIGINT
    AS positive,
  sum(CASE WHEN json_extract_string(body, '$.feedback') = 'negative' THEN 1 ELSE 0 END)::BIGINT
    AS negative
FROM submissions WHERE kind = 'feedback' AND json_valid(body) AND json_type(body) = 'OBJECT'
"""
