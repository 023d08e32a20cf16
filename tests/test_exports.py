"""Exports round-trip exactly, including quotes, commas, empty strings and nulls."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from screenwise.operators import reports
from screenwise.plans import exports as export_jobs
from screenwise.sources import exports
from tests.conftest import assert_same, duck, spark_rows, store


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up rows with delimiters, quotes, line breaks, empty strings and nulls.
    rows = [(1, 'a,b', 'say "hi"', dt.date(2020, 1, 2)), (2, "", None, None),
            (3, "line\nbreak", "tab\there", dt.date(2021, 12, 31))]
    df = spark.createDataFrame(rows, "id long, x string, y string, d date")
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "t.csv")
    exports.export_csv(df, out)
    assert spark_rows(exports.read_csv(spark, out, df.schema)) == spark_rows(df)


def test_json_round_trip_keeps_nulls(spark):
    df = spark.createDataFrame([("a", None, 1), ("b", "x", None)],
                               "section string, label string, count long")
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "t.json")
    exports.export_json(df, out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out)
                   if f.startswith("part-"))
    assert '"label":null' in text and '"count":null' in text
    assert spark_rows(exports.read_json(spark, out, df.schema)) == spark_rows(df)


def test_daily_summary_export_matches_report(spark):
    base = store("sf0.01")
    assert_same(export_jobs.export_daily_summary_csv(spark, base), duck(base),
                reports.DAILY_SUMMARY_SQL)


def test_report_json_export_matches_report(spark):
    base = store("sf0.01")
    assert_same(export_jobs.export_report_json(spark, base), duck(base),
                reports.SUMMARY_METRICS_SQL)


def test_request_records_read_into_submissions(spark):
    from screenwise.sources.submissions import read_records

    subs = spark.read.parquet(os.path.join(store("sf0.01"), "submissions.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="records-"), "requests.json")
    exports.export_json(subs, out)
    assert spark_rows(read_records(spark, out)) == spark_rows(subs)


def test_seed_roles_adds_only_missing_names(spark):
    from screenwise.operators.migration import ROLE_NAMES, seed_roles

    target = spark.createDataFrame([(4, "Support", "SUPPORT"), (9, "Guest", "GUEST")],
                                   "id long, name string, normalized_name string")
    rows = seed_roles(spark, target).collect()
    assert sorted(r.name for r in rows) == sorted(ROLE_NAMES)
    assert sorted(r.id for r in rows) == [4, 9, 10, 11, 12, 13, 14]
    assert all(r.normalized_name == r.name.upper() for r in rows)
