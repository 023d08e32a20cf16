"""Parsing of request lines, bodies and numbers, with rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from screenwise.functions.filters import matches_any
from screenwise.sources import submissions as sb


def test_only_a_whole_object_is_a_body(spark):
    bodies = {'{"a":1}': {"a": "1"}, ' {"a":null} ': {"a": None}, "{}": {}, '{"a":1} zz': None, '{"a":1},{"b":2}': None,
              '{"a":1}]': None, '{"a":1}],[{"b":2}': None,
              '{"a":': None, "[]": None, "": None, "null": None, "7": None}
    subs = spark.createDataFrame([("visit", b) for b in bodies], "kind string, body string")
    assert {r.body: r.m for r in sb.parsed(subs, "visit").collect()} == bodies


def test_numbers(spark):
    texts = {"12": False, "-1.5": False, " 3 ": False, "1e3": False, ".5": False, "NaN": True, "Infinity": True,
             "12d": True, "12f": True, "": True, "x": True, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.bad for r in rows.select("t", sb.not_numeric(F.col("t")).alias("bad")).collect()} == texts


def test_broken_line_is_a_reject(spark, tmp_path):
    (tmp_path / "log.json").write_text('{"seq":1,"kind":"visit","body":"{}"}\n{"seq":2,"kind":\n')
    assert [r.seq for r in sb.read_records(spark, str(tmp_path)).collect()] == [1]
    bad = sb.malformed_records(spark, str(tmp_path)).collect()
    assert [(r.line, r.reason) for r in bad] == [('{"seq":2,"kind":', "bad_line")]


def test_backslash_in_a_search_term(spark):
    rows = spark.createDataFrame([("a\\b",), ("ab",)], "t string")
    for options in ({}, {"lower_first": True}, {"ignore_case": False}):
        assert [r.t for r in rows.where(matches_any(["t"], "a\\b", **options)).collect()] == ["a\\b"]


def test_stored_bodies_are_not_parsed_again(spark):
    subs = spark.createDataFrame([("visit", '{"ClientId": 7}'), ("lab", "{}")], "kind string, body string")
    stored = sb.with_bodies(subs).checkpoint()
    again = sb.parsed(stored, "visit")
    assert "from_json" not in again._jdf.queryExecution().optimizedPlan().toString()
    assert [r.m for r in again.collect()] == [{"ClientId": "7"}]
