"""Daily risk levels from a stream: any order, batches and restarts give the same rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from screenwise.operators.risk import person_risk
from screenwise.sources.tables import load_tables
from screenwise.streaming import risk_levels
from tests.conftest import store


def rows(df):
    return {tuple(r) for r in df.select("client_id", "day", "risk_level", "risk_score").collect()}


def streamed(spark, path, files, tmp, order):
    """Feed files one at a time; stop and restart the query after each."""
    source = tmp / "source"
    source.mkdir()
    for k in order:
        files[k].write.mode("append").parquet(str(source))
        risk_levels.start(spark, path, str(source), f"{tmp}/out", f"{tmp}/checkpoint",
                          {"availableNow": True}).awaitTermination()
    return rows(risk_levels.levels(spark, path, f"{tmp}/out"))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_last_day_has_the_level_of_the_whole_history(spark, name):
    db = load_tables(spark, store(name))
    last = {}
    for client, day, level, score in rows(risk_levels.stream_daily_risk_levels(spark, store(name))):
        last[client] = max(last.get(client, (dt.date.min,)), (day or dt.date.max, level, score))
    want = {r.client_id: (r.risk_level, r.risk_score) for r in person_risk(db).collect()}
    assert {c: v[1:] for c, v in last.items()} == want


def test_each_day_equals_a_batch_run_up_to_it(spark, tmp_path):
    path = store("odd")
    db = load_tables(spark, path)
    # The busiest persons, the shared one included.
    busy = [r.client_id for r in db.visits.where("client_id IS NOT NULL").groupBy("client_id").count()
            .orderBy(F.desc("count"), "client_id").limit(60).collect()]
    visits = db.visits.where(F.col("client_id").isin(busy)).cache()
    parts = visits.randomSplit([1.0] * 4, seed=4)
    orders = [[0, 1, 2, 3], random.Random(1).sample(range(4), 4)]
    results = []
    for k, order in enumerate(orders):
        folder = tmp_path / str(k)
        folder.mkdir()
        results.append(streamed(spark, path, parts, folder, order))
    assert results[0] == results[1]
    days = sorted({day for _, day, _, _ in results[0] if day})
    for day in (days[0], days[len(days) // 3], days[len(days) // 2], days[-1]):
        until = db.replace(visits=visits.where(F.to_date("posted_on") <= F.lit(day)))
        levels = {r.client_id: (r.risk_level, r.risk_score) for r in person_risk(until).collect()}
        on_day = {c: (level, score) for c, d, level, score in results[0] if d == day}
        assert on_day and on_day == {c: levels[c] for c in on_day}


def test_a_batch_run_again_changes_nothing(spark, tmp_path):
    path, out = store("odd"), str(tmp_path / "out")
    source = f"{path}/visits.parquet"
    found = []
    for k in range(2):  # a new checkpoint makes the same batch run again
        risk_levels.start(spark, path, source, out, f"{tmp_path}/checkpoint{k}",
                          {"availableNow": True}).awaitTermination()
        found.append(rows(risk_levels.levels(spark, path, out)))
    assert found[0] == found[1]
