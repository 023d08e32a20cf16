"""Streams give the batch result whatever the batching, across stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from screenwise.streaming import daily_counts
from tests.conftest import assert_same, duck, spark_rows, store


def split_table(src: str, parts: int, folder: str) -> list[str]:
    """Write the table's rows as ``parts`` files in shuffled order; returns their paths."""
    table = pq.read_table(src)
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * n // parts, (k + 1) * n // parts - k * n // parts), path)
        paths.append(path)
    return paths


def test_daily_counts_across_restart(spark):
    base = store("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-")
    staging, source = os.path.join(work, "staging"), os.path.join(work, "source")
    os.makedirs(staging)
    os.makedirs(source)
    files = split_table(os.path.join(base, "submissions.parquet"), 5, staging)
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for f in files[:2]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    daily_counts.start(spark, source + "/", out, checkpoint, {"availableNow": True},
                       max_files=1).awaitTermination()
    first = spark_rows(daily_counts.result(spark, out))
    for f in files[2:]:
        os.rename(f, os.path.join(source, os.path.basename(f)))
    daily_counts.start(spark, source + "/", out, checkpoint, {"availableNow": True},
                       max_files=1).awaitTermination()
    final = daily_counts.result(spark, out)
    assert spark_rows(final) != first
    assert_same(final, duck(base), daily_counts.STREAM_DAILY_VISIT_COUNTS_SQL)


def test_daily_counts_single_file_store(spark):
    base = store("sf0.01")
    assert_same(daily_counts.stream_daily_visit_counts(spark, base), duck(base),
                daily_counts.STREAM_DAILY_VISIT_COUNTS_SQL)


def test_ingest_stream_equals_batch_in_order(spark):
    from screenwise.operators import ingest
    from screenwise.sources.tables import load_tables
    from screenwise.streaming import ingest_stream

    base = store("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-ingest-")
    staging, source = os.path.join(work, "staging"), os.path.join(work, "source")
    os.makedirs(staging)
    os.makedirs(source)
    files = split_table(os.path.join(base, "submissions.parquet"), 4, staging)
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    for group in (files[:1], files[1:3], files[3:]):
        for f in group:
            os.rename(f, os.path.join(source, os.path.basename(f)))
        ingest_stream.start(spark, base, out, checkpoint, {"availableNow": True}, max_files=1,
                            source=source + "/").awaitTermination()
    got = ingest_stream.outcomes(spark, out).collect()
    batch = ingest.ingest_in_order(load_tables(spark, base))
    want = []
    for r in batch.values():
        want += r.outcomes.collect()
    assert sorted((r.seq, r.outcome, r.reason) for r in got) == \
        sorted((r.seq, r.outcome, r.reason) for r in want)
    assert all((r.new_id is not None) == (r.outcome == "accepted") for r in got)
    kinds = {r.seq: r.kind for r in spark.read.parquet(
        os.path.join(base, "submissions.parquet")).select("seq", "kind").collect()}
    for kind in ("visit", "lab", "oncology"):
        ids = [r.new_id for r in got if r.new_id is not None and kinds[r.seq] == kind]
        assert len(ids) == len(set(ids))


def test_a_record_set_aside_is_taken_up_once(spark, tmp_path):
    """Made-up requests: a lab record arrives before the visit that precedes it, then two more visits."""
    from screenwise.sources.tables import load_tables
    from screenwise.streaming import ingest_stream
    from screenwise.streaming.batches import read_batches

    db = load_tables(spark, store("sf0.001"))
    with_visits = db.visits.where("deleted = false").select("client_id")
    person = db.persons.where("deleted = false").join(
        with_visits, db.persons["id"] == with_visits["client_id"], "left_anti").first().id
    schema = db.submissions.select(*ingest_stream.RAW_COLUMNS).schema
    received = db.submissions.first().received_at
    for batch_id, (seq, kind) in enumerate([(5, "lab"), (7, "visit"), (3, "visit"), (2, "visit")]):
        row = (seq, received, kind, 1, None, None, None, f'{{"ClientId": {person}}}')
        for _ in range(2):  # every batch runs twice, as after a failure
            ingest_stream.process_batch(db, str(tmp_path), spark.createDataFrame([row], schema), batch_id)
    got = {r.seq: (r.outcome, r.reason) for r in ingest_stream.outcomes(spark, str(tmp_path)).collect()}
    assert got == dict.fromkeys((2, 3, 5, 7), ("accepted", None))
    labs = read_batches(spark, str(tmp_path), "lab_findings", db.lab_findings.schema)
    assert [(r.client_id, r.batch) for r in labs.collect()] == [(person, 2)]
    aside = read_batches(spark, str(tmp_path), "rejected_submissions", "seq bigint, reason string").collect()
    assert [(r.seq, r.reason, r.batch) for r in aside] == [(5, ingest_stream.WAITING, 0)]
