"""Nightly batch: apply the day's submissions, purge, sync, then refresh reports.

Each step reads the table versions the previous step wrote: the replay of the
submissions, the purge of soft-deleted persons, an optional push to the
second store, and finally the risk levels, population reports and exports,
which are written next to the new tables.  Returns one row per figure of the
run: (step, item, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.functions.expressions import DEFAULT_AS_OF
from screenwise.operators import quality, reports, risk
from screenwise.plans import sync_jobs
from screenwise.plans.replay import replay
from screenwise.plans.store import StoreWriter
from screenwise.sources import exports
from screenwise.sources.tables import Tables, load_tables


def _figures(step: str, df: DataFrame, item: str, value: str) -> DataFrame:
    return df.select(F.lit(step).alias("step"), F.col(item).cast("string").alias("item"),
                     F.col(value).cast("bigint").alias("value"))


def nightly_refresh(spark: SparkSession, path: str, remote: Tables | None = None,
                    day: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run the nightly chain over the store at ``path``.

    Only submissions received on ``day`` are applied, by default the newest day
    of the log.  Without ``remote`` the sync step is skipped.  The tables of the
    run, which :func:`screenwise.plans.store.open_run` opens for the next night,
    know what was sent and hold the persons that were pulled.
    """
    db = load_tables(spark, path)
    received = F.to_date("received_at")
    newest = db.submissions.agg(F.max(received)).scalar() if day is None else F.lit(day).cast("date")
    subs = db.submissions.where(received == newest)
    outcomes, after = replay(spark, db, subs, job="nightly_refresh")
    figures = [_figures("submissions", outcomes.groupBy(F.concat_ws(
        ":", "kind", "outcome", F.coalesce("reason", F.lit(""))).alias("item")).count(),
        "item", "count")]

    writer = StoreWriter(spark, after, "nightly_refresh_purge")
    versions, purge_report = quality.purge_deleted_persons(after)
    purge_report = writer.output("purge_report", purge_report)
    for table, version in versions.items():
        writer.replace(table, version)
    current = writer.finish()
    figures.append(_figures("purge", purge_report, "table_name", "removed"))

    if remote is not None:
        pushed, current, _ = sync_jobs.synced_stores(spark, current, remote, as_of)
        figures.append(_figures("sync", pushed, "table_name", "pushed"))

    out = StoreWriter(spark, current, "nightly_refresh_reports")
    person_risk = out.output("person_risk", risk.person_risk(current))
    health = out.output("population_health", risk.population_health(current, levels=person_risk))
    summary = reports.summary_metrics(current)
    daily = reports.daily_summary(current)
    exports.export_csv(daily, f"{out.run}/daily_summary.csv")
    exports.export_json(summary, f"{out.run}/summary_metrics.json")
    out.finish()
    figures.append(_figures("risk", person_risk.groupBy("risk_level").count(), "risk_level",
                            "count"))
    figures.append(health.select(F.lit("population").alias("step"),
                                 F.lit("total_visits").alias("item"),
                                 F.col("total_visits").cast("bigint").alias("value")))
    figures.append(_figures("exports", spark.read.options(**exports.CSV_READ_OPTIONS)
                            .schema(daily.schema).csv(f"{out.run}/daily_summary.csv")
                            .agg(F.lit("daily_summary_rows").alias("item"),
                                 F.count(F.lit(1)).alias("n")), "item", "n"))
    result = figures[0]
    for f in figures[1:]:
        result = result.unionByName(f)
    return result
