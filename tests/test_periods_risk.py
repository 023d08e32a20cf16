"""Periods and both risk models against their SQL statements."""

from __future__ import annotations

import pytest

from screenwise.operators import periods, risk
from screenwise.plans import queries
from screenwise.sources.tables import load_tables
from tests.conftest import assert_same, duck, store

STORES = ["sf0.01", "odd"]

CASES = [
    ("participation_periods", periods.PARTICIPATION_PERIODS_SQL),
    ("latest_period", periods.LATEST_PERIOD_SQL),
    ("latest_period_abnormal", periods.LATEST_PERIOD_ABNORMAL_SQL),
    ("abnormal_reading_counts", risk.ABNORMAL_READING_COUNTS_SQL),
    ("cumulative_risk", risk.CUMULATIVE_RISK_SQL),
    ("multi_visit_persons", risk.MULTI_VISIT_PERSONS_SQL),
    ("person_risk", risk.PERSON_RISK_SQL),
    ("population_health", risk.POPULATION_HEALTH_SQL),
    ("status_distribution", risk.STATUS_DISTRIBUTION_SQL),
    ("high_risk_persons", risk.HIGH_RISK_PERSONS_SQL),
    ("risk_cohort", risk.RISK_COHORT_SQL),
    ("recent_abnormal_pattern", risk.RECENT_ABNORMAL_PATTERN_SQL),
    ("vital_status_history", risk.VITAL_STATUS_HISTORY_SQL),
]


@pytest.mark.parametrize("name", STORES)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, query, sql):
    base = store(name)
    df = getattr(queries, query)(spark, base)
    assert_same(df, duck(base), sql)


def test_population_health_from_stored_levels(spark):
    db = load_tables(spark, store("sf0.001"))
    levels = risk.person_risk(db).checkpoint()
    assert risk.population_health(db, levels=levels).collect() == risk.population_health(db).collect()
