"""Population reports against their SQL statements, on a regular and an odd store."""

from __future__ import annotations

import pytest

from screenwise.operators import reports
from screenwise.plans import queries
from tests.conftest import assert_same, duck, store

STORES = ["sf0.01", "odd"]

CASES = [
    ("visits_by_category", reports.VISITS_BY_CATEGORY_SQL),
    ("category_by_gender", reports.CATEGORY_BY_GENDER_SQL),
    ("category_by_station", reports.CATEGORY_BY_STATION_SQL),
    ("result_distribution", reports.RESULT_DISTRIBUTION_SQL),
    ("hepatitis_results", reports.HEPATITIS_RESULTS_SQL),
    ("dashboard_overview", reports.DASHBOARD_OVERVIEW_SQL),
    ("persons_by_station", reports.PERSONS_BY_STATION_SQL),
    ("persons_by_category", reports.PERSONS_BY_CATEGORY_SQL),
    ("persons_by_gender", reports.PERSONS_BY_GENDER_SQL),
    ("daily_participation", reports.DAILY_PARTICIPATION_SQL),
    ("health_trends", reports.HEALTH_TRENDS_SQL),
    ("daily_summary", reports.DAILY_SUMMARY_SQL),
    ("summary_metrics", reports.SUMMARY_METRICS_SQL),
    ("reading_distribution", reports.READING_DISTRIBUTION_SQL),
    ("rbs_distribution", reports.RBS_DISTRIBUTION_SQL),
    ("visit_date_range", reports.VISIT_DATE_RANGE_SQL),
    ("person_daily_trends", reports.PERSON_DAILY_TRENDS_SQL),
    ("headcount", reports.HEADCOUNT_SQL),
    ("multi_value_visit_counts", reports.MULTI_VALUE_VISIT_COUNTS_SQL),
    ("lab_results_by_month", reports.LAB_RESULTS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("name", STORES)
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, name, query, sql):
    base = store(name)
    df = getattr(queries, query)(spark, base)
    assert_same(df, duck(base), sql)
