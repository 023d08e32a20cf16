"""Read-only jobs over a store folder: one function of (spark, path) per report.

Each opens the tables of ``path`` lazily and returns the report's DataFrame
without collecting it.  Parameters keep the documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenwise.functions.expressions import DEFAULT_AS_OF
from screenwise.functions.filters import Filters
from screenwise.operators import (
    cohorts, duplicates, health_record, listings, periods, quality, questions, reports, risk, sync)
from screenwise.plans.store import StoreWriter
from screenwise.sources.tables import load_tables


def visits_by_category(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return reports.visits_by_category(load_tables(spark, path), start, end)


def category_by_gender(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return reports.category_by_gender(load_tables(spark, path), start, end)


def category_by_station(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return reports.category_by_station(load_tables(spark, path), start, end)


def result_distribution(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return reports.result_distribution(load_tables(spark, path), start, end)


def hepatitis_results(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return reports.hepatitis_results(load_tables(spark, path), start, end)


def dashboard_overview(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return reports.dashboard_overview(load_tables(spark, path), start, end)


def persons_by_station(spark: SparkSession, path: str, filters: Filters = Filters()) -> DataFrame:
    return reports.persons_by_station(load_tables(spark, path), filters)


def persons_by_category(spark: SparkSession, path: str, filters: Filters = Filters()) -> DataFrame:
    return reports.persons_by_category(load_tables(spark, path), filters)


def persons_by_gender(spark: SparkSession, path: str, filters: Filters = Filters()) -> DataFrame:
    return reports.persons_by_gender(load_tables(spark, path), filters)


def daily_participation(spark: SparkSession, path: str, filters: Filters = Filters()) -> DataFrame:
    return reports.daily_participation(load_tables(spark, path), filters)


def health_trends(spark: SparkSession, path: str, filters: Filters = Filters(),
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.health_trends(load_tables(spark, path), filters, as_of)


def daily_summary(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    return reports.daily_summary(load_tables(spark, path), start, end)


def summary_metrics(spark: SparkSession, path: str, filters: Filters = Filters()) -> DataFrame:
    return reports.summary_metrics(load_tables(spark, path), filters)


def reading_distribution(spark: SparkSession, path: str, filters: Filters = Filters()) -> DataFrame:
    return reports.reading_distribution(load_tables(spark, path), filters)


def rbs_distribution(spark: SparkSession, path: str, filters: Filters = Filters()) -> DataFrame:
    return reports.rbs_distribution(load_tables(spark, path), filters)


def visit_date_range(spark: SparkSession, path: str) -> DataFrame:
    return reports.visit_date_range(load_tables(spark, path))


def person_daily_trends(spark: SparkSession, path: str, days: int = 30) -> DataFrame:
    return reports.person_daily_trends(load_tables(spark, path), days)


def headcount(spark: SparkSession, path: str) -> DataFrame:
    return reports.headcount(load_tables(spark, path))


def multi_value_visit_counts(spark: SparkSession, path: str,
                             categories=("EMPLOYEE", "DEPENDENT"), stations=()) -> DataFrame:
    return reports.multi_value_visit_counts(load_tables(spark, path), categories, stations)


# ---------------------------------------------------------------- periods

def participation_periods(spark: SparkSession, path: str,
                          filters: Filters = Filters()) -> DataFrame:
    return periods.participation_periods(load_tables(spark, path), filters)


def latest_period(spark: SparkSession, path: str) -> DataFrame:
    return periods.latest_period(load_tables(spark, path))


def latest_period_abnormal(spark: SparkSession, path: str, vital: str = "rbs",
                           category: str | None = None) -> DataFrame:
    return periods.latest_period_abnormal(load_tables(spark, path), vital, category)


# ---------------------------------------------------------------- risk

def abnormal_reading_counts(spark: SparkSession, path: str,
                            filters: Filters = Filters()) -> DataFrame:
    return risk.abnormal_reading_counts(load_tables(spark, path), filters)


def cumulative_risk(spark: SparkSession, path: str, filters: Filters = Filters(),
                    limit: int = 100) -> DataFrame:
    return risk.cumulative_risk(load_tables(spark, path), filters, limit)


def multi_visit_persons(spark: SparkSession, path: str, filters: Filters = Filters(),
                        min_visits: int = 2, limit: int = 100) -> DataFrame:
    return risk.multi_visit_persons(load_tables(spark, path), filters, min_visits, limit)


def person_risk(spark: SparkSession, path: str, filters: Filters = Filters()) -> DataFrame:
    return risk.person_risk(load_tables(spark, path), filters)


def population_health(spark: SparkSession, path: str, filters: Filters = Filters()) -> DataFrame:
    return risk.population_health(load_tables(spark, path), filters)


def status_distribution(spark: SparkSession, path: str, filters: Filters = Filters()) -> DataFrame:
    return risk.status_distribution(load_tables(spark, path), filters)


def high_risk_persons(spark: SparkSession, path: str, filters: Filters = Filters()) -> DataFrame:
    return risk.high_risk_persons(load_tables(spark, path), filters)


def risk_cohort(spark: SparkSession, path: str, level: str = "HIGH",
                category: str | None = None) -> DataFrame:
    return risk.risk_cohort(load_tables(spark, path), level, category)


def recent_abnormal_pattern(spark: SparkSession, path: str, filters: Filters = Filters(),
                            vital: str = "rbs", n: int = 2) -> DataFrame:
    return risk.recent_abnormal_pattern(load_tables(spark, path), filters, vital, n)


def vital_status_history(spark: SparkSession, path: str, vital: str = "bp") -> DataFrame:
    return risk.vital_status_history(load_tables(spark, path), vital)


# ---------------------------------------------------------------- listings

def list_stations_categories(spark: SparkSession, path: str) -> DataFrame:
    return listings.list_stations_categories(load_tables(spark, path))


def lookup_values(spark: SparkSession, path: str, test: str | None = None) -> DataFrame:
    return listings.lookup_values(load_tables(spark, path), test)


def staff_by_role(spark: SparkSession, path: str, role: str | None = "FieldAgent") -> DataFrame:
    return listings.staff_by_role(load_tables(spark, path), role)


def field_agents(spark: SparkSession, path: str) -> DataFrame:
    return listings.field_agents(load_tables(spark, path))


def staff_profiles(spark: SparkSession, path: str) -> DataFrame:
    return listings.staff_profiles(load_tables(spark, path))


def staff_role_lists(spark: SparkSession, path: str) -> DataFrame:
    return listings.staff_role_lists(load_tables(spark, path))


def audit_trail(spark: SparkSession, path: str, user_id=None, action=None, start=None,
                end=None, limit: int = 100) -> DataFrame:
    return listings.audit_trail(load_tables(spark, path), user_id, action, start, end, limit)


def failed_login_attempts(spark: SparkSession, path: str, limit: int = 50) -> DataFrame:
    return listings.failed_login_attempts(load_tables(spark, path), limit)


def person_profiles(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return listings.person_profiles(load_tables(spark, path), as_of)


def has_visits(spark: SparkSession, path: str) -> DataFrame:
    return listings.has_visits(load_tables(spark, path))


def search_persons(spark: SparkSession, path: str, q: str = "ka",
                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return listings.search_persons(load_tables(spark, path), q, as_of)


def suggest_persons(spark: SparkSession, path: str, term: str = "mi") -> DataFrame:
    return listings.suggest_persons(load_tables(spark, path), term)


def person_directory(spark: SparkSession, path: str) -> DataFrame:
    return listings.person_directory(load_tables(spark, path))


def visit_history(spark: SparkSession, path: str) -> DataFrame:
    return listings.visit_history(load_tables(spark, path))


def recent_hypertension(spark: SparkSession, path: str, limit: int = 50) -> DataFrame:
    return listings.recent_hypertension(load_tables(spark, path), limit)


def recent_overweight(spark: SparkSession, path: str, limit: int = 50) -> DataFrame:
    return listings.recent_overweight(load_tables(spark, path), limit)


def visit_preview(spark: SparkSession, path: str, limit: int = 100) -> DataFrame:
    return listings.visit_preview(load_tables(spark, path), limit)


# ---------------------------------------------------------------- questions

def tag_questions(spark: SparkSession, path: str) -> DataFrame:
    return questions.tag_questions(load_tables(spark, path))


def feedback_stats(spark: SparkSession, path: str) -> DataFrame:
    return questions.feedback_stats(load_tables(spark, path))


# ---------------------------------------------------------------- integrity

def orphan_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_report(load_tables(spark, path))


def key_report(spark: SparkSession, path: str) -> DataFrame:
    return quality.key_report(load_tables(spark, path))


def label_band_check(spark: SparkSession, path: str) -> DataFrame:
    return quality.label_band_check(load_tables(spark, path))


# ---------------------------------------------------------------- sync

def pending_changes(spark: SparkSession, path: str) -> DataFrame:
    return sync.pending_changes(load_tables(spark, path))


# ---------------------------------------------------------------- further reports

def data_date_range(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return reports.data_date_range(load_tables(spark, path), as_of)


def successful_logins(spark: SparkSession, path: str, limit: int = 50) -> DataFrame:
    return listings.successful_logins(load_tables(spark, path), limit)


def station_risk_profile(spark: SparkSession, path: str,
                         filters: Filters = Filters()) -> DataFrame:
    return risk.station_risk_profile(load_tables(spark, path), filters)


def label_agreement_rates(spark: SparkSession, path: str) -> DataFrame:
    return quality.label_agreement_rates(load_tables(spark, path))


def period_station_coverage(spark: SparkSession, path: str,
                            filters: Filters = Filters()) -> DataFrame:
    return periods.period_station_coverage(load_tables(spark, path), filters)


def lab_results_by_month(spark: SparkSession, path: str) -> DataFrame:
    return reports.lab_results_by_month(load_tables(spark, path))


def latest_test_results(spark: SparkSession, path: str) -> DataFrame:
    return health_record.latest_test_results(load_tables(spark, path))


def result_progression(spark: SparkSession, path: str) -> DataFrame:
    return health_record.result_progression(load_tables(spark, path))


def yearly_return_rates(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.yearly_return_rates(load_tables(spark, path))


def deidentified_visits(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.deidentified_visits(load_tables(spark, path))


def possible_duplicate_persons(spark: SparkSession, path: str) -> DataFrame:
    return duplicates.possible_duplicate_persons(load_tables(spark, path))


def persons_by_id(spark: SparkSession, path: str) -> DataFrame:
    """Live persons that submitted updates and deletions ask for; unknown ids are written as ``not_found``."""
    db = load_tables(spark, path)
    ids = listings.requested_ids(db)
    StoreWriter(spark, db, "persons_by_id").output("not_found", listings.unknown_person_ids(db, ids))
    return listings.persons_by_id(db, ids)


def audit_trail_by_user(spark: SparkSession, path: str, limit: int = 50) -> DataFrame:
    return listings.newest_audit_entries(load_tables(spark, path), "user_id", limit)


def audit_trail_by_action(spark: SparkSession, path: str, limit: int = 100) -> DataFrame:
    return listings.newest_audit_entries(load_tables(spark, path), "action", limit)


def audit_trail_by_date_range(spark: SparkSession, path: str, start="2024-01-01 00:00:00",
                              end="2024-07-01 00:00:00") -> DataFrame:
    return listings.date_range_audit_trail(load_tables(spark, path), start, end)
