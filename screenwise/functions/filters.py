"""Optional report filters: date bounds and dimension titles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.functions.expressions import col_or, ts_lit


def given(value) -> bool:
    """A filter value that is set: not None, not empty and not 'all'."""
    if value is None:
        return False
    if isinstance(value, str):
        return value != "" and value.lower() != "all"
    return True


@dataclass(frozen=True)
class Filters:
    """Report filters.  Unset, empty or 'all' disables a filter.

    ``start`` and ``end`` are inclusive bounds on the visit time; a date-only
    ``end`` means its midnight, so the rest of that day is excluded.
    """

    start: str | None = None
    end: str | None = None
    category: str | None = None
    station: str | None = None
    gender: str | None = None

    def without(self, *names: str) -> "Filters":
        values = {k: getattr(self, k) for k in ("start", "end", "category", "station", "gender")}
        for n in names:
            values[n] = None
        return Filters(**values)


def date_filter(c: str | Column, start=None, end=None) -> Column:
    """Inclusive optional bounds; a null time fails any bound that is set."""
    cond = F.lit(True)
    if given(start):
        cond = cond & (col_or(c) >= ts_lit(start))
    if given(end):
        cond = cond & (col_or(c) <= ts_lit(end))
    return cond


# Month partition column of fact tables written with a month layout.
MONTH_COLUMN = "posted_month"


def with_month(df: DataFrame, c: str = "posted_on") -> DataFrame:
    """Add the month partition column (first day of the month of ``c``)."""
    return df.withColumn(MONTH_COLUMN, F.trunc(F.col(c), "month"))


def apply_dates(df: DataFrame, c: str, start=None, end=None) -> DataFrame:
    """Keep rows inside the optional bounds.

    When the table is laid out by month (it has the month column) the bounds
    are also stated on that column, which lets Spark skip whole partitions;
    it does not derive that predicate from the time column by itself.
    """
    if not (given(start) or given(end)):
        return df
    out = df.where(date_filter(c, start, end))
    if c == "posted_on" and MONTH_COLUMN in df.columns:
        if given(start):
            out = out.where(F.col(MONTH_COLUMN) >= F.trunc(ts_lit(start), "month"))
        if given(end):
            out = out.where(F.col(MONTH_COLUMN) <= F.trunc(ts_lit(end), "month"))
    return out


def title_filter(df: DataFrame, f: Filters, gender_like: bool,
                 category_col: str = "category", station_col: str = "station",
                 gender_col: str = "gender") -> DataFrame:
    """Equality on category and station titles; gender by equality or ILIKE."""
    if given(f.category):
        df = df.where(F.col(category_col) == F.lit(f.category))
    if given(f.station):
        df = df.where(F.col(station_col) == F.lit(f.station))
    if given(f.gender):
        if gender_like:
            df = df.where(F.col(gender_col).ilike(_literal_backslashes(f.gender)))
        else:
            df = df.where(F.col(gender_col) == F.lit(f.gender))
    return df


def in_lists(df: DataFrame, **lists) -> DataFrame:
    """Keep rows whose column is in the given list; an empty or missing list disables it."""
    for column, values in lists.items():
        if values:
            df = df.where(F.col(column).isin(*values))
    return df


def _literal_backslashes(term: str) -> str:
    """A LIKE pattern in which backslashes stand for themselves."""
    return term.replace("\\", "\\\\")


def matches_any(columns, term: str, ignore_case: bool = True, lower_first: bool = False) -> Column:
    """``term`` found in any of ``columns``; % and _ in the term stay wildcards.

    ``ignore_case`` uses ILIKE; ``lower_first`` lower-cases both sides and uses LIKE.
    """
    term = _literal_backslashes(term)
    if lower_first:
        pattern = f"%{term.lower()}%"
        parts = [F.lower(F.col(c)).like(pattern) for c in columns]
    elif ignore_case:
        pattern = f"%{term}%"
        parts = [F.col(c).ilike(pattern) for c in columns]
    else:
        pattern = f"%{term}%"
        parts = [F.col(c).like(pattern) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out
