"""Scalar column expressions shared by the operators.

All are built from native Spark functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title of the healthy result of every vital.
NORMAL = "NORMAL"

# Default evaluation time of age and "recent" windows when none is given.
DEFAULT_AS_OF = "2025-07-01 00:00:00"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: str | _dt.datetime | _dt.date) -> Column:
    """A local (zone-less) timestamp literal; a date means its midnight."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def is_false(c: str | Column) -> Column:
    """``c = false``; null fails."""
    return col_or(c) == F.lit(False)


def is_true(c: str | Column) -> Column:
    """``c = true``; null fails."""
    return col_or(c) == F.lit(True)


def live(prefix: str = "") -> Column:
    """Row not soft-deleted (null fails)."""
    return is_false(f"{prefix}deleted")


def active(prefix: str = "") -> Column:
    """Row live and active (null fails either test)."""
    return is_false(f"{prefix}deleted") & is_true(f"{prefix}status")


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First and last name joined by one space; a null part reads as empty."""
    return F.concat(F.coalesce(col_or(first), F.lit("")), F.lit(" "),
                    F.coalesce(col_or(last), F.lit("")))


def age_at(dob: str | Column, as_of: str | Column) -> Column:
    """Completed years from ``dob`` to ``as_of``.

    Year difference, minus one while the birthday (month, day) has not been
    reached; a 29 February birth turns older on 1 March in common years.
    Null birth dates give null; future births give negative ages.
    """
    d = col_or(dob)
    t = col_or(as_of)
    before_birthday = (F.month(t) < F.month(d)) | (
        (F.month(t) == F.month(d)) & (F.dayofmonth(t) < F.dayofmonth(d)))
    return (F.year(t) - F.year(d) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def ellipsize(c: str | Column, cap: int) -> Column:
    """Null or empty gives null; longer than ``cap`` keeps cap-3 characters plus '...'."""
    s = col_or(c)
    return (F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
            .when(F.length(s) > cap, F.concat(F.substring(s, 1, cap - 3), F.lit("...")))
            .otherwise(s))


def normalize_ip(c: str | Column) -> Column:
    """Loopback spellings of IPv6 and IPv4-mapped IPv6 become 127.0.0.1."""
    s = col_or(c)
    return F.when(s.isin("::1", "::ffff:127.0.0.1"), F.lit("127.0.0.1")).otherwise(s)


def date_label(d: str | Column) -> Column:
    """Short US date label, e.g. 03/04/20."""
    return F.date_format(col_or(d), "MM/dd/yy")


def month_label(d: str | Column) -> Column:
    """Month and year label, e.g. Mar 2020."""
    return F.date_format(col_or(d), "MMM yyyy")


def is_abnormal(title: str | Column, trim: bool = False, null_abnormal: bool = False) -> Column:
    """A result title that is not NORMAL.

    ``trim`` strips spaces first (so 'NORMAL ' is normal); ``null_abnormal``
    makes a null title abnormal instead of unknown.
    """
    t = col_or(title)
    if trim:
        t = F.trim(t)
    if null_abnormal:
        return ~F.coalesce(t == F.lit(NORMAL), F.lit(False))
    return t != F.lit(NORMAL)


def to_status(raw: str | Column, present: Column) -> Column:
    """Status from a submitted value: absent, true, 1, '1' or 'true' is true, all else false.

    ``raw`` is the value as JSON text (strings unquoted); ``present`` says
    whether the key was in the body at all.  An explicit null is false.
    """
    r = col_or(raw)
    return F.when(~present, F.lit(True)).otherwise(
        F.coalesce(r.isin("true", "1"), F.lit(False)))


def as_double(c: str | Column) -> Column:
    return col_or(c).cast("double")
