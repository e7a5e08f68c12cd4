"""Column expressions for durations, shift codes and text search.

Durations are kept as whole microseconds (``long``) until the last
projection, so every comparison and sum is exact; formatting to ``HH:MM``
or decimal seconds happens only at the edge of a report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Roster codes that mark a rest day. They are compared exactly: case and
# spaces count, so 'holiday' or 'Weekly Off' is an ordinary workday.
HOLIDAY = "HOLIDAY"
WEEKLY_OFF = "WEEKLY OFF"
REST_DAY_CODES = (HOLIDAY, WEEKLY_OFF)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: str | Column, b: int) -> Column:
    """Integral division (SQL ``div``); exact for longs, NULL-propagating."""
    return F.call_function("div", col(a), F.lit(b))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in microseconds; NULL when either side is NULL."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def whole_minutes(micros: str | Column) -> Column:
    """A duration in microseconds as whole minutes, truncated."""
    return idiv(micros, MICROS_PER_MINUTE)


def minutes_to_micros(minutes: str | Column) -> Column:
    return col(minutes).cast("long") * F.lit(MICROS_PER_MINUTE)


def hhmm_from_minutes(minutes: str | Column) -> Column:
    """Whole minutes as ``HH:MM``: hours padded to two digits, never cut."""
    m = col(minutes)
    return F.when(
        m.isNotNull(), F.format_string("%02d:%02d", idiv(m, 60), m % F.lit(60))
    )


def hhmm(micros: str | Column) -> Column:
    """A duration as ``HH:MM`` with the seconds truncated; NULL stays NULL."""
    return hhmm_from_minutes(idiv(micros, MICROS_PER_MINUTE))


def h_mm(micros: str | Column) -> Column:
    """A total as ``H:MM`` with unpadded, unbounded hours (``0:00``, ``168:30``)."""
    m = idiv(micros, MICROS_PER_MINUTE)
    return F.when(
        m.isNotNull(), F.format_string("%d:%02d", idiv(m, 60), m % F.lit(60))
    )


def micros_to_seconds(micros: str | Column, precision: int = 18) -> Column:
    """Exact seconds as ``decimal(precision, 6)``."""
    return (col(micros).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast(
        f"decimal({precision},6)"
    )


def hundredths_of_hour(micros: str | Column) -> Column:
    """Hours rounded half up to two places, as an integer count of 0.01 h.

    Working in integers keeps thresholds such as 0.20 h exact: 701 s rounds
    to 0.19 h and 702 s to 0.20 h.
    """
    half = MICROS_PER_HOUR // 2
    return idiv(col(micros) * F.lit(100) + F.lit(half), MICROS_PER_HOUR)


def hours_2dp(micros: str | Column) -> Column:
    """Hours rounded half up to two places as ``decimal(10,2)``."""
    return (hundredths_of_hour(micros).cast("decimal(12,0)") / F.lit(100)).cast(
        "decimal(10,2)"
    )


def norm_code(code: str | Column) -> Column:
    """Shift code as matched against policies: spaces trimmed, upper case.

    ``trim`` removes spaces only, so a tab stays part of the code.
    """
    return F.upper(F.trim(col(code)))


def is_rest_day(shift: str | Column) -> Column:
    """True for the exact rest-day markers; NULL for a NULL code."""
    return col(shift).isin(*REST_DAY_CODES)


def is_rest_day_or_false(shift: str | Column) -> Column:
    return F.coalesce(is_rest_day(shift), F.lit(False))


def is_workday_code(shift: str | Column) -> Column:
    """True when the code is set and is not a rest-day marker.

    A NULL code gives NULL, which ``when`` treats as false: such a row earns
    no overtime of any kind.
    """
    return ~is_rest_day(shift)


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def hour_start(ts: str | Column) -> Column:
    """A ``timestamp_ntz`` truncated to the hour, staying in local time."""
    t = col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def like_pattern(term: str) -> str:
    """``%term%`` for a case-insensitive substring search.

    ``%`` and ``_`` in the term stay wildcards. A backslash that does not
    escape a wildcard or another backslash is dropped (the usual SQL reading
    of such a pattern) instead of making Spark raise.
    """
    out = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            nxt = term[i + 1] if i + 1 < len(term) else ""
            if nxt in ("%", "_", "\\"):
                out.append(ch + nxt)
                i += 2
                continue
            i += 1
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def contains_ci(c: str | Column, term: str) -> Column:
    """Case-insensitive substring test; a NULL value never matches."""
    return F.coalesce(col(c).ilike(like_pattern(term)), F.lit(False))
