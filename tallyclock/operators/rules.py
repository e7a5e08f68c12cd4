"""Business rules applied to one summarized shift.

Each function takes a DataFrame of shift summaries (``punch_count``,
``first_punch``, ``last_punch``, expected times, policy columns, ``SHIFT``)
and returns Column expressions; all of them stay inside Spark's generated
code, with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.timecalc import (
    HOLIDAY,
    MICROS_PER_MINUTE,
    WEEKLY_OFF,
    hhmm,
    hhmm_from_minutes,
    hundredths_of_hour,
    is_workday_code,
    micros_between,
    whole_minutes,
)


def _n() -> Column:
    return F.col("punch_count")


# Session length limits, in hundredths of an hour after rounding: a session
# below 0.20 h is very short and one above 16.00 h very long.
VERY_SHORT_BELOW = 20
VERY_LONG_ABOVE = 1600

# Daily status labels.
STATUS_HOLIDAY = "Public Holiday"
STATUS_WEEKLY_OFF = "Weekly Off"
STATUS_LEAVE_PREFIX = "Leave - "
STATUS_ABSENT = "Absent"
STATUS_MISSING_OUT = "Missing punch-out"
STATUS_MISSING_IN = "Missing punch-in"
STATUS_SHORT = "Very short session"
STATUS_LONG = "Very long session"
STATUS_OK = "OK"


def span() -> Column:
    """Last minus first punch, in microseconds."""
    return micros_between("first_punch", "last_punch")


def actual_in() -> Column:
    """First punch; a lone punch only when at least as close to the start."""
    lone = F.when(
        F.abs(micros_between("expected_in", "first_punch"))
        <= F.abs(micros_between("expected_out", "first_punch")),
        F.col("first_punch"),
    )
    return F.when(_n() == 0, F.lit(None)).when(_n() == 1, lone).otherwise(F.col("first_punch"))


def actual_out() -> Column:
    """Last punch; a lone punch only when strictly closer to the end."""
    lone = F.when(
        F.abs(micros_between("expected_out", "first_punch"))
        < F.abs(micros_between("expected_in", "first_punch")),
        F.col("first_punch"),
    )
    return F.when(_n() == 0, F.lit(None)).when(_n() == 1, lone).otherwise(F.col("last_punch"))


def break_seconds() -> Column:
    """Policy break in seconds: only when ``deduct_break``; NULLs give 0."""
    return F.when(
        F.coalesce(F.col("deduct_break"), F.lit(False)),
        F.coalesce(F.col("break_time"), F.lit(0)) * F.lit(60),
    ).otherwise(F.lit(0))


def net_micros(otherwise=None) -> Column:
    """Worked span minus the break, floored at 0, when there are 2+ punches.

    Single and missing punches give ``otherwise`` (NULL for the daily report,
    0 for the monthly grids).
    """
    net = F.greatest(
        span() - break_seconds().cast("long") * F.lit(1_000_000), F.lit(0).cast("long")
    )
    expr = F.when(_n() > 1, net)
    if otherwise is not None:
        expr = expr.otherwise(F.lit(otherwise).cast("long"))
    return expr


def regular_ot_micros() -> Column:
    """Time past the planned end plus the grace, for workdays with 2+ punches.

    The grace itself is never paid; late arrival and breaks play no part.
    """
    grace = F.coalesce(F.col("ot_starts_after"), F.lit(0)).cast("long") * F.lit(
        MICROS_PER_MINUTE
    )
    over = micros_between("expected_out", "last_punch") - grace
    return F.when(is_workday_code("SHIFT") & (_n() > 1) & (over > 0), over).otherwise(
        F.lit(0).cast("long")
    )


def rest_day_ot_micros(code: str) -> Column:
    """Whole punched span on a rest day of the given code, no break taken."""
    return F.when((F.col("SHIFT") == code) & (_n() > 1), span()).otherwise(
        F.lit(0).cast("long")
    )


def holiday_ot_micros() -> Column:
    return rest_day_ot_micros(HOLIDAY)


def weekly_off_ot_micros() -> Column:
    return rest_day_ot_micros(WEEKLY_OFF)


def excess_ot_micros() -> Column:
    """Alternative overtime: span minus break beyond the planned length.

    Uses ``break_time_applied`` for the break, has no grace, and applies to
    workdays with 2+ punches and both planned times set.
    """
    brk = F.when(
        F.col("break_time_applied"),
        F.coalesce(F.col("break_time"), F.lit(0)).cast("long") * F.lit(MICROS_PER_MINUTE),
    ).otherwise(F.lit(0).cast("long"))
    planned = micros_between("expected_in", "expected_out")
    excess = span() - brk - planned
    return F.when(
        is_workday_code("SHIFT")
        & (_n() > 1)
        & F.col("expected_in").isNotNull()
        & F.col("expected_out").isNotNull()
        & (excess > 0),
        excess,
    ).otherwise(F.lit(0).cast("long"))


#: How overtime on workdays is worked out.
OT_AFTER_GRACE, OT_EXCESS_HOURS = "after_grace", "excess_hours"


def with_daily_measures(facts, ot_rule: str = OT_AFTER_GRACE):
    """Add in/out, net time and all overtime columns used by the daily report.

    ``ot_rule`` decides what ``regular_ot`` is: time past the planned end and
    its grace, or worked time beyond the planned length.
    """
    regular = {OT_AFTER_GRACE: regular_ot_micros, OT_EXCESS_HOURS: excess_ot_micros}[ot_rule]
    return (
        facts.withColumn("actual_in", actual_in())
        .withColumn("actual_out", actual_out())
        .withColumn("_net", net_micros())
        .withColumn("duration", hhmm("_net"))
        .withColumn("_hundredths", hundredths_of_hour("_net"))
        .withColumn("_reg", regular())
        .withColumn("_hol", holiday_ot_micros())
        .withColumn("_wko", weekly_off_ot_micros())
        .withColumn("regular_ot", hhmm("_reg"))
        .withColumn("holiday_ot", hhmm("_hol"))
        .withColumn("weekly_off_ot", hhmm("_wko"))
        .withColumn(
            "total_ot_minutes",
            whole_minutes(F.col("_reg"))
            + whole_minutes(F.col("_hol"))
            + whole_minutes(F.col("_wko")),
        )
        .withColumn("total_ot", hhmm_from_minutes("total_ot_minutes"))
    )


def daily_status(covered: Column, leave_name: Column) -> Column:
    """Final status of a shift; the first rule that holds wins.

    Rest days outrank punches and leave; an unpunched shift under a leave
    span shows the leave name (NULL without one); thresholds apply to the
    net hours rounded to two places. Needs :func:`with_daily_measures`.
    """
    h = F.col("_hundredths")
    return (
        F.when(F.col("SHIFT") == HOLIDAY, F.lit(STATUS_HOLIDAY))
        .when(F.col("SHIFT") == WEEKLY_OFF, F.lit(STATUS_WEEKLY_OFF))
        .when((_n() == 0) & covered, F.concat(F.lit(STATUS_LEAVE_PREFIX), leave_name))
        .when(_n() == 0, F.lit(STATUS_ABSENT))
        .when((_n() == 1) & F.col("actual_in").isNotNull(), F.lit(STATUS_MISSING_OUT))
        .when((_n() == 1) & F.col("actual_out").isNotNull(), F.lit(STATUS_MISSING_IN))
        .when(F.col("actual_in").isNull(), F.lit(STATUS_MISSING_IN))
        .when(F.col("actual_out").isNull(), F.lit(STATUS_MISSING_OUT))
        .when(h < VERY_SHORT_BELOW, F.lit(STATUS_SHORT))
        .when(h > VERY_LONG_ABOVE, F.lit(STATUS_LONG))
        .otherwise(F.lit(STATUS_OK))
    )
