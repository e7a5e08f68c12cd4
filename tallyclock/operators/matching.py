"""Matching clock punches to rostered shifts.

A roster row collects every punch of its badge that falls in its window:

* rest day (code exactly ``HOLIDAY`` or ``WEEKLY OFF``): the calendar day,
  00:00:00 to 23:59:59 inclusive, so 23:59:59.5 falls outside;
* workday (any other code, NULL included): ``INPUNCH - 5h`` to
  ``OUTPUNCH + 5h`` inclusive; a NULL bound matches nothing.

Windows overlap (a night shift's morning punch also falls in the next
day's window); a punch then counts for each shift, as the reports expect.

Scale: the interval join is planned as an equi-join on (badge, calendar
day) with the time test as a residual. Each window is exploded into the
one to three days it touches, and a punch has exactly one day, so a pair is
produced once. Badge-days that hold far more punches than a task should take (a shared
pool badge, say) are split at run time by adaptive execution's skew-join
handling, which this inner equi-join allows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timecalc import is_rest_day_or_false, norm_code

# Margin around the planned start and end of a workday shift.
WINDOW_MARGIN = "INTERVAL 5 HOURS"
# A rest-day window ends one second before midnight.
REST_DAY_LAST_SECOND = "INTERVAL 86399 SECONDS"

# Columns identifying a rostered shift joined to the employee holding it.
SHIFT_KEY = [
    "employee_id",
    "emp_key",
    "name",
    "shift_date",
    "SHIFT",
    "expected_in",
    "expected_out",
]

# Columns of a roster line, which is the same shift for everyone holding its badge.
LINE_KEY = [c for c in SHIFT_KEY if c not in ("emp_key", "name")]

POLICY_COLUMNS = ("deduct_break", "break_time", "ot_starts_after", "break_time_applied")
# Policy columns the daily report groups by.
DAILY_POLICY = ("deduct_break", "break_time", "ot_starts_after")
# Policy columns the monthly reports group by.
MONTHLY_POLICY = ("deduct_break", "break_time")


def roster_lines(roster: DataFrame) -> DataFrame:
    """Roster rows under the names that reports use."""
    return roster.select(
        F.col("EMPID").alias("employee_id"),
        F.col("PDATE").alias("shift_date"),
        "SHIFT",
        F.col("INPUNCH").alias("expected_in"),
        F.col("OUTPUNCH").alias("expected_out"),
        "published_at",
    )


def badge_holders(employees: DataFrame) -> DataFrame:
    """Who holds which badge (``_badge``)."""
    return employees.select(F.col("employee_id").alias("_badge"), F.col("id").cast("long").alias("emp_key"), "name")


def roster_employees(roster: DataFrame, employees: DataFrame) -> DataFrame:
    """Roster rows joined to the employees holding their badge.

    Badges compare exactly; a roster badge nobody holds drops out, a badge
    held by two employee rows gives two rows, and repeated roster rows stay
    repeated. The employee side is left to Spark's size-checked broadcast
    (or a sort-merge join when it is large).
    """
    r, e = roster_lines(roster), badge_holders(employees)
    return r.join(e, r["employee_id"] == e["_badge"], "inner").select(
        "employee_id",
        "emp_key",
        "name",
        "shift_date",
        "SHIFT",
        "expected_in",
        "expected_out",
        "published_at",
    )


def punch_windows(shifts: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``is_rest_day``, ``window_start`` and ``window_end``.

    ``strict`` is the date-keyed calendar's variant: a NULL shift code gets
    no window at all instead of being treated as a workday.
    """
    rest = is_rest_day_or_false("SHIFT")
    day_start = F.col("shift_date").cast("timestamp_ntz")
    start = F.when(rest, day_start).otherwise(F.col("expected_in") - F.expr(WINDOW_MARGIN))
    end = F.when(rest, day_start + F.expr(REST_DAY_LAST_SECOND)).otherwise(
        F.col("expected_out") + F.expr(WINDOW_MARGIN)
    )
    if strict:
        start = F.when(F.col("SHIFT").isNotNull(), start)
        end = F.when(F.col("SHIFT").isNotNull(), end)
    return shifts.withColumn("is_rest_day", rest).withColumn(
        "window_start", start
    ).withColumn("window_end", end)


def window_days(windows: DataFrame, as_of=None) -> DataFrame:
    """Each window once per calendar day it touches, in column ``_wday``.

    A window that can hold no punch (a NULL bound, start after end, or a
    shift dated on or after ``as_of``) keeps one row with a NULL day, so the
    same DataFrame also lists every shift, punched or not.
    """
    valid = (
        F.col("window_start").isNotNull()
        & F.col("window_end").isNotNull()
        & (F.col("window_start") <= F.col("window_end"))
    )
    if as_of is not None:
        valid = valid & (F.col("shift_date") < F.lit(as_of).cast("date"))
    days = F.when(
        valid,
        F.sequence(
            F.to_date("window_start"), F.to_date("window_end"), F.expr("INTERVAL 1 DAY")
        ),
    )
    return windows.withColumn("_wday", F.explode_outer(days))


def join_window_days(
    wdays: DataFrame,
    punches: DataFrame,
    bound_punches: bool = False,
    carry: Sequence[str] = (),
    with_bounds: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Inner join of :func:`window_days` rows with the punches inside them.

    The join key is (badge, day); the time test is a residual. Rows with a
    NULL day never match. ``with_bounds`` adds ``window_start`` and ``window_end``
    to rows without them; the bounds are then not moved but worked out where
    shifts and punches meet. See :func:`match_punches` for the other parameters.
    """
    # The time test reads bounds defined after the explode, so the NOT NULL
    # checks Catalyst derives from it stay above the explode and the roster
    # scan below is identical to the one listing every shift (its exchanges
    # are then reused).
    live = F.col("_wday").isNotNull()
    w = wdays.withColumn("_lo", F.when(live, F.col("window_start"))).withColumn(
        "_hi", F.when(live, F.col("window_end"))
    )
    dated = "punch_date" in punches.columns
    p = punches.select(
        F.col("employee_id").alias("_pbadge"),
        "punch_id",
        F.col("datetime").alias("punch_time"),
        *carry,
        *([F.col("punch_date").alias("_date")] if dated else []),
    ).where(F.col("_pbadge").isNotNull() & F.col("punch_time").isNotNull())
    if bound_punches:
        # Two scalars from the (already cut) shift side become literal time
        # bounds, which reach the Parquet scan and skip row groups outside
        # the reported span.
        lo, hi = w.agg(F.min("_lo"), F.max("_hi")).first()
        if lo is None:
            p = p.where(F.lit(False))
        else:
            p = p.where(
                (F.col("punch_time") >= F.lit(lo).cast("timestamp_ntz"))
                & (F.col("punch_time") <= F.lit(hi).cast("timestamp_ntz"))
            )
    # A date that came with the punches may be what they are partitioned by already.
    p = p.withColumn("_pday", F.col("_date") if dated else F.to_date("punch_time"))

    # Adaptive execution splits the partition of a hot badge-day by itself.
    cond = (w["employee_id"] == p["_pbadge"]) & (w["_wday"] == p["_pday"])
    if with_bounds is None:
        found = w.join(p, cond & p["punch_time"].between(w["_lo"], w["_hi"]), "inner")
    else:
        found = with_bounds(w.drop("window_start", "window_end", "_lo", "_hi").join(p, cond, "inner"))
        found = found.where(F.col("punch_time").between(F.col("window_start"), F.col("window_end")))
    found = found.drop("_pday", "_pbadge", "_lo", "_hi", "_date")
    return found.withColumnRenamed("_wday", "punch_date")


def match_punches(
    windows: DataFrame,
    punches: DataFrame,
    as_of=None,
    bound_punches: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pairs of (shift window, punch) with the punch inside the window.

    ``windows`` carries ``employee_id`` (the badge), ``shift_date``,
    ``window_start`` and ``window_end`` plus any payload columns; the result
    adds ``punch_id``, ``punch_time``, ``punch_date`` and the punch columns in ``carry``. ``as_of`` (a date) keeps only shifts
    dated before it. With ``bound_punches`` the punch scan is limited to the
    span of the selected windows, which pays off when the roster was cut to a
    date range.
    """
    return join_window_days(
        window_days(windows, as_of), punches, bound_punches=bound_punches, carry=carry
    )


def policies_by_code(shifts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Shift policies keyed by normalized code, with identical rows merged.

    ``_copies`` counts the policy rows behind each distinct value set: two
    rows that normalize alike with the same values both match a roster row,
    so they multiply its punch count, as a plain join-then-group would.
    """
    return shifts.groupBy(
        norm_code("shift_code").alias("_code"), *[F.col(c) for c in columns]
    ).agg(F.count(F.lit(1)).alias("_copies"))


def shift_policy_lookup(shifts_df: DataFrame, policies: DataFrame) -> DataFrame:
    """Attach every policy row whose normalized code equals the shift's."""
    p = policies.select(
        norm_code("shift_code").alias("_code"),
        "shift_code",
        *POLICY_COLUMNS,
    )
    return shifts_df.join(
        p, norm_code(shifts_df["SHIFT"]) == p["_code"], "left"
    ).drop("_code")


def summarize_punches(
    shifts_df: DataFrame,
    punches: DataFrame | None,
    shifts: DataFrame,
    as_of=None,
    policy: Sequence[str] = DAILY_POLICY,
    strict: bool = False,
    bound_punches: bool = False,
    punched_only: bool = False,
    employees: DataFrame | None = None,
) -> DataFrame:
    """One row per rostered shift and policy: punch count, first and last punch.

    ``shifts_df`` is :func:`roster_employees` output, possibly filtered;
    ``punches=None`` summarizes the shifts with no punches at all. The
    result is grouped by the shift key plus ``policy`` columns; identical
    roster rows and identical policy rows multiply ``punch_count``, and a
    shift with no punches keeps ``punch_count = 0``, or has no row with
    ``punched_only``.

    With ``employees``, ``shifts_df`` is :func:`roster_lines` output instead.
    Lines are then summarized by themselves, and the people holding their badges
    joined afterwards, so names needn't be moved with every punch and shift.

    Plan: matched pairs and the bare shift rows are unioned and grouped once,
    which is a left join plus aggregate in a single shuffle with map-side
    partial aggregation. Policies are joined after grouping, already merged
    per distinct value set, so they add no shuffle.
    """
    key = SHIFT_KEY if employees is None else LINE_KEY
    no_time = F.lit(None).cast(T.TimestampNTZType()).alias("punch_time")
    if punches is None:
        # The shifts alone: every summary with no punches (used to count
        # report rows, which do not depend on punches).
        pairs = shifts_df.select(*key, no_time)
    else:
        wdays = window_days(
            punch_windows(shifts_df, strict=strict).select(*key, "window_start", "window_end"),
            as_of,
        )
        matched = join_window_days(
            wdays, punches, bound_punches=bound_punches, with_bounds=lambda found: punch_windows(found, strict=strict)
        )
        pairs = matched.select(*key, "punch_time")
        if not punched_only:
            # Every shift, punched or not, from the same exploded rows: both
            # branches share one roster scan and its exchanges.
            pairs = wdays.select(*key, no_time).unionByName(pairs)
    facts = (
        pairs
        .groupBy(*key)
        .agg(
            F.count("punch_time").alias("_n"),
            F.min("punch_time").alias("first_punch"),
            F.max("punch_time").alias("last_punch"),
        )
    )
    if employees is not None:
        # Equal employee rows multiply the count, as equal roster rows do.
        holders = badge_holders(employees).groupBy("_badge", "emp_key", "name").agg(F.count(F.lit(1)).alias("_holders"))
        facts = facts.join(holders, facts["employee_id"] == holders["_badge"]).withColumn("_n", F.col("_n") * F.col("_holders"))
    pol = policies_by_code(shifts, policy)
    out = facts.join(pol, norm_code(facts["SHIFT"]) == pol["_code"], "left")
    return out.select(
        *SHIFT_KEY,
        *policy,
        (F.col("_n") * F.coalesce(F.col("_copies"), F.lit(1))).cast("int").alias("punch_count"),
        "first_punch",
        "last_punch",
    )


__all__ = [
    "SHIFT_KEY",
    "DAILY_POLICY",
    "MONTHLY_POLICY",
    "POLICY_COLUMNS",
    "roster_lines",
    "roster_employees",
    "punch_windows",
    "match_punches",
    "window_days",
    "join_window_days",
    "policies_by_code",
    "shift_policy_lookup",
    "summarize_punches",
]
