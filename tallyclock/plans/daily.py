"""The daily attendance report and the shift-level views it is built from.

One row per rostered shift (per covering leave span), with actual in and
out, net duration, status and overtime. All views share one plan: roster
joined to employees, punches matched by the bucketed interval join,
summarized once per shift, then projected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecalc import (
    contains_ci,
    hhmm,
    micros_between,
    hours_2dp,
    micros_to_seconds,
    whole_minutes,
)
from ..operators.leave import overlay_leave
from ..operators.matching import (
    DAILY_POLICY,
    POLICY_COLUMNS,
    SHIFT_KEY,
    match_punches,
    punch_windows,
    roster_employees,
    roster_lines,
    summarize_punches,
)
from ..operators.paging import page, with_total
from ..operators.rules import (
    OT_AFTER_GRACE,
    OT_EXCESS_HOURS,
    break_seconds,
    daily_status,
    excess_ot_micros,
    net_micros,
    with_daily_measures,
)
from ..sources.tables import Tables
from ..workspace import ensure_checkpoint_dir

DAILY_COLUMNS = [
    "employee_id",
    "name",
    "shift_date",
    "SHIFT",
    "expected_in",
    "expected_out",
    "actual_in",
    "actual_out",
    "punch_count",
    "duration",
    "status",
    "regular_ot",
    "holiday_ot",
    "weekly_off_ot",
    "total_ot",
]
FACT_KEY = SHIFT_KEY + list(DAILY_POLICY)
# Fixed order of the paged report: date, badge, then every other column.
DAILY_ORDER = ["shift_date", "employee_id"] + [
    c for c in DAILY_COLUMNS if c not in ("shift_date", "employee_id")
]

# Searchable fields of the daily report and the column each one reads.
SEARCH_FIELDS = {"employee_id": "employee_id", "name": "name", "shift": "SHIFT"}
DEFAULT_DAILY_LIMIT = 1000


def _as_date(v):
    if v is None or isinstance(v, Column):
        return v
    return F.lit(v).cast("date")


def as_of_or_today(as_of) -> Column:
    """The report cutoff: shifts dated on or after it collect no punches."""
    return F.current_date() if as_of is None else _as_date(as_of)


def selected_shifts(
    tables: Tables,
    employee=None,
    start=None,
    end=None,
    search_term: str | None = None,
    filter_by: str | None = None,
) -> DataFrame:
    """Roster rows with their employee, cut by the report's row filters.

    The filters reach the roster scan; punch matching is unaffected by them.
    A search by ``status`` is applied to the finished report instead.
    """
    df = roster_employees(tables.roster, tables.employees)
    if employee is not None:
        df = df.where(F.col("employee_id") == F.lit(employee))
    if start is not None:
        df = df.where(F.col("shift_date") >= _as_date(start))
    if end is not None:
        df = df.where(F.col("shift_date") <= _as_date(end))
    if search_term is not None and filter_by is not None and filter_by not in ("all", "status"):
        field = SEARCH_FIELDS.get(filter_by)
        df = df.where(contains_ci(field, search_term) if field else F.lit(False))
    return df


def shift_facts(
    tables: Tables,
    as_of=None,
    policy=DAILY_POLICY,
    strict: bool = False,
    **filters,
) -> DataFrame:
    """Per-shift punch count and first/last punch (see ``summarize_punches``).

    ``as_of=None`` means today. Pass ``as_of=False`` for no cutoff at all.
    """
    # Filters may be about people; without any, people are joined to the summaries of roster lines.
    filtered = any(value is not None for value in filters.values())
    shifts = selected_shifts(tables, **filters) if filtered else roster_lines(tables.roster)
    punches = tables.attendance
    if punches is not None and filters.get("employee") is not None:
        punches = punches.where(F.col("employee_id") == F.lit(filters["employee"]))
    cutoff = None if as_of is False else as_of_or_today(as_of)
    bounded = filters.get("start") is not None or filters.get("end") is not None
    return summarize_punches(
        shifts,
        punches,
        tables.shifts,
        as_of=cutoff,
        policy=policy,
        strict=strict,
        bound_punches=bounded,
        employees=None if filtered else tables.employees,
    )


def with_cutoff(facts: DataFrame, as_of) -> DataFrame:
    """Summaries without a cutoff turned into summaries as of ``as_of``.

    The cutoff only takes every punch away from shifts dated on or after the
    run date, so one summary without a cutoff serves any run date.
    """
    closed = F.col("shift_date") < as_of_or_today(as_of)
    return facts.withColumn(
        "punch_count", F.when(closed, F.col("punch_count")).otherwise(F.lit(0))
    ).withColumn("first_punch", F.when(closed, F.col("first_punch"))).withColumn(
        "last_punch", F.when(closed, F.col("last_punch"))
    )


def monthly_grouping(facts: DataFrame) -> DataFrame:
    """Daily-grouped summaries regrouped without the overtime grace column.

    Policy rows that differ only in grace merge into one group, whose count
    is the sum of theirs, exactly as grouping by break policy alone gives.
    """
    key = SHIFT_KEY + ["deduct_break", "break_time"]
    return facts.groupBy(*key).agg(
        F.sum("punch_count").cast("int").alias("punch_count"),
        F.min("first_punch").alias("first_punch"),
        F.max("last_punch").alias("last_punch"),
    )


def punch_in_out(facts: DataFrame) -> DataFrame:
    m = with_daily_measures(facts)
    return m.select(*FACT_KEY, "punch_count", "actual_in", "actual_out")


def net_worked(facts: DataFrame) -> DataFrame:
    net = net_micros()
    return facts.select(
        *FACT_KEY,
        "punch_count",
        break_seconds().cast("int").alias("break_seconds"),
        micros_to_seconds(net).alias("net_seconds"),
        hours_2dp(net).alias("duration_hours"),
        hhmm(net).alias("duration"),
    )


def regular_ot(facts: DataFrame) -> DataFrame:
    m = with_daily_measures(facts)
    return m.select(
        *FACT_KEY, "regular_ot", whole_minutes("_reg").alias("regular_ot_minutes")
    )


def rest_day_ot(facts: DataFrame) -> DataFrame:
    m = with_daily_measures(facts)
    return m.select(*FACT_KEY, "holiday_ot", "weekly_off_ot")


def total_ot(facts: DataFrame) -> DataFrame:
    m = with_daily_measures(facts)
    return m.select(
        *FACT_KEY,
        "regular_ot",
        "holiday_ot",
        "weekly_off_ot",
        "total_ot",
        F.col("total_ot_minutes").cast("long").alias("total_ot_minutes"),
    )


def excess_hours_ot(facts_with_applied: DataFrame) -> DataFrame:
    """Alternative overtime; facts must be grouped with ``break_time_applied``."""
    x = excess_ot_micros()
    return facts_with_applied.select(
        *FACT_KEY,
        "break_time_applied",
        hhmm(x).alias("excess_ot"),
    )


def _roster_date_bounds(tables: Tables):
    """First and last roster date, as one scalar subquery over the date column."""
    bounds = tables.roster.select(
        F.struct(F.min("PDATE").alias("lo"), F.max("PDATE").alias("hi"))
    ).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def leave_overlay(tables: Tables, facts: DataFrame, start=None, end=None, once: bool = False) -> DataFrame:
    """Facts with each covering leave span (with ``once``, the first) and its type name."""
    lo, hi = _as_date(start), _as_date(end)
    if lo is None or hi is None:
        rlo, rhi = _roster_date_bounds(tables)
        lo = rlo if lo is None else lo
        hi = rhi if hi is None else hi
    return overlay_leave(facts, tables.employee_leaves, tables.leaves, lo, hi, once)


def daily_rows(
    tables: Tables,
    as_of=None,
    employee=None,
    start=None,
    end=None,
    search_term: str | None = None,
    filter_by: str | None = None,
    facts: DataFrame | None = None,
    leave_once: bool = False,
    ot_rule: str = OT_AFTER_GRACE,
    keep_unpunched: bool = False,
) -> DataFrame:
    """Every daily-report row with its status, before counting and paging.

    Keeps ``emp_key``, ``leave_id`` and ``leave_name`` next to the report
    columns for views that need them. ``facts``: shift summaries computed
    already for the same cutoff (see :func:`with_cutoff`); used as given.

    ``leave_once`` lets only the span that starts first cover a shift.
    ``ot_rule`` is :data:`OT_AFTER_GRACE` or :data:`OT_EXCESS_HOURS`.
    ``keep_unpunched`` keeps an employee's shifts without punches.
    """
    if facts is None:
        policy = POLICY_COLUMNS if ot_rule == OT_EXCESS_HOURS else DAILY_POLICY
        facts = shift_facts(
            tables,
            as_of=as_of,
            policy=policy,
            employee=employee,
            start=start,
            end=end,
            search_term=search_term,
            filter_by=filter_by,
        )
    rows = with_daily_measures(leave_overlay(tables, facts, start, end, leave_once), ot_rule)
    rows = rows.withColumn(
        "status", daily_status(F.col("leave_id").isNotNull(), F.col("leave_name"))
    )
    if employee is not None and not keep_unpunched:
        # The employee filter reads the punch side: unpunched days vanish.
        rows = rows.where(F.col("punch_count") >= 1)
    if search_term is not None and filter_by == "status":
        rows = rows.where(contains_ci("status", search_term))
    return rows


def daily_report(
    tables: Tables,
    as_of=None,
    employee=None,
    start=None,
    end=None,
    search_term: str | None = None,
    filter_by: str | None = None,
    facts: DataFrame | None = None,
    **options,
) -> DataFrame:
    """The unpaged daily report with ``total_records`` on every row.

    Takes the ``options`` of :func:`daily_rows`.

    Which rows the report has does not depend on punches (every rostered
    shift appears once per covering leave span) unless it is filtered on the
    punch side (an employee) or on the status. In the other cases the count
    comes from the same plan run without punches, or from the given ``facts``,
    so counting never repeats the punch join.
    """
    rows = daily_rows(
        tables, as_of, employee, start, end, search_term, filter_by, facts, **options
    ).select(*DAILY_COLUMNS)
    if search_term is not None and filter_by == "status":
        # Which rows pass depends on punches: store the (filtered, smaller)
        # result once in the checkpoint folder so rows and count share one
        # punch matching.
        ensure_checkpoint_dir(tables.spark)
        return with_total(rows.checkpoint(), "total_records", "long")
    if employee is not None:
        # One badge: the punch scan is cut to that badge, recounting is cheap.
        return with_total(rows, "total_records", "long")
    skeleton = daily_rows(
        tables.replace(attendance=None), as_of, None, start, end, search_term, filter_by, facts, **options
    )
    total = skeleton.select(F.count(F.lit(1))).scalar()
    return rows.withColumn("total_records", total)


def daily_report_page(
    tables: Tables,
    as_of=None,
    employee=None,
    start=None,
    end=None,
    limit: int | None = None,
    offset: int | None = None,
    search_term: str | None = None,
    filter_by: str | None = None,
    **options,
) -> DataFrame:
    """One page of the daily report in its fixed order.

    All parameters and the ``options`` of :func:`daily_rows` apply together.

    Sorted by ``shift_date``, then badge in binary order, then the other
    columns, NULLs last; a NULL limit means 1000 and a NULL offset 0.
    ``total_records`` is the unpaged count.

    Unless punches decide which rows there are (see :func:`daily_report`), the
    roster tells how many rows each date has, and so which dates the page is
    made of. Only their punches are read and matched.
    """
    limit = DEFAULT_DAILY_LIMIT if limit is None else limit
    offset = 0 if offset is None else offset
    if employee is not None or (search_term is not None and filter_by == "status"):
        report = daily_report(tables, as_of, employee, start, end, search_term, filter_by, **options)
        return page(report, DAILY_ORDER, limit, offset)
    bare = daily_rows(tables.replace(attendance=None), as_of, None, start, end, search_term, filter_by, **options)
    # One row per date: the calendar bounds it, not the data.
    counts = bare.groupBy("shift_date").count().orderBy("shift_date").collect()
    dates, before, total = [], 0, 0
    for date, n in counts:
        if total + n > offset and total < offset + limit:
            before = before if dates else total
            dates.append(date)
        total += n
    if dates:
        start, end = dates[0], dates[-1]
    rows = daily_rows(tables, as_of, None, start, end, search_term, filter_by, **options).select(*DAILY_COLUMNS)
    rows = rows.withColumn("total_records", F.lit(total).cast("long"))
    return page(rows, DAILY_ORDER, limit if dates else 0, offset - before)


def daily_status_view(rows: DataFrame) -> DataFrame:
    return rows.select(*FACT_KEY, "punch_count", "leave_id", "leave_name", "status")


def leave_overlay_view(rows: DataFrame) -> DataFrame:
    return rows.select(
        *FACT_KEY, "punch_count", "leave_id", "leave_type_id", "leave_name"
    )


def punch_matches(tables: Tables, as_of=None, strict: bool = False) -> DataFrame:
    """Every (shift, punch) pair with the punch inside the shift's window.

    ``strict``: the calendar's variant, where a NULL code collects nothing
    and there is no cutoff date.
    """
    re = roster_employees(tables.roster, tables.employees)
    w = punch_windows(re, strict=strict).select(*SHIFT_KEY, "window_start", "window_end")
    cutoff = None if strict else as_of_or_today(as_of)
    m = match_punches(w, tables.attendance, as_of=cutoff)
    return m.select(
        "employee_id",
        "emp_key",
        "shift_date",
        "SHIFT",
        "expected_in",
        "expected_out",
        "punch_id",
        "punch_time",
    )


def single_shift_assignment(matches: DataFrame) -> DataFrame:
    """Give each punch to exactly one of the shifts whose windows hold it.

    Preference: a punch inside the planned span beats one outside it; then
    the shift whose planned start or end is nearest; rest days (no planned
    times) come last; ties go to the earlier shift date, then the smaller
    employee key, code and planned start. ``candidates`` tells how many
    shifts competed.
    """
    pairs = matches.dropDuplicates(
        ["punch_id", "emp_key", "shift_date", "SHIFT", "expected_in", "expected_out"]
    )
    inside = F.coalesce(
        F.col("punch_time").between(F.col("expected_in"), F.col("expected_out")), F.lit(False)
    )
    dist = F.least(
        F.abs(micros_between("expected_in", "punch_time")),
        F.abs(micros_between("expected_out", "punch_time")),
    )
    by_punch = Window.partitionBy("punch_id")
    ranked = by_punch.orderBy(
        inside.desc(),
        dist.asc_nulls_last(),
        F.col("shift_date").asc(),
        F.col("emp_key").asc(),
        F.col("SHIFT").asc_nulls_last(),
        F.col("expected_in").asc_nulls_last(),
    )
    return (
        pairs.withColumn("candidates", F.count(F.lit(1)).over(by_punch).cast("int"))
        .withColumn("_rank", F.row_number().over(ranked))
        .where(F.col("_rank") == 1)
        .select(
            "punch_id",
            "employee_id",
            "punch_time",
            "emp_key",
            "shift_date",
            "SHIFT",
            "expected_in",
            "expected_out",
            "candidates",
        )
    )


def windows_view(tables: Tables, strict: bool = False) -> DataFrame:
    re = roster_employees(tables.roster, tables.employees)
    return punch_windows(re, strict=strict).select(
        "employee_id",
        "emp_key",
        "shift_date",
        "SHIFT",
        "expected_in",
        "expected_out",
        "is_rest_day",
        "window_start",
        "window_end",
    )
