"""Monthly attendance: day cells, the 31-column grid and the date-keyed calendar.

Every monthly output is an aggregation of one DataFrame of *day rows*: one
row per rostered shift in the range (per covering leave span), carrying the
cell text and credited time under each of the three hours policies:

* ``all_worked``: every punched span counts, leave days included;
* ``workdays_only``: only punched workdays outside leave count;
* ``except_leave`` (the calendar): punched time counts unless on leave,
  rest-day work included, and a NULL shift code collects no punches.

The grid is a single ``groupBy`` with 31 conditional maxima and the totals in
the same pass. The calendar first reduces to one cell per person and date
(map-side partial aggregation absorbs hot keys), then collects at most one
entry per date of the range per person, a bound set by the range, not by
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecalc import (
    HOLIDAY,
    WEEKLY_OFF,
    contains_ci,
    h_mm,
    hhmm,
    is_workday_code,
    micros_to_seconds,
    month_start,
)
from ..operators.leave import overlay_leave, spans_overlapping
from ..operators.matching import MONTHLY_POLICY, roster_employees, summarize_punches
from ..operators.paging import page, with_total
from ..operators.rules import net_micros
from ..sources.published import publish
from ..sources.tables import Tables
from ..workspace import new_run_folder

DAY_NUMBERS = [f"{d:02d}" for d in range(1, 32)]
DEFAULT_MONTHLY_LIMIT = 50

# Grid cell words (the all-worked and workdays-only policies).
CELL_LEAVE = "Leave"
CELL_HOLIDAY = "Holiday"
CELL_WEEKLY_OFF = "Weekly off"
CELL_ABSENT = "Absent"
CELL_MISSING = "Missing punch"
# Calendar cell codes (the except-leave policy).
CODE_HOLIDAY, CODE_WEEKLY_OFF, CODE_ABSENT, CODE_MISSING, CODE_PRESENT = "H", "W", "A", "MP", "P"
CODE_LEAVE = "L"
CODE_NO_TIME = "-"


def _as_date(v):
    if v is None or isinstance(v, Column):
        return v
    return F.lit(v).cast("date")


def month_bounds(start=None, end=None, as_of=None) -> tuple[Column, Column]:
    """Range bounds; each NULL bound defaults on its own to the run month."""
    base = F.current_date() if as_of is None else _as_date(as_of)
    lo = _as_date(start) if start is not None else F.trunc(base, "month")
    hi = _as_date(end) if end is not None else F.last_day(base)
    return lo, hi


def leave_window_spans(leaves: DataFrame, start=None, end=None, as_of=None) -> DataFrame:
    """Leave spans overlapping the reporting range, as stored."""
    lo, hi = month_bounds(start, end, as_of)
    return spans_overlapping(leaves, lo, hi)


def _grid_code() -> Column:
    n = F.col("punch_count")
    return (
        F.when(F.col("SHIFT") == HOLIDAY, F.lit(CODE_HOLIDAY))
        .when(F.col("SHIFT") == WEEKLY_OFF, F.lit(CODE_WEEKLY_OFF))
        .when(n == 0, F.lit(CODE_ABSENT))
        .when(n == 1, F.lit(CODE_MISSING))
        .otherwise(F.lit(CODE_PRESENT))
    )


def _grid_cell(covered: Column) -> Column:
    code = F.col("status_code")
    return (
        F.when(covered, F.lit(CELL_LEAVE))
        .when(code == CODE_HOLIDAY, F.lit(CELL_HOLIDAY))
        .when(code == CODE_WEEKLY_OFF, F.lit(CELL_WEEKLY_OFF))
        .when(code == CODE_ABSENT, F.lit(CELL_ABSENT))
        .when(code == CODE_MISSING, F.lit(CELL_MISSING))
        .otherwise(hhmm("_net_us"))
    )


def _calendar_code() -> Column:
    n = F.col("_cal_n")
    return (
        F.when((n == 0) & (F.col("SHIFT") == HOLIDAY), F.lit(CODE_HOLIDAY))
        .when((n == 0) & (F.col("SHIFT") == WEEKLY_OFF), F.lit(CODE_WEEKLY_OFF))
        .when(n == 0, F.lit(CODE_ABSENT))
        .when((n == 1) & is_workday_code("SHIFT"), F.lit(CODE_MISSING))
        .otherwise(F.lit(CODE_PRESENT))
    )


def _calendar_cell(covered: Column) -> Column:
    code = F.col("cal_status_code")
    net = F.col("_cal_net_us")
    return (
        F.when(covered, F.lit(CODE_LEAVE))
        .when(code.isin(CODE_HOLIDAY, CODE_WEEKLY_OFF) & (net == 0), code)
        .when(code == CODE_ABSENT, F.lit(CODE_ABSENT))
        .when(code == CODE_MISSING, F.lit(CODE_MISSING))
        .when(code.isin(CODE_PRESENT, CODE_HOLIDAY, CODE_WEEKLY_OFF) & (net > 0), hhmm(net))
        .otherwise(F.lit(CODE_NO_TIME))
    )


def day_rows(
    tables: Tables,
    start=None,
    end=None,
    as_of=None,
    employee: str | None = None,
    search_term: str | None = None,
    whole_roster: bool = False,
    facts: DataFrame | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Day rows of a monthly report with cells and credits of all policies.

    ``whole_roster`` skips the range filter (month-end close of every month).
    Monthly reports apply no as-of cutoff: every date in range collects
    punches. ``as_of`` only sets the default range. ``facts``: summaries
    grouped by break policy without a cutoff, computed already (see
    ``daily.monthly_grouping``); they are cut to the range here. ``only``:
    people (see :func:`people`) to whom shifts and punches are cut.
    """
    shifts = roster_employees(tables.roster, tables.employees)
    leaves = tables.employee_leaves
    punches = tables.attendance
    if whole_roster:
        bounds = tables.roster.select(
            F.struct(F.min("PDATE").alias("lo"), F.max("PDATE").alias("hi"))
        ).scalar()
        lo, hi = bounds.getField("lo"), bounds.getField("hi")
    else:
        lo, hi = month_bounds(start, end, as_of)
        shifts = shifts.where(F.col("shift_date").between(lo, hi))
        leaves = spans_overlapping(leaves, lo, hi)
    if employee is not None:
        shifts = shifts.where(F.col("employee_id") == F.lit(employee))
        punches = punches.where(F.col("employee_id") == F.lit(employee))
    if search_term is not None:
        shifts = shifts.where(
            contains_ci("name", search_term) | contains_ci("employee_id", search_term)
        )
    if only is not None:
        shown = only.select(F.col("employee_id").alias("_badge"), F.col("name").alias("_name"))
        same = (F.col("employee_id") == F.col("_badge")) & F.col("name").eqNullSafe(F.col("_name"))
        shifts = shifts.join(shown, same, "left_semi")
        punches = punches.join(only.select("employee_id"), "employee_id", "left_semi")
    if facts is None:
        facts = summarize_punches(
            shifts,
            punches,
            tables.shifts,
            as_of=None,
            policy=MONTHLY_POLICY,
            bound_punches=not whole_roster,
        )
    elif not whole_roster:
        facts = facts.where(F.col("shift_date").between(lo, hi))
    rows = overlay_leave(facts, leaves, None, lo, hi)
    covered = F.col("leave_id").isNotNull()
    # The calendar's matching gives a NULL shift code no punches at all.
    cal_n = F.when(F.col("SHIFT").isNull(), F.lit(0)).otherwise(F.col("punch_count"))
    rows = (
        rows.withColumn("_net_us", net_micros(otherwise=0))
        .withColumn("status_code", _grid_code())
        .withColumn("cell", _grid_cell(covered))
        .withColumn("_all_us", F.col("_net_us"))
        .withColumn(
            "_wd_us",
            F.when(~covered & (F.col("status_code") == CODE_PRESENT), F.col("_net_us")).otherwise(
                F.lit(0).cast("long")
            ),
        )
        .withColumn("_cal_n", cal_n)
        .withColumn(
            "_cal_net_us",
            F.when(F.col("SHIFT").isNull(), F.lit(0).cast("long")).otherwise(F.col("_net_us")),
        )
        .withColumn("cal_status_code", _calendar_code())
        .withColumn("cal_cell", _calendar_cell(covered))
        .withColumn(
            "_exl_us",
            F.when(covered, F.lit(0).cast("long")).otherwise(F.col("_cal_net_us")),
        )
        .withColumn("day_number", F.dayofmonth("shift_date"))
    )
    return rows


def people(
    tables: Tables,
    start=None,
    end=None,
    as_of=None,
    employee: str | None = None,
    search_term: str | None = None,
) -> DataFrame:
    """The (badge, name) pairs a monthly report shows, without matching punches.

    The same pairs as the distinct ``employee_id``/``name`` of :func:`day_rows`
    with these arguments, read from the roster side only; used to count a
    report's people cheaply.
    """
    lo, hi = month_bounds(start, end, as_of)
    shifts = roster_employees(tables.roster, tables.employees).where(
        F.col("shift_date").between(lo, hi)
    )
    if employee is not None:
        shifts = shifts.where(F.col("employee_id") == F.lit(employee))
    if search_term is not None:
        shifts = shifts.where(
            contains_ci("name", search_term) | contains_ci("employee_id", search_term)
        )
    return shifts.select("employee_id", "name").distinct()


def page_rows(
    tables: Tables,
    start=None,
    end=None,
    limit: int | None = DEFAULT_MONTHLY_LIMIT,
    offset: int | None = 0,
    search_term: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Day rows of one page of people, and all people the report has.

    The page is chosen from the roster and stored, so Spark knows how small it
    is; then only its people's shifts and punches are read on.
    """
    everyone = people(tables, start, end, search_term=search_term)
    shown = page(everyone, PERSON_ORDER, limit, offset or 0)
    shown = publish(shown, new_run_folder(tables.spark, "report_page"))
    return day_rows(tables, start, end, only=shown), everyone


def _with_count(df: DataFrame, counted: DataFrame | None) -> DataFrame:
    if counted is None:
        return with_total(df, "total_count", "int")
    return df.withColumn("total_count", counted.select(F.count(F.lit(1)).cast("int")).scalar())


def day_cells(rows: DataFrame) -> DataFrame:
    return rows.select(
        "employee_id",
        "emp_key",
        "name",
        "shift_date",
        "day_number",
        "SHIFT",
        "punch_count",
        "leave_id",
        micros_to_seconds("_net_us").alias("net_seconds"),
        "status_code",
        "cell",
        micros_to_seconds("_all_us").alias("credited_all_worked"),
        micros_to_seconds("_wd_us").alias("credited_workdays_only"),
    )


def calendar_day_cells(rows: DataFrame) -> DataFrame:
    return rows.select(
        "employee_id",
        "emp_key",
        "name",
        "shift_date",
        "SHIFT",
        F.col("_cal_n").cast("int").alias("punch_count"),
        "leave_id",
        micros_to_seconds("_cal_net_us").alias("net_seconds"),
        F.col("cal_status_code").alias("status_code"),
        F.col("cal_cell").alias("cell"),
        micros_to_seconds("_exl_us").alias("credited_except_leave"),
    )


def employee_list(rows: DataFrame) -> DataFrame:
    return rows.select("employee_id", "name").distinct()


def greatest_string(c: Column) -> Column:
    """Aggregate: the greatest non-NULL string in binary order, NULL if none.

    Written as the maximum of the set of distinct values so the aggregation
    stays hash-based (a plain ``max`` of strings forces a sort-based
    aggregate); each set holds the few distinct cells of one day.
    """
    return F.array_max(F.collect_set(c))


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("int")


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Per person: credited totals under the three policies and day counts."""
    agg = rows.groupBy("employee_id", "name").agg(
        F.sum("_all_us").alias("_all"),
        F.sum("_wd_us").alias("_wd"),
        F.sum("_exl_us").alias("_exl"),
        _count_if(F.col("cell") == CELL_ABSENT).alias("total_absent"),
        _count_if(F.col("cell") == CELL_LEAVE).alias("total_leave"),
    )
    return agg.select(
        "employee_id",
        "name",
        micros_to_seconds("_all", 20).alias("seconds_all_worked"),
        micros_to_seconds("_wd", 20).alias("seconds_workdays_only"),
        micros_to_seconds("_exl", 20).alias("seconds_except_leave"),
        h_mm("_all").alias("hours_all_worked"),
        h_mm("_wd").alias("hours_workdays_only"),
        h_mm("_exl").alias("hours_except_leave"),
        "total_absent",
        "total_leave",
    )


def _grid(rows: DataFrame, credit: str) -> DataFrame:
    """One row per person: the greatest cell per day number and totals."""
    cells = [
        greatest_string(F.when(F.col("day_number") == i + 1, F.col("cell"))).alias(d)
        for i, d in enumerate(DAY_NUMBERS)
    ]
    agg = rows.groupBy("employee_id", "name").agg(
        *cells,
        F.sum(credit).alias("_credit"),
        _count_if(F.col("cell") == CELL_ABSENT).alias("total_absent"),
        _count_if(F.col("cell") == CELL_LEAVE).alias("total_leave"),
    )
    return agg.select(
        "employee_id",
        "name",
        *DAY_NUMBERS,
        h_mm("_credit").alias("total_hours"),
        "total_absent",
        "total_leave",
    )


PERSON_ORDER = ["employee_id", "name"]


def monthly_grid(rows: DataFrame) -> DataFrame:
    """The unpaged grid, all-worked hours, ordered by badge (binary order)."""
    return page(_grid(rows, "_all_us"), PERSON_ORDER, None, None)


def monthly_grid_paged(
    rows: DataFrame,
    limit: int | None = DEFAULT_MONTHLY_LIMIT,
    offset: int | None = 0,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Workdays-only grid with the unpaged person count, one page of it.

    An explicit ``limit=None`` returns every row after the offset.
    ``counted``: the report's people (see :func:`people`), counted instead
    of the grid itself so the count does not repeat the punch matching.
    """
    grid = _with_count(_grid(rows, "_wd_us"), counted)
    return page(grid, PERSON_ORDER, limit, offset or 0)


def _calendar(rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    keys = [*extra_keys, "employee_id", "name"]
    per_day = rows.groupBy(*keys, "shift_date").agg(
        greatest_string(F.col("cal_cell")).alias("_cell"),
        F.sum("_exl_us").alias("_exl"),
        F.count_if(F.col("cal_cell") == CODE_ABSENT).alias("_a"),
        F.count_if(F.col("cal_cell") == CODE_LEAVE).alias("_l"),
    )
    per_person = per_day.groupBy(*keys).agg(
        F.map_from_entries(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.date_format("shift_date", "yyyy-MM-dd").alias("k"),
                        F.col("_cell").alias("v"),
                    )
                )
            )
        ).alias("daily_attendance"),
        F.sum("_exl").alias("_exl"),
        F.sum("_a").cast("int").alias("total_absent"),
        F.sum("_l").cast("int").alias("total_leave"),
    )
    return per_person.select(
        *keys,
        "daily_attendance",
        h_mm("_exl").alias("total_hours"),
        "total_absent",
        "total_leave",
    )


def attendance_calendar(
    rows: DataFrame,
    limit: int | None = DEFAULT_MONTHLY_LIMIT,
    offset: int | None = 0,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Date-keyed calendar with the unpaged person count, one page of it.

    ``counted`` as in :func:`monthly_grid_paged`.
    """
    cal = _with_count(_calendar(rows), counted)
    return page(cal, PERSON_ORDER, limit, offset or 0)


def monthly_close_calendars(rows: DataFrame) -> DataFrame:
    """Calendars of every person for every month of ``whole_roster`` rows.

    Each month is an independent calendar: the same day rows cut at month
    bounds, grouped with the month as part of the key.
    """
    with_month = rows.withColumn("month", month_start("shift_date"))
    return _calendar(with_month, ("month",)).select(
        "month",
        "employee_id",
        "name",
        "daily_attendance",
        "total_hours",
        "total_absent",
        "total_leave",
    )
