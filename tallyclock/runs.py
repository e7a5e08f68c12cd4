"""Named runs: each reads the tables under a folder and produces one result.

Every function takes ``(spark, base_dir)`` plus keyword parameters whose
defaults are those of a scheduled run over the first half of 2025: the run
date is 2025-07-15 (shifts on or after it collect no punches), monthly
reports default to March 2025, and so on. Pass other values to run for
another period. Loads, reports kept as tables, streams and the nightly run
write their tables under ``folder`` (by default a new one in the checkpoint
folder) and return what they wrote; the other results are lazy DataFrames.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .dealing import parts_for
from .operators import analytics, clusters, quality, staffing
from .operators.matching import POLICY_COLUMNS, roster_employees, shift_policy_lookup as _policy_lookup
from .operators.rules import OT_EXCESS_HOURS
from .plans import daily, jobs, monthly, payroll, reconciliation, repaired, retention, timesheets
from .plans.monthly_sql_entry import register_monthly_functions
from .plans.sql_entry import register_report_function
from .sources import ingest
from .sources.published import PARTS, publish, published
from .sources.tables import Tables, feed_path
from .streaming import no_shows, punch_feed
from .workspace import new_run_folder

# Run date of the scheduled run the defaults describe.
RUN_DATE = "2025-07-15"
# Reporting month of the monthly defaults.
MONTH_START, MONTH_END = "2025-03-01", "2025-03-31"


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables.load(spark, base_dir)


# --- shift-level views -------------------------------------------------------


def roster_employees_run(spark, base_dir):
    """Roster lines with the employee records holding their badge; unknown badges drop out."""
    t = _t(spark, base_dir)
    return roster_employees(t.roster, t.employees)


def punch_windows_run(spark, base_dir):
    """The inclusive time window in which each rostered shift collects punches."""
    return daily.windows_view(_t(spark, base_dir))


def punch_matches_run(spark, base_dir, as_of=RUN_DATE):
    """Every (shift, punch) pair with the punch inside the shift's window, before the run date."""
    return daily.punch_matches(_t(spark, base_dir), as_of=as_of)


def punch_matches_strict_run(spark, base_dir):
    """Pairs as the calendar forms them: a NULL shift code collects nothing, no run-date cutoff."""
    return daily.punch_matches(_t(spark, base_dir), strict=True)


def shift_policy_lookup_run(spark, base_dir):
    """Each rostered shift with every policy row of its normalized code."""
    t = _t(spark, base_dir)
    re = roster_employees(t.roster, t.employees)
    return _policy_lookup(re, t.shifts).select(
        "employee_id",
        "emp_key",
        "shift_date",
        "SHIFT",
        "expected_in",
        "expected_out",
        "shift_code",
        *POLICY_COLUMNS,
    )


def shift_facts_run(spark, base_dir, as_of=RUN_DATE):
    """Per shift and policy: punch count, first and last punch."""
    f = daily.shift_facts(_t(spark, base_dir), as_of=as_of)
    return f.select(*daily.FACT_KEY, "punch_count", "first_punch", "last_punch")


def punch_in_out_run(spark, base_dir, as_of=RUN_DATE):
    """Actual in and out per shift; a lone punch goes to the nearer planned end."""
    return daily.punch_in_out(daily.shift_facts(_t(spark, base_dir), as_of=as_of))


def net_worked_run(spark, base_dir, as_of=RUN_DATE):
    """Net worked time per shift: punched span minus the policy break."""
    return daily.net_worked(daily.shift_facts(_t(spark, base_dir), as_of=as_of))


def regular_ot_run(spark, base_dir, as_of=RUN_DATE):
    """Regular overtime: time past the planned end plus the grace."""
    return daily.regular_ot(daily.shift_facts(_t(spark, base_dir), as_of=as_of))


def rest_day_ot_run(spark, base_dir, as_of=RUN_DATE):
    """Holiday and weekly-off overtime: the whole punched span of a rest day."""
    return daily.rest_day_ot(daily.shift_facts(_t(spark, base_dir), as_of=as_of))


def total_ot_run(spark, base_dir, as_of=RUN_DATE):
    """The three overtime kinds added in whole minutes."""
    return daily.total_ot(daily.shift_facts(_t(spark, base_dir), as_of=as_of))


def excess_hours_ot_run(spark, base_dir, as_of=RUN_DATE):
    """Alternative overtime: punched span minus break beyond the planned length."""
    policy = ("deduct_break", "break_time", "ot_starts_after", "break_time_applied")
    facts = daily.shift_facts(_t(spark, base_dir), as_of=as_of, policy=policy)
    return daily.excess_hours_ot(facts)


def leave_overlay_run(spark, base_dir, as_of=RUN_DATE):
    """Each shift with every leave span covering its date and the leave name."""
    return daily.leave_overlay_view(daily.daily_rows(_t(spark, base_dir), as_of=as_of))


def daily_status_run(spark, base_dir, as_of=RUN_DATE):
    """Final status of each shift and covering span."""
    return daily.daily_status_view(daily.daily_rows(_t(spark, base_dir), as_of=as_of))


# --- daily report ------------------------------------------------------------------


def daily_attendance_report_run(spark, base_dir, as_of=RUN_DATE, folder=None):
    """The whole daily report with the row count on every row, as a table by shift month."""
    folder = folder or new_run_folder(spark, "daily_attendance_report")
    return jobs.publish_daily_report(daily.daily_report(_t(spark, base_dir), as_of=as_of), folder)


def daily_report_page_run(spark, base_dir, as_of=RUN_DATE, limit=1000, offset=2000):
    """One page of the daily report in its fixed order."""
    return daily.daily_report_page(_t(spark, base_dir), as_of=as_of, limit=limit, offset=offset)


def daily_by_employee_run(spark, base_dir, as_of=RUN_DATE, employee=None, employee_key=2):
    """Report for one badge; by default the badge of employee record ``employee_key``."""
    t = _t(spark, base_dir)
    if employee is None:
        employee = t.employees.where(F.col("id") == employee_key).select("employee_id").scalar()
    return daily.daily_report(t, as_of=as_of, employee=employee)


def daily_date_range_run(spark, base_dir, as_of=RUN_DATE, start=MONTH_START, end=MONTH_END):
    """Daily report for a range of roster dates; punches outside the range still count."""
    return daily.daily_report(_t(spark, base_dir), as_of=as_of, start=start, end=end)


def daily_search_field_run(spark, base_dir, as_of=RUN_DATE, search_term="KA", filter_by="name"):
    """Daily report searched by a substring of badge, name or shift code."""
    return daily.daily_report(_t(spark, base_dir), as_of=as_of, search_term=search_term, filter_by=filter_by)


def daily_search_status_run(spark, base_dir, as_of=RUN_DATE, search_term="missing"):
    """Daily report searched by a substring of the final status."""
    return daily.daily_report(_t(spark, base_dir), as_of=as_of, search_term=search_term, filter_by="status")


def daily_as_of_cutoff_run(spark, base_dir, as_of="2025-03-15"):
    """Daily report as of an earlier run date."""
    return daily.daily_report(_t(spark, base_dir), as_of=as_of)


def report_sql_entry_run(spark, base_dir, as_of=RUN_DATE):
    """Call the daily report through its SQL table function."""
    folder = new_run_folder(spark, "report_rows")
    name = register_report_function(spark, _t(spark, base_dir), folder=folder)
    return spark.sql(f"SELECT * FROM {name}(as_of => DATE'{as_of}')")


def daily_report_request_run(spark, base_dir, as_of=RUN_DATE, start=MONTH_START, end=MONTH_END, employee_key=2):
    """Two requests with many parameters: a page of a search, and all shifts of one employee."""
    t = _t(spark, base_dir)
    options = {"leave_once": True, "ot_rule": OT_EXCESS_HOURS}
    badge = t.employees.where(F.col("id") == employee_key).select("employee_id").scalar()
    search = daily.daily_report_page(
        t, as_of, None, start, end, limit=200, offset=100, search_term="ok", filter_by="status", **options
    )
    employee = daily.daily_report(t, as_of, badge, start, end, keep_unpunched=True, **options)
    columns = [*daily.DAILY_COLUMNS, "total_records"]
    return search.select(F.lit("search").alias("call"), *columns).unionByName(
        employee.select(F.lit("employee").alias("call"), *columns)
    )


def repaired_daily_report_run(spark, base_dir, as_of=RUN_DATE, folder=None):
    """The daily report from repaired inputs: one row per planned shift."""
    folder = folder or new_run_folder(spark, "repaired_daily_report")
    return repaired.repaired_daily_report(_t(spark, base_dir), folder, as_of)


def absence_streaks_run(spark, base_dir, as_of=RUN_DATE):
    """Absent workdays in a row per person."""
    return staffing.absence_streaks(repaired.repaired_rows(_t(spark, base_dir), as_of), as_of)


def staffing_coverage_by_hour_run(spark, base_dir, as_of=RUN_DATE):
    """People planned and present per department and hour."""
    t = _t(spark, base_dir)
    return staffing.staffing_by_hour(repaired.repaired_rows(t, as_of), t.employees)


def payroll_adjustments_run(spark, base_dir, as_of=RUN_DATE, folder=None):
    """What late punches change in months that have been closed and paid."""
    return payroll.payroll_adjustments(_t(spark, base_dir), folder or new_run_folder(spark, "payroll_adjustments"), as_of)


def payroll_export_run(spark, base_dir, as_of=RUN_DATE, folder=None):
    """Monthly payroll figures per badge, every punch paid once."""
    return timesheets.payroll_export(_t(spark, base_dir), folder or new_run_folder(spark, "payroll_export"), as_of)


def working_time_breaches_run(spark, base_dir, as_of=RUN_DATE, min_rest_hours=11, max_week_hours=48):
    """Rests between working days that were too short, and weeks with too much work."""
    return timesheets.working_time_breaches(timesheets.paid_shifts(_t(spark, base_dir), as_of), min_rest_hours, max_week_hours)


def shift_turnout_forecast_run(spark, base_dir, made_on="2025-06-16", days=14):
    """Chance that each planned workday shift of the coming days is worked."""
    return timesheets.shift_turnout_forecast(_t(spark, base_dir), made_on, days)


def punch_reconciliation_run(spark, base_dir, as_of=RUN_DATE):
    """What became of the raw punches, per day received and terminal."""
    return reconciliation.punch_reconciliation(_t(spark, base_dir), as_of)


def erase_leavers_run(spark, base_dir, as_of=RUN_DATE, retention_days=90, folder=None):
    """Erase people who left longer ago than the retention period, and log it."""
    return retention.erase_leavers(_t(spark, base_dir), folder or new_run_folder(spark, "erase_leavers"), as_of, retention_days)


# --- monthly -----------------------------------------------------------------------


def _days(spark, base_dir, start=MONTH_START, end=MONTH_END, **kw):
    return monthly.day_rows(_t(spark, base_dir), start, end, **kw)


def leave_window_spans_run(spark, base_dir, start=MONTH_START, end=MONTH_END):
    """Leave spans overlapping the reporting range."""
    return monthly.leave_window_spans(_t(spark, base_dir).employee_leaves, start, end)


def day_cells_run(spark, base_dir, start=MONTH_START, end=MONTH_END):
    """Per rostered day: grid cell and credited seconds under both grid policies."""
    return monthly.day_cells(_days(spark, base_dir, start, end))


def calendar_day_cells_run(spark, base_dir, start=MONTH_START, end=MONTH_END):
    """Per rostered day: calendar cell and credited seconds under the except-leave policy."""
    return monthly.calendar_day_cells(_days(spark, base_dir, start, end))


def employee_list_run(spark, base_dir, start=MONTH_START, end=MONTH_END):
    """The (badge, name) pairs a monthly report shows."""
    return monthly.employee_list(_days(spark, base_dir, start, end))


def monthly_totals_run(spark, base_dir, start=MONTH_START, end=MONTH_END):
    """Per person: credited totals under all three policies, absences and leave days."""
    return monthly.monthly_totals(_days(spark, base_dir, start, end))


def monthly_attendance_grid_run(spark, base_dir, start=MONTH_START, end=MONTH_END, folder=None):
    """The 31-column grid with total hours, absences and leave days, as a table by month."""
    folder = folder or new_run_folder(spark, "monthly_attendance_grid")
    return jobs.publish_month(monthly.monthly_grid(_days(spark, base_dir, start, end)), folder, start)


def monthly_grid_paged_run(spark, base_dir, start=MONTH_START, end=MONTH_END, limit=50, offset=100):
    """One page of the workdays-only grid with the person count."""
    rows, people = monthly.page_rows(_t(spark, base_dir), start, end, limit, offset)
    return monthly.monthly_grid_paged(rows, None, 0, people)


def attendance_calendar_run(spark, base_dir, start=MONTH_START, end=MONTH_END, folder=None):
    """Date-keyed calendar with totals and the person count, as a table by month."""
    t = _t(spark, base_dir)
    folder = folder or new_run_folder(spark, "attendance_calendar")
    calendar = monthly.attendance_calendar(monthly.day_rows(t, start, end), None, 0, monthly.people(t, start, end))
    return jobs.publish_month(calendar, folder, start)


def monthly_default_range_run(spark, base_dir, as_of="2025-04-20"):
    """The grid for the run date's month when no range is given."""
    return monthly.monthly_grid(monthly.day_rows(_t(spark, base_dir), as_of=as_of))


def monthly_search_run(spark, base_dir, start=MONTH_START, end=MONTH_END, search_term="ka", limit=10, offset=0):
    """One page of the grid for people whose name or badge matches a term."""
    rows, people = monthly.page_rows(_t(spark, base_dir), start, end, limit, offset, search_term)
    return monthly.monthly_grid_paged(rows, None, 0, people)


def monthly_cross_month_run(spark, base_dir, start="2025-05-15", end="2025-06-15"):
    """The grid over a range spanning two months."""
    return monthly.monthly_grid(_days(spark, base_dir, start, end))


def calendar_cross_month_run(spark, base_dir, start="2025-05-15", end="2025-06-15", limit=50, offset=0):
    """First calendar page over a range spanning two months."""
    rows, people = monthly.page_rows(_t(spark, base_dir), start, end, limit, offset)
    return monthly.attendance_calendar(rows, None, 0, people)


def monthly_close_calendars_run(spark, base_dir, folder=None):
    """Calendars of every person for every month of the roster; each replaces its month in the table."""
    folder = folder or new_run_folder(spark, "monthly_close_calendars")
    calendars = monthly.monthly_close_calendars(monthly.day_rows(_t(spark, base_dir), whole_roster=True))
    return publish(calendars, folder, "month", PARTS)


def monthly_reports_sql_entry_run(spark, base_dir, start="2025-06-01", end="2025-06-30", employee_key=2, search_term="ka"):
    """Call the monthly reports through their SQL table functions, by name and by position."""
    t = _t(spark, base_dir)
    register_monthly_functions(spark, t, new_run_folder(spark, "month_days"))
    badge = t.employees.where(F.col("id") == employee_key).select("employee_id").first()
    days = ", ".join(f"'{d}', `{d}`" for d in monthly.DAY_NUMBERS)
    grid = f"map_filter(map({days}), (day, cell) -> cell IS NOT NULL)"
    calls = {
        "grid": (grid, "NULL", "monthly_grid(:start, :end)"),
        "employee": (grid, "NULL", "monthly_grid(start_date => :start, end_date => :end, employee => :employee)"),
        "paged": (grid, "total_count", "monthly_grid_paged(:start, :end, search_term => :term, row_limit => 10)"),
        "calendar": ("daily_attendance", "total_count", "attendance_calendar(DATE'2025-05-15', DATE'2025-06-15')"),
    }
    query = " UNION ALL ".join(
        f"SELECT '{call}' AS call, employee_id, name, {cells} AS cells, total_hours, total_absent, total_leave,"
        f" CAST({count} AS INT) AS total_count FROM {function}"
        for call, (cells, count, function) in calls.items()
    )
    dates = {"start": date.fromisoformat(start), "end": date.fromisoformat(end)}
    return spark.sql(query, args={**dates, "employee": badge[0] if badge else "", "term": search_term})


# --- loaders -----------------------------------------------------------------------


def punch_ingest_run(spark, base_dir, folder=None):
    """Load valid punches, one per punch id, badge trimmed, by punch date; rejected ones go to quarantine."""
    return jobs.load_punches(_t(spark, base_dir).attendance, folder or new_run_folder(spark, "punch_ingest"))


def punch_quarantine_run(spark, base_dir, folder=None):
    """Rejected punches with the reason, as a table."""
    folder = folder or new_run_folder(spark, "punch_quarantine")
    return publish(ingest.punch_quarantine(_t(spark, base_dir).attendance), folder)


def roster_upsert_run(spark, base_dir, folder=None):
    """Merge the roster into the current one; replaced lines go to its history."""
    return jobs.merge_roster_tables(spark, _t(spark, base_dir).roster, folder or new_run_folder(spark, "roster_upsert"))


def roster_change_log_run(spark, base_dir):
    """Every publication of re-published roster days, numbered."""
    return ingest.roster_change_log(_t(spark, base_dir).roster)


def employee_load_run(spark, base_dir, folder=None):
    """Load employees with the number of records holding each badge."""
    return jobs.load_employees(_t(spark, base_dir).employees, folder or new_run_folder(spark, "employee_load"))


def leave_span_load_run(spark, base_dir, folder=None):
    """Load leave spans that can cover days, with name and length; the others go to quarantine."""
    return jobs.load_leave_spans(_t(spark, base_dir), folder or new_run_folder(spark, "leave_span_load"))


def shift_policy_load_run(spark, base_dir, folder=None):
    """Load policies by normalized code, flagging codes whose variants disagree."""
    folder = folder or new_run_folder(spark, "shift_policy_load")
    return publish(ingest.shift_policy_load(_t(spark, base_dir).shifts), folder)


# --- jobs that write ---------------------------------------------------------------


def _punch_source(base_dir: str) -> str:
    return feed_path(base_dir, "attendance")


def punch_stream_ingest_run(spark, base_dir, folder=None):
    """Drain the punch feed as a stream into the punch table; returns the table."""
    folder = folder or new_run_folder(spark, "punch_stream_ingest")
    punches, _ = punch_feed.run_punch_ingest(spark, _punch_source(base_dir), folder)
    return published(spark, punches).select(
        "punch_id", "employee_id", "datetime", "device_id", "punch_type", "received_at", "punch_date"
    )


def device_hourly_counts_stream_run(spark, base_dir, folder=None):
    """Keep hourly terminal counts current from the punch feed; returns the table."""
    folder = folder or new_run_folder(spark, "device_hourly_counts_stream")
    path = punch_feed.run_device_hourly(spark, _punch_source(base_dir), folder)
    return published(spark, path).select("device_id", "hour", "punches", "badges", "late")


def punch_stream_shift_facts_run(spark, base_dir, as_of=RUN_DATE, folder=None):
    """Keep shift summaries current from the punch feed; returns the table."""
    folder = folder or new_run_folder(spark, "punch_stream_shift_facts")
    path = punch_feed.run_shift_facts(spark, _t(spark, base_dir), _punch_source(base_dir), folder, as_of)
    return published(spark, path).select(*daily.FACT_KEY, "punch_count", "first_punch", "last_punch")


def calendar_stream_refresh_run(spark, base_dir, start="2025-06-01", end="2025-06-30", folder=None):
    """Rebuild one month's calendar after each batch of the feed; returns the table."""
    folder = folder or new_run_folder(spark, "calendar_stream_refresh")
    path = punch_feed.run_calendar_refresh(
        spark, _t(spark, base_dir), _punch_source(base_dir), folder, start, end
    )
    return published(spark, path)


def no_show_alerts_stream_run(spark, base_dir, folder=None):
    """Planned shifts without a punch an hour after their start, kept current from the punch feed."""
    folder = folder or new_run_folder(spark, "no_show_alerts_stream")
    return no_shows.run_no_show_alerts(spark, _t(spark, base_dir), _punch_source(base_dir), folder)


def late_punch_restatement_run(spark, base_dir, received_before="2025-04-01 00:00:00", as_of=RUN_DATE, folder=None):
    """Shift summaries restated after late punches, flagging what changed."""
    folder = folder or new_run_folder(spark, "late_punch_restatement")
    restated = jobs.late_punch_restatement(_t(spark, base_dir), folder, received_before, as_of)
    return restated.select(*daily.FACT_KEY, "punch_count", "first_punch", "last_punch", "restated")


def nightly_attendance_run_run(spark, base_dir, as_of=RUN_DATE, out_dir=None):
    """Load and refresh every derived table for a run date; one row per table."""
    out_dir = out_dir or new_run_folder(spark, "nightly_attendance_run")
    return jobs.nightly_attendance_run(spark, _t(spark, base_dir), out_dir, as_of)


# --- analytics -----------------------------------------------------------------------


def overtime_by_employee_month_run(spark, base_dir, as_of=RUN_DATE):
    """Overtime minutes per person and month."""
    return analytics.overtime_by_employee_month(daily.shift_facts(_t(spark, base_dir), as_of=as_of))


def attendance_exceptions_run(spark, base_dir, as_of=RUN_DATE):
    """Shifts with a missing punch or an implausible session."""
    return analytics.attendance_exceptions(daily.daily_rows(_t(spark, base_dir), as_of=as_of))


def status_counts_by_date_run(spark, base_dir, as_of=RUN_DATE):
    """Shifts per status for each roster date."""
    return analytics.status_counts_by_date(daily.daily_rows(_t(spark, base_dir), as_of=as_of))


def department_daily_attendance_run(spark, base_dir, as_of=RUN_DATE):
    """Workday shifts per department and date: punched, absent, on leave."""
    t = _t(spark, base_dir)
    return analytics.department_daily_attendance(daily.daily_rows(t, as_of=as_of), t.employees)


def leave_utilization_run(spark, base_dir):
    """Leave days per person, type and month, each date once."""
    t = _t(spark, base_dir)
    spans = ingest.leave_span_load(t.employee_leaves, t.employees, t.leaves)
    return analytics.leave_utilization(spans, t.employees, t.roster)


def rest_day_work_run(spark, base_dir, as_of=RUN_DATE):
    """Rest days worked and their overtime per person and month."""
    return analytics.rest_day_work(daily.shift_facts(_t(spark, base_dir), as_of=as_of))


def hours_by_shift_month_run(spark, base_dir, as_of=RUN_DATE):
    """Worked hours per shift code and month."""
    return analytics.hours_by_shift_month(daily.shift_facts(_t(spark, base_dir), as_of=as_of))


def attendance_rate_by_month_run(spark, base_dir, as_of=RUN_DATE):
    """Share of rostered workdays punched, per person and month."""
    return analytics.attendance_rate_by_month(daily.shift_facts(_t(spark, base_dir), as_of=as_of))


def attendance_rate_by_department_month_run(spark, base_dir, as_of=RUN_DATE):
    """Share of rostered workdays punched, per department and month."""
    t = _t(spark, base_dir)
    rates = analytics.attendance_rate_by_month(daily.shift_facts(t, as_of=as_of))
    return analytics.attendance_rate_by_department_month(rates, t.employees)


def late_arrivals_run(spark, base_dir, as_of=RUN_DATE, grace_minutes=10):
    """Late shifts and minutes per person and month, judged by the current roster only."""
    t = _t(spark, base_dir)
    current = t.replace(roster=ingest.roster_upsert(t.roster))
    return analytics.late_arrivals(daily.punch_in_out(daily.shift_facts(current, as_of=as_of)), grace_minutes)


def overtime_top_by_department_run(spark, base_dir, as_of=RUN_DATE):
    """Top five overtime earners per department and month."""
    t = _t(spark, base_dir)
    ot = analytics.overtime_by_employee_month(daily.shift_facts(t, as_of=as_of))
    return analytics.overtime_top_by_department(ot, t.employees)


def device_hourly_punch_counts_run(spark, base_dir):
    """Valid punches per terminal and hour."""
    raw = _t(spark, base_dir).attendance
    return analytics.device_hourly_punch_counts(ingest.punch_ingest(raw), parts_for(raw))


def punch_delay_stats_run(spark, base_dir):
    """How late punches reach the server, per punch date."""
    return analytics.punch_delay_stats(ingest.punch_ingest(_t(spark, base_dir).attendance))


def double_tap_collapse_run(spark, base_dir):
    """Reads of a badge within three seconds of the previous one merged into one punch."""
    raw = _t(spark, base_dir).attendance
    punches = ingest.valid_punches(ingest.validate_punches(raw))
    return analytics.double_tap_collapse(punches, parts=parts_for(raw)).drop("punch_date")


def approx_daily_punchers_run(spark, base_dir):
    """Estimated distinct badges punching per day."""
    return analytics.approx_daily_punchers(ingest.punch_ingest(_t(spark, base_dir).attendance))


def approx_shift_hours_quantiles_run(spark, base_dir, as_of=RUN_DATE):
    """Approximate median and 90th percentile of net hours per code and month."""
    return analytics.approx_shift_hours_quantiles(daily.shift_facts(_t(spark, base_dir), as_of=as_of))


def approx_heavy_badges_run(spark, base_dir):
    """Badges holding at least one percent of the punch feed."""
    return analytics.approx_heavy_badges(_t(spark, base_dir).attendance)


def single_shift_punch_assignment_run(spark, base_dir, as_of=RUN_DATE):
    """Each punch given to exactly one of the shifts whose windows hold it."""
    return daily.single_shift_assignment(daily.punch_matches(_t(spark, base_dir), as_of=as_of))


# --- data quality --------------------------------------------------------------------


def unknown_badge_punches_run(spark, base_dir):
    """Badges nobody holds, with a likely intended badge."""
    t = _t(spark, base_dir)
    return quality.unknown_badge_punches(t.attendance, t.employees)


def unmatched_punches_run(spark, base_dir):
    """Punches of known badges that no roster window holds."""
    t = _t(spark, base_dir)
    return quality.unmatched_punches(t.attendance, t.roster, t.employees)


def multi_matched_punches_run(spark, base_dir, as_of=RUN_DATE):
    """Punches counted for two or more shifts."""
    return quality.multi_matched_punches(daily.punch_matches(_t(spark, base_dir), as_of=as_of))


def overlapping_leave_spans_run(spark, base_dir):
    """Pairs of one person's leave spans sharing days."""
    return quality.overlapping_leave_spans(_t(spark, base_dir).employee_leaves)


def duplicate_roster_rows_run(spark, base_dir):
    """Roster lines stored more than once."""
    return quality.duplicate_roster_rows(_t(spark, base_dir).roster)


def unpolicied_shift_codes_run(spark, base_dir):
    """Workday codes with no break or overtime policy."""
    t = _t(spark, base_dir)
    return quality.unpolicied_shift_codes(t.roster, t.shifts)


def rest_day_marker_variants_run(spark, base_dir):
    """Misspelt rest-day markers the reports treat as workdays."""
    return quality.rest_day_marker_variants(_t(spark, base_dir).roster)


def shared_badges_run(spark, base_dir):
    """Badges held by more than one employee record."""
    return quality.shared_badges(_t(spark, base_dir).employees)


def roster_without_employee_run(spark, base_dir):
    """Roster badges no employee holds."""
    t = _t(spark, base_dir)
    return quality.roster_without_employee(t.roster, t.employees)


def buddy_punch_clusters_run(spark, base_dir):
    """Groups of badges that repeatedly punch together at one terminal."""
    return clusters.buddy_punch_clusters(ingest.valid_punches(ingest.validate_punches(_t(spark, base_dir).attendance)))


def employee_identity_clusters_run(spark, base_dir):
    """Employee records resolved into persons."""
    return clusters.employee_identity_clusters(_t(spark, base_dir).employees)



# --- side outputs and comparisons ------------------------------------------------------


def employee_quarantine_run(spark, base_dir):
    """Employee records the load sets aside, with the reason."""
    return ingest.employee_quarantine(_t(spark, base_dir).employees)


def leave_span_quarantine_run(spark, base_dir):
    """Leave spans the load sets aside, with the reason."""
    t = _t(spark, base_dir)
    return ingest.leave_span_quarantine(t.employee_leaves, t.employees)


def roster_history_run(spark, base_dir):
    """Roster lines replaced by a later publication."""
    return ingest.roster_replaced(_t(spark, base_dir).roster)


def overtime_rules_by_employee_month_run(spark, base_dir, as_of=RUN_DATE):
    """Regular and excess-hours overtime side by side per person and month."""
    policy = ("deduct_break", "break_time", "ot_starts_after", "break_time_applied")
    facts = daily.shift_facts(_t(spark, base_dir), as_of=as_of, policy=policy)
    return analytics.overtime_rules_by_employee_month(facts)
