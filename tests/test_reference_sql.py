"""Every query with reference SQL returns exactly what the SQL states."""

import pytest

from compare import assert_same_rows, duck
from tallyclock import runs
from tallyclock.operators import analytics_sql, quality_sql
from tallyclock.plans import daily_sql, jobs_sql, monthly_sql, repaired_sql, timesheets_sql
from tallyclock.sources import ingest_sql

ORDERED = {
    "daily_report_page",
    "monthly_attendance_grid",
    "monthly_grid_paged",
    "monthly_search",
    "monthly_default_range",
    "monthly_cross_month",
    "attendance_calendar",
    "calendar_cross_month",
}


def _cases():
    out = {}
    for mod in (daily_sql, monthly_sql, ingest_sql, analytics_sql, quality_sql, jobs_sql, repaired_sql, timesheets_sql):
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(runs, f"{name}_run", None)
                if fn is not None:
                    out[name] = (fn, getattr(mod, attr))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_every_reference_has_a_query():
    assert len(CASES) >= 60


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference(spark, small_dir, con, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, small_dir), con, sql, ordered=name in ORDERED)


def test_report_sql_entry_first_page(spark, small_dir, con):
    df = runs.report_sql_entry_run(spark, small_dir)
    assert_same_rows(df, con, daily_sql.REPORT_SQL_ENTRY_SQL, ordered=True)


ODD_SAMPLE = [
    "shift_facts",
    "daily_attendance_report",
    "daily_search_status",
    "monthly_attendance_grid",
    "attendance_calendar",
    "monthly_totals",
    "punch_ingest",
    "punch_quarantine",
    "roster_upsert",
    "roster_change_log",
    "leave_span_load",
    "unknown_badge_punches",
    "overlapping_leave_spans",
    "double_tap_collapse",
    "department_daily_attendance",
    "payroll_export",
    "working_time_breaches",
    "punch_reconciliation",
    "erase_leavers",
]


@pytest.mark.parametrize("name", ODD_SAMPLE)
def test_odd_rows_match_reference(spark, name):
    """The same comparisons on a copy of the tables with nulls, repeats and repeated keys."""
    import os

    odd_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd_dir):
        pytest.skip("no odd-rows tables")
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), duck(odd_dir), sql, ordered=name in ORDERED)
