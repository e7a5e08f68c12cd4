"""The report as a SQL table function."""

import pytest
from pyspark.sql import functions as F

from golden import golden_tables
from tallyclock.plans import daily, monthly
from tallyclock.plans.monthly_sql_entry import register_monthly_functions
from tallyclock.plans.sql_entry import register_report_function
from tallyclock.sources.tables import Tables


def test_terms_with_backslashes_match_as_in_the_report(spark):
    t = golden_tables(spark)
    register_report_function(spark, t, "golden_report")
    for term in ("g\\01", "G0_", "g\\_1", "01\\", "\\\\"):
        called = spark.sql(
            "SELECT * FROM golden_report(search_term => :term, filter_by => 'employee_id', as_of => DATE'2025-07-01')",
            args={"term": term},
        )
        direct = daily.daily_report_page(t, as_of="2025-07-01", limit=1000, offset=0, search_term=term, filter_by="employee_id")
        assert sorted(r.employee_id for r in called.collect()) == sorted(r.employee_id for r in direct.collect()), term


def test_functions_over_other_tables_do_not_disturb_each_other(spark):
    t = golden_tables(spark)
    register_report_function(spark, t, "whole_report")
    register_report_function(spark, t.replace(roster=t.roster.where("EMPID = 'G01'")), "short_report")
    assert spark.sql("SELECT * FROM whole_report()").count() == 23
    assert spark.sql("SELECT * FROM short_report()").count() == 1


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables.load(spark, small_dir)


@pytest.fixture(scope="module")
def called(spark, tables):
    """Run a query over the monthly table functions."""
    register_monthly_functions(spark, tables)
    return spark.sql


def test_deep_pages_of_the_daily_report(spark, tables):
    name = register_report_function(spark, tables, "paged_report")
    for offset in (0, 1234, 3300, 9999):
        page = spark.sql(f"SELECT * FROM {name}(as_of => DATE'2025-07-15', row_limit => 77, row_offset => {offset})")
        assert rows(page) == rows(daily.daily_report_page(tables, "2025-07-15", limit=77, offset=offset)), offset


def test_monthly_functions_return_the_reports(called, tables):
    days = monthly.day_rows(tables, "2025-05-15", "2025-06-15")
    assert rows(called("SELECT * FROM monthly_grid(DATE'2025-05-15', DATE'2025-06-15')")) == rows(monthly.monthly_grid(days))
    span = "start_date => DATE'2025-05-15', end_date => DATE'2025-06-15', row_limit"
    assert rows(called(f"SELECT * FROM monthly_grid_paged({span} => 3, row_offset => 4)")) == rows(monthly.monthly_grid_paged(days, 3, 4))
    assert rows(called(f"SELECT * FROM attendance_calendar({span} => NULL)")) == rows(monthly.attendance_calendar(days, None))


def test_monthly_functions_default_to_the_month_of_the_run_date(called, tables):
    found = called("SELECT * FROM monthly_grid(DATE'2025-04-10', as_of => DATE'2025-04-20')")
    assert rows(found) == rows(monthly.monthly_grid(monthly.day_rows(tables, "2025-04-10", "2025-04-30")))


def test_monthly_functions_for_one_employee_keep_absences(called, tables):
    badge = monthly.day_rows(tables, "2025-03-01", "2025-03-31").where("cell = 'Absent'").agg(F.min("employee_id")).first()[0]
    found = called(f"SELECT * FROM monthly_grid(DATE'2025-03-01', DATE'2025-03-31', employee => '{badge}')")
    assert rows(found) == rows(monthly.monthly_grid(monthly.day_rows(tables, "2025-03-01", "2025-03-31", employee=badge)))
    assert found.first().total_absent > 0


def test_a_monthly_page_matches_only_its_peoples_punches(tables):
    page, people = monthly.page_rows(tables, "2025-03-01", "2025-03-31", 2, 5)
    whole = monthly.day_rows(tables, "2025-03-01", "2025-03-31")
    counted = monthly.monthly_grid_paged(page, None, 0, people)
    assert rows(counted) == rows(monthly.monthly_grid_paged(whole, 2, 5))
    plan = page._jdf.queryExecution().executedPlan().toString()
    # Shifts and punches are each cut to the page's people where they are read.
    assert plan.count("LeftSemi, BuildRight") >= 2


def test_a_daily_page_reads_only_its_dates(tables):
    page = daily.daily_report_page(tables, "2025-07-15", limit=5, offset=1000)
    plan = page._jdf.queryExecution().optimizedPlan().toString()
    assert "datetime" in plan and plan.count("2025-0") > 3
    assert page.count() == 5
