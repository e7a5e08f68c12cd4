"""Punches are paid once, limits hold, every punch is accounted for, leavers are erased."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyclock.plans import reconciliation, retention, timesheets
from tallyclock.sources.published import published
from tallyclock.sources.tables import Tables

AS_OF = "2025-07-15"


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables.load(spark, small_dir)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def at(day, hour, minute=0):
    return dt.datetime(2025, 6, day, hour, minute)


def test_a_punch_counts_for_the_nearest_workday(spark):
    """Made-up shifts of one badge that compete for the same punches."""
    early, late = ("EARLY", at(1, 6), at(1, 10)), ("LATE", at(1, 12), at(1, 18))
    rest, twin = ("HOLIDAY", None, None), (None, at(1, 12), at(1, 18))
    cases = {1: (at(1, 9), [late, early]), 2: (at(1, 11), [late, early]), 3: (at(1, 11, 30), [early, late, rest]), 4: (at(1, 3), [rest]), 5: (at(1, 13), [twin, late])}
    data = [("A", dt.date(2025, 6, 1), *shift, punch, time) for punch, (time, shifts) in cases.items() for shift in shifts]
    schema = "employee_id string, shift_date date, SHIFT string, expected_in timestamp_ntz, expected_out timestamp_ntz, punch_id long, punch_time timestamp_ntz"
    found = {r.punch_id: r.SHIFT for r in timesheets.count_once(spark.createDataFrame(data, schema)).collect()}
    assert found == {1: "EARLY", 2: "EARLY", 3: "LATE", 4: "HOLIDAY", 5: "LATE"}


def test_limits_are_exact(spark):
    """Made-up days: 11 hours of rest are enough, 48 hours a week are not too many."""
    shifts = [(2, at(2, 8), at(2, 20)), (3, at(3, 7), at(3, 19)), (4, at(4, 5, 59), at(4, 17, 59)), (5, at(5, 5), at(5, 17))]
    hour = 3_600_000_000
    data = [("A", dt.date(2025, 6, d), 2, a, b, 12 * hour) for d, a, b in shifts] + [("A", dt.date(2025, 6, 6), 1, at(6, 1), at(6, 1), None)]
    schema = "employee_id string, shift_date date, punch_count long, first_punch timestamp_ntz, last_punch timestamp_ntz, _net long"
    worked = spark.createDataFrame(data, schema)
    assert rows(timesheets.working_time_breaches(worked)) == [("A", "rest", at(4, 5, 59), 659)]
    stricter = rows(timesheets.working_time_breaches(worked, 12, 47.5))
    assert ("A", "week", at(2, 0), 2880) in stricter and len(stricter) == 4


def test_a_month_replaces_itself(tables, scratch):
    may = tables.replace(roster=tables.roster.where("PDATE between '2025-05-01' and '2025-05-31'"))
    whole = rows(timesheets.payroll_export(tables, scratch, AS_OF))
    assert rows(timesheets.payroll_export(may.replace(attendance=tables.attendance.limit(0)), scratch, AS_OF)) != whole
    # A month's figures rest on the neighbouring days' shifts too, which compete for its punches.
    assert rows(timesheets.payroll_export(tables, scratch, AS_OF)) == whole


def test_every_punch_has_one_outcome(tables):
    account = reconciliation.punch_reconciliation(tables, AS_OF)
    assert account.agg(F.sum("punches")).first()[0] == tables.attendance.count()
    assert rows(account) == rows(reconciliation.punch_reconciliation(tables.replace(attendance=tables.attendance.orderBy(F.rand(1))), AS_OF))


def test_leavers_are_erased_once(spark, tables, scratch):
    """Some people's rosters are cut short, so that they have left."""
    left = F.col("EMPID").substr(-1, 1).isin("1", "2")
    given = tables.replace(roster=tables.roster.where(~left | (F.col("PDATE") < "2025-03-01")))
    log = retention.erase_leavers(given, scratch, AS_OF)
    assert log.count() > 0
    before = {"employees": given.employees, "employee_leaves": given.employee_leaves, "tbl_shift_schedule": given.roster, "attendance": given.attendance}
    kept = {name: published(spark, f"{scratch}/{name}", df.schema) for name, df in before.items()}
    erased = log.agg(*(F.sum(c) for c in ("employee_rows", "leave_rows", "roster_rows", "punch_rows"))).first()
    assert [before[n].count() - kept[n].count() for n in before] == list(erased)
    clean = given.replace(employees=kept["employees"], employee_leaves=kept["employee_leaves"], roster=kept["tbl_shift_schedule"], attendance=kept["attendance"])
    assert retention.leavers(clean, AS_OF).count() == 0


def test_later_punches_change_no_forecast(tables):
    forecast = timesheets.shift_turnout_forecast(tables, "2025-06-16")
    early = tables.replace(attendance=tables.attendance.where("received_at < '2025-06-16'"))
    assert rows(forecast) == rows(timesheets.shift_turnout_forecast(early, "2025-06-16"))
    unknown = timesheets.shift_turnout_forecast(tables.replace(attendance=tables.attendance.limit(0)), "2025-01-01")
    assert unknown.where("turnout between 0 and 1").count() == unknown.count() > 0


def test_forecast_beats_a_constant(tables):
    """Held-out accuracy on the two weeks that follow."""
    worked = timesheets.paid_shifts(tables, AS_OF).where("coalesce(SHIFT, '') not in ('HOLIDAY', 'WEEKLY OFF')")
    worked = worked.select(*timesheets.PLANNED, F.least("punch_count", F.lit(1)).alias("came"))
    past = worked.where("shift_date < '2025-06-16'").agg(F.avg("came")).first()[0]
    forecast = timesheets.shift_turnout_forecast(tables, "2025-06-16")
    both = forecast.join(worked, ["employee_id", "shift_date", "SHIFT", "expected_in", "expected_out"])
    error, constant = both.agg(F.avg((F.col("turnout") - F.col("came")) ** 2), F.avg((past - F.col("came")) ** 2)).first()
    assert error < constant
