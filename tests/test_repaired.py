"""The repaired report and the views built on it obey their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyclock.operators.staffing import absence_streaks, staffing_by_hour
from tallyclock.plans import daily, payroll, repaired
from tallyclock.sources.published import published
from tallyclock.sources.tables import Tables
from tallyclock.streaming import no_shows

AS_OF = "2025-07-15"
ROW = "emp_key long, employee_id string, name string, shift_date date, SHIFT string, status string, " + ", ".join(
    f"{c} timestamp_ntz" for c in ("expected_in", "expected_out", "actual_in", "actual_out")
)


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables.load(spark, small_dir)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_repeats_and_spelling_change_nothing(tables):
    spelt = F.concat(F.lit(" "), F.initcap("SHIFT"), F.lit("  "))
    untidy = tables.replace(
        roster=tables.roster.unionByName(tables.roster).withColumn("SHIFT", spelt),
        attendance=tables.attendance.unionByName(tables.attendance),
    )
    assert rows(repaired.repaired_rows(untidy, AS_OF)) == rows(repaired.repaired_rows(tables, AS_OF))


def test_streaks_add_up_to_absent_workdays(tables):
    report = repaired.repaired_rows(tables, AS_OF).checkpoint()
    workdays = report.where("coalesce(SHIFT, '') not in ('HOLIDAY', 'WEEKLY OFF')").groupBy("emp_key", "shift_date")
    absent = workdays.agg(F.bool_and(F.coalesce(F.col("status") == "Absent", F.lit(False))).alias("a")).where("a")
    expected = absent.groupBy("emp_key").agg(F.count("*").alias("days"))
    assert rows(absence_streaks(report, AS_OF).groupBy("emp_key").agg(F.sum("days"))) == rows(expected)


def at(day, hour, minute=0):
    return dt.datetime(2025, 6, day, hour, minute)


def test_streaks_by_hand(spark):
    """Made-up days: rest days don't end a streak, leave without a name does."""
    days = [(1, "Absent"), (2, "Absent"), (3, "Weekly Off"), (5, "Absent"), (6, "OK"), (7, "Absent"), (8, None), (9, "Absent"), (9, "OK"), (20, "Absent")]
    data = [(1, "A", None, dt.date(2025, 6, d), "WEEKLY OFF" if s == "Weekly Off" else None, s, *[None] * 4) for d, s in days]
    found = absence_streaks(spark.createDataFrame(data, ROW), "2025-06-15")
    assert [(r.first_date.day, r.last_date.day, r.days) for r in found.orderBy("first_date").collect()] == [(1, 5, 3), (7, 7, 1)]


def test_staffing_by_hand(spark):
    """Made-up shifts: a night shift, a second shift of one person, a missing punch, work on a rest day."""
    shifts = [
        (1, "NIGHT", at(1, 22), at(2, 2), at(1, 21, 55), at(2, 1)),
        (1, "SPLIT", at(1, 23), at(2, 0), at(1, 23), at(1, 23, 30)),
        (2, None, at(1, 22, 30), at(1, 23, 30), at(1, 22, 31), None),
        (3, "HOLIDAY", at(1, 22), at(1, 23), at(1, 22), at(1, 23)),
    ]
    report = spark.createDataFrame([(e, "A", None, dt.date(2025, 6, 1), s, "OK", *t) for e, s, *t in shifts], ROW)
    employees = spark.createDataFrame([(1, "x"), (2, "x"), (3, None)], "id long, department string")
    found = {(r.department, r.hour): (r.planned, r.present) for r in staffing_by_hour(report, employees).collect()}
    assert found == {
        ("x", at(1, 22)): (1, 1), ("x", at(1, 23)): (2, 1), ("x", at(2, 0)): (1, 1), ("x", at(2, 1)): (1, 0),
        (None, at(1, 22)): (0, 1),
    }


def test_report_options_apply_together(tables):
    options = {"leave_once": True, "ot_rule": "excess_hours"}
    march = ("2025-03-01", "2025-03-31")
    whole = daily.daily_report(tables, AS_OF, None, *march, **options)
    policy = ("deduct_break", "break_time", "ot_starts_after", "break_time_applied")
    facts = daily.shift_facts(tables, as_of=AS_OF, policy=policy, start=march[0], end=march[1])
    excess = daily.excess_hours_ot(facts)
    key = ["employee_id", "shift_date", "SHIFT", "expected_in"]
    assert rows(whole.select(*key, "regular_ot", "total_records")) == rows(
        excess.select(*key, "excess_ot", F.lit(facts.count()))
    )
    assert whole.where("regular_ot > '00:00' and total_ot <> regular_ot").count() == 0
    page = daily.daily_report_page(tables, AS_OF, None, *march, 20, 10, "ok", "status", **options).collect()
    ordered = sorted((r for r in whole.collect() if "ok" in (r.status or "").lower()), key=lambda r: (r.shift_date, r.employee_id))
    assert [(r.shift_date, r.employee_id) for r in page] == [(r.shift_date, r.employee_id) for r in ordered[10:30]]
    assert {r.total_records for r in page} == {len(ordered)}
    badge = ordered[0].employee_id
    own = daily.daily_report(tables, AS_OF, badge, *march, keep_unpunched=True, **options)
    assert own.count() == whole.where(F.col("employee_id") == badge).count()


def test_closed_months_stay_and_adjustments_are_booked_once(tables, scratch):
    """Punches of May and June arrive in three portions."""
    two = tables.replace(roster=tables.roster.where("PDATE >= '2025-05-01'"))
    early = two.replace(attendance=two.attendance.where("received_at < '2025-06-03'"))
    payroll.payroll_adjustments(early, scratch, "2025-06-05")
    may = rows(published(tables.spark, f"{scratch}/closed"))
    assert {r[3].month for r in may} == {5}
    first = rows(payroll.payroll_adjustments(two, scratch, AS_OF))
    ledger = published(tables.spark, f"{scratch}/adjustments").count()
    assert first and rows(payroll.payroll_adjustments(two, scratch, AS_OF)) == first
    assert published(tables.spark, f"{scratch}/adjustments").count() == ledger
    assert set(may) <= set(rows(published(tables.spark, f"{scratch}/closed")))


def test_a_month_is_closed_from_its_own_punches(spark, tables):
    """Made-up punches around a night shift of 1 June; those of other months aren't read."""
    roster = spark.createDataFrame([("A", dt.date(2025, 6, 1), "N", at(1, 22), at(2, 6), at(1, 0))], tables.roster.schema)
    times = [dt.datetime(2025, 5, 1, 8), at(1, 16, 59), at(1, 17), at(2, 11), at(2, 12), dt.datetime(2025, 7, 1, 8)]
    punches = spark.createDataFrame([(i, "A", t, "D1", None, t) for i, t in enumerate(times)], tables.attendance.schema)
    given = tables.replace(roster=roster, attendance=punches)
    assert [r.punch_id for r in payroll.punches_near(given).orderBy("punch_id").collect()] == [1, 2, 3]
    assert payroll.punches_near(given.replace(roster=roster.limit(0))).count() == 0


def test_alerts_depend_neither_on_batches_nor_on_repeats(spark, tables, scratch):
    """The feed comes in three parts, the last of them twice."""
    few = tables.replace(roster=tables.roster.where("PDATE between '2025-03-01' and '2025-03-20'"))
    found = []
    for name, parts in (("whole", [None]), ("parts", [2, 0, 1, 1])):
        shifts, clock = f"{scratch}/{name}/shifts", f"{scratch}/{name}/clock"
        start = no_shows.watched_shifts(few).withColumn("first_received", F.lit(None).cast("timestamp_ntz"))
        no_shows.publish(start, shifts, "shift_date")
        for part in parts:
            batch = few.attendance if part is None else few.attendance.where(F.col("punch_id") % 3 == part)
            no_shows.note_arrivals(batch, few, shifts, clock)
        found.append(rows(no_shows.no_show_alerts(spark, f"{scratch}/{name}")))
    assert found[0] == found[1] and {r[-1] is None for r in found[0]} == {True, False}
