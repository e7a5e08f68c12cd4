"""Late arrivals and department rates on the hand-built tables."""

from golden import AS_OF, golden_tables
from tallyclock.operators import analytics
from tallyclock.plans import daily


def test_late_arrivals_count_from_the_planned_start(spark):
    in_out = daily.punch_in_out(daily.shift_facts(golden_tables(spark), as_of=AS_OF))
    found = {r.employee_id: (r.late_shifts, r.late_minutes) for r in analytics.late_arrivals(in_out).collect()}
    # G04's lone punch is nearer the planned end, so it is no arrival.
    assert found == {"G03": (1, 240), "G12": (1, 360)}
    longer = {r.employee_id for r in analytics.late_arrivals(in_out, grace_minutes=240).collect()}
    assert longer == {"G12"}


def test_department_rate_weighs_people_by_workdays(spark):
    t = golden_tables(spark)
    rates = analytics.attendance_rate_by_month(daily.shift_facts(t, as_of=AS_OF))
    moved = t.employees.selectExpr(
        "id", "employee_id", "name", "case when employee_id in ('G01', 'G02') then null else department end as department"
    )
    found = {
        r.department: (r.workdays, r.attended_days, r.rate)
        for r in analytics.attendance_rate_by_department_month(rates, moved).collect()
    }
    assert found == {None: (2, 1, 0.5), "Dept": (15, 12, 12 / 15)}
