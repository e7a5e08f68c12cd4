"""Hand-worked cases for every reachable branch of the daily and monthly rules."""

import pytest

from golden import AS_OF, golden_tables
from tallyclock.plans import daily, monthly

# case: (punch_count, duration, status, regular_ot, holiday_ot, weekly_off_ot)
DAILY = {
    "G01": (3, "08:45", "OK", "01:15", "00:00", "00:00"),
    "G02": (0, None, "Absent", "00:00", "00:00", "00:00"),
    "G03": (1, None, "Missing punch-out", "00:00", "00:00", "00:00"),
    "G04": (1, None, "Missing punch-in", "00:00", "00:00", "00:00"),
    "G05": (2, "00:00", "Very short session", "00:00", "00:00", "00:00"),
    "G06": (2, "00:11", "Very short session", "00:00", "00:00", "00:00"),
    "G07": (2, "00:11", "OK", "00:00", "00:00", "00:00"),
    "G08": (2, "17:00", "Very long session", "04:30", "00:00", "00:00"),
    "G09": (2, "16:00", "OK", "03:30", "00:00", "00:00"),
    "G10": (2, "16:00", "Very long session", "03:30", "00:00", "00:00"),
    "G11": (2, "07:40", "OK", "00:20", "00:00", "00:00"),
    "G12": (2, "03:00", "OK", "01:30", "00:00", "00:00"),
    "G13": (2, "04:30", "Public Holiday", "00:00", "04:30", "00:00"),
    "G14": (2, "04:30", "Weekly Off", "00:00", "00:00", "04:30"),
    "G15": (0, None, "Weekly Off", "00:00", "00:00", "00:00"),
    "G16": (1, None, "Weekly Off", "00:00", "00:00", "00:00"),
    "G17": (0, None, "Leave - Annual", "00:00", "00:00", "00:00"),
    "G18": (2, "07:00", "OK", "00:00", "00:00", "00:00"),
    "G19": (0, None, "Public Holiday", "00:00", "00:00", "00:00"),
    "G20": (0, None, None, "00:00", "00:00", "00:00"),
    "G21": (0, None, "Absent", "00:00", "00:00", "00:00"),
    "G22": (2, "09:00", "OK", "00:00", "00:00", "00:00"),
    "G23": (0, None, "Public Holiday", "00:00", "00:00", "00:00"),
}

# case: (grid cell, all-worked seconds, workdays-only seconds, calendar cell, except-leave seconds)
MONTHLY = {
    "G01": ("08:45", 31500, 31500, "08:45", 31500),
    "G02": ("Absent", 0, 0, "A", 0),
    "G03": ("Missing punch", 0, 0, "MP", 0),
    "G04": ("Missing punch", 0, 0, "MP", 0),
    "G05": ("00:00", 0, 0, "-", 0),
    "G06": ("00:11", 701, 701, "00:11", 701),
    "G07": ("00:11", 702, 702, "00:11", 702),
    "G08": ("17:00", 61200, 61200, "17:00", 61200),
    "G09": ("16:00", 57617, 57617, "16:00", 57617),
    "G10": ("16:00", 57618, 57618, "16:00", 57618),
    "G11": ("07:40", 27600, 27600, "07:40", 27600),
    "G12": ("03:00", 10800, 10800, "03:00", 10800),
    "G13": ("Holiday", 16200, 0, "04:30", 16200),
    "G14": ("Weekly off", 16200, 0, "04:30", 16200),
    "G15": ("Weekly off", 0, 0, "W", 0),
    "G16": ("Weekly off", 0, 0, "-", 0),
    "G17": ("Leave", 0, 0, "L", 0),
    "G18": ("Leave", 25200, 0, "L", 0),
    "G19": ("Leave", 0, 0, "L", 0),
    "G20": ("Leave", 0, 0, "L", 0),
    "G21": ("Absent", 0, 0, "A", 0),
    "G22": ("09:00", 32400, 32400, "A", 0),
    "G23": ("Holiday", 0, 0, "H", 0),
}


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def report(tables):
    rows = daily.daily_report(tables, as_of=AS_OF).collect()
    return {r["employee_id"]: r for r in rows}


@pytest.mark.parametrize("case", sorted(DAILY))
def test_daily_report_case(report, case):
    n, duration, status, reg, hol, wko = DAILY[case]
    r = report[case]
    assert r["punch_count"] == n
    assert r["duration"] == duration
    assert r["status"] == status
    assert (r["regular_ot"], r["holiday_ot"], r["weekly_off_ot"]) == (reg, hol, wko)
    parts = [x for x in (reg, hol, wko) if x != "00:00"]
    assert r["total_ot"] == (parts[0] if parts else "00:00")
    assert r["total_records"] == len(DAILY)


def test_excess_hours_rule(tables):
    policy = ("deduct_break", "break_time", "ot_starts_after", "break_time_applied")
    facts = daily.shift_facts(tables, as_of=AS_OF, policy=policy)
    got = {r["employee_id"]: r["excess_ot"] for r in daily.excess_hours_ot(facts).collect()}
    assert got["G01"] == "00:45"
    assert got["G08"] == "09:00"
    assert got["G09"] == "08:00"
    assert got["G11"] == "00:25"
    assert got["G12"] == "00:00"
    assert got["G13"] == "00:00"


def test_lone_punch_in_and_out(tables):
    rows = {r["employee_id"]: r for r in daily.punch_in_out(daily.shift_facts(tables, as_of=AS_OF)).collect()}
    assert rows["G03"]["actual_in"] is not None and rows["G03"]["actual_out"] is None
    assert rows["G04"]["actual_in"] is None and rows["G04"]["actual_out"] is not None


def test_cutoff_makes_day_absent(tables):
    rows = {r["employee_id"]: r for r in daily.daily_report(tables, as_of="2025-06-02").collect()}
    assert rows["G01"]["punch_count"] == 0
    assert rows["G01"]["status"] == "Absent"
    assert rows["G17"]["status"] == "Leave - Annual"


@pytest.fixture(scope="module")
def days(tables):
    return monthly.day_rows(tables, "2025-06-01", "2025-06-30")


@pytest.fixture(scope="module")
def cells(days):
    grid = {r["employee_id"]: r for r in monthly.day_cells(days).collect()}
    cal = {r["employee_id"]: r for r in monthly.calendar_day_cells(days).collect()}
    return grid, cal


@pytest.mark.parametrize("case", sorted(MONTHLY))
def test_monthly_cells(cells, case):
    cell, all_s, wd_s, cal_cell, exl_s = MONTHLY[case]
    grid, cal = cells
    g, c = grid[case], cal[case]
    assert g["cell"] == cell
    assert float(g["credited_all_worked"]) == pytest.approx(all_s, abs=1)
    assert float(g["credited_workdays_only"]) == pytest.approx(wd_s, abs=1)
    assert c["cell"] == cal_cell
    assert float(c["credited_except_leave"]) == pytest.approx(exl_s, abs=1)


def test_grid_and_calendar_rows(days):
    grid = {r["employee_id"]: r for r in monthly.monthly_grid(days).collect()}
    assert grid["G01"]["02"] == "08:45"
    assert grid["G01"]["total_hours"] == "8:45"
    assert grid["G02"]["total_absent"] == 1
    assert grid["G17"]["total_leave"] == 1
    cal = {r["employee_id"]: r for r in monthly.attendance_calendar(days, None, 0).collect()}
    assert cal["G13"]["daily_attendance"] == {"2025-06-02": "04:30"}
    assert cal["G13"]["total_hours"] == "4:30"
    assert cal["G02"]["total_count"] == len(MONTHLY)
