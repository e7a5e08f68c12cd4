"""Reference SQL (DuckDB dialect) for the monthly grid, totals and calendar.

Plain range joins over the six tables registered as views; tests compare
the DataFrame queries with them.
"""

from .daily_sql import _facts, _hhmm, _us

MARCH = ("DATE '2025-03-01'", "DATE '2025-03-31'")


def _h_mm(us: str) -> str:
    return f"printf('%d:%02d', ({us}) // 60000000 // 60, ({us}) // 60000000 % 60)"


def _days(lo: str, hi: str, where: str = "TRUE") -> str:
    return (
        "WITH "
        + _facts(None, policy=("deduct_break", "break_time"))
        + f""",
f2 AS (
  SELECT * FROM facts WHERE shift_date BETWEEN {lo} AND {hi} AND {where}
),
spans AS (
  SELECT * FROM employee_leaves WHERE leave_start_date <= {hi} AND leave_end_date >= {lo}
),
d AS (
  SELECT f2.*, sp.leave_id,
    CASE WHEN punch_count > 1 THEN greatest({_us('first_punch', 'last_punch')}
         - CAST(CASE WHEN coalesce(deduct_break, false) THEN coalesce(break_time, 0) * 60 ELSE 0 END AS BIGINT) * 1000000, 0)
         ELSE 0 END AS net_us,
    CASE WHEN SHIFT IS NULL THEN 0 ELSE punch_count END AS cal_n
  FROM f2 LEFT JOIN spans sp ON sp.employee_id = f2.emp_key
       AND f2.shift_date BETWEEN sp.leave_start_date AND sp.leave_end_date
),
c AS (
  SELECT d.*,
    CASE WHEN SHIFT = 'HOLIDAY' THEN 'H' WHEN SHIFT = 'WEEKLY OFF' THEN 'W'
         WHEN punch_count = 0 THEN 'A' WHEN punch_count = 1 THEN 'MP' ELSE 'P' END AS status_code,
    CASE WHEN SHIFT IS NULL THEN 0 ELSE net_us END AS cal_net_us,
    CASE WHEN cal_n = 0 AND SHIFT = 'HOLIDAY' THEN 'H' WHEN cal_n = 0 AND SHIFT = 'WEEKLY OFF' THEN 'W'
         WHEN cal_n = 0 THEN 'A' WHEN cal_n = 1 AND SHIFT NOT IN ('HOLIDAY', 'WEEKLY OFF') THEN 'MP'
         ELSE 'P' END AS cal_code
  FROM d
),
cells AS (
  SELECT c.*,
    CASE WHEN leave_id IS NOT NULL THEN 'Leave'
         WHEN status_code = 'H' THEN 'Holiday' WHEN status_code = 'W' THEN 'Weekly off'
         WHEN status_code = 'A' THEN 'Absent' WHEN status_code = 'MP' THEN 'Missing punch'
         ELSE {_hhmm('net_us')} END AS cell,
    net_us AS all_us,
    CASE WHEN leave_id IS NULL AND status_code = 'P' THEN net_us ELSE 0 END AS wd_us,
    CASE WHEN leave_id IS NOT NULL THEN 'L'
         WHEN cal_code IN ('H', 'W') AND cal_net_us = 0 THEN cal_code
         WHEN cal_code = 'A' THEN 'A' WHEN cal_code = 'MP' THEN 'MP'
         WHEN cal_code IN ('P', 'H', 'W') AND cal_net_us > 0 THEN {_hhmm('cal_net_us')}
         ELSE '-' END AS cal_cell,
    CASE WHEN leave_id IS NOT NULL THEN 0 ELSE cal_net_us END AS exl_us
  FROM c
)"""
    )


def _grid_sql(lo: str, hi: str, credit: str, where: str = "TRUE", paged: str = "") -> str:
    days = ",\n  ".join(
        f"max(CASE WHEN day(shift_date) = {d} THEN cell END) AS \"{d:02d}\"" for d in range(1, 32)
    )
    total = ", CAST(COUNT(*) OVER () AS INTEGER) AS total_count" if paged else ""
    return (
        _days(lo, hi, where)
        + f"""
SELECT employee_id, name,
  {days},
  {_h_mm(f'sum({credit})')} AS total_hours,
  CAST(count_if(cell = 'Absent') AS INTEGER) AS total_absent,
  CAST(count_if(cell = 'Leave') AS INTEGER) AS total_leave{total}
FROM cells GROUP BY employee_id, name
ORDER BY employee_id, name NULLS LAST {paged}"""
    )


def _calendar_sql(lo: str, hi: str, paged: str = "") -> str:
    return (
        _days(lo, hi)
        + f""",
per_day AS (
  SELECT employee_id, name, shift_date, max(cal_cell) AS cell, sum(exl_us) AS exl,
         count_if(cal_cell = 'A') AS a, count_if(cal_cell = 'L') AS l
  FROM cells GROUP BY employee_id, name, shift_date
)
SELECT employee_id, name,
  map_from_entries(list((strftime(shift_date, '%Y-%m-%d'), cell) ORDER BY shift_date)) AS daily_attendance,
  {_h_mm('sum(exl)')} AS total_hours,
  CAST(sum(a) AS INTEGER) AS total_absent, CAST(sum(l) AS INTEGER) AS total_leave,
  CAST(COUNT(*) OVER () AS INTEGER) AS total_count
FROM per_day GROUP BY employee_id, name
ORDER BY employee_id, name NULLS LAST {paged}"""
    )


LEAVE_WINDOW_SPANS_SQL = f"""
SELECT * FROM employee_leaves
WHERE leave_start_date <= {MARCH[1]} AND leave_end_date >= {MARCH[0]}"""

DAY_CELLS_SQL = (
    _days(*MARCH)
    + """
SELECT employee_id, emp_key, name, shift_date, CAST(day(shift_date) AS INTEGER) AS day_number, SHIFT,
  punch_count, leave_id, CAST(net_us / 1000000 AS DECIMAL(18,6)) AS net_seconds, status_code, cell,
  CAST(all_us / 1000000 AS DECIMAL(18,6)) AS credited_all_worked,
  CAST(wd_us / 1000000 AS DECIMAL(18,6)) AS credited_workdays_only
FROM cells"""
)

CALENDAR_DAY_CELLS_SQL = (
    _days(*MARCH)
    + """
SELECT employee_id, emp_key, name, shift_date, SHIFT, CAST(cal_n AS INTEGER) AS punch_count, leave_id,
  CAST(cal_net_us / 1000000 AS DECIMAL(18,6)) AS net_seconds, cal_code AS status_code, cal_cell AS cell,
  CAST(exl_us / 1000000 AS DECIMAL(18,6)) AS credited_except_leave
FROM cells"""
)

EMPLOYEE_LIST_SQL = _days(*MARCH) + "\nSELECT DISTINCT employee_id, name FROM cells"

MONTHLY_TOTALS_SQL = (
    _days(*MARCH)
    + f"""
SELECT employee_id, name,
  CAST(sum(all_us) / 1000000 AS DECIMAL(20,6)) AS seconds_all_worked,
  CAST(sum(wd_us) / 1000000 AS DECIMAL(20,6)) AS seconds_workdays_only,
  CAST(sum(exl_us) / 1000000 AS DECIMAL(20,6)) AS seconds_except_leave,
  {_h_mm('sum(all_us)')} AS hours_all_worked,
  {_h_mm('sum(wd_us)')} AS hours_workdays_only,
  {_h_mm('sum(exl_us)')} AS hours_except_leave,
  CAST(count_if(cell = 'Absent') AS INTEGER) AS total_absent,
  CAST(count_if(cell = 'Leave') AS INTEGER) AS total_leave
FROM cells GROUP BY employee_id, name"""
)

MONTHLY_ATTENDANCE_GRID_SQL = _grid_sql(*MARCH, "all_us")

MONTHLY_GRID_PAGED_SQL = _grid_sql(*MARCH, "wd_us", paged="LIMIT 50 OFFSET 100")

MONTHLY_SEARCH_SQL = _grid_sql(
    *MARCH, "wd_us", where="(name ILIKE '%ka%' OR employee_id ILIKE '%ka%')", paged="LIMIT 10 OFFSET 0"
)

MONTHLY_DEFAULT_RANGE_SQL = _grid_sql("DATE '2025-04-01'", "DATE '2025-04-30'", "all_us")

MONTHLY_CROSS_MONTH_SQL = _grid_sql("DATE '2025-05-15'", "DATE '2025-06-15'", "all_us")

ATTENDANCE_CALENDAR_SQL = _calendar_sql(*MARCH)

CALENDAR_CROSS_MONTH_SQL = _calendar_sql("DATE '2025-05-15'", "DATE '2025-06-15'", "LIMIT 50 OFFSET 0")


def _call_sql(call: str, report: str, cells: str, count: str) -> str:
    return f"""
SELECT '{call}' AS call, employee_id, name, {cells} AS cells, total_hours, total_absent, total_leave,
  CAST({count} AS INTEGER) AS total_count
FROM ({report})"""


_GRID_CELLS = "map_from_entries(list_filter([" + ", ".join(f"('{d:02d}', \"{d:02d}\")" for d in range(1, 32)) + "], lambda e: e[2] IS NOT NULL))"
_JUNE = ("DATE '2025-06-01'", "DATE '2025-06-30'")
_SECOND = "employee_id = (SELECT employee_id FROM employees WHERE id = 2)"
_KA = "(name ILIKE '%ka%' OR employee_id ILIKE '%ka%')"

MONTHLY_REPORTS_SQL_ENTRY_SQL = " UNION ALL ".join(
    [
        _call_sql("grid", _grid_sql(*_JUNE, "all_us"), _GRID_CELLS, "NULL"),
        _call_sql("employee", _grid_sql(*_JUNE, "all_us", where=_SECOND), _GRID_CELLS, "NULL"),
        _call_sql("paged", _grid_sql(*_JUNE, "wd_us", where=_KA, paged="LIMIT 10 OFFSET 0"), _GRID_CELLS, "total_count"),
        _call_sql("calendar", CALENDAR_CROSS_MONTH_SQL, "daily_attendance", "total_count"),
    ]
)
