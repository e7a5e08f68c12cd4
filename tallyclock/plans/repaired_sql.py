"""Reference SQL (DuckDB dialect) for the repaired daily report and what is built on it.

Each repaired table takes the place of the raw one, under its name; the plain
report is then stated over them. Tests compare the DataFrame queries with it.
"""

from .daily_sql import _MEASURES, _facts, _overlay

_REPAIRED_TABLES = """
tbl_shift_schedule AS (
  SELECT DISTINCT EMPID, PDATE, upper(trim(SHIFT, ' ')) AS SHIFT, INPUNCH, OUTPUNCH, published_at
  FROM main.tbl_shift_schedule
  QUALIFY published_at = max(published_at) OVER (PARTITION BY EMPID, PDATE)
),
shifts AS (
  SELECT DISTINCT upper(trim(shift_code, ' ')) AS shift_code, deduct_break, break_time, ot_starts_after FROM main.shifts
),
clean AS (
  SELECT DISTINCT ON (punch_id) punch_id, trim(employee_id, ' ') AS badge, datetime, received_at FROM main.attendance
  WHERE trim(employee_id, ' ') <> '' AND datetime >= TIMESTAMP '2020-01-01' AND datetime <= received_at
),
badges AS (
  SELECT badge, coalesce(
    (SELECT min(employee_id) FROM employees e WHERE e.employee_id = badge),
    (SELECT min(employee_id) FROM employees e
     WHERE regexp_full_match(badge, '[0-9]{1,6}') AND e.employee_id = lpad(badge, 7, '0')),
    badge) AS employee_id
  FROM (SELECT DISTINCT badge FROM clean)
),
attendance AS (
  SELECT employee_id, datetime FROM clean JOIN badges USING (badge)
  QUALIFY coalesce(datetime - lag(datetime) OVER (PARTITION BY employee_id ORDER BY datetime, punch_id) > INTERVAL 3 SECOND, true)
),
leave_days AS (
  SELECT employee_id, leave_id, leave_type_id, leave_start_date AS first_day,
         CAST(unnest(range(leave_start_date, leave_end_date + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day
  FROM main.employee_leaves WHERE leave_end_date >= leave_start_date AND employee_id IN (SELECT id FROM employees)
),
employee_leaves AS (
  SELECT employee_id, leave_id, leave_type_id, day AS leave_start_date, day AS leave_end_date FROM leave_days
  QUALIFY row_number() OVER (PARTITION BY employee_id, day ORDER BY first_day, leave_id) = 1
)"""

_ROWS = f"WITH {_REPAIRED_TABLES}, {_facts()}, {_MEASURES}, {_overlay()}"

REPAIRED_DAILY_REPORT_SQL = f"""{_ROWS}
SELECT employee_id, emp_key, name, shift_date, SHIFT, expected_in, expected_out, actual_in, actual_out, punch_count,
  duration, status, regular_ot, holiday_ot, weekly_off_ot,
  printf('%02d:%02d', total_ot_minutes // 60, total_ot_minutes % 60) AS total_ot
FROM st"""

ABSENCE_STREAKS_SQL = f"""{_ROWS},
days AS (
  SELECT emp_key, employee_id, name, shift_date, bool_and(coalesce(status = 'Absent', false)) AS absent,
         row_number() OVER (PARTITION BY emp_key ORDER BY shift_date) AS place
  FROM st WHERE coalesce(SHIFT, '') NOT IN ('HOLIDAY', 'WEEKLY OFF') AND shift_date < DATE '2025-07-15'
  GROUP BY emp_key, employee_id, name, shift_date
),
absences AS (
  SELECT *, place - row_number() OVER (PARTITION BY emp_key ORDER BY shift_date) AS streak FROM days WHERE absent
)
SELECT emp_key, employee_id, name, min(shift_date) AS first_date, max(shift_date) AS last_date, CAST(count(*) AS INTEGER) AS days
FROM absences GROUP BY emp_key, employee_id, name, streak"""

STAFFING_COVERAGE_BY_HOUR_SQL = f"""{_ROWS},
hours AS (
  SELECT unnest(range(TIMESTAMP '2024-12-31', TIMESTAMP '2025-07-03', INTERVAL 1 HOUR)) AS hour
),
at_work AS (
  SELECT hour, emp_key, true AS planned FROM hours JOIN st ON expected_in <= hour AND hour < expected_out
    AND coalesce(SHIFT, '') NOT IN ('HOLIDAY', 'WEEKLY OFF')
  UNION ALL
  SELECT hour, emp_key, false FROM hours JOIN st ON actual_in <= hour AND hour < actual_out
)
SELECT department, hour, count(DISTINCT emp_key) FILTER (planned) AS planned, count(DISTINCT emp_key) FILTER (NOT planned) AS present
FROM at_work JOIN employees ON id = emp_key GROUP BY department, hour"""

NO_SHOW_ALERTS_STREAM_SQL = f"""WITH {_REPAIRED_TABLES},
arrived AS (
  SELECT employee_id, datetime, received_at FROM clean JOIN badges USING (badge)
),
planned AS (
  SELECT EMPID AS employee_id, id AS emp_key, name, PDATE AS shift_date, SHIFT, INPUNCH AS expected_in, OUTPUNCH AS expected_out,
         INPUNCH + INTERVAL 60 MINUTE AS alert_at
  FROM tbl_shift_schedule JOIN employees ON employee_id = EMPID
  WHERE coalesce(SHIFT, '') NOT IN ('HOLIDAY', 'WEEKLY OFF') AND INPUNCH IS NOT NULL AND OUTPUNCH IS NOT NULL
    AND NOT EXISTS (FROM leave_days l WHERE l.employee_id = id AND l.day = PDATE)
)
SELECT p.*, min(received_at) AS resolved_at
FROM planned p LEFT JOIN arrived a ON a.employee_id = p.employee_id
  AND datetime BETWEEN expected_in - INTERVAL 5 HOUR AND expected_out + INTERVAL 5 HOUR
WHERE alert_at <= (SELECT max(received_at) FROM main.attendance)
GROUP BY ALL HAVING coalesce(min(received_at) > alert_at, true)"""

_MINUTES = "coalesce(sum(net_us // 60000000), 0) AS worked, sum(total_ot_minutes) AS ot"


def _closed_sql(month: str, closes: str) -> str:
    """A month's figures by the punches that had arrived when it closed."""
    known = _ROWS.replace("AND datetime <= received_at", f"AND datetime <= received_at AND received_at < TIMESTAMP '{closes}'")
    return f"""SELECT * FROM ({known}
SELECT emp_key, employee_id, name, date_trunc('month', shift_date) AS month, {_MINUTES} FROM st
WHERE date_trunc('month', shift_date) = DATE '{month}' GROUP BY ALL)"""


PAYROLL_ADJUSTMENTS_SQL = f"""
WITH closed AS ({" UNION ALL ".join(_closed_sql(f"2025-{m:02d}-01", f"2025-{m + 1:02d}-03") for m in range(1, 7))}),
final AS ({_ROWS}
  SELECT emp_key, date_trunc('month', shift_date) AS month, {_MINUTES} FROM st GROUP BY ALL
)
SELECT emp_key, employee_id, name, CAST(month AS DATE) AS month,
  CAST(c.worked AS BIGINT) AS closed_worked_minutes, CAST(f.worked - c.worked AS BIGINT) AS worked_adjustment,
  CAST(c.ot AS BIGINT) AS closed_ot_minutes, CAST(f.ot - c.ot AS BIGINT) AS ot_adjustment
FROM closed c JOIN final f USING (emp_key, month) WHERE c.worked <> f.worked OR c.ot <> f.ot"""
