"""Reference SQL (DuckDB dialect) for the analytics views; tests compare against it."""

from ..plans.daily_sql import _MEASURES, _facts, _overlay
from ..plans.monthly_sql import _calendar_sql, _days
from ..sources.ingest_sql import PUNCH_INGEST_SQL

_MM = "WITH " + _facts() + "," + _MEASURES
_ST = _MM + "," + _overlay()

OVERTIME_BY_EMPLOYEE_MONTH_SQL = (
    _MM
    + """
SELECT employee_id, name, CAST(date_trunc('month', shift_date) AS DATE) AS month,
  CAST(sum(reg_us // 60000000) AS BIGINT) AS regular_minutes,
  CAST(sum(hol_us // 60000000) AS BIGINT) AS holiday_minutes,
  CAST(sum(wko_us // 60000000) AS BIGINT) AS weekly_off_minutes,
  CAST(sum(total_ot_minutes) AS BIGINT) AS total_minutes,
  CAST(count_if(total_ot_minutes > 0) AS INTEGER) AS shifts_with_ot
FROM mm GROUP BY ALL"""
)

ATTENDANCE_EXCEPTIONS_SQL = (
    _ST
    + """
SELECT employee_id, name, shift_date, SHIFT, expected_in, expected_out, actual_in, actual_out,
  punch_count, duration, status
FROM st WHERE status IN ('Missing punch-in', 'Missing punch-out', 'Very short session', 'Very long session')"""
)

STATUS_COUNTS_BY_DATE_SQL = (
    _ST
    + """
SELECT shift_date, count(*) AS rows,
  count_if(status = 'OK') AS ok, count_if(status = 'Absent') AS absent,
  count_if(status LIKE 'Leave - %') AS leave,
  count_if(status IN ('Missing punch-in', 'Missing punch-out')) AS missing_punch,
  count_if(status = 'Very short session') AS very_short, count_if(status = 'Very long session') AS very_long,
  count_if(status = 'Public Holiday') AS public_holiday, count_if(status = 'Weekly Off') AS weekly_off,
  count_if(status IS NULL) AS unknown
FROM st GROUP BY shift_date"""
)

DEPARTMENT_DAILY_ATTENDANCE_SQL = (
    _ST
    + """
SELECT e.department, st.shift_date, count(*) AS workday_rows,
  count_if(punch_count >= 1) AS punched, count_if(status = 'Absent') AS absent,
  count_if(coalesce(status LIKE 'Leave - %' OR (status IS NULL AND punch_count = 0), false)) AS on_leave,
  count_if(status = 'Absent') / count(*) AS absence_rate
FROM st LEFT JOIN employees e ON e.id = st.emp_key
WHERE coalesce(SHIFT NOT IN ('HOLIDAY', 'WEEKLY OFF'), true)
GROUP BY e.department, st.shift_date"""
)

LEAVE_UTILIZATION_SQL = """
WITH spans AS (
  SELECT s.*, l.leave_name FROM employee_leaves s LEFT JOIN leaves l ON l.id = s.leave_type_id
  WHERE s.leave_end_date IS NOT NULL AND s.leave_end_date >= s.leave_start_date
    AND s.employee_id IN (SELECT id FROM employees)
), days AS (
  SELECT DISTINCT employee_id, leave_type_id, leave_name,
    CAST(unnest(generate_series(leave_start_date, leave_end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans
), work AS (
  SELECT DISTINCT EMPID, PDATE FROM tbl_shift_schedule
  WHERE coalesce(SHIFT NOT IN ('HOLIDAY', 'WEEKLY OFF'), true)
)
SELECT d.employee_id, d.leave_type_id, first(d.leave_name) AS leave_name,
  CAST(date_trunc('month', d.day) AS DATE) AS month,
  CAST(count(*) AS INTEGER) AS leave_days,
  CAST(count_if(w.EMPID IS NOT NULL) AS INTEGER) AS rostered_leave_days
FROM days d LEFT JOIN employees e ON e.id = d.employee_id
LEFT JOIN work w ON w.EMPID = e.employee_id AND w.PDATE = d.day
GROUP BY d.employee_id, d.leave_type_id, month"""

REST_DAY_WORK_SQL = (
    _MM
    + """
SELECT employee_id, name, CAST(date_trunc('month', shift_date) AS DATE) AS month,
  CAST(count_if(SHIFT = 'HOLIDAY') AS INTEGER) AS holidays_worked,
  CAST(count_if(SHIFT = 'WEEKLY OFF') AS INTEGER) AS weekly_offs_worked,
  CAST(sum(hol_us // 60000000 + wko_us // 60000000) AS BIGINT) AS rest_day_minutes
FROM mm WHERE SHIFT IN ('HOLIDAY', 'WEEKLY OFF') AND punch_count > 1 GROUP BY ALL"""
)

HOURS_BY_SHIFT_MONTH_SQL = (
    _MM
    + """
SELECT upper(trim(SHIFT)) AS code, CAST(date_trunc('month', shift_date) AS DATE) AS month,
  count(*) AS shifts, count_if(punch_count > 1) AS worked_shifts,
  CAST(CAST(sum(net_us) AS DECIMAL(38,0)) / 3600000000 AS DECIMAL(20,6)) AS net_hours,
  CASE WHEN count_if(punch_count > 1) > 0
       THEN CAST(CAST(CAST(sum(net_us) AS DECIMAL(38,0)) / 3600000000 AS DECIMAL(20,6)) AS DOUBLE) / count_if(punch_count > 1) END AS avg_net_hours
FROM mm GROUP BY ALL"""
)

ATTENDANCE_RATE_BY_MONTH_SQL = (
    "WITH "
    + _facts()
    + """,
d AS (
  SELECT employee_id, name, shift_date, max(CAST(punch_count >= 1 AS INTEGER)) AS attended
  FROM facts WHERE coalesce(SHIFT NOT IN ('HOLIDAY', 'WEEKLY OFF'), true)
  GROUP BY employee_id, name, shift_date
)
SELECT employee_id, name, CAST(date_trunc('month', shift_date) AS DATE) AS month,
  CAST(count(*) AS INTEGER) AS workdays, CAST(sum(attended) AS INTEGER) AS attended_days,
  sum(attended) / count(*) AS rate
FROM d GROUP BY ALL"""
)

OVERTIME_TOP_BY_DEPARTMENT_SQL = (
    "WITH ot AS ("
    + OVERTIME_BY_EMPLOYEE_MONTH_SQL
    + """),
dept AS (
  SELECT employee_id AS b, name AS n, arg_min(department, id) AS department
  FROM employees GROUP BY employee_id, name
),
r AS (
  SELECT d.department, ot.month, ot.employee_id, ot.name, ot.total_minutes,
    row_number() OVER (PARTITION BY d.department, ot.month
                       ORDER BY ot.total_minutes DESC, ot.employee_id ASC, ot.name ASC NULLS LAST) AS rank
  FROM ot LEFT JOIN dept d ON d.b = ot.employee_id AND d.n IS NOT DISTINCT FROM ot.name
  WHERE ot.total_minutes > 0
)
SELECT department, month, CAST(rank AS INTEGER) AS rank, employee_id, name, total_minutes
FROM r WHERE rank <= 5"""
)

DEVICE_HOURLY_PUNCH_COUNTS_SQL = (
    "WITH p AS ("
    + PUNCH_INGEST_SQL
    + """)
SELECT device_id, date_trunc('hour', datetime) AS hour, count(*) AS punches,
  count(DISTINCT employee_id) AS badges,
  count_if(epoch_us(received_at) - epoch_us(datetime) > 3600000000) AS late
FROM p GROUP BY ALL"""
)

PUNCH_DELAY_STATS_SQL = (
    "WITH p AS ("
    + PUNCH_INGEST_SQL
    + """)
SELECT punch_date, count(*) AS punches,
  count_if(epoch_us(received_at) - epoch_us(datetime) > 3600000000) AS late_1h,
  count_if(epoch_us(received_at) - epoch_us(datetime) > 86400000000) AS late_1d,
  max(epoch_us(received_at) - epoch_us(datetime)) // 1000000 AS max_delay_seconds
FROM p GROUP BY punch_date"""
)

DOUBLE_TAP_COLLAPSE_SQL = (
    "WITH p AS ("
    + PUNCH_INGEST_SQL
    + """),
f AS (
  SELECT *, CASE WHEN lag(datetime) OVER w IS NULL
                   OR epoch_us(datetime) - epoch_us(lag(datetime) OVER w) > 3000000 THEN 1 ELSE 0 END AS s
  FROM p WINDOW w AS (PARTITION BY employee_id ORDER BY datetime, punch_id)
),
g AS (
  SELECT *, sum(s) OVER (PARTITION BY employee_id ORDER BY datetime, punch_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM f
)
SELECT arg_min(punch_id, (datetime, punch_id)) AS punch_id, employee_id,
  min(datetime) AS datetime, arg_min(device_id, (datetime, punch_id)) AS device_id,
  CAST(count(*) AS INTEGER) AS reads
FROM g GROUP BY employee_id, grp"""
)

APPROX_HEAVY_BADGES_SQL = """
SELECT employee_id, count(*) / (SELECT count(*) FROM attendance) AS share_est
FROM attendance WHERE employee_id IS NOT NULL
GROUP BY employee_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM attendance)"""

MONTHLY_CLOSE_CALENDARS_SQL = (
    _days("DATE '1900-01-01'", "DATE '2999-12-31'")
    + """,
per_day AS (
  SELECT CAST(date_trunc('month', shift_date) AS DATE) AS month, employee_id, name, shift_date,
         max(cal_cell) AS cell, sum(exl_us) AS exl,
         count_if(cal_cell = 'A') AS a, count_if(cal_cell = 'L') AS l
  FROM cells GROUP BY ALL
)
SELECT month, employee_id, name,
  map_from_entries(list((strftime(shift_date, '%Y-%m-%d'), cell) ORDER BY shift_date)) AS daily_attendance,
  printf('%d:%02d', sum(exl) // 60000000 // 60, sum(exl) // 60000000 % 60) AS total_hours,
  CAST(sum(a) AS INTEGER) AS total_absent, CAST(sum(l) AS INTEGER) AS total_leave
FROM per_day GROUP BY month, employee_id, name"""
)

CALENDAR_STREAM_REFRESH_SQL = _calendar_sql("DATE '2025-06-01'", "DATE '2025-06-30'")

LATE_PUNCH_RESTATEMENT_SQL = (
    "WITH "
    + _facts(punches="(SELECT * FROM attendance WHERE received_at < TIMESTAMP '2025-04-01 00:00:00')", prefix="first_")
    + ","
    + _facts()
    + """
SELECT a.*, (f.punch_count IS NULL OR a.punch_count <> f.punch_count
             OR a.first_punch IS DISTINCT FROM f.first_punch
             OR a.last_punch IS DISTINCT FROM f.last_punch) AS restated
FROM facts a LEFT JOIN first_facts f
  ON a.employee_id = f.employee_id AND a.emp_key = f.emp_key AND a.name IS NOT DISTINCT FROM f.name
 AND a.shift_date = f.shift_date AND a.SHIFT IS NOT DISTINCT FROM f.SHIFT
 AND a.expected_in IS NOT DISTINCT FROM f.expected_in AND a.expected_out IS NOT DISTINCT FROM f.expected_out
 AND a.deduct_break IS NOT DISTINCT FROM f.deduct_break AND a.break_time IS NOT DISTINCT FROM f.break_time
 AND a.ot_starts_after IS NOT DISTINCT FROM f.ot_starts_after"""
)

OVERTIME_RULES_BY_EMPLOYEE_MONTH_SQL = (
    "WITH "
    + _facts(policy=("deduct_break", "break_time", "ot_starts_after", "break_time_applied"))
    + """,
o AS (
  SELECT f.*,
    CASE WHEN SHIFT NOT IN ('HOLIDAY', 'WEEKLY OFF') AND punch_count > 1
              AND epoch_us(last_punch) - epoch_us(expected_out) - CAST(coalesce(ot_starts_after, 0) AS BIGINT) * 60000000 > 0
         THEN epoch_us(last_punch) - epoch_us(expected_out) - CAST(coalesce(ot_starts_after, 0) AS BIGINT) * 60000000
         ELSE 0 END // 60000000 AS reg_min,
    CASE WHEN SHIFT NOT IN ('HOLIDAY', 'WEEKLY OFF') AND punch_count > 1
              AND expected_in IS NOT NULL AND expected_out IS NOT NULL
              AND epoch_us(last_punch) - epoch_us(first_punch)
                  - CASE WHEN break_time_applied THEN CAST(coalesce(break_time, 0) AS BIGINT) * 60000000 ELSE 0 END
                  - (epoch_us(expected_out) - epoch_us(expected_in)) > 0
         THEN epoch_us(last_punch) - epoch_us(first_punch)
                  - CASE WHEN break_time_applied THEN CAST(coalesce(break_time, 0) AS BIGINT) * 60000000 ELSE 0 END
                  - (epoch_us(expected_out) - epoch_us(expected_in))
         ELSE 0 END // 60000000 AS exc_min
  FROM facts f
)
SELECT employee_id, name, CAST(date_trunc('month', shift_date) AS DATE) AS month,
  CAST(sum(reg_min) AS BIGINT) AS regular_minutes, CAST(sum(exc_min) AS BIGINT) AS excess_minutes,
  CAST(count_if(reg_min <> exc_min) AS INTEGER) AS shifts_differing
FROM o GROUP BY ALL"""
)
