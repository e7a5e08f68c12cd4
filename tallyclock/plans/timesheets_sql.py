"""Reference SQL (DuckDB dialect) for payroll and working-time limits.

It stands on the repaired tables. Tests compare the DataFrame queries with it.
"""

from .daily_sql import _MEASURES
from .repaired_sql import _REPAIRED_TABLES

#: Shifts of a badge, with the punches that count for them alone.
_SHIFTS = f"""WITH {_REPAIRED_TABLES},
plan AS (
  SELECT DISTINCT EMPID AS employee_id, PDATE AS shift_date, SHIFT, INPUNCH AS expected_in, OUTPUNCH AS expected_out,
    coalesce(SHIFT IN ('HOLIDAY', 'WEEKLY OFF'), false) AS rest
  FROM tbl_shift_schedule WHERE EMPID IN (SELECT employee_id FROM employees)
),
counted AS (
  SELECT p.*, datetime FROM plan p JOIN attendance a ON a.employee_id = p.employee_id AND shift_date < DATE '2025-07-15'
    AND datetime >= CASE WHEN rest THEN shift_date ELSE expected_in - INTERVAL 5 HOUR END
    AND datetime <= CASE WHEN rest THEN shift_date + INTERVAL 86399 SECOND ELSE expected_out + INTERVAL 5 HOUR END
  QUALIFY row_number() OVER (PARTITION BY a.employee_id, datetime ORDER BY rest,
    CASE WHEN datetime BETWEEN expected_in AND expected_out THEN 0
         WHEN expected_in IS NOT NULL AND expected_out IS NOT NULL
         THEN least(abs(epoch_us(datetime) - epoch_us(expected_in)), abs(epoch_us(datetime) - epoch_us(expected_out))) END NULLS LAST,
    expected_in NULLS LAST, expected_out NULLS LAST, SHIFT NULLS LAST) = 1
),
policies AS (
  SELECT DISTINCT ON (code) upper(trim(shift_code, ' ')) AS code, deduct_break, break_time, ot_starts_after FROM main.shifts ORDER BY code, shift_code
),
facts AS (
  SELECT employee_id, shift_date, SHIFT, expected_in, expected_out, rest, deduct_break, break_time, ot_starts_after,
    count(datetime) AS punch_count, min(datetime) AS first_punch, max(datetime) AS last_punch
  FROM (SELECT *, NULL AS datetime FROM plan UNION ALL SELECT * FROM counted) LEFT JOIN policies ON code = SHIFT GROUP BY ALL
),
{_MEASURES}"""

PAYROLL_EXPORT_SQL = f"""{_SHIFTS},
days AS (
  SELECT employee_id, shift_date, coalesce(sum(net_us // 60000000) FILTER (NOT rest), 0) AS worked, sum(reg_us // 60000000) AS ot,
    sum(hol_us // 60000000 + wko_us // 60000000) AS rest_ot,
    coalesce(max(punch_count) FILTER (NOT rest) = 0, false) AS missed,
    count(*) FILTER (NOT rest AND (punch_count = 1 OR hundredths < 20 OR hundredths > 1600)) AS to_correct,
    (employee_id, shift_date) IN (SELECT (e.employee_id, day) FROM leave_days l JOIN employees e ON e.id = l.employee_id) AS on_leave
  FROM mm GROUP BY employee_id, shift_date
)
SELECT employee_id, CAST(date_trunc('month', shift_date) AS DATE) AS month, CAST(sum(worked) AS BIGINT) AS worked_minutes,
  CAST(sum(ot) AS BIGINT) AS regular_ot_minutes, CAST(sum(rest_ot) AS BIGINT) AS rest_day_ot_minutes,
  CAST(count(*) FILTER (missed AND on_leave) AS INTEGER) AS leave_days,
  CAST(count(*) FILTER (missed AND NOT on_leave) AS INTEGER) AS absent_days, CAST(sum(to_correct) AS INTEGER) AS open_shifts
FROM days GROUP BY employee_id, month"""

WORKING_TIME_BREACHES_SQL = f"""{_SHIFTS},
days AS (
  SELECT employee_id, shift_date, min(first_punch) AS first_in, max(last_punch) AS last_out FROM mm WHERE punch_count > 1 GROUP BY ALL
),
rests AS (
  SELECT employee_id, lead(first_in) OVER (PARTITION BY employee_id ORDER BY shift_date) AS next_in, last_out FROM days
)
SELECT employee_id, 'rest' AS rule, next_in AS breach_at, CAST(trunc((epoch_us(next_in) - epoch_us(last_out)) / 60000000) AS BIGINT) AS minutes
FROM rests WHERE next_in - last_out < INTERVAL 11 HOUR
UNION ALL
SELECT employee_id, 'week', CAST(date_trunc('week', shift_date) AS TIMESTAMP) AS monday, CAST(sum(net_us) // 60000000 AS BIGINT)
FROM mm WHERE punch_count > 1 GROUP BY employee_id, monday HAVING sum(net_us) > 48 * 3600000000"""

PUNCH_RECONCILIATION_SQL = f"""{_SHIFTS},
reads AS (
  SELECT punch_id, employee_id, datetime,
    coalesce(datetime - lag(datetime) OVER (PARTITION BY employee_id ORDER BY datetime, punch_id) <= INTERVAL 3 SECOND, false) AS tap
  FROM clean JOIN badges USING (badge)
),
matched AS (
  SELECT punch_id, count(*) AS shifts FROM reads r JOIN plan p ON p.employee_id = r.employee_id AND NOT tap AND shift_date < DATE '2025-07-15'
    AND datetime >= CASE WHEN rest THEN shift_date ELSE expected_in - INTERVAL 5 HOUR END
    AND datetime <= CASE WHEN rest THEN shift_date + INTERVAL 86399 SECOND ELSE expected_out + INTERVAL 5 HOUR END
  GROUP BY punch_id
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY punch_id) AS copy FROM main.attendance
)
SELECT CAST(n.received_at AS DATE) AS received_date, device_id,
  CASE WHEN copy > 1 THEN 'repeat'
       WHEN coalesce(trim(n.employee_id, ' '), '') = '' THEN 'no_badge'
       WHEN n.datetime < TIMESTAMP '2020-01-01' THEN 'clock'
       WHEN n.datetime > n.received_at THEN 'future'
       WHEN r.employee_id NOT IN (SELECT employee_id FROM employees) THEN 'unknown_badge'
       WHEN tap THEN 'double_tap'
       WHEN shifts IS NULL THEN 'no_shift' WHEN shifts = 1 THEN 'one_shift' ELSE 'many_shifts' END AS outcome,
  count(*) AS punches
FROM numbered n LEFT JOIN reads r USING (punch_id) LEFT JOIN matched USING (punch_id)
GROUP BY ALL"""

ERASE_LEAVERS_SQL = """WITH leavers AS (
  SELECT EMPID AS employee_id, max(PDATE) AS last_shift_date FROM tbl_shift_schedule
  WHERE EMPID IN (SELECT employee_id FROM employees) GROUP BY EMPID HAVING max(PDATE) < DATE '2025-04-16'
),
stored AS (SELECT employee_id AS badge, trim(employee_id, ' ') AS trimmed, count(*) AS punches FROM attendance GROUP BY badge),
read_as AS (
  SELECT punches, CASE
    WHEN badge IN (SELECT employee_id FROM employees) THEN badge
    WHEN trimmed IN (SELECT employee_id FROM employees) THEN trimmed
    WHEN regexp_full_match(trimmed, '[0-9]{1,6}') THEN lpad(trimmed, 7, '0') END AS employee_id
  FROM stored
)
SELECT employee_id, last_shift_date,
  (SELECT count(*) FROM employees e WHERE e.employee_id = l.employee_id) AS employee_rows,
  (SELECT count(*) FROM employee_leaves s JOIN employees e ON e.id = s.employee_id WHERE e.employee_id = l.employee_id) AS leave_rows,
  (SELECT count(*) FROM tbl_shift_schedule WHERE EMPID = l.employee_id) AS roster_rows,
  (SELECT CAST(coalesce(sum(punches), 0) AS BIGINT) FROM read_as r WHERE r.employee_id = l.employee_id) AS punch_rows
FROM leavers l"""
