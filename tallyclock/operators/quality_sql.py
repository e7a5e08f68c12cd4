"""Reference SQL (DuckDB dialect) for the data-quality findings."""

from ..plans.daily_sql import PUNCH_MATCHES_SQL

UNKNOWN_BADGE_PUNCHES_SQL = """
WITH known AS (SELECT DISTINCT employee_id FROM employees WHERE employee_id IS NOT NULL),
u AS (
  SELECT employee_id, count(DISTINCT punch_id) AS punches, min(datetime) AS first_seen, max(datetime) AS last_seen
  FROM attendance WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM known)
  GROUP BY employee_id
)
SELECT u.*, coalesce(k1.employee_id, k2.employee_id) AS likely_badge
FROM u
LEFT JOIN known k1 ON k1.employee_id = trim(u.employee_id)
LEFT JOIN known k2 ON regexp_full_match(trim(u.employee_id), '[0-9]+') AND length(trim(u.employee_id)) < 7
     AND k2.employee_id = lpad(trim(u.employee_id), 7, '0')"""

UNMATCHED_PUNCHES_SQL = """
WITH w AS (
  SELECT EMPID,
    CASE WHEN SHIFT IN ('HOLIDAY', 'WEEKLY OFF') THEN CAST(PDATE AS TIMESTAMP) ELSE INPUNCH - INTERVAL 5 HOUR END AS ws,
    CASE WHEN SHIFT IN ('HOLIDAY', 'WEEKLY OFF') THEN CAST(PDATE AS TIMESTAMP) + INTERVAL 86399 SECOND ELSE OUTPUNCH + INTERVAL 5 HOUR END AS we
  FROM tbl_shift_schedule
), p AS (
  SELECT DISTINCT punch_id, employee_id, datetime, device_id, punch_type, received_at FROM attendance
  WHERE employee_id IN (SELECT employee_id FROM employees)
)
SELECT p.* FROM p
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.EMPID = p.employee_id AND p.datetime BETWEEN w.ws AND w.we)"""

MULTI_MATCHED_PUNCHES_SQL = (
    "WITH m AS ("
    + PUNCH_MATCHES_SQL
    + """),
d AS (SELECT DISTINCT punch_id, employee_id, punch_time, emp_key, shift_date, SHIFT, expected_in, expected_out FROM m)
SELECT punch_id, first(employee_id) AS employee_id, first(punch_time) AS datetime,
  CAST(count(*) AS INTEGER) AS n_shifts, min(shift_date) AS first_shift_date, max(shift_date) AS last_shift_date
FROM d GROUP BY punch_id HAVING count(*) >= 2"""
)

OVERLAPPING_LEAVE_SPANS_SQL = """
WITH s AS (
  SELECT * FROM employee_leaves WHERE leave_end_date IS NOT NULL AND leave_start_date <= leave_end_date
)
SELECT a.employee_id, a.leave_id AS leave_id_a, b.leave_id AS leave_id_b,
  greatest(a.leave_start_date, b.leave_start_date) AS overlap_start,
  least(a.leave_end_date, b.leave_end_date) AS overlap_end,
  CAST(least(a.leave_end_date, b.leave_end_date) - greatest(a.leave_start_date, b.leave_start_date) + 1 AS INTEGER) AS overlap_days,
  a.leave_type_id = b.leave_type_id AS same_type
FROM s a JOIN s b ON a.employee_id = b.employee_id AND a.leave_id < b.leave_id
 AND a.leave_start_date <= b.leave_end_date AND b.leave_start_date <= a.leave_end_date"""

DUPLICATE_ROSTER_ROWS_SQL = """
SELECT EMPID, PDATE, SHIFT, INPUNCH, OUTPUNCH, published_at, CAST(count(*) AS INTEGER) AS copies
FROM tbl_shift_schedule GROUP BY ALL HAVING count(*) >= 2"""

UNPOLICIED_SHIFT_CODES_SQL = """
SELECT upper(trim(SHIFT)) AS code, count(*) AS roster_rows, CAST(count(DISTINCT SHIFT) AS INTEGER) AS spellings,
  min(PDATE) AS first_date, max(PDATE) AS last_date
FROM tbl_shift_schedule
WHERE SHIFT IS NOT NULL AND SHIFT NOT IN ('HOLIDAY', 'WEEKLY OFF')
  AND upper(trim(SHIFT)) NOT IN (SELECT upper(trim(shift_code)) FROM shifts)
GROUP BY code"""

REST_DAY_MARKER_VARIANTS_SQL = """
SELECT SHIFT, first(upper(trim(SHIFT))) AS marker, count(*) AS roster_rows,
  count_if(INPUNCH IS NOT NULL AND OUTPUNCH IS NOT NULL) AS with_times
FROM tbl_shift_schedule
WHERE upper(trim(SHIFT)) IN ('HOLIDAY', 'WEEKLY OFF') AND SHIFT NOT IN ('HOLIDAY', 'WEEKLY OFF')
GROUP BY SHIFT"""

SHARED_BADGES_SQL = """
SELECT employee_id, CAST(count(*) AS INTEGER) AS holders,
  list(CAST(id AS BIGINT) ORDER BY id) AS ids, list(name ORDER BY id) AS names
FROM employees GROUP BY employee_id HAVING count(*) >= 2"""

ROSTER_WITHOUT_EMPLOYEE_SQL = """
SELECT EMPID, count(*) AS roster_rows, min(PDATE) AS first_date, max(PDATE) AS last_date
FROM tbl_shift_schedule
WHERE EMPID NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
GROUP BY EMPID"""
