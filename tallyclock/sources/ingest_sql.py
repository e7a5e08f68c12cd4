"""Reference SQL (DuckDB dialect) for the loaders; tests compare against it."""

_REASON = """CASE WHEN employee_id IS NULL OR trim(employee_id) = '' THEN 'no_badge'
         WHEN datetime < TIMESTAMP '2020-01-01 00:00:00' THEN 'clock'
         WHEN datetime > received_at THEN 'future' END"""

PUNCH_INGEST_SQL = f"""
SELECT DISTINCT punch_id, trim(employee_id) AS employee_id, datetime, device_id, punch_type,
       received_at, CAST(datetime AS DATE) AS punch_date
FROM attendance WHERE ({_REASON}) IS NULL"""

PUNCH_QUARANTINE_SQL = f"""
SELECT DISTINCT punch_id, employee_id, datetime, device_id, punch_type, received_at, {_REASON} AS reason
FROM attendance WHERE ({_REASON}) IS NOT NULL"""

ROSTER_UPSERT_SQL = """
SELECT DISTINCT s.* FROM tbl_shift_schedule s
WHERE s.published_at = (SELECT max(published_at) FROM tbl_shift_schedule x
                        WHERE x.EMPID = s.EMPID AND x.PDATE = s.PDATE)"""

ROSTER_CHANGE_LOG_SQL = """
WITH pubs AS (
  SELECT EMPID, PDATE, published_at,
         list_sort(list_distinct(list(SHIFT) FILTER (WHERE SHIFT IS NOT NULL))) AS codes
  FROM tbl_shift_schedule GROUP BY EMPID, PDATE, published_at
), n AS (
  SELECT *, count(*) OVER (PARTITION BY EMPID, PDATE) AS pubs,
         CAST(row_number() OVER (PARTITION BY EMPID, PDATE ORDER BY published_at) AS INTEGER) AS version,
         published_at = max(published_at) OVER (PARTITION BY EMPID, PDATE) AS is_current
  FROM pubs
)
SELECT EMPID, PDATE, published_at, version, is_current, coalesce(codes, []) AS shift_codes
FROM n WHERE pubs >= 2"""

EMPLOYEE_LOAD_SQL = """
SELECT id, employee_id, name, department,
       CAST(count(*) OVER (PARTITION BY employee_id) AS INTEGER) AS badge_holders
FROM employees WHERE employee_id IS NOT NULL AND trim(employee_id) <> ''"""

LEAVE_SPAN_LOAD_SQL = """
SELECT s.leave_id, s.employee_id, s.leave_start_date, s.leave_end_date, s.leave_type_id, l.leave_name,
       CAST(s.leave_end_date - s.leave_start_date + 1 AS INTEGER) AS days
FROM employee_leaves s LEFT JOIN leaves l ON l.id = s.leave_type_id
WHERE s.leave_end_date IS NOT NULL AND s.leave_end_date >= s.leave_start_date
  AND s.employee_id IN (SELECT id FROM employees)"""

SHIFT_POLICY_LOAD_SQL = """
WITH k AS (
  SELECT upper(trim(shift_code)) AS code, deduct_break, break_time, ot_starts_after, break_time_applied
  FROM shifts WHERE shift_code IS NOT NULL AND upper(trim(shift_code)) <> ''
), d AS (
  SELECT code, deduct_break, break_time, ot_starts_after, break_time_applied,
         CAST(count(*) AS INTEGER) AS variants
  FROM k GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY code) > 1 AS conflict FROM d"""

EMPLOYEE_QUARANTINE_SQL = """
SELECT *, 'no_badge' AS reason FROM employees
WHERE employee_id IS NULL OR trim(employee_id) = ''"""

LEAVE_SPAN_QUARANTINE_SQL = """
SELECT s.*, CASE WHEN s.leave_end_date IS NULL THEN 'open_end'
                 WHEN s.leave_end_date < s.leave_start_date THEN 'inverted'
                 ELSE 'unknown_employee' END AS reason
FROM employee_leaves s
WHERE s.leave_end_date IS NULL OR s.leave_end_date < s.leave_start_date
   OR s.employee_id NOT IN (SELECT id FROM employees WHERE id IS NOT NULL)"""

ROSTER_HISTORY_SQL = """
SELECT DISTINCT s.* FROM tbl_shift_schedule s
WHERE s.published_at < (SELECT max(published_at) FROM tbl_shift_schedule x
                        WHERE x.EMPID = s.EMPID AND x.PDATE = s.PDATE)"""
