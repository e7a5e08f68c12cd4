"""Reference SQL (DuckDB dialect) for the shift-level views and the daily report.

Each constant states, as a plain range join over the six tables registered
as views under their own names, what the matching DataFrame query returns.
Tests run both and compare; the SQL is never used to compute results.
"""

AS_OF = "DATE '2025-07-15'"


def _facts(
    as_of: str | None = AS_OF,
    policy=("deduct_break", "break_time", "ot_starts_after"),
    strict=False,
    punches: str = "attendance",
    prefix: str = "",
) -> str:
    cut = f" AND w.shift_date < {as_of}" if as_of else ""
    pol = ", ".join(f"sh.{c}" for c in policy)
    rest = "w.SHIFT IN ('HOLIDAY', 'WEEKLY OFF')"
    if strict:
        ws = f"CASE WHEN w.SHIFT IS NULL THEN NULL WHEN {rest} THEN CAST(w.shift_date AS TIMESTAMP) ELSE w.expected_in - INTERVAL 5 HOUR END"
        we = f"CASE WHEN w.SHIFT IS NULL THEN NULL WHEN {rest} THEN CAST(w.shift_date AS TIMESTAMP) + INTERVAL 86399 SECOND ELSE w.expected_out + INTERVAL 5 HOUR END"
    else:
        ws = f"CASE WHEN {rest} THEN CAST(w.shift_date AS TIMESTAMP) ELSE w.expected_in - INTERVAL 5 HOUR END"
        we = f"CASE WHEN {rest} THEN CAST(w.shift_date AS TIMESTAMP) + INTERVAL 86399 SECOND ELSE w.expected_out + INTERVAL 5 HOUR END"
    return f"""
{prefix}re AS (
  SELECT s.EMPID AS employee_id, e.id AS emp_key, e.name, s.PDATE AS shift_date, s.SHIFT,
         s.INPUNCH AS expected_in, s.OUTPUNCH AS expected_out, s.published_at
  FROM tbl_shift_schedule s JOIN employees e ON e.employee_id = s.EMPID
),
{prefix}w AS (
  SELECT w.*, {ws} AS ws, {we} AS we FROM {prefix}re w
),
{prefix}facts AS (
  SELECT w.employee_id, w.emp_key, w.name, w.shift_date, w.SHIFT, w.expected_in, w.expected_out, {pol},
         CAST(COUNT(a.datetime) AS INTEGER) AS punch_count,
         MIN(a.datetime) AS first_punch, MAX(a.datetime) AS last_punch
  FROM {prefix}w w
  LEFT JOIN {punches} a ON a.employee_id = w.employee_id
       AND a.datetime BETWEEN w.ws AND w.we{cut}
  LEFT JOIN shifts sh ON upper(trim(w.SHIFT)) = upper(trim(sh.shift_code))
  GROUP BY ALL
)"""


def _us(a: str, b: str) -> str:
    return f"(epoch_us({b}) - epoch_us({a}))"


def _hhmm(us: str) -> str:
    return f"printf('%02d:%02d', ({us}) // 60000000 // 60, ({us}) // 60000000 % 60)"


_MEASURES = f"""
m AS (
  SELECT f.*,
    CASE WHEN punch_count = 0 THEN NULL
         WHEN punch_count = 1 THEN CASE WHEN abs({_us('expected_in', 'first_punch')}) <= abs({_us('expected_out', 'first_punch')}) THEN first_punch END
         ELSE first_punch END AS actual_in,
    CASE WHEN punch_count = 0 THEN NULL
         WHEN punch_count = 1 THEN CASE WHEN abs({_us('expected_out', 'first_punch')}) < abs({_us('expected_in', 'first_punch')}) THEN first_punch END
         ELSE last_punch END AS actual_out,
    CASE WHEN coalesce(deduct_break, false) THEN coalesce(break_time, 0) * 60 ELSE 0 END AS break_seconds,
    CASE WHEN punch_count > 1 THEN greatest({_us('first_punch', 'last_punch')} - CAST(CASE WHEN coalesce(deduct_break, false) THEN coalesce(break_time, 0) * 60 ELSE 0 END AS BIGINT) * 1000000, 0) END AS net_us,
    CASE WHEN SHIFT NOT IN ('HOLIDAY', 'WEEKLY OFF') AND punch_count > 1
              AND {_us('expected_out', 'last_punch')} - CAST(coalesce(ot_starts_after, 0) AS BIGINT) * 60000000 > 0
         THEN {_us('expected_out', 'last_punch')} - CAST(coalesce(ot_starts_after, 0) AS BIGINT) * 60000000 ELSE 0 END AS reg_us,
    CASE WHEN SHIFT = 'HOLIDAY' AND punch_count > 1 THEN {_us('first_punch', 'last_punch')} ELSE 0 END AS hol_us,
    CASE WHEN SHIFT = 'WEEKLY OFF' AND punch_count > 1 THEN {_us('first_punch', 'last_punch')} ELSE 0 END AS wko_us
  FROM facts f
),
mm AS (
  SELECT m.*,
    (net_us * 100 + 1800000000) // 3600000000 AS hundredths,
    CASE WHEN net_us IS NOT NULL THEN {_hhmm('net_us')} END AS duration,
    {_hhmm('reg_us')} AS regular_ot, {_hhmm('hol_us')} AS holiday_ot, {_hhmm('wko_us')} AS weekly_off_ot,
    reg_us // 60000000 + hol_us // 60000000 + wko_us // 60000000 AS total_ot_minutes
  FROM m
)"""

_KEY = "employee_id, emp_key, name, shift_date, SHIFT, expected_in, expected_out, deduct_break, break_time, ot_starts_after"


def _overlay(source: str = "mm") -> str:
    return f"""
lo AS (
  SELECT x.*, ls.leave_id, ls.leave_type_id, l.leave_name
  FROM {source} x
  LEFT JOIN employee_leaves ls ON ls.employee_id = x.emp_key
       AND x.shift_date BETWEEN ls.leave_start_date AND ls.leave_end_date
  LEFT JOIN leaves l ON l.id = ls.leave_type_id
),
st AS (
  SELECT lo.*,
    CASE WHEN SHIFT = 'HOLIDAY' THEN 'Public Holiday'
         WHEN SHIFT = 'WEEKLY OFF' THEN 'Weekly Off'
         WHEN punch_count = 0 AND leave_id IS NOT NULL THEN 'Leave - ' || leave_name
         WHEN punch_count = 0 THEN 'Absent'
         WHEN punch_count = 1 AND actual_in IS NOT NULL THEN 'Missing punch-out'
         WHEN punch_count = 1 AND actual_out IS NOT NULL THEN 'Missing punch-in'
         WHEN actual_in IS NULL THEN 'Missing punch-in'
         WHEN actual_out IS NULL THEN 'Missing punch-out'
         WHEN hundredths < 20 THEN 'Very short session'
         WHEN hundredths > 1600 THEN 'Very long session'
         ELSE 'OK' END AS status
  FROM lo
)"""


_DAILY_COLS = (
    "employee_id, name, shift_date, SHIFT, expected_in, expected_out, actual_in, actual_out, "
    "punch_count, duration, status, regular_ot, holiday_ot, weekly_off_ot, "
    "printf('%02d:%02d', total_ot_minutes // 60, total_ot_minutes % 60) AS total_ot"
)


def _daily(as_of: str = AS_OF, where: str = "TRUE") -> str:
    return (
        "WITH " + _facts(as_of) + "," + _MEASURES + "," + _overlay() + f"""
SELECT {_DAILY_COLS}, COUNT(*) OVER () AS total_records
FROM st WHERE {where}"""
    )


ROSTER_EMPLOYEES_SQL = "WITH " + _facts(None).split("),\nw AS")[0] + ")\nSELECT * FROM re"

PUNCH_WINDOWS_SQL = (
    "WITH " + _facts(None).split(",\nfacts AS")[0] + """
SELECT employee_id, emp_key, shift_date, SHIFT, expected_in, expected_out,
       coalesce(SHIFT IN ('HOLIDAY', 'WEEKLY OFF'), false) AS is_rest_day,
       ws AS window_start, we AS window_end
FROM w"""
)

PUNCH_MATCHES_SQL = (
    "WITH " + _facts(None).split(",\nfacts AS")[0] + f"""
SELECT w.employee_id, w.emp_key, w.shift_date, w.SHIFT, w.expected_in, w.expected_out,
       a.punch_id, a.datetime AS punch_time
FROM w JOIN attendance a ON a.employee_id = w.employee_id
  AND a.datetime BETWEEN w.ws AND w.we AND w.shift_date < {AS_OF}"""
)

PUNCH_MATCHES_STRICT_SQL = (
    "WITH " + _facts(None, strict=True).split(",\nfacts AS")[0] + """
SELECT w.employee_id, w.emp_key, w.shift_date, w.SHIFT, w.expected_in, w.expected_out,
       a.punch_id, a.datetime AS punch_time
FROM w JOIN attendance a ON a.employee_id = w.employee_id
  AND a.datetime BETWEEN w.ws AND w.we"""
)

SHIFT_POLICY_LOOKUP_SQL = (
    "WITH " + _facts(None).split("),\nw AS")[0] + """)
SELECT re.employee_id, re.emp_key, re.shift_date, re.SHIFT, re.expected_in, re.expected_out,
       sh.shift_code, sh.deduct_break, sh.break_time, sh.ot_starts_after, sh.break_time_applied
FROM re LEFT JOIN shifts sh ON upper(trim(re.SHIFT)) = upper(trim(sh.shift_code))"""
)

SHIFT_FACTS_SQL = "WITH " + _facts() + "\nSELECT * FROM facts"

PUNCH_IN_OUT_SQL = (
    "WITH " + _facts() + "," + _MEASURES + f"\nSELECT {_KEY}, punch_count, actual_in, actual_out FROM mm"
)

NET_WORKED_SQL = (
    "WITH " + _facts() + "," + _MEASURES + f"""
SELECT {_KEY}, punch_count, CAST(break_seconds AS INTEGER) AS break_seconds,
       CAST(net_us / 1000000 AS DECIMAL(18,6)) AS net_seconds,
       CAST(hundredths / 100 AS DECIMAL(10,2)) AS duration_hours, duration
FROM mm"""
)

REGULAR_OT_SQL = (
    "WITH " + _facts() + "," + _MEASURES + f"""
SELECT {_KEY}, regular_ot, reg_us // 60000000 AS regular_ot_minutes FROM mm"""
)

REST_DAY_OT_SQL = (
    "WITH " + _facts() + "," + _MEASURES + f"\nSELECT {_KEY}, holiday_ot, weekly_off_ot FROM mm"
)

TOTAL_OT_SQL = (
    "WITH " + _facts() + "," + _MEASURES + f"""
SELECT {_KEY}, regular_ot, holiday_ot, weekly_off_ot,
       printf('%02d:%02d', total_ot_minutes // 60, total_ot_minutes % 60) AS total_ot,
       total_ot_minutes
FROM mm"""
)

EXCESS_HOURS_OT_SQL = (
    "WITH "
    + _facts(policy=("deduct_break", "break_time", "ot_starts_after", "break_time_applied"))
    + f""",
x AS (
  SELECT f.*,
    {_us('first_punch', 'last_punch')}
      - CASE WHEN break_time_applied THEN CAST(coalesce(break_time, 0) AS BIGINT) * 60000000 ELSE 0 END
      - {_us('expected_in', 'expected_out')} AS ex
  FROM facts f
)
SELECT {_KEY}, break_time_applied,
  CASE WHEN SHIFT NOT IN ('HOLIDAY', 'WEEKLY OFF') AND punch_count > 1 AND ex > 0 THEN {_hhmm('ex')} ELSE '00:00' END AS excess_ot
FROM x"""
)

LEAVE_OVERLAY_SQL = (
    "WITH " + _facts() + "," + _MEASURES + "," + _overlay() + f"""
SELECT {_KEY}, punch_count, leave_id, leave_type_id, leave_name FROM lo"""
)

DAILY_STATUS_SQL = (
    "WITH " + _facts() + "," + _MEASURES + "," + _overlay() + f"""
SELECT {_KEY}, punch_count, leave_id, leave_name, status FROM st"""
)

DAILY_ATTENDANCE_REPORT_SQL = _daily()

DAILY_BY_EMPLOYEE_SQL = _daily(
    where="employee_id = (SELECT employee_id FROM employees WHERE id = 2) AND punch_count >= 1"
)

DAILY_DATE_RANGE_SQL = _daily(
    where="shift_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"
)

DAILY_SEARCH_FIELD_SQL = _daily(where="name ILIKE '%KA%'")

DAILY_SEARCH_STATUS_SQL = _daily(where="status ILIKE '%missing%'")

DAILY_AS_OF_CUTOFF_SQL = _daily(as_of="DATE '2025-03-15'")

_ORDER = (
    "shift_date, employee_id, name, SHIFT, expected_in, expected_out, actual_in, actual_out, "
    "punch_count, duration, status, regular_ot, holiday_ot, weekly_off_ot, total_ot"
)

DAILY_REPORT_PAGE_SQL = (
    "SELECT * FROM (" + _daily() + f") ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in _ORDER.split(', '))} LIMIT 1000 OFFSET 2000"
)

REPORT_SQL_ENTRY_SQL = (
    "SELECT * FROM (" + _daily() + f") ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in _ORDER.split(', '))} LIMIT 1000 OFFSET 0"
)
