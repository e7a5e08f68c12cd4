"""The daily report as a SQL table function.

``register_report_function`` publishes a temporary view of every report
row, computed once by the DataFrame plan, and a SQL table function over it
with named, defaulted parameters::

    SELECT * FROM attendance_report(as_of => DATE'2025-07-15', row_limit => 50,
                                    search_term => 'ka', filter_by => 'name')

The business rules stay in the DataFrame code. The view carries each row
twice over: as punched (the shift date is before the run date) and as
unpunched (on or after it, when a shift collects no punches), so the
function only chooses columns and filters; ``as_of`` therefore works for
any run date. The number of rows per date tells which dates a page is made
of; only their rows are sorted, date by date. The total is a scalar subquery,
not a global window.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ..functions.timecalc import HOLIDAY, WEEKLY_OFF
from ..operators.rules import (
    STATUS_ABSENT,
    STATUS_HOLIDAY,
    STATUS_LEAVE_PREFIX,
    STATUS_WEEKLY_OFF,
)
from ..sources.published import publish
from ..sources.tables import Tables
from .daily import daily_rows


def _rows_view(name: str) -> str:
    """Each function reads a view of its own."""
    return f"tallyclock_{name}_rows"


_UNPUNCHED = {
    "actual_in": "CAST(NULL AS TIMESTAMP_NTZ)",
    "actual_out": "CAST(NULL AS TIMESTAMP_NTZ)",
    "punch_count": "0",
    "duration": "CAST(NULL AS STRING)",
    "status": "status_unpunched",
    "regular_ot": "'00:00'",
    "holiday_ot": "'00:00'",
    "weekly_off_ot": "'00:00'",
    "total_ot": "'00:00'",
}

# As in like_pattern: a backslash that escapes nothing is dropped.
LIKE_TERM = r"'%' || regexp_replace(search_term, r'(\\[%_\\])|\\', '$1') || '%'"

_COLUMNS = [
    ("employee_id", "STRING"),
    ("name", "STRING"),
    ("shift_date", "DATE"),
    ("SHIFT", "STRING"),
    ("expected_in", "TIMESTAMP_NTZ"),
    ("expected_out", "TIMESTAMP_NTZ"),
    ("actual_in", "TIMESTAMP_NTZ"),
    ("actual_out", "TIMESTAMP_NTZ"),
    ("punch_count", "INT"),
    ("duration", "STRING"),
    ("status", "STRING"),
    ("regular_ot", "STRING"),
    ("holiday_ot", "STRING"),
    ("weekly_off_ot", "STRING"),
    ("total_ot", "STRING"),
]

_ORDER = ["employee_id"] + [c for c, _ in _COLUMNS if c not in ("shift_date", "employee_id")]


def _effective(col: str) -> str:
    if col not in _UNPUNCHED:
        return col
    return f"CASE WHEN shift_date < as_of THEN {col} ELSE {_UNPUNCHED[col]} END AS {col}"


def _function_sql(name: str) -> str:
    cols = ", ".join(_effective(c) for c, _ in _COLUMNS)
    returns = ", ".join(f"`{c}` {t}" for c, t in _COLUMNS)
    order = ", ".join(f"`{c}` ASC NULLS LAST" for c in _ORDER)
    plain = ", ".join(f"`{c}`" for c, _ in _COLUMNS)
    return f"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
  employee STRING DEFAULT NULL,
  start_date DATE DEFAULT NULL,
  end_date DATE DEFAULT NULL,
  row_limit INT DEFAULT NULL,
  row_offset INT DEFAULT NULL,
  search_term STRING DEFAULT NULL,
  filter_by STRING DEFAULT NULL,
  as_of DATE DEFAULT current_date())
RETURNS TABLE ({returns}, total_records BIGINT)
RETURN
  WITH picked AS (
    SELECT {cols} FROM {_rows_view(name)}
    WHERE (start_date IS NULL OR shift_date >= start_date)
      AND (end_date IS NULL OR shift_date <= end_date)
      AND (employee IS NULL OR employee_id = employee)
      AND (search_term IS NULL OR filter_by IS NULL OR filter_by IN ('all', 'status')
           OR (filter_by = 'employee_id' AND coalesce(employee_id ILIKE {LIKE_TERM}, false))
           OR (filter_by = 'name' AND coalesce(name ILIKE {LIKE_TERM}, false))
           OR (filter_by = 'shift' AND coalesce(SHIFT ILIKE {LIKE_TERM}, false)))
  ),
  kept AS (
    SELECT * FROM picked
    WHERE (employee IS NULL OR punch_count >= 1)
      AND (search_term IS NULL OR filter_by IS NULL OR filter_by <> 'status'
           OR coalesce(status ILIKE {LIKE_TERM}, false))
  ),
  dates AS (
    SELECT shift_date AS _date, count(*) AS _n, sum(count(*)) OVER (ORDER BY shift_date) AS _upto
    FROM kept GROUP BY shift_date
  ),
  numbered AS (
    SELECT kept.*, _upto - _n + row_number() OVER (PARTITION BY shift_date ORDER BY {order}) AS _rn
    FROM kept JOIN dates ON shift_date = _date
    WHERE _upto > coalesce(row_offset, 0) AND _upto - _n < coalesce(row_offset, 0) + coalesce(row_limit, 1000)
  )
  SELECT {plain}, (SELECT count(*) FROM kept) AS total_records
  FROM numbered
  WHERE _rn > coalesce(row_offset, 0) AND _rn <= coalesce(row_offset, 0) + coalesce(row_limit, 1000)
"""


def register_report_function(
    spark: SparkSession,
    tables: Tables,
    name: str = "attendance_report",
    folder: str | None = None,
) -> str:
    """Publish the daily report to SQL users as table function ``name``.

    With ``folder`` the report rows are computed once and stored there
    (partitioned by shift month); every call then reads the stored rows, so
    a page and its row count never repeat the punch matching. Without it the
    view is the lazy plan itself.
    """
    rows = daily_rows(tables, as_of=False)
    rows = rows.withColumn("status_unpunched", _unpunched_status()).select(
        *[c for c, _ in _COLUMNS], "status_unpunched"
    )
    if folder is not None:
        rows = publish(rows.withColumn("shift_month", F.trunc("shift_date", "month")), folder, "shift_month", gather=False).drop("shift_month")
    rows.createOrReplaceTempView(_rows_view(name))
    spark.sql(_function_sql(name))
    return name


def _unpunched_status():
    """The status the row would have with no punches (shift on or after the run date)."""
    return (
        F.when(F.col("SHIFT") == HOLIDAY, F.lit(STATUS_HOLIDAY))
        .when(F.col("SHIFT") == WEEKLY_OFF, F.lit(STATUS_WEEKLY_OFF))
        .when(F.col("leave_id").isNotNull(), F.concat(F.lit(STATUS_LEAVE_PREFIX), F.col("leave_name")))
        .otherwise(F.lit(STATUS_ABSENT))
    )
