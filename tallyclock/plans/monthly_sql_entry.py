"""The monthly reports as SQL table functions.

``register_monthly_functions`` publishes every day cell as a view and three
functions over it, with named, defaulted parameters::

    SELECT * FROM monthly_grid(DATE'2025-06-01', DATE'2025-06-30')
    SELECT * FROM monthly_grid_paged(start_date => DATE'2025-06-01', search_term => 'ka', row_limit => 10)
    SELECT * FROM attendance_calendar(employee => '0000123', as_of => DATE'2025-06-15')

A day's cell and credited time don't depend on the range a report covers, so
the DataFrame code works them out once and the functions aggregate the days of
their range. A page's people are chosen first; only their days are aggregated.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..sources.published import publish
from ..sources.tables import Tables
from .monthly import CELL_ABSENT, CELL_LEAVE, CODE_ABSENT, CODE_LEAVE, DAY_NUMBERS, DEFAULT_MONTHLY_LIMIT, day_rows
from .sql_entry import LIKE_TERM

FUNCTIONS = ("monthly_grid", "monthly_grid_paged", "attendance_calendar")

_RANGE = """start_date DATE DEFAULT NULL, end_date DATE DEFAULT NULL,
  employee STRING DEFAULT NULL, search_term STRING DEFAULT NULL"""
_PAGE = f"row_limit INT DEFAULT {DEFAULT_MONTHLY_LIMIT}, row_offset INT DEFAULT 0"
_TOTALS = "total_hours STRING, total_absent INT, total_leave INT"


def _picked(view: str) -> str:
    """The days of the range, of the people asked for."""
    first, last = "coalesce(start_date, trunc(as_of, 'MM'))", "coalesce(end_date, last_day(as_of))"
    return f"""picked AS (
    SELECT * FROM {view}
    WHERE shift_month BETWEEN trunc({first}, 'MM') AND {last} AND shift_date BETWEEN {first} AND {last}
      AND (employee IS NULL OR employee_id = employee)
      AND (search_term IS NULL OR coalesce(name ILIKE {LIKE_TERM}, false) OR coalesce(employee_id ILIKE {LIKE_TERM}, false))
  )"""


# Columns of people and pages are told apart from those of the days by their table.
_SHOWN = """people AS (SELECT DISTINCT employee_id, name FROM picked),
  numbered AS (
    SELECT *, row_number() OVER (ORDER BY employee_id, name NULLS LAST) AS place FROM people
  ),
  page AS (
    SELECT * FROM numbered
    WHERE place > coalesce(row_offset, 0) AND (row_limit IS NULL OR place <= coalesce(row_offset, 0) + row_limit)
  ),
  shown AS (
    SELECT picked.* FROM picked LEFT SEMI JOIN page ON picked.employee_id = page.employee_id AND picked.name <=> page.name
  )"""
_COUNT = "(SELECT CAST(count(*) AS INT) FROM people) AS total_count"


def _hours(micros: str) -> str:
    minutes = f"(sum({micros}) div 60000000)"
    return f"format_string('%d:%02d', {minutes} div 60, {minutes} % 60) AS total_hours"


def _count(column: str, value: str) -> str:
    return f"CAST(count_if({column} = '{value}') AS INT)"


def _grid(credit: str) -> str:
    cells = ", ".join(f"max(CASE WHEN day(shift_date) = {int(d)} THEN cell END) AS `{d}`" for d in DAY_NUMBERS)
    return f"""employee_id, name, {cells}, {_hours(credit)},
    {_count("cell", CELL_ABSENT)} AS total_absent, {_count("cell", CELL_LEAVE)} AS total_leave"""


def _function_sql(name: str, view: str) -> str:
    days = ", ".join(f"`{d}` STRING" for d in DAY_NUMBERS)
    if name == "monthly_grid":
        parameters, columns = _RANGE, f"{days}, {_TOTALS}"
        query = f"WITH {_picked(view)} SELECT {_grid('all_us')} FROM picked GROUP BY employee_id, name"
    elif name == "monthly_grid_paged":
        parameters, columns = f"{_RANGE}, {_PAGE}", f"{days}, {_TOTALS}, total_count INT"
        query = f"WITH {_picked(view)}, {_SHOWN} SELECT {_grid('wd_us')}, {_COUNT} FROM shown GROUP BY employee_id, name"
    else:
        parameters = f"{_RANGE}, {_PAGE}"
        columns = f"daily_attendance MAP<STRING, STRING>, {_TOTALS}, total_count INT"
        query = f"""WITH {_picked(view)}, {_SHOWN},
  dates AS (
    SELECT employee_id, name, CAST(shift_date AS STRING) AS day, max(cal_cell) AS cell, sum(exl_us) AS exl_us,
      {_count("cal_cell", CODE_ABSENT)} AS absent, {_count("cal_cell", CODE_LEAVE)} AS on_leave
    FROM shown GROUP BY employee_id, name, shift_date
  )
  SELECT employee_id, name, map_from_entries(array_sort(collect_list(struct(day, cell)))), {_hours("exl_us")},
    CAST(sum(absent) AS INT), CAST(sum(on_leave) AS INT), {_COUNT}
  FROM dates GROUP BY employee_id, name"""
    return f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(
  {parameters}, as_of DATE DEFAULT current_date())
RETURNS TABLE (employee_id STRING, name STRING, {columns})
RETURN {query}"""


def register_monthly_functions(spark: SparkSession, tables: Tables, folder: str | None = None) -> None:
    """Publish the monthly reports to SQL users as the table functions ``FUNCTIONS``.

    All take ``start_date`` and ``end_date`` (by default the first and last day
    of the month of ``as_of``, today), ``employee`` (one exact badge) and
    ``search_term`` (part of a name or badge). The last two functions return a
    page: ``row_limit`` people (NULL: all) after the first ``row_offset``. With
    ``folder`` the day cells are stored there, by month, so calls read only the
    months they report on. Sort the result where its order matters.
    """
    view = "tallyclock_month_days"
    days = day_rows(tables, whole_roster=True).selectExpr(
        "employee_id", "name", "shift_date", "trunc(shift_date, 'MM') AS shift_month",
        "cell", "cal_cell", "_all_us AS all_us", "_wd_us AS wd_us", "_exl_us AS exl_us",
    )
    if folder is not None:
        days = publish(days, folder, "shift_month")
    days.createOrReplaceTempView(view)
    for name in FUNCTIONS:
        spark.sql(_function_sql(name, view))
