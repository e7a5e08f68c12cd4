"""Reference SQL (DuckDB dialect) for the nightly run's table row counts."""

from ..operators.analytics_sql import MONTHLY_CLOSE_CALENDARS_SQL
from ..sources.ingest_sql import LEAVE_SPAN_LOAD_SQL, PUNCH_INGEST_SQL, PUNCH_QUARANTINE_SQL, ROSTER_UPSERT_SQL
from .daily_sql import DAILY_ATTENDANCE_REPORT_SQL, SHIFT_FACTS_SQL

_TABLES = [
    ("punches", PUNCH_INGEST_SQL),
    ("punch_quarantine", PUNCH_QUARANTINE_SQL),
    ("current_roster", ROSTER_UPSERT_SQL),
    ("leave_spans", LEAVE_SPAN_LOAD_SQL),
    ("shift_facts", SHIFT_FACTS_SQL),
    ("daily_report", DAILY_ATTENDANCE_REPORT_SQL),
    ("monthly_calendars", MONTHLY_CLOSE_CALENDARS_SQL),
]

NIGHTLY_ATTENDANCE_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql}) AS t{i}"
    for i, (name, sql) in enumerate(_TABLES)
)
