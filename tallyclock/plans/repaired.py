"""A daily report that dirt in the raw tables doesn't distort.

The plain report counts what the tables hold: re-planned days twice, copies of
a punch as further punches, and none of those that a terminal read without its
leading zeros. Here the inputs are repaired first, so repeated rows, spelling
variants and double taps change nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..dealing import parts_for
from ..functions.timecalc import norm_code
from ..operators.analytics import double_tap_collapse
from ..operators.matching import DAILY_POLICY
from ..operators.quality import unpadded_badges
from ..sources import ingest
from ..sources.tables import Tables
from . import daily, jobs

REPAIRED_COLUMNS = ["employee_id", "emp_key", *daily.DAILY_COLUMNS[1:]]


def repaired_badges(clean: DataFrame, employees: DataFrame) -> DataFrame:
    """Punches whose badge nobody holds moved to the likely badge, where there is one.

    Loaded badges have no spaces around them, so only leading zeros can be
    missing. Which readings that gives follows from the employees alone.
    """
    punches = clean.join(unpadded_badges(employees), "employee_id", "left")
    return punches.withColumn("employee_id", F.coalesce("likely_badge", "employee_id")).select(*clean.columns)


def current_plan(roster: DataFrame) -> DataFrame:
    """The latest plan of every badge and day, with shift codes in one spelling."""
    return ingest.roster_upsert(roster.withColumn("SHIFT", norm_code("SHIFT")))


def repaired_tables(tables: Tables, clean: DataFrame, spans: DataFrame) -> Tables:
    """``tables`` with a current roster, repaired punches and each policy once.

    ``clean`` are valid punches, with or without copies, ``spans`` loaded leave
    spans.
    """
    return tables.replace(
        attendance=double_tap_collapse(repaired_badges(clean, tables.employees), count_reads=False, parts=parts_for(tables.attendance)),
        roster=current_plan(tables.roster),
        shifts=tables.shifts.select(norm_code("shift_code").alias("shift_code"), *DAILY_POLICY).distinct(),
        employee_leaves=spans,
    )


def repaired_rows(tables: Tables, as_of) -> DataFrame:
    """One row per planned shift, employee record and policy, leave counted once."""
    clean = ingest.valid_punches(ingest.validate_punches(tables.attendance))
    spans = ingest.leave_span_load(tables.employee_leaves, tables.employees, tables.leaves)
    return daily.daily_rows(repaired_tables(tables, clean, spans), as_of, leave_once=True).select(*REPAIRED_COLUMNS)


def repaired_daily_report(tables: Tables, folder: str, as_of) -> DataFrame:
    """Load punches and leave spans into ``folder`` and publish the report from them.

    Rejected punches and spans are kept there too, with the reason.
    """
    repaired = repaired_tables(tables, jobs.load_punches(tables.attendance, folder), jobs.load_leave_spans(tables, folder))
    report = daily.daily_rows(repaired, as_of, leave_once=True).select(*REPAIRED_COLUMNS)
    return jobs.publish_daily_report(report, posixpath.join(folder, "daily_report"))
