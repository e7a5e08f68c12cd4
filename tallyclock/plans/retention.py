"""Erasing the data of people who left longer ago than it may be kept."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.quality import unknown_badge_punches
from ..sources.published import publish
from ..sources.tables import Tables


def leavers(tables: Tables, as_of, retention_days: int = 90) -> DataFrame:
    """Badges whose last rostered day lies more than ``retention_days`` before ``as_of``.

    Replaced plans count too. A badge that was never rostered is no leaver.
    """
    last = tables.roster.groupBy(F.col("EMPID").alias("employee_id")).agg(F.max("PDATE").alias("last_shift_date"))
    gone = last.where(F.col("last_shift_date") < F.date_sub(F.lit(as_of).cast("date"), retention_days))
    return gone.join(tables.employees.select("employee_id"), "employee_id", "left_semi")


def _marked(tables: Tables, gone: DataFrame) -> dict[str, DataFrame]:
    """The four personal tables with ``leaver``, the badge for which a row is to go, or null."""
    badges = gone.select(F.col("employee_id").alias("leaver"))
    people = tables.employees.join(badges, F.col("employee_id") == F.col("leaver"), "left")
    records = people.where("leaver is not null").select(F.col("id").alias("record"), "leaver")
    misread = unknown_badge_punches(tables.attendance, tables.employees).join(badges, F.col("likely_badge") == F.col("leaver"))
    read_as = badges.select(F.col("leaver").alias("badge"), "leaver").unionByName(misread.select(F.col("employee_id").alias("badge"), "leaver"))
    return {
        "employees": people,
        "employee_leaves": tables.employee_leaves.join(records, F.col("employee_id") == F.col("record"), "left").drop("record"),
        "tbl_shift_schedule": tables.roster.join(badges, F.col("EMPID") == F.col("leaver"), "left"),
        "attendance": tables.attendance.join(read_as, F.col("employee_id") == F.col("badge"), "left").drop("badge"),
    }


def erase_leavers(tables: Tables, folder: str, as_of, retention_days: int = 90) -> DataFrame:
    """Publish the personal tables without leavers in ``folder``, and the log of what was erased.

    The given tables stay as they are. Each cleaned table appears in one step,
    under its own name, and the log (``folder``/erasure_log) last: without it a
    run has not finished and can simply start again. Returns the log.
    """
    gone = leavers(tables, as_of, retention_days)
    marked = _marked(tables, gone)
    for name, rows in marked.items():
        publish(rows.where("leaver is null").drop("leaver"), posixpath.join(folder, name))
    counted = {"employees": "employee_rows", "employee_leaves": "leave_rows", "tbl_shift_schedule": "roster_rows", "attendance": "punch_rows"}
    erased = None
    for name, rows in marked.items():
        part = rows.where("leaver is not null").select(F.col("leaver").alias("employee_id"), F.lit(name).alias("source"))
        erased = part if erased is None else erased.unionByName(part)
    counts = erased.groupBy("employee_id").agg(*(F.count_if(F.col("source") == name).alias(c) for name, c in counted.items()))
    # Every leaver has an employee record, so none lacks counts.
    return publish(gone.join(counts, "employee_id"), posixpath.join(folder, "erasure_log"))
