"""Months closed for payroll, and a ledger of what late punches change in them.

A month is paid by the punches that had arrived when it closed. Its figures are
worked out once and never again. What punches that arrive later add or take
away goes to the ledger as a difference, so the figures of a closed month plus
its adjustments are always those of all punches so far.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timecalc import month_start, norm_code
from ..operators.matching import punch_windows
from ..sources.published import MORE, publish, published, versions
from ..sources.tables import Tables
from .repaired import repaired_rows

#: A month closes at the beginning of this day of the next one.
CLOSING_DAY = 3
PERSON_MONTH = ["emp_key", "employee_id", "name", "month"]
FIGURES = ["worked_minutes", "ot_minutes"]


def _minutes(hhmm: str) -> Column:
    parts = F.split(hhmm, ":")
    return F.coalesce(parts[0].cast("long") * 60 + parts[1].cast("long"), F.lit(0))


def person_months(report: DataFrame) -> DataFrame:
    """Worked and overtime minutes per person and month of the repaired report."""
    return report.groupBy("emp_key", "employee_id", "name", month_start("shift_date").alias("month")).agg(
        F.sum(_minutes("duration")).alias("worked_minutes"), F.sum(_minutes("total_ot")).alias("ot_minutes")
    )


def punches_near(tables: Tables) -> DataFrame:
    """Those punches of ``tables`` that the windows of its shifts may hold, and those of the day before.

    Whether a punch is a double tap depends on the seconds before it only.
    """
    shifts = tables.roster.select(
        norm_code("SHIFT").alias("SHIFT"), F.col("PDATE").alias("shift_date"), F.col("INPUNCH").alias("expected_in"), F.col("OUTPUNCH").alias("expected_out")
    )
    start, end = F.min("window_start") - F.expr("INTERVAL 1 DAY"), F.max("window_end")
    bounds = punch_windows(shifts).where("window_start <= window_end").agg(start.cast("string"), end.cast("string")).first()
    # Without any window the bounds are null, and no punch is left.
    return tables.attendance.where(F.col("datetime").between(*(F.lit(b).cast("timestamp_ntz") for b in bounds)))


def close_months(tables: Tables, path: str, as_of) -> DataFrame:
    """Add every month that has closed before ``as_of`` and isn't in the table at ``path`` yet."""
    closes = F.col("month") + F.make_ym_interval(F.lit(0), F.lit(1)) + F.make_dt_interval(F.lit(CLOSING_DAY - 1))
    months = tables.roster.select(month_start("PDATE").alias("month")).distinct()
    months = months.select("month", closes.cast("timestamp_ntz").alias("closes")).where(F.col("closes") <= F.lit(as_of).cast("timestamp_ntz"))
    done = {v.label for v in versions(tables.spark, path)}
    # As many months as the roster spans, whatever the number of people.
    for month, moment in months.orderBy("month").collect():
        if str(month) not in done:
            known = tables.replace(
                roster=tables.roster.where(month_start("PDATE") == F.lit(month)),
                attendance=tables.attendance.where(F.col("received_at") < F.lit(moment).cast("timestamp_ntz")),
            )
            known = known.replace(attendance=punches_near(known))
            publish(person_months(repaired_rows(known, as_of)), path, change=MORE, label=str(month))
    return published(tables.spark, path)


def payroll_adjustments(tables: Tables, folder: str, as_of) -> DataFrame:
    """Close months in ``folder``/closed and bring the ledger ``folder``/adjustments up to date.

    Only what the ledger doesn't hold yet is added, so a second run adds
    nothing. Returns the closed figures and the sum of adjustments of every
    person and month that has any.
    """
    closed = close_months(tables, posixpath.join(folder, "closed"), as_of)
    final = person_months(repaired_rows(tables, as_of)).join(closed.select("month").distinct(), "month", "left_semi")
    ledger_path = posixpath.join(folder, "adjustments")
    known = closed
    ledger = published(tables.spark, ledger_path, closed.schema)
    if ledger is not None:
        known = closed.unionByName(ledger)
    paid = known.select(*PERSON_MONTH, *((-F.col(f)).alias(f) for f in FIGURES))
    change = final.unionByName(paid).groupBy(*PERSON_MONTH).agg(*(F.sum(f).alias(f) for f in FIGURES))
    ledger = publish(change.where("worked_minutes != 0 or ot_minutes != 0"), ledger_path, change=MORE)
    adjusted = ledger.groupBy("emp_key", "month").agg(
        F.sum("worked_minutes").alias("worked_adjustment"), F.sum("ot_minutes").alias("ot_adjustment")
    )
    return (
        closed.join(adjusted.where("worked_adjustment != 0 or ot_adjustment != 0"), ["emp_key", "month"])
        .select(
            "emp_key", "employee_id", "name", "month",
            F.col("worked_minutes").alias("closed_worked_minutes"), "worked_adjustment",
            F.col("ot_minutes").alias("closed_ot_minutes"), "ot_adjustment",
        )
    )
