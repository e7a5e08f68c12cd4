"""What became of every raw punch: an account in which no row is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.analytics import mark_taps
from ..operators.matching import punch_windows, window_days
from ..sources import ingest
from ..sources.tables import Tables
from .repaired import repaired_badges
from .timesheets import planned_shifts


def punch_outcomes(tables: Tables, as_of) -> DataFrame:
    """Every attendance row with its ``outcome``, the first that applies.

    ``repeat`` (a copy of a punch), the reason for which loading rejects it,
    ``unknown_badge``, ``double_tap`` (merged into an earlier read), else by the
    number of shifts that count it ``no_shift``, ``one_shift`` or
    ``many_shifts``. Shifts on or after ``as_of`` count no punches.
    """
    validated = ingest.validate_punches(tables.attendance)
    copies = Window.partitionBy("punch_id").orderBy(*ingest.PUNCH_COLUMNS)
    rejected = validated.where("reason is not null").withColumn("copy", F.row_number().over(copies))
    rejected = rejected.select(*ingest.PUNCH_COLUMNS, F.when(F.col("copy") > 1, "repeat").otherwise(F.col("reason")).alias("outcome"))

    stored = validated.where("reason is null").withColumn("stored_badge", F.col("employee_id"))
    reads = mark_taps(repaired_badges(stored.withColumn("employee_id", F.trim("employee_id")), tables.employees))
    holders = tables.employees.select("employee_id", F.lit(True).alias("known")).distinct()
    # One row per badge and day, so that each read meets all windows at once and stays one row.
    windows = window_days(punch_windows(planned_shifts(tables)), as_of).where("_wday is not null")
    windows = windows.groupBy("employee_id", F.col("_wday").alias("punch_date")).agg(
        F.collect_list(F.struct("window_start", "window_end")).alias("windows")
    )
    reads = reads.join(windows, ["employee_id", "punch_date"], "left").join(holders, "employee_id", "left")
    shifts = F.size(F.filter("windows", lambda w: F.col("datetime").between(w["window_start"], w["window_end"])))
    outcome = (
        F.when(F.col("repeat"), "repeat")
        .when(F.col("known").isNull(), "unknown_badge")
        .when(~F.col("starts"), "double_tap")
        .when(F.coalesce(shifts, F.lit(0)) < 1, "no_shift")
        .when(shifts == 1, "one_shift")
        .otherwise("many_shifts")
    )
    accepted = reads.withColumn("outcome", outcome).withColumn("employee_id", F.col("stored_badge"))
    return rejected.unionByName(accepted.select(*ingest.PUNCH_COLUMNS, "outcome"))


def punch_reconciliation(tables: Tables, as_of) -> DataFrame:
    """Punches per day received, terminal and outcome; they sum to the rows of the raw table."""
    received = F.to_date("received_at").alias("received_date")
    return punch_outcomes(tables, as_of).groupBy(received, "device_id", "outcome").agg(F.count("*").alias("punches"))
