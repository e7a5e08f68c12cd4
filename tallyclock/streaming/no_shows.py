"""Live alerts for planned shifts that nobody has turned up to.

Every shift is kept with the time at which the server received its first punch.
That is a minimum, so batches can come in any order, late or twice. A shift
raises an alert if nothing had been received an hour after its start; a punch
that arrives later resolves it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..dealing import dealt_by_date, parts_for
from ..operators.leave import covered_days
from ..operators.matching import SHIFT_KEY, match_punches, punch_windows, roster_employees
from ..plans.repaired import current_plan, repaired_badges
from ..sources.ingest import leave_span_load, valid_punches, validate_punches
from ..sources.published import PARTS, publish, published
from ..sources.tables import Tables
from ..workspace import ensure_checkpoint_dir
from .punch_feed import drain, punch_feed

ALERT_AFTER = "INTERVAL 60 MINUTES"


def watched_shifts(tables: Tables) -> DataFrame:
    """Current workday shifts with both times, without those under leave, and their windows."""
    windows = punch_windows(roster_employees(current_plan(tables.roster), tables.employees))
    planned = windows.where("not is_rest_day and expected_in is not null and expected_out is not null")
    spans = leave_span_load(tables.employee_leaves, tables.employees, tables.leaves)
    leave = covered_days(spans, once=True).select(F.col("_leave_emp").alias("emp_key"), F.col("_leave_day").alias("shift_date"))
    return planned.join(leave, ["emp_key", "shift_date"], "left_anti").select(*SHIFT_KEY, "window_start", "window_end")


def note_arrivals(batch: DataFrame, tables: Tables, shifts_path: str, clock_path: str) -> None:
    """Note the first punch of every shift that ``batch`` has punches for, and how late it is."""
    spark = tables.spark
    ensure_checkpoint_dir(spark)
    shifts = published(spark, shifts_path)
    # Copies of a punch were received with it and needn't be dropped.
    punches = repaired_badges(valid_punches(validate_punches(batch)), tables.employees)
    first, last = punches.agg(F.min("datetime"), F.max("datetime")).first()
    near = shifts.where(
        (F.col("window_end") >= F.lit(first).cast("timestamp_ntz")) & (F.col("window_start") <= F.lit(last).cast("timestamp_ntz"))
    )
    columns = [c for c in shifts.columns if c != "first_received"]
    found = match_punches(near.select(*columns), punches, carry=("received_at",))
    found = found.groupBy(*columns).agg(F.min("received_at").alias("first_received")).checkpoint()
    # As many dates as the roster has, whatever the number of punches.
    dates = [row.shift_date for row in found.select("shift_date").distinct().collect()]
    if dates:
        both = shifts.where(F.col("shift_date").isin(dates)).unionByName(found)
        both = dealt_by_date(both, parts_for(shifts, found), "shift_date", "employee_id").groupBy("_part", *columns)
        noted = both.agg(F.min("first_received").alias("first_received")).drop("_part")
        publish(noted, shifts_path, "shift_date", PARTS, gather=False)
    known = published(spark, clock_path)
    times = batch.select("received_at") if known is None else batch.select("received_at").unionByName(known)
    publish(times.agg(F.max("received_at").alias("received_at")), clock_path)


def no_show_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts up to the last punch received; ``resolved_at`` is null while nobody has punched."""
    shifts = published(spark, posixpath.join(folder, "shifts")).withColumn("alert_at", F.col("expected_in") + F.expr(ALERT_AFTER))
    now = published(spark, posixpath.join(folder, "clock")).select("received_at").scalar()
    missing = F.col("first_received").isNull() | (F.col("first_received") > F.col("alert_at"))
    return shifts.where(missing & (F.col("alert_at") <= now)).select(*SHIFT_KEY, "alert_at", F.col("first_received").alias("resolved_at"))


def run_no_show_alerts(
    spark: SparkSession, tables: Tables, source: str, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the punch feed and return the alerts."""
    shifts_path, clock_path = (posixpath.join(folder, name) for name in ("shifts", "clock"))
    if published(spark, shifts_path) is None:
        publish(watched_shifts(tables).withColumn("first_received", F.lit(None).cast("timestamp_ntz")), shifts_path, "shift_date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        note_arrivals(batch, tables, shifts_path, clock_path)

    drain(punch_feed(spark, source, max_files_per_trigger), handle, posixpath.join(folder, "_checkpoint"))
    return no_show_alerts(spark, folder)
