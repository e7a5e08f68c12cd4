"""Batch jobs that write tables: loads, nightly refresh, month-end close, restatement.

Tables are published in one step (see ``sources.published``), whole or by
partition, so a rerun gives the same result as the first run and a stop leaves
no half-written table. The nightly run notes which version of each table it
has finished and resumes from the first unfinished one after a stop.
"""

from __future__ import annotations

import posixpath
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..dealing import dealt, parts_for
from ..functions.timecalc import month_start
from ..operators.paging import page
from ..sources import ingest
from ..sources.published import MORE, PARTS, publish, published, versions
from ..sources.tables import Tables
from . import daily, monthly
from .summaries import count_in, start_summaries

# Tables the nightly run writes, in order.
NIGHTLY_TABLES = (
    "punches",
    "punch_quarantine",
    "current_roster",
    "leave_spans",
    "shift_facts",
    "daily_report",
    "monthly_calendars",
)


def load_punches(raw: DataFrame, folder: str) -> DataFrame:
    """Load ``folder``/punches, partitioned by date, and ``folder``/punch_quarantine."""
    publish(ingest.punch_quarantine(raw), posixpath.join(folder, "punch_quarantine"))
    return publish(ingest.punch_ingest(raw), posixpath.join(folder, "punches"), "punch_date", gather=False)


def load_leave_spans(tables: Tables, folder: str) -> DataFrame:
    """Load ``folder``/leave_spans and ``folder``/leave_quarantine."""
    publish(ingest.leave_span_quarantine(tables.employee_leaves, tables.employees), posixpath.join(folder, "leave_quarantine"))
    spans = ingest.leave_span_load(tables.employee_leaves, tables.employees, tables.leaves)
    return publish(spans, posixpath.join(folder, "leave_spans"))


def load_employees(employees: DataFrame, folder: str) -> DataFrame:
    """Load ``folder``/employees and ``folder``/employee_quarantine."""
    publish(ingest.employee_quarantine(employees), posixpath.join(folder, "employee_quarantine"))
    return publish(ingest.employee_load(employees), posixpath.join(folder, "employees"))


def publish_daily_report(report: DataFrame, path: str) -> DataFrame:
    """Publish the daily report partitioned by shift month."""
    return publish(report.withColumn("shift_month", month_start("shift_date")), path, "shift_month", gather=False).drop("shift_month")


def publish_month(df: DataFrame, path: str, month) -> DataFrame:
    """Publish one month's grid or calendar in a table partitioned by month.

    Only that month is replaced, so months can be rebuilt alone. Returns the
    month's rows in the order of people.
    """
    month = F.lit(month).cast("date")
    table = publish(df.withColumn("month", month), path, "month", PARTS)
    return page(table.where(F.col("month") == month).drop("month"), monthly.PERSON_ORDER, None, None)


def _by_person(facts: DataFrame) -> DataFrame:
    """Stored summaries with those of a person in one task, where all their months are made."""
    return dealt(facts, parts_for(facts), "employee_id", "name")


def _nightly_builders(tables: Tables, as_of, base_facts):
    """How each nightly table is built, and its partition column; ``base_facts()`` gives the shared summaries."""
    raw = tables.attendance
    return {
        "punches": (lambda: ingest.punch_ingest(raw), "punch_date"),
        "punch_quarantine": (lambda: ingest.punch_quarantine(raw), None),
        "current_roster": (lambda: ingest.roster_upsert(tables.roster), None),
        "leave_spans": (lambda: ingest.leave_span_load(tables.employee_leaves, tables.employees, tables.leaves), None),
        "shift_facts": (lambda: daily.with_cutoff(base_facts(), as_of), "shift_date"),
        "daily_report": (
            lambda: daily.daily_report(tables, as_of=as_of, facts=daily.with_cutoff(base_facts(), as_of)).withColumn(
                "shift_month", month_start("shift_date")
            ),
            "shift_month",
        ),
        "monthly_calendars": (
            lambda: monthly.monthly_close_calendars(
                monthly.day_rows(tables, whole_roster=True, facts=daily.monthly_grouping(_by_person(base_facts())))
            ),
            "month",
        ),
    }


def nightly_attendance_run(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    as_of,
    stop_after: int | None = None,
) -> DataFrame:
    """Load the raw tables and refresh every derived table for ``as_of``.

    All run dates share the tables. The label of a table's version tells for
    which run date it was built: a run that stopped part-way resumes with the
    first table that doesn't hold its own date. Returns one row per table with
    its row count. ``stop_after`` ends the run after that many tables (used to
    rehearse a stop).
    """
    label = str(as_of)
    summaries_path = posixpath.join(out_dir, "_work", label, "shift_summaries")

    def base_facts() -> DataFrame:
        # One punch matching for the whole run: summaries without a cutoff,
        # stored once, then cut for the daily tables and regrouped for the
        # monthly ones. A resumed run reads them back.
        stored = published(spark, summaries_path)
        return publish(daily.shift_facts(tables, as_of=False), summaries_path) if stored is None else stored

    def finished(name: str) -> DataFrame | None:
        """The note of a table that this run date has written last."""
        made_of = versions(spark, posixpath.join(out_dir, name))
        note = published(spark, posixpath.join(out_dir, "_runs", label, name))
        return note if made_of and made_of[-1].label == label else None

    builders = _nightly_builders(tables, as_of, base_facts)
    notes = []
    done = 0
    for name in NIGHTLY_TABLES:
        note = finished(name)
        if note is None:
            if stop_after is not None and done >= stop_after:
                break
            build, partition = builders[name]
            # Months are few, and loaded punches lie together by date.
            gather = partition == "shift_date"
            rows = publish(build(), posixpath.join(out_dir, name), partition, label=label, gather=gather).count()
            counted = spark.createDataFrame([(name, rows)], "table_name string, rows bigint")
            note = publish(counted, posixpath.join(out_dir, "_runs", label, name))
            done += 1
        notes.append(note)
    return reduce(DataFrame.unionByName, notes, spark.createDataFrame([], "table_name string, rows bigint"))


def late_punch_restatement(tables: Tables, path: str, received_before, as_of) -> DataFrame:
    """Keep the shift summaries at ``path`` and restate them after late punches.

    The first build counts punches received before ``received_before``. The
    others are then matched alone and counted into the shifts they touch.
    ``restated`` marks the summaries they changed. Running it again changes
    nothing.
    """
    cutoff = F.lit(received_before).cast("timestamp_ntz")
    early = F.coalesce(F.col("received_at") < cutoff, F.lit(False))
    start_summaries(tables.replace(attendance=tables.attendance.where(early)), path, as_of)
    label = "received-from-" + re.sub(r"\W", "-", str(received_before))
    count_in(tables, tables.attendance.where(~early), path, as_of, label)
    return published(tables.spark, path)


def merge_roster_tables(spark: SparkSession, incoming: DataFrame, folder: str) -> DataFrame:
    """Merge roster lines into ``folder``/current, keeping replaced lines in ``folder``/history.

    The history is extended first, by the replaced lines it does not hold yet.
    So merging the same lines again, or again after a stop, changes neither
    table. Returns the current roster.
    """
    current_path = posixpath.join(folder, "current")
    history_path = posixpath.join(folder, "history")
    new_current, replaced = ingest.merge_roster(published(spark, current_path), incoming)
    old = published(spark, history_path, replaced.schema)
    if old is not None:
        replaced = replaced.exceptAll(old).distinct()
    publish(replaced, history_path, change=MORE)
    return publish(new_current, current_path)
