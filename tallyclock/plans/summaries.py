"""Shift summaries kept as a table and brought up to date by new punches only.

A summary is a count, a minimum and a maximum, so the summary of all punches is
the stored one merged with that of the new punches. However late they come,
only they are matched, and only the dates whose shifts they touch are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..dealing import dealt_by_date, parts_for
from ..operators.matching import DAILY_POLICY, SHIFT_KEY, punch_windows, roster_lines, summarize_punches
from ..sources.published import PARTS, publish, published, versions
from ..sources.tables import Tables
from ..workspace import stored
from . import daily

SUMMARY_KEY = SHIFT_KEY + list(DAILY_POLICY)
SUMMARY = [*SUMMARY_KEY, "punch_count", "first_punch", "last_punch"]


def start_summaries(tables: Tables, path: str, as_of) -> None:
    """Publish the summaries of all shifts over the punches in ``tables``, unless there are some.

    ``as_of=False`` applies no cutoff. ``restated`` tells which summaries have
    changed since; none has yet.
    """
    if published(tables.spark, path) is None:
        facts = daily.shift_facts(tables, as_of=as_of).select(*SUMMARY, F.lit(False).alias("restated"))
        publish(facts, path, "shift_date")


def punches_by_shift(tables: Tables, punches: DataFrame, as_of) -> DataFrame:
    """Summaries of ``punches`` alone, for the shifts whose windows hold any of them."""
    first, last = punches.agg(F.min("datetime"), F.max("datetime")).first()
    shifts = roster_lines(tables.roster)
    # Most shifts lie outside the time span of a batch and needn't be moved.
    near = punch_windows(shifts).where(
        (F.col("window_end") >= F.lit(first).cast("timestamp_ntz")) & (F.col("window_start") <= F.lit(last).cast("timestamp_ntz"))
    )
    cutoff = None if as_of is False else daily.as_of_or_today(as_of)
    return summarize_punches(near.select(*shifts.columns), punches, tables.shifts, cutoff, punched_only=True, employees=tables.employees)


def merge_summaries(kept: DataFrame, added: DataFrame) -> DataFrame:
    """Stored summaries with those of new punches counted in."""
    both = kept.select(*SUMMARY, "restated").unionByName(added.select(*SUMMARY, F.lit(True).alias("restated")))
    both = dealt_by_date(both, parts_for(kept, added), "shift_date", "employee_id")
    return both.groupBy("_part", *SUMMARY_KEY).agg(
        F.sum("punch_count").cast("int").alias("punch_count"),
        F.min("first_punch").alias("first_punch"),
        F.max("last_punch").alias("last_punch"),
        F.max("restated").alias("restated"),
    ).drop("_part")


def count_in(tables: Tables, punches: DataFrame, path: str, as_of, label: str) -> None:
    """Bring the summaries at ``path`` up to date with ``punches``, which it doesn't hold yet.

    ``label`` names these punches. They are counted once, also if a stopped job
    comes with them again.
    """
    spark = tables.spark
    if label in {v.label for v in versions(spark, path)}:
        return
    added = stored(punches_by_shift(tables, punches, as_of), "punches_by_shift")
    # As many dates as the roster has, whatever the number of punches.
    dates = [row.shift_date for row in added.select("shift_date").distinct().collect()]
    if dates:
        touched = published(spark, path).where(F.col("shift_date").isin(dates))
        publish(merge_summaries(touched, added), path, "shift_date", PARTS, label, gather=False)
