"""Leave spans laid over rostered shifts.

A span covers the days from ``leave_start_date`` to ``leave_end_date``
inclusive; an open end or an end before the start covers nothing. Spans of
one person may overlap, and then a shift appears once per covering span.

Scale: rather than a range join keyed only by the person (one task per
person, however many shifts they have), spans are exploded into the days
they cover, clipped to the dates the caller reports on, and joined on
(person, day), a key with a handful of rows on each side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spans_overlapping(leaves: DataFrame, start, end) -> DataFrame:
    """Spans with ``start_date <= end`` and ``end_date >= start``.

    A NULL end date fails the test; an inverted span can pass although it
    covers no day. ``start``/``end`` are dates or date Columns.
    """
    return leaves.where(
        (F.col("leave_start_date") <= F.lit(end).cast("date"))
        & (F.col("leave_end_date") >= F.lit(start).cast("date"))
    )


def covered_days(
    leaves: DataFrame,
    clip_start: Column | None = None,
    clip_end: Column | None = None,
    once: bool = False,
) -> DataFrame:
    """One row per (span, covered day): ``emp_key``, ``day``, span columns.

    ``clip_start``/``clip_end`` bound the explosion to the reported dates;
    days outside them can never meet a shift of the report. With ``once`` only
    the span that starts first covers a day (of several, the smallest id).
    """
    s = leaves.where(
        F.col("leave_end_date").isNotNull()
        & F.col("leave_start_date").isNotNull()
        & (F.col("leave_start_date") <= F.col("leave_end_date"))
    )
    lo = F.col("leave_start_date")
    hi = F.col("leave_end_date")
    if clip_start is not None:
        lo = F.greatest(lo, clip_start.cast("date"))
    if clip_end is not None:
        hi = F.least(hi, clip_end.cast("date"))
    s = s.withColumn("_lo", lo).withColumn("_hi", hi).where(F.col("_lo") <= F.col("_hi"))
    days = s.select(
        F.col("employee_id").cast("long").alias("_leave_emp"),
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("_leave_day"),
        "leave_start_date",
        "leave_id",
        "leave_type_id",
    )
    if once:
        first = F.min(F.struct("leave_start_date", "leave_id", "leave_type_id")).alias("_first")
        days = days.groupBy("_leave_emp", "_leave_day").agg(first).select("_leave_emp", "_leave_day", "_first.*")
    return days.drop("leave_start_date")


def overlay_leave(
    shifts_df: DataFrame,
    leaves: DataFrame,
    leave_types: DataFrame | None = None,
    clip_start: Column | None = None,
    clip_end: Column | None = None,
    once: bool = False,
) -> DataFrame:
    """Left-join every covering span (and its type name) to each shift row.

    Adds ``leave_id``, ``leave_type_id`` and, with ``leave_types``,
    ``leave_name``. A shift with no covering span keeps one row with NULLs.
    With ``once`` a shift keeps one row also under several spans.
    """
    days = covered_days(leaves, clip_start, clip_end, once)
    out = shifts_df.join(
        days,
        (shifts_df["emp_key"] == days["_leave_emp"])
        & (shifts_df["shift_date"] == days["_leave_day"]),
        "left",
    ).drop("_leave_emp", "_leave_day")
    if leave_types is not None:
        t = leave_types.select(F.col("id").alias("_type_id"), "leave_name")
        out = out.join(t, out["leave_type_id"] == t["_type_id"], "left").drop("_type_id")
    return out
