"""Who stops coming, and which hours are short of people.

Both read the rows of the repaired daily report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecalc import hour_start, is_rest_day_or_false
from .rules import STATUS_ABSENT


def absence_streaks(report: DataFrame, as_of) -> DataFrame:
    """Runs of workdays on which a person was absent, without a workday between them.

    A day with a punch or leave on any of its shifts is no absence. Rest days
    and days off the roster neither end nor lengthen a streak.
    """
    workdays = report.where(~is_rest_day_or_false("SHIFT") & (F.col("shift_date") < F.lit(as_of).cast("date")))
    absent = F.bool_and(F.col("status").eqNullSafe(STATUS_ABSENT)).alias("absent")
    days = workdays.groupBy("emp_key", "employee_id", "name", "shift_date").agg(absent)
    # Absences with as many attended days before them belong to one streak.
    attended = F.count_if(~F.col("absent")).over(Window.partitionBy("emp_key").orderBy("shift_date"))
    streaks = days.withColumn("attended", attended).where("absent").groupBy("emp_key", "employee_id", "name", "attended")
    return streaks.agg(
        F.min("shift_date").alias("first_date"), F.max("shift_date").alias("last_date"), F.count("*").cast("int").alias("days")
    ).drop("attended")


def _days_with_hours(start: str, end: str) -> Column:
    """Per date the full clock hours from ``start`` on and before ``end``, as bits 0 to 23; none if either is null."""
    first = F.when(hour_start(start) < F.col(start), hour_start(start) + F.expr("INTERVAL 1 HOUR")).otherwise(F.col(start))
    last = F.col(end) - F.expr("INTERVAL 1 MICROSECOND")
    dates = F.when(first <= last, F.sequence(F.to_date(first), F.to_date(last), F.expr("INTERVAL 1 DAY")))

    def hours(date: Column) -> Column:
        opens = F.when(date == F.to_date(first), F.hour(first)).otherwise(0)
        closes = F.when(date == F.to_date(last), F.hour(last)).otherwise(23)
        return F.call_function("shiftleft", F.lit(2), closes) - F.call_function("shiftleft", F.lit(1), opens)

    return F.coalesce(F.transform(dates, lambda date: F.struct(date.alias("date"), hours(date).alias("hours"))), F.array())


def staffing_by_hour(report: DataFrame, employees: DataFrame) -> DataFrame:
    """People planned and people present per department at every full hour.

    Several shifts of a person at one hour count once. A shift with a missing
    punch is planned, but nobody is known to be present. The hours of a person
    and date travel as the bits of one number.
    """
    none = F.lit(0)

    def marked(days: Column, planned, present) -> Column:
        return F.transform(days, lambda d: F.struct(d["date"].alias("date"), planned(d).alias("planned"), present(d).alias("present")))

    planned = F.when(~is_rest_day_or_false("SHIFT"), _days_with_hours("expected_in", "expected_out"))
    days = F.concat(
        F.coalesce(marked(planned, lambda d: d["hours"], lambda d: none), F.array()),
        marked(_days_with_hours("actual_in", "actual_out"), lambda d: none, lambda d: d["hours"]),
    )
    people = report.select("emp_key", F.inline(days)).groupBy("emp_key", "date").agg(
        F.bit_or("planned").alias("planned"), F.bit_or("present").alias("present")
    )
    departments = employees.select(F.col("id").alias("emp_key"), "department")
    hours = people.join(departments, "emp_key", "left").withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(23))))
    planned, present = (F.getbit(c, F.col("at")).cast("long") for c in ("planned", "present"))
    hours = hours.select("department", "date", "at", planned.alias("planned"), present.alias("present")).where("planned + present > 0")
    counts = hours.groupBy("department", "date", "at").agg(F.sum("planned").alias("planned"), F.sum("present").alias("present"))
    hour = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("at"))
    return counts.select("department", hour.alias("hour"), "planned", "present")
