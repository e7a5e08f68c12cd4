"""Shifts in which every punch counts once: payroll, working-time limits and turnout.

The daily report counts a punch for every shift whose window holds it. Whoever
pays by the hour must count it once. Here a punch goes to the workday it lies
nearest to, and to a rest day only where no workday takes it. A badge is one
person, however many employee records hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..dealing import dealt, parts_for
from ..functions.timecalc import MICROS_PER_HOUR, is_rest_day_or_false, micros_between, month_start, norm_code, whole_minutes
from ..operators.analytics import double_tap_collapse
from ..operators.leave import covered_days
from ..operators.matching import DAILY_POLICY, match_punches, punch_windows
from ..operators.rules import VERY_LONG_ABOVE, VERY_SHORT_BELOW, with_daily_measures
from ..sources import ingest
from ..sources.published import PARTS, publish
from ..sources.tables import Tables
from ..workspace import stored
from .repaired import current_plan, repaired_badges

PLANNED = ["employee_id", "shift_date", "SHIFT", "expected_in", "expected_out"]
#: A person's own record counts as much as the general rate after so many shifts.
PRIOR_SHIFTS = 20


def planned_shifts(tables: Tables) -> DataFrame:
    """The current plan of every badge that somebody holds, each shift once."""
    plan = current_plan(tables.roster).select(
        F.col("EMPID").alias("employee_id"), F.col("PDATE").alias("shift_date"), "SHIFT",
        F.col("INPUNCH").alias("expected_in"), F.col("OUTPUNCH").alias("expected_out"),
    )
    return plan.join(tables.employees.select("employee_id"), "employee_id", "left_semi")


def repaired_punches(tables: Tables) -> DataFrame:
    """Valid punches under their holder's badge, double taps merged."""
    punches = ingest.valid_punches(ingest.validate_punches(tables.attendance))
    parts = parts_for(tables.attendance)
    return double_tap_collapse(repaired_badges(punches, tables.employees), count_reads=False, parts=parts)


def _nulls_last(value: str | Column) -> list[Column]:
    value = F.col(value) if isinstance(value, str) else value
    return [value.isNull(), value]


def count_once(matches: DataFrame) -> DataFrame:
    """Give every punch of ``matches`` to one of its shifts.

    A workday comes before a rest day, then the nearest planned time, then the
    earliest planned start, planned end, code and date.
    """
    start, end = micros_between("expected_in", "punch_time"), micros_between("expected_out", "punch_time")
    away = F.when((start >= 0) & (end <= 0), 0).when((start + end).isNotNull(), F.least(F.abs(start), F.abs(end)))
    ties = [c for name in ("expected_in", "expected_out", "SHIFT") for c in _nulls_last(name)]
    order = [is_rest_day_or_false("SHIFT"), *_nulls_last(away), *ties, F.col("shift_date")]
    names = [f"by_{i}" for i in range(len(order))]
    ranked = F.struct(*(c.alias(n) for c, n in zip(order, names)), F.struct(*PLANNED, "punch_time").alias("shift"))
    # A punch has one badge and one date, by which matches are partitioned already.
    keys = [c for c in ("employee_id", "punch_date") if c in matches.columns]
    best = matches.groupBy(*keys, "punch_id").agg(F.min(ranked).alias("best"))
    return best.select("punch_id", "best.shift.*")


def paid_shifts(tables: Tables, as_of) -> DataFrame:
    """Every planned shift with the punches that count for it alone.

    Adds ``punch_count``, ``first_punch``, ``last_punch``, the policy of the
    code and what follows from them: net time and overtime. Shifts on or after
    ``as_of`` have no punches yet.
    """
    shifts = planned_shifts(tables)
    counted = count_once(match_punches(punch_windows(shifts), repaired_punches(tables), as_of))
    bare = shifts.withColumn("punch_time", F.lit(None).cast("timestamp_ntz"))
    # What is summed up per badge and date afterwards need not be moved again.
    both = dealt(bare.unionByName(counted.drop("punch_id")), parts_for(tables.attendance, tables.roster), "employee_id", "shift_date")
    facts = both.groupBy(*PLANNED).agg(
        F.count("punch_time").alias("punch_count"), F.min("punch_time").alias("first_punch"), F.max("punch_time").alias("last_punch")
    )
    policy = F.min(F.struct("shift_code", *DAILY_POLICY)).alias("policy")
    policies = tables.shifts.groupBy(norm_code("shift_code").alias("code")).agg(policy).select("code", *(f"policy.{c}" for c in DAILY_POLICY))
    return with_daily_measures(facts.join(policies, F.col("SHIFT") == F.col("code"), "left").drop("code"))


def badge_leave_days(tables: Tables) -> DataFrame:
    """Every day that leave of any record with a badge covers: ``employee_id``, ``shift_date``."""
    spans = ingest.leave_span_load(tables.employee_leaves, tables.employees, tables.leaves)
    badges = tables.employees.select(F.col("id").alias("_leave_emp"), "employee_id")
    days = covered_days(spans).join(badges, "_leave_emp")
    return days.select("employee_id", F.col("_leave_day").alias("shift_date")).distinct()


def payroll_months(shifts: DataFrame, leave_days: DataFrame) -> DataFrame:
    """What ``paid_shifts`` come to per badge and month.

    A date with workday shifts of which none was punched is a leave day or an
    absence. Open shifts need a correction first: one punch, or a session
    that is too short or too long to be true.
    """
    workday = ~is_rest_day_or_false("SHIFT")
    odd_length = ~F.col("_hundredths").between(VERY_SHORT_BELOW, VERY_LONG_ABOVE)

    def minutes(micros: str | Column) -> Column:
        return F.coalesce(F.sum(whole_minutes(micros)), F.lit(0))

    days = shifts.groupBy("employee_id", "shift_date").agg(
        minutes(F.when(workday, F.col("_net"))).alias("worked_minutes"),
        minutes("_reg").alias("regular_ot_minutes"),
        (minutes("_hol") + minutes("_wko")).alias("rest_day_ot_minutes"),
        F.count_if(workday & ((F.col("punch_count") == 1) | odd_length)).alias("open_shifts"),
        F.coalesce(F.max(F.when(workday, F.col("punch_count"))) == 0, F.lit(False)).alias("missed"),
    )
    days = days.join(leave_days.withColumn("on_leave", F.lit(True)), ["employee_id", "shift_date"], "left")
    on_leave = F.col("on_leave").isNotNull()
    return days.groupBy("employee_id", month_start("shift_date").alias("month")).agg(
        *(F.sum(c).alias(c) for c in ("worked_minutes", "regular_ot_minutes", "rest_day_ot_minutes")),
        F.count_if(F.col("missed") & on_leave).cast("int").alias("leave_days"),
        F.count_if(F.col("missed") & ~on_leave).cast("int").alias("absent_days"),
        F.sum("open_shifts").cast("int").alias("open_shifts"),
    )


def payroll_export(tables: Tables, path: str, as_of) -> DataFrame:
    """Publish the payroll table at ``path``; each month of the roster replaces its own partition."""
    return publish(payroll_months(paid_shifts(tables, as_of), badge_leave_days(tables)), path, "month", PARTS)


def working_time_breaches(shifts: DataFrame, min_rest_hours: float = 11, max_week_hours: float = 48) -> DataFrame:
    """Rests between two working days that are too short, and weeks with too much work.

    A badge's working day runs from its first arrival to its last departure on
    the shifts of one date; weeks run from Monday. Only shifts with two or more
    punches tell when somebody worked. ``minutes`` is the rest (negative where
    the days overlap) or the time worked.
    """
    worked = shifts.where("punch_count > 1")
    days = worked.groupBy("employee_id", "shift_date").agg(F.min("first_punch").alias("start"), F.max("last_punch").alias("end"))
    following = F.lead("start").over(Window.partitionBy("employee_id").orderBy("shift_date"))
    rests = days.select("employee_id", F.lit("rest").alias("rule"), following.alias("breach_at"), micros_between("end", following).alias("time"))
    monday = F.trunc("shift_date", "week").cast("timestamp_ntz").alias("breach_at")
    weeks = worked.groupBy("employee_id", F.lit("week").alias("rule"), monday).agg(F.sum("_net").alias("time"))
    short = rests.where(F.col("time") < int(min_rest_hours * MICROS_PER_HOUR))
    breaches = short.unionByName(weeks.where(F.col("time") > int(max_week_hours * MICROS_PER_HOUR)))
    return breaches.select("employee_id", "rule", "breach_at", whole_minutes("time").alias("minutes"))


def _rate(punched: Column, shifts: Column, general: Column) -> Column:
    """Share of shifts punched; with few shifts it stays near the general rate."""
    return (F.coalesce(punched, F.lit(0)) + PRIOR_SHIFTS * general) / (F.coalesce(shifts, F.lit(0)) + PRIOR_SHIFTS)


def shift_turnout_forecast(tables: Tables, made_on, days: int = 14) -> DataFrame:
    """The chance that each workday shift of the next ``days`` days is worked.

    Only punches received before the date ``made_on`` are used. The chance
    starts from how often shifts with, or without, leave were worked, moves
    towards the rate of the shift code and then towards the person's own, the
    more the longer their record is.
    """
    made_on = F.lit(made_on).cast("date")
    known = tables.replace(attendance=tables.attendance.where(F.col("received_at") < made_on.cast("timestamp_ntz")))
    leave = badge_leave_days(tables).withColumn("on_leave", F.lit(True))

    def workdays(shifts: DataFrame) -> DataFrame:
        with_leave = shifts.where(~is_rest_day_or_false("SHIFT")).join(leave, ["employee_id", "shift_date"], "left")
        return with_leave.withColumn("on_leave", F.col("on_leave").isNotNull()).withColumn("code", F.coalesce("SHIFT", F.lit("")))

    past = workdays(paid_shifts(known, made_on).where(F.col("shift_date") < made_on))
    coming = workdays(planned_shifts(tables).where((F.col("shift_date") >= made_on) & (F.col("shift_date") < F.date_add(made_on, days))))

    # All three records add up the same counts per person and code, so punches are matched once.
    counts = past.groupBy("on_leave", "code", "employee_id").agg(F.count_if(F.col("punch_count") > 0).alias("punched"), F.count("*").alias("shifts"))
    counts = stored(counts, "turnout_counts")

    def record(name: str, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("punched").alias(f"{name}_punched"), F.sum("shifts").alias(f"{name}_shifts"))

    # Before there is any history, a shift is as likely to be worked as not.
    rate = F.lit(0.5)
    for name, keys in (("leave", ["on_leave"]), ("code", ["on_leave", "code"]), ("person", ["on_leave", "employee_id"])):
        coming = coming.join(record(name, *keys), keys, "left")
        rate = _rate(F.col(f"{name}_punched"), F.col(f"{name}_shifts"), rate)
    return coming.select(*PLANNED, rate.alias("turnout"))
