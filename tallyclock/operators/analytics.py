"""Aggregate views over shift summaries, daily rows and clean punches.

Every view is one or two ``groupBy`` passes with map-side partial
aggregation, so a hot key (a shared badge, a busy terminal) is combined on
the map side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..dealing import dealt
from ..functions.timecalc import (
    HOLIDAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    WEEKLY_OFF,
    hour_start,
    is_rest_day,
    micros_between,
    month_start,
    norm_code,
    whole_minutes,
)
from .rules import (
    STATUS_ABSENT,
    STATUS_HOLIDAY,
    STATUS_LEAVE_PREFIX,
    STATUS_LONG,
    STATUS_MISSING_IN,
    STATUS_MISSING_OUT,
    STATUS_OK,
    STATUS_SHORT,
    STATUS_WEEKLY_OFF,
    excess_ot_micros,
    net_micros,
    regular_ot_micros,
    with_daily_measures,
)


def _n() -> Column:
    return F.col("punch_count")


DAY_MICROS = 24 * MICROS_PER_HOUR


def _count_if(cond: Column, dtype: str = "long") -> Column:
    return F.count_if(cond).cast(dtype)


def is_workday_row() -> Column:
    """Not exactly a rest-day marker; a NULL code counts as a workday."""
    return F.coalesce(~is_rest_day("SHIFT"), F.lit(True))


def overtime_by_employee_month(facts: DataFrame) -> DataFrame:
    m = with_daily_measures(facts)
    return m.groupBy("employee_id", "name", month_start("shift_date").alias("month")).agg(
        F.sum(whole_minutes("_reg")).cast("long").alias("regular_minutes"),
        F.sum(whole_minutes("_hol")).cast("long").alias("holiday_minutes"),
        F.sum(whole_minutes("_wko")).cast("long").alias("weekly_off_minutes"),
        F.sum("total_ot_minutes").cast("long").alias("total_minutes"),
        _count_if(F.col("total_ot_minutes") > 0, "int").alias("shifts_with_ot"),
    )


EXCEPTION_STATUSES = (STATUS_MISSING_IN, STATUS_MISSING_OUT, STATUS_SHORT, STATUS_LONG)


def attendance_exceptions(daily_rows: DataFrame) -> DataFrame:
    return daily_rows.where(F.col("status").isin(*EXCEPTION_STATUSES)).select(
        "employee_id",
        "name",
        "shift_date",
        "SHIFT",
        "expected_in",
        "expected_out",
        "actual_in",
        "actual_out",
        "punch_count",
        "duration",
        "status",
    )


def status_counts_by_date(daily_rows: DataFrame) -> DataFrame:
    s = F.col("status")
    return daily_rows.groupBy("shift_date").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(s == STATUS_OK).alias("ok"),
        _count_if(s == STATUS_ABSENT).alias("absent"),
        _count_if(s.startswith(STATUS_LEAVE_PREFIX)).alias("leave"),
        _count_if(s.isin(STATUS_MISSING_IN, STATUS_MISSING_OUT)).alias("missing_punch"),
        _count_if(s == STATUS_SHORT).alias("very_short"),
        _count_if(s == STATUS_LONG).alias("very_long"),
        _count_if(s == STATUS_HOLIDAY).alias("public_holiday"),
        _count_if(s == STATUS_WEEKLY_OFF).alias("weekly_off"),
        _count_if(s.isNull()).alias("unknown"),
    )


def department_daily_attendance(daily_rows: DataFrame, employees: DataFrame) -> DataFrame:
    dept = employees.select(F.col("id").cast("long").alias("_id"), "department")
    rows = daily_rows.where(is_workday_row())
    rows = rows.join(dept, rows["emp_key"] == dept["_id"], "left")
    s = F.col("status")
    on_leave = s.startswith(STATUS_LEAVE_PREFIX) | (s.isNull() & (_n() == 0))
    agg = rows.groupBy("department", "shift_date").agg(
        F.count(F.lit(1)).alias("workday_rows"),
        _count_if(_n() >= 1).alias("punched"),
        _count_if(s == STATUS_ABSENT).alias("absent"),
        _count_if(F.coalesce(on_leave, F.lit(False))).alias("on_leave"),
    )
    return agg.withColumn(
        "absence_rate", F.col("absent").cast("double") / F.col("workday_rows").cast("double")
    )


def leave_utilization(spans: DataFrame, employees: DataFrame, roster: DataFrame) -> DataFrame:
    """Leave days per person, type and month, each calendar day once.

    ``spans`` are loaded spans (see ``leave_span_load``). A covered date is
    rostered when the person's badge has a workday roster row on it.
    """
    days = spans.select(
        "employee_id",
        "leave_type_id",
        "leave_name",
        F.explode(
            F.sequence("leave_start_date", "leave_end_date", F.expr("INTERVAL 1 DAY"))
        ).alias("day"),
    ).distinct()
    badge = employees.select(F.col("id").cast("long").alias("_eid"), F.col("employee_id").alias("_badge"))
    work = (
        roster.where(is_workday_row())
        .select(F.col("EMPID").alias("_rb"), F.col("PDATE").alias("_rd"))
        .distinct()
    )
    d = days.join(badge, days["employee_id"] == badge["_eid"], "left")
    d = d.join(work, (d["_badge"] == work["_rb"]) & (d["day"] == work["_rd"]), "left")
    # The name is fixed by the type, so it joins the key.
    return d.groupBy("employee_id", "leave_type_id", "leave_name", month_start("day").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("leave_days"),
        _count_if(F.col("_rb").isNotNull(), "int").alias("rostered_leave_days"),
    ).select("employee_id", "leave_type_id", "leave_name", "month", "leave_days", "rostered_leave_days")


def rest_day_work(facts: DataFrame) -> DataFrame:
    m = with_daily_measures(facts).where(is_rest_day("SHIFT") & (_n() > 1))
    return m.groupBy("employee_id", "name", month_start("shift_date").alias("month")).agg(
        _count_if(F.col("SHIFT") == HOLIDAY, "int").alias("holidays_worked"),
        _count_if(F.col("SHIFT") == WEEKLY_OFF, "int").alias("weekly_offs_worked"),
        F.sum(whole_minutes("_hol") + whole_minutes("_wko")).cast("long").alias("rest_day_minutes"),
    )


def hours_by_shift_month(facts: DataFrame) -> DataFrame:
    net = net_micros()
    agg = facts.groupBy(norm_code("SHIFT").alias("code"), month_start("shift_date").alias("month")).agg(
        F.count(F.lit(1)).alias("shifts"),
        _count_if(_n() > 1).alias("worked_shifts"),
        F.sum(net).alias("_net"),
    )
    hours = (F.col("_net").cast("decimal(38,0)") / F.lit(MICROS_PER_HOUR)).cast("decimal(20,6)")
    return agg.select(
        "code",
        "month",
        "shifts",
        "worked_shifts",
        hours.alias("net_hours"),
        F.when(
            F.col("worked_shifts") > 0,
            hours.cast("double") / F.col("worked_shifts").cast("double"),
        ).alias("avg_net_hours"),
    )


def attendance_rate_by_month(facts: DataFrame) -> DataFrame:
    days = (
        facts.where(is_workday_row())
        .groupBy("employee_id", "name", "shift_date")
        .agg(F.max((_n() >= 1).cast("int")).alias("_attended"))
    )
    agg = days.groupBy("employee_id", "name", month_start("shift_date").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("workdays"),
        F.sum("_attended").cast("int").alias("attended_days"),
    )
    return agg.withColumn(
        "rate", F.col("attended_days").cast("double") / F.col("workdays").cast("double")
    )


def with_department(people: DataFrame, employees: DataFrame) -> DataFrame:
    """Add the department of the employee record with the same badge and name.

    The smallest id decides when several records match.
    """
    dept = employees.groupBy(
        F.col("employee_id").alias("_b"), F.col("name").alias("_n")
    ).agg(F.min_by("department", "id").alias("department"))
    same = (people["employee_id"] == dept["_b"]) & people["name"].eqNullSafe(dept["_n"])
    return people.join(dept, same, "left").drop("_b", "_n")


def attendance_rate_by_department_month(rates: DataFrame, employees: DataFrame) -> DataFrame:
    """Roll up ``attendance_rate_by_month``; people weigh by their workdays."""
    agg = with_department(rates, employees).groupBy("department", "month").agg(
        F.sum("workdays").alias("workdays"), F.sum("attended_days").alias("attended_days")
    )
    return agg.withColumn("rate", F.col("attended_days").cast("double") / F.col("workdays"))


def late_arrivals(in_out: DataFrame, grace_minutes: int = 10) -> DataFrame:
    """Workday shifts begun later than planned plus a grace, per person and month.

    ``late_minutes`` counts from the planned start, in whole minutes per shift.
    """
    late_by = micros_between("expected_in", "actual_in")
    late = in_out.where(is_workday_row() & (late_by > grace_minutes * 60 * MICROS_PER_SECOND))
    return late.groupBy("employee_id", "name", month_start("shift_date").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("late_shifts"),
        F.sum(whole_minutes(late_by)).cast("long").alias("late_minutes"),
    )


def overtime_top_by_department(ot_month: DataFrame, employees: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` overtime earners per department and month.

    The department comes from the employee row with that badge and name
    (the smallest id when several match). Ranking keeps each group's best
    rows map-side before the shuffle.
    """
    j = with_department(ot_month.where(F.col("total_minutes") > 0), employees)
    w = Window.partitionBy("department", "month").orderBy(
        F.col("total_minutes").desc(), F.col("employee_id").asc(), F.col("name").asc_nulls_last()
    )
    return (
        j.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("department", "month", "rank", "employee_id", "name", "total_minutes")
    )


def device_hourly_punch_counts(clean: DataFrame, parts: int | None = None) -> DataFrame:
    """Punches, badges and late punches per terminal and hour, whose punches are moved once to ``parts`` tasks."""
    late = micros_between("datetime", "received_at") > MICROS_PER_HOUR
    punches = dealt(clean.withColumn("hour", hour_start("datetime")), parts, "device_id", "hour")
    return punches.groupBy("device_id", "hour").agg(
        F.count(F.lit(1)).alias("punches"),
        F.countDistinct("employee_id").alias("badges"),
        _count_if(late).alias("late"),
    )


def punch_delay_stats(clean: DataFrame) -> DataFrame:
    delay = micros_between("datetime", "received_at")
    return clean.groupBy("punch_date").agg(
        F.count(F.lit(1)).alias("punches"),
        _count_if(delay > MICROS_PER_HOUR).alias("late_1h"),
        _count_if(delay > DAY_MICROS).alias("late_1d"),
        F.call_function("div", F.max(delay), F.lit(MICROS_PER_SECOND)).alias("max_delay_seconds"),
    )


def approx_daily_punchers(clean: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Daily headcount from a HyperLogLog++ sketch (relative error ``rsd``)."""
    return clean.groupBy("punch_date").agg(
        F.count(F.lit(1)).alias("punches"),
        F.approx_count_distinct("employee_id", rsd).cast("double").alias("badges_est"),
    )


def approx_shift_hours_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of net hours per code and month.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error
    is at most ``n / accuracy``.
    """
    worked = facts.where(_n() > 1).withColumn(
        "_h", net_micros().cast("double") / F.lit(float(MICROS_PER_HOUR))
    )
    agg = worked.groupBy(norm_code("SHIFT").alias("code"), month_start("shift_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_h", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "code",
        "month",
        "n",
        F.col("_q")[0].alias("p50_hours"),
        F.col("_q")[1].alias("p90_hours"),
    )


def approx_heavy_badges(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Badges holding at least ``share`` of all punch rows, with their share.

    Counts per badge are combined map-side, so even a badge with a third of
    the feed costs one partial aggregate per task; the shares are exact,
    which the tolerance allows.
    """
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("_c")
    )
    return counts.where(F.col("_c") >= F.lit(share) * total).select(
        "employee_id", (F.col("_c").cast("double") / total.cast("double")).alias("share_est")
    )


def mark_taps(punches: DataFrame, gap_seconds: int = 3, parts: int | None = None) -> DataFrame:
    """Every read with ``starts`` and ``repeat``, and its ``punch_date``.

    A read ``starts`` a group unless it follows the previous read of its badge
    within ``gap_seconds``; it is a ``repeat`` if it is a further copy of a
    punch. Work is partitioned by (badge, day), so a busy shared badge is
    spread over all days, and joins on badge and day need not move the reads
    again. Only reads just before midnight are looked up from the next day.
    ``parts`` is the number of tasks that share the reads (see ``dealing``).
    """
    gap = gap_seconds * MICROS_PER_SECOND
    p = punches.withColumn("punch_date", F.to_date("datetime"))
    next_day = F.date_add("punch_date", 1)
    before = (
        p.where(micros_between("datetime", next_day.cast("timestamp_ntz")) <= gap)
        .groupBy("employee_id", next_day.alias("punch_date"))
        .agg(F.max("datetime").alias("_before"))
    )
    p = dealt(p, parts, "employee_id", "punch_date")
    p = p.withColumn("_prev", F.lag("datetime").over(_reads_of_day())).withColumn(
        "repeat", F.lag("punch_id").over(_reads_of_day()).eqNullSafe(F.col("punch_id"))
    )
    prev = F.coalesce("_prev", "_before")
    starts = prev.isNull() | (micros_between(prev, F.col("datetime")) > gap)
    return p.join(before, ["employee_id", "punch_date"], "left").withColumn("starts", starts).drop("_prev", "_before")


def _reads_of_day():
    return Window.partitionBy("employee_id", "punch_date").orderBy("datetime", "punch_id")


def double_tap_collapse(
    punches: DataFrame, gap_seconds: int = 3, count_reads: bool = True, parts: int | None = None
) -> DataFrame:
    """Merge reads of a badge that follow the previous read within ``gap_seconds``.

    Chains extend a group, over midnight too. Copies of a punch count once.
    ``reads`` is the number of punches in the group; without ``count_reads``
    it is left out. ``punch_date`` is the date of the group's first read.
    ``parts`` is the number of tasks that share the reads (see ``dealing``).
    """
    day = ["employee_id", "punch_date"]
    p = mark_taps(punches.select("punch_id", "employee_id", "datetime", "device_id"), gap_seconds, parts)
    first = F.col("starts") & ~F.col("repeat")
    if not count_reads:
        return p.where(first).select("punch_id", "employee_id", "datetime", "device_id", "punch_date")
    running = _reads_of_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starter = F.last(F.when(first, F.struct("datetime", "punch_id", "device_id")), ignorenulls=True).over(running)
    groups = p.withColumn("_group", starter).groupBy(*day, "_group").agg(
        F.count_if(~F.col("repeat")).alias("reads"), F.max("datetime").alias("_last")
    )
    # Reads before a day's first starter belong to the last group of an earlier
    # day. Only groups that reach midnight can be continued.
    to_midnight = micros_between("_last", F.date_add("punch_date", 1).cast("timestamp_ntz"))
    earlier = Window.partitionBy("employee_id").orderBy("punch_date", F.col("_group").asc_nulls_first())
    edges = groups.where(F.col("_group").isNull() | (to_midnight <= gap_seconds * MICROS_PER_SECOND))
    edges = edges.withColumn("_owner", F.last("_group", ignorenulls=True).over(earlier)).where(F.col("_group").isNull())
    more = edges.groupBy("employee_id", "_owner").agg(F.sum("reads").alias("_more"))
    more = more.select("employee_id", F.to_date("_owner.datetime").alias("punch_date"), F.col("_owner.punch_id").alias("_owner_id"), "_more")
    joined = groups.where(F.col("_group").isNotNull()).join(more, day, "left")
    continued = F.when(F.col("_group.punch_id") == F.col("_owner_id"), F.col("_more"))
    return joined.select(
        F.col("_group.punch_id").alias("punch_id"),
        "employee_id",
        F.col("_group.datetime").alias("datetime"),
        F.col("_group.device_id").alias("device_id"),
        "punch_date",
        (F.col("reads") + F.coalesce(continued, F.lit(0))).cast("int").alias("reads"),
    )


def overtime_rules_by_employee_month(facts: DataFrame) -> DataFrame:
    """Regular overtime beside the alternative excess-hours rule, per person and month.

    ``facts`` must be grouped with ``break_time_applied`` as well. Minutes
    are whole minutes per shift, summed; ``shifts_differing`` counts shifts
    where the two rules disagree.
    """
    reg = whole_minutes(regular_ot_micros())
    exc = whole_minutes(excess_ot_micros())
    return facts.groupBy("employee_id", "name", month_start("shift_date").alias("month")).agg(
        F.sum(reg).cast("long").alias("regular_minutes"),
        F.sum(exc).cast("long").alias("excess_minutes"),
        _count_if(reg != exc, "int").alias("shifts_differing"),
    )
