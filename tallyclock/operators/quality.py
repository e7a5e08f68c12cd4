"""Data-quality findings: dirt in the inputs that changes what reports show.

Each finding is a small DataFrame a data team can route to its owners:
badges nobody holds, punches no shift counts or that two shifts count,
overlapping leave, repeated roster lines, codes without a policy, rest-day
markers spelt differently, shared badges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecalc import HOLIDAY, WEEKLY_OFF, is_rest_day, norm_code
from .matching import match_punches, punch_windows

# Length legacy numeric badges are padded to with leading zeros.
BADGE_DIGITS = 7


def _known_badges(employees: DataFrame) -> DataFrame:
    return employees.select(F.col("employee_id").alias("_kb")).where(F.col("_kb").isNotNull()).distinct()


def unknown_badge_punches(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Badges read by terminals that no employee holds, with a likely repair.

    The repair tries the badge without surrounding spaces, then, for short
    all-digit badges, the badge padded with leading zeros.
    """
    known = _known_badges(employees)
    unknown = attendance.where(F.col("employee_id").isNotNull()).join(
        known, attendance["employee_id"] == known["_kb"], "left_anti"
    )
    per_badge = unknown.groupBy("employee_id").agg(
        F.countDistinct("punch_id").alias("punches"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )
    trimmed = F.trim(F.col("employee_id"))
    padded = F.when(
        trimmed.rlike("^[0-9]+$") & (F.length(trimmed) < BADGE_DIGITS),
        F.lpad(trimmed, BADGE_DIGITS, "0"),
    )
    c = per_badge.withColumn("_t", trimmed).withColumn("_p", padded)
    k1 = known.select(F.col("_kb").alias("_k1"))
    k2 = known.select(F.col("_kb").alias("_k2"))
    c = c.join(k1, c["_t"] == k1["_k1"], "left").join(k2, c["_p"] == k2["_k2"], "left")
    return c.select(
        "employee_id",
        "punches",
        "first_seen",
        "last_seen",
        F.coalesce("_k1", "_k2").alias("likely_badge"),
    )


def unpadded_badges(employees: DataFrame) -> DataFrame:
    """What terminals may read of a legacy badge: ``employee_id`` without leading zeros, and its ``likely_badge``.

    Readings that are somebody's badge themselves are left out.
    """
    known = _known_badges(employees)
    cuts = F.sequence(F.lit(2), F.lit(BADGE_DIGITS))
    short = known.where((F.length("_kb") == BADGE_DIGITS) & F.col("_kb").startswith("0")).select(
        F.col("_kb").alias("likely_badge"), F.explode(F.transform(cuts, lambda at: F.substring("_kb", at, BADGE_DIGITS))).alias("employee_id")
    )
    short = short.where(F.col("employee_id").rlike("^[0-9]+$") & (F.lpad("employee_id", BADGE_DIGITS, "0") == F.col("likely_badge")))
    return short.join(known, short["employee_id"] == known["_kb"], "left_anti")


def unmatched_punches(attendance: DataFrame, roster: DataFrame, employees: DataFrame) -> DataFrame:
    """Punches of known badges that fall in no roster window of that badge."""
    known = _known_badges(employees)
    punches = attendance.join(known, attendance["employee_id"] == known["_kb"], "left_semi")
    windows = punch_windows(
        roster.select(
            F.col("EMPID").alias("employee_id"),
            F.col("PDATE").alias("shift_date"),
            "SHIFT",
            F.col("INPUNCH").alias("expected_in"),
            F.col("OUTPUNCH").alias("expected_out"),
        )
    ).select("employee_id", "shift_date", "window_start", "window_end").distinct()
    matched = match_punches(windows, punches).select(
        F.col("punch_id").alias("_mid")
    ).distinct()
    return (
        punches.join(matched, punches["punch_id"] == matched["_mid"], "left_anti")
        .dropDuplicates(["punch_id"])
        .select("punch_id", "employee_id", "datetime", "device_id", "punch_type", "received_at")
    )


def multi_matched_punches(matches: DataFrame) -> DataFrame:
    """Punches paired with two or more distinct shifts."""
    shifts = matches.select(
        "punch_id",
        "employee_id",
        "punch_time",
        "emp_key",
        "shift_date",
        "SHIFT",
        "expected_in",
        "expected_out",
    ).distinct()
    # Rows sharing a punch id are copies, so badge and time ride along in
    # the key and the aggregation stays hash-based.
    agg = shifts.groupBy("punch_id", "employee_id", F.col("punch_time").alias("datetime")).agg(
        F.count(F.lit(1)).cast("int").alias("n_shifts"),
        F.min("shift_date").alias("first_shift_date"),
        F.max("shift_date").alias("last_shift_date"),
    )
    return agg.where(F.col("n_shifts") >= 2).select(
        "punch_id", "employee_id", "datetime", "n_shifts", "first_shift_date", "last_shift_date"
    )


def overlapping_leave_spans(leaves: DataFrame) -> DataFrame:
    """Pairs of one person's spans sharing at least one day.

    Each pair is found once, on the day the later span starts: that day is
    joined against the days the other span covers, keyed by (person, day).
    Only overlapping pairs are ever produced.
    """
    s = leaves.where(
        F.col("leave_end_date").isNotNull() & (F.col("leave_start_date") <= F.col("leave_end_date"))
    ).select("leave_id", "employee_id", "leave_start_date", "leave_end_date", "leave_type_id")
    later = s.select([F.col(c).alias(f"l_{c}") for c in s.columns])
    covering = s.select(
        *[F.col(c).alias(f"c_{c}") for c in s.columns],
        F.explode(F.sequence("leave_start_date", "leave_end_date", F.expr("INTERVAL 1 DAY"))).alias("_day"),
    )
    j = later.join(
        covering,
        (later["l_employee_id"] == covering["c_employee_id"])
        & (later["l_leave_start_date"] == covering["_day"])
        & (later["l_leave_id"] != covering["c_leave_id"]),
    ).where(
        (F.col("l_leave_start_date") > F.col("c_leave_start_date"))
        | (
            (F.col("l_leave_start_date") == F.col("c_leave_start_date"))
            & (F.col("l_leave_id") > F.col("c_leave_id"))
        )
    )
    start = F.col("l_leave_start_date")
    end = F.least("l_leave_end_date", "c_leave_end_date")
    return j.select(
        F.col("l_employee_id").alias("employee_id"),
        F.least("l_leave_id", "c_leave_id").alias("leave_id_a"),
        F.greatest("l_leave_id", "c_leave_id").alias("leave_id_b"),
        start.alias("overlap_start"),
        end.alias("overlap_end"),
        (F.datediff(end, start) + 1).cast("int").alias("overlap_days"),
        (F.col("l_leave_type_id") == F.col("c_leave_type_id")).alias("same_type"),
    )


def duplicate_roster_rows(roster: DataFrame) -> DataFrame:
    cols = ["EMPID", "PDATE", "SHIFT", "INPUNCH", "OUTPUNCH", "published_at"]
    return (
        roster.groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("int").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def unpolicied_shift_codes(roster: DataFrame, shifts: DataFrame) -> DataFrame:
    codes = shifts.select(norm_code("shift_code").alias("_pc")).distinct()
    work = roster.where(F.col("SHIFT").isNotNull() & ~is_rest_day("SHIFT")).withColumn(
        "code", norm_code("SHIFT")
    )
    work = work.join(codes, work["code"] == codes["_pc"], "left_anti")
    return work.groupBy("code").agg(
        F.count(F.lit(1)).alias("roster_rows"),
        F.countDistinct("SHIFT").cast("int").alias("spellings"),
        F.min("PDATE").alias("first_date"),
        F.max("PDATE").alias("last_date"),
    )


def rest_day_marker_variants(roster: DataFrame) -> DataFrame:
    marker = norm_code("SHIFT")
    v = roster.where(marker.isin(HOLIDAY, WEEKLY_OFF) & ~is_rest_day("SHIFT"))
    return v.groupBy("SHIFT", marker.alias("marker")).agg(
        F.count(F.lit(1)).alias("roster_rows"),
        F.count_if(F.col("INPUNCH").isNotNull() & F.col("OUTPUNCH").isNotNull()).alias("with_times"),
    )


def shared_badges(employees: DataFrame) -> DataFrame:
    """Badges held by two or more employee rows, with their ids and names."""
    agg = employees.groupBy("employee_id").agg(
        F.count(F.lit(1)).cast("int").alias("holders"),
        F.array_sort(F.collect_list(F.struct(F.col("id").cast("long").alias("id"), "name"))).alias("_h"),
    )
    return agg.where(F.col("holders") >= 2).select(
        "employee_id",
        "holders",
        F.transform("_h", lambda x: x["id"]).alias("ids"),
        F.transform("_h", lambda x: x["name"]).alias("names"),
    )


def roster_without_employee(roster: DataFrame, employees: DataFrame) -> DataFrame:
    known = _known_badges(employees)
    r = roster.join(known, roster["EMPID"] == known["_kb"], "left_anti")
    return r.groupBy("EMPID").agg(
        F.count(F.lit(1)).alias("roster_rows"),
        F.min("PDATE").alias("first_date"),
        F.max("PDATE").alias("last_date"),
    )
