"""Loading raw tables into clean, keyed tables.

Each loader is a pure DataFrame transformation, so it can be tested and
reused by the streaming jobs. Jobs publish its result whole (see
``published``): running a load twice, or again after a stop part-way, leaves
the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..dealing import dealt, dealt_by_date, parts_for
from ..functions.timecalc import norm_code

# Punches stamped before this date come from terminals whose clock was reset.
EARLIEST_VALID_PUNCH = "2020-01-01 00:00:00"

# Rejection reasons of punch validation, in the order they are tested.
REASON_NO_BADGE = "no_badge"
REASON_CLOCK = "clock"
REASON_FUTURE = "future"

# Rejection reasons of leave spans, in the order they are tested.
REASON_OPEN_END = "open_end"
REASON_INVERTED = "inverted"
REASON_UNKNOWN_EMPLOYEE = "unknown_employee"

PUNCH_COLUMNS = ["punch_id", "employee_id", "datetime", "device_id", "punch_type", "received_at"]


def punch_reason():
    """Why a raw punch is rejected, or NULL when it is valid."""
    return (
        F.when(
            F.col("employee_id").isNull() | (F.trim(F.col("employee_id")) == ""),
            F.lit(REASON_NO_BADGE),
        )
        .when(
            F.col("datetime") < F.lit(EARLIEST_VALID_PUNCH).cast("timestamp_ntz"),
            F.lit(REASON_CLOCK),
        )
        .when(F.col("datetime") > F.col("received_at"), F.lit(REASON_FUTURE))
    )


def validate_punches(raw: DataFrame) -> DataFrame:
    """Raw punches with a ``reason`` column (NULL for valid rows)."""
    return raw.select(*PUNCH_COLUMNS).withColumn("reason", punch_reason())


def valid_punches(validated: DataFrame) -> DataFrame:
    """Valid punches, badge trimmed, with ``punch_date``; copies of a punch are still there."""
    return validated.where(F.col("reason").isNull()).select(
        "punch_id",
        F.trim(F.col("employee_id")).alias("employee_id"),
        "datetime",
        "device_id",
        "punch_type",
        "received_at",
        F.to_date("datetime").alias("punch_date"),
    )


def clean_punches(validated: DataFrame) -> DataFrame:
    """Valid punches, one per ``punch_id``, badge trimmed, with ``punch_date``.

    Rows sharing a ``punch_id`` are copies of one punch, so any of them
    stands for all. Double taps keep their own ids and stay. Copies are found
    among the punches of a date, which lie in a few tasks afterwards, so a
    table by date is written without moving them again.
    """
    punches = dealt_by_date(valid_punches(validated), parts_for(validated), "punch_date", "punch_id")
    return punches.dropDuplicates(["punch_date", "_part", "punch_id"]).drop("_part")


def quarantined_punches(validated: DataFrame) -> DataFrame:
    """Rejected punches, one per ``punch_id``, as stored, with the reason."""
    return validated.where(F.col("reason").isNotNull()).dropDuplicates(["punch_id"])


def punch_ingest(raw: DataFrame) -> DataFrame:
    return clean_punches(validate_punches(raw))


def punch_quarantine(raw: DataFrame) -> DataFrame:
    return quarantined_punches(validate_punches(raw))


# --- roster ---------------------------------------------------------------

ROSTER_COLUMNS = ["EMPID", "PDATE", "SHIFT", "INPUNCH", "OUTPUNCH", "published_at"]


def _by_roster_day(lines: DataFrame) -> DataFrame:
    """The lines of a badge and date in one task, in as many tasks as their number asks for."""
    return dealt(lines.select(*ROSTER_COLUMNS), parts_for(lines), "EMPID", "PDATE")


def roster_upsert(lines: DataFrame) -> DataFrame:
    """The current roster: per (badge, date) the latest publication's lines.

    A later publication replaces the whole earlier plan of that day, split
    lines included; exact repeat lines collapse. One shuffle on (badge, date)
    serves both the latest-publication window and the de-duplication.
    """
    w = Window.partitionBy("EMPID", "PDATE")
    return (
        _by_roster_day(lines)
        .withColumn("_latest", F.max("published_at").over(w))
        .where(F.col("published_at") == F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
    )


def roster_replaced(lines: DataFrame) -> DataFrame:
    """Lines superseded by a later publication: the roster history."""
    w = Window.partitionBy("EMPID", "PDATE")
    return (
        _by_roster_day(lines)
        .withColumn("_latest", F.max("published_at").over(w))
        .where(F.col("published_at") < F.col("_latest"))
        .drop("_latest")
        .dropDuplicates()
    )


def merge_roster(current: DataFrame | None, incoming: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge new roster lines into the current roster.

    Returns (new current roster, lines it replaced). Merging the same lines
    again changes nothing.
    """
    lines = incoming.select(*ROSTER_COLUMNS)
    if current is not None:
        lines = current.select(*ROSTER_COLUMNS).unionByName(lines)
    return roster_upsert(lines), roster_replaced(lines)


def roster_change_log(lines: DataFrame) -> DataFrame:
    """Every publication of a re-published roster day, numbered.

    Lines are first reduced to one row per publication (combined map-side,
    so repeated lines never travel), then numbered per badge and day over
    those few rows.
    """
    per_pub = lines.groupBy("EMPID", "PDATE", "published_at").agg(
        F.array_sort(F.collect_set("SHIFT")).alias("shift_codes")
    )
    day = Window.partitionBy("EMPID", "PDATE")
    return (
        per_pub.withColumn("_pubs", F.count(F.lit(1)).over(day))
        .where(F.col("_pubs") >= 2)
        .withColumn(
            "version", F.row_number().over(day.orderBy("published_at")).cast("int")
        )
        .withColumn("is_current", F.col("published_at") == F.max("published_at").over(day))
        .select("EMPID", "PDATE", "published_at", "version", "is_current", "shift_codes")
    )


# --- employees, leave, policies ----------------------------------------------


def employee_load(employees: DataFrame) -> DataFrame:
    """Employees with ``badge_holders``, the number of rows holding the badge.

    Rows with a NULL or blank badge belong in quarantine
    (:func:`employee_quarantine`), not here.
    """
    valid = employees.where(
        F.col("employee_id").isNotNull() & (F.trim(F.col("employee_id")) != "")
    )
    holders = valid.groupBy("employee_id").agg(F.count(F.lit(1)).cast("int").alias("badge_holders"))
    return valid.join(holders, "employee_id").select(
        "id", "employee_id", "name", "department", "badge_holders"
    )


def employee_quarantine(employees: DataFrame) -> DataFrame:
    return employees.where(
        F.col("employee_id").isNull() | (F.trim(F.col("employee_id")) == "")
    ).withColumn("reason", F.lit(REASON_NO_BADGE))


def _leave_reason(known: F.Column):
    return (
        F.when(F.col("leave_end_date").isNull(), F.lit(REASON_OPEN_END))
        .when(F.col("leave_end_date") < F.col("leave_start_date"), F.lit(REASON_INVERTED))
        .when(~known, F.lit(REASON_UNKNOWN_EMPLOYEE))
    )


def _leave_checked(spans: DataFrame, employees: DataFrame) -> DataFrame:
    ids = employees.select(F.col("id").alias("_known_id")).distinct()
    j = spans.join(ids, spans["employee_id"] == ids["_known_id"], "left")
    return j.withColumn("reason", _leave_reason(F.col("_known_id").isNotNull())).drop("_known_id")


def leave_span_load(spans: DataFrame, employees: DataFrame, leave_types: DataFrame) -> DataFrame:
    """Spans that can cover days, with the leave name and length in days."""
    ok = _leave_checked(spans, employees).where(F.col("reason").isNull()).drop("reason")
    types = leave_types.select(F.col("id").alias("_type_id"), "leave_name")
    return (
        ok.join(types, ok["leave_type_id"] == types["_type_id"], "left")
        .select(
            "leave_id",
            "employee_id",
            "leave_start_date",
            "leave_end_date",
            "leave_type_id",
            "leave_name",
            (F.datediff("leave_end_date", "leave_start_date") + 1).cast("int").alias("days"),
        )
    )


def leave_span_quarantine(spans: DataFrame, employees: DataFrame) -> DataFrame:
    return _leave_checked(spans, employees).where(F.col("reason").isNotNull())


def shift_policy_load(shifts: DataFrame) -> DataFrame:
    """Policies keyed by normalized code; ``conflict`` marks disagreeing variants."""
    keyed = shifts.withColumn("code", norm_code("shift_code")).where(
        F.col("code").isNotNull() & (F.col("code") != "")
    )
    cols = ["code", "deduct_break", "break_time", "ot_starts_after", "break_time_applied"]
    distinct = keyed.groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias("variants"))
    per_code = Window.partitionBy("code")
    return distinct.withColumn(
        "conflict", F.count(F.lit(1)).over(per_code) > 1
    ).select(*cols, "variants", "conflict")
