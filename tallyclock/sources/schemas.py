"""Declared schemas of the six input tables.

Timestamps are ``timestamp_ntz``: local wall-clock time with no zone, so
results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

ATTENDANCE = T.StructType(
    [
        T.StructField("punch_id", T.LongType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("datetime", TS),
        T.StructField("device_id", T.StringType()),
        T.StructField("punch_type", T.StringType()),
        T.StructField("received_at", TS),
    ]
)

ROSTER = T.StructType(
    [
        T.StructField("EMPID", T.StringType()),
        T.StructField("PDATE", T.DateType()),
        T.StructField("SHIFT", T.StringType()),
        T.StructField("INPUNCH", TS),
        T.StructField("OUTPUNCH", TS),
        T.StructField("published_at", TS),
    ]
)

EMPLOYEES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("employee_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("department", T.StringType()),
    ]
)

SHIFTS = T.StructType(
    [
        T.StructField("shift_code", T.StringType()),
        T.StructField("deduct_break", T.BooleanType()),
        T.StructField("break_time", T.IntegerType()),
        T.StructField("ot_starts_after", T.IntegerType()),
        T.StructField("break_time_applied", T.BooleanType()),
    ]
)

EMPLOYEE_LEAVES = T.StructType(
    [
        T.StructField("leave_id", T.LongType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("leave_start_date", T.DateType()),
        T.StructField("leave_end_date", T.DateType()),
        T.StructField("leave_type_id", T.IntegerType()),
    ]
)

LEAVES = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("leave_name", T.StringType()),
    ]
)

# Table name -> declared schema. The roster keeps its historical name.
TABLE_SCHEMAS = {
    "attendance": ATTENDANCE,
    "tbl_shift_schedule": ROSTER,
    "employees": EMPLOYEES,
    "shifts": SHIFTS,
    "employee_leaves": EMPLOYEE_LEAVES,
    "leaves": LEAVES,
}
