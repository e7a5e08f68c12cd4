"""Small hand-built tables: one employee and one roster day per case.

Every name, badge and time below is made up for the tests. Each case is
rostered on 2025-06-02 with a run date of 2025-07-01.
"""

from __future__ import annotations

import datetime as dt

from tallyclock.sources.schemas import ATTENDANCE, EMPLOYEE_LEAVES, EMPLOYEES, LEAVES, ROSTER, SHIFTS
from tallyclock.sources.tables import Tables

DAY = dt.date(2025, 6, 2)
AS_OF = "2025-07-01"


def ts(s: str, day: dt.date = DAY) -> dt.datetime:
    parts = s.split(":")
    h, m = int(parts[0]), int(parts[1])
    sec = float(parts[2]) if len(parts) > 2 else 0.0
    whole = int(sec)
    micro = int(round((sec - whole) * 1_000_000))
    return dt.datetime(day.year, day.month, day.day, h, m, whole, micro)


NEXT = DAY + dt.timedelta(days=1)
PLANS = {
    "DAY": (ts("09:00"), ts("17:00")),
    "NIGHT": (ts("22:00"), ts("06:00", NEXT)),
    "REST": (None, None),
}

# case: (shift code, plan, leave type or None, punch times)
CASES = {
    "G01": ("DAY", "DAY", None, [ts("09:00"), ts("12:00"), ts("18:45")]),
    "G02": ("DAY", "DAY", None, []),
    "G03": ("DAY", "DAY", None, [ts("13:00:00")]),
    "G04": ("DAY", "DAY", None, [ts("13:00:01")]),
    "G05": ("DAY", "DAY", None, [ts("09:00"), ts("09:30")]),
    "G06": ("DAY", "DAY", None, [ts("09:00"), ts("10:11:41")]),
    "G07": ("DAY", "DAY", None, [ts("09:00"), ts("10:11:42")]),
    "G08": ("DAY", "DAY", None, [ts("03:59:59"), ts("04:00"), ts("22:00"), ts("22:00:01")]),
    "G09": ("DAY", "DAY", None, [ts("04:00"), ts("21:00:17")]),
    "G10": ("DAY", "DAY", None, [ts("04:00"), ts("21:00:18")]),
    "G11": ("NIGHT", "NIGHT", None, [ts("21:55"), ts("06:20", NEXT)]),
    "G12": ("DAY", "DAY", None, [ts("15:00"), ts("19:00")]),
    "G13": ("HOLIDAY", "REST", None, [ts("10:00"), ts("14:30")]),
    "G14": ("WEEKLY OFF", "REST", None, [ts("10:00"), ts("14:30")]),
    "G15": ("WEEKLY OFF", "REST", None, []),
    "G16": ("WEEKLY OFF", "REST", None, [ts("08:00"), ts("23:59:59.5")]),
    "G17": ("DAY", "DAY", 1, []),
    "G18": ("DAY", "DAY", 1, [ts("09:00"), ts("17:00")]),
    "G19": ("HOLIDAY", "REST", 1, []),
    "G20": ("DAY", "DAY", 4, []),
    "G21": ("holiday", "REST", None, [ts("10:00"), ts("14:00")]),
    "G22": (None, "DAY", None, [ts("09:00"), ts("18:00")]),
    "G23": ("HOLIDAY", "REST", None, []),
}

POLICIES = [
    ("DAY", True, 60, 30, True),
    ("EVE", False, 30, 0, True),
    ("NIGHT", True, 45, None, False),
]
LEAVE_TYPES = [(1, "Annual"), (2, "Sick"), (3, "Unpaid")]


def golden_tables(spark) -> Tables:
    employees, roster, punches, leaves = [], [], [], []
    pid = 0
    published = dt.datetime(2025, 5, 1)
    for i, (case, (code, plan, leave_type, times)) in enumerate(sorted(CASES.items()), start=1):
        employees.append((i, case, f"Person {case}", "Dept"))
        start, end = PLANS[plan]
        roster.append((case, DAY, code, start, end, published))
        for t in times:
            pid += 1
            punches.append((pid, case, t, "T01-001", None, t + dt.timedelta(seconds=5)))
        if leave_type is not None:
            leaves.append((100 + i, i, DAY, DAY, leave_type))
    return Tables(
        attendance=spark.createDataFrame(punches, ATTENDANCE),
        roster=spark.createDataFrame(roster, ROSTER),
        employees=spark.createDataFrame(employees, EMPLOYEES),
        shifts=spark.createDataFrame(POLICIES, SHIFTS),
        employee_leaves=spark.createDataFrame(leaves, EMPLOYEE_LEAVES),
        leaves=spark.createDataFrame(LEAVE_TYPES, LEAVES),
        spark=spark,
    )
