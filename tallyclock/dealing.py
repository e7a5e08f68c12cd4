"""Dealing the rows of large tables to tasks of a bounded size.

Spark deals the rows it moves into as many parts as the session says, however
many rows there are. Steps that sort or group a whole table deal it by its
size instead, so a task's rows fit its memory and nothing is spilled to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that a task should sort or group at most.
TASK_ROWS = 100_000
#: Into how many parts the rows of a date are dealt, so that a busy date fills no task by itself.
DATE_PARTS = 4


def parts_for(*tables: DataFrame) -> int | None:
    """Into how many parts the rows of ``tables`` are dealt; None if the session's number will do.

    Give tables as stored: their rows are then counted without reading them.
    """
    parts = -(-sum(table.count() for table in tables) // TASK_ROWS)
    return parts if parts > int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one of ``parts`` tasks."""
    return df.repartition(*keys) if parts is None else df.repartition(parts, *keys)


def dealt_by_date(df: DataFrame, parts: int | None, date: str, key: str) -> DataFrame:
    """``df`` with the rows of a ``date`` in a few tasks, and those of a ``key`` in one of them.

    Rows grouped by ``_part`` and ``date`` afterwards, among others, are written
    to a table by date without moving them again.
    """
    part = F.pmod(F.hash(key), F.lit(DATE_PARTS))
    return dealt(df.withColumn("_part", part), parts, date, "_part")
