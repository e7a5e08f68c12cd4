"""Readers for the attendance tables.

Every table is read with its declared schema (no inference), so a file
written with a different layout fails loudly instead of silently changing
types. Readers are lazy: only the tables a job touches are planned.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of one table under ``base_dir``: ``name.parquet`` or ``name/``."""
    single = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(single):
        return single
    return os.path.join(base_dir, name)


def feed_path(base_dir: str, name: str) -> str:
    """Path a file stream can watch for table ``name``.

    A folder is watched as is. A single ``name.parquet`` file is turned into
    a glob that matches just that file, since a stream source must list a
    folder or a pattern.
    """
    path = table_path(base_dir, name)
    if path.endswith(".parquet") and (("://" in path) or os.path.isfile(path)):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


@dataclass
class Tables:
    """The six input tables, as DataFrames.

    Build it from a folder with :meth:`load`, or pass DataFrames directly
    (tests and callers with their own catalog do this).
    """

    attendance: DataFrame
    roster: DataFrame
    employees: DataFrame
    shifts: DataFrame
    employee_leaves: DataFrame
    leaves: DataFrame
    spark: SparkSession = field(repr=False, default=None)

    def __post_init__(self):
        if self.spark is None:
            self.spark = self.roster.sparkSession

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "Tables":
        def r(name):
            return read_table(spark, base_dir, name)

        return cls(
            attendance=r("attendance"),
            roster=r("tbl_shift_schedule"),
            employees=r("employees"),
            shifts=r("shifts"),
            employee_leaves=r("employee_leaves"),
            leaves=r("leaves"),
            spark=spark,
        )

    def replace(self, **changes) -> "Tables":
        values = {
            k: getattr(self, k)
            for k in (
                "attendance",
                "roster",
                "employees",
                "shifts",
                "employee_leaves",
                "leaves",
                "spark",
            )
        }
        values.update(changes)
        return Tables(**values)
