"""Finding spans in texts with Spark's own functions, row by row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:long,end:long,value:string>"


def spans(text: Column, pattern: str) -> Column:
    """Every match of ``pattern``, leftmost first and without overlaps, as an
    array of ``start``, ``end`` (characters, end exclusive) and ``value``.

    The text between matches gives their places. A pattern must not match an
    empty string.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))
        )

    found = F.aggregate(parts, zero, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def overlaps(one: Column, other: Column) -> Column:
    return (one["start"] < other["end"]) & (other["start"] < one["end"])
