"""Row counts and pages for report endpoints.

The count shown on every row is a scalar subquery, a distributed aggregate
that yields one value, instead of ``COUNT(*) OVER ()``, which would pull the
whole result into a single partition. Pages are top-k sorts: each partition
keeps its best ``offset + limit`` rows before a small final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_total(df: DataFrame, name: str, dtype: str = "long") -> DataFrame:
    """Add the number of rows of ``df`` as column ``name`` on every row."""
    total = df.select(F.count(F.lit(1)).cast(dtype)).scalar()
    return df.withColumn(name, total)


def sort_columns(columns: Sequence[str]):
    """Ascending, NULLs last, strings in binary (code point) order."""
    return [F.col(c).asc_nulls_last() for c in columns]


def page(
    df: DataFrame,
    order: Sequence[str],
    limit: int | None,
    offset: int | None,
) -> DataFrame:
    """Sort by ``order`` and return rows ``offset`` to ``offset + limit``.

    ``limit=None`` returns every row after the offset.
    """
    out = df.orderBy(*sort_columns(order))
    if offset:
        out = out.offset(int(offset))
    if limit is not None:
        out = out.limit(int(limit))
    return out
